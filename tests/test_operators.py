"""Hand-built edge cases for the operators, with expected values stated up front."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratelake import schemas
from ratelake.functions.parsing import coerce_date, coerce_numeric, tenor_years
from ratelake.operators import calendar, explore, incremental, models, normalize, quality
from ratelake.operators import resample as rs
from ratelake.operators import spreads, vintages
from ratelake.plans.common import inputs
from ratelake.sources.inputs import active_series_catalog

D = dt.date
TS = dt.datetime


def catalog_df(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(schemas.SERIES_CATALOG.fieldNames())
        base.update(r)
        full.append(tuple(base[c] for c in schemas.SERIES_CATALOG.fieldNames()))
    return spark.createDataFrame(full, schemas.SERIES_CATALOG)


def vintage_rows(spark):
    """One series, two periods, the first revised once."""
    rows = [("S", D(2024, 1, 1), 100.0, D(2024, 2, 15)),
            ("S", D(2024, 1, 1), 101.0, D(2024, 3, 20)),
            ("S", D(2024, 2, 1), 200.0, D(2024, 3, 15))]
    return spark.createDataFrame(rows, "series_id string, observation_date date, value double, "
                                       "realtime_start date").withColumn(
        "realtime_end", F.col("realtime_start"))


def test_parsing_rules(spark):
    texts = ["4.25", " 4.25 ", ".", "NaN", None, "", "-", "#N/A", "nd", "1e400", "+1.5E-3",
             "1,5", "4 .2", ".5", "5.", "Infinity"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = dict(df.select("v", coerce_numeric("v").alias("p")).collect())
    assert got["4.25"] == 4.25 and got[" 4.25 "] == 4.25 and got["+1.5E-3"] == 0.0015
    assert got[".5"] == 0.5 and got["5."] == 5.0
    for bad in [".", "NaN", None, "", "-", "#N/A", "nd", "1e400", "1,5", "4 .2", "Infinity"]:
        assert got[bad] is None
    dates = ["2024-02-29", "2026-02-30", "0000-00-00", "31/12/2025", "", "N/A", " 2024-01-01",
             "2024-1-01", "0001-01-01", "9999-12-31", "0000-01-01", "2023-02-29", "2024-04-31"]
    dd = spark.createDataFrame([(t,) for t in dates], "d string")
    got = dict(dd.select("d", coerce_date("d").alias("p")).collect())
    assert got["2024-02-29"] == D(2024, 2, 29)
    assert got["0001-01-01"] == D(1, 1, 1) and got["9999-12-31"] == D(9999, 12, 31)
    for bad in ["2026-02-30", "0000-00-00", "31/12/2025", "", "N/A", " 2024-01-01", "2024-1-01",
                "0000-01-01", "2023-02-29", "2024-04-31"]:
        assert got[bad] is None


def test_tenor_years(spark):
    df = spark.createDataFrame([("1M",), ("3M",), ("10Y",), ("30Y",), ("bad",)], "t string")
    got = dict(df.select("t", tenor_years("t").alias("y")).collect())
    assert got == {"1M": 1 / 12, "3M": 0.25, "10Y": 10.0, "30Y": 30.0, "bad": None}


def test_catalog_last_line_wins_and_active_spellings(spark):
    cat = catalog_df(spark, [
        {"series_id": "A", "line_no": 1, "feed": "market", "active": "TRUE", "indicator": "old"},
        {"series_id": "A", "line_no": 5, "feed": "market", "active": " True", "indicator": "new"},
        {"series_id": "B", "line_no": 2, "feed": "market", "active": "true"},
        {"series_id": "B", "line_no": 3, "feed": "market", "active": "0"},
        {"series_id": "C", "line_no": 4, "feed": "market", "active": None},
        {"series_id": "E", "line_no": 6, "feed": "market", "active": ""},
    ])
    got = {r["series_id"]: r["indicator"] for r in active_series_catalog(cat).collect()}
    assert got == {"A": "new"}


def test_normalize_market_and_curve_values(spark):
    cat = catalog_df(spark, [
        {"series_id": "M", "line_no": 1, "feed": "market", "active": "TRUE"},
        {"series_id": "C", "line_no": 2, "feed": "curve", "active": "TRUE", "tenor": "2Y",
         "curve_type": "CMT"}])
    values = ["4.25", ".", "NaN", None]
    rows = [(1, s, "2024-01-02", v, TS(2024, 1, 3)) for s in ("M", "C") for v in values]
    quotes = spark.createDataFrame(rows, schemas.QUOTE_FETCHES)
    market = normalize.normalize_market(quotes, cat).collect()
    assert [r["value"] for r in market] == [4.25]
    curve = sorted(normalize.normalize_curve(quotes, cat).collect(),
                   key=lambda r: (r["yield"] is None, r["yield"] or 0))
    assert len(curve) == 4 and curve[0]["yield"] == pytest.approx(0.0425)
    assert [r["yield"] for r in curve[1:]] == [None, None, None]


def _simulate_market_load(rows):
    """Apply fetches one by one, in fetched_at order, as a sequential loader would."""
    fetches = {}
    for series, date, value, fetched in rows:
        fetches.setdefault((fetched, series), {})
        day = fetches[(fetched, series)]
        day[date] = max(value, day.get(date, value))
    stored, marks = {}, {}
    for fetched, series in sorted(fetches):
        mark = marks.get(series)
        for date, value in fetches[(fetched, series)].items():
            if mark is None or date > mark:
                stored[(series, date)] = value
        marks[series] = max([d for s, d in stored if s == series], default=mark)
    return stored


def test_ingest_market_matches_sequential_load(spark):
    # Made-up fetch log: a late row (day 3 first missing), a refetch with a
    # changed value, a duplicated fetch, a bad date and a non-number.
    cat = catalog_df(spark, [{"series_id": s, "line_no": i, "feed": "market", "active": "TRUE",
                              "asset_class": "RATE"} for i, s in enumerate("AB")])
    t1, t2, t3 = TS(2024, 1, 5), TS(2024, 1, 9), TS(2024, 1, 20)
    raw = [(1, "A", "2024-01-01", "1.0", t1), (1, "A", "2024-01-02", "2.0", t1),
           (1, "A", "2024-01-04", "4.0", t1), (1, "A", "2024-01-04", "4.5", t1),
           (2, "A", "2024-01-03", "3.0", t2), (2, "A", "2024-01-04", "9.0", t2),
           (2, "A", "2024-01-05", "5.0", t2), (2, "A", "2024-01-05", "5.0", t2),
           (2, "A", "2024-02-30", "7.0", t2), (2, "A", "2024-01-06", ".", t2),
           (3, "A", "2024-01-06", "6.0", t3), (1, "B", "2024-01-01", "10", t1),
           (3, "B", "2023-12-31", "11", t3), (3, "B", "2024-01-02", "12", t3)]
    quotes = spark.createDataFrame(raw, schemas.QUOTE_FETCHES)
    got = {(r["series_id"], r["date"]): r["value"]
           for r in incremental.ingest_market(quotes, cat).collect()}
    usable = [(s, D.fromisoformat(d), float(v), f) for _, s, d, v, f in raw
              if d != "2024-02-30" and v != "."]
    assert got == _simulate_market_load(usable)
    assert ("A", D(2024, 1, 3)) not in got and got[("A", D(2024, 1, 4))] == 4.5


def test_incremental_load_reads_the_fetch_log_once(spark, small):
    quotes, catalog = inputs(spark, small, "quote_fetches", "series_catalog")
    for ingest in (incremental.ingest_market, incremental.ingest_curve):
        plan = ingest(quotes, catalog)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [run_id") == 1


def test_incremental_by_series_example(spark):
    stored = spark.createDataFrame([("A", D(2024, 1, 10))], "series_id string, date date")
    batch = spark.createDataFrame(
        [("A", D(2024, 1, 9)), ("A", D(2024, 1, 10)), ("A", D(2024, 1, 11)), ("B", D(2024, 1, 1))],
        "series_id string, date date")
    got = sorted(tuple(r) for r in incremental.incremental_by_series(batch, stored).collect())
    assert got == [("A", D(2024, 1, 11)), ("B", D(2024, 1, 1))]


def test_vintage_edge_cases(spark):
    raw = vintage_rows(spark)
    closed = {(r["observation_date"], r["realtime_start"]): r["realtime_end"]
              for r in vintages.close_vintages(raw).collect()}
    assert closed == {(D(2024, 1, 1), D(2024, 2, 15)): D(2024, 3, 19),
                      (D(2024, 1, 1), D(2024, 3, 20)): D(9999, 12, 31),
                      (D(2024, 2, 1), D(2024, 3, 15)): D(9999, 12, 31)}
    stats = vintages.revision_stats(raw).first()
    assert (stats["dates"], stats["revised_dates"], stats["revised_pct"],
            stats["rows_per_date"]) == (2, 1, 50.0, 1.5)
    known = vintages.close_vintages(raw)

    def values_on(day):
        return sorted(r["value"] for r in vintages.point_in_time(known, day).collect())
    assert values_on("2024-03-19") == [100.0, 200.0]
    assert values_on("2024-03-20") == [101.0, 200.0]
    aligned = {r["date"]: r["value"] for r in
               vintages.asof_align(raw, "2024-02-12", "2024-03-29").collect()}
    assert aligned[D(2024, 2, 14)] is None
    assert aligned[D(2024, 2, 15)] == 100.0
    assert aligned[D(2024, 3, 25)] == 200.0
    assert D(2024, 2, 17) not in aligned


def test_flag_current_without_and_with_closing(spark):
    raw = vintage_rows(spark).withColumns({"country": F.lit("US"), "indicator": F.lit("x"),
                                           "unit": F.lit("u"), "frequency": F.lit("M"),
                                           "source": F.lit("FRED"),
                                           "_loaded_at": F.lit(None).cast("timestamp_ntz")})
    staged = models.stage_indicators(raw)
    assert models.flag_current(staged).where("is_current").count() == 0
    fact = models.indicator_fact(raw)
    assert fact.where("is_current").count() == 2


def test_point_in_time_ignores_later_releases(spark):
    raw = vintage_rows(spark)
    later = raw.unionByName(spark.createDataFrame(
        [("S", D(2024, 1, 1), 555.0, D(2024, 5, 1), D(2024, 5, 1))], raw.schema))
    before = vintages.point_in_time(vintages.close_vintages(raw), "2024-04-01").collect()
    after = vintages.point_in_time(vintages.close_vintages(later), "2024-04-01").collect()
    assert sorted(before) == sorted(after)


def test_weekly_resample_fixture(spark):
    rows = [(TS(2024, 1, 7, 23), "a", 1.0), (TS(2024, 1, 8), "a", 2.0),
            (TS(2024, 1, 9), None, 6.0), (TS(2024, 1, 24, 10), "b", None)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, g string, v double")
    expect = {"sum": [1.0, 8.0, 0.0, 0.0], "count": [1.0, 2.0, 0.0, 0.0],
              "mean": [1.0, 4.0, None, None]}
    for method, values in expect.items():
        got = rs.resample(df, "t", "v", "week", method).orderBy("bucket").collect()
        assert [r["bucket"] for r in got] == [TS(2024, 1, 7), TS(2024, 1, 14), TS(2024, 1, 21),
                                              TS(2024, 1, 28)]
        assert [r["value"] for r in got] == values
    grouped = {(r["bucket"], r["g"]): r["value"] for r in
               rs.resample_by_group(df, "t", "v", ["g"], "week", "sum").collect()}
    assert grouped == {(TS(2024, 1, 7), "a"): 1.0, (TS(2024, 1, 14), "a"): 2.0,
                       (TS(2024, 1, 28), "b"): 0.0}


def test_resample_matches_pandas(spark):
    import numpy as np
    import pandas as pd
    rng = np.random.default_rng(7)
    times = pd.to_datetime("2023-01-01") + pd.to_timedelta(
        rng.integers(0, 400 * 24, 300), unit="h")
    values = rng.normal(size=300).round(3)
    values[::17] = np.nan
    pdf = pd.DataFrame({"t": times, "v": values})
    df = spark.createDataFrame(pdf.astype({"t": "datetime64[us]"})).withColumn(
        "t", F.col("t").cast("timestamp_ntz"))
    codes = {"hour": "h", "day": "D", "week": "W", "month": "ME", "quarter": "QE", "year": "YE"}
    for period, code in codes.items():
        for method in ["mean", "sum", "min", "max", "median", "std", "count"]:
            want = getattr(pdf.set_index("t")["v"].resample(code), method)()
            got = {r["bucket"]: r["value"] for r in
                   rs.resample(df, "t", "v", period, method).collect()}
            assert len(got) == len(want), (period, method)
            for label, value in want.items():
                g = got[label.to_pydatetime()]
                if pd.isna(value):
                    assert g is None, (period, method, label)
                else:
                    assert g == pytest.approx(value, rel=1e-9, abs=1e-12), (period, method)


def test_calendar_defaults_and_neighbours(spark):
    cal = calendar.weekday_calendar(spark)
    assert cal.count() == 11323
    assert cal.where("is_business_day").count() == 8087
    rows = {r["date"]: r for r in cal.where(F.col("date").isin(
        D(2000, 1, 3), D(2000, 1, 7), D(2030, 12, 31))).collect()}
    assert rows[D(2000, 1, 7)]["prior_business_day"] == D(2000, 1, 6)
    assert rows[D(2000, 1, 7)]["next_business_day"] == D(2000, 1, 10)
    assert rows[D(2000, 1, 7)]["day_of_week"] == 5 and rows[D(2000, 1, 7)]["day_name"] == "Friday"
    assert rows[D(2000, 1, 3)]["prior_business_day"] is None
    assert rows[D(2030, 12, 31)]["next_business_day"] is None


def test_holiday_calendar_marks_and_skips_holidays(spark):
    hol = spark.createDataFrame([(D(2024, 7, 4), "US", "Independence Day"),
                                 (D(2024, 7, 4), "US", "Independence Day"),
                                 (D(2024, 7, 6), "US", None), (D(2024, 7, 5), "GB", "x")],
                                schemas.MARKET_HOLIDAYS)
    cal = {r["date"]: r for r in calendar.holiday_calendar(
        spark, hol, "US", "2024-07-01", "2024-07-10").collect()}
    assert cal[D(2024, 7, 4)]["is_holiday"] and not cal[D(2024, 7, 4)]["is_business_day"]
    assert cal[D(2024, 7, 4)]["holiday_name"] == "Independence Day"
    assert cal[D(2024, 7, 5)]["is_business_day"] and not cal[D(2024, 7, 5)]["is_holiday"]
    assert cal[D(2024, 7, 6)]["is_holiday"] and cal[D(2024, 7, 6)]["holiday_name"] is None
    assert cal[D(2024, 7, 5)]["prior_business_day"] == D(2024, 7, 3)
    assert cal[D(2024, 7, 3)]["next_business_day"] == D(2024, 7, 5)


def test_date_filter_whole_last_day(spark):
    df = spark.createDataFrame([(TS(2024, 1, 31, 9),), (TS(2024, 1, 31),), (None,)],
                               "t timestamp_ntz")
    assert explore.filter_date_range(df, "t", "2024-01-01", "2024-01-31").count() == 2
    assert explore.filter_date_range(df, "t", "2024-01-01", "2024-01-31", True).count() == 1


def test_category_filter_and_domains(spark):
    df = spark.createDataFrame([("US",), ("GB",), ("GB",), (None,)], "c string")
    assert explore.filter_categories(df, "c", []).count() == 0
    assert explore.filter_categories(df, "c", ["GB"]).count() == 2
    fails = [tuple(r) for r in quality.check_accepted_values(df, "c", ["US"]).collect()]
    assert fails == [("GB", 2)]
    wide = spark.range(21).select(F.lit(None).cast("string").alias("none"),
                                  (F.col("id") % 20).cast("string").alias("twenty"),
                                  F.col("id").cast("string").alias("twentyone"))
    offered = {r["column_name"] for r in explore.category_domains(wide).collect()}
    assert offered == {"twenty"}


def test_spread_examples(spark):
    pts = spreads.curve_points(spark.createDataFrame(
        [(D(2024, 1, 2), "CMT", "2Y", 0.04), (D(2024, 1, 2), "CMT", "5Y", 0.043),
         (D(2024, 1, 2), "CMT", "10Y", 0.045), (D(2024, 1, 3), "CMT", "2Y", 0.04)],
        "date date, curve_type string, tenor string, yield double"))
    s = spreads.curve_spread(pts).collect()
    assert len(s) == 1 and s[0]["spread_bp"] == pytest.approx(50.0)
    b = spreads.butterfly_spread(pts).collect()
    assert len(b) == 1 and b[0]["butterfly_bp"] == pytest.approx(10.0)


def test_rolling_zscore_constant_series_is_null(spark):
    df = spark.range(70).select(F.date_add(F.lit(D(2024, 1, 1)), F.col("id").cast("int"))
                                .alias("date"), F.lit("CMT").alias("curve_type"),
                                F.lit(5.0).alias("spread_bp"))
    out = spreads.rolling_zscore(df, "spread_bp", ["curve_type"]).collect()
    assert all(r["z_score_20d"] is None and r["z_score_60d"] is None for r in out)


def test_rolling_zscore_of_a_constant_spread_at_moving_yields_is_null(spark):
    points = spark.range(140).select(
        F.date_add(F.lit(D(2024, 1, 1)), (F.col("id") / 2).cast("int")).alias("date"), F.lit("CMT").alias("curve_type"),
        F.when(F.col("id") % 2 == 0, "2Y").otherwise("10Y").alias("tenor"),
        (0.03 + F.floor(F.col("id") / 2) * 0.000137 + F.when(F.col("id") % 2 == 0, 0.0).otherwise(0.005)).alias("yield"))
    out = spreads.rolling_zscore(spreads.curve_spread(points), "spread_bp", ["curve_type"]).collect()
    assert len(out) == 70 and len({r["spread_bp"] for r in out}) > 1
    assert all(r["z_score_20d"] is None and r["z_score_60d"] is None for r in out)


def test_position_changes_latest_publication_and_gaps(spark):
    rows = [("1", "n", D(2024, 1, 2), "DEALER", 10, 4, TS(2024, 1, 5)),
            ("1", "n", D(2024, 1, 2), "DEALER", 12, 4, TS(2024, 1, 9)),
            ("1", "n", D(2024, 1, 16), "DEALER", 15, None, TS(2024, 1, 19)),
            ("1", "n", D(2024, 1, 23), "DEALER", 20, 6, TS(2024, 1, 26))]
    out = {r["report_date"]: r for r in spreads.position_changes(
        spark.createDataFrame(rows, schemas.POSITION_REPORTS)).collect()}
    assert out[D(2024, 1, 2)]["long_positions"] == 12 and out[D(2024, 1, 2)]["change_long"] is None
    assert out[D(2024, 1, 16)]["change_long"] == 3 and out[D(2024, 1, 16)]["net_positions"] is None
    assert out[D(2024, 1, 23)]["change_short"] is None and out[D(2024, 1, 23)]["change_net"] is None


def test_select_rows_equals_a_sorted_list(spark):
    df = spark.range(500).select((F.col("id") % 37).alias("k"), F.col("id")).repartition(7)
    got = explore.select_rows(df, ["k", "id"], [0, 5, 499, 800]).orderBy("position").collect()
    ranked = sorted((i % 37, i) for i in range(500))
    assert [tuple(r) for r in got] == [(p, *ranked[p]) for p in (0, 5, 499)]


def test_select_rows_around_nulls_and_a_hot_key(spark, monkeypatch):
    """A third of all rows share one key, so the first key ranges miss some positions and have to widen."""
    monkeypatch.setattr(explore, "SAMPLED_KEYS", 400)
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 != 1, F.col("id") % 5_000).cast("double").alias("k"),
        F.col("id").cast("string").alias("name")).repartition(5)
    ranked = sorted(map(tuple, df.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    positions = [0, 399, 400, 410, 9_000, 10_500, 20_000, 29_999, 30_000, -1]
    for order in (["k", "name"], ["k"]):
        got = {r["position"]: (r["k"], r["name"]) for r in explore.select_rows(df, order, positions).collect()}
        assert set(got) == {p for p in positions if 0 <= p < 30_000}
        assert all(row[:len(order)] == ranked[p][:len(order)] for p, row in got.items())


def test_domains_of_a_column_with_many_values(spark):
    df = spark.range(1500).select(F.col("id").cast("string").alias("c"))
    assert explore.category_domains(df, max_values=2000).count() == 1500


def test_date_texts_with_line_breaks_and_times(spark):
    df = spark.createDataFrame([("2024-01-02\n", "2024-01-02T10:00:00Z", "2024-01-02T99:99:00")], "a string, b string, c string")
    assert df.select(coerce_date("a")).first()[0] is None
    roles = {r["column_name"]: r["role"] for r in explore.detect_time_columns(df).collect()}
    assert roles == {"a": "category", "b": "time", "c": "category"}


def test_check_domains_counts_rows(spark):
    cat = catalog_df(spark, [
        {"series_id": "A", "line_no": 1, "feed": "market", "unit": "HOURS"},
        {"series_id": "A", "line_no": 2, "feed": "market", "unit": "HOURS"},
        {"series_id": "B", "line_no": 3, "feed": "market", "unit": ""},
        {"series_id": "C", "line_no": 4, "feed": "market", "unit": "INDEX"}])
    domains = spark.createDataFrame([("unit", "INDEX")], schemas.VALUE_DOMAINS)
    got = {(r["value"], r["rows"]) for r in
           quality.check_domains(cat, domains, {"unit": "unit"}).collect()}
    assert got == {("HOURS", 2), ("", 1)}


def test_panel_months_equal_point_in_time(spark, small):
    from ratelake.plans.stored import stored_indicators
    raw = stored_indicators(spark, small).cache()
    panel = vintages.point_in_time_panel(vintages.close_vintages(raw), "2024-01-01", "2024-06-30")
    for month_end in ["2024-01-31", "2024-02-29", "2024-06-30"]:
        got = sorted(tuple(r) for r in panel.where(F.col("as_of") == F.lit(month_end).cast("date"))
                     .drop("as_of").collect())
        want = sorted(tuple(r) for r in vintages.point_in_time(raw, month_end).collect())
        assert got == want
    raw.unpersist()


def test_revision_sizes(spark):
    releases = spark.createDataFrame(
        [("A", D(2024, 1, 1), D(2024, 2, 1), 100.0), ("A", D(2024, 1, 1), D(2024, 3, 1), 101.0),
         ("A", D(2024, 1, 1), D(2024, 4, 1), 99.5), ("B", D(2024, 1, 1), D(2024, 2, 1), 1.0)],
        "series_id string, observation_date date, realtime_start date, value double")
    rows = vintages.revision_sizes(releases).orderBy("realtime_start").collect()
    assert [(r["series_id"], r["first_value"], r["revision"], r["mean_abs_revision"]) for r in rows] == \
        [("A", 100.0, 1.0, 0.75), ("A", 100.0, -0.5, 0.75)]


def test_publication_delays(spark):
    old, new = TS(2024, 1, 1), TS(2024, 1, 9)
    schedule = spark.createDataFrame(
        [("A", D(2024, 1, 1), D(2024, 2, 1), old), ("A", D(2024, 1, 1), D(2024, 2, 5), new),
         ("A", D(2024, 2, 1), D(2024, 3, 1), old), ("A", D(2024, 3, 1), D(2024, 4, 1), old),
         ("A", D(2024, 4, 1), D(2024, 6, 1), old), ("A", D(2024, 5, 1), D(2024, 6, 1), old),
         ("A", D(2024, 5, 1), None, new), ("B", D(2024, 1, 1), D(2024, 2, 1), old)], schemas.RELEASE_SCHEDULE)
    published = spark.createDataFrame(
        [("A", D(2024, 1, 1), D(2024, 2, 4), TS(2024, 5, 1)), ("A", D(2024, 2, 1), D(2024, 3, 3), TS(2024, 5, 1))],
        "series_id string, period date, published_on date, fetched_at timestamp_ntz")
    rows = vintages.publication_delays(schedule, published).orderBy("series_id", "period").collect()
    assert [(r["series_id"], r["days_late"], r["status"]) for r in rows] == [
        ("A", -1, "on_time"), ("A", 2, "late"), ("A", None, "overdue"), ("A", None, "pending"), ("B", None, "pending")]


def test_resample_columns_keep_values_beside_a_missing_one(spark):
    df = spark.createDataFrame([(D(2024, 1, 2), "X", 1, None), (D(2024, 1, 9), "X", 3, 8)],
                               "day date, kind string, a long, b long")
    rows = rs.resample_columns(df, "day", ["a", "b"], ["kind"], "month", "mean").collect()
    assert [tuple(r) for r in rows] == [(D(2024, 1, 31), "X", 2.0, 8.0)]


def test_row_details(spark):
    row = spark.createDataFrame([(" Ab ", D(2024, 1, 2), TS(2024, 1, 2, 3, 4, 5), None)],
                                "a string, b date, c timestamp_ntz, d long")
    assert [tuple(r) for r in explore.row_details(row).collect()] == [
        ("a", " Ab "), ("b", "2024-01-02"), ("c", "2024-01-02 03:04:05.000000"), ("d", None)]


def test_volatility_is_exact_after_a_burst_and_needs_full_windows(spark):
    """A window of equal changes has no volatility, whatever came before; null changes leave a gap."""
    import statistics
    values = [1.0, 1e6, 3.0, 3.5, 4.0, 4.5, 5.0, 5.0, 7.0]
    day = dt.date(2024, 1, 1)
    rows = [(s, day + dt.timedelta(k), v, c) for s, c in (("A", "RATE"), ("B", "EQUITY"))
            for k, v in enumerate(values if s == "A" else [2.0, 4.0, -1.0, 2.0, 4.0, 8.0, 24.0])]
    market = spark.createDataFrame(rows, "series_id string, date date, value double, asset_class string")
    plan = spreads.realized_volatility(market, (3,))
    got = {(r["instrument"], (r["date"] - day).days): (r["realized_vol"], r["realized_vol_bp"]) for r in plan.collect()}
    changes = [b - a for a, b in zip(values, values[1:])]
    expected = {k: statistics.stdev(changes[k - 3:k]) * 252 ** 0.5 for k in range(3, 9)}
    assert sorted(got) == [("A", k) for k in expected] + [("B", 6)]
    for k, vol in expected.items():
        assert got["A", k] == pytest.approx((vol, vol * 100), rel=1e-9)
    assert got["A", 5][0] == 0.0 and got["B", 6][1] is None
    assert "stddev" not in plan._jdf.queryExecution().toString()
