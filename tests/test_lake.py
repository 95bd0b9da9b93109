"""Properties of written state: commits, restarts, replays and sinks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake import schemas
from ratelake.operators import incremental as inc
from ratelake.plans import scans, setup
from ratelake.plans.common import lake_table
from ratelake.sources.inputs import active_series_catalog, read_input
from ratelake.sources.lake import LakeTable
from ratelake.sources.sinks import write_single_csv
from ratelake.streaming import jobs


def _rows(df):
    """Rows as sortable text, so NULLs and NaNs compare equal to themselves."""
    return sorted(repr(tuple(r)) for r in df.collect())


def test_uncommitted_write_is_invisible(spark, lake):
    table = LakeTable(spark, f"{lake}/t", schemas.SWAP_QUOTES, ["curve_type"])
    quotes = spark.createDataFrame(
        [(dt.date(2024, 1, 2), "2Y", 0.04, "A", "MID", "s", dt.datetime(2024, 1, 2))],
        schemas.SWAP_QUOTES)
    table.append(quotes, batch_id="b1")
    # A write that stopped before its commit: files exist, no log entry.
    quotes.write.partitionBy("curve_type").parquet(f"{table.data_path}/attempt=torn")
    assert table.read().count() == 1
    assert not table.append(quotes, batch_id="b1")
    assert table.read().count() == 1
    table.replace(quotes.limit(0))
    assert table.read().count() == 0 and table.exists()


def test_conform_rejects_undeclared_and_fills_missing(spark, lake):
    table = LakeTable(spark, f"{lake}/m", schemas.MARKET_DATA, ["asset_class"])
    batch = spark.createDataFrame([("A", dt.date(2024, 1, 1), 1.0)],
                                  "series_id string, date date, value double")
    table.append(batch)
    row = table.read().first()
    assert row["source"] is None and row["_loaded_at"] is None and row["asset_class"] is None
    with pytest.raises(ValueError):
        table.append(batch.withColumn("extra", F.lit(1)))


def test_upsert_merge_twice_changes_nothing(spark, small):
    swaps = read_input(spark, small, "swap_quotes")
    t = F.lit(scans.SWAP_MERGE_CUTOFF).cast("timestamp_ntz")
    old, new = swaps.where(F.col("_loaded_at") < t), swaps.where(F.col("_loaded_at") >= t)
    once = scans.merge_swap_quotes(old, new)
    twice = scans.merge_swap_quotes(once, new)
    assert _rows(once) == _rows(twice)
    keys = once.groupBy(*scans.SWAP_KEY).count()
    assert keys.where("count > 1").count() == 0


def test_one_batch_can_be_read_alone(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path / "t"), T.StructType.fromDDL("k string, n int"), ["k"])
    for name, rows in (("a", [("x", 1), ("y", 2)]), ("b", [("x", 3)])):
        table.append(spark.createDataFrame(rows, "k string, n int"), batch_id=name)
    assert _rows(table.read_batch("b")) == [repr(("x", 3))] and table.read_batch("c").count() == 0


def test_full_reload_of_yields_applies_corrections(spark, lake):
    # Made-up fetches: a yield is corrected, then another one is withdrawn.
    catalog = spark.createDataFrame([("Y", 1, "curve", "ten years", "10Y", "GOV", "true")],
                                    "series_id string, line_no long, feed string, indicator string, tenor string, "
                                    "curve_type string, active string")
    catalog = catalog.select("*", *[F.lit(None).cast("string").alias(c) for c in schemas.SERIES_CATALOG.fieldNames()
                                    if c not in catalog.columns])
    first, second = dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 6)
    quotes = spark.createDataFrame([(1, "Y", "2024-01-02", "4.20", first), (1, "Y", "2024-01-03", "4.30", first),
                                    (2, "Y", "2024-01-02", "4.25", second), (2, "Y", "2024-01-03", ".", second)],
                                   schemas.QUOTE_FETCHES)
    found = {r["date"].day: r["yield"] for r in inc.full_reload_curve(quotes, catalog).collect()}
    assert found == {2: pytest.approx(0.0425), 3: None}


def test_swap_merge_is_order_independent(spark, small):
    swaps = read_input(spark, small, "swap_quotes")
    a = swaps.where(F.col("tenor").isin("1Y", "2Y", "5Y"))
    b = swaps.where(~F.col("tenor").isin("1Y", "2Y", "5Y") | F.col("tenor").isNull())
    ab = jobs.merge_latest(jobs.merge_latest(None, a), b)
    ba = jobs.merge_latest(jobs.merge_latest(None, b), a)
    assert _rows(ab) == _rows(ba)


def test_csv_round_trip_exact(spark, tmp_path):
    # Made-up rows with text that needs quoting.
    rows = [("A,1", dt.date(2024, 1, 2), 0.1 + 0.2, 'say "hi"', "RATE", ""),
            ("B", dt.date(2024, 1, 1), 1e-17, "line\nbreak", None, " 1M ")]
    df = spark.createDataFrame(rows, "series_id string, date date, value double, "
                                     "indicator string, asset_class string, maturity string")
    back = write_single_csv(spark, df, ["date", "series_id"], str(tmp_path / "out")).collect()
    assert [r["series_id"] for r in back] == ["B", "A,1"]
    assert back[1]["value"] == 0.1 + 0.2 and back[0]["value"] == 1e-17
    assert back[1]["indicator"] == 'say "hi"' and back[0]["indicator"] == "line\nbreak"
    assert (back[1]["maturity"], back[0]["maturity"], back[0]["asset_class"]) == ("", " 1M ", None)
    files = [f for f in os.listdir(tmp_path / "out") if f.endswith(".csv")]
    assert len(files) == 1


def test_initialize_lake_rerun_reports_nothing_created(spark, small, lake):
    first = setup.initialize_lake(spark, small, lake=lake).collect()
    assert all(r["created"] for r in first)
    again = setup.initialize_lake(spark, small, lake=lake).collect()
    assert not any(r["created"] for r in again)
    over = setup.initialize_lake(spark, small, mode="overwrite", lake=lake).collect()
    assert all(r["created"] for r in over)
    market = lake_table(spark, lake, "us_market_data")
    assert market.read().count() == 0
    assert os.listdir(f"{lake}/raw/us_market_data/_marks")
    assert lake_table(spark, lake, "date_dimension", "ref").read().count() == 11_323


def test_stored_marks_follow_commits(spark, small, lake):
    table = lake_table(spark, lake, "us_market_data")
    assert table.stored_marks() is None
    quotes = read_input(spark, small, "quote_fetches")
    catalog = read_input(spark, small, "series_catalog")
    from ratelake.operators import incremental as inc
    for lo, hi in [("2000-01-01", "2026-08-14"), ("2026-08-14", "2030-01-01")]:
        part = quotes.where(F.col("fetched_at").between(F.lit(lo).cast("timestamp_ntz"),
                                                        F.lit(hi).cast("timestamp_ntz")))
        table.append(inc.ingest_market(part, catalog, stored_marks=table.stored_marks()))
        from_data = table.read().groupBy("series_id").agg(F.max("date").alias("_stored"))
        assert _rows(table.stored_marks()) == _rows(from_data)
    # A table created without summaries falls back to its rows.
    bare = LakeTable(spark, table.path, schemas.MARKET_DATA, ["asset_class"])
    bare.append(table.read().limit(3))
    assert _rows(table.stored_marks()) == _rows(
        table.read().groupBy("series_id").agg(F.max("date").alias("_stored")))


def test_seed_load_by_position(spark, tmp_path):
    from ratelake.sources.seeds import seed_load
    from pyspark.sql import types as T
    # Made-up seed rows; the header names differ from the declared columns.
    sources = tmp_path / "sources.csv"
    sources.write_text("source_code,source_name,source_type,priority,api_url,contact_email,"
                       "is_active\nFRED,Federal data,API,1,https://x,a@b,TRUE\n"
                       "TSY,Treasury,FILE,2,,,true\n")
    declared = T.StructType([T.StructField(n, t) for n, t in [
        ("source_code", T.StringType()), ("source_name", T.StringType()),
        ("source_type", T.StringType()), ("reliability_tier", T.IntegerType()),
        ("api_endpoint", T.StringType()), ("contact_info", T.StringType()),
        ("is_active", T.BooleanType())]])
    table = LakeTable(spark, str(tmp_path / "ref_sources"), declared)
    rows = sorted(tuple(r) for r in seed_load(spark, str(sources), table).collect())
    assert rows == [("FRED", "Federal data", "API", 1, "https://x", "a@b", True),
                    ("TSY", "Treasury", "FILE", 2, None, None, True)]
    seed_load(spark, str(sources), table)
    assert table.read().count() == 2
    stamped = LakeTable(spark, str(tmp_path / "stamped"),
                        T.StructType(declared.fields + [T.StructField("_loaded_at",
                                                                      T.TimestampNTZType())]))
    when = dt.datetime(2026, 1, 2, 3, 4, 5)
    assert {r["_loaded_at"] for r in seed_load(spark, str(sources), stamped, when).collect()} \
        == {when}
    short = tmp_path / "short.csv"
    short.write_text("a,b\n1,2\n")
    with pytest.raises(ValueError):
        seed_load(spark, str(short), table)


@pytest.mark.parametrize("text, whole", [('plain, "quoted"', False), ("two\nlines", True), ("two\rlines", True)])
def test_exported_csv_is_read_back_in_parts(spark, tmp_path, text, whole):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 7 == 0, F.lit(text)).when(F.col("id") % 7 == 1, "").alias("name"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        back = write_single_csv(spark, rows, ["id"], str(tmp_path / "csv"))
        assert back.collect() == rows.collect()
        assert (back.rdd.getNumPartitions() == 1) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
