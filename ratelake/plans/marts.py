"""Jobs over the stored tables: summaries, vintage views, staging and marts,
and the lake's data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake import schemas
from ratelake.functions.parsing import coerce_date, coerce_numeric
from ratelake.operators import models, panel, quality, vintages
from ratelake.operators.explore import sort_curve_rows
from ratelake.operators.incremental import full_reload_curve, full_reload_market, ingest_vintages
from ratelake.operators.reconcile import differences
from ratelake.plans.common import inputs, lake_dir
from ratelake.plans.stored import stored_curve_points, stored_indicators, stored_market, stored_yields
from ratelake.sources.inputs import active_series_catalog
from ratelake.sources.lake import LakeTable


def series_summary(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Row count, date range and value range of each stored market series."""
    return stored_market(spark, root, lake=lake).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))


def curve_summary(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Per stored curve point: rows (NULL yields included), dates and yield range in percent."""
    return stored_yields(spark, root, lake=lake).groupBy("curve_type", "tenor").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), (F.min("yield") * 100.0).alias("min_yield_pct"),
        (F.max("yield") * 100.0).alias("max_yield_pct"))


def revision_stats(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Per indicator: dates, revised dates, their share, stored rows per date."""
    return vintages.revision_stats(stored_indicators(spark, root, lake=lake))


def indicator_revision_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Every revision against the first print; rows fetched without a publication date don't count."""
    releases, catalog = inputs(spark, root, "release_fetches", "series_catalog")
    dated = releases.where(coerce_date("realtime_start").isNotNull())
    return vintages.revision_sizes(ingest_vintages(dated, catalog))


def late_publications(spark: SparkSession, root: str) -> DataFrame:
    """Whether each planned indicator period was published on time."""
    schedule, releases = inputs(spark, root, "release_schedule", "release_fetches")
    published = releases.select("series_id", coerce_date("date").alias("period"), "fetched_at",
                                coerce_date("realtime_start").alias("published_on"), coerce_numeric("value").alias("value"))
    return vintages.publication_delays(schedule, published.dropna(subset=["period", "published_on", "value"]))


def fetch_gap_report(spark: SparkSession, root: str, market: str = "US", lake: str | None = None) -> DataFrame:
    """Business days on which a stored market series has no value between its first and last date."""
    catalog, holidays = inputs(spark, root, "series_catalog", "market_holidays")
    return quality.missing_business_days(stored_market(spark, root, lake=lake), active_series_catalog(catalog, "market"),
                                         holidays.where(F.col("market") == F.lit(market)))


def close_vintages(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Each stored release with the end of its validity."""
    closed = vintages.close_vintages(stored_indicators(spark, root, lake=lake))
    return closed.select("series_id", "observation_date", "realtime_start", "realtime_end",
                         "value")


def point_in_time(spark: SparkSession, root: str, as_of: str = "2025-06-30", lake: str | None = None) -> DataFrame:
    """Each indicator's history as known on ``as_of``."""
    return vintages.point_in_time(stored_indicators(spark, root, lake=lake), as_of)


def point_in_time_panel(spark: SparkSession, root: str, first_month: str = "2025-01-01",
                        last_month: str = "2026-06-30", lake: str | None = None) -> DataFrame:
    """The history as known at every month end from ``first_month`` to ``last_month``."""
    closed = vintages.close_vintages(stored_indicators(spark, root, lake=lake))
    return vintages.point_in_time_panel(closed, first_month, last_month)


def asof_align(spark: SparkSession, root: str, start: str = "2025-01-01",
               end: str = "2026-10-31", lake: str | None = None) -> DataFrame:
    """Per weekday and indicator, the newest observation already published."""
    return vintages.asof_align(stored_indicators(spark, root, lake=lake), start, end)


def feature_panel(spark: SparkSession, root: str, start: str = "2025-01-01", end: str = "2026-10-31", lake: str | None = None) -> DataFrame:
    """Weekly model inputs without look-ahead: all series, curve points and positions as known each Friday."""
    (reports,) = inputs(spark, root, "position_reports")
    return panel.feature_panel(stored_indicators(spark, root, lake=lake), stored_market(spark, root, lake=lake), stored_curve_points(spark, root, lake=lake),
                               reports, start, end)


def reconcile_with_feed(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Values that the incremental load of the market and yields tables missed, or that the feed changed since."""
    quotes, catalog = inputs(spark, root, "quote_fetches", "series_catalog")
    key = ["series_id", "date"]
    market = differences(stored_market(spark, root, lake=lake), full_reload_market(quotes, catalog), key, "value")
    curve = differences(stored_yields(spark, root, lake=lake), full_reload_curve(quotes, catalog), key, "yield")
    return market.select(F.lit("market").alias("feed"), "*").unionByName(curve.select(F.lit("curve").alias("feed"), "*"))


def stage_indicators(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Staging view of the raw indicators."""
    return models.stage_indicators(stored_indicators(spark, root, lake=lake))


def flag_current(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Staged indicator rows flagged current when their validity has no end."""
    staged = models.stage_indicators(stored_indicators(spark, root, lake=lake))
    return models.flag_current(staged).select("series_id", "observation_date",
                                              "realtime_start", "realtime_end", "is_current")


def stage_yields(spark: SparkSession, root: str, asset_class: str = "TREASURY", lake: str | None = None) -> DataFrame:
    """Staging view of yields held in the market table for one asset class."""
    return models.stage_yields(stored_market(spark, root, lake=lake), asset_class)


FACT_INDICATORS = T.StructType([schemas.ECONOMIC_INDICATORS[c] for c in (
    "series_id", "observation_date", "value", "realtime_start", "realtime_end")]
    + [T.StructField("country", T.StringType())]
    + [schemas.ECONOMIC_INDICATORS[c] for c in ("indicator", "unit", "source", "frequency")]
    + [T.StructField("is_current", T.BooleanType()),
       T.StructField("_loaded_at", T.TimestampNTZType())])


def build_indicator_mart(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Publish the staging view, rebuild the indicator fact table, test its keys."""
    lake = lake_dir(spark, lake)
    raw = stored_indicators(spark, root, lake=lake)
    models.stage_indicators(raw).createOrReplaceTempView("stg_us_economic_indicators")
    fact = LakeTable(spark, f"{lake}/mart/fct_us_economic_indicators", FACT_INDICATORS)
    fact.replace(models.indicator_fact(raw),
                 sort_within=["series_id", "observation_date", "realtime_start"])
    stored = fact.read()
    failures = stored.agg(F.count_if(F.col("series_id").isNull()).alias("a"),
                          F.count_if(F.col("observation_date").isNull()).alias("b")).first()
    if failures["a"] or failures["b"]:
        raise ValueError("indicator fact table has NULL keys")
    return stored


FACT_MARKET = T.StructType([
    T.StructField(c, t) for c, t in (
        ("feed", T.StringType()), ("series_id", T.StringType()), ("date", T.DateType()),
        ("value", T.DoubleType()), ("indicator", T.StringType()),
        ("asset_class", T.StringType()), ("maturity", T.StringType()),
        ("tenor", T.StringType()), ("curve_type", T.StringType()),
        ("country", T.StringType()), ("source", T.StringType()),
        ("_loaded_at", T.TimestampNTZType()))])


def build_market_fact(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Rebuild the fact table of staged market and curve observations."""
    fact = LakeTable(spark, f"{lake_dir(spark, lake)}/mart/fct_market_data", FACT_MARKET)
    fact.replace(models.market_fact(stored_market(spark, root, lake=lake), stored_yields(spark, root, lake=lake)),
                 sort_within=["feed", "series_id", "date"])
    return fact.read()


TENORS = ["1M", "3M", "6M", "1Y", "2Y", "3Y", "5Y", "7Y", "10Y", "20Y", "30Y"]


def data_tests(market: DataFrame, indicators: DataFrame, asset_class: str = "TREASURY"):
    """The lake's twelve data tests as (test id, failing rows) pairs."""
    y = models.stage_yields(market, asset_class)
    e = models.stage_indicators(indicators)
    f = models.indicator_fact(indicators)
    nn, av = quality.not_null_failures, quality.accepted_values_failures
    return [
        ("Y.date.not_null", nn(y, "date")), ("Y.country.not_null", nn(y, "country")),
        ("Y.maturity.not_null", nn(y, "maturity")), ("Y.yield.not_null", nn(y, "yield")),
        ("Y.country.accepted_values", av(y, "country", ["US"])),
        ("Y.maturity.accepted_values", av(y, "maturity", TENORS)),
        ("E.series_id.not_null", nn(e, "series_id")),
        ("E.observation_date.not_null", nn(e, "observation_date")),
        ("E.country.not_null", nn(e, "country")),
        ("E.country.accepted_values", av(e, "country", ["US"])),
        ("F.series_id.not_null", nn(f, "series_id")),
        ("F.observation_date.not_null", nn(f, "observation_date")),
    ]


def store_failures(spark: SparkSession, market: DataFrame, indicators: DataFrame, folder: str,
                   asset_class: str = "TREASURY") -> list[tuple[str, int]]:
    """Run the twelve tests and store each one's failing rows in ``folder``; (test id, number of rows) for each."""
    results = []
    for test_id, failing in data_tests(market, indicators, asset_class):
        path = f"{folder}/{test_id.replace('.', '__')}"
        failing.write.mode("errorifexists").parquet(path)
        results.append((test_id, spark.read.parquet(path).count()))
    return results


def run_data_tests(spark: SparkSession, root: str, asset_class: str = "TREASURY",
                   lake: str | None = None) -> DataFrame:
    """Run the twelve tests, store each test's failing rows, report counts per test."""
    lake = lake_dir(spark, lake)
    # Both inputs feed twelve tests: materialise them once in the shared folder.
    market = stored_market(spark, root, lake=lake).checkpoint()
    indicators = stored_indicators(spark, root, lake=lake).checkpoint()
    results = store_failures(spark, market, indicators, f"{lake}/tests", asset_class)
    out = spark.createDataFrame(results, "test_id string, failures bigint")
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def sort_series(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Stored curve rows by date, tenor length, curve type and series id."""
    rows = sort_curve_rows(stored_yields(spark, root, lake=lake))
    return rows.select("series_id", "date", "tenor", "yield", "curve_type")


__all__ = ["series_summary", "curve_summary", "revision_stats", "close_vintages",
           "point_in_time", "point_in_time_panel", "asof_align", "stage_indicators",
           "flag_current", "stage_yields", "build_indicator_mart", "build_market_fact",
           "run_data_tests", "sort_series", "feature_panel", "reconcile_with_feed"]
