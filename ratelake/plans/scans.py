"""Jobs over the raw inputs: scans, parsing, normalisation, incremental
filters, merges and sinks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions.parsing import coerce_date as parse_date
from ratelake.functions.parsing import coerce_numeric as parse_number
from ratelake.functions.parsing import nan_to_null
from ratelake.operators import incremental as inc
from ratelake.operators import normalize as norm
from ratelake.plans.common import CUTOFF, LOAD_TIME, inputs, lake_dir
from ratelake.plans.ingest import record_rejects
from ratelake.plans.stored import stored_market
from ratelake.sources import inputs as src
from ratelake.sources.sinks import declared_table, write_single_csv

CATALOG_COLUMNS = ["series_id", "line_no", "feed", "indicator", "asset_class", "maturity", "tenor",
                   "curve_type", "frequency", "unit", "category", "subcategory"]


def series_scan(spark: SparkSession, root: str, start: str = "1800-01-01",
                end: str | None = None, today: dt.date = LOAD_TIME.date()) -> DataFrame:
    """Every series' observations from ``start`` to ``end`` (``today`` if not given), as the feed now reports them."""
    (quotes,) = inputs(spark, root, "quote_fetches")
    return src.series_scan(quotes, end or today, start)


def vintage_scan(spark: SparkSession, root: str, start: str | None = None) -> DataFrame:
    """Every release of every indicator observation, from an optional first date."""
    (releases,) = inputs(spark, root, "release_fetches")
    return src.vintage_scan(releases, start)


def vintage_scan_as_of(spark: SparkSession, root: str, start: str = "2020-01-01",
                       end: str = "2025-12-31") -> DataFrame:
    """Releases published by ``end`` for observations from ``start`` to ``end``."""
    (releases,) = inputs(spark, root, "release_fetches")
    return src.vintage_scan_as_of(releases, start, end)


def active_series_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The series list: last line wins, only active series remain."""
    (catalog,) = inputs(spark, root, "series_catalog")
    return src.active_series_catalog(catalog).select(*CATALOG_COLUMNS)


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct value text of the fetch logs with the number it parses to."""
    quotes, releases = inputs(spark, root, "quote_fetches", "release_fetches")
    texts = quotes.select("value").unionByName(releases.select("value"))
    texts = texts.where(F.col("value").isNotNull()).distinct()
    return texts.select("value", parse_number("value").alias("parsed"))


def coerce_date(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct date text of the fetch logs with the date it parses to."""
    quotes, releases = inputs(spark, root, "quote_fetches", "release_fetches")
    texts = (quotes.select(F.col("date").alias("text"))
             .unionByName(releases.select(F.col("date").alias("text")))
             .unionByName(releases.select(F.col("realtime_start").alias("text"))))
    texts = texts.where(F.col("text").isNotNull()).distinct()
    return texts.select("text", parse_date("text").alias("parsed"))


def attach_series_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Fetched quotes with the attributes of their active catalog series."""
    quotes, catalog = inputs(spark, root, "quote_fetches", "series_catalog")
    return norm.attach_series_metadata(quotes, catalog)


def normalize_market(spark: SparkSession, root: str, load_time: dt.datetime = LOAD_TIME,
                     lake: str | None = None) -> DataFrame:
    """Typed market rows with series attributes; non-numbers dropped.

    Rows dropped for an invalid date are counted per series in the lake's table of rejects.
    """
    quotes, catalog = inputs(spark, root, "quote_fetches", "series_catalog")
    record_rejects(spark, quotes, catalog, "market", lake_dir(spark, lake), "us_market_data", load_time)
    return norm.normalize_market(quotes, catalog, load_time)


def normalize_curve(spark: SparkSession, root: str,
                    load_time: dt.datetime = LOAD_TIME) -> DataFrame:
    """Typed decimal curve rows; missing values stay as NULL yields."""
    quotes, catalog = inputs(spark, root, "quote_fetches", "series_catalog")
    return norm.normalize_curve(quotes, catalog, load_time)


def normalize_vintages(spark: SparkSession, root: str,
                       load_time: dt.datetime = LOAD_TIME) -> DataFrame:
    """Typed indicator releases with default validity dates."""
    releases, catalog = inputs(spark, root, "release_fetches", "series_catalog")
    return norm.normalize_vintages(releases, catalog, load_time)


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid, numeric observation date per fetched series, with row counts."""
    (quotes,) = inputs(spark, root, "quote_fetches")
    return inc.fetched_marks(quotes)


def _split(df: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    t = F.lit(cutoff).cast("timestamp_ntz")
    return df.where(F.col("fetched_at") < t), df.where(F.col("fetched_at") >= t)


def incremental_by_series(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF,
                          load_time: dt.datetime = LOAD_TIME) -> DataFrame:
    """New market rows (fetches from ``cutoff``) later than what is stored before it."""
    quotes, catalog = inputs(spark, root, "quote_fetches", "series_catalog")
    before, after = _split(quotes, cutoff)
    stored = inc.ingest_market(before, catalog, load_time)
    batch = norm.normalize_market(after, catalog, load_time)
    return inc.incremental_by_series(batch, stored)


def incremental_by_curve_point(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF,
                               load_time: dt.datetime = LOAD_TIME) -> DataFrame:
    """New curve rows later than what is stored for their tenor and curve type."""
    quotes, catalog = inputs(spark, root, "quote_fetches", "series_catalog")
    before, after = _split(quotes, cutoff)
    stored = inc.ingest_curve(before, catalog, load_time)
    batch = norm.normalize_curve(after, catalog, load_time)
    return inc.incremental_by_curve_point(batch, stored)


SWAP_KEY = ["date", "tenor", "curve_type", "quote_type"]
SWAP_MERGE_CUTOFF = dt.datetime(2026, 10, 25, 0, 0, 0)


def latest_per_key(df: DataFrame, keys: Sequence[str] = SWAP_KEY) -> DataFrame:
    """One row per key: latest _loaded_at, then greatest source, then greatest rate.

    NaN rates rank above numbers and NULL lowest, as Spark orders doubles.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.max(F.struct("_loaded_at", "source", "rate", *[c for c in others if c not in
                                                             ("_loaded_at", "source", "rate")]))
    return (df.groupBy(*keys).agg(best.alias("_b"))
            .select(*keys, *[F.col(f"_b.{c}").alias(c) for c in others])
            .select(*df.columns))


def merge_swap_quotes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Keep the latest row per key on each side; new rows replace stored keys."""
    return inc.upsert_by_key(latest_per_key(stored), latest_per_key(new), SWAP_KEY)


def upsert_by_key(spark: SparkSession, root: str, cutoff: dt.datetime = SWAP_MERGE_CUTOFF,
                  lake: str | None = None) -> DataFrame:
    """Merge swap quotes loaded from ``cutoff`` into those loaded before it.

    The merged table is written to a new attempt and readers switch to it in
    one commit; merging the same batch again changes nothing.
    """
    from ratelake.sources.lake import LakeTable
    from ratelake import schemas
    (swaps,) = inputs(spark, root, "swap_quotes")
    t = F.lit(cutoff).cast("timestamp_ntz")
    table = LakeTable(spark, f"{lake_dir(spark, lake)}/raw/current_swap_quotes",
                      schemas.SWAP_QUOTES, ["curve_type"])
    table.replace(latest_per_key(swaps.where(F.col("_loaded_at") < t)))
    merged = merge_swap_quotes(table.read(), swaps.where(F.col("_loaded_at") >= t))
    table.replace(merged)
    return table.read()


def append_sink(spark: SparkSession, root: str, load_time: dt.datetime = LOAD_TIME,
                lake: str | None = None) -> DataFrame:
    """Append a partial batch (six market columns) to the declared market table."""
    quotes, catalog, specs = inputs(spark, root, "quote_fetches", "series_catalog", "table_specs")
    table = declared_table(spark, specs, "raw", "us_market_data", lake_dir(spark, lake))
    table.create("ignore")
    batch = norm.normalize_market(quotes, catalog, load_time).select(
        "series_id", "date", "value", "indicator", "asset_class", "maturity")
    table.append(batch)
    return table.read()


def declared_table_write(spark: SparkSession, root: str, mode: str = "overwrite",
                         lake: str | None = None) -> DataFrame:
    """Write swap quotes into the declared swap-rate table (NaN rates to NULL)."""
    swaps, specs = inputs(spark, root, "swap_quotes", "table_specs")
    table = declared_table(spark, specs, "raw", "us_swap_rates", lake_dir(spark, lake))
    table.write(swaps.withColumn("rate", nan_to_null("rate")), mode)
    return table.read()


CSV_COLUMNS = ["series_id", "date", "value", "indicator", "asset_class", "maturity"]


def csv_export(spark: SparkSession, root: str, series: Sequence[str] = ("RTONX", "SP000004"),
               out_dir: str | None = None) -> DataFrame:
    """Export chosen stored market series as one CSV file (header, time order); read back."""
    rows = stored_market(spark, root).where(F.col("series_id").isin(list(series)))
    path = out_dir or f"{lake_dir(spark, None)}/export/market_series_csv"
    return write_single_csv(spark, rows.select(*CSV_COLUMNS), ["date", "series_id"], path)
