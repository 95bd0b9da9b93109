"""Readers of the raw inputs, always with their declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake import schemas
from ratelake.functions.parsing import coerce_date, is_active

CATALOG_ATTRIBUTES = ["feed", "indicator", "asset_class", "maturity", "tenor", "curve_type",
                      "frequency", "unit", "category", "subcategory"]


def input_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw input table below ``root`` with its explicit schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(input_path(root, name))


def table_scan(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet table, all columns or only the listed ones (pruned at the scan)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def latest_catalog_rows(catalog: DataFrame) -> DataFrame:
    """Per series_id the catalog line with the largest line_no.

    One grouped aggregate with partial aggregation; the catalog grows with the
    number of series, never with the number of observations.
    """
    cols = [c for c in catalog.columns if c != "series_id"]
    latest = F.max_by(F.struct(*cols), F.col("line_no")).alias("row")
    return catalog.groupBy("series_id").agg(latest).select("series_id", "row.*")


def active_series_catalog(catalog: DataFrame, feed: str | None = None) -> DataFrame:
    """The active series list: last line wins, then only active series remain.

    An inactive last line removes a series even if an earlier line was active.
    With ``feed`` only series of that feed are returned.
    """
    latest = latest_catalog_rows(catalog).where(is_active("active"))
    if feed is not None:
        latest = latest.where(F.col("feed") == F.lit(feed))
    return latest.drop("active")


def series_scan(quotes: DataFrame, end: dt.date | str, start: str = "1800-01-01") -> DataFrame:
    """Each series' observations between two dates, as the feed now reports them.

    Per (series_id, date) the text of the latest fetch holding that date;
    within that fetch the greater text wins, NULL lowest.
    """
    rows = (quotes.select("series_id", "fetched_at", "value", coerce_date("date").alias("date"))
            .where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))))
    latest = F.max(F.struct("fetched_at", "value")).alias("latest")
    return (rows.groupBy("series_id", "date").agg(latest)
            .select("series_id", "date", F.col("latest.value").alias("value")))


def _releases(releases: DataFrame) -> DataFrame:
    return (releases.select("series_id", "fetched_at", "value",
                            coerce_date("date").alias("observation_date"),
                            coerce_date("realtime_start").alias("realtime_start"))
            .where(F.col("observation_date").isNotNull() & F.col("realtime_start").isNotNull()))


def _latest_release_text(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("fetched_at", "value")).alias("latest")
    return (rows.groupBy("series_id", "observation_date", "realtime_start").agg(latest)
            .select("series_id", "observation_date", "realtime_start",
                    F.col("latest.value").alias("value")))


def vintage_scan(releases: DataFrame, start: str | None = None) -> DataFrame:
    """Every release of every observation, from an optional first observation date.

    Rows need real observation and publication dates; per release the text of
    the latest fetch holding it, the greater text within that fetch.
    """
    rows = _releases(releases)
    if start is not None:
        rows = rows.where(F.col("observation_date") >= F.lit(start).cast("date"))
    return _latest_release_text(rows)


def vintage_scan_as_of(releases: DataFrame, start: str, end: str) -> DataFrame:
    """All releases published by ``end`` of observations from ``start`` to ``end``.

    The filter on the publication date comes before the per-release choice, so
    releases published after ``end`` can never change the result.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    rows = _releases(releases).where(F.col("observation_date").between(lo, hi)
                                     & (F.col("realtime_start") <= hi))
    return _latest_release_text(rows)
