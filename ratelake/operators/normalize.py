"""Typing of fetched rows: market values, curve yields and indicator releases.

Catalog attributes come from a join with the active catalog. The catalog
grows with the number of series only; Spark broadcasts it when its measured
size is under the broadcast threshold and falls back to a shuffle join
otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.functions.parsing import coerce_date, coerce_numeric
from ratelake.sources.inputs import CATALOG_ATTRIBUTES, active_series_catalog

# Label of the public statistics feed stamped on every fetched row.
FEED_SOURCE = "FRED"


def load_time_col(load_time: dt.datetime | None) -> Column:
    """The run's load time as a timestamp without time zone."""
    if load_time is None:
        return F.localtimestamp()
    return F.lit(load_time).cast("timestamp_ntz")


def attach_series_metadata(fetches: DataFrame, catalog: DataFrame,
                           feed: str | None = None,
                           attributes: list[str] | None = None) -> DataFrame:
    """Fetched rows with catalog attributes; rows of inactive or unlisted series drop.

    Fetched columns are unchanged and repeated rows stay repeated.
    """
    attributes = attributes or ["feed", "indicator", "asset_class", "maturity", "tenor",
                                "curve_type"]
    active = active_series_catalog(catalog, feed).select("series_id", *attributes)
    return fetches.join(active, "series_id", "inner").select(*fetches.columns, *attributes)


def typed_quotes(quotes: DataFrame, catalog: DataFrame, feed: str) -> DataFrame:
    """Fetched quotes of active series of one feed, with parsed date and number.

    Keeps every row (parsed columns may be NULL) together with run_id and
    fetched_at, so callers can apply their own rules and count rejects.
    """
    attrs = ["indicator", "asset_class", "maturity"] if feed == "market" else \
        ["indicator", "tenor", "curve_type"]
    rows = attach_series_metadata(quotes, catalog, feed, attrs)
    return rows.select("run_id", "series_id", "fetched_at", *attrs,
                       F.col("date").alias("date_text"), F.col("value").alias("value_text"),
                       coerce_date("date").alias("date"),
                       coerce_numeric("value").alias("number"))


def normalize_market(quotes: DataFrame, catalog: DataFrame,
                     load_time: dt.datetime | None = None) -> DataFrame:
    """Typed market rows: real dates and numeric values only, in the source's own scale."""
    rows = typed_quotes(quotes, catalog, "market")
    return (rows.where(F.col("date").isNotNull() & F.col("number").isNotNull())
            .select("series_id", "date", F.col("number").alias("value"), "indicator",
                    "asset_class", "maturity", F.lit(FEED_SOURCE).alias("source"),
                    load_time_col(load_time).alias("_loaded_at")))


def normalize_curve(quotes: DataFrame, catalog: DataFrame,
                    load_time: dt.datetime | None = None) -> DataFrame:
    """Typed curve rows in decimal; rows with a missing value keep a NULL yield."""
    rows = typed_quotes(quotes, catalog, "curve")
    return (rows.where(F.col("date").isNotNull())
            .select("series_id", "date", "tenor", (F.col("number") / 100.0).alias("yield"),
                    "indicator", "curve_type", F.lit(None).cast("double").alias("bid"),
                    F.lit(None).cast("double").alias("ask"), F.lit(FEED_SOURCE).alias("source"),
                    load_time_col(load_time).alias("_loaded_at")))


def rejected_dates(quotes: DataFrame, catalog: DataFrame, feed: str) -> DataFrame:
    """Per series of a feed, the number of fetched rows dropped for an invalid date.

    Identical rows count once; series without such rows are absent.
    """
    invalid = quotes.where(coerce_date("date").isNull()).distinct()
    active = active_series_catalog(catalog, feed).select("series_id")
    return invalid.join(active, "series_id").groupBy("series_id").agg(F.count("*").alias("rejected_rows"))


VINTAGE_ATTRIBUTES = ["category", "subcategory", "indicator", "unit", "frequency"]


def typed_releases(releases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fetched releases of active indicator series with parsed dates and number.

    A missing or invalid publication date defaults to the observation date;
    a missing or invalid end defaults to the publication date.
    """
    rows = attach_series_metadata(releases, catalog, "indicator", VINTAGE_ATTRIBUTES)
    obs = coerce_date("date")
    start = F.coalesce(coerce_date("realtime_start"), obs)
    end = F.coalesce(coerce_date("realtime_end"), start)
    return rows.select("run_id", "series_id", "fetched_at", *VINTAGE_ATTRIBUTES,
                       obs.alias("observation_date"), coerce_numeric("value").alias("value"),
                       start.alias("realtime_start"), end.alias("realtime_end"))


def normalize_vintages(releases: DataFrame, catalog: DataFrame,
                       load_time: dt.datetime | None = None) -> DataFrame:
    """Typed indicator releases with default validity dates; non-numbers drop."""
    rows = typed_releases(releases, catalog)
    return (rows.where(F.col("observation_date").isNotNull() & F.col("value").isNotNull())
            .select("series_id", "category", "subcategory", "observation_date", "value",
                    "realtime_start", "realtime_end", "indicator", "unit", "frequency",
                    F.lit(FEED_SOURCE).alias("source"),
                    load_time_col(load_time).alias("_loaded_at")))


def audit_columns(df: DataFrame, load_time: dt.datetime | None = None,
                  source: str | None = None, country: str | None = None) -> DataFrame:
    """Add ``_loaded_at``, and ``source`` and ``country`` when given."""
    extra = {"_loaded_at": load_time_col(load_time)}
    if source is not None:
        extra["source"] = F.lit(source)
    if country is not None:
        extra["country"] = F.lit(country)
    return df.withColumns(extra)


__all__ = ["FEED_SOURCE", "CATALOG_ATTRIBUTES", "attach_series_metadata", "normalize_market",
           "normalize_curve", "normalize_vintages", "rejected_dates", "typed_quotes",
           "typed_releases", "audit_columns", "load_time_col"]
