"""Incremental loading: fetches applied in time order against per-key marks.

Applying fetches one by one, each appending only dates after its key's
stored mark, stores a date exactly when no later date of that key was fetched
before it. So the fetch log is read once and reduced to the first fetch of each
date, and a running minimum from the latest date back finds the dates to keep.
No series is looped over, and a hot series that is polled all day shrinks to
one row per date before it meets in one window partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.parsing import coerce_date, coerce_numeric
from ratelake.operators.normalize import (FEED_SOURCE, VINTAGE_ATTRIBUTES, load_time_col,
                                          typed_quotes, typed_releases)
from ratelake.sources.inputs import active_series_catalog


def high_water_marks(df: DataFrame, keys: list[str], date_col: str = "date") -> DataFrame:
    """Latest stored date per key, with the number of rows behind it."""
    return df.groupBy(*keys).agg(F.max(date_col).alias("last_date"),
                                 F.count(F.lit(1)).alias("row_count"))


def fetched_marks(quotes: DataFrame) -> DataFrame:
    """Latest valid, numeric observation date per series over all fetches."""
    rows = quotes.select("series_id", coerce_date("date").alias("date"),
                         coerce_numeric("value").alias("number"))
    usable = rows.where(F.col("date").isNotNull() & F.col("number").isNotNull())
    return high_water_marks(usable, ["series_id"])


def keep_after_marks(batch: DataFrame, stored: DataFrame, keys: list[str],
                     date_col: str = "date") -> DataFrame:
    """Rows of a batch strictly later than the stored mark of their key.

    Keys with nothing stored keep all their rows. Earlier gaps are never back
    filled and changed values of stored dates are never applied.
    """
    marks = stored.groupBy(*keys).agg(F.max(date_col).alias("_mark"))
    cond = [batch[k].eqNullSafe(marks[k]) for k in keys]
    joined = batch.join(marks, cond, "left")
    return (joined.where(F.col("_mark").isNull() | (batch[date_col] > F.col("_mark")))
            .select(*[batch[c] for c in batch.columns]))


def incremental_by_series(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """New market rows later than what is stored for their series."""
    return keep_after_marks(batch, stored, ["series_id"])


def incremental_by_curve_point(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """New curve rows later than what is stored for their tenor and curve type.

    Stored rows with a NULL yield still move the mark.
    """
    return keep_after_marks(batch, stored, ["tenor", "curve_type"])


def apply_fetches_in_order(rows: DataFrame, mark_keys: list[str],
                           stored_marks: DataFrame | None = None) -> DataFrame:
    """What the fetches append when they apply in ``fetched_at`` order, one row per mark key and date.

    ``rows`` holds series_id, fetched_at, date, number and the mark key columns; rows without a date
    are left out. A fetch appends its dates later than the mark before it: the largest date of all
    earlier fetches of its mark key, or of the stored table when ``stored_marks`` (mark key,
    ``_stored``) is given. Where a fetch holds a date repeatedly the larger number is kept, a missing
    one only when there is no other.
    """
    if stored_marks is not None:
        cond = [rows[k].eqNullSafe(stored_marks[k]) for k in mark_keys]
        rows = (rows.join(stored_marks, cond, "left")
                .where(F.col("_stored").isNull() | (rows["date"] > F.col("_stored")))
                .select(*[rows[c] for c in rows.columns]))
    delivery = F.struct("fetched_at", F.isnull("number").alias("missing"), (-F.col("number")).alias("negative"))
    keys = ["series_id", "date", *[k for k in mark_keys if k != "series_id"]]
    # Rows without a date go after the aggregate, since a filter before it would parse every text twice.
    first = (rows.groupBy(*keys).agg(F.min(F.when(F.col("date").isNotNull(), delivery)).alias("first"))
             .where(F.col("first").isNotNull())
             .select(*keys, F.col("first.fetched_at").alias("fetched_at"), (-F.col("first.negative")).alias("number")))
    # A range includes all series of the mark key that have the same date.
    from_latest = (Window.partitionBy(*mark_keys).orderBy(F.desc("date"))
                   .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    fetch = F.struct("fetched_at", "series_id")
    return first.withColumn("_earliest", F.min(fetch).over(from_latest)).where(fetch == F.col("_earliest")).drop("_earliest")


def market_quotes(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every usable market row as fetched, repeated ones included."""
    return market_rows(quotes, catalog).where(F.col("date").isNotNull())


def market_rows(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Market rows as fetched; those without a real date or a number have a NULL date."""
    rows = typed_quotes(quotes, catalog, "market")
    return rows.select("series_id", "fetched_at", F.when(F.col("number").isNotNull(), F.col("date")).alias("date"), "number")


def curve_rows(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Curve rows as fetched, repeated ones and those without a real date included."""
    return typed_quotes(quotes, catalog, "curve").select("series_id", "tenor", "curve_type", "fetched_at", "date", "number")


def latest_fetched(rows: DataFrame) -> DataFrame:
    """Per series and date the number in the latest fetch that holds the date; the larger one within that fetch."""
    return (rows.groupBy("series_id", "date").agg(F.max(F.when(F.col("date").isNotNull(), F.struct("fetched_at", "number"))).alias("latest"))
            .where(F.col("latest").isNotNull()).select("series_id", "date", F.col("latest.number").alias("number")))


def market_output(appended: DataFrame, catalog: DataFrame,
                  load_time: dt.datetime | None) -> DataFrame:
    """Market rows as the market table stores them, with their catalog attributes."""
    attrs = active_series_catalog(catalog, "market").select(
        "series_id", "indicator", "asset_class", "maturity")
    return (appended.join(attrs, "series_id")
            .select("series_id", "date", "value", "indicator", "asset_class", "maturity",
                    F.lit(FEED_SOURCE).alias("source"),
                    load_time_col(load_time).alias("_loaded_at")))


def ingest_market(quotes: DataFrame, catalog: DataFrame, load_time: dt.datetime | None = None,
                  stored: DataFrame | None = None,
                  stored_marks: DataFrame | None = None) -> DataFrame:
    """Market rows that an incremental load appends, one per (series_id, date).

    The marks start from ``stored_marks`` (series_id, ``_stored``) when given,
    else from the latest dates of the ``stored`` table.
    """
    if stored_marks is None and stored is not None:
        stored_marks = stored.groupBy("series_id").agg(F.max("date").alias("_stored"))
    appended = apply_fetches_in_order(market_rows(quotes, catalog), ["series_id"], stored_marks)
    return market_output(appended.withColumnRenamed("number", "value"), catalog, load_time)


def _curve_output(appended: DataFrame, catalog: DataFrame,
                  load_time: dt.datetime | None) -> DataFrame:
    attrs = active_series_catalog(catalog, "curve").select(
        "series_id", "indicator", "tenor", "curve_type")
    return (appended.join(attrs, "series_id")
            .select("series_id", "date", "tenor", "yield", "indicator", "curve_type",
                    F.lit(None).cast("double").alias("bid"),
                    F.lit(None).cast("double").alias("ask"),
                    F.lit(FEED_SOURCE).alias("source"),
                    load_time_col(load_time).alias("_loaded_at")))


def ingest_curve(quotes: DataFrame, catalog: DataFrame, load_time: dt.datetime | None = None,
                 stored: DataFrame | None = None,
                 stored_marks: DataFrame | None = None) -> DataFrame:
    """Curve rows an incremental load appends; marks are per (tenor, curve_type)."""
    if stored_marks is None and stored is not None:
        stored_marks = stored.groupBy("tenor", "curve_type").agg(F.max("date").alias("_stored"))
    appended = apply_fetches_in_order(curve_rows(quotes, catalog), ["tenor", "curve_type"], stored_marks)
    return _curve_output(appended.select("series_id", "date", (F.col("number") / 100.0).alias("yield")), catalog, load_time)


def usable_releases(releases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fetched releases of active indicators with a real observation date and a number."""
    return (typed_releases(releases, catalog)
            .where(F.col("observation_date").isNotNull() & F.col("value").isNotNull())
            .select("series_id", "observation_date", "realtime_start", "fetched_at", "value",
                    "realtime_end"))


def first_deliveries(rows: DataFrame) -> DataFrame:
    """One row per release: the first fetch that delivered it fixes its value and end.

    Within that fetch the larger value wins. One partial-plus-final aggregate.
    """
    first = F.min(F.struct("fetched_at", (-F.col("value")).alias("neg_value"),
                           "realtime_end")).alias("first")
    return (rows.groupBy("series_id", "observation_date", "realtime_start").agg(first)
            .select("series_id", "observation_date", "realtime_start",
                    F.col("first.fetched_at").alias("fetched_at"),
                    (-F.col("first.neg_value")).alias("value"),
                    F.col("first.realtime_end").alias("realtime_end")))


def release_rows(releases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Usable releases, one per (series_id, observation_date, realtime_start)."""
    return first_deliveries(usable_releases(releases, catalog))


def ingest_vintages(releases: DataFrame, catalog: DataFrame,
                    load_time: dt.datetime | None = None,
                    stored: DataFrame | None = None) -> DataFrame:
    """Releases a load adds: each release once, never one already stored.

    Only stored releases from the batch's earliest observation date on can
    collide with it, so the stored side is bounded by that date first (one
    scalar from the batch). Stored files are sorted by series and observation
    date, so Parquet row-group statistics skip most of an old table.
    """
    new = release_rows(releases, catalog)
    key = ["series_id", "observation_date", "realtime_start"]
    if stored is not None:
        first = (typed_releases(releases, catalog)
                 .where(F.col("observation_date").isNotNull() & F.col("value").isNotNull())
                 .agg(F.min("observation_date")).first()[0])
        if first is not None:
            recent = stored.where(F.col("observation_date") >= F.lit(first)).select(*key)
            new = new.join(recent, key, "left_anti")
    return release_output(new, catalog, load_time)


def release_output(new: DataFrame, catalog: DataFrame, load_time: dt.datetime | None) -> DataFrame:
    """Releases as the indicators table stores them, with their catalog attributes."""
    attrs = active_series_catalog(catalog, "indicator").select("series_id", *VINTAGE_ATTRIBUTES)
    return (new.join(attrs, "series_id")
            .select("series_id", "category", "subcategory", "observation_date", "value",
                    "realtime_start", "realtime_end", "indicator", "unit",
                    F.lit(FEED_SOURCE).alias("source"), "frequency",
                    load_time_col(load_time).alias("_loaded_at")))


def full_reload_market(quotes: DataFrame, catalog: DataFrame,
                       load_time: dt.datetime | None = None,
                       stored: DataFrame | None = None) -> DataFrame:
    """Full-mode load: each (series_id, date) takes the value of its latest fetch.

    Corrections and back-filled dates replace or join the stored rows; rows
    that are not usable never remove a stored value.
    """
    latest = latest_fetched(market_rows(quotes, catalog))
    merged = market_output(latest.withColumnRenamed("number", "value"), catalog, load_time)
    if stored is None:
        return merged
    return upsert_by_key(stored, merged, ["series_id", "date"])


def full_reload_curve(quotes: DataFrame, catalog: DataFrame,
                      load_time: dt.datetime | None = None,
                      stored: DataFrame | None = None) -> DataFrame:
    """Full-mode load of curves: each (series_id, date) takes the yield of its latest fetch.

    A yield that the latest fetch reports as missing replaces a stored number.
    """
    latest = latest_fetched(curve_rows(quotes, catalog))
    merged = _curve_output(latest.select("series_id", "date", (F.col("number") / 100.0).alias("yield")), catalog, load_time)
    if stored is None:
        return merged
    return upsert_by_key(stored, merged, ["series_id", "date"])


def upsert_by_key(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` replace stored rows of the same key; other stored rows stay."""
    cond = [stored[k].eqNullSafe(new[k]) for k in keys]
    kept = stored.join(new.select(*keys), cond, "left_anti")
    return kept.unionByName(new)
