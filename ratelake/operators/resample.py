"""Resampling of a value column to calendar periods.

Bucket labels follow the viewer's rules: hour and day start the period; a
Monday-to-Sunday week is labelled by its closing Sunday; month, quarter and
year by their last day. Every method is a built-in aggregate with map-side
partial aggregation (the exact median keeps a count per distinct value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.functions.parsing import nan_to_null

PERIODS = ("hour", "day", "week", "month", "quarter", "year")
METHODS = ("mean", "sum", "min", "max", "median", "std", "count")
STEPS = {"hour": "INTERVAL 1 HOUR", "day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS",
         "month": "INTERVAL 1 MONTH", "quarter": "INTERVAL 3 MONTHS", "year": "INTERVAL 1 YEAR"}


def _is_date(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.DateType)


def period_start(t: Column, period: str) -> Column:
    """Start of the period holding ``t`` (timestamp)."""
    if period == "hour":
        return F.date_trunc("hour", t)
    if period == "day":
        return F.date_trunc("day", t)
    if period == "week":
        return F.trunc(t.cast("date"), "week").cast("timestamp_ntz")
    if period == "month":
        return F.trunc(t.cast("date"), "month").cast("timestamp_ntz")
    if period == "quarter":
        return F.trunc(t.cast("date"), "quarter").cast("timestamp_ntz")
    if period == "year":
        return F.trunc(t.cast("date"), "year").cast("timestamp_ntz")
    raise ValueError(f"unknown period {period!r}; use one of {PERIODS}")


def label_of_start(start: Column, period: str) -> Column:
    """Bucket label of a period start, as a timestamp at midnight or the hour."""
    d = start.cast("date")
    if period in ("hour", "day"):
        return start
    if period == "week":
        return F.date_add(d, 6).cast("timestamp_ntz")
    if period == "month":
        return F.last_day(d).cast("timestamp_ntz")
    if period == "quarter":
        return F.last_day(F.add_months(d, 2)).cast("timestamp_ntz")
    return F.make_date(F.year(d), F.lit(12), F.lit(31)).cast("timestamp_ntz")


def bucket(t: Column, period: str) -> Column:
    return label_of_start(period_start(t, period), period)


def aggregate(method: str, v: Column) -> Column:
    """The aggregate of one method; empty groups give 0 for sum and count."""
    if method == "mean":
        return F.avg(v)
    if method == "sum":
        return F.coalesce(F.sum(v), F.lit(0.0))
    if method == "min":
        return F.min(v)
    if method == "max":
        return F.max(v)
    if method == "median":
        return F.median(v)
    if method == "std":
        return F.stddev_samp(v)
    if method == "count":
        return F.count(v).cast("double")
    raise ValueError(f"unknown method {method!r}; use one of {METHODS}")


def _prepared(df: DataFrame, time_col: str, value_col: str) -> DataFrame:
    v = F.col(value_col).cast("double")
    return df.select(F.col(time_col).cast("timestamp_ntz").alias("_t"),
                     F.when(~F.isnan(v), v).alias("_v"),
                     *[c for c in df.columns if c not in (time_col, value_col)]) \
        .where(F.col("_t").isNotNull())


def resample(df: DataFrame, time_col: str, value_col: str, period: str,
             method: str) -> DataFrame:
    """One row per bucket from the first to the last, empty buckets included.

    The buckets come from a sequence over one min/max row, so their number
    follows the time span, never the number of rows.
    """
    rows = _prepared(df, time_col, value_col).select("_t", "_v")
    start = period_start(F.col("_t"), period)
    agg = rows.groupBy(start.alias("_s")).agg(aggregate(method, F.col("_v")).alias("value"))
    span = rows.agg(F.min(start).alias("lo"), F.max(start).alias("hi"))
    starts = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr(STEPS[period]))).alias("_s"))
    out = starts.join(agg, "_s", "left")
    if method in ("sum", "count"):
        out = out.withColumn("value", F.coalesce("value", F.lit(0.0)))
    label = label_of_start(F.col("_s"), period)
    if _is_date(df, time_col):
        label = label.cast("date")
    return out.select(label.alias("bucket"), "value")


def resample_by_group(df: DataFrame, time_col: str, value_col: str, group_cols: Sequence[str],
                      period: str, method: str) -> DataFrame:
    """One row per observed (bucket, groups); rows with a NULL group value drop."""
    rows = _prepared(df, time_col, value_col)
    for g in group_cols:
        rows = rows.where(F.col(g).isNotNull())
    label = bucket(F.col("_t"), period)
    if _is_date(df, time_col):
        label = label.cast("date")
    return (rows.groupBy(label.alias("bucket"), *group_cols)
            .agg(aggregate(method, F.col("_v")).alias("value")))


def resample_columns(df: DataFrame, time_col: str, value_cols: Sequence[str],
                     group_cols: Sequence[str], period: str, method: str) -> DataFrame:
    """Several value columns per observed (bucket, groups), in one aggregate.

    A missing value in one column does not take the row from the others.
    """
    label = bucket(F.col(time_col).cast("timestamp_ntz"), period)
    if _is_date(df, time_col):
        label = label.cast("date")
    rows = df.dropna(subset=[time_col, *group_cols])
    values = [aggregate(method, nan_to_null(F.col(c).cast("double"))).alias(c) for c in value_cols]
    return rows.groupBy(label.alias("bucket"), *group_cols).agg(*values)


def approx_resample_median(df: DataFrame, time_col: str, value_col: str,
                           group_cols: Sequence[str], period: str = "month",
                           accuracy: int = 10_000) -> DataFrame:
    """Per observed (bucket, groups), a median within rank error 1/accuracy.

    A fixed-size sketch per group replaces holding every value, so a hot
    group costs the same memory as a cold one.
    """
    rows = _prepared(df, time_col, value_col)
    for g in group_cols:
        rows = rows.where(F.col(g).isNotNull())
    label = bucket(F.col("_t"), period)
    if _is_date(df, time_col):
        label = label.cast("date")
    return (rows.groupBy(label.alias("bucket"), *group_cols)
            .agg(F.percentile_approx("_v", 0.5, accuracy).alias("value")))
