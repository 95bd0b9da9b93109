"""Data-quality checks: not-null, accepted values, value domains and profiles.

Each check is one scan with map-side aggregation; violations are reported,
never used to drop rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL rows per column, in table order, in one pass; passed when there are none.

    Empty text and NaN are values, not NULLs.
    """
    columns = list(columns or df.columns)
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"),
                 F.lit(i).alias("ordinal"))
        for i, c in enumerate(columns)]))
    return (row.select(stacked.alias("r")).select("r.*")
            .withColumn("passed", F.col("null_rows") == 0)
            .orderBy("ordinal").drop("ordinal"))


def check_accepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Values outside the accepted list with their failing row counts; NULL passes."""
    failing = df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
    return (failing.groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("failures")))


def check_domains(df: DataFrame, domains: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Every (column, value) whose named domain lacks the value, with its row count.

    ``mapping`` maps a column to its domain name. The domain table is a small
    reference list of fixed size, so it is broadcast.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(d).alias("domain"),
                 F.col(c).cast("string").alias("value"))
        for c, d in mapping.items()])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    allowed = domains.select("domain", "value").distinct()
    bad = pairs.join(F.broadcast(allowed), ["domain", "value"], "left_anti")
    return (bad.groupBy("column_name", "domain", "value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("column_name", "domain", "value", "rows"))


def approx_column_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact NULL counts and sketch-based distinct counts per column, in one pass."""
    aggs = []
    for i, c in enumerate(df.columns):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"),
                 F.approx_count_distinct(c, rsd).alias(f"d{i}")]
    row = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"),
                 F.col(f"d{i}").cast("long").alias("approx_distinct"))
        for i, c in enumerate(df.columns)]))
    return row.select(stacked.alias("r")).select("r.*")


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Failing rows of a not-null test."""
    return df.where(F.col(column).isNull())


def accepted_values_failures(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Failing rows of an accepted-values test; NULL passes."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))


def missing_business_days(rows: DataFrame, catalog: DataFrame, holidays: DataFrame) -> DataFrame:
    """Weekdays without a row between a series' first and last date, holidays aside.

    ``rows`` holds one row per (series_id, date), ``catalog`` each series' frequency, ``holidays``
    the closed days (holiday_date). A weekly series misses a day only if the whole week from Monday
    to Sunday has no row. Gaps come from neighbouring dates, so only missing days are generated.
    """
    following = F.lead("date").over(Window.partitionBy("series_id").orderBy("date"))
    gaps = (rows.select("series_id", F.col("date").alias("previous_date"), following.alias("next_date"))
            .where(F.datediff("next_date", "previous_date") > 1))
    days = gaps.select("series_id", "previous_date", "next_date", F.explode(F.sequence(
        F.date_add("previous_date", 1), F.date_sub("next_date", 1))).alias("missing_date"))
    monday = F.trunc("missing_date", "week")
    week_has_row = (F.col("previous_date") >= monday) | (F.col("next_date") < F.date_add(monday, 7))
    closed = holidays.select(F.col("holiday_date").alias("missing_date"))
    return (days.where(F.weekday("missing_date") < 5).join(closed, "missing_date", "left_anti")
            .join(catalog.select("series_id", "frequency"), "series_id", "left")
            .where(~(F.col("frequency").eqNullSafe("WEEKLY") & week_has_row))
            .select("series_id", "missing_date", "previous_date", "next_date"))
