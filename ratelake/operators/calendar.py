"""The date dimension: a day spine, calendar attributes, holidays and
business-day neighbours.

The calendar is bounded by its date range (11,323 days by default), not by
any data volume; it is the one place where an unpartitioned window is fine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_START = "2000-01-01"
DEFAULT_END = "2030-12-31"


def date_spine(spark: SparkSession, start: str = DEFAULT_START,
               end: str = DEFAULT_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"),
                                                      F.lit(end).cast("date"))).alias("date"))


def calendar_attributes(spine: DataFrame) -> DataFrame:
    """Year, quarter, month, day, ISO weekday (Monday 1), English day name and
    calendar month, quarter and year ends; weekdays are business days."""
    d = F.col("date")
    month_end = d == F.last_day(d)
    return spine.select(
        "date", F.year(d).alias("year"), F.quarter(d).alias("quarter"),
        F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        (F.weekday(d) + 1).alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) < 5).alias("is_business_day"), month_end.alias("is_month_end"),
        (month_end & (F.month(d) % 3 == 0)).alias("is_quarter_end"),
        ((F.month(d) == 12) & (F.dayofmonth(d) == 31)).alias("is_year_end"),
        F.lit(False).alias("is_holiday"), F.lit(None).cast("string").alias("holiday_name"))


def business_day_neighbors(calendar: DataFrame) -> DataFrame:
    """Nearest business day strictly before and strictly after each date.

    Both are running frames (all earlier rows in ascending or descending date
    order), which Spark aggregates incrementally; a frame reaching to the end
    would be re-aggregated for every row.
    """
    bd = F.when(F.col("is_business_day"), F.col("date"))
    before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return calendar.withColumns({"prior_business_day": F.max(bd).over(before),
                                 "next_business_day": F.min(bd).over(after)})


def weekday_calendar(spark: SparkSession, start: str = DEFAULT_START,
                     end: str = DEFAULT_END) -> DataFrame:
    """The calendar with weekday business days and their neighbours."""
    return business_day_neighbors(calendar_attributes(date_spine(spark, start, end)))


def holiday_calendar(spark: SparkSession, holidays: DataFrame, market: str = "US",
                     start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The calendar with one market's holidays removed from business days.

    The holiday list is a fixed-size reference table, so it is broadcast.
    Listed weekend dates are holidays but change nothing else.
    """
    listed = (holidays.where(F.col("market") == F.lit(market))
              .groupBy(F.col("holiday_date").alias("date"))
              .agg(F.max("holiday_name").alias("_name")))
    base = calendar_attributes(date_spine(spark, start, end))
    marked = (base.join(F.broadcast(listed.withColumn("_h", F.lit(True))), "date", "left")
              .withColumns({"is_holiday": F.coalesce(F.col("_h"), F.lit(False)),
                            "holiday_name": F.col("_name")})
              .withColumn("is_business_day", F.col("is_business_day") & ~F.col("is_holiday"))
              .drop("_h", "_name"))
    return business_day_neighbors(marked)
