"""Weekly model inputs as they were known at the time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.operators.asof import asof_join
from ratelake.session import shared_dir


def fridays(start: str, end: str) -> Column:
    """Array of all Fridays from ``start`` to ``end``."""
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return F.filter(days, lambda d: F.weekday(d) == 4)


def following_friday(day: str | Column) -> Column:
    """The day itself if it is a Friday, else the next one."""
    return F.date_add(day, F.pmod(4 - F.weekday(day), F.lit(7)).cast("int"))


def news_by_week(rows: DataFrame, start: str, end: str, latest_by: list[str]) -> DataFrame:
    """Of ``rows`` (name, detail, since, value_date, value) only those that can be the last known on a Friday.

    That is one for each item and week, and one for all the time before ``start``.
    """
    since = F.greatest(following_friday("since"), F.lit(start).cast("date"))
    known = F.struct(*latest_by, *[c for c in ("since", "value_date", "value") if c not in latest_by])
    return (rows.where(F.col("since") <= F.lit(end).cast("date")).groupBy("name", "detail", since.alias("week")).agg(F.max(known).alias("known"))
            .select("name", "detail", F.col("week").alias("since"), "known.value_date", "known.value"))


def _on_fridays(source: str, rows: DataFrame, start: str, end: str, latest_by: list[str]) -> DataFrame:
    """The last value of ``rows`` (name, detail, since, value_date, value) known on each Friday."""
    shared_dir(rows.sparkSession)
    rows = news_by_week(rows, start, end, latest_by).checkpoint()  # few rows left, used several times below
    items = rows.select("name", "detail").distinct()
    grid = items.select("name", "detail", F.explode(fridays(start, end)).alias("date"))
    known = asof_join(grid, rows, ["name", "detail"], "date", "since", latest_by)
    return known.where("value_date is not null").select("date", F.lit(source).alias("source"), "name", "detail", "value_date", "value")


def known_positions(reports: DataFrame) -> DataFrame:
    """Net positions by report, each with the Friday from which on it was known, and that from which on it no longer counts.

    Of the publications of one report up to a Friday the latest counts.
    """
    report = ["contract", "category", "report_date"]
    friday = following_friday(F.to_date("published_at"))
    versions = (reports.where(F.col("published_at").isNotNull()).groupBy(*report, friday.alias("since"))
                .agg(F.max(F.struct("published_at", "long_positions", "short_positions")).alias("r")))
    until = F.lead("since").over(Window.partitionBy(*report).orderBy("since"))
    return versions.select(F.col("contract").alias("name"), F.col("category").alias("detail"), F.col("report_date").alias("value_date"),
                           "since", until.alias("until"), (F.col("r.long_positions") - F.col("r.short_positions")).cast("double").alias("value"))


def feature_panel(indicators: DataFrame, market: DataFrame, points: DataFrame, reports: DataFrame, start: str, end: str) -> DataFrame:
    """Every indicator, market series, curve point and futures position as known each Friday from ``start`` to ``end``.

    ``value_date`` is the day or period that the value belongs to. Old values carry on without limit;
    what is published or dated later never changes a row.
    """
    none = F.lit("").alias("detail")
    releases = indicators.select(F.col("series_id").alias("name"), none, F.col("realtime_start").alias("since"),
                                 F.col("observation_date").alias("value_date"), "value")
    dated = lambda rows, name, detail, value: rows.select(
        F.col(name).alias("name"), detail, F.col("date").alias("since"), F.col("date").alias("value_date"), F.col(value).alias("value"))
    versions = known_positions(reports).where("value is not null")
    # A corrected report counts until its correction; those few weeks are written out.
    lo, hi = F.greatest("since", F.lit(start).cast("date")), F.least(F.date_sub("until", 1), F.lit(end).cast("date"))
    weeks = F.when(lo <= hi, F.filter(F.sequence(lo, hi), lambda d: F.weekday(d) == 4))
    corrected = versions.where("until is not null").select(F.explode(weeks).alias("date"), F.lit("position").alias("source"),
                                                           "name", "detail", "value_date", "value")
    lasting = _on_fridays("position", versions.where("until is null").drop("until"), start, end, ["value_date"])
    key = ["date", "source", "name", "detail"]
    positions = (lasting.unionByName(corrected).groupBy(*key).agg(F.max(F.struct("value_date", "value")).alias("v"))
                 .select(*key, "v.value_date", "v.value"))
    return reduce(DataFrame.unionByName, [
        _on_fridays("indicator", releases, start, end, ["value_date", "since"]),
        _on_fridays("market", dated(market, "series_id", none, "value"), start, end, ["since"]),
        _on_fridays("curve", dated(points, "curve_type", F.col("tenor").alias("detail"), "yield"), start, end, ["since"]),
        positions])
