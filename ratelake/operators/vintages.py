"""Bitemporal indicator operators: validity intervals and point-in-time views.

A release is (series_id, observation_date, realtime_start): the value of one
period as published on one day. Closing the intervals and asking "what was
known on day A" never looks at releases published after A.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.parsing import OPEN_END

RELEASE_KEY = ["series_id", "observation_date", "realtime_start"]


def open_end() -> Column:
    return F.lit(OPEN_END).cast("date")


def close_vintages(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Set realtime_end to the day before the next release, or 9999-12-31.

    The window is per observation, so partitions stay small however large a
    series is. A stored realtime_end is ignored.
    """
    keys = keys or ["series_id", "observation_date"]
    nxt = F.lead("realtime_start").over(Window.partitionBy(*keys).orderBy("realtime_start"))
    return df.withColumn("realtime_end", F.coalesce(F.date_sub(nxt, 1), open_end()))


def point_in_time(releases: DataFrame, as_of: str) -> DataFrame:
    """Each observation's value as known on ``as_of``.

    The release valid on a day is the latest one published by then, so the
    answer is a filter on the publication date and one hash aggregate with
    map-side partial aggregation; no window over all releases is needed, and
    releases published after ``as_of`` are dropped before any shuffle.
    """
    a = F.lit(as_of).cast("date")
    known = releases.where(F.col("realtime_start") <= a)
    latest = F.max(F.struct("realtime_start", "value")).alias("k")
    return (known.groupBy("series_id", "observation_date").agg(latest)
            .select("series_id", "observation_date", F.col("k.value").alias("value"),
                    F.col("k.realtime_start").alias("realtime_start")))


def month_ends_between(lo: Column, hi: Column) -> Column:
    """Array of month-end dates M with lo <= M <= hi (empty when none)."""
    first = F.last_day(lo)
    last = F.when(F.last_day(hi) == hi, hi).otherwise(F.last_day(F.add_months(hi, -1)))
    starts = F.sequence(F.trunc(first, "MM"), F.trunc(last, "MM"), F.expr("INTERVAL 1 MONTH"))
    return F.when(first <= last, F.transform(starts, lambda d: F.last_day(d))).otherwise(
        F.array().cast("array<date>"))


def point_in_time_panel(closed: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """The point-in-time view at every month end from ``first_month`` to ``last_month``.

    Each release is expanded to the month ends inside its validity interval,
    which is a generator, not a join: the work is the size of the output.
    """
    lo = F.trunc(F.lit(first_month).cast("date"), "MM")
    hi = F.last_day(F.lit(last_month).cast("date"))
    ends = month_ends_between(F.greatest(F.col("realtime_start"), lo),
                              F.least(F.col("realtime_end"), hi))
    return closed.select(F.explode(ends).alias("as_of"), "series_id", "observation_date",
                         "value", "realtime_start")


def asof_align(vintages: DataFrame, start: str, end: str) -> DataFrame:
    """Per weekday in [start, end] and series: newest observation already published.

    The answer on day L is the largest (observation_date, realtime_start)
    among releases with realtime_start <= L, so a late revision of an old
    period never replaces a newer period. Releases are first reduced to one
    row per (series, publication day), so the running maximum runs over at
    most one row per day and series, however many releases a series has.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    best = F.struct("observation_date", "realtime_start", "value")
    pub_day = F.greatest(F.col("realtime_start"), F.date_sub(lo, 1))
    published = (vintages.where(F.col("realtime_start") <= hi)
                 .groupBy("series_id", pub_day.alias("day"))
                 .agg(F.max(best).alias("best"))
                 .withColumn("is_day", F.lit(False)))
    days = (vintages.select("series_id").distinct()
            .select("series_id", F.explode(F.sequence(lo, hi)).alias("day"))
            .where(F.weekday("day") < 5)
            .select("series_id", "day", F.lit(None).cast(published.schema["best"].dataType)
                    .alias("best"), F.lit(True).alias("is_day")))
    w = (Window.partitionBy("series_id").orderBy("day", "is_day")
         .rowsBetween(Window.unboundedPreceding, 0))
    known = published.unionByName(days).withColumn("known", F.max("best").over(w))
    return (known.where("is_day")
            .select(F.col("day").alias("date"), "series_id",
                    F.col("known.observation_date").alias("observation_date"),
                    F.col("known.value").alias("value"),
                    F.col("known.realtime_start").alias("realtime_start")))


def revision_stats(vintages: DataFrame) -> DataFrame:
    """Per series: dates, revised dates, their share, and stored rows per date."""
    per_date = vintages.groupBy("series_id", "observation_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("realtime_start").alias("n_releases"))
    dates = F.count(F.lit(1))
    return per_date.groupBy("series_id").agg(
        dates.alias("dates"),
        F.count_if(F.col("n_releases") > 1).alias("revised_dates"),
        (100.0 * F.count_if(F.col("n_releases") > 1) / dates).alias("revised_pct"),
        (F.sum("n_rows") / dates).alias("rows_per_date"))


def revision_sizes(releases: DataFrame) -> DataFrame:
    """Each later release against the first print of its observation.

    ``mean_abs_revision`` is the mean size over all revisions of the series.
    """
    key = ["series_id", "observation_date"]
    first = (releases.groupBy(*key).agg(F.min(F.struct("realtime_start", "value")).alias("first"))
             .select(*key, F.col("first.realtime_start").alias("first_start"), F.col("first.value").alias("first_value")))
    later = (releases.join(first, key).where(F.col("realtime_start") > F.col("first_start"))
             .select(*key, "realtime_start", "first_value", (F.col("value") - F.col("first_value")).alias("revision")))
    means = later.groupBy("series_id").agg(F.avg(F.abs("revision")).alias("mean_abs_revision"))
    return later.join(means, "series_id")


def publication_delays(schedule: DataFrame, published: DataFrame) -> DataFrame:
    """First publication of each planned period against its latest planned day.

    ``published`` holds valid releases (series_id, period, published_on, fetched_at). A period without
    any is overdue once its series was fetched after the planned day, else pending.
    """
    plans = (schedule.groupBy("series_id", "period").agg(F.max(F.struct("announced_at", "planned_date")).alias("plan"))
             .select("series_id", "period", F.col("plan.planned_date").alias("planned_date")).where("planned_date is not null"))
    first = published.groupBy("series_id", "period").agg(F.min("published_on").alias("published_on"))
    fetched = published.groupBy("series_id").agg(F.max("fetched_at").cast("date").alias("last_fetch"))
    late = F.datediff("published_on", "planned_date")
    status = (F.when(late <= 0, "on_time").when(late > 0, "late")
              .when(F.col("planned_date") < F.col("last_fetch"), "overdue").otherwise("pending"))
    return (plans.join(first, ["series_id", "period"], "left").join(fetched, "series_id", "left")
            .select("series_id", "period", "planned_date", "published_on", late.alias("days_late"), status.alias("status")))
