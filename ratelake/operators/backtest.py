"""Rule-based trades on scored series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reversion_trades(scored: DataFrame, series: Sequence[str], value: str, score: str, entry: float = 2.0) -> DataFrame:
    """Mean-reversion trades of each series (``series`` columns), one row per trade.

    Without an open trade, a score beyond ``entry`` on either side opens one against it. It closes at
    the first later date whose score is 0 or has the opposite sign, and no trade opens on that date.
    Null scores change nothing. ``gain`` is the direction times the change in ``value``. A trade that is
    still open has neither exit nor gain. Later dates never change a closed trade.

    A trade lives within a stretch of scores of one sign, so each stretch becomes one row. Whether a
    stretch holds a trade depends on the one before it only if nothing but its first date could open
    one; such stretches alternate, starting from the last one that stands by itself.
    """
    series = list(series)
    by_date = Window.partitionBy(*series).orderBy("date")
    rows = scored.where(F.col(score).isNotNull()).select(*series, "date", F.col(value).alias("_value"), F.col(score).alias("_score"))
    turned = F.coalesce(F.signum("_score") != F.lag(F.signum("_score")).over(by_date), F.lit(True))
    rows = rows.withColumn("_turned", turned).withColumn("_stretch", F.sum(F.col("_turned").cast("int")).over(by_date))
    day, extreme = F.struct("date", "_value"), F.abs("_score") > entry
    stretches = rows.groupBy(*series, "_stretch").agg(
        F.min(F.struct("date", "_value", "_score")).alias("_first"), F.min(F.when(extreme & ~F.col("_turned"), day)).alias("_later"))

    in_turn = Window.partitionBy(*series).orderBy("_stretch")
    opens_first, opens_later = F.abs("_first._score") > entry, F.col("_later").isNotNull()
    stretches = stretches.withColumn("_settled", F.max(F.when(opens_later | ~opens_first, F.struct("_stretch", opens_later.alias("held")))).over(in_turn))
    odd = (F.col("_stretch") - F.coalesce("_settled._stretch", F.lit(0))) % 2 == 1
    stretches = stretches.withColumn("_held", F.coalesce("_settled.held", F.lit(False)) != odd)
    closing = F.coalesce(F.lag("_held").over(in_turn), F.lit(False))
    start = F.when(opens_first & ~closing, F.struct(F.col("_first.date").alias("date"), F.col("_first._value").alias("_value"))).otherwise(F.col("_later"))
    trades = stretches.withColumn("_exit", F.lead("_first").over(in_turn)).withColumn("_entry", start).where("_entry is not null")
    direction = -F.signum("_first._score")
    return trades.select(*series, F.col("_entry.date").alias("entry_date"), F.col("_exit.date").alias("exit_date"),
                         direction.cast("int").alias("direction"), (direction * (F.col("_exit._value") - F.col("_entry._value"))).alias("gain"))
