"""Curve points, spreads, rolling statistics, realised volatility and positioning.

Spreads pivot the needed tenors with conditional aggregates per (date,
curve), so no self-join is needed. Rolling statistics use windows partitioned
by series and ordered by date; a series holds one row per date, so a window
partition is bounded by its calendar span.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.functions.parsing import tenor_years

BP = 10_000.0
#: A spread whose deviation is below this, in basis points, is constant: the rest is rounding.
FLAT_BP = 1e-6


def curve_points(yields: DataFrame) -> DataFrame:
    """Non-NULL yields, one per (date, curve_type, tenor) (the largest), with years."""
    return (yields.where(F.col("yield").isNotNull())
            .groupBy("date", "curve_type", "tenor").agg(F.max("yield").alias("yield"))
            .withColumn("years", tenor_years("tenor")))


def _legs(points: DataFrame, tenors: Sequence[str]) -> DataFrame:
    aggs = [F.max(F.when(F.col("tenor") == F.lit(t), F.col("yield"))).alias(f"leg{i}")
            for i, t in enumerate(tenors)]
    rows = points.where(F.col("tenor").isin(list(tenors)))
    legs = rows.groupBy("date", "curve_type").agg(*aggs)
    return legs.where(F.greatest(*[F.col(f"leg{i}").isNull() for i in range(len(tenors))])
                      == F.lit(False))


def curve_spread(points: DataFrame, short: str = "2Y", long: str = "10Y") -> DataFrame:
    """(long - short) * 1e4 basis points; no row when a leg is missing."""
    legs = _legs(points, [short, long])
    return legs.select("date", "curve_type",
                       ((F.col("leg1") - F.col("leg0")) * BP).alias("spread_bp"))


def butterfly_spread(points: DataFrame, short: str = "2Y", belly: str = "5Y",
                     long: str = "10Y") -> DataFrame:
    """(2 * belly - short - long) * 1e4 basis points; no row when a leg is missing."""
    legs = _legs(points, [short, belly, long])
    return legs.select("date", "curve_type",
                       ((2 * F.col("leg1") - F.col("leg0") - F.col("leg2")) * BP)
                       .alias("butterfly_bp"))


def latest_swap_mids(swaps: DataFrame) -> DataFrame:
    """MID swap rates that are numbers, one per (date, curve_type, tenor).

    The latest load wins, ties to the greatest rate.
    """
    mids = swaps.where((F.col("quote_type") == "MID") & F.col("rate").isNotNull()
                       & ~F.isnan("rate"))
    return (mids.groupBy("date", "curve_type", "tenor")
            .agg(F.max(F.struct("_loaded_at", "rate")).alias("m"))
            .select("date", "curve_type", "tenor", F.col("m.rate").alias("rate")))


def cross_spread(swaps: DataFrame, points: DataFrame, government: str = "CMT") -> DataFrame:
    """Swap rate minus the government yield of the same tenor label and date, in bp."""
    gov = points.where(F.col("curve_type") == F.lit(government)).select(
        "date", "tenor", F.col("yield").alias("gov_yield"))
    return (latest_swap_mids(swaps).join(gov, ["date", "tenor"])
            .select("date", F.col("curve_type").alias("swap_curve"), "tenor",
                    ((F.col("rate") - F.col("gov_yield")) * BP).alias("spread_bp")))


def rolling_zscore(df: DataFrame, value_col: str, series_cols: Sequence[str],
                   windows: Sequence[int] = (20, 60), order_col: str = "date") -> DataFrame:
    """z = (x - mean) / sample std over the last n rows, this one included.

    NULL until n rows exist and when the values are constant but for rounding; never a division error.
    """
    out = df
    for n in windows:
        w = (Window.partitionBy(*series_cols).orderBy(order_col)
             .rowsBetween(-(n - 1), 0))
        x = F.col(value_col)
        mean, sd, cnt = F.avg(x).over(w), F.stddev_samp(x).over(w), F.count(x).over(w)
        z = F.when((cnt == n) & (sd > FLAT_BP), (x - mean) / sd)
        out = out.withColumn(f"z_score_{n}d", z)
    return out


def rolling_percentile(df: DataFrame, value_col: str, series_cols: Sequence[str],
                       days: int = 365, order_col: str = "date") -> DataFrame:
    """Share of the series' values from ``days`` days before to this date that are
    at or below this one (the row itself counts)."""
    w = (Window.partitionBy(*series_cols).orderBy(F.unix_date(F.col(order_col)))
         .rangeBetween(-days, 0))
    values = F.collect_list(F.col(value_col)).over(w)
    x = F.col(value_col)
    share = F.size(F.filter(F.col("_w"), lambda v: v <= x)) / F.size(F.col("_w"))
    return df.withColumn("_w", values).withColumn("percentile_1y", share).drop("_w")


STANDARD_SPREADS = [
    ("2s10s", ["2Y", "10Y"]),
    ("3m10y", ["3M", "10Y"]),
    ("5s30s", ["5Y", "30Y"]),
    ("fly_2s5s10s", ["2Y", "5Y", "10Y"]),
]


def standard_spread_values(points: DataFrame) -> DataFrame:
    """Standard curve and butterfly spreads of every curve, in basis points.

    One aggregate gathers all tenors of a date; each date then gives a row per spread whose legs exist.
    """
    tenors = sorted({t for _, legs in STANDARD_SPREADS for t in legs})
    wide = (points.where(F.col("tenor").isin(tenors))
            .groupBy("curve_type", "date").agg(*[F.max(F.when(F.col("tenor") == t, F.col("yield"))).alias(t) for t in tenors]))
    found = []
    for name, legs in STANDARD_SPREADS:
        first, *belly, last = map(F.col, legs)
        value = (2 * belly[0] - first - last) * BP if belly else (last - first) * BP
        labels = [F.lit(t).cast("string").alias(f"tenor_{i + 1}") for i, t in enumerate((*legs, None)[:3])]
        found.append(F.struct(F.lit(name).alias("spread_type"), *labels, value.alias("spread_value")))
    return (wide.select("curve_type", "date", F.explode(F.array(*found)).alias("s")).select("curve_type", "date", "s.*")
            .where(F.col("spread_value").isNotNull()))


def standard_spreads(points: DataFrame, curve: str = "CMT") -> DataFrame:
    """Standard spreads of one curve with z-scores and percentile."""
    spreads = standard_spread_values(points.where(F.col("curve_type") == F.lit(curve))).drop("curve_type")
    spreads = rolling_zscore(spreads, "spread_value", ["spread_type"])
    return rolling_percentile(spreads, "spread_value", ["spread_type"])


RATE_CLASSES = ("RATE", "SPREAD", "CREDIT")
ANNUALISE = math.sqrt(252.0)


def value_change(previous: Column) -> Column:
    """Change of a market row's ``value`` since ``previous``.

    It is a difference for rate-like asset classes, otherwise a log return, which is null unless both values are positive.
    """
    value = F.col("value")
    return F.when(F.col("asset_class").isin(list(RATE_CLASSES)), value - previous).otherwise(
        F.when((value > 0) & (previous > 0), F.log(value / previous)))


#: Frames of changes held in memory at once.
FRAMES = 4096


def _rolling_std(changes: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Sample std of ``chg`` over the last w rows of each series, where none of them is null.

    Rows x window numbers pass through numpy, one series at a time: a series has one row per date.
    """
    def deviations(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        chg = series["chg"].to_numpy()
        missing = np.append(0, np.cumsum(series["chg"].is_null().to_numpy()))
        parts = []
        for n in windows:
            last = np.flatnonzero(missing[n:] == missing[:-n]) + n - 1 if len(chg) >= n else np.empty(0, np.int64)
            std = np.empty(len(last))
            for at in range(0, len(last), FRAMES):
                frames = np.lib.stride_tricks.sliding_window_view(chg, n)[last[at:at + FRAMES] - n + 1]
                # Less the first change, so that equal changes give exactly 0.
                std[at:at + FRAMES] = (frames - frames[:, :1]).std(axis=1, ddof=1)
            parts.append(series.select(["series_id", "date", "asset_class"]).take(last)
                         .append_column("window", pa.array(np.full(len(last), n, np.int32))).append_column("std", pa.array(std)))
        return pa.concat_tables(parts)

    return changes.select("series_id", "date", "asset_class", "chg").groupBy("series_id").applyInArrow(
        deviations, "series_id string, date date, asset_class string, window int, std double")


def realized_volatility(market: DataFrame, windows: Sequence[int] = (20, 60, 252)) -> DataFrame:
    """Annualised sample std of daily changes over the last w rows of each series.

    Changes are differences for rate-like classes, log returns otherwise;
    rate-like series also get the figure in basis points.
    """
    w = Window.partitionBy("series_id").orderBy("date")
    rate_like = F.col("asset_class").isin(list(RATE_CLASSES))
    # An explicit partition count (not coalesced by adaptive execution) spreads
    # series over all cores; the window and the grouping need no shuffle of their own.
    tasks = 2 * market.sparkSession.sparkContext.defaultParallelism
    rows = (market.select("series_id", "date", "value", "asset_class")
            .repartition(tasks, "series_id").withColumn("chg", value_change(F.lag("value").over(w))))
    vol = F.col("std") * ANNUALISE
    return _rolling_std(rows, windows).select(
        "date", F.col("series_id").alias("instrument"), "window", vol.alias("realized_vol"),
        F.when(rate_like, vol * 100.0).alias("realized_vol_bp"))


def position_changes(reports: DataFrame) -> DataFrame:
    """Net positioning per (contract, category, report_date) and changes since the
    previous report; the latest publication of a report counts."""
    latest = (reports.groupBy("contract", "category", "report_date")
              .agg(F.max(F.struct("published_at", "long_positions", "short_positions"))
                   .alias("r"))
              .select("contract", "category", "report_date",
                      F.col("r.long_positions").alias("long_positions"),
                      F.col("r.short_positions").alias("short_positions")))
    net = latest.withColumn("net_positions", F.col("long_positions") - F.col("short_positions"))
    w = Window.partitionBy("contract", "category").orderBy("report_date")
    return net.select(
        "contract", "category", "report_date", "long_positions", "short_positions",
        "net_positions",
        (F.col("long_positions") - F.lag("long_positions").over(w)).alias("change_long"),
        (F.col("short_positions") - F.lag("short_positions").over(w)).alias("change_short"),
        (F.col("net_positions") - F.lag("net_positions").over(w)).alias("change_net"))
