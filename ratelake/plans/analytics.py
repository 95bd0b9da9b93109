"""Analytics jobs: spreads, rolling statistics, volatility, positioning and curves."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.operators import comovement, curves, spreads
from ratelake.operators.backtest import reversion_trades
from ratelake.operators.normalize import load_time_col
from ratelake.plans.common import LOAD_TIME, inputs, lake_dir, lake_table
from ratelake.plans.stored import stored_curve_points, stored_market


def curve_spread(spark: SparkSession, root: str, short: str = "2Y",
                 long: str = "10Y", lake: str | None = None) -> DataFrame:
    return spreads.curve_spread(stored_curve_points(spark, root, lake=lake), short, long)


def butterfly_spread(spark: SparkSession, root: str, short: str = "2Y", belly: str = "5Y",
                     long: str = "10Y", lake: str | None = None) -> DataFrame:
    return spreads.butterfly_spread(stored_curve_points(spark, root, lake=lake), short, belly, long)


def cross_spread(spark: SparkSession, root: str, government: str = "CMT", lake: str | None = None) -> DataFrame:
    (swaps,) = inputs(spark, root, "swap_quotes")
    return spreads.cross_spread(swaps, stored_curve_points(spark, root, lake=lake), government)


def rolling_zscore(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """20- and 60-observation z-scores of the default curve spread per curve."""
    s = spreads.curve_spread(stored_curve_points(spark, root, lake=lake))
    return spreads.rolling_zscore(s, "spread_bp", ["curve_type"])


def swap_spread_zscore(spark: SparkSession, root: str, windows: Sequence[int] = (20, 60), lake: str | None = None) -> DataFrame:
    """20- and 60-observation z-scores of every swap spread; none where the spread did not move."""
    series = ["swap_curve", "tenor"]
    scored = spreads.rolling_zscore(cross_spread(spark, root, lake=lake), "spread_bp", series, windows)
    return scored.select("date", *series, "spread_bp", *[f"z_score_{n}d" for n in windows])


def rolling_percentile(spark: SparkSession, root: str, days: int = 365, lake: str | None = None) -> DataFrame:
    """Trailing-year rank share of the default curve spread per curve."""
    s = spreads.curve_spread(stored_curve_points(spark, root, lake=lake))
    return spreads.rolling_percentile(s, "spread_bp", ["curve_type"], days)


def realized_volatility(spark: SparkSession, root: str, load_time: dt.datetime = LOAD_TIME,
                        lake: str | None = None) -> DataFrame:
    """Realised volatility of each stored market series, written by instrument."""
    vols = spreads.realized_volatility(stored_market(spark, root, lake=lake))
    table = lake_table(spark, lake_dir(spark, lake), "realized_volatility")
    table.replace(vols.withColumn("_loaded_at", load_time_col(load_time)),
                  sort_within=["date"])
    return table.read().drop("_loaded_at")


def position_changes(spark: SparkSession, root: str) -> DataFrame:
    (reports,) = inputs(spark, root, "position_reports")
    return spreads.position_changes(reports)


def calculated_spreads_table(spark: SparkSession, root: str, curve: str = "CMT",
                             load_time: dt.datetime = LOAD_TIME,
                             lake: str | None = None) -> DataFrame:
    """Standard spreads of one curve with z-scores and percentile.

    Written partitioned by spread type; rows of dates in the new build replace
    earlier rows of the same dates, in one atomic switch.
    """
    new = spreads.standard_spreads(stored_curve_points(spark, root, lake=lake), curve).withColumn(
        "_loaded_at", load_time_col(load_time))
    table = lake_table(spark, lake_dir(spark, lake), "calculated_spreads")
    if table.exists():
        kept = table.read().join(new.select("date").distinct(), "date", "left_anti")
        new = kept.unionByName(new)
    table.replace(new, sort_within=["date"])
    return table.read()


def curve_interpolate(spark: SparkSession, root: str, method: str = "linear", lake: str | None = None) -> DataFrame:
    return curves.curve_interpolate(stored_curve_points(spark, root, lake=lake), None, method)


def curve_interpolate_spline(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Natural cubic spline interpolation of every curve-date onto the half-year grid."""
    return curves.curve_interpolate(stored_curve_points(spark, root, lake=lake), None, "spline")


def curve_fit(spark: SparkSession, root: str, load_time: dt.datetime = LOAD_TIME,
              lake: str | None = None) -> DataFrame:
    """Fixed-decay three-factor fits, written to the fitted parameters table."""
    fits = curves.curve_fit_fixed_decay(stored_curve_points(spark, root, lake=lake), load_time=load_time)
    table = lake_table(spark, lake_dir(spark, lake), "fitted_curve_parameters")
    table.replace(fits, sort_within=["date"])
    return table.read()


def curve_fit_free_decay(spark: SparkSession, root: str,
                         load_time: dt.datetime = LOAD_TIME, lake: str | None = None) -> DataFrame:
    return curves.curve_fit_free_decay(stored_curve_points(spark, root, lake=lake), load_time)


def spot_forward_curves(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    return curves.spot_forward_curves(stored_curve_points(spark, root, lake=lake))


def carry_rolldown(spark: SparkSession, root: str, holding_years: float = 0.25, funding_series: str = "RTONX", lake: str | None = None) -> DataFrame:
    """Carry over overnight funding and roll-down of every curve point on every date."""
    funding = stored_market(spark, root, lake=lake).where(F.col("series_id") == funding_series).select("date", (F.col("value") / 100).alias("rate"))
    return curves.carry_rolldown(stored_curve_points(spark, root, lake=lake), funding, holding_years)


def yield_correlation(spark: SparkSession, root: str, curve: str = "CMT", tenor: str = "10Y", pairs: int = 60, lake: str | None = None) -> DataFrame:
    """Rolling correlation of every market series with one government yield: a watch on risk regimes."""
    return comovement.yield_correlation(stored_market(spark, root, lake=lake), stored_curve_points(spark, root, lake=lake), curve, tenor, pairs)


def curve_pca(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Level, slope and curvature of each curve's yield changes, by tenor.

    Each date's score per component goes to the lake table ``curve_component_scores``.
    """
    target = lake_dir(spark, lake)
    # Components and scores both start from the changes: compute them once.
    changes = comovement.curve_changes(stored_curve_points(spark, root, lake=lake)).checkpoint()
    components = comovement.curve_components(changes)
    lake_table(spark, target, "curve_component_scores").replace(comovement.component_scores(changes, components), sort_within=["date"])
    return components.select("curve_type", "component", F.inline(F.arrays_zip(F.col("tenors").alias("tenor"), F.col("loadings").alias("loading"))),
                             "explained_variance")


def scored_spreads(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """(family, curve, name, date, spread_bp, z_score_60d) of all standard curve spreads and all swap spreads."""
    found = spreads.standard_spread_values(stored_curve_points(spark, root, lake=lake)).select(
        F.lit("curve").alias("family"), F.col("curve_type").alias("curve"), F.col("spread_type").alias("name"), "date",
        F.col("spread_value").alias("spread_bp"))
    found = found.unionByName(cross_spread(spark, root, lake=lake).select(
        F.lit("swap").alias("family"), F.col("swap_curve").alias("curve"), F.col("tenor").alias("name"), "date", "spread_bp"))
    return spreads.rolling_zscore(found, "spread_bp", ["family", "curve", "name"], [60])


def spread_reversion_backtest(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Trades that bet on every curve and swap spread returning to its 60-observation mean."""
    trades = reversion_trades(scored_spreads(spark, root, lake=lake), ["family", "curve", "name"], "spread_bp", "z_score_60d")
    return trades.withColumnRenamed("gain", "pnl_bp")
