"""Staging views and fact tables built from the raw lake tables.

All are narrow projections and filters; only closing the vintage intervals
adds a shuffle (by observation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.operators.vintages import close_vintages, open_end

COUNTRY = "US"
STAGED_INDICATOR_COLUMNS = ["series_id", "observation_date", "value", "realtime_start",
                            "realtime_end", "country", "indicator", "unit", "frequency",
                            "source", "_loaded_at"]
FACT_INDICATOR_COLUMNS = ["series_id", "observation_date", "value", "realtime_start",
                          "realtime_end", "country", "indicator", "unit", "source", "frequency",
                          "is_current", "_loaded_at"]


def stage_indicators(raw: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Complete rows only, country added, category columns left out."""
    complete = raw.where(F.col("series_id").isNotNull() & F.col("observation_date").isNotNull()
                         & F.col("value").isNotNull())
    return complete.withColumn("country", F.lit(country)).select(*STAGED_INDICATOR_COLUMNS)


def flag_current(staged: DataFrame) -> DataFrame:
    """is_current: the validity has no end (9999-12-31); NULL ends are not current."""
    return staged.withColumn("is_current", F.col("realtime_end").eqNullSafe(open_end()))


def indicator_fact(raw: DataFrame, country: str = COUNTRY) -> DataFrame:
    """The indicator fact table: staged, intervals closed, current flag, every release."""
    staged = close_vintages(stage_indicators(raw, country))
    return flag_current(staged).select(*FACT_INDICATOR_COLUMNS)


def stage_yields(market: DataFrame, asset_class: str = "TREASURY",
                 country: str = COUNTRY) -> DataFrame:
    """Yields held in the market table: one asset class, non-NULL values."""
    rows = market.where((F.col("asset_class") == F.lit(asset_class)) & F.col("value").isNotNull())
    return rows.select("date", F.lit(country).alias("country"), "maturity",
                       F.col("value").alias("yield"), "series_id", "indicator", "_loaded_at")


MARKET_FACT_COLUMNS = ["feed", "series_id", "date", "value", "indicator", "asset_class",
                       "maturity", "tenor", "curve_type", "country", "source", "_loaded_at"]


def market_fact(market: DataFrame, yields: DataFrame, country: str = COUNTRY) -> DataFrame:
    """One fact table of market rows and non-NULL curve yields (decimal)."""
    m = market.select(F.lit("market").alias("feed"), "series_id", "date", "value", "indicator",
                      "asset_class", "maturity", F.lit(None).cast("string").alias("tenor"),
                      F.lit(None).cast("string").alias("curve_type"),
                      F.lit(country).alias("country"), "source", "_loaded_at")
    y = yields.where(F.col("yield").isNotNull()).select(
        F.lit("curve").alias("feed"), "series_id", "date", F.col("yield").alias("value"),
        "indicator", F.lit(None).cast("string").alias("asset_class"),
        F.lit(None).cast("string").alias("maturity"), "tenor", "curve_type",
        F.lit(country).alias("country"), "source", "_loaded_at")
    return m.unionByName(y).select(*MARKET_FACT_COLUMNS)
