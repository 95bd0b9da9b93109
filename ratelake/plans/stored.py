"""The stored raw tables: read from a lake that holds them, or derived from the fetch logs.

Analytics jobs take "the stored market table" from here. With a ``lake`` folder whose table exists
they read that table and never touch the fetch log. Without one they get the plan that the ingest
job commits, without writing it first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratelake.operators import incremental as inc
from ratelake.operators.spreads import curve_points
from ratelake.plans.common import LOAD_TIME, inputs, lake_table


def _stored(spark: SparkSession, root: str, lake: str | None, name: str, fetch_log: str, ingest: Callable,
            load_time: dt.datetime) -> DataFrame:
    """The lake's table ``name``; where the lake has none, what ``ingest`` makes of the whole fetch log."""
    table = lake_table(spark, lake.rstrip("/"), name) if lake else None
    if table is not None and table.exists():
        return table.read()
    fetched, catalog = inputs(spark, root, fetch_log, "series_catalog")
    return ingest(fetched, catalog, load_time)


def stored_market(spark: SparkSession, root: str, load_time: dt.datetime = LOAD_TIME, lake: str | None = None) -> DataFrame:
    return _stored(spark, root, lake, "us_market_data", "quote_fetches", inc.ingest_market, load_time)


def stored_yields(spark: SparkSession, root: str, load_time: dt.datetime = LOAD_TIME, lake: str | None = None) -> DataFrame:
    return _stored(spark, root, lake, "us_treasury_yields", "quote_fetches", inc.ingest_curve, load_time)


def stored_indicators(spark: SparkSession, root: str, load_time: dt.datetime = LOAD_TIME, lake: str | None = None) -> DataFrame:
    return _stored(spark, root, lake, "us_economic_indicators", "release_fetches", inc.ingest_vintages, load_time)


def stored_curve_points(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Non-NULL stored yields, one per (date, curve_type, tenor), with years."""
    return curve_points(stored_yields(spark, root, lake=lake))
