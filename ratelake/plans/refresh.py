"""The periodic update of the lake as one job.

Newly fetched rows go into the raw tables. A fact table is then built anew from them, unless it holds
their content already. The comparison is with the fact table itself, so a run that stopped half-way is
made up for by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.operators import models
from ratelake.plans import ingest, marts
from ratelake.plans.common import CUTOFF, LOAD_TIME, inputs, lake_dir, lake_table
from ratelake.session import new_run_dir
from ratelake.sources.lake import LakeTable

RAW = ("us_market_data", "us_treasury_yields", "us_economic_indicators")


def fact_tables(spark: SparkSession, lake: str) -> dict[str, LakeTable]:
    return {"fct_us_market_data": LakeTable(spark, f"{lake}/mart/fct_market_data", marts.FACT_MARKET),
            "fct_us_economic_indicators": LakeTable(spark, f"{lake}/mart/fct_us_economic_indicators", marts.FACT_INDICATORS)}


def content(rows: DataFrame, columns: list[str]) -> tuple:
    """Number of rows and sum of their hashes over ``columns``: equal tables agree in both, in any order."""
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))).first())


def update_market_fact(market: DataFrame, yields: DataFrame, fact: LakeTable) -> None:
    """Build the market fact table anew if the raw tables changed."""
    key, rows = ["feed", "series_id", "date"], models.market_fact(market, yields)
    if content(rows, [*key, "value"]) != content(fact.read(), [*key, "value"]):
        fact.replace(rows, sort_within=key)


def update_indicator_fact(indicators: DataFrame, fact: LakeTable) -> None:
    """Build the indicator fact table anew if the raw table changed."""
    key = ["series_id", "observation_date", "realtime_start"]
    if content(models.stage_indicators(indicators), [*key, "value"]) != content(fact.read(), [*key, "value"]):
        fact.replace(models.indicator_fact(indicators), sort_within=key)


def load_fetched(spark: SparkSession, quotes: DataFrame, releases: DataFrame, catalog: DataFrame, lake: str,
                 load_time: dt.datetime | None = LOAD_TIME) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load fetched rows into the raw tables and bring the fact tables up to date; returns the raw tables."""
    for load, fetched in ((ingest.load_market, quotes), (ingest.load_curve, quotes), (ingest.load_vintages, releases)):
        load(spark, fetched, catalog, lake, load_time)
    market, yields, indicators = (lake_table(spark, lake, name).read() for name in RAW)
    facts = fact_tables(spark, lake)
    update_market_fact(market, yields, facts["fct_us_market_data"])
    update_indicator_fact(indicators, facts["fct_us_economic_indicators"])
    return market, yields, indicators


def refresh(spark: SparkSession, quotes: DataFrame, releases: DataFrame, catalog: DataFrame, lake: str,
            load_time: dt.datetime | None = LOAD_TIME) -> DataFrame:
    """Load fetched rows into the lake, update its fact tables, run the data tests and report per table.

    The report has table_name, rows_before, rows_after and failed_tests (over all tables). Failing rows
    are stored in a folder of their own for each run. A refresh without new rows changes nothing.
    """
    tables = {name: lake_table(spark, lake, name) for name in RAW} | fact_tables(spark, lake)
    before = {name: table.read().count() for name, table in tables.items()}
    market, _, indicators = load_fetched(spark, quotes, releases, catalog, lake, load_time)
    tests = marts.store_failures(spark, market, indicators, new_run_dir(spark, "data-tests"))
    failed = sum(count > 0 for _, count in tests)
    rows = [(name, before[name], table.read().count(), failed) for name, table in tables.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, failed_tests bigint")


def refresh_lake(spark: SparkSession, root: str, since: dt.datetime = CUTOFF, load_time: dt.datetime = LOAD_TIME,
                 lake: str | None = None) -> DataFrame:
    """Refresh a lake that holds all fetches before ``since`` with those from then on."""
    quotes, releases, catalog = inputs(spark, root, "quote_fetches", "release_fetches", "series_catalog")
    lake, late = lake_dir(spark, lake), F.col("fetched_at") >= F.lit(since)
    load_fetched(spark, quotes.where(~late), releases.where(~late), catalog, lake, load_time)
    return refresh(spark, quotes.where(late), releases.where(late), catalog, lake, load_time)
