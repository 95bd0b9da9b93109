"""A refreshed lake against one built from all fetches at once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratelake.plans import refresh
from ratelake.plans.common import inputs


def rows(df):
    return sorted(map(repr, df.drop("_loaded_at").collect()))


def test_a_fact_table_with_equally_many_but_other_values_is_built_anew(spark, small, lake):
    quotes, releases, catalog = inputs(spark, small, "quote_fetches", "release_fetches", "series_catalog")
    refresh.refresh(spark, quotes, releases, catalog, lake)
    fact = refresh.fact_tables(spark, lake)["fct_us_market_data"]
    expected = rows(fact.read())
    fact.replace(fact.read().withColumn("value", F.col("value") + 1))
    refresh.refresh(spark, quotes.limit(0), releases.limit(0), catalog, lake)
    assert rows(fact.read()) == expected
