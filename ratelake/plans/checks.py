"""Data-quality jobs on the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelake.operators import quality
from ratelake.plans.common import inputs

# The accepted unit labels of the series catalog.
ACCEPTED_UNITS = ["PERCENT", "INDEX", "BILLIONS", "THOUSANDS", "MILLIONS", "RATE", "UNITS"]
# Catalog columns and the named value domain each must belong to.
CATALOG_DOMAINS = {"frequency": "frequency", "unit": "unit", "asset_class": "asset_class",
                   "tenor": "tenor", "category": "category"}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    (releases,) = inputs(spark, root, "release_fetches")
    return quality.check_not_null(releases)


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    (catalog,) = inputs(spark, root, "series_catalog")
    return quality.check_accepted_values(catalog, "unit", ACCEPTED_UNITS)


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    catalog, domains = inputs(spark, root, "series_catalog", "value_domains")
    return quality.check_domains(catalog, domains, CATALOG_DOMAINS)


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    (quotes,) = inputs(spark, root, "quote_fetches")
    return quality.approx_column_profile(quotes)
