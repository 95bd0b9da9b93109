"""Lake set-up jobs: declared tables, metadata, value domains and calendars."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratelake import schemas
from ratelake.operators import calendar, incremental, metadata
from ratelake.plans.common import LOAD_TIME, MARK_KEYS, inputs, lake_dir, lake_table
from ratelake.sources.lake import LakeTable
from ratelake.sources.sinks import spec_schema


def _upsert(table: LakeTable, new: DataFrame, keys: list[str]) -> DataFrame:
    """Replace rows of ``new``'s keys in ``table`` (others stay), switching atomically."""
    if table.exists():
        merged = incremental.upsert_by_key(table.read(), new, keys)
    else:
        merged = new
    table.replace(merged)
    return table.read()


def table_metadata(spark: SparkSession, root: str, created_at: dt.datetime = LOAD_TIME,
                   lake: str | None = None) -> DataFrame:
    """One metadata row per declared table, upserted by (schema_name, table_name)."""
    (specs,) = inputs(spark, root, "table_specs")
    table = lake_table(spark, lake_dir(spark, lake), "table_metadata", "meta")
    return _upsert(table, metadata.table_metadata(specs, created_at),
                   ["schema_name", "table_name"])


def column_metadata(spark: SparkSession, root: str, created_at: dt.datetime = LOAD_TIME,
                    lake: str | None = None) -> DataFrame:
    """One metadata row per declared column, upserted by (schema, table, column)."""
    (specs,) = inputs(spark, root, "table_specs")
    table = lake_table(spark, lake_dir(spark, lake), "column_metadata", "meta")
    return _upsert(table, metadata.column_metadata(specs, created_at),
                   ["schema_name", "table_name", "column_name"])


def holiday_calendar(spark: SparkSession, root: str, market: str = "US",
                     lake: str | None = None) -> DataFrame:
    """The date dimension with one market's holidays, replacing the previous one."""
    (holidays,) = inputs(spark, root, "market_holidays")
    table = lake_table(spark, lake_dir(spark, lake), "date_dimension", "ref")
    table.replace(calendar.holiday_calendar(spark, holidays, market))
    return table.read()


INIT_SCHEMA = T.StructType([
    T.StructField("schema_name", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("column_count", T.IntegerType()),
    T.StructField("partition_columns", T.ArrayType(T.StringType())),
    T.StructField("created", T.BooleanType()),
])


def initialize(spark: SparkSession, specs: DataFrame, domains: DataFrame, lake: str,
               mode: str = "ignore", created_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Create every declared table empty, then metadata, domains and the calendar.

    The specs are a fixed, small reference list, so its rows come to the
    driver to drive one create per table. Reference tables are replaced, never
    appended twice. Metadata of tables declared elsewhere stays.
    """
    rows = sorted(metadata.distinct_specs(specs).collect(),
                  key=lambda r: (r["schema_name"], r["table_name"]))

    def create(r):
        partitions = list(r["partition_columns"] or [])
        table = LakeTable(spark, f"{lake}/{r['schema_name']}/{r['table_name']}",
                          spec_schema(r["columns"]), partitions, *MARK_KEYS.get(r["table_name"], ([], None)))
        return (r["schema_name"], r["table_name"], len(r["columns"]), partitions,
                table.create(mode))

    # Each create is a few small, independent jobs; run them side by side.
    with ThreadPoolExecutor(max_workers=8) as pool:
        report = list(pool.map(create, rows))
    meta = f"{lake}/meta"
    _upsert(lake_table(spark, lake, "table_metadata", "meta"), metadata.table_metadata(specs, created_at),
            ["schema_name", "table_name"])
    _upsert(lake_table(spark, lake, "column_metadata", "meta"), metadata.column_metadata(specs, created_at),
            ["schema_name", "table_name", "column_name"])
    LakeTable(spark, f"{meta}/value_domains", schemas.VALUE_DOMAINS).replace(
        domains.select("domain", "value").distinct())
    lake_table(spark, lake, "date_dimension", "ref").replace(calendar.weekday_calendar(spark))
    return spark.createDataFrame(report, INIT_SCHEMA)


def initialize_lake(spark: SparkSession, root: str, mode: str = "ignore",
                    lake: str | None = None) -> DataFrame:
    """Set up the lake from the table specs; report what was created."""
    specs, domains = inputs(spark, root, "table_specs", "value_domains")
    return initialize(spark, specs, domains, lake_dir(spark, lake), mode)


