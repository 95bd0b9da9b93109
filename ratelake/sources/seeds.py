"""Seed files: small CSV lists loaded into reference tables by column position.

A seed's header may name its columns differently from the table (the
columns are matched by position, as declared). A seed without the trailing
``_loaded_at`` column gets the load time; any other difference in the number
of columns is an error. Loading replaces the table, so a seed is never
appended twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratelake.operators.normalize import load_time_col
from ratelake.sources.lake import LakeTable

LOAD_COLUMN = "_loaded_at"


def seed_columns(header: list[str], declared: list[str]) -> list[str]:
    """The declared columns the seed's columns stand for, position by position."""
    if len(header) == len(declared):
        return declared
    if declared and declared[-1] == LOAD_COLUMN and len(header) == len(declared) - 1:
        return declared[:-1]
    raise ValueError(f"seed has {len(header)} columns {header}; the table declares "
                     f"{len(declared)} {declared}")


def seed_load(spark: SparkSession, csv_path: str, table: LakeTable,
              load_time: dt.datetime | None = None) -> DataFrame:
    """Load a seed CSV into ``table`` by column position and return the table."""
    header = spark.read.option("header", True).csv(csv_path).columns
    declared = table.schema.fieldNames()
    cols = seed_columns(header, declared)
    schema = T.StructType([table.schema[c] for c in cols])
    rows = (spark.read.schema(schema).option("header", True).option("enforceSchema", True)
            .option("mode", "FAILFAST").csv(csv_path))
    if LOAD_COLUMN in declared and LOAD_COLUMN not in cols:
        rows = rows.withColumn(LOAD_COLUMN, load_time_col(load_time))
    table.replace(rows)
    return table.read()
