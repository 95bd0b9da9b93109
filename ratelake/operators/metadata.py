"""Table and column metadata derived from the declared table specs.

The specs are a small reference table (one row per declared table); all
work here is projection and ``inline`` of the declared column arrays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.operators.normalize import load_time_col


def distinct_specs(specs: DataFrame) -> DataFrame:
    """One spec per (schema_name, table_name); repeated rows are copies."""
    return specs.dropDuplicates(["schema_name", "table_name"])


def _is_ref() -> F.Column:
    return F.col("schema_name") == F.lit("ref")


def with_spec_defaults(specs: DataFrame) -> DataFrame:
    """Fill undeclared grain, main date column, revision flag and partitioning.

    Reference tables default to a STATIC grain with no date column; others to
    a DAILY grain keyed by ``date``. Neither has revisions by default.
    """
    return specs.withColumns({
        "temporal_grain": F.coalesce("temporal_grain",
                                     F.when(_is_ref(), "STATIC").otherwise("DAILY")),
        "primary_date_column": F.coalesce("primary_date_column",
                                          F.when(_is_ref(), None).otherwise(F.lit("date"))),
        "has_revisions": F.coalesce("has_revisions", F.lit(False)),
        "partition_columns": F.coalesce("partition_columns", F.array().cast("array<string>")),
    })


def table_metadata(specs: DataFrame, created_at: dt.datetime | None = None) -> DataFrame:
    """One metadata row per declared table, keyed by (schema_name, table_name)."""
    t = load_time_col(created_at)
    return with_spec_defaults(distinct_specs(specs)).select(
        "table_name", "schema_name", "description", "table_type", "temporal_grain",
        "primary_date_column", "has_revisions", "revision_start_column",
        "revision_end_column", "partition_columns", t.alias("created_at"),
        t.alias("updated_at"))


def column_metadata(specs: DataFrame, created_at: dt.datetime | None = None) -> DataFrame:
    """One row per declared column with its main-date, revision, system and partition flags.

    Reference tables only carry the system flag (a leading underscore).
    """
    tables = with_spec_defaults(distinct_specs(specs))
    cols = tables.select("schema_name", "table_name", "primary_date_column",
                         "revision_start_column", "revision_end_column", "partition_columns",
                         F.inline("columns"))
    name = F.col("column_name")
    not_ref = ~_is_ref()
    return cols.select(
        "table_name", "schema_name", "column_name", "data_type", "description",
        (not_ref & F.coalesce(name == F.col("primary_date_column"), F.lit(False)))
        .alias("is_primary_date"),
        (not_ref & (F.coalesce(name == F.col("revision_start_column"), F.lit(False))
                    | F.coalesce(name == F.col("revision_end_column"), F.lit(False))))
        .alias("is_revision_timestamp"),
        F.coalesce(name.startswith("_"), F.lit(False)).alias("is_system_metadata"),
        (not_ref & F.coalesce(F.array_contains("partition_columns", name), F.lit(False)))
        .alias("is_partition_key"),
        load_time_col(created_at).alias("created_at"))
