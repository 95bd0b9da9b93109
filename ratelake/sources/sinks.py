"""Sinks: declared tables built from the table specs, and single-file CSV export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.schemas import spec_type
from ratelake.sources.lake import LakeTable


def spec_schema(columns: Sequence) -> T.StructType:
    """The Spark schema of a declared column list, in declared order."""
    return T.StructType([T.StructField(c["column_name"], spec_type(c["data_type"]), True)
                         for c in columns])


def declared_table(spark: SparkSession, specs: DataFrame, schema_name: str, table_name: str,
                   lake: str) -> LakeTable:
    """A lake table typed and partitioned as ``specs`` declares it.

    Only the one spec row is fetched; the specs table is a small, fixed list.
    """
    row = (specs.where((F.col("schema_name") == schema_name)
                       & (F.col("table_name") == table_name))
           .select("columns", "partition_columns").first())
    if row is None:
        raise ValueError(f"{schema_name}.{table_name} is not declared")
    return LakeTable(spark, f"{lake.rstrip('/')}/{schema_name}/{table_name}",
                     spec_schema(row["columns"]), row["partition_columns"] or [])


def write_single_csv(spark: SparkSession, df: DataFrame, order: Sequence[str],
                     path: str) -> DataFrame:
    """Write ``df`` as one CSV file with a header, rows in ``order``; read it back.

    One file means one writing task; the rows are brought to it by a single
    shuffle and sorted there (the sort spills to disk if needed). Fields with
    commas, quotes or line breaks are quoted, quotes doubled as in RFC 4180.
    NULL is written as ``\\N``, so that empty text stays empty text. The file is
    read back in parts, one task each; only text with line breaks in it needs
    a single task for the whole file.
    """
    options = {"header": True, "quote": '"', "escape": '"', "nullValue": "\\N",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    (df.repartition(1).sortWithinPartitions(*order)
     .write.mode("errorifexists").options(**options).csv(path))
    # Quotes come in pairs, so a line with an odd number of them ends within a field.
    broken = spark.read.text(path).where(F.regexp_count("value", F.lit('"')) % 2 == 1)
    return (spark.read.schema(df.schema).options(**options).option("multiLine", not broken.isEmpty())
            .csv(path))
