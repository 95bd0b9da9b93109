"""Differences between a stored table and its source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differences(stored: DataFrame, source: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Keys whose values differ: 'missing' in the stored table, 'changed', or 'extra' where only the stored table has them.

    Both tables hold one row per key. Two nulls are equal; null and a number differ.
    """
    side = lambda df, name: df.select(*keys, F.struct(F.col(value).alias("value")).alias(name))
    both = side(stored, "stored").join(side(source, "source"), list(keys), "full")
    kind = (F.when(F.col("stored").isNull(), "missing").when(F.col("source").isNull(), "extra")
            .when(~F.col("stored.value").eqNullSafe(F.col("source.value")), "changed"))
    return (both.withColumn("difference", kind).where("difference is not null")
            .select(*keys, "difference", F.col("stored.value").alias("stored_value"), F.col("source.value").alias("feed_value")))
