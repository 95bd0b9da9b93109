"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratelake.session import new_run_dir

#: Rows of text handled at once in a Python worker, so that very long texts stay within memory.
SLICE_ROWS = 256


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo the number of folds (null counts as empty)."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def map_slices(df: DataFrame, start: Callable, schema: StructType | str) -> DataFrame:
    """Run Python code over small slices of rows, without a shuffle.

    ``start()`` runs once in each task and returns a function from a record batch to a dict of
    output columns.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow = to_arrow_schema(schema)

    def run(batches):
        step = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                yield pa.RecordBatch.from_pydict(step(batch.slice(at, SLICE_ROWS)), schema=arrow)

    return df.mapInArrow(run, schema)


def gather_tasks(df: DataFrame, start: Callable, schema: StructType | str) -> DataFrame:
    """Let Python code gather sums over all rows of a task, so that it sends on little.

    ``start(send)`` runs once in each task and returns two functions: one takes a small slice of rows,
    the other ends the task. Both may call ``send`` with a dict of output columns.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow = to_arrow_schema(schema)

    def run(batches):
        sent: list = []
        add, finish = start(lambda columns: sent.append(pa.RecordBatch.from_pydict(columns, schema=arrow)))
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                add(batch.slice(at, SLICE_ROWS))
                yield from sent
                sent.clear()
        finish()
        yield from sent

    return df.mapInArrow(run, schema)


def filter_slices(df: DataFrame, start: Callable) -> DataFrame:
    """Keep the rows for which Python code says so; every column passes through unchanged.

    ``start()`` runs once in each task and returns a function from a record batch to a list of booleans.
    """

    def run(batches):
        keep = start()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                yield part.filter(pa.array(keep(part), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the session's shared folder and read it back.

    Later steps then start from files that every executor sees, so a lost executor costs no recomputation.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
