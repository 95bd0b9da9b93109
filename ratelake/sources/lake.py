"""Lake tables: Parquet folders whose visible content is fixed by a commit log.

Each write goes to a fresh attempt folder below ``data/``; only after Spark
has committed those files is one row appended to the table's ``_log``. Readers
take the attempts the log names, so a write stopped half-way is never seen,
and a batch id already in the log is never written twice. ``replace`` commits
a new attempt that hides everything before it, which switches readers to the
new content atomically.

The log holds one tiny row per commit; reading it is a metadata read, bounded
by the number of commits, never by the number of rows.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("committed_ns", T.LongType()),
])


class LakeTable:
    """A declared table stored as partitioned snappy Parquet with a commit log."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: Sequence[str] = (), marks_by: Sequence[str] = (),
                 mark_col: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self.marks_by = list(marks_by)
        self.mark_col = mark_col
        names = set(schema.fieldNames())
        missing = [c for c in self.partition_by if c not in names]
        if missing:
            raise ValueError(f"partition columns {missing} are not declared")

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def log_path(self) -> str:
        return f"{self.path}/_log"

    @property
    def marks_path(self) -> str:
        return f"{self.path}/_marks"

    def log(self) -> list[T.Row]:
        """Committed entries in commit order."""
        try:
            rows = self.spark.read.schema(LOG_SCHEMA).json(self.log_path).collect()
        except AnalysisException:
            return []
        return sorted(rows, key=lambda r: (r.committed_ns, r.attempt))

    def exists(self) -> bool:
        return bool(self.log())

    def committed_batches(self) -> set[str]:
        return {r.batch_id for r in self.log() if r.batch_id is not None}

    def visible_attempts(self) -> list[str]:
        entries = self.log()
        start = 0
        for i, entry in enumerate(entries):
            if entry.kind == "replace":
                start = i
        seen, attempts = set(), []
        for entry in entries[start:]:
            if entry.batch_id is not None and entry.batch_id in seen:
                continue
            seen.add(entry.batch_id)
            attempts.append(entry.attempt)
        return attempts

    def read(self) -> DataFrame:
        """The committed content, columns in declared order and types."""
        return self._read(self.visible_attempts())

    def read_batch(self, batch_id: str) -> DataFrame:
        """The rows committed under a batch id; none if there is no such commit."""
        return self._read([r.attempt for r in self.log() if r.batch_id == batch_id][:1])

    def _read(self, attempts: Sequence[str]) -> DataFrame:
        if not attempts:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.data_path}/attempt={a}" for a in attempts]
        df = (self.spark.read.schema(self._read_schema()).option("basePath", self.data_path)
              .parquet(*paths))
        return df.select(*self.schema.fieldNames())

    def _read_schema(self) -> T.StructType:
        return T.StructType(
            [f for f in self.schema.fields if f.name not in self.partition_by]
            + [T.StructField("attempt", T.StringType())]
            + [self.schema[c] for c in self.partition_by])

    def stored_marks(self) -> DataFrame | None:
        """Latest ``mark_col`` per ``marks_by`` key over the committed content.

        Read from the small per-commit summaries, not from the rows, so the
        cost follows the number of commits and keys, never the table size.
        None when the table has no commits.
        """
        attempts = self.visible_attempts()
        if not attempts:
            return None
        schema = T.StructType([self.schema[c] for c in self.marks_by]
                              + [T.StructField("_stored", self.schema[self.mark_col].dataType)])
        try:
            # A commit made without summaries has no marks folder: the read fails.
            marks = self.spark.read.schema(schema).parquet(
                *[f"{self.marks_path}/attempt={a}" for a in attempts])
        except AnalysisException:
            marks = self.read().select(*self.marks_by, F.col(self.mark_col).alias("_stored"))
        return marks.groupBy(*self.marks_by).agg(F.max("_stored").alias("_stored"))

    def conform(self, df: DataFrame) -> DataFrame:
        """Match columns by name; absent columns become NULL, undeclared ones are an error."""
        declared = self.schema.fieldNames()
        extra = [c for c in df.columns if c not in declared]
        if extra:
            raise ValueError(f"columns {extra} are not declared for {self.path}")
        return df.select(*[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in self.schema.fields])

    def _write(self, df: DataFrame, kind: str, batch_id: str | None,
               sort_within: Sequence[str] = ()) -> str:
        attempt = uuid.uuid4().hex
        # No shuffle by partition value: a hot value (a third of the rows) would
        # land in one task. Each task writes its own files per value instead.
        out = self.conform(df)
        if sort_within:
            out = out.sortWithinPartitions(*self.partition_by, *sort_within)
        writer = out.write.mode("errorifexists").option("compression", "snappy")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.data_path}/attempt={attempt}")
        if self.marks_by:
            # Per-key latest value of the rows just written, read back from the
            # new files: work proportional to the batch, committed with it.
            written = self.spark.read.schema(self._read_schema()).parquet(
                f"{self.data_path}/attempt={attempt}")
            (written.groupBy(*self.marks_by).agg(F.max(self.mark_col).alias("_stored"))
             .coalesce(1).write.mode("errorifexists")
             .parquet(f"{self.marks_path}/attempt={attempt}"))
        entry = [(batch_id, attempt, kind, time.time_ns())]
        (self.spark.createDataFrame(entry, LOG_SCHEMA).coalesce(1)
         .write.mode("append").json(self.log_path))
        return attempt

    def append(self, df: DataFrame, batch_id: str | None = None,
               sort_within: Sequence[str] = ()) -> bool:
        """Append rows; with a batch id, a batch already committed is skipped.

        Returns True when rows were committed by this call.
        """
        if batch_id is not None and batch_id in self.committed_batches():
            return False
        self._write(df, "append", batch_id, sort_within)
        return True

    def replace(self, df: DataFrame, sort_within: Sequence[str] = ()) -> None:
        """Write new content to a new attempt and switch readers to it atomically."""
        self._write(df, "replace", None, sort_within)

    def replace_batch(self, df: DataFrame, batch_id: str,
                      sort_within: Sequence[str] = ()) -> bool:
        """``replace`` under a batch id; a batch already committed is skipped."""
        if batch_id in self.committed_batches():
            return False
        self._write(df, "replace", batch_id, sort_within)
        return True

    def create(self, mode: str = "ignore") -> bool:
        """Create the table empty. ``ignore`` leaves an existing table; ``overwrite`` empties it."""
        if mode not in ("ignore", "overwrite"):
            raise ValueError(f"unknown create mode {mode!r}")
        if mode == "ignore" and self.exists():
            return False
        self.replace(self.spark.createDataFrame([], self.schema))
        return True

    def write(self, df: DataFrame, mode: str = "append") -> bool:
        """Write with ``append``, ``overwrite`` or ``ignore`` semantics."""
        if mode == "append":
            return self.append(df)
        if mode == "overwrite":
            self.replace(df)
            return True
        if mode == "ignore":
            if self.exists():
                return False
            self.replace(df)
            return True
        raise ValueError(f"unknown write mode {mode!r}")
