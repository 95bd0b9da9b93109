"""Structured Streaming runs of the ingest and merge jobs over arriving files.

Each stream reads a folder of fetch-log (or quote) files with an explicit
schema and hands every micro-batch to the same batch logic as the batch jobs
via ``foreachBatch``. Fetched rows are kept with their fetch time, so a fetch that arrives late or
in parts still gives the table that one batch load would. The checkpoint and the micro-batch id name the commit of the write, so a
micro-batch replayed after a restart finds its commit and adds nothing; the
stream's checkpoint records which files were consumed. Per-key marks are read
from the small summaries each commit stores with its rows, so they survive
restarts with the table and cost nothing like a scan of it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake import schemas
from ratelake.operators import incremental as inc
from ratelake.plans.common import LOAD_TIME, lake_table
from ratelake.plans.scans import SWAP_KEY, latest_per_key
from ratelake.session import shared_dir
from ratelake.sources.lake import LakeTable


def _run(stream: DataFrame, handle, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query


def commit_id(checkpoint: str, batch_id: int) -> str:
    """Names a micro-batch among all streams that write a table: a new checkpoint counts from 0 again."""
    return f"{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}-{batch_id}"


def _read_files(spark: SparkSession, source_dir: str, schema, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _apply_arrivals(batch: DataFrame, batch_name: str, table: LakeTable, arrived: LakeTable,
                    in_order: Callable[[DataFrame], DataFrame],
                    from_all: Callable[[DataFrame], DataFrame]) -> None:
    """Bring ``table`` to what one load of all fetched rows seen so far would store.

    ``batch`` holds usable fetched rows; ``arrived`` keeps all of them, with their fetch time. Later
    steps read the batch from there, so that its texts are parsed once. Series
    whose fetches are all later than those seen before go through ``in_order``, which gives the rows
    to append. A fetch split over micro-batches, or one that arrives late, can change what earlier
    rows stored: its series are computed again by ``from_all`` from every row that arrived.
    """
    if batch_name in table.committed_batches():
        return
    seen = arrived.stored_marks()
    # Kept before the table changes: if this run stops in between, the repeated batch counts as late.
    arrived.append(batch, batch_id=batch_name)
    batch = arrived.read_batch(batch_name)
    if seen is None:
        table.append(in_order(batch), batch_id=batch_name)
        return
    first = batch.groupBy("series_id").agg(F.min("fetched_at").alias("first"))
    late = first.join(seen, "series_id").where(F.col("first") <= F.col("_stored")).select("series_id")
    late = late.persist()
    if late.isEmpty():
        table.append(in_order(batch), batch_id=batch_name)
    else:
        again = from_all(arrived.read().join(late, "series_id", "left_semi"))
        new = in_order(batch.join(late, "series_id", "left_anti"))
        kept = table.read().join(late, "series_id", "left_anti")
        table.replace_batch(kept.unionByName(again).unionByName(new), batch_name)
    late.unpersist()


def _arrivals(spark: SparkSession, lake: str, name: str, schema: str) -> LakeTable:
    """The table of usable fetched rows behind a streamed table, with the latest fetch per series."""
    return LakeTable(spark, f"{lake}/raw/_arrived_{name}", T.StructType.fromDDL(schema),
                     marks_by=["series_id"], mark_col="fetched_at")


def stream_market_ingest(spark: SparkSession, source_dir: str, catalog: DataFrame, lake: str,
                         checkpoint: str, load_time: dt.datetime = LOAD_TIME,
                         files_per_batch: int = 1) -> LakeTable:
    """Incremental market ingest over quote-fetch files, which may arrive in any order and split."""
    table = lake_table(spark, lake, "us_market_data")
    arrived = _arrivals(spark, lake, "us_market_data",
                        "series_id string, fetched_at timestamp_ntz, date date, value double")

    def appended(rows: DataFrame, marks: DataFrame | None = None) -> DataFrame:
        new = inc.apply_fetches_in_order(rows.withColumnRenamed("value", "number"), ["series_id"], marks)
        return inc.market_output(new.withColumnRenamed("number", "value"), catalog, load_time)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = inc.market_quotes(batch, catalog).withColumnRenamed("number", "value")
        _apply_arrivals(rows, commit_id(checkpoint, batch_id), table, arrived,
                        lambda new: appended(new, table.stored_marks()), appended)

    _run(_read_files(spark, source_dir, schemas.QUOTE_FETCHES, files_per_batch), handle,
         checkpoint)
    return table


def stream_vintage_ingest(spark: SparkSession, source_dir: str, catalog: DataFrame, lake: str,
                          checkpoint: str, load_time: dt.datetime = LOAD_TIME,
                          files_per_batch: int = 1) -> LakeTable:
    """Indicator-release ingest over release-fetch files, in any order and split; each release once."""
    table = lake_table(spark, lake, "us_economic_indicators")
    arrived = _arrivals(spark, lake, "us_economic_indicators",
                        "series_id string, observation_date date, realtime_start date, "
                        "fetched_at timestamp_ntz, value double, realtime_end date")
    release = ["series_id", "observation_date", "realtime_start"]

    def from_all(rows: DataFrame) -> DataFrame:
        return inc.release_output(inc.first_deliveries(rows), catalog, load_time)

    def in_order(rows: DataFrame) -> DataFrame:
        new = inc.first_deliveries(rows).join(table.read().select(*release), release, "left_anti")
        return inc.release_output(new, catalog, load_time)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _apply_arrivals(inc.usable_releases(batch, catalog), commit_id(checkpoint, batch_id),
                        table, arrived, in_order, from_all)

    _run(_read_files(spark, source_dir, schemas.RELEASE_FETCHES, files_per_batch), handle,
         checkpoint)
    return table


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The latest quote per key over the current table and a new batch.

    Taking the maximum of (load time, source, rate) per key makes the merge
    idempotent and lets late-loaded rows replace older loads whatever order
    the files arrive in.
    """
    rows = batch if current is None else current.unionByName(batch)
    return latest_per_key(rows, SWAP_KEY)


def stream_swap_merge(spark: SparkSession, source_dir: str, lake: str, checkpoint: str,
                      files_per_batch: int = 1) -> LakeTable:
    """Keep a current swap-quote table (one row per key) up to date from arriving files."""
    shared_dir(spark)
    table = LakeTable(spark, f"{lake}/raw/current_swap_quotes", schemas.SWAP_QUOTES,
                      ["curve_type"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if commit_id(checkpoint, batch_id) in table.committed_batches():
            return
        current = table.read() if table.exists() else None
        merged = merge_latest(current, batch)
        table.replace_batch(merged, commit_id(checkpoint, batch_id))

    _run(_read_files(spark, source_dir, schemas.SWAP_QUOTES, files_per_batch), handle,
         checkpoint)
    return table


