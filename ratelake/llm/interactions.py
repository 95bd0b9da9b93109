"""Filter interaction audit: what each text filter removes, in every order of applying them.

Documents arrive as a stream of files. One filter drops copies of a text that has a smaller id
elsewhere, which can't be known before all files are in. So a state keeps the smallest id
seen of each text. When a smaller one arrives, the earlier holder's filter mask is taken back from the counters
and counted again as a copy. The counters (documents per part, mask and labels) are small, and every
filter order is worked out from them.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from ratelake.llm.common import map_slices
from ratelake.session import new_run_dir

#: Each filter's bit in a mask. A: few words, B: repeated words, C: many capitals, D: marks, E: a copy.
BITS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}
COPY = BITS["E"]
MARKS = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(65, 91))
FILES_PER_BATCH = 64
#: Groups of texts for each shuffle partition. One state for each text would cost a call for each.
GROUPS = 16
#: Distinct texts that a task gathers before it hands them on.
GATHERED = 200_000

#: How many documents share a text's digest, an id, and all that is counted. ``later``: copies of a smaller id, without their own.
HOLDERS = "digest binary, doc_id long, part string, mask int, quality int, toxic int, later boolean, n long"
CHANGES = "part string, mask int, quality int, toxic int, change long"
STATE = "texts binary"


def own_mask(text: bytes) -> int:
    """The filters that a text fails by itself: all but the one for copies."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (BITS["A"] * (len(words) < 200) | BITS["B"] * (100 * len(set(words)) < 50 * len(words))
            | BITS["C"] * (100 * capitals > 3 * len(text.decode("utf-8"))) | BITS["D"] * bool(MARKS.search(text)))


def _masked(docs: DataFrame) -> DataFrame:
    def step(batch):
        texts = [(t or "").encode("utf-8") for t in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "part": [p or "" for p in batch.column("part").to_pylist()],
                "mask": list(map(own_mask, texts)), "digest": [hashlib.blake2b(t, digest_size=16).digest() for t in texts]}

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"), F.col("lang").cast("string").alias("part"))
    return map_slices(rows, lambda: step, "doc_id long, part string, mask int, digest binary")


def _gathered(rows: DataFrame) -> DataFrame:
    """Rows with equal text and counters merged within a task, so that a text with very many copies sends few rows on."""
    schema = StructType.fromDDL(HOLDERS)
    arrow, names = to_arrow_schema(schema), schema.names

    def merged(lowest: dict, counts: dict) -> pa.RecordBatch:
        found: dict[tuple, int] = {}
        for (digest, doc_id, *cell), n in counts.items():
            later = doc_id is not None and doc_id != lowest[digest]
            key = (digest, None if later else doc_id, *cell, later)  # a copy's own id no longer matters
            found[key] = found.get(key, 0) + n
        columns = [*zip(*found), found.values()]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowest: dict[bytes, int] = {}
        counts: dict[tuple, int] = {}
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in names[:6])):
                digest, doc_id = row[:2]
                low = lowest.get(digest)
                if doc_id is not None and (low is None or doc_id < low):
                    lowest[digest] = doc_id
                counts[row] = counts.get(row, 0) + 1
            if len(counts) >= GATHERED:
                yield merged(lowest, counts)
                lowest, counts = {}, {}
        if counts:
            yield merged(lowest, counts)

    return rows.select(names[:6]).mapInArrow(run, schema)


def _updated(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes to the counters from new rows of one group of texts.

    The state holds each text's smallest id, and what the documents with that id were counted as.
    """
    texts: dict[bytes, tuple[int, dict]] = pickle.loads(state.get[0]) if state.exists else {}
    changes: dict[tuple, int] = {}

    def count(cell: tuple, n: int, copy: bool) -> None:
        cell = (cell[0], cell[1] | COPY if copy else cell[1], *cell[2:])
        changes[cell] = changes.get(cell, 0) + n

    for frame in frames:
        ids = [None if missing else int(i) for i, missing in zip(frame["doc_id"], frame["doc_id"].isna())]
        cells = zip(frame["part"], frame["mask"].tolist(), frame["quality"].tolist(), frame["toxic"].tolist())
        for digest, doc_id, cell, later, n in zip(frame["digest"], ids, cells, frame["later"].tolist(), frame["n"].tolist()):
            low, held = texts.get(digest, (None, {}))
            if doc_id is not None and (low is None or doc_id < low):
                for old, m in held.items():  # no longer the first of their text
                    count(old, -m, False)
                    count(old, m, True)
                low, held = texts[digest] = doc_id, {}
            first = not later and (doc_id is None or doc_id == low)
            count(cell, n, not first)
            if first and doc_id is not None:
                held[cell] = held.get(cell, 0) + n
    state.update((pickle.dumps(texts),))
    yield pd.DataFrame([(*cell, n) for cell, n in changes.items() if n], columns=["part", "mask", "quality", "toxic", "change"])


def count_masks(stream: DataFrame, labels: DataFrame, folder: str, groups: int | None = None) -> DataFrame:
    """Documents per part, mask, quality and toxic, once all files of ``stream`` (doc_id, text, lang) are processed.

    ``folder`` keeps the stream's checkpoint and the changes of each micro-batch. A run that was
    stopped goes on where it was; a repeated micro-batch replaces its own changes. Texts are dealt to
    ``groups`` states by their digest, by default in proportion to the shuffle partitions; a run that
    goes on in a folder needs the number it began with.
    """
    spark = stream.sparkSession
    groups = groups or GROUPS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(c) for c in ("quality", "toxic")])
    marked = _masked(stream).join(known, "doc_id", "left").fillna(0, ["quality", "toxic"])
    changes = _gathered(marked).withColumn("texts", F.pmod(F.xxhash64("digest"), F.lit(groups))).groupBy("texts").applyInPandasWithState(
        _updated, CHANGES, STATE, "append", GroupStateTimeout.NoTimeout)
    cell = ["part", "mask", "quality", "toxic"]

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(cell).agg(F.sum("change").alias("change")).coalesce(1).write.mode("overwrite").parquet(f"{folder}/changes/batch={batch_id}")

    spark.createDataFrame([], CHANGES).write.mode("overwrite").parquet(f"{folder}/changes/batch=none")  # there may be no files
    query = changes.writeStream.foreachBatch(keep).option("checkpointLocation", f"{folder}/stream").trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema(CHANGES).parquet(f"{folder}/changes/batch=*").groupBy(cell).agg(F.sum("change").alias("n"))


def audit_orders(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, per part, from documents per part, mask and labels."""
    orders = F.split(F.lit(",".join(map("".join, permutations(BITS)))), ",")
    failed = F.concat_ws("", *[F.when(F.col("mask").bitwiseAND(bit) > 0, name) for name, bit in BITS.items()])
    cells = (counts.select("*", failed.alias("failed"), F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(BITS)))).alias("step"))
             .withColumn("filter", F.expr("substring(filter_order, step, 1)")))
    fails = F.contains(F.col("failed"), F.col("filter"))
    earlier = F.expr("translate(failed, left(filter_order, step - 1), '') != failed")
    removed = fails & ~earlier
    total = lambda which, name: F.sum(F.when(which, F.col("n")).otherwise(0)).alias(name)
    table = cells.groupBy("part", "filter_order", "step", "filter").agg(
        total(~fails & ~earlier, "kept"), total(removed, "removed"), total(fails & earlier, "redundant"),
        total(F.col("failed") == F.col("filter"), "unique_fails"), total(removed & (F.col("quality") == 1), "good_lost"),
        total(removed & (F.col("toxic") == 1), "toxic_lost"))
    shares = table.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return table.join(shares, ["part", "filter"]).drop("filter")


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, folder: str | None = None,
                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Audit five filters over the Parquet files at ``path`` (doc_id, text, lang), in all 120 orders.

    One row for each part (language; null counts as empty text), filter_order and step. A null text is
    empty. A null id is never a copy and makes no other row one; of rows that repeat the smallest id of
    a text none is a copy. Labels (doc_id, quality, toxic) may be missing, null or repeated: a document
    has a label if any row says 1. An empty table gives no rows. Other columns are not read.
    """
    schema = StructType([f for f in spark.read.parquet(path).schema if f.name in ("doc_id", "text", "lang")])
    pattern = f"{path[:-1]}[{path[-1]}]"  # matches just the path; streams take a single file only as a pattern
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
    return audit_orders(count_masks(stream, labels, folder or new_run_dir(spark, "filter-audit")))
