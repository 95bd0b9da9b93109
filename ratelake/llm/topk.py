"""Exact search for the largest inner products among integer vectors.

Candidates are cut into blocks of descending length. A first look at the longest ones gives every
query a score to beat; by the Cauchy-Schwarz inequality, a query need not visit blocks too short to
beat it. Within a block, products are summed along the axes of a singular value decomposition, the
heaviest first; a pair is given up once its partial sum plus the product of the remaining lengths
falls short. What survives is scored exactly in integers.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.llm.common import stored

SCALE = 256
#: Rows of a block of candidates and of a block of queries.
CANDIDATES, QUERIES = 8192, 4096
#: Levels of length that blocks fall into; their bounds are all that the driver learns of the lengths.
LEVELS = 64


def quantised(vector: Column) -> Column:
    """Each component as floor(256 x) in whole numbers; null if the vector or a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def matrix(vectors, width: int) -> np.ndarray:
    """Integer rows; shorter vectors are filled with zeros, which add nothing to a product."""
    return np.array([v if len(v) == width else np.pad(v, (0, width - len(v))) for v in vectors], np.int64).reshape(len(vectors), width)


def _axes(rows: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all rows, heaviest first, from the sum of their outer products."""

    def sums(batches):
        total = np.zeros((width, width))
        for frame in batches:
            block = matrix(frame["vector"], width).astype(np.float64)
            total += block.T @ block
        yield pd.DataFrame({"i": np.repeat(np.arange(width), width), "j": np.tile(np.arange(width), width), "v": total.ravel()})

    parts = rows.select("vector").mapInPandas(sums, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    gram = np.zeros((width, width))
    for i, j, v in parts.collect():  # width x width numbers
        gram[i, j] = v
    return np.linalg.eigh(gram)[1][:, ::-1]


def best_products(queries: np.ndarray, query_rows: np.ndarray, beat: np.ndarray, block: np.ndarray, block_rows: np.ndarray,
                  ids: np.ndarray, axes: np.ndarray, k: int, chunk: int = 1024) -> list[tuple[int, int, int]]:
    """(query, candidate, score) of the ``k`` best candidates of each query, by position, in a block sorted by length.

    ``beat`` holds a score that each query surely reaches elsewhere. ``*_rows`` name table rows, so
    that a query skips its own; ties go to the smaller of ``ids``.
    """
    width = block.shape[1]
    cuts = sorted({min(width, max(1, width * part // 8)) for part in (2, 4, 6, 8)})
    q, c = queries @ axes, block @ axes
    left = [np.sqrt((x[:, cut:] ** 2).sum(axis=1)) for cut in cuts for x in (q, c)]
    q_length, c_length = np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)
    beat, held = beat.astype(np.float64).copy(), [[] for _ in queries]
    for at in range(0, len(block), chunk):
        part = slice(at, at + chunk)
        slack = 1e-9 * (1 + q_length[:, None] * c_length[part])  # rounding of the rotated sums
        alive = q_length[:, None] * c_length[part] + slack >= beat[:, None]
        if not alive.any():
            break  # all later candidates are shorter
        total, before = 0.0, 0
        for n, cut in enumerate(cuts):
            total = total + q[:, before:cut] @ c[part, before:cut].T
            alive &= total + left[2 * n][:, None] * left[2 * n + 1][part] + slack >= beat[:, None]
            before = cut
        alive &= query_rows[:, None] != block_rows[part]
        for i in np.flatnonzero(alive.any(axis=1)):
            near = np.flatnonzero(alive[i]) + at
            scores = block[near] @ queries[i]
            held[i] = sorted([*held[i], *zip((-scores).tolist(), ids[near].tolist(), near.tolist())])[:k]
            if len(held[i]) == k:
                beat[i] = max(beat[i], -held[i][-1][0])
    return [(i, j, -score) for i, row in enumerate(held) for score, _, j in row]


def top_products(table: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` largest integer inner products of each query: query_id, rank, vec_id, score.

    ``table`` has vec_id and embedding. Rows whose vec_id is divisible by ``every`` are the queries;
    every other row is a candidate, all rows if there are fewer than ``k``. Ties go to the smaller
    vec_id. Vectors that are null or hold a null or non-finite component take no part, nor do rows
    without an id. A row that repeats an id is a row of its own, as query and as candidate.
    Components have to stay below 2**23 in size for exact scores. Other columns are not read.
    """
    spark = table.sparkSession
    rows = (table.select(F.col("vec_id").cast("long"), quantised(F.col("embedding")).alias("vector"))
            .where("vector is not null and vec_id is not null")
            .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))))
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = max(1, math.ceil(count / CANDIDATES))
    ordered = rows.repartitionByRange(blocks, F.desc("length"), "vec_id").withColumn("block", F.spark_partition_id())
    ordered = stored(ordered.withColumn("level", F.floor(F.col("block") * min(LEVELS, blocks) / blocks).cast("int"))
                     .withColumn("row", F.monotonically_increasing_id()), "products")
    width = max(1, width or 0)
    axes = _axes(ordered, width)
    queries = ordered.where(F.col("vec_id") % every == 0).withColumn(
        "part", F.pmod(F.xxhash64("row"), F.lit(max(1, math.ceil(count / every / QUERIES)))).cast("int"))
    found_schema = "query_row long, query_id long, vec_id long, score long"

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        right = right.sort_values("length", ascending=False, kind="stable")
        if left.empty or right.empty:
            return pd.DataFrame([], columns=["query_row", "query_id", "vec_id", "score"])
        found = best_products(matrix(left["vector"], width), left["row"].to_numpy(), left["beat"].to_numpy(),
                              matrix(right["vector"], width), right["row"].to_numpy(), right["vec_id"].to_numpy(), axes, k)
        i, j, scores = map(list, zip(*found)) if found else ([], [], [])
        return pd.DataFrame({"query_row": left["row"].to_numpy()[i], "query_id": left["vec_id"].to_numpy()[i],
                             "vec_id": right["vec_id"].to_numpy()[j], "score": scores})

    def searched(asked: DataFrame, offered: DataFrame) -> DataFrame:
        asked = asked.select("block", "part", "row", "vec_id", "vector", "beat")
        visits = asked.select(F.col("block").alias("at"), F.col("part").alias("by")).distinct()
        pairs = offered.join(visits, F.col("block") == F.col("at")).select(
            "at", "by", *[F.col(c).alias(c) for c in ("row", "vec_id", "vector", "length")])
        return asked.groupBy("block", "part").cogroup(pairs.groupBy("at", "by")).applyInPandas(search, found_schema)

    first = ordered.where("block = 0")
    lowest = F.lit(float("-inf"))
    seen = searched(queries.withColumn("block", F.lit(0)).withColumn("beat", lowest), first)
    bars = seen.groupBy("query_row").agg(F.when(F.count("*") >= k, F.min("score")).alias("bar"))
    bounds = {r["level"]: r["longest"] for r in ordered.groupBy("level").agg(F.max("length").alias("longest")).collect()}
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.lit(longest).alias("longest")) for level, longest in sorted(bounds.items())])
    levels = levels.cast("array<struct<level: int, longest: double>>")  # an empty table has no level to take types from
    asked = (queries.drop("block", "level").join(bars.withColumnRenamed("query_row", "row"), "row", "left")
             .withColumn("beat", F.coalesce(F.col("bar").cast("double"), lowest))
             .withColumn("level", F.explode(F.filter(levels, lambda x: x["longest"] * F.col("length") * (1 + 1e-9) >= F.col("beat"))["level"]))
             .join(ordered.select("level", "block").distinct(), "level"))
    every_find = searched(asked, ordered)
    place = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return (every_find.withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
