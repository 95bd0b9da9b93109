"""Sharding by a hierarchical weighted hash tree.

A key descends from region to rack to shard. At each level every child draws a number from the key
and its own name, weighted by the capacity below it, and the best draw wins. Only a child whose
weight changes can win or lose keys, so movement stays within the subtrees that change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Regions of racks of shard weights.
Tree = list[list[list[float]]]
#: Parts into which each shard is split while its rows are numbered.
SLOT_PARTS = 256


def even_tree(shards: int, per_rack: int = 5, racks_per_region: int = 2) -> Tree:
    """A tree of equal shards, filled rack by rack."""
    racks = [[1.0] * min(per_rack, shards - at) for at in range(0, shards, per_rack)]
    return [racks[at:at + racks_per_region] for at in range(0, len(racks), racks_per_region)]


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own.

    No existing weight changes, so keys move only into the new shard.
    """
    return [*tree, [[weight]]]


def _winner(key: Column, level: str, names: list[int], weights: list[float]) -> Column:
    """The name with the best weighted draw: the smallest exponential variate of rate ``weight``."""
    draws = []
    for name, weight in zip(names, weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(name)), 11).cast("double") + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.ln(uniform) / weight).alias("draw"), F.lit(name).alias("name")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["name"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard, numbered from 0 across the tree, of a key column. A null key has its own fixed place."""
    region = _winner(key, "region", list(range(len(tree))), [sum(map(sum, racks)) for racks in tree])
    place, shard, rack = None, 0, 0
    for r, racks in enumerate(tree):
        names, inner = list(range(rack, rack + len(racks))), None
        chosen = _winner(key, "rack", names, [sum(rack_weights) for rack_weights in racks])
        for name, weights in zip(names, racks):
            own = _winner(key, "shard", list(range(shard, shard + len(weights))), weights)
            inner = F.when(chosen == name, own) if inner is None else inner.when(chosen == name, own)
            shard += len(weights)
        rack += len(racks)
        place = F.when(region == r, inner) if place is None else place.when(region == r, inner)
    return place


def assign_shards(docs: DataFrame, shards: int = 40, added: int = 0) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard of every row of ``docs`` (doc_id, text).

    doc_id and the number of shards alone decide the shard (law ``key``): ``shards`` in the first layout and
    ``added`` ones since. With one more added shard, rows move only into it. ``size`` is the text's
    UTF-8 bytes plus 16, 16 for a null text. ``slot`` numbers a shard's rows from 0 without gaps;
    ``grown_shard`` is the shard once there is one more. Repeated rows get slots of their own, and
    null ids share a shard. Other columns are not read.
    """
    tree = even_tree(shards)
    for _ in range(added):
        tree = with_new_shard(tree)
    key = F.col("doc_id")
    placed = docs.select(
        F.col("doc_id").cast("long"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = (placed.withColumn("shard", shard_of(key, tree)).withColumn("grown_shard", shard_of(key, with_new_shard(tree)))
              .withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_PARTS)).cast("int")))
    return _numbered(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def _numbered(placed: DataFrame) -> DataFrame:
    """Number each shard's rows: parts are numbered on their own, and start after the rows of the parts before."""
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    # At most shards x SLOT_PARTS rows, whatever the number of documents.
    return (placed.withColumn("place", F.row_number().over(within)).join(F.broadcast(starts), ["shard", "part"])
            .withColumn("slot", F.col("first") + F.col("place") - 1))
