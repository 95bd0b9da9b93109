"""Connected components of a graph given as edges, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every end of ``edges`` (a, b); the component is its smallest id.

    Each pass moves every node to its smallest neighbour and keeps the edges that still join
    different nodes. Stars vanish in one pass, chains shrink by a constant factor. The passes are
    written to the shared folder, then read backwards to carry the last names to all nodes. Without
    edges the result is empty.
    """
    levels = []
    while True:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "components")
        levels.append(low)
        left, right = low.select("a", F.col("low").alias("x")), low.select(F.col("a").alias("b"), F.col("low").alias("y"))
        edges = stored(edges.join(left, "a").join(right, "b").where("x != y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "components")
        if edges.isEmpty():
            break
    names = levels.pop()
    for low in reversed(levels):
        onward = names.select(F.col("a").alias("low"), F.col("low").alias("next"))
        names = low.join(onward, "low", "left").select("a", F.coalesce("next", "low").alias("low"))
    return names.select(F.col("a").alias("id"), F.col("low").alias("component"))
