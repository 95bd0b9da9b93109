"""Near-duplicate vectors by NN-descent.

Every vector starts with neighbours from a few random orders and improves its list by looking at its
neighbours' neighbours. An audit decides whether the graph is complete enough: it counts the links found
among those that a sample of vectors really has. A sampled vector without links gets a made twin at the
threshold, so that recall is also measured where links are rare.
Every link met on the way counts for the components, also where a full list has no room for it. While
the audit fails, lists grow; if it never passes, all vectors of a label are compared. The links
within a component are counted in blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelake.llm.common import stored
from ratelake.llm.components import connected_components

THRESHOLD = 0.98
#: Neighbours that a vector's list holds at first, and the least cosine that lets one in.
LIST_SIZE, REACH = 8, 0.9
ORDERS, BITS, NEAR = 24, 24, 6
BLOCK = 1024
AUDITED = 200
PLANE_COLUMNS = 4096


def usable(vector: Column) -> Column:
    """Whether a vector can have a direction: no null or non-finite component, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors) -> np.ndarray:
    """Rows of length 1 in double precision. Shorter vectors are filled with zeros."""
    width = max(map(len, vectors))
    rows = np.array([v if len(v) == width else np.pad(v, (0, width - len(v))) for v in vectors], np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _planes(seed: int, width: int) -> np.ndarray:
    """Random directions for vectors of any width; narrower vectors meet the same leading columns."""
    blocks = range(-(-width // PLANE_COLUMNS))
    return np.hstack([np.random.default_rng([seed, k]).normal(size=(ORDERS * BITS, PLANE_COLUMNS)) for k in blocks])[:, :width]


def _first_edges(classes: DataFrame, seed: int) -> DataFrame:
    """Candidate edges (a, b, cosine) between vectors that stand close in one of several random orders.

    An order sorts the vectors of a label by the signs of random projections. All orders are sorted
    in one range partitioning, which splits groups of any size.
    """

    def signed(batches):
        for frame in batches:
            rows = unit_rows(frame["vector"])
            bits = (rows @ _planes(seed, rows.shape[1]).T > 0).reshape(len(rows), ORDERS, BITS)
            codes = bits @ (1 << np.arange(BITS - 1, -1, -1))
            yield frame.assign(codes=list(codes))

    def close(batches):
        rest = None
        for frame in batches:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            ids, group, rows = frame["id"].to_numpy(), frame["group"].to_numpy(), unit_rows(frame["vector"])
            for gap in range(1, min(NEAR, len(frame) - 1) + 1):
                cosine = np.einsum("ij,ij->i", rows[:-gap], rows[gap:])
                hit = (cosine >= REACH) & (group[:-gap] == group[gap:])
                yield pd.DataFrame({"a": ids[:-gap][hit], "b": ids[gap:][hit], "cosine": cosine[hit]})
            rest = frame.tail(NEAR)

    coded = classes.select("id", "label", "vector").mapInPandas(signed, "id long, label long, vector array<double>, codes array<long>")
    laid = coded.select("id", "vector", "label", F.posexplode("codes").alias("turn", "code"))
    # With an id as the last key, equal codes spread over partitions as well.
    laid = (laid.withColumn("group", F.xxhash64("label", "turn")).repartitionByRange("group", "code", "id")
            .sortWithinPartitions("group", "code", "id"))
    return laid.select("id", "group", "vector").mapInPandas(close, "a long, b long, cosine double")


def _ranked(edges: DataFrame, size: int, threshold: float) -> DataFrame:
    """Each vector's neighbours (a, b, cosine, n) by falling cosine, from edges in either direction: the best ``size`` and all links."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))
    best = Window.partitionBy("a").orderBy(F.desc("cosine"), F.xxhash64("a", "b"))
    return (both.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).withColumn("n", F.row_number().over(best))
            .where((F.col("n") <= size) | (F.col("cosine") >= threshold)))


def _refined(lists: DataFrame, classes: DataFrame) -> DataFrame:
    """Edges from each vector to its neighbours' neighbours."""
    vectors = classes.select("id", "vector")
    offers = (lists.join(vectors.withColumnRenamed("id", "b"), "b").groupBy("a")
              .agg(F.collect_list(F.struct("b", "vector")).alias("offers")))  # a list's size at most
    asked = lists.select(F.col("a").alias("asker"), F.col("b").alias("a"))
    asked = asked.join(vectors.select(F.col("id").alias("asker"), F.col("vector").alias("own")), "asker").join(offers, "a")

    def compare(batches):
        for frame in batches:
            found = []
            for asker, own, offered in zip(frame["asker"], frame["own"], frame["offers"]):
                rows = unit_rows([own, *[o["vector"] for o in offered]])
                cosine = rows[1:] @ rows[0]
                found += [(asker, o["b"], c) for o, c in zip(offered, cosine) if c >= REACH and o["b"] != asker]
            yield pd.DataFrame(found, columns=["a", "b", "cosine"])

    return asked.select("asker", "own", "offers").mapInPandas(compare, "a long, b long, cosine double")


def _sampled(classes: DataFrame, count: int) -> pd.DataFrame:
    """``count`` vectors chosen by a hash."""
    return classes.orderBy(F.xxhash64("id"), "id").select("id", "label", "vector").limit(count).toPandas()


def _twins(chosen: pd.DataFrame, threshold: float) -> list[tuple]:
    """A made vector (id, label, vector, origin) for each chosen one, in a random direction at a cosine just above the threshold.

    Their ids are negative. A vector of one component has no such direction; its twin is a copy.
    """
    rng, cosine = np.random.default_rng(0), min(1.0, threshold + 1e-9)
    made = []
    for n, (origin, label, vector) in enumerate(zip(chosen["id"], chosen["label"], chosen["vector"])):
        own = unit_rows([vector])[0]
        side = rng.normal(size=len(own))
        side -= (side @ own) * own
        side *= np.sqrt(1 - cosine**2) / np.linalg.norm(side) if len(own) > 1 else 0.0
        made.append((-1 - n, int(label), (cosine * own + side).tolist(), int(origin)))
    return made


def _true_links(classes: DataFrame, chosen: pd.DataFrame, threshold: float) -> DataFrame:
    """All links (a, b) of the chosen vectors, found by brute force."""

    def compare(batches):
        own = chosen["vector"].tolist()
        for frame in batches:
            rows = unit_rows([*own, *frame["vector"]])
            hit = (rows[len(own):] @ rows[:len(own)].T >= threshold) & (frame["label"].to_numpy()[:, None] == chosen["label"].to_numpy())
            i, j = np.nonzero(hit)
            found = pd.DataFrame({"a": chosen["id"].to_numpy()[j], "b": frame["id"].to_numpy()[i]})
            yield found[found["a"] != found["b"]]

    return classes.select("id", "label", "vector").mapInPandas(compare, "a long, b long")


def _block_pairs(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` once for each pair of blocks (low, high) that their own ``block`` is part of; groups are cut into blocks of ``BLOCK``."""
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = rows.join(sizes, group).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    return (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))


def _all_joined(classes: DataFrame, threshold: float) -> DataFrame:
    """Edges (a, b) that join what links join, by comparing all vectors of each label.

    A task compares two blocks and returns one edge for each linked vector, never all links.
    """

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        rows, block, ids = unit_rows(frame["vector"]), frame["block"].to_numpy(), frame["id"].to_numpy()
        left, right = np.flatnonzero(block == frame["low"].iloc[0]), np.flatnonzero(block == frame["high"].iloc[0])
        linked = rows[left] @ rows[right].T >= threshold
        own, last = np.arange(len(left)), None
        while last is None or (own != last).any():  # the smallest name spreads along links
            last, there = own, np.where(linked, own[:, None], len(left)).min(axis=0, initial=len(left))
            own = np.minimum(own, np.where(linked, there, len(left)).min(axis=1, initial=len(left)))
        hit = there < len(left)
        ends = np.concatenate([ids[left], ids[right][hit]])
        return pd.DataFrame({"a": ids[left][np.concatenate([own, there[hit]])], "b": ends}).query("a != b")

    return (_block_pairs(classes.select("label", "id", "vector"), "label").select("label", "low", "high", "id", "block", "vector")
            .groupBy("label", "low", "high").applyInPandas(compare, "a long, b long"))


def _counted(members: DataFrame, threshold: float) -> DataFrame:
    """(id, n): the vectors linked with each one, copies included, by comparing each component in blocks.

    A task compares two blocks and returns one number for each vector, never pairs.
    """

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        rows, block = unit_rows(frame["vector"]), frame["block"].to_numpy()
        copies, low, high = frame["copies"].to_numpy(), frame["low"].iloc[0], frame["high"].iloc[0]
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        linked = rows[left] @ rows[right].T >= threshold
        n = np.zeros(len(frame), np.int64)
        n[left] = linked @ copies[right]
        if low == high:
            n -= np.where(linked.diagonal(), copies, 0)[np.argsort(left)]
        else:
            n[right] = copies[left] @ linked
        return pd.DataFrame({"id": frame["id"], "n": n})

    return (_block_pairs(members, "component").select("component", "low", "high", "id", "block", "copies", "vector").groupBy("component", "low", "high")
            .applyInPandas(compare, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")))


def _twins_found(links: DataFrame, twins: DataFrame, names: DataFrame) -> int:
    """How many twins link with their origin, or with a vector of its component. ``links`` are (twin, vector)."""
    def named(name: str, column: str) -> DataFrame:
        return names.select(F.col("id").alias(name), F.col("component").alias(column))

    ends = (links.join(twins.select(F.col("id").alias("a"), "origin"), "a").join(named("b", "x"), "b", "left")
            .join(named("origin", "y"), "origin", "left"))
    return ends.where((F.col("b") == F.col("origin")) | (F.col("x") == F.col("y"))).select("a").distinct().count()


def link_vectors(table: DataFrame, threshold: float = THRESHOLD, least_recall: float = 0.999, most_rounds: int = 6) -> DataFrame:
    """n_links, component_id and kept for each row of ``table`` (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine, in double precision, is at least
    ``threshold``. Equal vectors of a label are one class from the start. A vector without a label
    or a direction links with nothing. component_id is the smallest vec_id reachable by links. Rows
    that repeat an id are judged by their own vector. Null ids take part and never name a component
    that has another id. Other columns are not read.
    """
    vector = F.transform("embedding", lambda x: x.cast("double") + 0.0)  # -0.0 becomes 0.0
    rows = table.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"))
    rows = rows.withColumn("fit", usable(F.col("vector")) & F.col("label").isNotNull())
    # Two independent 64-bit hashes stand for label and vector.
    key = F.when(F.col("fit"), F.struct(F.xxhash64("label", "vector").alias("x"), F.xxhash64(F.reverse("vector"), "label").alias("y")))
    rows = rows.withColumn("key", key)
    classes = stored(rows.where("fit").groupBy("key").agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"),
                                                          F.any_value("label").alias("label"), F.any_value("vector").alias("vector"))
                     .withColumn("id", F.monotonically_increasing_id()), "vectors")
    chosen = _sampled(classes, AUDITED)
    truth = stored(_true_links(classes, chosen, threshold), "vectors")
    linked = [r.a for r in truth.select("a").distinct().collect()]  # at most the sampled ids
    planted = _twins(chosen[~chosen["id"].isin(linked)], threshold)
    twins = stored(table.sparkSession.createDataFrame(planted, "id long, label long, vector array<double>, origin long"), "vectors")
    searched = classes.select("id", "label", "vector").unionByName(twins.drop("origin"))
    edges, links, met_twins, size = _first_edges(searched, seed=0), None, None, LIST_SIZE
    for turn in range(most_rounds):
        met = stored(_ranked(edges, size, threshold), "vectors")
        lists = met.where(F.col("n") <= size).drop("n")
        improved = stored(_ranked(lists.unionByName(_refined(lists, searched)), size, threshold), "vectors")
        new = met.unionByName(improved).where((F.col("cosine") >= threshold) & (F.col("a") < F.col("b")) & (F.col("b") >= 0)).select("a", "b")
        real, to_twins = new.where("a >= 0"), new.where("a < 0")
        links = real if links is None else links.unionByName(real)
        met_twins = to_twins if met_twins is None else met_twins.unionByName(to_twins)
        names = stored(connected_components(links), "vectors")
        # A link is found if both ends are in one component: its links are counted exactly later.
        ends = truth.join(names.select(F.col("id").alias("a"), F.col("component").alias("x")), "a", "left").join(
            names.select(F.col("id").alias("b"), F.col("component").alias("y")), "b", "left")
        found, total = ends.agg(F.count(F.when(F.col("x") == F.col("y"), 1)), F.count("*")).first()
        complete = found >= least_recall * total
        if complete and _twins_found(met_twins, twins, names) >= least_recall * len(planted):
            break
        edges = improved.where(F.col("n") <= size).drop("n").unionByName(_first_edges(searched, seed=turn + 1))
        size *= 1 if complete else 2  # missing twins call for further orders, not for longer lists
    else:
        names = stored(connected_components(_all_joined(classes, threshold)), "vectors")
    members = classes.join(names, "id", "left").withColumn("component", F.coalesce("component", "id"))
    lowest = members.groupBy("component").agg(F.min("vec_id").alias("component_id"), F.count("*").alias("size"))
    members = members.join(lowest, "component")
    counts = _counted(members.where("size > 1").select("component", "id", "copies", "vector"), threshold)
    linked = (members.select("id", "key", "copies", "component_id").join(counts, "id", "left")
              .select("key", "component_id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")))
    return (rows.select("vec_id", "key").join(linked, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
