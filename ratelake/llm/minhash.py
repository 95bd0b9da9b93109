"""Near-duplicate documents by one-permutation MinHash.

One hash of each shingle fills all bins of a signature; empty bins borrow from others by a fixed
random walk (optimal densification). Bands of bins form buckets. Each bucket offers star-shaped
candidate edges, from one centre to its members, so that a bucket costs as many pairs as it has
members. Signatures rule out most candidates; the others are confirmed on their full shingle sets.

Buckets can still hold several groups after that. Their members are compared exactly through an index
of each one's rarest shingles: two similar sets must share one of these. A passage that many texts
have in common is no rare shingle, so it brings none of them together.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.llm.common import filter_slices, gather_tasks, map_slices, stored
from ratelake.llm.components import connected_components

WORDS = 5
BANDS, ROWS = 40, 5
#: A link needs at least this share (in percent) of the union in common.
PERCENT = 75
#: Cells that count shingles by hash, to tell rare ones from common ones.
CELLS = 1 << 18
#: Members of a bucket that are compared at once with as many others.
BLOCK = 256
#: A rare shingle with at most this many members gives pairs instead of blocks.
FEW = 32
CACHE_SIZE = 500_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words; a full cache starts anew."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_SIZE:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; a shorter text is one shingle, an empty one has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(WORDS, len(codes))
    total = np.full(len(codes) - size + 1, size, np.uint64)
    for j in range(size):
        total = mixed(total * MIX + codes[j:len(codes) - size + 1 + j])
    return np.unique(total)


def signature(shingles: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """The smallest hash in each bin. An empty bin takes the value of the first filled one on its own random walk."""
    low = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    place = (shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
    np.minimum.at(low, place.astype(np.int64), mixed(shingles))
    filled = np.zeros(bins, bool)
    filled[place.astype(np.int64)] = True
    empty, step = np.flatnonzero(~filled), 0
    while len(empty):
        step += 1
        source = (mixed(empty.astype(np.uint64) * MIX + np.uint64(step)) % np.uint64(bins)).astype(np.int64)
        found = filled[source]
        low[empty[found]] = low[source[found]]
        empty = empty[~found]
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of a signature."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in low.reshape(BANDS, ROWS).T:
        keys = mixed(keys * MIX + row)
    return keys.astype(np.int64)


def _signatures(docs: DataFrame) -> DataFrame:
    """doc_id, set size, digest of the whole set, one byte of each signature bin, and bucket keys of every row."""

    def start():
        hashes = WordHashes()

        def step(batch):
            with np.errstate(over="ignore"):
                sets = [shingle_set(t, hashes) for t in batch.column("text").to_pylist()]
                lows = [signature(s) if len(s) else s for s in sets]
                keys = [band_keys(low) if len(low) else [] for low in lows]
            return {"doc_id": batch.column("doc_id"), "n_shingles": list(map(len, sets)), "digest": _digests(sets),
                    "sketch": [low.astype(np.uint8).tobytes() for low in lows], "bands": keys}
        return step

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), start,
                      "doc_id long, n_shingles long, digest binary, sketch binary, bands array<long>")


def _digests(sets: list[np.ndarray]) -> list[bytes]:
    return [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]


def _full_sets(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(id, shingles) of the given classes (id, digest, doc_id), from one document of each."""

    def start():
        hashes = WordHashes()

        def step(batch):
            with np.errstate(over="ignore"):
                sets = [shingle_set(t, hashes) for t in batch.column("text").to_pylist()]
            return {"digest": _digests(sets), "shingles": [s.astype(np.int64) for s in sets]}
        return step

    wanted = classes.select(F.col("doc_id").alias("wanted_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
    sets = map_slices(texts.select("text"), start, "digest binary, shingles array<long>")
    return sets.dropDuplicates(["digest"]).join(classes.select("id", "digest"), "digest").select("id", "shingles")


def similar_enough(sizes: np.ndarray, others: np.ndarray, bins: np.ndarray, other_bins: np.ndarray) -> np.ndarray:
    """Which sets can be similar enough to their partner, by their sizes and signatures.

    The share of equal bins estimates the similarity. Pairs more than six standard deviations below the
    limit are ruled out; small sets fill few bins, so their estimate is rougher.
    """
    few, part = np.minimum(sizes, others), PERCENT / 100
    least = part - 6 * np.sqrt(part * (1 - part) / (0.5 * np.minimum(few, BANDS * ROWS)))
    return (100 * few >= PERCENT * np.maximum(sizes, others)) & ((bins == other_bins).mean(axis=1) >= least)


def _bins(sketches) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, BANDS * ROWS)


def _likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) that can be similar enough."""
    side = lambda end: classes.select(F.col("id").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("sketch").alias(f"sketch_{end}"))

    def keep(batch):
        column = lambda name: batch.column(name).to_pylist()
        return similar_enough(np.array(column("n_a")), np.array(column("n_b")), _bins(column("sketch_a")), _bins(column("sketch_b")))

    return filter_slices(pairs.join(side("b"), "b").join(side("a"), "a"), lambda: keep).select("a", "b")


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough. The centre ``a`` may have very many partners."""
    likely = stored(_likely(pairs, classes), "minhash")
    ends = likely.select(F.col("a").alias("id")).unionByName(likely.select(F.col("b").alias("id"))).distinct()
    sets = stored(_full_sets(docs, classes.join(ends, "id", "left_semi")), "minhash")
    members = likely.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    both = members.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
    common = F.size(F.array_intersect("left", "right"))
    return both.where(100 * common >= PERCENT * (F.size("left") + F.size("right") - common)).select("a", "b")


def _named(members: DataFrame, names: DataFrame | None) -> DataFrame:
    """band, id and component of the buckets' members; one without links is its own component."""
    if names is None:
        return members.select("band", "id", F.col("id").alias("component"))
    return members.select("band", "id").join(names, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _possible_across(frame: pd.DataFrame) -> pd.DataFrame:
    """The rows of the blocks ``low`` and ``high`` that can have a link to another component in the other block."""
    bins, sizes, names, block = _bins(frame["sketch"]), *(frame[c].to_numpy() for c in ("n_shingles", "component", "block"))
    left, right = np.flatnonzero(block == frame["low"].iloc[0]), np.flatnonzero(block == frame["high"].iloc[0])
    alive = np.zeros(len(frame), bool)
    for i in left:
        others = right[names[right] != names[i]]
        hit = others[similar_enough(sizes[i], sizes[others], bins[i], bins[others])]
        alive[hit] = True
        alive[i] |= len(hit) > 0
    return frame.loc[alive, ["band", "low", "high", "id", "component", "block"]]


def _links_across(frame: pd.DataFrame) -> pd.DataFrame:
    """Edges (a, b) that join the components linked between the blocks ``low`` and ``high`` of a bucket."""
    ids, block, sizes = frame["id"].to_numpy(), frame["block"].to_numpy(), frame["shingles"].map(len).to_numpy()
    names = np.unique(frame["component"], return_inverse=True)[1]
    words, codes = np.unique(np.concatenate(frame["shingles"].tolist()), return_inverse=True)
    owner, alive = np.repeat(np.arange(len(ids)), sizes), np.ones(len(ids), bool)
    while alive.any():  # a link needs this share of a member's own set in other components
        first, last = np.full(len(words), len(ids)), np.full(len(words), -1)
        np.minimum.at(first, codes, names[owner])
        np.maximum.at(last, codes, names[owner])
        shared = np.bincount(owner, (first != last)[codes], len(ids))
        able = alive & (100 * shared >= PERCENT * sizes)
        if (able == alive).all():
            break
        alive, codes, owner = able, codes[able[owner]], owner[able[owner]]
    left, right = np.flatnonzero(alive & (block == frame["low"].iloc[0])), np.flatnonzero(alive & (block == frame["high"].iloc[0]))
    found = []
    if len(left) and len(right):
        ends = np.searchsorted(owner, np.arange(len(ids) + 1))
        others = codes[np.isin(owner, right)]
        starts = np.cumsum([0, *sizes[right][:-1]])
        own = np.zeros(len(words), bool)
        for i in left:
            mine = codes[ends[i]:ends[i + 1]]
            own[mine] = True
            common = np.add.reduceat(own[others], starts, dtype=np.int64)
            own[mine] = False
            hit = right[(100 * common >= PERCENT * (sizes[i] + sizes[right] - common)) & (names[right] != names[i])]
            joined, at = np.unique(names[hit], return_index=True)
            found += [(ids[i], ids[j]) for j in hit[at]]
            names[np.isin(names, joined)] = names[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """(band, id): as ``band``, those of each set's shingles of which any similar set must have one.

    Two sets with enough in common share a shingle among the first quarter of each, in any order that is
    the same for all sets. This one puts rare shingles first, by counts of their hash's cell.
    """

    def start(send):
        counts = np.zeros(CELLS, np.int64)

        def add(batch):
            cells = batch.column("shingles").flatten().to_numpy() & (CELLS - 1)
            counts.__iadd__(np.bincount(cells, minlength=CELLS))

        def finish():
            at = np.flatnonzero(counts)
            send({"cell": at, "n": counts[at]})
        return add, finish

    table = gather_tasks(sets.select("shingles"), start, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(CELLS, np.int64)
    counts[table["cell"]] = table["n"]

    def step(batch):
        ids, found = [], [np.empty(0, np.int64)]
        for i, shingles in zip(batch.column("id").to_pylist(), batch.column("shingles")):
            own = shingles.values.to_numpy()
            n = counts[own & (CELLS - 1)]
            first = np.lexsort((own, n))[:len(own) - -(-PERCENT * len(own) // 100) + 1]
            found.append(own[first[n[first] > 1]])  # a shingle counted once is in no other set
            ids.append(np.full(len(found[-1]), i))
        return {"band": np.concatenate(found), "id": np.concatenate([np.empty(0, np.int64), *ids])}

    return map_slices(sets.select("id", "shingles"), lambda: step, "band long, id long")


def _joined_in_full(members: DataFrame, names: DataFrame | None, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Edges (a, b) that join all linked components within buckets, by comparing the members of different ones.

    Of shingles with the same members one is enough. Where a shingle has few members, each pair is taken
    once over all shingles. More members are compared in blocks, but for those of the largest component
    with each other.
    """
    named = _named(members, names)
    mixed_up = named.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    rest = stored(named.join(mixed_up.select("band"), "band", "left_semi").select("id").distinct(), "minhash")
    sets = stored(_full_sets(docs, classes.join(rest, "id", "left_semi")), "minhash")
    named = stored(_named(_rare_shingles(sets), names), "minhash")
    parts = named.groupBy("band", "component").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("mark"))
    groups = (parts.groupBy("band").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.bit_xor("mark").alias("mark"))
              .where("n > main.n").dropDuplicates(["n", "mark"]))
    groups = stored(groups, "minhash")
    few = named.join(groups.where(F.col("n") <= FEW).select("band"), "band").groupBy("band").agg(F.collect_list(F.struct("component", "id")).alias("m"))
    across = F.transform("m", lambda x: F.transform(F.filter("m", lambda y: y["component"] > x["component"]), lambda y: F.struct(
        F.least(x["id"], y["id"]).alias("a"), F.greatest(x["id"], y["id"]).alias("b"))))
    pairs = _confirmed(few.select(F.inline(F.flatten(across))).distinct(), classes, docs)
    open_ = groups.where(F.col("n") > FEW).select(
        "band", F.col("main.component").alias("main"), F.ceil((F.col("n") - F.col("main.n")) / BLOCK).cast("int").alias("few"),
        F.ceil(F.col("main.n") / BLOCK).cast("int").alias("many"))
    inner, at = F.col("component") == F.col("main"), F.xxhash64("id")
    block = F.when(inner, F.col("few") + F.pmod(at, "many")).otherwise(F.pmod(at, "few")).cast("int")
    last = F.when(inner, F.col("few") - 1).otherwise(F.col("few") + F.col("many") - 1)
    blocks = (named.join(open_, "band").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
              .select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "component", "block"))
    possible = (blocks.join(classes.select("id", "n_shingles", "sketch"), "id").groupBy("band", "low", "high")
                .applyInPandas(_possible_across, "band long, low int, high int, id long, component long, block int"))
    found = stored(possible, "minhash").join(sets, "id").groupBy("band", "low", "high").applyInPandas(_links_across, "a long, b long")
    return found.unionByName(pairs)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """n_shingles, component_id and kept for each row of ``docs`` (doc_id, text).

    Documents with equal sets are one class from the start. Each bucket's members are offered to the
    one that meets most others. Where a bucket still holds several components after that, the members of different
    ones are compared through their rare shingles. component_id is the smallest doc_id
    of a component; a text without words is linked with nothing and is its own component. Rows with
    equal doc_id are judged by their own text. A null doc_id takes part, and is kept only where no
    row of its component has an id. Other columns are not read.
    """
    signed = stored(_signatures(docs), "minhash")
    classes = stored(signed.where("n_shingles > 0").groupBy("digest")
                     .agg(F.min("doc_id").alias("doc_id"), F.any_value(F.struct("n_shingles", "sketch", "bands")).alias("s"))
                     .select("digest", "doc_id", "s.*")
                     .withColumn("id", F.monotonically_increasing_id()), "minhash")
    buckets = classes.select("id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(buckets.join(shared, "band"), "minhash")
    # The text that others were copied from meets each of them in more buckets than they meet each other.
    central = members.join(members.groupBy("id").agg(F.sum("n").alias("met")), "id")
    centres = central.groupBy("band").agg(F.max(F.struct("met", "id")).alias("centre")).select("band", F.col("centre.id").alias("centre"))
    stars = (members.join(centres, "band").where("centre != id")
             .select(F.least("centre", "id").alias("a"), F.greatest("centre", "id").alias("b")).distinct())
    links = stored(_confirmed(stars, classes, docs), "minhash")
    names = None if links.isEmpty() else stored(connected_components(links), "minhash")
    found = stored(_joined_in_full(members, names, classes, docs), "minhash")
    if not found.isEmpty():
        names = stored(connected_components(links.unionByName(found)), "minhash")
    own = classes.select("id", "digest", F.col("doc_id").alias("first_id"))
    if names is None:
        grouped = own.withColumn("component_id", F.col("first_id"))
    else:
        joined = own.join(names, "id", "left").withColumn("component", F.coalesce("component", "id"))
        lowest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
        grouped = joined.join(lowest, "component")
    result = signed.drop("bands", "sketch").join(grouped.select("digest", "component_id"), "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without all but one row of each group of near-duplicates: the smallest doc_id stays.

    All columns are kept. Of rows with equal id and text one stays; other rows that share an id stay
    or go together.
    """
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return (docs.join(kept, F.col("doc_id").cast("long").eqNullSafe(F.col("kept_id")), "left_semi")
            .dropDuplicates(["doc_id", "text"]))
