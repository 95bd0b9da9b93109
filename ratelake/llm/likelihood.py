"""Text likelihood by a hashed maximum-entropy model of words.

A word's probability is that of its class, given the words before it, times its share of the class.
A class is reached by yes-or-no decisions, each by the weights of hashed features: single earlier words
(with skips) and pairs. The first decision is whether the word is frequent. Frequent words then have
classes by the company they keep, in halves of halves. All others share the last class, in which their
own count decides, so the vocabulary has no limit.

Training passes over the texts in Spark tasks: word counts, the words' company, and then the weights.
What a task sends on is merged over its texts first.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.llm.common import gather_tasks, map_slices, stored

#: Words with a place in the model's classes: the most frequent ones.
FREQUENT = 1 << 16
CLASSES = 64
#: Rows of hashed features, as a power of two: as many as there are frequent words.
ROW_BITS = 16
#: How far back the features look, and the numbers that describe a word's company.
REACH, COMPANY = 3, 18
#: Bits in which a sum of company numbers is kept.
FIELD = 17
#: Curvature that every weight starts with: the more, the less a rare feature counts.
PRIOR = 2.0
#: Words scored at once, distinct words that a task keeps in memory, and words that it counts at once.
BLOCK, KEPT, COUNTED = 1 << 11, 500_000, 1 << 22
#: Weights sent on together.
PART = 1 << 12
#: The end of a text, as a word that no text holds.
END = b"\n"


class Codes(dict):
    """A word's rank among the frequent ones, or a negative 63-bit hash. A full cache starts anew."""

    def __init__(self, frequent: np.ndarray):
        super().__init__()
        self.ranks = dict(zip(frequent.tolist(), range(len(frequent))))

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT:
            self.clear()
        code = -(xxhash.xxh64_intdigest(word) >> 1) - 1
        self[word] = code = self.ranks.get(code, code)
        return code


class Model(NamedTuple):
    frequent: np.ndarray  # codes of frequent words, by rank
    counts: np.ndarray  # and their counts
    total: int  # all training words
    distinct: int
    classes: np.ndarray  # class of each rank, then the class of all other words
    odds: np.ndarray  # log odds of each decision over all words
    weights: np.ndarray  # for each hashed feature row, what it adds to the log odds of each decision

    @property
    def base(self) -> float:
        """log10 of what all smoothed counts sum to, with one place for unknown words."""
        return float(np.log10(self.total + 0.5 * (self.distinct + 1)))

    @property
    def rare(self) -> float:
        """The same for all words that aren't frequent."""
        return float(np.log10(self.total - self.counts.sum() + 0.5 * (self.distinct - len(self.counts) + 1)))


def _decisions() -> tuple[np.ndarray, np.ndarray]:
    """The decisions that lead to each class, and their answers: 1, -1, or 0 where the class is reached before."""
    depth, names = CLASSES.bit_length() - 1, np.arange(CLASSES)
    taken, answers = np.zeros((depth + 1, CLASSES + 1), np.int64), np.zeros((depth + 1, CLASSES + 1), np.float32)
    answers[0] = np.append(np.full(CLASSES, -1), 1)
    for k in range(depth):
        taken[k + 1, :-1] = (1 << k) + (names >> (depth - k))
        answers[k + 1, :-1] = (names >> (depth - 1 - k) & 1) * 2 - 1
    return taken, answers


DECISIONS, ANSWERS = _decisions()


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words (A-Z only), separated by ASCII white space, and the end."""
    return [*(text or "").encode("utf-8").lower().split(), END]


def _coded(texts: list, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all texts' words, one after the other, and each text's number of words."""
    found = [np.fromiter(map(codes.__getitem__, words_of(t)), np.int64) for t in texts]
    return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))


def _earlier(codes: np.ndarray, sizes: np.ndarray, known: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each word's rank (``known`` for other words), and those of the words 1 to REACH before it (``known + 1``: none)."""
    ranks = np.where(codes < 0, known, codes)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return ranks, [np.where(place >= k, np.roll(ranks, k), known + 1) for k in range(1, REACH + 1)]


def _rows(before: list[np.ndarray]) -> np.ndarray:
    """Hashed feature rows of each context: every single earlier word, and the last two together."""
    features = [*before, before[0] * (1 << 20) + before[1]]
    found = np.empty((len(features), len(before[0])), np.int64)
    for k, values in enumerate(features):
        x = (values.astype(np.uint64) * np.uint64(len(features)) + np.uint64(k + 1)) * np.uint64(0x9E3779B97F4A7C15)
        found[k] = ((x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - ROW_BITS)
    return found


def _log_odds(rows: np.ndarray, classes: np.ndarray, model: Model) -> tuple[list[np.ndarray], np.ndarray]:
    """The weights behind each decision that leads to the words' classes, and its log odds in their contexts."""
    taken = DECISIONS[:, classes]
    cells = [row * CLASSES + taken for row in rows]
    odds = model.odds[taken]
    for cell in cells:
        odds += model.weights.take(cell)
    return cells, odds


def _count_words(docs: DataFrame) -> DataFrame:
    """(word, n): the code and count of every distinct word."""

    def start(send: Callable):
        codes, found = Codes(np.empty(0, np.int64)), []

        def flush():
            words, n = np.unique(np.concatenate([np.empty(0, np.int64), *found]), return_counts=True)
            send({"word": words, "n": n})
            found.clear()

        def add(batch):
            found.append(_coded(batch.column("text").to_pylist(), codes)[0])
            if sum(map(len, found)) >= COUNTED:
                flush()
        return add, flush

    return gather_tasks(docs.select("text"), start, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _ranked(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(ranks): the ranks of each text's words, -1 for words that aren't frequent."""

    def start():
        codes = Codes(frequent)

        def step(batch):
            found, sizes = _coded(batch.column("text").to_pylist(), codes)
            ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
            return {"ranks": pa.ListArray.from_arrays(ends, pa.array(np.maximum(found, -1), pa.int32()))}
        return step

    return map_slices(docs.select("text"), start, "ranks array<int>")


def _contexts(batch: pa.RecordBatch, known: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """``_earlier`` for texts as ``_ranked`` gives them."""
    texts = batch.column("ranks")
    return _earlier(texts.flatten().to_numpy().astype(np.int64), texts.value_lengths().to_numpy(), known)


def _company(texts: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """For each frequent word, the mean random code of the words before and after it."""
    known = len(frequent)
    # The numbers are 0 or 1. One float sums three of them exactly, each in a field of its own.
    fields = np.arange(3) * FIELD
    tossed = np.random.default_rng(7).integers(0, 2, (COMPANY // 3, known + 2, 3))
    packed = (tossed << fields).sum(axis=2).astype(np.float64)

    def start(send: Callable):
        sums = np.zeros((COMPANY // 3, 3, known + 1), np.int64)

        def add(batch):
            ranks, before = _contexts(batch, known)
            for at in range(0, len(ranks), 1 << FIELD - 2):
                own, last = ranks[at:at + (1 << FIELD - 2)], before[0][at:at + (1 << FIELD - 2)]
                for codes, total in zip(packed, sums):
                    found = np.bincount(own, codes[last], known + 1) + np.bincount(last, codes[own], known + 2)[:-1]
                    total += found.astype(np.int64) >> fields[:, None] & (1 << FIELD) - 1

        def finish():
            found = sums.reshape(COMPANY, -1)[:, :known]
            at = np.flatnonzero(found.any(axis=0))
            send({"word": at, **{f"s{k}": found[k][at] for k in range(COMPANY)}})
        return add, finish

    columns = [f"s{k}" for k in range(COMPANY)]
    table = gather_tasks(texts, start, "word int, " + ", ".join(f"{c} long" for c in columns))
    found = table.groupBy("word").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()  # a row for each frequent word
    company = np.zeros((known, COMPANY))
    company[found["word"]] = found[columns]
    return company


def split_by_company(company: np.ndarray, counts: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """A class for each word: all words are halved again and again along the direction in which their company differs most.

    The binary digits of a class tell the halves, the first one first.
    """
    vectors = company / np.maximum(counts, 1)[:, None]
    found = np.zeros(len(counts), np.int64)
    for _ in range(int(np.log2(classes))):
        halves = found * 2
        for name in np.unique(found):
            own = np.flatnonzero(found == name)
            weight = counts[own] / counts[own].sum()
            centred = vectors[own] - weight @ vectors[own]
            direction = np.linalg.eigh((centred * weight[:, None]).T @ centred)[1][:, -1]
            order = np.argsort(centred @ direction, kind="stable")
            halves[own[order[np.cumsum(weight[order]) - weight[order] / 2 > 0.5]]] += 1
        found = halves
    return found


def _overall_odds(mass: np.ndarray) -> np.ndarray:
    """Log odds of each decision, given how much all words of each class count."""
    yes, no = (np.bincount(DECISIONS.ravel(), (mass * (ANSWERS == answer)).ravel(), CLASSES) for answer in (1, -1))
    # Where one side has no words, the other one is certain.
    return np.clip(np.log(np.maximum(yes, 1e-40)) - np.log(np.maximum(no, 1e-40)), -80, 80).astype(np.float32)


def _fit(rows: np.ndarray, classes: np.ndarray, model: Model, curvature: np.ndarray) -> None:
    """Move the weights towards the decisions that these words took, each by its gradient over its curvature so far."""
    for at in range(0, len(classes), BLOCK):
        own = classes[at:at + BLOCK]
        cells, odds = _log_odds(rows[:, at:at + BLOCK], own, model)
        answers = ANSWERS[:, own]
        missed = 1 / (1 + np.exp(answers * odds))
        bend, gradient = (missed * (1 - missed) * np.abs(answers)).ravel(), (missed * answers).ravel()
        cells = [cell.ravel() for cell in cells]
        for cell in cells:
            np.add.at(curvature, cell, bend)
        for cell in cells:
            np.add.at(model.weights, cell, gradient / (curvature.take(cell) + np.float32(PRIOR)))


def _weights(texts: DataFrame, model: Model) -> np.ndarray:
    """The weights of all features: each task fits its own texts, and the mean goes by how much each task knows of a weight."""
    size = CLASSES << ROW_BITS

    def start(send: Callable):
        curvature = np.zeros(size, np.float32)
        own = model._replace(weights=np.zeros(size, np.float32))

        def add(batch):
            ranks, before = _contexts(batch, len(model.frequent))
            _fit(_rows(before), model.classes[ranks], own, curvature)

        def finish():
            # Three digits are enough for a mean; the root keeps large curvatures within 16 bits.
            for part in range(0, size, PART):
                known = curvature[part:part + PART]
                if known.any():
                    send({"part": [part], "weights": [own.weights[part:part + PART].astype(np.float16).tobytes()],
                          "curvature": [np.sqrt(known).astype(np.float16).tobytes()]})
        return add, finish

    def mean(found: pa.Table) -> pa.Table:
        total, known = np.zeros(PART), np.zeros(PART)
        for weights, curvature in zip(found["weights"], found["curvature"]):
            share = np.frombuffer(curvature.as_buffer(), np.float16).astype(np.float64) ** 2
            total += share * np.frombuffer(weights.as_buffer(), np.float16)
            known += share
        merged = (total / np.where(known > 0, known, 1)).astype(np.float32)
        return pa.table({"part": pa.array([found["part"][0].as_py()], pa.int32()), "weights": pa.array([merged.tobytes()], pa.binary())})

    table = gather_tasks(texts, start, "part int, weights binary, curvature binary")
    weights = np.zeros(size, np.float32)
    for row in table.groupBy("part").applyInArrow(mean, "part int, weights binary").collect():  # as large as the model
        weights[row["part"]:row["part"] + PART] = np.frombuffer(row["weights"], np.float32)
    return weights


def learn(docs: DataFrame) -> tuple[Model, DataFrame]:
    """A model of the texts of ``docs``, and the table (word, n) of all counts, written to the shared folder.

    A null text is an empty one. Without documents, every word is unknown and has probability 1.
    """
    counts = stored(_count_words(docs), "word-counts")
    sums = counts.agg(F.count("*").alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("total")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    frequent, own = top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    texts = stored(_ranked(docs, frequent), "ranked-words")
    classes = split_by_company(_company(texts, frequent), own) if len(own) else np.empty(0, np.int64)
    mass = np.append(np.bincount(classes, own + 0.5, CLASSES), sums["total"] - own.sum() + 0.5 * (sums["distinct"] - len(own) + 1))
    model = Model(frequent, own, sums["total"], sums["distinct"], np.append(classes, CLASSES), _overall_odds(mass), np.zeros(0, np.float32))
    model = model._replace(weights=_weights(texts, model))
    return model, counts


def class_shares(model: Model) -> np.ndarray:
    """log10 of each frequent word's share of its class; last, that of any other word before its own count is added."""
    mass = np.bincount(model.classes[:-1], model.counts + 0.5, CLASSES)
    return np.append(np.log10(model.counts + 0.5) - np.log10(mass[model.classes[:-1]]), -model.rare)


def word_logs(codes: np.ndarray, sizes: np.ndarray, model: Model, inner: np.ndarray) -> np.ndarray:
    """log10 of each word's probability after the words before it; ``inner`` is ``class_shares``."""
    ranks, before = _earlier(codes, sizes, len(model.frequent))
    found, features = inner[ranks], _rows(before)
    for at in range(0, len(ranks), BLOCK):
        own = model.classes[ranks[at:at + BLOCK]]
        answers = ANSWERS[:, own]
        against = np.exp(-answers * _log_odds(features[:, at:at + BLOCK], own, model)[1]) * np.abs(answers)
        found[at:at + BLOCK] -= np.log10((1 + against).prod(axis=0, dtype=np.float64))
    return found


def _scored(docs: DataFrame, model: Model) -> DataFrame:
    """Sums over each text's frequent words, and the codes of all others."""
    inner, smooth = class_shares(model), np.append(np.log10(model.counts + 0.5), 0.0)

    def start():
        codes = Codes(model.frequent)

        def step(batch):
            found, sizes = _coded(batch.column("text").to_pylist(), codes)
            first, others = np.cumsum(sizes) - sizes, found < 0
            ends = np.cumsum(np.add.reduceat(others, first, dtype=np.int64))
            return {"doc_id": batch.column("doc_id"), "n_tokens": sizes, "n_frequent": sizes - np.diff(ends, prepend=0),
                    "base_sum": np.add.reduceat(smooth[np.where(others, -1, found)], first),
                    "score_sum": np.add.reduceat(word_logs(found, sizes, model, inner), first),
                    "others": pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(found[others]))}
        return step

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), start,
                      "doc_id long, n_tokens long, n_frequent long, base_sum double, score_sum double, others array<long>")


def score_texts(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score for each row of ``docs`` (doc_id, text).

    Both scores are log10 probabilities of the whole text and its end; ``base_score`` takes each word
    by its smoothed count alone. A null text is an empty one, of which only the end is scored. Repeated
    rows are scored alike and null ids pass through; other columns are not read.
    """
    rows = stored(_scored(docs, model).withColumn("row", F.monotonically_increasing_id()), "likelihood")
    # Rare words are joined with their counts. None of them is frequent, so no key is hot.
    others = rows.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    sums = others.join(counts, "word").groupBy("row").agg(
        F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 0.5)).alias("smooth"))
    joined = rows.drop("others").join(sums, "row", "left").fillna(0, ["known", "smooth"])
    unknown: Column = (F.col("n_tokens") - F.col("n_frequent") - F.col("known")) * float(np.log10(0.5))
    tail = F.col("smooth") + unknown
    return joined.select("doc_id", "n_tokens", (F.col("n_frequent") + F.col("known")).alias("n_known"),
                         F.lit(model.total).cast("long").alias("train_tokens"),
                         (F.col("base_sum") + tail - F.col("n_tokens") * model.base).alias("base_score"),
                         (F.col("score_sum") + tail).alias("score"))
