"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8 bytes; each filter's
largest response feeds a softmax over languages. Training runs in NumPy on a bounded sample of
labelled texts; prediction covers every window of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.llm.common import filter_slices, map_slices

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)


@dataclass
class ByteNetwork:
    """``filters[w]`` has shape (w, 256, filters); ``dense`` maps pooled responses to languages."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    shift: np.ndarray
    dense: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Response of each filter at each position: (windows, positions, filters)."""
        table, last = self.filters[width], windows.shape[1] - width + 1
        total = table[0].take(windows[:, :last], axis=0)
        for j in range(1, width):
            total += table[j].take(windows[:, j:last + j], axis=0)
        return total

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([self.responses(windows, w).max(axis=1) for w in WIDTHS], axis=1)
        return log_softmax(np.maximum(pooled + self.shift, 0) @ self.dense + self.bias)


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def windows_of(data: bytes) -> np.ndarray:
    """All bytes of a text as rows of ``WINDOW`` bytes, the last one filled with zeros."""
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def train(samples: list[tuple[str, str]], filters: int = 12, epochs: int = 20, batch: int = 64,
          rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network to (text, language) pairs with Adam steps on shuffled batches."""
    languages = sorted({language for _, language in samples})
    parts = [(row, languages.index(language)) for text, language in samples for row in windows_of(text.encode())]
    x, y = np.array([p for p, _ in parts]), np.array([c for _, c in parts])
    rng = np.random.default_rng(seed)
    net = ByteNetwork(
        languages, {w: rng.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in WIDTHS},
        np.zeros(filters * len(WIDTHS), np.float32),
        rng.normal(0, 0.3, (filters * len(WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32))
    weights = [*net.filters.values(), net.shift, net.dense, net.bias]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            rows = order[at:at + batch]
            grads, step = _gradients(net, x[rows], y[rows]), step + 1
            for w, g, m, v in zip(weights, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def _gradients(net: ByteNetwork, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross entropy; only each filter's strongest position passes one on."""
    peaks, pooled = [], []
    for w in WIDTHS:
        found = net.responses(x, w)
        peaks.append(found.argmax(axis=1))
        pooled.append(found.max(axis=1))
    inner = np.concatenate(pooled, axis=1) + net.shift
    active = np.maximum(inner, 0)
    error = np.exp(log_softmax(active @ net.dense + net.bias))
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    back = (error @ net.dense.T) * (inner > 0)
    grads, rows = [], np.arange(len(x))[:, None]
    for k, w in enumerate(WIDTHS):
        count = peaks[k].shape[1]
        grad, own = np.zeros_like(net.filters[w]), back[:, k * count:(k + 1) * count]
        for j in range(w):
            np.add.at(grad[j], (x[rows, peaks[k] + j], np.arange(count)[None, :]), own)
        grads.append(grad)
    return [*grads, back.sum(axis=0), active.T @ error, error.sum(axis=0)]


def learn(docs: DataFrame, per_language: int = 300, pieces: int = 3) -> ByteNetwork:
    """Train on labelled rows (text, lang, doc_id) of ``docs``.

    The sample is bounded: about ``per_language`` documents of each language, chosen by a hash of
    doc_id, with ``pieces`` windows of each, spread over the whole text. Without labelled text the
    network knows no language.
    """
    labelled = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return ByteNetwork([], {}, np.empty(0), np.empty((0, 0)), np.empty(0))
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, 1e6 * per_language / n)])
    spread = F.greatest(F.length("text") - WINDOW, F.lit(0)) / max(pieces - 1, 1)
    starts = F.array_distinct(F.array(*[(spread * k + 1).cast("int") for k in range(pieces)]))
    rows = (labelled.where(draw < share[F.col("lang")])
            .select("lang", "text", F.explode(starts).alias("start"))
            .select("lang", F.expr(f"substring(text, start, {WINDOW})").alias("piece")).collect())
    if not rows:
        rows = labelled.select("lang", F.expr(f"substring(text, 1, {WINDOW})").alias("piece")).limit(per_language).collect()
    return train([(r["piece"], r["lang"]) for r in sorted(rows)])


def _predict(net: ByteNetwork, texts: list[str | None]) -> tuple[list[str], list[float]]:
    names, scores, block = [UNDETERMINED] * len(texts), [0.0] * len(texts), 128
    known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
    if not known or not net.languages:
        return names, scores
    parts = [windows_of(texts[i].encode("utf-8", "replace")) for i in known]
    rows = np.concatenate(parts)
    logs = np.concatenate([net.log_probabilities(rows[at:at + block]) for at in range(0, len(rows), block)])
    # A window counts by its filled bytes, so that a short tail has little say.
    weight = (rows != 0).sum(axis=1).astype(np.float64)
    starts = np.cumsum([0, *map(len, parts)])[:-1]
    mean = np.add.reduceat(logs * weight[:, None], starts) / np.maximum(np.add.reduceat(weight, starts), 1)[:, None]
    probability = np.exp(log_softmax(mean))
    for i, best, row in zip(known, probability.argmax(axis=1), probability):
        names[i], scores[i] = net.languages[best], float(row[best])
    return names, scores


def predict_language(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of ``docs``.

    A null text, or one without a letter, gives ``und`` and 0. Repeated rows and null ids pass
    through; other columns are not read.
    """

    def start():
        def step(batch):
            names, scores = _predict(net, batch.column("text").to_pylist())
            return {"doc_id": batch.column("doc_id"), "lang_pred": names, "score": scores}
        return step

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), start,
                      "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, net: ByteNetwork, least_score: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language is determined with at least ``least_score``."""

    def start():
        return lambda batch: [s >= least_score for s in _predict(net, batch.column("text").to_pylist())[1]]

    return filter_slices(docs, start)
