"""Periodic runs of words: stretches in which the same few words come again and again.

The diagonals of a text's self-comparison are followed from word to word. Comparing every word with
all its earlier occurrences would cost the square of a frequent word's count, so a word is looked up
together with its context, one context length for each power of two. A lag counts only at the length
that is at least the lag and less than twice as much. There, inside a run, the latest earlier
occurrence lies exactly one period back, so that one lag per word and length is enough to find every
run, and none is found at a multiple of its period.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.llm.common import map_slices

#: A run has at least this many words, and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
SCHEMA = ("doc_id long, runs array<struct<start: long, period: long, length: long>>, "
          "main struct<start: long, period: long, length: long>, collapsed binary")


def latest_lags(names: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far back each name occurred last (0: never), for names at rising places ``at``; and dense new names."""
    order = np.argsort(names, kind="stable")
    same = names[order[1:]] == names[order[:-1]]
    lags = np.zeros(len(at), np.int64)
    lags[order[1:][same]] = (at[order[1:]] - at[order[:-1]])[same]
    dense = np.empty(len(at), np.int64)
    dense[order] = np.concatenate([[0], np.cumsum(~same)])
    return lags, dense


def diagonals(at: np.ndarray, lags: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
    """(start, period, length) of each long enough run whose period is above ``size / 2`` and at most ``size``.

    Every match adds one to its lag's diagonal. The diagonal ends, and is emitted, at the first word
    that doesn't go on with the same lag.
    """
    first = last = lag = -1
    for i, q in zip(at.tolist(), lags.tolist()):
        if i == last + 1 and q == lag:
            last = i
            continue
        if lag > 0 and (length := last - first + lag + size) >= max(LEAST_WORDS, LEAST_PERIODS * lag):
            yield last + 1 - length, lag, length
        first, last, lag = i, i, q
    if lag > 0 and (length := last - first + lag + size) >= max(LEAST_WORDS, LEAST_PERIODS * lag):
        yield last + 1 - length, lag, length


def find_in_texts(words: np.ndarray, place: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs (start, period, length) in texts laid end to end.

    ``words`` are ids that differ between texts, ``place`` is each word's number in its text.
    """
    runs, size, at = [], 1, np.arange(len(words))
    names = words
    while len(at):
        lags, dense = latest_lags(names, at)
        near = (lags > size // 2) & (lags <= size)
        runs += diagonals(at[near], lags[near], size)
        # A context of twice the length can only come again if both of its halves do.
        again = np.bincount(dense)[dense] > 1
        known = np.full(len(words), -1, np.int64)
        known[at[again]] = dense[again]
        at = at[again & (place[at] >= 2 * size - 1)]
        at = at[known[at - size] >= 0]
        names = known[at - size] * len(words) + known[at]
        size *= 2
    return runs


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the most periods, compared exactly; ties go to the smallest start, then period."""
    return min(runs, key=cmp_to_key(lambda a, b: b[2] * a[1] - a[2] * b[1] or (a > b) - (a < b)), default=None)


def _step(batch):
    texts = [(t or "").encode("utf-8").split() for t in batch.column("text").to_pylist()]
    ends = np.cumsum([0, *map(len, texts)])
    codes: dict[bytes, int] = {}
    words = np.fromiter((codes.setdefault(w, len(codes)) for text in texts for w in text), np.int64, ends[-1])
    owner = np.repeat(np.arange(len(texts)), np.diff(ends))
    runs: list[list] = [[] for _ in texts]
    for start, period, length in sorted(find_in_texts(owner * len(codes) + words, np.arange(ends[-1]) - ends[owner])):
        runs[owner[start]].append((int(start - ends[owner[start]]), period, length))
    collapsed = []
    for text, own in zip(texts, runs):
        if own:
            kept = np.ones(len(text), bool)
            for start, period, length in own:
                kept[start + period:start + length] = False
            text = [text[i] for i in np.flatnonzero(kept)]
        collapsed.append(b" ".join(text))
    named = lambda run: run and dict(zip(("start", "period", "length"), run))
    return {"doc_id": batch.column("doc_id"), "runs": [list(map(named, own)) for own in runs],
            "main": [named(strongest(own)) for own in runs], "collapsed": collapsed}


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs, main and collapsed for each row of ``docs`` (doc_id, text).

    Words are separated by ASCII white space and numbered from 0. ``runs`` lists every longest
    stretch with a smallest period q and at least 6 words and 4 q words, by start, then period.
    ``main`` is the run with the most periods, null without runs. ``collapsed`` is the text, as
    UTF-8, with each run cut to its first period and single spaces between words. A null or empty
    text has no words and no runs. Repeated rows are handled alike and null ids pass through; other
    columns are not read. No row depends on another, so there is no shuffle.
    """
    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), lambda: _step, SCHEMA)


def digest_runs(docs: DataFrame) -> DataFrame:
    """Number of runs, the main run, and digests of all runs and of the collapsed text, for each row."""
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    listed = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return find_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "main.start", "main.length", "main.period",
        F.expr("1000 * main.length div main.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
