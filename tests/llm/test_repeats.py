"""Periodic runs against a search over all periods and stretches."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

from ratelake.llm import repeats


def true_runs(words: list) -> list[tuple[int, int, int]]:
    """Every (start, period, length), found by following each period through the text."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(6, 4 * period):
                    found.setdefault((start, i - start), period)  # smaller periods come first
                start = i - period + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def collapsed(words: list[str]) -> str:
    gone = {i for start, period, length in true_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts() -> list[str]:
    rng, texts = random.Random(8), ["", "a", "a a a a a", "a a a a a a", " a  b\ta b\na b a b a b a b a b a b "]
    for _ in range(700):
        words: list[str] = []
        while len(words) < rng.choice([8, 30, 90]):
            unit = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(1, 9))]
            words += (unit * rng.randint(1, 7))[:rng.randint(1, 50)]
        texts.append(" ".join(words))
    return texts


def test_runs_equal_brute_force(spark):
    texts = made_up_texts()
    got = {r.doc_id: r for r in repeats.find_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = text.encode().split()
        want = true_runs(words)
        assert [tuple(r) for r in got[i].runs] == want, text
        best = min(want, key=lambda r: (-Fraction(r[2], r[1]), r[0], r[1]), default=None)
        assert (got[i].main and tuple(got[i].main)) == best
        assert got[i].collapsed.decode() == collapsed([w.decode() for w in words])


def test_long_periodic_texts_stay_fast(spark):
    texts = ["a " * 400_000, " ".join(f"w{i % 70_001}" for i in range(300_000)), ("a " * 999 + "b ") * 300]
    got = repeats.find_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select("doc_id", "main").collect()
    assert {r.doc_id: tuple(r.main) for r in got} == {0: (0, 1, 400_000), 1: (0, 70_001, 300_000), 2: (0, 1, 999)}
