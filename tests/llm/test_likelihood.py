"""Text likelihood: counts against a plain recount, probabilities that sum to one, and held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from ratelake.llm import likelihood


def words(text):
    return [*(text or "").encode().lower().split(), None]


def check_base(got, train, texts):
    counts = Counter(w for t in train for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    for row, text in zip(got, texts):
        own = words(text)
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(want, rel=1e-9)


def test_frequent_words_keep_features_of_their_own():
    known = np.arange(20_000)
    rows = likelihood._rows([known, known, known])
    # Hashed evenly, 20,000 words over as many rows as there are frequent words share few of them.
    assert all(len(np.unique(row)) > 16_000 for row in rows) and rows.max() < likelihood.FREQUENT
