"""Vector operators against brute force, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelake.llm import neighbours, topk

SCHEMA = "vec_id long, embedding array<float>, label int, id long, score string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 16))
    for centre in (0, 1):  # groups wider than a neighbour list, not all of whose members link
        vectors[20 + 40 * centre:60 + 40 * centre] = vectors[centre] + rng.normal(size=(40, 16)) * 0.13
    vectors[200:210] = vectors[199]
    found = [(i, v.astype(np.float32).tolist(), i % 2 if i > 110 else 0, 1, None) for i, v in enumerate(vectors)]
    found += [(400, None, 0, 1, "x"), (401, [0.0] * 16, 0, 1, "x"), (402, [float("nan")] * 16, 0, 1, "x"), (403, [None, *[1.0] * 15], 0, 1, "x"),
              (404, [float("inf"), *[1.0] * 15], 0, 1, "x"), (405, found[5][1], None, 1, "x"), (406, [], 0, 1, "x")]
    return found


def test_links_equal_brute_force(spark, rows):
    got = {r.vec_id: r for r in neighbours.link_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    unit = np.array([r[1] for r in rows[:300]], np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    labels = np.array([r[2] for r in rows[:300]])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    name = np.arange(300)
    while (low := np.where(linked, name, 999).min(axis=1)).tolist() != name.tolist():
        name = low
    assert [(got[i].n_links, got[i].component_id) for i in range(300)] == list(zip(linked.sum(axis=1) - 1, name))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(400, 407))


def families(spark):
    """Two families of 12 vectors: cosines of about 0.999 within a family and 0.985 across."""
    rng = np.random.default_rng(1)
    base, off = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
    vectors = [base + side * 0.08 * off + rng.normal(size=32) * 0.0055 for side in (-1, 1) for _ in range(12)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    cosines = unit @ unit.T
    assert cosines.min() >= 0.981 and cosines[:12, :12].min() > cosines[:12, 12:].max()
    return spark.createDataFrame([(i, v.tolist(), 0, 1, "x") for i, v in enumerate(vectors)], SCHEMA)


def test_links_beyond_full_lists_count(spark):
    got = neighbours.link_vectors(families(spark)).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(23, 0)}


def test_all_vectors_are_compared_when_the_search_fails(spark, monkeypatch):
    search = neighbours._first_edges
    monkeypatch.setattr(neighbours, "_first_edges", lambda classes, seed: search(classes, seed).limit(0))
    monkeypatch.setattr(neighbours, "BLOCK", 7)
    got = neighbours.link_vectors(families(spark), most_rounds=1).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(23, 0)}


def test_recall_is_measured_where_links_are_rare(spark, monkeypatch):
    """One linked pair that no audited vector belongs to, and a first search that finds nothing."""
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(120, 24))
    vectors[117] = vectors[31] + rng.normal(size=24) * 0.05
    table = spark.createDataFrame([(i, v.tolist(), 0, 1, "x") for i, v in enumerate(vectors)], SCHEMA)
    search, sample = neighbours._first_edges, neighbours._sampled
    monkeypatch.setattr(neighbours, "_first_edges", lambda classes, seed: search(classes, seed).limit(0 if seed == 0 else 10**6))
    monkeypatch.setattr(neighbours, "_sampled", lambda classes, count: sample(classes.where(~F.col("vec_id").isin(31, 117)), 20))
    got = {r.vec_id: (r.n_links, r.component_id) for r in neighbours.link_vectors(table).collect()}
    assert got[31] == got[117] == (1, 31)
    assert sum(n for n, _ in got.values()) == 2


def test_wide_vectors(spark):
    rng = np.random.default_rng(3)
    wide = rng.normal(size=(6, 5000))
    wide[4] = wide[1] * 2 + rng.normal(size=5000) * 0.01
    got = neighbours.link_vectors(spark.createDataFrame([(i, v.tolist(), 0, 1, "x") for i, v in enumerate(wide)], SCHEMA)).collect()
    assert {r.vec_id: r.component_id for r in got} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 1, 5: 5}


def test_top_products_equal_brute_force(spark, rows):
    got = topk.top_products(spark.createDataFrame([*rows, (None, rows[0][1], 1, 1, "x")], SCHEMA).repartition(3)).collect()
    usable = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    whole = {r[0]: np.floor(256 * np.array(r[1] or [0.0] * 16)).astype(int) for r in usable}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_repeated_ids_and_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], 1, 1, "x"), (0, [1.0, 2.0], 1, 1, "x"), (1, [0.5], 1, 1, "x")], SCHEMA)
    assert sorted(map(tuple, topk.top_products(table).collect())) == sorted(2 * [(0, 1, 0, 5 * 256**2), (0, 2, 1, 128 * 256)])
    assert [(r.vec_id, r.n_links, r.component_id) for r in neighbours.link_vectors(table).orderBy("vec_id").collect()] == [(0, 1, 0), (0, 1, 0), (1, 0, 1)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert topk.top_products(empty).count() == neighbours.link_vectors(empty).count() == 0
