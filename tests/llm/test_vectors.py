"""Embedding operators against brute force on generated vectors."""

import math

import numpy as np
import pytest

from linecast.llm import cap_filters, metric_tree
from linecast.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with copies, near copies, and rows that can't be compared."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(80, 16))
    near = base[:20] + rng.normal(0, 0.02, (20, 16))
    labels = [*range(80), *range(20), *range(5), *range(5)]
    made = np.concatenate([base, near, base[:5], base[:5] * 2])
    rows = [(i, v.tolist(), label % 3) for i, (v, label) in enumerate(zip(made, labels))]
    rows += [(500, None, 1), (501, [0.0] * 16, 1), (502, [math.nan] * 16, 1), (503, [None] * 16, 1), (504, [], 1), (505, base[0].tolist(), None)]
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)


def test_links_equal_all_pairs(vectors):
    rows = [(r.vec_id, np.array(r.embedding, float), r.label) for r in vectors.where("vec_id < 500").collect()]
    links = {i: [j for j, w, b in rows if j != i and a == b and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93] for i, v, a in rows}
    got = cap_filters.near_duplicate_vectors(vectors).collect()
    assert len(got) == vectors.count() and sum(map(len, links.values())) > 10
    for r in got:
        near = links.get(r.vec_id, [])
        assert r.n_links == len(near) and r.component_id <= min([r.vec_id, *near]) and r.kept == (r.component_id == r.vec_id)


def test_pairs_at_the_limit_share_a_filter():
    rng = np.random.default_rng(0)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.normal(size=(2, 400, 64)))
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.93 * a + math.sqrt(1 - 0.93 ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    plan = cap_filters.plan_filters(5_000, 0.93)
    one, two = (set(zip(*map(np.ndarray.tolist, cap_filters.decode_filters(x, *plan)))) for x in (a, b))
    assert len({row for row, _ in one & two}) >= 0.97 * len(a)


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "TREE_VECTORS", 100)
    monkeypatch.setattr(metric_tree, "PAGE_VECTORS", 8)
    rng = np.random.default_rng(5)
    rows = rng.integers(-3, 4, (400, 4))  # few values, so that equal scores and equal vectors abound
    rows[::7, 3] = 0
    cut = [v[:3] if i % 7 == 0 else v for i, v in enumerate(rows)]  # some vectors lack their last component
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(cut)], "vec_id long, vector array<long>")
    got = {}
    for r in metric_tree.top_inner_products(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert len(got) == 20
    for q, best in got.items():
        assert best == sorted((-int(rows[q] @ v), i) for i, v in enumerate(rows) if i != q)[:5]


def test_top_products_of_odd_rows(spark):
    schema = "vec_id long, vector array<long>, rank string, tree string"
    rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, None), (4, [None, 1]), (None, [9, 9]), (5, [])]
    table = spark.createDataFrame([(*r, "x", None) for r in rows], schema)
    asked = spark.createDataFrame([(1, [1, 2], "x", None), (7, [0, 1, 1], "x", None), (8, None, "x", None)], schema)
    got = metric_tree.top_inner_products(table, asked).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 3), (1, 2, 5, 0), (7, 1, 1, 2), (7, 2, 2, 0), (7, 3, 5, 0)]
    assert metric_tree.top_inner_products(table.limit(0), asked).count() == 0
    assert metric_tree.top_inner_products(table, asked.limit(0)).count() == 0


def test_links_of_odd_rows(spark):
    schema = "vec_id long, embedding array<double>, label string, node string, space int"
    rows = [(3, [1.0, 0.0], "a"), (3, [1.0, 0.0], "a"), (None, [1.0, 0.0], "a"), (4, [2.0, 0.0], "a"), (5, [1.0], "a"), (6, [1.0, 0.0], "b")]
    table = spark.createDataFrame([(*r, None, None) for r in rows], schema)
    got = sorted(map(str, (tuple(r) for r in cap_filters.near_duplicate_vectors(table).collect())))
    assert got == sorted(map(str, [(3, 3, 3, True), (3, 3, 3, True), (None, 3, 3, False), (4, 3, 3, False), (5, 0, 5, True), (6, 0, 6, True)]))
    assert cap_filters.near_duplicate_vectors(table.limit(0)).count() == 0


def test_components_reach_the_smallest_node(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 90: 90, 95: 90, 100: 90}
