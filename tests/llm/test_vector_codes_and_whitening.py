"""Vector codes and whitened vectors against plain numpy on generated vectors."""

import hashlib

import numpy as np
import pytest

from linecast.llm import cover_tree, vector_codes, whitening
from linecast.llm.groups import join_groups, merge_tasks
from linecast.llm.singular import right_singular_vectors

SCHEMA = "vec_id long, vector array<long>, rows string, codes string, error int, n string"


def table(spark, vectors, **kwargs):
    return spark.createDataFrame([(i, v.tolist(), "x", None, 7, "y") for i, v in enumerate(vectors)], SCHEMA).repartition(5)


@pytest.mark.parametrize("spread", [2, 60])
def test_trees_assign_like_brute_force(spread):
    rng = np.random.default_rng(1)
    points = rng.integers(-spread, spread, (600, 4)).astype(float)  # few values, so that many distances are equal
    centres = rng.integers(-spread, spread, (40, 4)).astype(float)
    tree = cover_tree.CoverTree.build(points)
    tree = cover_tree.CoverTree.from_bytes(points, tree.to_bytes())
    nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
    assert (tree.nearest(centres) == nearest).all()
    sums = np.zeros((40, 5))
    np.add.at(sums, nearest, np.column_stack([points, np.ones(600)]))
    assert (tree.sums(centres) == sums).all()


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.integers(-500, 500, (700, 8)), rng.integers(-2, 2, (600, 8))])
    coded, books = vector_codes.compress_vectors(table(spark, vectors))
    parts = np.stack(np.split(vectors, 4, axis=1))
    expected = parts[:, :256].copy()

    def nearest():
        return np.stack([((p[:, None] - b) ** 2).sum(2).argmin(1) for p, b in zip(parts, expected)])

    for _ in range(4):
        codes = nearest()
        for k in range(4):
            for entry in np.unique(codes[k]):
                own = parts[k][codes[k] == entry]
                expected[k, entry] = own.sum(0) // len(own)
    assert (books == expected).all()
    codes, rows = nearest(), coded.orderBy("vec_id").collect()
    error = sum(((parts[k] - expected[k][codes[k]]) ** 2).sum(1) for k in range(4))
    assert [r.codes for r in rows] == codes.T.tolist() and [r.error for r in rows] == error.tolist()
    assert coded.columns == ["vec_id", "rows", "n", "codes", "error"]


def test_codes_of_few_and_odd_vectors(spark):
    rows = [(1, [5, 5, 5, 5]), (1, [5, 5, 5, 5]), (None, [1, 2]), (3, [])]
    few = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    coded, books = vector_codes.compress_vectors(few)
    assert books.shape == (4, 4, 1) and sorted(r.error for r in coded.collect()) == [0, 0, 0, 0]
    assert vector_codes.compress_vectors(few.limit(0))[0].count() == 0


def test_code_query_covers_all_usable_embeddings(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        rows = {r.vec_id: r for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()}
        usable = {i for i, r in rows.items() if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)}
        got = vector_codes.compressed_vectors_query(spark, root).collect()
        assert {r.vec_id for r in got} == usable and len(got) == len(usable) and len({r.codebooks_sha256 for r in got}) == 1
        assert all(len(r.code) == 8 and int(r.code, 16) >= 0 for r in got)
        for r in got[:20]:
            assert r.label_error == sum(o.error for o in got if rows[o.vec_id].label == rows[r.vec_id].label)


@pytest.mark.parametrize("made", ["random", "falling", "lacking", "equal", "zero"])
def test_singular_vectors_equal_numpy(made):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(30, 30))
    if made == "falling":
        matrix = matrix * np.logspace(0, -13, 30)
    if made == "lacking":
        matrix[:, 4], matrix[:, 20] = 0, matrix[:, 2]
    if made == "equal":
        matrix = np.linalg.qr(matrix)[0] @ np.diag([5.0] * 3 + [2.0] * 27)
    if made == "zero":
        matrix[:] = 0
    squares, vectors = right_singular_vectors(matrix, 4)
    expected = np.linalg.svd(matrix)[1] ** 2
    assert np.allclose(squares, expected, rtol=1e-12, atol=1e-14 * expected[0])
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * squares[:4], atol=1e-11 * (1 + expected[0]))


def test_whitening_equals_eigenvectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) * [90, 50, 30, 20, 10, 5] + 40).astype(int)
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 200, axis=0)])  # copies must not move the fit
    distinct = np.unique(vectors, axis=0)
    n, mean = len(distinct), distinct.mean(0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (vectors - mean) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    rows = whitening.whiten(table(spark, vectors)).orderBy("vec_id").collect()
    got = np.array([r.whitened for r in rows])
    assert np.allclose(got * np.sign(got[0] * expected[0]), expected, atol=1e-9)
    assert [r.deviation for r in rows] == ((n * vectors - distinct.sum(0)) ** 2).sum(1).tolist()
    assert np.allclose(rows[0].explained, values[::-1][:4] / values.sum()) and rows[0].n == n and rows[0].identity_error < 1e-9


def test_whitening_of_odd_vectors(spark, odd_root):
    schema = "vec_id long, vector array<long>"
    same = whitening.whiten(spark.createDataFrame([(1, [2, 2]), (1, [2, 2])], schema)).collect()
    assert [tuple(r)[2:5] for r in same] == [(1, 0, [None, None])] * 2
    short = whitening.whiten(spark.createDataFrame([(None, [3]), (2, [1, 4]), (3, [2 ** 60, 0])], schema)).collect()
    assert len(short) == 3 and None in [r.deviation for r in short]
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    got = whitening.whitened_vectors_query(spark, odd_root).collect()
    assert len(got) == 4 * 492 and max(r.identity_error for r in got) < 1e-9 and {r.component for r in got} == {1, 2, 3, 4}


def test_groups_reach_all_rows_and_arrays_merge(spark):
    rows = spark.range(5_000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 'hot' ELSE string(id % 700) END AS k").checkpoint()
    groups = rows.groupBy("k").count()
    joined = join_groups(rows, groups, "k", "count", "id")
    assert joined.count() == 5_000 and joined.where("k = 'hot'").select("count").distinct().first()[0] == 1_667
    total = merge_tasks(rows.select("id").repartition(70), lambda: None, lambda t, b: np.array([b.column("id").to_numpy().sum() + (0 if t is None else t[0])]),
                        lambda found: np.sum(found, axis=0))
    assert total.tolist() == [5_000 * 4_999 // 2]
    assert hashlib.sha256(total.tobytes()).hexdigest()
