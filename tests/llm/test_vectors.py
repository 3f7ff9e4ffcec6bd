"""Search and whitening of vectors against plain numpy."""

import numpy as np
import pytest

from churnlens.llm import topk, whitening
from churnlens.llm.bidiagonal import right_singular_vectors

NAN, INF = float("nan"), float("inf")


def best_by_brute_force(rows, asked, k, scale=4):
    whole = lambda v: np.floor(np.array(v) * scale)
    found = set()
    for q, v in asked:
        scores = sorted((-int(whole(v) @ whole(w)), i) for i, w in rows if i != q and len(v) == len(w))
        found |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    return found


@pytest.mark.parametrize("block_rows", [50, 65_536])
def test_search_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(topk, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 20)
    draw = np.random.default_rng(8)
    rows = [(i, draw.integers(-3, 4, size=5).astype(float).tolist()) for i in range(300)]  # few distinct scores: many ties
    rows += [(1000 + i, [1.5, -2.0]) for i in range(3)]
    odd = [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0]), (2002, [NAN] * 5), (2003, [-INF] * 5), (None, [9.0] * 5), (2004, []), (2005, [1e30] * 5)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "'x' AS id", "1 AS rank", "2 AS v")
    found = topk.nearest_vectors(table, table.where("vec_id % 5 = 0 OR vec_id IS NULL"), 7, 4).collect()
    assert {tuple(r) for r in found} == best_by_brute_force(rows, [r for r in rows if r[0] % 5 == 0], 7) and len(found) == 60 * 7 + 2
    assert topk.nearest_vectors(table.limit(0), table, 7, 4).collect() == topk.nearest_vectors(table, table.limit(0), 7, 4).collect() == []


def test_search_counts_repeated_rows(spark):
    table = spark.createDataFrame([(1, [1.0]), (1, [2.0]), (2, [3.0]), (2, [3.0]), (3, [1.0])], "vec_id long, embedding array<float>")
    found = topk.nearest_vectors(table, table.where("vec_id = 1"), 3, 1).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 3), (1, 2, 2, 3), (1, 3, 3, 1)]


def test_search_stops_before_all_rows_are_scored():
    draw = np.random.default_rng(2)
    rows = np.floor(draw.normal(size=(20_000, 3)) * 50)
    rows[:5] = 400 + np.arange(5)[:, None]
    scored = 0

    class Counted(np.ndarray):
        def __getitem__(self, key):
            nonlocal scored
            scored += len(key)
            return np.asarray(self)[key]

    block = topk.Block(rows, np.arange(len(rows)))
    block.rows = rows.view(Counted)
    who, found, scores = topk.search_block(block, np.ones((1, 3)), np.array([-1]), 5)
    assert found.tolist() == [4, 3, 2, 1, 0] and scores[0] == 1212 and scored < 100


MATRICES = {
    "plain": lambda d: d.normal(size=(200, 20)),
    "one column": lambda d: d.normal(size=(9, 1)),
    "equal values": lambda d: np.eye(12) * 3,
    "nearly equal values": lambda d: (np.linalg.qr(d.normal(size=(90, 24)))[0] * np.repeat([5, 5 + 1e-10, 2], 8)) @ np.linalg.qr(d.normal(size=(24, 24)))[0],
    "few directions": lambda d: d.normal(size=(80, 3)) @ d.normal(size=(3, 15)),
    "many magnitudes": lambda d: d.normal(size=(99, 12)) * np.logspace(0, -11, 12),
    "zeros": lambda d: np.zeros((6, 6)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_singular_vectors(name):
    matrix = MATRICES[name](np.random.default_rng(6))
    size = matrix.shape[1]
    values, vectors = right_singular_vectors(np.linalg.qr(np.vstack([matrix, np.zeros((size, size))]), mode="r"), size)
    wanted = np.linalg.svd(matrix, compute_uv=False) ** 2
    rank = vectors.shape[1]
    assert rank == np.linalg.matrix_rank(matrix)
    assert np.allclose(values[:rank], wanted[:rank], rtol=1e-11) and np.allclose(values[rank:], 0, atol=1e-20 + 1e-25 * values[0])
    assert np.abs(vectors.T @ vectors - np.eye(rank)).max(initial=0) < 1e-11
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * values[:rank]).max(initial=0) <= 1e-13 * size * values[0]


def test_whitening_equals_eigenvectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    draw = np.random.default_rng(3)
    rows = np.floor(draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6)) * 40).astype(int) + 10**9
    listed = [(i, r.tolist()) for i, r in enumerate(rows)]
    odd = [(1000, None), (1001, [1, 2]), (1002, []), (None, rows[0].tolist()), (0, rows[0].tolist())]
    table = spark.createDataFrame(listed + odd, "vec_id long, x array<long>").selectExpr("*", "1 AS v", "2 AS deviation", "3 AS _v").repartition(7)
    model = whitening.fit_whitening(table, "x", 4)
    distinct = np.unique(rows, axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(distinct))
    assert model.n == len(distinct) and (model.sums == distinct.sum(axis=0)).all() and model.identity_error < 1e-9
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-9) and np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    found = whitening.whiten_vectors(table, model, "x").collect()
    assert len(found) == 402
    for r in found:
        own = rows[r["vec_id"] or 0]
        assert r["deviation"] == sum((model.n * int(x) - int(s)) ** 2 for x, s in zip(own, model.sums))
        assert np.allclose(np.abs(r["whitened"]), np.abs((own - distinct.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])), atol=1e-6)


def test_whitening_of_nothing_and_of_one_vector(spark):
    table = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, x array<long>")
    assert whitening.whiten_vectors(table.limit(0), whitening.fit_whitening(table.limit(0), "x"), "x").collect() == []
    found = whitening.whiten_vectors(table, whitening.fit_whitening(table, "x"), "x").collect()
    assert [(r["deviation"], r["whitened"]) for r in found] == [(0, []), (0, [])]
