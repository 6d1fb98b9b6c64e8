"""Whitening and nearest neighbours against direct computation on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tripmart.llm.feast import largest_eigenpairs
from tripmart.llm.projection_search import chi_square_quantile, nearest
from tripmart.llm.vectors import vector_rows
from tripmart.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, vector int, score string, component long"
ODD = [None, [], [1.0, 2.0], [None] * 6, [float("nan")] * 6, [0.1, 0.2, None, 0.1, 0.1, 0.1],
       [float("inf"), *[0.0] * 5]]


def table(spark, vectors, first: int = 0):
    rows = [(i, v if v is None else [x if x is None else float(x) for x in v], 1, "x", 2)
            for i, v in enumerate(vectors, first)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("values", [
    [9, 7, 5, 3, 2, 1, 0.5, 0.1], [4, 4, 4, 4, 1, 1, 0, 0], [2] * 8, [0] * 8, [1e9, 1e-3, 1e-3, 0, 0, 0, 0, 0],
    np.linspace(100, 101, 64)])
def test_eigenpairs(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    a = turn * values @ turn.T
    a = (a + a.T) / 2
    found, vectors = largest_eigenpairs(a, 3)
    assert np.allclose(found, sorted(values)[::-1][:3], rtol=1e-12, atol=1e-12 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(3), atol=1e-12)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-12 * max(1, max(values)))


def test_whitening(spark):
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).astype(np.float32)
    good[50:60] = good[50]  # repeated rows
    vectors, width = vector_rows(table(spark, [*good.tolist(), *ODD]))
    model = fit_whitening(vectors, width, 4)
    rows = sorted(whiten(vectors, model).collect())
    x = np.floor(1024 * good.astype(float)).astype(np.int64) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert [(r.vec_id, r.component) for r in rows] == [(i, k) for i in range(300) for k in (1, 2, 3, 4)]
    assert model.n == 300 and 0 <= model.identity_error < 1e-9
    assert np.allclose(model.explained, values[:1:-1] / values.sum())
    assert [int(r.deviation) for r in rows[::4]] == [sum(int(d) ** 2 for d in 300 * v - x.sum(axis=0)) for v in x]
    found = np.array([r.whitened for r in rows]).reshape(300, 4)
    wanted = (x - x.mean(axis=0)) @ axes[:, :1:-1] / np.sqrt(values[:1:-1])
    assert np.allclose(found * np.sign(found[0] * wanted[0]), wanted, atol=1e-9)


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_nothing_to_whiten(spark, rows):
    vectors, width = vector_rows(table(spark, rows))
    assert whiten(vectors, fit_whitening(vectors, width)).count() == 0


def test_chi_square_quantile():
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.5073, abs=1e-4)
    draws = (np.random.default_rng(3).standard_normal((200_000, 4)) ** 2).sum(axis=1)
    assert np.mean(draws < chi_square_quantile(0.9, 4)) == pytest.approx(0.9, abs=0.005)


def neighbours(vectors: dict[int, np.ndarray], query: int, k: int) -> list[tuple]:
    scores = [(-float(np.sum(vectors[query] * v)), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


@pytest.mark.parametrize("query_rows", [1000, 40])
def test_nearest(spark, query_rows):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 6)) * 4
    good = (centres[rng.integers(30, size=3000)] + rng.standard_normal((3000, 6))).astype(np.float32)
    good[100:400] = good[100]  # a large group of copies: smaller ids first
    good[7] = 0
    rows, width = vector_rows(table(spark, [*good.tolist(), *ODD]))
    usable = {i: v.astype(float) for i, v in enumerate(good) if v.any()}
    found = {}
    for r in nearest(rows, width, rows.filter("vec_id % 20 = 0"), 20, query_rows).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == {i for i in usable if i % 20 == 0}
    hits = 0
    for query, ranks in found.items():
        own, wanted = [ranks[n] for n in range(1, 21)], neighbours(usable, query, 20)
        assert own == sorted(own, key=lambda x: (-x[1], x[0])) and query not in dict(own)
        assert all(s == pytest.approx(float(np.sum(usable[query] * usable[i])), rel=1e-12) for i, s in own)
        hits += len({i for i, _ in own} & {i for i, _ in wanted})
    assert hits >= 0.95 * 20 * len(found)


def test_few_or_no_candidates(spark):
    rows, width = vector_rows(table(spark, [[1.0, 0.0], [0.0, 1.0], [1.0, 0.0], [0.0, 0.0]]))
    found = nearest(rows, width, rows.filter("vec_id % 2 = 0"), 20)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 2, 1.0), (0, 2, 1, 0.0), (2, 1, 0, 1.0), (2, 2, 1, 0.0)]
    rows, width = vector_rows(table(spark, []))
    assert nearest(rows, width, rows, 20).count() == 0
