"""Whitened vectors against NumPy's eigendecomposition of the same covariance."""

from decimal import Decimal

import numpy as np

from bunseki.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, id string"


def test_eigen_of_full_and_deficient_scatter():
    rng = np.random.default_rng(4)
    for dims, rank in [(1, 1), (2, 2), (7, 7), (12, 5), (33, 33), (6, 1)]:
        half = rng.normal(size=(dims, rank)) * np.logspace(0, -4, rank)
        scatter = half @ half.T
        values, vectors = whitening.eigen(scatter)
        assert len(values) == rank and (np.diff(values) <= 0).all()
        assert np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-10)
        assert np.allclose(vectors * values @ vectors.T, scatter, atol=1e-14 * dims * values[0])
        assert np.allclose(values, np.linalg.eigvalsh(scatter)[::-1][:rank], rtol=1e-6)
    assert whitening.eigen(np.zeros((3, 3)))[1].shape == (3, 0)


def test_whitened_rows(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5))
    points[7] = points[3]
    odd = [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0], "x"), (902, [float("nan")] * 5, "x"), (903, [1e300] * 5, "x"),
           (904, [], "x"), (905, [1.0], None)]
    got = whitening.whiten(spark.createDataFrame([*((i, p.tolist(), "x") for i, p in enumerate(points)), *odd], SCHEMA), components=3).collect()
    steps = np.floor(1024 * points) + 100_000
    n, sums = len(points), steps.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(steps.T, bias=True))
    expected = (steps - sums / n) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    rows = {r.vec_id: r for r in got}
    found = np.array([rows[i].whitened for i in range(n)])
    assert len(got) == n and np.allclose(np.abs(found), np.abs(expected), atol=1e-9)
    assert np.allclose(np.cov(found.T, bias=True), np.eye(3), atol=1e-9) and got[0].identity_error < 1e-9
    assert np.allclose(got[0].explained, values[::-1][:3] / values.sum())
    exact = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, sums)) for row in steps]
    assert [rows[i].deviation for i in range(n)] == exact and {r.n for r in got} == {n}


def test_exact_deviation_of_large_entries(spark):
    rows = [(1, [float(2 ** 31), 0.0], None), (2, [-float(2 ** 31), 1.0], None), (None, [0.5, 0.25], None)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    steps = [[int(1024 * x) + 100_000 for x in r[1]] for r in rows]
    sums = [sum(s) for s in zip(*steps)]
    assert {r.vec_id: r.deviation for r in got} == {r[0]: Decimal(sum((3 * x - s) ** 2 for x, s in zip(step, sums)))
                                                    for r, step in zip(rows, steps)}


def test_empty_constant_and_single(spark):
    docs = spark.createDataFrame([(1, [2.0, 3.0], "x"), (1, [2.0, 3.0], "x")], SCHEMA)
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in whitening.whiten(docs).collect()] == [(2, 0, [], [])] * 2
    assert whitening.whiten(docs.limit(0)).count() == 0
