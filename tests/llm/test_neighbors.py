"""Nearest neighbours found by the forest against all exact distances."""

import math

import numpy as np
from pyspark.sql import functions as F

from bunseki.llm.neighbors import nearest


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(6)
    groups = rng.normal(size=(30, 16))[rng.integers(0, 30, 2000)] + 0.7 * rng.normal(size=(2000, 16))
    points = np.concatenate([groups, rng.normal(size=(2000, 16)) * 2]).tolist()
    docs = spark.createDataFrame(list(enumerate(points)), "vec_id long, embedding array<double>").repartition(5)
    got, matrix, right = found(nearest(docs, F.col("vec_id") % 50 == 0)), np.array(points), 0
    assert sorted(got) == list(range(0, 4000, 50))
    for query, near in got.items():
        exact = np.sqrt(((matrix - matrix[query]) ** 2).sum(axis=1))
        assert all(math.isclose(exact[i], d, rel_tol=1e-12) for d, i in near) and near == sorted(near)
        exact[query] = np.inf
        right += len({i for _, i in near} & set(np.argsort(exact)[:10].tolist()))
    assert right / (10 * len(got)) >= 0.9


def test_ties_copies_and_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0], "x"), (3, [1.0, 0.0], "x"), (2, [1.0, 0.0], "x"), (1, [0.0, 2.0], None), (4, None, "x"), (5, [0.0, 0.0], "x"),
            (6, [1.0, None], "x"), (7, [float("nan"), 1.0], "x"), (8, [float("inf"), 1.0], "x"), (9, [1.0], "x"), (None, [1.0, 1.0], "x")]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string")
    got = found(nearest(docs, F.lit(True), k=3))
    assert got == {0: [(0, 2), (0, 3), (math.sqrt(5), 1)], 1: [(math.sqrt(5), i) for i in (0, 2, 3)],
                   2: [(0, 0), (0, 3), (math.sqrt(5), 1)], 3: [(0, 0), (0, 2), (math.sqrt(5), 1)]}
    assert nearest(docs.limit(0), F.lit(True)).count() == 0
