"""Nearest neighbours against brute force."""

import numpy as np

from snapstar.llm import neighbours


def brute_force(rows, asked, k=10):
    ids, points = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for i, v in asked:
        distances = np.sqrt(((points - np.array(v, np.float32).astype(float)) ** 2).sum(axis=1))
        best = [j for j in np.lexsort((ids, distances)) if ids[j] != i][:k]
        out[i] = [(int(ids[j]), float(distances[j])) for j in best]
    return out


def test_recall_exact_scores_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 700)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((15, 24))
    rows = [(i, (centres[i % 15] + rng.standard_normal(24)).astype(np.float32).tolist()) for i in range(3000)]
    rows += [(5000 + i, rows[0][1]) for i in range(12)]  # ties
    odd = [(6000, None), (6100, [0.0] * 24), (6200, [None] + [1.0] * 23), (6300, [float("nan")] * 24), (6400, [float("inf")] * 24), (None, [1.0] * 24), (6500, []), (6600, [1.0, 2.0]), rows[0]]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, score string")
    expected = brute_force(rows, [r for r in rows if r[0] % 100 == 0])
    found = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    assert set(found) == set(expected)
    assert np.mean([len(set(found[q]) & set(expected[q])) / 10 for q in expected]) > 0.97
    assert found[0] == [(5000 + i, 0.0) for i in range(10)]


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.where("vec_id = 0")).collect()
    assert [(r["rank"], r.vec_id) for r in found] == [(1, 1), (2, 2)]
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0
