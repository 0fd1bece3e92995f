"""Mined negatives equal those of a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapstar.llm.negatives import hilbert_keys, mine_negatives


def compared(rows: list[tuple], every: int) -> list[tuple]:
    """All rows by trying each pair; ``rows`` are (vec_id, label, vector), usable ones only."""
    whole = {i: [math.floor(256 * x) for x in v] for i, _, v in rows}
    labels, found = {i: label for i, label, _ in rows}, []
    for a in (i for i in whole if i % every == 0):
        scores = sorted((-sum(x * y for x, y in zip(whole[a], whole[b])), b) for b in whole if b != a and len(whole[b]) == len(whole[a]))
        for best, positive in [(-s, b) for s, b in scores if labels[b] == labels[a]][:5]:
            fits = [(-s, b) for s, b in scores if labels[b] != labels[a] and 80 * best <= -100 * s <= 100 * best]
            found += [(a, positive, rank, b, best, s) for rank, (s, b) in enumerate(fits[:5], 1)]
    return sorted(found)


def test_a_hilbert_curve_visits_neighbours_one_after_the_other():
    for dimensions, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("block", [7, 1024])
def test_negatives_equal_all_pairs(spark, block):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 9))
    rows = [(i, int(rng.integers(3)), (centres[rng.integers(6)] + 0.2 * rng.standard_normal(9)).astype(np.float32).tolist()) for i in range(240)]
    rows += [(300 + i, i % 2, rows[0][2]) for i in range(40)]  # one vector many times
    rows += [(400 + i, i % 2, [1.0, float(i)]) for i in range(5)] + [(500 + i, i % 2, []) for i in range(4)] + [(600, 0, [0.0] * 9)]
    unused = [(700, None, [1.0] * 9), (710, 1, None), (None, 1, [1.0] * 9), (720, 1, [math.nan] + [1.0] * 8), (730, 1, [math.inf] + [1.0] * 8), (740, 0, [None] + [1.0] * 8)]
    repeated = rows[:3]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows + unused + repeated], "vec_id long, label int, embedding array<float>, curve string")
    found = mine_negatives(vectors, F.col("vec_id") % 10 == 0, block)
    assert sorted(tuple(r) for r in found.collect()) == compared(rows, 10)


def test_no_vectors(spark):
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mine_negatives(vectors, F.col("vec_id") % 10 == 0).collect() == []
