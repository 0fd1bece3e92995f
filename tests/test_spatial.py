"""Pairs within a radius equal a comparison of all pairs, also across the 180th meridian and near a pole."""

from __future__ import annotations

import math
import random

from snapstar.functions.geo import EARTH_RADIUS_M
from snapstar.operators.spatial import pairs_within


def distance(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def test_pairs_equal_a_comparison_of_all(spark):
    rng = random.Random(1)
    centres = [(51.5, -0.1), (-17.0, 180.0), (89.9995, 10.0), (0.0, -180.0)]
    points = []
    for lat, lon in centres:
        for _ in range(30):
            near = lon + rng.uniform(-0.003, 0.003) * (1 if lat < 80 else 40_000)
            points.append((min(lat + rng.uniform(-0.003, 0.003), 90.0), (near + 180.0) % 360.0 - 180.0))
    points += [(-17.0, 180.0), (-17.0, -180.0)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id int, lat double, lon double")
    got = [(r[0], r[1]) for r in pairs_within(rows, rows.withColumnRenamed("id", "other"), 150.0).collect()]
    expected = {(i, j) for i, a in enumerate(points) for j, b in enumerate(points) if distance(a, b) <= 150.0}
    assert len(got) == len(set(got)) and set(got) == expected
    assert any(points[i][1] * points[j][1] < 0 and abs(points[i][1]) > 179 for i, j in got)
