"""Nearest candidates equal those of a comparison of all pairs, at poles and across the
180th meridian too; outages equal a count of minutes."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from snapstar.functions.geo import EARTH_RADIUS_M
from snapstar.operators.nearest import nearest_candidates
from snapstar.plans.chargers import station_outages


def metres(a, b):
    p, q, d = math.radians(a[2]), math.radians(b[2]), math.radians(b[3] - a[3])
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(d / 2) ** 2)))


def test_nearest_equals_all_pairs(spark):
    rng = random.Random(4)
    centres = [(51.5, -0.1), (89.99, 10.0), (0.0, 179.999), (-33.0, -179.999)]

    def place(i, group):
        lat, lon = rng.choice(centres)
        spread = rng.choice([0.0, 0.001, 0.01, 1.0])
        return (group, i, max(-90.0, min(90.0, lat + rng.uniform(-spread, spread))), lon + rng.uniform(-spread, spread))

    points = [place(i, i % 3) for i in range(60)] + [(9, 1, 51.5, -0.1), (0, 99, None, 1.0)]
    candidates = [place(100 + i, i % 3) for i in range(45)] + [(0, 98, 51.5, -0.1), (0, 97, 51.5, -0.1), (0, 96, None, None)]
    schema = "g int, id int, lat double, lon double"
    found = nearest_candidates(spark.createDataFrame(points, schema), spark.createDataFrame(candidates, schema), ["g"], "id").collect()
    assert len(found) == len(points)
    for r in found:
        own = [c for c in candidates if c[0] == r.g and None not in c] if r.lat is not None else []
        expected = min(((round(metres((r.g, r.id, r.lat, r.lon), c), 3), c[1]) for c in own), default=None)
        assert (expected is None) == (r.nearest is None)
        assert expected is None or (round(r.distance_m, 3), r.nearest.id) == expected


def test_outages_equal_a_count_of_minutes(spark):
    """Stations, connectors and statuses are made up for the test."""
    rng, start = random.Random(9), datetime(2026, 3, 2)
    rows = sorted({(f"S{rng.randrange(3)}", f"C{rng.randrange(3)}", start + timedelta(minutes=rng.randrange(-1000, 4320))) for _ in range(60)})
    rows = [(*r, rng.choice(["Available", "Charging", "Faulted", "Unknown"])) for r in rows]
    found = station_outages(spark.createDataFrame(rows, "parent_station string, connector_id string, updated_at timestamp, status string"), start, start + timedelta(days=3))
    expected = {}
    for station in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == station]
        for minute in range(4320):
            at = start + timedelta(minutes=minute)
            if at >= min(r[2] for r in own):
                last = {r[1]: r[3] for r in own if r[2] <= at}
                known, out = expected.get((station, at.date()), (0, 0))
                expected[station, at.date()] = known + 1, out + (not {"Available", "Charging"} & set(last.values()))
    assert {(r.parent_station, r.day): (round(r.known_hours * 60), round(r.outage_hours * 60)) for r in found.collect()} == expected
