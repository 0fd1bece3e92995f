"""What intervals hold at each moment, against counts over every moment."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from snapstar.operators.intervals import members_by_slot, running_totals


def test_members_by_slot_equal_a_count_in_every_slot(spark):
    rng = random.Random(3)
    rows = [("all day", 0, 24, "x")] + [
        (rng.choice("ab"), begin, begin + rng.randint(-1, 9), rng.choice(["x", "y", "z", None])) for begin in (rng.randint(0, 20) for _ in range(60))
    ]
    spans = spark.createDataFrame(rows, "kind string, begin long, end long, who string")
    got = members_by_slot(spans, ["kind"], {"n": F.col("who"), "n_x": F.when(F.col("who") == "x", 1)}).collect()
    expected = set()
    for kind in {r[0] for r in rows}:
        for slot in range(40):
            there = {who for k, begin, end, who in rows if k == kind and begin <= slot < end and who}
            if there:
                expected.add((kind, slot, len(there), int("x" in there)))
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_running_totals_equal_a_sum_at_every_moment(spark):
    rng = random.Random(5)
    day = datetime(2026, 3, 2)
    rows = []
    for _ in range(80):
        begin = day + timedelta(seconds=rng.randint(0, 20) * 20)
        rows.append((rng.choice("ab"), begin, begin + timedelta(seconds=rng.randint(0, 9) * 20), rng.randint(1, 50)))
    spans = spark.createDataFrame(rows, "key string, begin timestamp, end timestamp, kw int")
    got = running_totals(spans, ["key"], ["kw"]).collect()
    kept = [r for r in rows if r[1] < r[2]]
    expected = {(k, at, sum(kw for k2, b, e, kw in kept if k2 == k and b <= at < e)) for k, begin, end, _ in kept for at in (begin, end)}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
