"""Rejected batches add what is sound and missing, once, and change nothing else."""

from __future__ import annotations

import tempfile
from datetime import datetime
from decimal import Decimal

from snapstar.plans import warehouse as W
from snapstar.plans.recovery import recover_feed


def test_recovery_adds_sound_rows_once(spark):
    first, later = datetime(2026, 3, 1, 10), datetime(2026, 3, 1, 11)

    def dock(n, name, bikes, at, batch):
        return (n, name, Decimal("51.50000"), Decimal("-0.10000"), bikes, 20, 0, 10, bikes, at, batch)

    rejected = "260302T003000"
    wh = W.Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    rows = [
        dock(1, "Old name", 5, first, "260302T000000"),
        dock(1, "Other name", 9, first, rejected),  # known dock and time
        dock(2, "New", 3, first, rejected),
        dock(3, "Twice", 3, first, rejected),
        dock(3, "Twice more", 3, first, rejected),
        dock(4, None, 3, first, rejected),
        dock(2, "Newer", 4, later, "260302T010000"),
        dock(5, "x" * 101, 4, later, "260302T010000"),
    ]
    wh.stage("staging_bike_points", spark.createDataFrame(rows, W.STAGING_BIKE_POINTS))
    W.load_bike_star(wh)

    def stars():
        return {t: sorted(map(tuple, wh.read(t).collect())) for t in ("dim_bike_point", "fct_bikes_availability_change")}

    assert sorted(map(tuple, recover_feed(wh, "bike_points").collect())) == [(rejected, 5, 3, 1), ("260302T010000", 2, 1, 1)]
    after = stars()
    assert [r[:3] for r in after["dim_bike_point"]] == [(1, 1, "Old name"), (2, 2, "New")]
    assert [r[:3] for r in after["fct_bikes_availability_change"]] == [(1, first, 5), (2, first, 3), (2, later, 4)]
    assert spark.read.parquet(wh.path("quarantine/bike_points")).count() == 4

    assert {r.n_new_facts for r in recover_feed(wh, "bike_points").collect()} == {0}
    assert stars() == after
