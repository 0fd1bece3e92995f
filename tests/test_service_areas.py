"""Service areas for any number of docks."""

import pytest

from snapstar.plans import planning


@pytest.mark.parametrize(("docks", "areas"), [(0, 0), (1, 1), (3, 2), (9, 2), (32, 4)])
def test_every_dock_has_an_area(spark, monkeypatch, docks, areas):
    rows = [(i, i, f"Dock {i}", 51.0 + i % 4, float(i // 4)) for i in range(docks)]
    dimension = spark.createDataFrame(rows, "id long, source_id int, common_name string, lat double, lon double")
    monkeypatch.setattr(planning, "read_table", lambda *_: dimension)
    monkeypatch.setattr(planning, "accepted_bikes", lambda *_: None)
    monkeypatch.setattr(planning.stars, "upsert_dock_dimension", lambda known, _: known)
    found = planning.dock_location_clusters(spark, "").collect()
    assert len(found) == docks and len({r["area_id"] for r in found}) == areas
