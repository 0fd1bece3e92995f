"""Builders of small snapshot rows for tests."""

from __future__ import annotations

from snapstar.sources.tables import PLACE_POLLS, ROAD_POLLS


def prop(key, value, modified="2026-03-01T10:00:00Z"):
    return ("AdditionalProperty", "Description", key, "src", value, modified)


def place(path, pos, id_, name, lat, lon, props):
    return (path, pos, "Place", id_, f"/Place/{id_}", name, "BikePoint", props, [], [], lat, lon)


def places_df(spark, rows):
    return spark.createDataFrame(rows, PLACE_POLLS)


def road(path, pos, **fields):
    names = ROAD_POLLS.names
    row = {n: None for n in names}
    row.update(snapshot_path=path, entity_pos=pos, recurring_schedules=[])
    row.update(fields)
    return tuple(row[n] for n in names)


def roads_df(spark, rows):
    return spark.createDataFrame(rows, ROAD_POLLS)
