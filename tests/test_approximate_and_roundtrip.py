"""Queries without an exact SQL statement: approximate aggregates against
exact ones, payload round trips, components against a brute-force
union-find, and forecasts on rows the test builds."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from snapstar.operators.graph import connected_components
from snapstar.plans import docks, inputs, loads, planning, roads
from snapstar.sources.tables import PLACE_POLLS, read_table


def test_approx_distinct_segments_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r["batch_id"]: r for r in roads.approx_distinct_segments_daily(spark, root).collect()}
    rows = read_table(spark, root, "road_polls").withColumn(
        "batch_id", F.substring(F.regexp_extract("snapshot_path", r"(\d{8}T\d{6})\.json$", 1), 3, 13)
    )
    exact = rows.groupBy("batch_id").agg(
        F.count_distinct(F.coalesce("distrupted_street_id", "disrupted_street_id")).alias("n"),
        F.count(F.lit(1)).alias("rows"),
    )
    for r in exact.collect():
        assert abs(got[r["batch_id"]]["approx_segments"] - r["n"]) <= 0.05 * r["n"]
        assert got[r["batch_id"]]["n_elements"] == r["rows"]
    assert len(got) == exact.count()


def test_approx_quantiles_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r["hour"]: r for r in docks.approx_bike_quantiles_hourly(spark, root).collect()}
    ok = inputs.accepted_bikes(spark, root).where(F.col("nb_bikes").isNotNull())
    by_hour = ok.select(F.substring("batch_id", 8, 2).cast("int").alias("hour"), "nb_bikes").collect()
    values: dict[int, list[int]] = {}
    for r in by_hour:
        values.setdefault(r["hour"], []).append(r["nb_bikes"])
    assert set(values) == set(got)
    for hour, vs in values.items():
        n = len(vs)
        assert got[hour]["n_rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[hour][col]
            below = sum(1 for x in vs if x < v)
            at_most = sum(1 for x in vs if x <= v)
            assert below <= q * n + 0.01 * n + 1 and at_most >= q * n - 0.01 * n


def test_landed_payloads_parse_back_to_the_elements(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    landed = loads.land_raw_payloads(spark, root)
    docks_only = landed.where(F.col("feed") == "bike_points")
    parsed = docks_only.select(F.explode(F.from_json("payload", f"array<{PLACE_POLLS.simpleString()}>")).alias("e")).select("e.*")
    original = read_table(spark, root, "dock_polls").dropDuplicates(["snapshot_path", "entity_pos"])

    def rendered(df):
        return sorted(r[0] for r in df.select(F.to_json(F.struct(*PLACE_POLLS.names))).collect())

    assert rendered(parsed) == rendered(original)
    assert landed.groupBy("feed", "batch_id").count().where("count > 1").count() == 0


def test_components_match_union_find(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r["disrupted_road_id"]: (r["component_id"], r["component_size"]) for r in roads.segment_network_components(spark, root).collect()}
    rows = inputs.cleaned_roads(spark, root).where(
        F.col("start_lat").isNotNull() & F.col("start_lon").isNotNull() & F.col("end_lat").isNotNull() & F.col("end_lon").isNotNull()
    ).select(
        F.rtrim("disrupted_road_id").alias("s"),
        *[F.col(c).cast("decimal(8,5)").cast("string").alias(c) for c in ("start_lat", "start_lon", "end_lat", "end_lon")],
    ).collect()
    parent: dict[str, str] = {}

    def find(x: str) -> str:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        seg = "S" + r["s"]
        for p in ("P" + r["start_lat"] + "," + r["start_lon"], "P" + r["end_lat"] + "," + r["end_lon"]):
            a, b = find(seg), find(p)
            if a != b:
                parent[a] = b
    members: dict[str, list[str]] = {}
    for seg in {"S" + r["s"] for r in rows}:
        members.setdefault(find(seg), []).append(seg[1:])
    expected = {}
    for segs in members.values():
        smallest = min(segs, key=lambda s: s.encode())
        for s in segs:
            expected[s] = (smallest, len(segs))
    assert got == expected


def test_connected_components_on_a_chain(spark):
    edges = spark.createDataFrame([(f"v{i:03d}", f"v{i + 1:03d}") for i in range(40)] + [("x", "y")], "src string, dst string")
    comp = {r["vertex"]: r["component"] for r in connected_components(edges).collect()}
    assert {comp[f"v{i:03d}"] for i in range(41)} == {"v000"}
    assert comp["x"] == comp["y"] == "x"


def test_forecast_blends_last_value_and_time_of_day(spark):
    start = datetime(2026, 3, 2)
    rows = []
    for day in range(3):
        for slot in range(48):
            at = start + timedelta(days=day, minutes=30 * slot)
            rows.append((1, at, 10 if slot % 2 == 0 else 20))
    rows.append((2, start, None))  # a dock whose only report has no count
    history = spark.createDataFrame(rows, "bike_point_id int, polled_at timestamp, nb_bikes int")
    out = {(r["source_id"], r["horizon"]): r for r in planning.forecast_from_history(history, horizons=2).collect()}
    assert set(out) == {(1, 1), (1, 2)}
    last = 20  # the last poll (23:30) is an odd slot
    assert out[(1, 1)]["forecast_bikes"] == 0.5 * last + 0.5 * 10
    assert out[(1, 2)]["forecast_bikes"] == 0.25 * last + 0.75 * 20


def test_clusters_cover_every_dock(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    areas = planning.dock_location_clusters(spark, root).collect()
    dim = docks.upsert_dock_dimension(spark, root).count()
    assert len(areas) == dim
    sizes: dict[int, int] = {}
    for r in areas:
        sizes[r["area_id"]] = sizes.get(r["area_id"], 0) + 1
        assert r["distance_to_centre_m"] >= 0
    assert all(r["area_docks"] == sizes[r["area_id"]] for r in areas)
