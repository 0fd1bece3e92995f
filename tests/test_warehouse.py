"""Warehouse loads on rows the test builds: restaging replaces one batch,
a rejected batch changes nothing and stays staged, and a load stopped after
the dimension write converges when run again."""

from __future__ import annotations

import tempfile
from datetime import datetime

from snapstar.plans import warehouse as W

B1, B2 = "260302T000000", "260302T003000"


def staged(spark, rows):
    return spark.createDataFrame(rows, W.STAGING_BIKE_POINTS)


def dock(n, name, bikes, at, batch):
    from decimal import Decimal

    return (n, name, Decimal("51.50000"), Decimal("-0.10000"), bikes, 20, 1, 10, bikes - 1, at, batch)


def test_restage_reject_and_rerun(spark):
    wh = W.Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    registry = spark.createDataFrame([(7, 1, "Old name", 51.5, -0.1)], "id long, source_id int, common_name string, lat double, lon double")
    wh.init_dimension("dim_bike_point", registry)
    t1, t2 = datetime(2026, 3, 1, 10), datetime(2026, 3, 1, 11)
    wh.stage("staging_bike_points", staged(spark, [dock(1, "Dock", 5, t1, B1), dock(2, "New", 3, t1, B1)]))
    # Restaging B1 replaces it; B2 holds one dock twice, so it is rejected.
    wh.stage("staging_bike_points", staged(spark, [dock(1, "Dock renamed", 6, t1, B1), dock(2, "New", 3, t1, B1)]))
    wh.stage("staging_bike_points", staged(spark, [dock(1, "X", 9, t2, B2), dock(1, "Y", 9, t2, B2)]))
    assert wh.read("staging_bike_points").count() == 4
    try:
        W.load_bike_star(wh, stop_after="dimension")
    except W.LoadStopped:
        pass
    report = {r["batch_id"]: r["accepted"] for r in W.load_bike_star(wh).collect()}
    assert report == {B1: True, B2: False}
    dim = {r["source_id"]: (r["id"], r["common_name"]) for r in wh.read("dim_bike_point").collect()}
    assert dim == {1: (7, "Dock renamed"), 2: (8, "New")}
    fact = sorted((r["bike_point_id"], r["nb_standard_bikes"]) for r in wh.read("fct_bikes_availability_change").collect())
    assert fact == [(7, 5), (8, 2)]
    assert sorted({r["batch_id"] for r in wh.read("staging_bike_points").collect()}) == [B2]


def test_unfinished_versions_and_emptied_batches(spark):
    wh = W.Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    at = datetime(2026, 3, 1, 10)
    rows = staged(spark, [dock(1, "Dock", 5, at, B1), dock(2, "New", 3, at, B2)])
    wh.stage("staging_bike_points", rows)
    rows.limit(0).write.parquet(f"{wh.path('dim_bike_point')}/v=000001/half-written")  # no _SUCCESS beside it
    assert not wh.exists("dim_bike_point")
    W.load_bike_star(wh)
    assert wh.read("dim_bike_point").count() == wh.read("fct_bikes_availability_change").count() == 2

    wh.stage("staging_bike_points", rows)
    wh.stage("staging_bike_points", rows.where(rows.batch_id == B2), batches=rows)
    assert [r["batch_id"] for r in wh.read("staging_bike_points").collect()] == [B2]


def test_csv_keeps_empty_text_apart_from_null(spark):
    from snapstar.sources.staging_csv import export_csv, read_csv_positional

    rows = staged(spark, [dock(1, "", 5, None, B1), dock(2, None, 3, None, B1), dock(3, ' a "b",\n', 3, None, B1), dock(4, "\\N", 3, None, B1), dock(5, "\\\\x", 3, None, B1)])
    where = tempfile.mkdtemp(prefix="csv-") + "/export"
    export_csv(rows, where)
    assert sorted(map(str, read_csv_positional(spark, where, rows.schema).collect())) == sorted(map(str, rows.collect()))


def test_purging_touches_no_staged_rows(spark):
    import os

    wh = W.Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    at = datetime(2026, 3, 1, 10)
    wh.stage("staging_bike_points", staged(spark, [dock(1, "Dock", 5, at, B1), dock(2, "New", 3, at, B2)]))
    rows = f"{wh.path('staging_bike_points')}/rows"
    before = {(d, f, os.stat(f"{d}/{f}").st_mtime_ns) for d, _, files in os.walk(rows) for f in files}
    wh.purge("staging_bike_points", spark.createDataFrame([(B1,)], "batch_id string"))
    assert [r.batch_id for r in wh.read("staging_bike_points").collect()] == [B2]
    assert before == {(d, f, os.stat(f"{d}/{f}").st_mtime_ns) for d, _, files in os.walk(rows) for f in files}


def test_a_road_batch_loads_if_its_segments_differ_by_spaces_only(spark):
    from helpers import road, roads_df
    from snapstar.plans.cleaning import clean_roads

    path = "roads/raw/2026-03-02/20260302T000000.json"
    given = dict(street_name="A Street", closure="Open", directions="North", disruption_id="TIMS-5", severity="Low", category="Works", sub_category="Gas",
                 start_lat=51.5, start_lon=-0.1, end_lat=51.6, end_lon=-0.1, start_date_time="2026-03-01T00:00:00Z", end_date_time="2026-03-09T00:00:00Z")
    polls = roads_df(spark, [road(path, i, disrupted_street_id=s, **given) for i, s in enumerate(["TIMS-1", "TIMS-1 ", "TIMS-2"])])
    wh = W.Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    wh.stage("staging_roads", W.staged_road_rows(clean_roads(polls)))
    assert [r.accepted for r in W.load_road_star(wh).collect()] == [True]
    assert sorted(r.source_id for r in wh.read("dim_street_segment").collect()) == ["TIMS-1", "TIMS-2"]
    assert wh.read("fct_disrupted_segment").count() == 2


def test_a_road_load_reads_and_writes_only_the_groups_it_reports(spark):
    import os
    from decimal import Decimal

    from pyspark.sql import functions as F

    wh = W.Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    n = W.GROUP_SIZE + 5
    wh.init_dimension("dim_disruption", spark.range(1, n).selectExpr("id", "int(id) source_id", "'Works' category", "'Gas' subcategory", "'Low' severity"))
    known = spark.range(1, n).selectExpr("1L closure_type_id", "id disruption_id", "1L segment_id", "timestamp'2026-03-01' start_date_time", "timestamp'2026-03-02' end_date_time")
    wh.write_parts("fct_disrupted_segment", known)
    c = Decimal("51.50000")
    times = datetime(2026, 3, 1), datetime(2026, 3, 9)
    rows = [("A Street", "Open", "North", segment, n - 1, c, c, c, c, "Low", "Works", "Gas", *times, B1) for segment in ("TIMS-1", "TIMS-2")]
    wh.stage("staging_roads", spark.createDataFrame(rows, W.STAGING_ROADS))
    W.load_road_star(wh)

    fact = wh.read("fct_disrupted_segment")
    assert fact.count() == n  # one known key is reported again, one is new
    assert fact.where(F.col("end_date_time") == times[1]).select("disruption_id").distinct().collect() == [(n - 1,)]
    first, second = (sorted(os.listdir(f"{wh.path('fct_disrupted_segment')}/rows/{w}")) for w in sorted(
        os.listdir(f"{wh.path('fct_disrupted_segment')}/rows"), key=lambda w: os.stat(f"{wh.path('fct_disrupted_segment')}/rows/{w}").st_mtime_ns))
    assert {"disruption_group=0", "disruption_group=1"} <= set(first)
    assert "disruption_group=1" in second and "disruption_group=0" not in second
