"""A micro-batch reads and writes only the snapshot files that it touches."""

import os
import tempfile

from helpers import place, places_df, prop
from snapstar.plans.cleaning import clean_bike_points
from snapstar.streaming.cleaning import dock_cleaner

PATH = "bike_points/raw/2026-03-02/20260302T0{}0000.json"


def dock(hour, n, bikes="4"):
    counts = [prop(k, bikes) for k in ("NbBikes", "NbDocks", "NbEBikes", "NbEmptyDocks", "NbStandardBikes")]
    return place(PATH.format(hour), n, f"BikePoints_{n}", f"Dock {n}", 51.5, -0.1, counts)


def test_a_file_in_parts_moves_to_the_newest_micro_batch(spark):
    cleaner = dock_cleaner(tempfile.mkdtemp(prefix="cleaner-"))
    first, second = [dock(1, 1), dock(2, 1), dock(3, 1)], [dock(2, 2), dock(3, 2, "many")]
    cleaner.process(places_df(spark, first), 0)
    for _ in range(2):  # the second time as after a failure
        cleaner.process(places_df(spark, second), 1)

    batch = clean_bike_points(places_df(spark, first + second))
    assert sorted(map(tuple, cleaner.staged(spark, batch.schema).collect())) == sorted(map(tuple, batch.collect()))
    newest = spark.read.parquet(os.path.join(cleaner.state_dir, "epoch=0000000001"))
    assert sorted(r[0] for r in newest.select("batch_id").collect()) == ["260302T020000"] * 2 + ["260302T030000"] * 2
    assert {r.batch_id: r.status for r in cleaner.statuses(spark).collect()}["260302T030000"] == "without_rows"


def test_a_micro_batch_reads_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    given = places_df(spark, [dock(1, 1), dock(1, 2), dock(2, 1)])
    cleaner = dock_cleaner(tempfile.mkdtemp(prefix="cleaner-"))
    for epoch in range(2):
        cleaner.process(given.mapInArrow(count, given.schema), epoch)
    assert read.value == 6
