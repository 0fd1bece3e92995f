"""Loads every announced raw file into its star, in the order of the announcements.

Files count as loaded one by one, whole and alone, but there is no loop over files: each
has a place in the load order, the merges let the first or last file in that order win,
and the first loaded file to bring a member or fact is the one with the smallest place.
A run that stops can be started again and ends with the same tables and report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapstar.functions.paths import batch_id_from_path, feed_from_path
from snapstar.operators.keys import assign_dense_ids
from snapstar.plans import warehouse as W
from snapstar.plans.arrivals import arrival_errors
from snapstar.plans.cleaning import CLEANERS, clean_by_feed
from snapstar.plans.inputs import polls
from snapstar.session import fresh_dir
from snapstar.sources.storage import materialize
from snapstar.sources.tables import read_table

#: Per feed: staging table, its rows, what is staged, and the load.
STARS = {
    "bike_points": ("staging_bike_points", W.staged_bike_rows, W.staged_bikes, W.load_bike_star),
    "chargers": ("staging_chargers", W.staged_charger_rows, W.staged_chargers, W.load_charger_star),
    "roads": ("staging_roads", W.staged_road_rows, W.staged_roads, W.load_road_star),
}
_SEGMENT = "rtrim(disrupted_road_id) as segment"
#: Per feed: natural keys of the dimensions' members, and of the fact.
MEMBER_KEYS = {
    "bike_points": [["bike_point_id"]],
    "chargers": [["parent_station"], ["connector_id"]],
    "roads": [["disruption_id"], [_SEGMENT], ["closure", "directions"]],
}
FACT_KEYS = {
    "bike_points": ["bike_point_id", "updated_at"],
    "chargers": ["parent_station", "connector_id", "updated_at"],
    "roads": ["closure", "directions", "disruption_id", _SEGMENT],
}


def in_order(arrivals: DataFrame) -> DataFrame:
    """``(file_path, feed, batch_id, load_order)`` for each announced file, by its first
    announcement, then path."""
    files = arrivals.where("file_path is not null").groupBy("file_path").agg(F.min("announced_at").alias("announced_at"))
    ranked = assign_dense_ids(files, ["announced_at", "file_path"], id_col="load_order")
    return ranked.select("file_path", feed_from_path("file_path").alias("feed"), batch_id_from_path("file_path").alias("batch_id"), "load_order")


def _first_brought(rows: DataFrame, keys: list[str], known: DataFrame | None = None) -> DataFrame:
    """``(load_order, n)``: keys that a file is the first to bring, without ``known`` ones."""
    firsts = rows.selectExpr(*keys, "load_order").groupBy(*[k.split()[-1] for k in keys]).agg(F.min("load_order").alias("load_order"))
    if known is not None:
        firsts = firsts.join(known, keys, "left_anti")
    return firsts.groupBy("load_order").agg(F.count("*").alias("n"))


def load_files(wh: W.Warehouse, root: str, files: DataFrame, stop_after: str | None = None) -> DataFrame:
    """Stage, validate and merge ``files`` (see :func:`in_order`) into ``wh``, and return the
    outcome of each. ``stop_after`` is handed to the loads."""
    spark = wh.spark
    loaded = {
        "dim_bike_point": read_table(spark, root, "dock_registry"),
        "dim_closure_type": read_table(spark, root, "closure_kinds"),
    }
    for table, members in loaded.items():
        wh.init_dimension(table, members)
    known = {
        ("bike_point_id",): loaded["dim_bike_point"].select(F.col("source_id").alias("bike_point_id")),
        ("closure", "directions"): loaded["dim_closure_type"].select("closure", "directions"),
    }
    order = files.select("feed", "batch_id", F.format_string("%012d", "load_order").alias("load_order"))

    with_rows, accepted, brought = [], [], []
    for feed in CLEANERS:
        table, as_staged, staged_batches, load = STARS[feed]
        own = files.where(F.col("feed") == feed)
        rows = polls(spark, root, feed).join(own.select(F.col("file_path").alias("snapshot_path")), "snapshot_path", "left_semi")
        with_rows.append(rows.select(F.col("snapshot_path").alias("file_path")).distinct())
        wh.stage(table, as_staged(clean_by_feed(feed, rows)), own.select("batch_id"))
        staged = staged_batches(wh, order.where(F.col("feed") == feed).drop("feed"))
        load(wh, stop_after, staged)
        accepted.append(staged.report.where("accepted").select(F.lit(feed).alias("feed"), "batch_id", F.lit(True).alias("accepted")))
        counts = [_first_brought(staged.accepted, keys, known.get(tuple(keys))).withColumn("kind", F.lit("members")) for keys in MEMBER_KEYS[feed]]
        counts.append(_first_brought(staged.accepted, FACT_KEYS[feed]).withColumn("kind", F.lit("facts")))
        brought += counts

    union = DataFrame.unionByName
    news = reduce(union, brought).groupBy(F.col("load_order").cast("long").alias("load_order")).agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("n"))).alias(f"n_new_{kind}") for kind in ("members", "facts")]
    )
    outcome = (
        F.when(~F.col("feed").isin(*CLEANERS), "unknown_feed")
        .when(F.col("has_rows").isNull(), "empty")
        .when(F.col("accepted"), "loaded")
        .otherwise("rejected")
    )
    return (
        files.join(reduce(union, with_rows).withColumn("has_rows", F.lit(True)), "file_path", "left")
        .join(reduce(union, accepted), ["feed", "batch_id"], "left")
        .join(news, "load_order", "left")
        .select("file_path", "feed", "load_order", outcome.alias("outcome"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_new_members", "n_new_facts")])
    )


def load_announced_files(spark: SparkSession, root: str) -> DataFrame:
    """Load every announced file and report what each one added. Announcements without a
    path are written out as errors."""
    arrivals = read_table(spark, root, "feed_arrivals")
    arrival_errors(arrivals).write.mode("errorifexists").parquet(fresh_dir(spark, "arrival-errors"))
    wh = W.Warehouse(spark, fresh_dir(spark, "announced"))
    return load_files(wh, root, materialize(in_order(arrivals), "announced-files"))
