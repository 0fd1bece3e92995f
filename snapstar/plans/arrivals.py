"""File-arrival announcements: lineage, routing, lateness and coverage.

Each announcement says a raw file landed for a dataset; the path may be
missing (a faulty announcement), repeated (re-landings and retries) or late.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapstar.functions.paths import (
    batch_id_from_path,
    feed_from_path,
    feed_from_uri,
    folder_date,
    staging_path,
    stamp_from_path,
)
from snapstar.plans.feeds import LAKE_ROOT, POLL_INTERVAL_S
from snapstar.sources.storage import materialize
from snapstar.sources.tables import read_table

# The poll schedule of the observation window: docks and connectors every
# 30 minutes, roads daily at midnight, 2026-03-02 to 2026-03-15 (UTC).
SCHEDULE_START = datetime(2026, 3, 2, tzinfo=timezone.utc)
SCHEDULE = {
    "bike_points": (SCHEDULE_START, datetime(2026, 3, 15, 23, 30, tzinfo=timezone.utc), timedelta(minutes=30)),
    "chargers": (SCHEDULE_START, datetime(2026, 3, 15, 23, 30, tzinfo=timezone.utc), timedelta(minutes=30)),
    "roads": (SCHEDULE_START, datetime(2026, 3, 15, tzinfo=timezone.utc), timedelta(days=1)),
}


def _seconds_between(later: str, earlier: str) -> F.Column:
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("long")


def file_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Feed, batch, date folder and staging path of every announced file."""
    arrivals = read_table(spark, root, "feed_arrivals").where(F.col("file_path").isNotNull())
    logical = F.date_format("logical_time", "yyyyMMdd'T'HHmmss")
    return arrivals.select(
        "arrival_id",
        feed_from_path("file_path").alias("feed"),
        batch_id_from_path("file_path").alias("batch_id"),
        folder_date("file_path").alias("folder_date"),
        staging_path("file_path").alias("staging_path"),
        logical.alias("logical_stamp"),
        F.coalesce(logical == stamp_from_path("file_path"), F.lit(False)).alias("stamp_matches"),
    )


def route_feeds(arrivals: DataFrame) -> DataFrame:
    """Per dataset: the distinct paths to process, announcements, and the
    announcements without a path (errors, reported rather than routed)."""
    counts = arrivals.groupBy("dataset_uri").agg(
        F.count(F.lit(1)).alias("n_announcements"),
        F.count_if(F.col("file_path").isNull()).alias("n_without_path"),
    )
    paths = (
        arrivals.where(F.col("file_path").isNotNull())
        .select("dataset_uri", "file_path")
        .distinct()
        .groupBy("dataset_uri")
        .agg(F.array_sort(F.collect_list("file_path")).alias("paths"))
    )
    return counts.join(paths, "dataset_uri", "left").select(
        "dataset_uri",
        feed_from_uri("dataset_uri", LAKE_ROOT).alias("feed"),
        F.coalesce("paths", F.array().cast("array<string>")).alias("paths"),
        "n_announcements",
        "n_without_path",
    )


def route_feeds_job(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: the distinct file paths its feed must process, with
    announcement counts; announcements without a path are counted as errors."""
    return route_feeds(read_table(spark, root, "feed_arrivals"))


def arrival_errors(arrivals: DataFrame) -> DataFrame:
    """Announcements that carry no file path."""
    return arrivals.where(F.col("file_path").isNull())


def first_announcements(arrivals: DataFrame) -> DataFrame:
    """One row per distinct announced path with its first announcement."""
    return (
        arrivals.where(F.col("file_path").isNotNull())
        .groupBy("file_path")
        .agg(
            F.min("dataset_uri").alias("dataset_uri"),
            F.min("logical_time").alias("logical_time"),
            F.min("announced_at").alias("first_announced_at"),
            F.count(F.lit(1)).alias("n_announcements"),
        )
    )


def late_files_report(spark: SparkSession, root: str) -> DataFrame:
    """Files first announced after their feed's next poll was due."""
    firsts = first_announcements(read_table(spark, root, "feed_arrivals")).withColumn(
        "feed", feed_from_path("file_path")
    )
    interval = F.lit(None).cast("long")
    for feed, seconds in POLL_INTERVAL_S.items():
        interval = F.when(F.col("feed") == feed, F.lit(seconds)).otherwise(interval)
    due = F.timestamp_micros(F.unix_micros("logical_time") + interval * F.lit(1_000_000))
    return firsts.where(interval.isNotNull() & (F.col("first_announced_at") > due)).select(
        "file_path",
        "feed",
        "logical_time",
        "first_announced_at",
        _seconds_between("first_announced_at", "logical_time").alias("lag_seconds"),
    )


def scheduled_polls(spark: SparkSession) -> DataFrame:
    """Every poll of the schedule, one row per (feed, logical_time)."""
    rows = [(feed, start, end, int(step.total_seconds())) for feed, (start, end, step) in SCHEDULE.items()]
    plan = spark.createDataFrame(rows, "feed string, start timestamp, stop timestamp, step_s int")
    return plan.select(
        "feed",
        F.explode(F.sequence("start", "stop", F.make_dt_interval(secs=F.col("step_s")))).alias("logical_time"),
    )


def missing_polls(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled polls for which no file was ever announced."""
    announced = (
        read_table(spark, root, "feed_arrivals")
        .where(F.col("file_path").isNotNull())
        .select(feed_from_path("file_path").alias("feed"), "logical_time")
        .distinct()
    )
    return scheduled_polls(spark).join(announced, ["feed", "logical_time"], "left_anti")


def arrival_lag(arrivals: DataFrame) -> DataFrame:
    """Per feed: announced files, late ones (over an hour), worst lag and
    files announced more than once."""
    firsts = first_announcements(arrivals).withColumns(
        {
            "feed": feed_from_uri("dataset_uri", LAKE_ROOT),
            "lag_s": _seconds_between("first_announced_at", "logical_time"),
            "lag_us": F.unix_micros("first_announced_at") - F.unix_micros("logical_time"),
        }
    )
    return firsts.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("lag_us") > F.lit(3_600_000_000)).alias("n_late"),
        F.max("lag_s").alias("max_lag_seconds"),
        F.count_if(F.col("n_announcements") > 1).alias("n_repeated"),
    )


def arrival_lag_by_feed(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: how many files were announced, how many over an hour after
    their poll time, the worst lag and how many were announced repeatedly."""
    return arrival_lag(read_table(spark, root, "feed_arrivals"))


def transform_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Process every announced raw file once: route it to its feed's cleaner,
    stage the cleaned rows of the files that clean, and report each file's
    outcome ('unknown_feed', 'empty', 'rejected' or 'staged').

    Announcements without a path are written out as errors. A file
    announced several times is cleaned and staged once.
    """
    from snapstar.plans import loads
    from snapstar.plans import warehouse as W
    from snapstar.plans.inputs import bike_stages, charger_stages, road_stages
    from snapstar.session import fresh_dir

    arrivals = read_table(spark, root, "feed_arrivals")
    arrival_errors(arrivals).write.mode("errorifexists").parquet(fresh_dir(spark, "arrival-errors"))
    files = first_announcements(arrivals).select(
        "file_path", feed_from_path("file_path").alias("feed"), batch_id_from_path("file_path").alias("batch_id"),
        "n_announcements",
    )
    tables = loads.POLL_TABLES
    cleaners = {"bike_points": bike_stages, "chargers": charger_stages, "roads": road_stages}
    stages = {feed: clean(spark, root) for feed, clean in cleaners.items()}
    elements = None
    rejected = None
    for feed, table in tables.items():
        counts = (
            read_table(spark, root, table)
            .select(F.col("snapshot_path").alias("file_path"), "entity_pos")
            .distinct()
            .groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("n_elements"))
        )
        elements = counts if elements is None else elements.unionByName(counts)
        bad = stages[feed].quarantined.select(F.lit(feed).alias("feed"), "batch_id")
        rejected = bad if rejected is None else rejected.unionByName(bad)
    report = (
        files.join(elements, "file_path", "left")
        .join(rejected.withColumn("_rejected", F.lit(True)), ["feed", "batch_id"], "left")
        .select(
            "file_path",
            "feed",
            "batch_id",
            "n_announcements",
            F.coalesce("n_elements", F.lit(0)).cast("long").alias("n_elements"),
            F.when(~F.col("feed").isin(*tables), F.lit("unknown_feed"))
            .when(F.coalesce("n_elements", F.lit(0)) == 0, F.lit("empty"))
            .when(F.coalesce("_rejected", F.lit(False)), F.lit("rejected"))
            .otherwise(F.lit("staged"))
            .alias("outcome"),
        )
    )
    report = materialize(report, "transform-report")
    staged = report.where(F.col("outcome") == "staged")
    wh = W.Warehouse(spark, fresh_dir(spark, "transformed"))
    for feed, to_staging, table in (
        ("bike_points", W.staged_bike_rows, "staging_bike_points"),
        ("chargers", W.staged_charger_rows, "staging_chargers"),
        ("roads", W.staged_road_rows, "staging_roads"),
    ):
        batches = staged.where(F.col("feed") == feed).select("batch_id")
        rows = stages[feed].cleaned.join(batches, "batch_id", "left_semi")
        wh.stage(table, to_staging(rows))
    return report.select("file_path", "feed", "n_announcements", "n_elements", "outcome")
