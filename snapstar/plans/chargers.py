"""Charge-connector reports on accepted connector rows and the status fact."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapstar.functions.paths import batch_instant
from snapstar.functions.text import after_first
from snapstar.operators.history import spells
from snapstar.operators.intervals import merge_intervals, running_totals, split_by_day
from snapstar.operators.merge import latest_per_key
from snapstar.operators.snapshots import distinct_elements, tag_batch
from snapstar.plans import stars
from snapstar.plans.inputs import accepted_chargers
from snapstar.sources.tables import read_table

# The observation window of the feeds: 14 days from 2026-03-02 00:00 UTC.
WINDOW_START = datetime(2026, 3, 2, tzinfo=timezone.utc)
WINDOW_END = datetime(2026, 3, 16, tzinfo=timezone.utc)


def _available() -> F.Column:
    return F.col("status") == "Available"


def connector_status_durations(
    spark: SparkSession, root: str, start: datetime = WINDOW_START, end: datetime = WINDOW_END
) -> DataFrame:
    """Hours each connector spent in each status within [start, end).

    A status holds from its ``updated_at`` until the connector's next change,
    the last one until ``end``.
    """
    fact = stars.connector_changes(accepted_chargers(spark, root))
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    w = Window.partitionBy("parent_station", "connector_id").orderBy("updated_at")
    spans = fact.withColumn("_until", F.coalesce(F.lead("updated_at").over(w), hi)).select(
        "parent_station",
        "connector_id",
        "status",
        F.greatest(F.col("updated_at"), lo).alias("_from"),
        F.least(F.col("_until"), hi).alias("_to"),
    )
    micros = F.greatest(F.unix_micros("_to") - F.unix_micros("_from"), F.lit(0))
    return (
        spans.groupBy("parent_station", "connector_id", "status")
        .agg(F.sum(micros).alias("_us"))
        .where(F.col("_us") > 0)
        .select("parent_station", "connector_id", "status", (F.col("_us") / F.lit(3_600_000_000.0)).alias("hours"))
    )


def station_availability_by_poll(spark: SparkSession, root: str) -> DataFrame:
    """Share of each station's connectors available at each accepted poll."""
    ok = accepted_chargers(spark, root)
    return (
        ok.groupBy("batch_id", "parent_station")
        .agg(F.count(F.lit(1)).alias("n_connectors"), F.count_if(_available()).alias("n_available"))
        .withColumn("share_available", F.col("n_available") / F.col("n_connectors"))
    )


def busiest_station(ok: DataFrame) -> str | None:
    """The station with the most distinct connectors (ties: smallest id)."""
    sizes = ok.groupBy("parent_station").agg(F.count_distinct("connector_id").alias("n")).where(
        F.col("parent_station").isNotNull()
    )
    top = sizes.orderBy(F.col("n").desc(), F.col("parent_station").asc()).limit(1).collect()
    return top[0]["parent_station"] if top else None


def hub_vs_network_availability(spark: SparkSession, root: str) -> DataFrame:
    """Per poll: connectors and available connectors at the busiest hub and
    across the rest of the network."""
    ok = accepted_chargers(spark, root)
    hub = busiest_station(ok)
    is_hub = F.coalesce(F.col("parent_station") == F.lit(hub), F.lit(False))
    return ok.groupBy("batch_id").agg(
        F.count_if(is_hub).alias("hub_connectors"),
        F.count_if(is_hub & _available()).alias("hub_available"),
        F.count_if(~is_hub).alias("other_connectors"),
        F.count_if(~is_hub & F.coalesce(_available(), F.lit(False))).alias("other_available"),
    )


def station_uptime_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day: polls holding it and those with a connector available."""
    ok = accepted_chargers(spark, root)
    per_poll = ok.groupBy("parent_station", "batch_id").agg(F.max(F.coalesce(_available(), F.lit(False))).alias("_up"))
    return (
        per_poll.groupBy("parent_station", F.to_date(batch_instant("batch_id")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_polls"), F.count_if("_up").alias("n_available_polls"))
        .withColumn("uptime", F.col("n_available_polls") / F.col("n_polls"))
    )


def upsert_station_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The charging-station dimension built from every accepted connector batch:
    one member per parent station, name and stored position from the newest
    batch holding it, ids ranked by (first batch, station id)."""
    empty = stars.empty(spark, stars.DIM_CHARGING_STATION)
    return stars.upsert_station_dimension(empty, accepted_chargers(spark, root))


def upsert_connector_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The connector dimension built from every accepted connector batch: one
    member per connector id, power and type from the newest batch holding it,
    ids ranked by (first batch, connector id)."""
    empty = stars.empty(spark, stars.DIM_CONNECTOR)
    return stars.upsert_connector_dimension(empty, accepted_chargers(spark, root))


def colliding_connector_ids(spark: SparkSession, root: str) -> DataFrame:
    """Connector ids that two raw ids share once the provider prefix is gone."""
    elements = tag_batch(distinct_elements(read_table(spark, root, "connector_polls").select("snapshot_path", "entity_pos", "id")))
    ids = (
        elements.where(F.col("id").isNotNull())
        .select("batch_id", after_first("id", "-").alias("connector_id"), "id")
        .distinct()
    )
    counted = ids.groupBy("batch_id", "connector_id").agg(F.count(F.lit(1)).alias("_n"))
    shared = counted.where(F.col("_n") > 1).select("batch_id", "connector_id")
    return (
        ids.join(shared, ["batch_id", "connector_id"], "left_semi")
        .groupBy("batch_id", "connector_id")
        .agg(F.array_sort(F.collect_list("id")).alias("raw_ids"))
    )


# Statuses under which a connector cannot charge.
FAULT_STATUSES = ("Faulted", "Unknown")


def connector_fault_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive polls holding a connector in which it reported a
    fault status: first and last batch of each run and its length in polls.
    A poll that does not hold the connector does not break a run."""
    ok = accepted_chargers(spark, root).where(F.col("parent_station").isNotNull() & F.col("connector_id").isNotNull())
    faulty = F.coalesce(F.col("status").isin(*FAULT_STATUSES), F.lit(False))
    found = spells(ok, ["parent_station", "connector_id"], "batch_id", faulty)
    return found.select(
        "parent_station",
        "connector_id",
        F.col("started_at").alias("first_batch_id"),
        F.col("last_at").alias("last_batch_id"),
        F.col("n_states").alias("n_polls"),
    )


#: Statuses of a connector that works; one that is charging is in use.
WORKING = ("Available", "Charging")


def _status_spans(changes: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """``changes`` with the part of [start, end) in which each status held: from its
    ``updated_at`` until the connector's next change."""
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    following = F.lead("updated_at").over(Window.partitionBy("parent_station", "connector_id").orderBy("updated_at"))
    return changes.withColumn("end", F.least(F.coalesce(following, hi), hi)).withColumn("begin", F.greatest("updated_at", lo))


def station_outages(changes: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Per station and day of [start, end): the hours since its first status change, and those
    of them in which none of its connectors worked.

    ``changes`` has parent_station, connector_id, updated_at and status. A status holds until
    the connector's next one; before its first, a connector counts as not working.
    """
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    spans = _status_spans(changes, start, end)
    working = merge_intervals(split_by_day(spans.where(F.col("status").isin(*WORKING))), ["parent_station", "day"])
    known = changes.groupBy("parent_station").agg(F.greatest(F.min("updated_at"), lo).alias("begin")).withColumn("end", hi)

    def hours(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("parent_station", "day").agg(F.sum(F.unix_micros("end") - F.unix_micros("begin")).alias(name))

    days = hours(split_by_day(known), "known").join(hours(working, "worked"), ["parent_station", "day"], "left")
    out = F.col("known") - F.coalesce("worked", F.lit(0))
    return days.select("parent_station", "day", (F.col("known") / 3.6e9).alias("known_hours"), (out / 3.6e9).alias("outage_hours"))


def station_outage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a station could charge no car, by day of the observation window."""
    return station_outages(stars.connector_changes(accepted_chargers(spark, root)), WINDOW_START, WINDOW_END)


def peak_use(changes: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Per station and day of [start, end) with a connector in use: the most connectors and
    the most power in use at once, and when that power was first reached.

    ``changes`` has parent_station, connector_id, updated_at, status and power_kw. Without a
    known power a connector adds none.
    """
    charging = split_by_day(_status_spans(changes, start, end).where("status = 'Charging'"))
    use = charging.select("parent_station", "day", "begin", "end", F.lit(1).alias("connectors"), F.coalesce("power_kw", F.lit(0)).alias("kw"))
    moments = running_totals(use, ["parent_station", "day"], ["connectors", "kw"]).where("connectors > 0")
    return moments.groupBy("parent_station", "day").agg(
        F.max("connectors").alias("peak_connectors"),
        F.max("kw").alias("peak_kw"),
        F.min_by("at", F.struct(-F.col("kw"), F.col("at"))).alias("peak_kw_at"),
    )


def station_peak_use_daily(spark: SparkSession, root: str) -> DataFrame:
    """The greatest load on each charging station by day, to plan its capacity."""
    ok = accepted_chargers(spark, root)
    power = latest_per_key(ok, ["connector_id"], ["power_kw"]).drop("first_batch_id")
    return peak_use(stars.connector_changes(ok).join(power, "connector_id"), WINDOW_START, WINDOW_END)
