"""Bike-dock reports, built on the accepted dock rows and the availability
fact they load into.

The fact is keyed by (dock, ``updated_at``): a state is recorded when its
``updated_at`` is new, whatever its values, and the oldest batch holding a
pair supplies its values. Reports here key docks by their number
(``source_id``), so they need no surrogate ids.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapstar.functions.paths import batch_instant
from snapstar.operators.history import runs, spells
from snapstar.operators.merge import earliest_per_key, latest_per_key
from snapstar.operators.nearest import nearest_candidates
from snapstar.operators.spatial import pairs_within
from snapstar.plans import stars
from snapstar.plans.cleaning import clean_roads
from snapstar.plans.warehouse import Warehouse
from snapstar.session import fresh_dir
from snapstar.plans.inputs import accepted_bikes
from snapstar.sources.storage import materialize
from snapstar.sources.tables import read_table

# The observation window of the feed and the step of the regular series.
WINDOW_START = datetime(2026, 3, 2, tzinfo=timezone.utc)
WINDOW_END = datetime(2026, 3, 16, tzinfo=timezone.utc)
STEP = timedelta(minutes=30)


def availability_changes(spark: SparkSession, root: str) -> DataFrame:
    """The loaded availability fact keyed by dock number."""
    return stars.bike_changes(accepted_bikes(spark, root))


def _bikes() -> F.Column:
    return F.col("nb_standard_bikes") + F.col("nb_e_bikes")


def dock_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per dock: current name, recorded availability changes, bikes now."""
    ok = accepted_bikes(spark, root)
    fact = stars.bike_changes(ok)
    names = latest_per_key(stars.dock_members(ok), ["source_id"], ["common_name"]).select(
        F.col("source_id").alias("bike_point_id"), "common_name"
    )
    summary = fact.groupBy("bike_point_id").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.max("updated_at").alias("last_updated_at"),
        F.max_by(_bikes(), F.col("updated_at")).alias("bikes_now"),
    )
    return summary.join(names, "bike_point_id").select(
        F.col("bike_point_id").alias("station_id"), "common_name", "n_changes", "last_updated_at", "bikes_now"
    )


def dock_empty_spells(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive recorded states with no bike available."""
    fact = availability_changes(spark, root)
    return spells(fact, ["bike_point_id"], "updated_at", _bikes() == 0).select(
        F.col("bike_point_id").alias("source_id"), "started_at", "ended_at", "n_states"
    )


def dock_net_flow_daily(spark: SparkSession, root: str) -> DataFrame:
    """Bikes arriving and leaving per dock and day, from consecutive states."""
    return daily_flow(availability_changes(spark, root))


def daily_flow(fact: DataFrame) -> DataFrame:
    w = Window.partitionBy("bike_point_id").orderBy("updated_at")
    deltas = fact.select("bike_point_id", "updated_at", _bikes().alias("bikes")).withColumn(
        "delta", F.col("bikes") - F.lag("bikes").over(w)
    )
    return deltas.groupBy(F.col("bike_point_id").alias("source_id"), F.to_date("updated_at").alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("delta") > 0, F.col("delta"))), F.lit(0)).cast("long").alias("arrivals"),
        F.coalesce(F.sum(F.when(F.col("delta") < 0, -F.col("delta"))), F.lit(0)).cast("long").alias("departures"),
        F.count(F.lit(1)).alias("n_changes"),
    )


def network_bikes_by_poll(spark: SparkSession, root: str) -> DataFrame:
    """Network totals at each accepted poll."""
    ok = accepted_bikes(spark, root)
    totals = ok.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_docks"),
        F.sum("nb_bikes").cast("long").alias("total_bikes"),
        F.sum("nb_e_bikes").cast("long").alias("total_e_bikes"),
        F.count_if(F.col("nb_bikes") == 0).alias("n_empty"),
        F.count_if(F.col("nb_empty_docks") == 0).alias("n_full"),
    )
    return totals.select(
        "batch_id", batch_instant("batch_id").alias("polled_at"), "n_docks", "total_bikes", "total_e_bikes",
        "n_empty", "n_full",
    )


def dock_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Each run of consecutive batches during which a dock kept one name."""
    ok = accepted_bikes(spark, root)
    history = runs(ok, ["bike_point_id"], "batch_id", ["common_name"], "first_batch_id", "last_batch_id", "is_current")
    return history.select(
        F.col("bike_point_id").alias("source_id"), "common_name", "first_batch_id", "last_batch_id", "is_current"
    )


def idle_docks(spark: SparkSession, root: str) -> DataFrame:
    """Docks whose state is over a day old at the latest accepted poll."""
    ok = accepted_bikes(spark, root)
    latest = ok.agg(F.max("batch_id")).collect()[0][0]
    if latest is None:
        return ok.select(
            F.col("bike_point_id").alias("source_id"), "updated_at", F.lit(0.0).alias("idle_hours"), "nb_bikes"
        ).limit(0)
    at = batch_instant(F.lit(latest))
    idle = (F.unix_micros(at) - F.unix_micros(F.col("updated_at"))) / F.lit(3_600_000_000.0)
    return ok.where((F.col("batch_id") == latest) & (F.col("updated_at") < at - F.expr("INTERVAL 24 HOURS"))).select(
        F.col("bike_point_id").alias("source_id"), "updated_at", idle.alias("idle_hours"), "nb_bikes"
    )


def approx_bike_quantiles_hourly(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of bikes per dock by UTC hour
    of the poll (rank error at most 1/accuracy of the hour's rows)."""
    ok = accepted_bikes(spark, root).where(F.col("nb_bikes").isNotNull())
    q = F.percentile_approx("nb_bikes", [0.5, 0.9], accuracy)
    return (
        ok.groupBy(F.hour(batch_instant("batch_id")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
        .select("hour", "n_rows", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))
    )


def new_dock_members(spark: SparkSession, root: str) -> DataFrame:
    """Docks in accepted batches that the loaded dimension lacks, with ids."""
    registry = read_table(spark, root, "dock_registry")
    return stars.new_dock_members(registry, accepted_bikes(spark, root))


def upsert_dock_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The loaded dock dimension after merging every accepted batch, written to the
    warehouse and read back."""
    wh = Warehouse(spark, fresh_dir(spark, "dock-dimension"))
    wh.init_dimension("dim_bike_point", read_table(spark, root, "dock_registry"))
    return wh.replace("dim_bike_point", stars.upsert_dock_dimension(wh.read("dim_bike_point"), accepted_bikes(spark, root)))


def retired_docks(spark: SparkSession, root: str) -> DataFrame:
    """Registered docks that no snapshot of the window mentions."""
    registry = read_table(spark, root, "dock_registry")
    seen = (
        read_table(spark, root, "dock_polls")
        .where(F.col("id").rlike(r"^BikePoints_[0-9]+$"))
        .select(F.substring_index("id", "_", -1).try_cast("int").alias("source_id"))
        .where(F.col("source_id").isNotNull())
        .distinct()
    )
    return registry.join(seen, "source_id", "left_anti").select(*registry.columns)


def dock_occupancy_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour of the poll: dock states seen, the share of docks with no
    bike, the share with no free slot, and the mean bikes per dock. Shows when
    rebalancing vans are needed."""
    ok = accepted_bikes(spark, root)
    counts = ok.groupBy(F.hour(batch_instant("batch_id")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("nb_bikes") == 0).alias("_empty"),
        F.count_if(F.col("nb_empty_docks") == 0).alias("_full"),
        F.avg("nb_bikes").alias("mean_bikes"),
    )
    return counts.select(
        "hour",
        "n_rows",
        (F.col("_empty") / F.col("n_rows")).alias("share_empty"),
        (F.col("_full") / F.col("n_rows")).alias("share_full"),
        "mean_bikes",
    )


def nearest_dock_with_bikes(spark: SparkSession, root: str) -> DataFrame:
    """For every empty dock at every accepted poll, the nearest one that has bikes. Guides
    riders, and vans that move bikes."""
    docks = accepted_bikes(spark, root).select("batch_id", "bike_point_id", "lat", "lon", "nb_bikes")
    found = nearest_candidates(docks.where("nb_bikes = 0"), docks.where("nb_bikes > 0"), ["batch_id"], "bike_point_id")
    return found.select(
        "batch_id",
        F.col("bike_point_id").alias("source_id"),
        F.col("nearest.bike_point_id").alias("nearest_source_id"),
        "distance_m",
        F.col("nearest.nb_bikes").alias("nearest_bikes"),
    )


def states_at(changes: DataFrame, start: datetime, end: datetime, step: timedelta) -> DataFrame:
    """The state of each dock at every ``step`` of [start, end) from its first change on: that
    of its latest change at or before the moment, with its age in minutes.

    ``changes`` has bike_point_id, updated_at and the counts. Every change is repeated until
    the next one, so no moment is searched for.
    """
    origin, every = int(start.timestamp() * 1e6), int(step.total_seconds() * 1e6)
    steps = -(-(int(end.timestamp() * 1e6) - origin) // every)
    # The first moment at or after a change; a moment before the window counts as its start.
    reached = F.greatest(F.ceil((F.unix_micros("updated_at") - origin) / every), F.lit(0))
    order = Window.partitionBy("bike_point_id").orderBy("updated_at")
    spans = changes.withColumn("_from", reached).withColumn("_until", F.least(F.coalesce(F.lead("_from").over(order), F.lit(steps)), F.lit(steps)))
    moments = spans.where("_from < _until").withColumn("_step", F.explode(F.expr("sequence(_from, _until - 1)"))).withColumn("_at", F.col("_step") * every + origin)
    return moments.select(
        F.col("bike_point_id").alias("source_id"), F.timestamp_micros("_at").alias("state_at"), *stars.BIKE_MEASURES,
        ((F.col("_at") - F.unix_micros("updated_at")) / F.lit(60_000_000.0)).alias("age_minutes"),
    )


def dock_state_timeline(spark: SparkSession, root: str) -> DataFrame:
    """A regular half-hourly series of each dock's state, for charts and forecasts."""
    return states_at(availability_changes(spark, root), WINDOW_START, WINDOW_END, STEP)


def unrecorded_dock_states(spark: SparkSession, root: str) -> DataFrame:
    """Reported states that the load left out, as the dock had already reported other counts
    for the same moment; beside them, what was recorded."""
    ok = accepted_bikes(spark, root)
    recorded = earliest_per_key(ok, ["bike_point_id", "updated_at"], stars.BIKE_MEASURES)
    recorded = recorded.withColumnsRenamed({m: f"recorded_{m}" for m in stars.BIKE_MEASURES})
    same = F.lit(True)
    for m in stars.BIKE_MEASURES:
        same = same & F.col(m).eqNullSafe(F.col(f"recorded_{m}"))
    return ok.join(recorded, ["bike_point_id", "updated_at"]).where(~same).select(
        F.col("bike_point_id").alias("source_id"),
        "batch_id",
        "updated_at",
        F.col("first_batch_id").alias("recorded_batch_id"),
        _bikes().alias("reported_bikes"),
        (F.col("recorded_nb_standard_bikes") + F.col("recorded_nb_e_bikes")).alias("recorded_bikes"),
        F.col("nb_empty_docks").alias("reported_empty_docks"),
        F.col("recorded_nb_empty_docks").alias("recorded_empty_docks"),
    )


def closure_effect_on_docks(spark: SparkSession, root: str, radius_m: float = 150.0) -> DataFrame:
    """Mean daily traffic of each dock on days with a fully closed street within ``radius_m``
    and on other days. Days without a road poll are left out."""
    ok = accepted_bikes(spark, root)
    traffic = daily_flow(stars.bike_changes(ok)).select("source_id", "day", (F.col("arrivals") + F.col("departures")).alias("traffic"))
    dimension = stars.upsert_dock_dimension(read_table(spark, root, "dock_registry"), ok)
    docks = dimension.selectExpr("source_id", "double(lat) lat", "double(lon) lon")

    records = clean_roads(read_table(spark, root, "road_polls")).withColumn("day", F.to_date(batch_instant("batch_id")))
    starts = materialize(records.select("day", F.when(F.col("closure") == "Closed", F.struct("start_lat", "start_lon")).alias("closed")).distinct(), "closed-streets")
    # A street is mostly closed for many days, so its place is compared with the docks once.
    closed = starts.selectExpr("day", "closed.start_lat lat", "closed.start_lon lon").where("lat is not null and lon is not null")
    places = closed.groupBy("lat", "lon").agg(F.collect_set("day").alias("days"))
    near = pairs_within(docks, places, radius_m).select("source_id", F.explode("days").alias("day")).distinct()

    days = traffic.join(starts.select("day").distinct(), "day").join(near.withColumn("affected", F.lit(True)), ["source_id", "day"], "left")
    affected = F.col("affected").isNotNull()
    return days.groupBy("source_id").agg(
        F.count_if(affected).alias("affected_days"),
        F.count_if(~affected).alias("other_days"),
        F.avg(F.when(affected, F.col("traffic"))).alias("affected_traffic"),
        F.avg(F.when(~affected, F.col("traffic"))).alias("other_traffic"),
    )
