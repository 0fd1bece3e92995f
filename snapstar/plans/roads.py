"""Road-disruption reports on cleaned and accepted road rows."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapstar.functions.paths import batch_id_from_path, batch_instant
from snapstar.operators.history import changes, runs
from snapstar.operators.intervals import members_by_slot
from snapstar.operators.merge import latest_per_key
from snapstar.operators.snapshots import distinct_elements, tag_batch
from snapstar.operators.spatial import pairs_within
from snapstar.plans import stars
from snapstar.plans.cleaning import clean_roads
from snapstar.plans.inputs import accepted_roads, cleaned_roads
from snapstar.sources.tables import read_table

# The observation window of the feeds.
WINDOW_START = datetime(2026, 3, 2, tzinfo=timezone.utc)
WINDOW_END = datetime(2026, 3, 16, tzinfo=timezone.utc)
# The window of the active-disruption report.
ACTIVE_FROM = datetime(2026, 3, 9, tzinfo=timezone.utc)
ACTIVE_UNTIL = datetime(2026, 3, 10, tzinfo=timezone.utc)
# The daily poll and radius of the dock proximity report.
PROXIMITY_BATCH = "260310T000000"
PROXIMITY_RADIUS_M = 150.0


def _segment() -> F.Column:
    return F.rtrim("disrupted_road_id")


def disruption_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each disruption's category, subcategory, severity."""
    ok = accepted_roads(spark, root)
    per_batch = ok.select("disruption_id", "batch_id", "category", "sub_category", "severity").distinct()
    history = runs(
        per_batch,
        ["disruption_id"],
        "batch_id",
        ["category", "sub_category", "severity"],
        "valid_from_batch",
        "valid_to_batch",
        "is_current",
    )
    return history.select(
        "disruption_id", "category", "sub_category", "severity", "valid_from_batch", "valid_to_batch", "is_current"
    )


def segment_closure_changes(spark: SparkSession, root: str) -> DataFrame:
    """Polls at which a segment's closure type differs from its previous poll."""
    ok = accepted_roads(spark, root)
    per_batch = ok.select(_segment().alias("disrupted_road_id"), "batch_id", "closure").distinct()
    found = changes(per_batch, ["disrupted_road_id"], "batch_id", "closure", "previous_closure")
    return found.select("disrupted_road_id", "batch_id", "previous_closure", "closure")


def disruption_daily_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Per poll and disruption: segments, fully closed segments and streets."""
    ok = accepted_roads(spark, root)
    closed = F.when(F.col("closure") == "Closed", F.col("disrupted_road_id"))
    return ok.groupBy("batch_id", "disruption_id").agg(
        F.count_distinct("disrupted_road_id").alias("n_segments"),
        F.count_distinct(closed).alias("n_closed"),
        F.count_distinct(F.rtrim("street_name")).alias("n_streets"),
    )


def street_closure_top10(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The streets with the most closed segment-days."""
    ok = accepted_roads(spark, root)
    closed = (
        ok.where((F.col("closure") == "Closed") & F.col("street_name").isNotNull())
        .select(F.rtrim("street_name").alias("street"), "batch_id", "disrupted_road_id")
        .distinct()
    )
    totals = closed.groupBy("street").agg(F.count(F.lit(1)).alias("closed_segment_days"))
    best = totals.orderBy(F.col("closed_segment_days").desc(), F.col("street").asc()).limit(top)
    ranked = Window.orderBy(F.col("closed_segment_days").desc(), F.col("street").asc())
    return best.select(F.row_number().over(ranked).cast("int").alias("rank"), "street", "closed_segment_days")


def disruptions_active_in_window(
    spark: SparkSession, root: str, lo: datetime = ACTIVE_FROM, hi: datetime = ACTIVE_UNTIL
) -> DataFrame:
    """Disruptions whose reported period overlaps [lo, hi), with their segments."""
    rows = clean_roads(read_table(spark, root, "road_polls"))
    qualifies = (F.col("start_date_time") < F.lit(hi).cast("timestamp")) & (
        F.col("end_date_time") >= F.lit(lo).cast("timestamp")
    )
    return (
        rows.where(qualifies)
        .groupBy("disruption_id")
        .agg(F.count_distinct("disrupted_road_id").alias("n_segments"), F.max("end_date_time").alias("latest_end"))
    )


def docks_near_closed_segments(
    spark: SparkSession, root: str, batch_id: str = PROXIMITY_BATCH, radius_m: float = PROXIMITY_RADIUS_M
) -> DataFrame:
    """Registered docks within ``radius_m`` of a fully closed segment's start."""
    docks = read_table(spark, root, "dock_registry").select(
        "source_id", F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon")
    )
    polls = read_table(spark, root, "road_polls")
    closed = (
        clean_roads(polls.where(batch_id_from_path("snapshot_path") == batch_id))
        .where(
            (F.col("closure") == "Closed")
            & F.col("start_lat").isNotNull()
            & F.col("start_lon").isNotNull()
        )
        .select("disrupted_road_id", F.col("start_lat").alias("lat"), F.col("start_lon").alias("lon"))
        .distinct()
    )
    pairs = pairs_within(docks, closed, radius_m)
    return pairs.groupBy("source_id", "disrupted_road_id").agg(F.min("distance_m").alias("distance_m"))


def hot_disruption_share(spark: SparkSession, root: str) -> DataFrame:
    """Per daily poll, the share of records of the disruption with the most."""
    elements = tag_batch(distinct_elements(read_table(spark, root, "road_polls").select("snapshot_path", "entity_pos", "disruption_id")))
    counts = elements.groupBy("batch_id", "disruption_id").agg(F.count(F.lit(1)).alias("_n"))
    # Most records first, then the smallest id text.
    top = counts.groupBy("batch_id").agg(
        F.min_by(F.struct("disruption_id", "_n"), F.struct((-F.col("_n")).alias("n"), F.col("disruption_id"))).alias("_top"),
        F.sum("_n").alias("n_elements"),
    )
    return top.select(
        "batch_id",
        F.col("_top.disruption_id").alias("top_disruption"),
        F.col("_top._n").alias("top_elements"),
        F.col("n_elements").cast("long").alias("n_elements"),
        (F.col("_top._n") / F.col("n_elements")).alias("share"),
    )


def approx_distinct_segments_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct segments per daily snapshot (HyperLogLog++)."""
    rows = tag_batch(read_table(spark, root, "road_polls").select(
        "snapshot_path", "distrupted_street_id", "disrupted_street_id"
    ))
    seg = F.coalesce("distrupted_street_id", "disrupted_street_id")
    return rows.groupBy("batch_id").agg(
        F.approx_count_distinct(seg, rsd).cast("double").alias("approx_segments"),
        F.count(F.lit(1)).alias("n_elements"),
    )


def closure_pairs_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (closure, directions) pairs per road batch with their records."""
    elements = tag_batch(distinct_elements(read_table(spark, root, "road_polls").select("snapshot_path", "entity_pos", "closure", "directions")))
    return elements.groupBy("batch_id", "closure", "directions").agg(F.count(F.lit(1)).alias("n_records"))


def upsert_disruption_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The disruption dimension built from every accepted road batch: category,
    subcategory and severity from the newest batch holding each disruption,
    ids ranked by (first batch, disruption id)."""
    empty = stars.empty(spark, stars.DIM_DISRUPTION)
    return stars.upsert_disruption_dimension(empty, accepted_roads(spark, root))


def upsert_segment_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The street-segment dimension built from every accepted road batch: stored
    coordinates and street name from the newest batch holding each segment
    (id right-trimmed), ids ranked by (first batch, segment id)."""
    empty = stars.empty(spark, stars.DIM_STREET_SEGMENT)
    return stars.upsert_segment_dimension(empty, accepted_roads(spark, root))


def insert_closure_kinds(spark: SparkSession, root: str) -> DataFrame:
    """The loaded closure-type dimension plus every (closure, directions) pair of
    the accepted road batches it lacks; existing rows never change, new ids
    follow the greatest existing one by (first batch, closure, directions)."""
    kinds = read_table(spark, root, "closure_kinds")
    return stars.insert_closure_kinds(kinds, accepted_roads(spark, root))


def segment_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Disrupted segments grouped into stretches that share end points."""
    from snapstar.functions.geo import round_coord
    from snapstar.operators.graph import connected_components

    rows = cleaned_roads(spark, root).where(
        F.col("start_lat").isNotNull()
        & F.col("start_lon").isNotNull()
        & F.col("end_lat").isNotNull()
        & F.col("end_lon").isNotNull()
    )
    seg = _segment()

    def point(lat: str, lon: str) -> F.Column:
        return F.concat(F.lit("P"), round_coord(lat).cast("string"), F.lit(","), round_coord(lon).cast("string"))

    ends = rows.select(seg.alias("segment"), F.explode(F.array(point("start_lat", "start_lon"), point("end_lat", "end_lon"))).alias("point")).distinct()
    # Segment vertices carry a \u0001 prefix so they sort before point
    # vertices ('P...'): a component's smallest vertex is its smallest segment.
    edges = ends.select(F.concat(F.lit("\u0001"), F.col("segment")).alias("src"), F.col("point").alias("dst"))
    labels = connected_components(edges)
    segments = labels.where(F.col("vertex").startswith("\u0001")).select(
        F.substr("vertex", F.lit(2)).alias("disrupted_road_id"),
        F.substr("component", F.lit(2)).alias("component_id"),
    )
    sizes = segments.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return segments.join(sizes, "component_id").select("disrupted_road_id", "component_id", "component_size")


def closures_by_hour(closures: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Per hour of [start, end) and severity: distinct disruptions, segments and fully closed
    segments in effect.

    ``closures`` has disruption_id, disrupted_road_id, closure, severity, start_date_time and
    end_date_time. A closure is in effect from the hour in which it starts to that in which it
    ends; one that lacks either time never is.
    """
    first, last = int(start.timestamp()) // 3600, int(end.timestamp()) // 3600

    def hour(column: str) -> F.Column:
        return F.floor(F.unix_seconds(column) / 3600)

    spans = closures.where("start_date_time is not null and end_date_time is not null").withColumns(
        {"begin": F.greatest(hour("start_date_time"), F.lit(first)), "end": F.least(hour("end_date_time") + 1, F.lit(last))}
    )
    segment = F.col("disrupted_road_id")
    counts = {"n_disruptions": F.col("disruption_id"), "n_segments": segment, "n_closed": F.when(F.col("closure") == "Closed", segment)}
    return members_by_slot(spans, ["severity"], counts).select(F.timestamp_seconds(F.col("slot") * 3600).alias("hour"), "severity", *counts)


def road_disruptions_hourly(spark: SparkSession, root: str) -> DataFrame:
    """How much of the road network was disrupted in each hour, by the disruptions' latest severity."""
    ok = accepted_roads(spark, root)
    severity = latest_per_key(ok, ["disruption_id"], ["severity"]).drop("first_batch_id")
    return closures_by_hour(stars.segment_closures(ok).join(severity, "disruption_id"), WINDOW_START, WINDOW_END)


def lapsed_road_facts(spark: SparkSession, root: str) -> DataFrame:
    """Closures that still count as in effect although the newest accepted poll no longer
    lists them, with the poll that last did and how much of the disruption is gone."""
    ok = accepted_roads(spark, root)
    facts = stars.segment_closures(ok)
    newest = F.lit(ok.agg(F.max("batch_id")).collect()[0][0]).cast("string")
    polled = batch_instant(newest)
    # The newest poll was asked for the day that follows it.
    in_effect = (F.col("start_date_time") < polled + F.expr("INTERVAL 24 HOURS")) & (F.col("end_date_time") >= polled)
    gone = facts.where(in_effect & (F.col("last_batch_id") < newest))
    listed = facts.where(F.col("last_batch_id") == newest)
    segments = listed.select("disruption_id", "disrupted_road_id", F.lit(True).alias("_segment")).distinct()
    disruptions = listed.select("disruption_id", F.lit(True).alias("_disruption")).distinct()
    reason = F.when(F.col("_segment"), "closure_changed").when(F.col("_disruption"), "segment_gone").otherwise("disruption_gone")
    return (
        gone.join(segments, ["disruption_id", "disrupted_road_id"], "left")
        .join(disruptions, "disruption_id", "left")
        .select("closure", "directions", "disruption_id", "disrupted_road_id", "end_date_time", "last_batch_id", reason.alias("reason"))
    )


def disruption_end_slippage(spark: SparkSession, root: str) -> DataFrame:
    """How far each disruption's announced end moved from poll to poll, and whether it was
    still listed after its first announced end."""
    rows = clean_roads(read_table(spark, root, "road_polls")).where("disruption_id is not null and end_date_time is not null")
    ends = rows.groupBy("disruption_id", "batch_id").agg(F.max("end_date_time").alias("end"))
    previous = F.lag("end").over(Window.partitionBy("disruption_id").orderBy("batch_id"))
    found = ends.withColumn("previous", previous).groupBy("disruption_id").agg(
        F.min_by("end", "batch_id").alias("first_end"),
        F.max_by("end", "batch_id").alias("last_end"),
        F.count_if(F.col("end") > F.col("previous")).alias("n_later"),
        F.count_if(F.col("end") < F.col("previous")).alias("n_earlier"),
        F.max("batch_id").alias("last_batch_id"),
    )
    slip = (F.unix_micros("last_end") - F.unix_micros("first_end")) / F.lit(3_600_000_000.0)
    return found.select(
        "disruption_id", "first_end", "last_end", "n_later", "n_earlier", slip.alias("slip_hours"),
        (batch_instant("last_batch_id") > F.col("first_end")).alias("outlasted"),
    )
