"""The three star schemas, computed from accepted staged rows without I/O.

Each function takes the dimension as it stands (or the loaded registry) and
the accepted rows of one load, and returns the new table. Within a load,
batches apply in ``batch_id`` order: dimension attributes come from the newest
batch holding a member, first-write-wins facts from the oldest. Coordinates
are stored rounded to 5 places as ``decimal(8,5)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapstar.functions.geo import round_coord
from snapstar.operators.merge import (
    append_new_facts,
    earliest_per_key,
    insert_dimension,
    latest_per_key,
    new_members,
    upsert_dimension,
    upsert_facts,
)

COORD = T.DecimalType(8, 5)

DIM_BIKE_POINT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("common_name", T.StringType()),
        T.StructField("lat", COORD),
        T.StructField("lon", COORD),
    ]
)
DIM_CHARGING_STATION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source_station_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", COORD),
        T.StructField("lon", COORD),
    ]
)
DIM_CONNECTOR = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("power_kw", T.IntegerType()),
        T.StructField("connector_type", T.StringType()),
    ]
)
DIM_DISRUPTION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("severity", T.StringType()),
    ]
)
DIM_STREET_SEGMENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("start_lat", COORD),
        T.StructField("start_lon", COORD),
        T.StructField("end_lat", COORD),
        T.StructField("end_lon", COORD),
        T.StructField("street_name", T.StringType()),
    ]
)
DIM_CLOSURE_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("closure", T.StringType()),
        T.StructField("directions", T.StringType()),
    ]
)
FCT_BIKES = T.StructType(
    [
        T.StructField("bike_point_id", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("nb_standard_bikes", T.IntegerType()),
        T.StructField("nb_e_bikes", T.IntegerType()),
        T.StructField("nb_empty_docks", T.IntegerType()),
        T.StructField("nb_docks", T.IntegerType()),
    ]
)
FCT_CONNECTORS = T.StructType(
    [
        T.StructField("charging_station_id", T.LongType()),
        T.StructField("connector_id", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)
FCT_SEGMENTS = T.StructType(
    [
        T.StructField("closure_type_id", T.LongType()),
        T.StructField("disruption_id", T.LongType()),
        T.StructField("segment_id", T.LongType()),
        T.StructField("start_date_time", T.TimestampType()),
        T.StructField("end_date_time", T.TimestampType()),
    ]
)

BIKE_MEASURES = ["nb_standard_bikes", "nb_e_bikes", "nb_empty_docks", "nb_docks"]


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


# ---- bikes ------------------------------------------------------------------


def dock_members(accepted: DataFrame, order: str = "batch_id") -> DataFrame:
    """Accepted dock rows in the dimension's shape, one per dock and batch."""
    return accepted.select(
        F.col("bike_point_id").alias("source_id"),
        "common_name",
        round_coord("lat").alias("lat"),
        round_coord("lon").alias("lon"),
        *dict.fromkeys(["batch_id", order]),
    )


def upsert_dock_dimension(dimension: DataFrame, accepted: DataFrame, order: str = "batch_id") -> DataFrame:
    """Merge accepted dock batches; the last batch loaded (by ``order``) wins."""
    members = dock_members(accepted, order)
    return upsert_dimension(dimension, members, ["source_id"], ["common_name", "lat", "lon"], order=order).select(
        *DIM_BIKE_POINT.names
    )


def new_dock_members(dimension: DataFrame, accepted: DataFrame) -> DataFrame:
    """Docks the dimension lacks, with the first batch holding each and its id."""
    latest = latest_per_key(dock_members(accepted), ["source_id"], ["common_name"])
    return new_members(dimension, latest, ["source_id"]).select("source_id", "first_batch_id", "id")


def bike_changes(accepted: DataFrame) -> DataFrame:
    """One row per (dock number, updated_at), from the oldest batch holding it."""
    return earliest_per_key(accepted, ["bike_point_id", "updated_at"], BIKE_MEASURES).drop("first_batch_id")


def with_dock_ids(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Swap the dock number in ``bike_point_id`` for the dimension's surrogate id."""
    ids = dimension.select(F.col("id").alias("_sid"), F.col("source_id").alias("bike_point_id"))
    return rows.join(ids, "bike_point_id").withColumn("bike_point_id", F.col("_sid")).drop("_sid")


def new_bike_facts(fact: DataFrame, dimension: DataFrame, accepted: DataFrame, order: str = "batch_id") -> DataFrame:
    """Facts to append: unseen (dock, updated_at) pairs, first loaded batch winning."""
    cols = ["bike_point_id", "updated_at", *BIKE_MEASURES, *dict.fromkeys(["batch_id", order])]
    keyed = with_dock_ids(accepted.select(*cols), dimension)
    return append_new_facts(fact, keyed, ["bike_point_id", "updated_at"], BIKE_MEASURES, order).select(
        *FCT_BIKES.names
    )


# ---- chargers ---------------------------------------------------------------


def station_members(accepted: DataFrame, order: str = "batch_id") -> DataFrame:
    return accepted.select(
        F.col("parent_station").alias("source_station_id"),
        F.col("station_name").alias("name"),
        round_coord("lat").alias("lat"),
        round_coord("lon").alias("lon"),
        *dict.fromkeys(["batch_id", order]),
    )


def upsert_station_dimension(dimension: DataFrame, accepted: DataFrame, order: str = "batch_id") -> DataFrame:
    return upsert_dimension(dimension, station_members(accepted, order), ["source_station_id"], ["name", "lat", "lon"], order=order).select(
        *DIM_CHARGING_STATION.names
    )


def connector_members(accepted: DataFrame, order: str = "batch_id") -> DataFrame:
    return accepted.select(F.col("connector_id").alias("source_id"), "power_kw", "connector_type", *dict.fromkeys(["batch_id", order]))


def upsert_connector_dimension(dimension: DataFrame, accepted: DataFrame, order: str = "batch_id") -> DataFrame:
    return upsert_dimension(dimension, connector_members(accepted, order), ["source_id"], ["power_kw", "connector_type"], order=order).select(
        *DIM_CONNECTOR.names
    )


def connector_changes(accepted: DataFrame) -> DataFrame:
    """One row per (station, connector, updated_at), status from the oldest batch."""
    return earliest_per_key(accepted, ["parent_station", "connector_id", "updated_at"], ["status"]).drop(
        "first_batch_id"
    )


def with_charger_ids(rows: DataFrame, stations: DataFrame, connectors: DataFrame) -> DataFrame:
    st = stations.select(F.col("id").alias("charging_station_id"), F.col("source_station_id").alias("parent_station"))
    co = connectors.select(F.col("id").alias("_cid"), F.col("source_id").alias("connector_id"))
    return rows.join(st, "parent_station").join(co, "connector_id").withColumn("connector_id", F.col("_cid")).drop(
        "_cid", "parent_station"
    )


def new_connector_facts(fact: DataFrame, stations: DataFrame, connectors: DataFrame, accepted: DataFrame, order: str = "batch_id") -> DataFrame:
    keyed = with_charger_ids(
        accepted.select("parent_station", "connector_id", "updated_at", "status", order), stations, connectors
    )
    key = ["charging_station_id", "connector_id", "updated_at"]
    return append_new_facts(fact, keyed, key, ["status"], order).select(*FCT_CONNECTORS.names)


# ---- roads ------------------------------------------------------------------


def disruption_members(accepted: DataFrame, order: str = "batch_id") -> DataFrame:
    return accepted.select(
        F.col("disruption_id").alias("source_id"),
        "category",
        F.col("sub_category").alias("subcategory"),
        "severity",
        *dict.fromkeys(["batch_id", order]),
    )


def upsert_disruption_dimension(dimension: DataFrame, accepted: DataFrame, order: str = "batch_id") -> DataFrame:
    return upsert_dimension(
        dimension, disruption_members(accepted, order), ["source_id"], ["category", "subcategory", "severity"], order=order
    ).select(*DIM_DISRUPTION.names)


def segment_members(accepted: DataFrame, order: str = "batch_id") -> DataFrame:
    return accepted.select(
        F.rtrim("disrupted_road_id").alias("source_id"),
        *[round_coord(c).alias(c) for c in ("start_lat", "start_lon", "end_lat", "end_lon")],
        "street_name",
        *dict.fromkeys(["batch_id", order]),
    )


def upsert_segment_dimension(dimension: DataFrame, accepted: DataFrame, order: str = "batch_id") -> DataFrame:
    attrs = ["start_lat", "start_lon", "end_lat", "end_lon", "street_name"]
    return upsert_dimension(dimension, segment_members(accepted, order), ["source_id"], attrs, order=order).select(
        *DIM_STREET_SEGMENT.names
    )


def insert_closure_kinds(dimension: DataFrame, accepted: DataFrame, order: str = "batch_id") -> DataFrame:
    return insert_dimension(dimension, accepted.select("closure", "directions", order), ["closure", "directions"], order=order)


def segment_closures(accepted: DataFrame) -> DataFrame:
    """One row per (closure, directions, disruption, segment), with the period reported by the
    newest batch holding it and that batch."""
    rows = accepted.withColumn("disrupted_road_id", F.rtrim("disrupted_road_id")).withColumn("last_batch_id", F.col("batch_id"))
    key = ["closure", "directions", "disruption_id", "disrupted_road_id"]
    return latest_per_key(rows, key, ["start_date_time", "end_date_time", "last_batch_id"]).drop("first_batch_id")


def with_road_ids(rows: DataFrame, closures: DataFrame, disruptions: DataFrame, segments: DataFrame) -> DataFrame:
    ct = closures.select(F.col("id").alias("closure_type_id"), "closure", "directions")
    dd = disruptions.select(F.col("id").alias("_did"), F.col("source_id").alias("disruption_id"))
    ss = segments.select(F.col("id").alias("segment_id"), F.col("source_id").alias("_seg"))
    return (
        rows.withColumn("_seg", F.rtrim("disrupted_road_id"))
        .join(ct, ["closure", "directions"])
        .join(dd, "disruption_id")
        .join(ss, "_seg")
        .withColumn("disruption_id", F.col("_did"))
        .drop("_did", "_seg", "closure", "directions", "disrupted_road_id")
    )


def upsert_segment_facts(
    fact: DataFrame, closures: DataFrame, disruptions: DataFrame, segments: DataFrame, accepted: DataFrame, order: str = "batch_id"
) -> DataFrame:
    keyed = with_road_ids(
        accepted.select(
            "closure", "directions", "disruption_id", "disrupted_road_id", "start_date_time", "end_date_time", order
        ),
        closures,
        disruptions,
        segments,
    )
    key = ["closure_type_id", "disruption_id", "segment_id"]
    return upsert_facts(fact, keyed, key, ["start_date_time", "end_date_time"], order).select(*FCT_SEGMENTS.names)
