"""Declared schemas of the input tables and a reader that enforces them.

Snapshot tables hold one row per element of a raw snapshot file; the file is
named by ``snapshot_path`` and the element's place in its JSON array by
``entity_pos``. Reading with a declared schema keeps the column set and types
fixed whatever the files hold, and lets the Parquet scan prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snapstar.session import apply_conf

PROPERTY = T.StructType(
    [
        T.StructField("type_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("source_system_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("modified", T.StringType()),
    ]
)

PLACE_POLLS = T.StructType(
    [
        T.StructField("snapshot_path", T.StringType()),
        T.StructField("entity_pos", T.IntegerType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("common_name", T.StringType()),
        T.StructField("place_type", T.StringType()),
        T.StructField("additional_properties", T.ArrayType(PROPERTY)),
        T.StructField("children", T.ArrayType(T.StringType())),
        T.StructField("children_urls", T.ArrayType(T.StringType())),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

# What the place cleaners read: the entity, its position in the file and each
# property's key, value and modification time. Reading with this narrower
# schema lets the Parquet reader skip the other property fields, which Spark
# cannot prune by itself inside an array.
CLEANER_PROPERTY = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("modified", T.StringType()),
    ]
)
PLACE_POLLS_FOR_CLEANING = T.StructType(
    [
        T.StructField("snapshot_path", T.StringType()),
        T.StructField("entity_pos", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("common_name", T.StringType()),
        T.StructField("additional_properties", T.ArrayType(CLEANER_PROPERTY)),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

ROAD_POLLS = T.StructType(
    [
        T.StructField("snapshot_path", T.StringType()),
        T.StructField("entity_pos", T.IntegerType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("street_name", T.StringType()),
        T.StructField("closure", T.StringType()),
        T.StructField("directions", T.StringType()),
        T.StructField("line_string", T.StringType()),
        T.StructField("distrupted_street_id", T.StringType()),
        T.StructField("disrupted_street_id", T.StringType()),
        T.StructField("disruption_id", T.StringType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("start_lon", T.DoubleType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("end_lon", T.DoubleType()),
        T.StructField("severity", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("comments", T.StringType()),
        T.StructField("start_date_time", T.StringType()),
        T.StructField("end_date_time", T.StringType()),
        T.StructField("level_of_interest", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("recurring_schedules", T.ArrayType(T.StringType())),
    ]
)

FEED_ARRIVALS = T.StructType(
    [
        T.StructField("arrival_id", T.LongType()),
        T.StructField("dataset_uri", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("logical_time", T.TimestampType()),
        T.StructField("announced_at", T.TimestampType()),
    ]
)

DOCK_REGISTRY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("common_name", T.StringType()),
        T.StructField("lat", T.DecimalType(8, 5)),
        T.StructField("lon", T.DecimalType(8, 5)),
    ]
)

CLOSURE_KINDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("closure", T.StringType()),
        T.StructField("directions", T.StringType()),
    ]
)

SCHEMAS = {
    "dock_polls": PLACE_POLLS,
    "connector_polls": PLACE_POLLS,
    "road_polls": ROAD_POLLS,
    "feed_arrivals": FEED_ARRIVALS,
    "dock_registry": DOCK_REGISTRY,
    "closure_kinds": CLOSURE_KINDS,
}

#: What a cleaner reads of each snapshot table.
CLEANED_FROM = {
    "dock_polls": PLACE_POLLS_FOR_CLEANING,
    "connector_polls": PLACE_POLLS_FOR_CLEANING,
    "road_polls": T.StructType(
        [f for f in ROAD_POLLS if f.name not in ("type_name", "line_string", "comments", "level_of_interest", "location", "recurring_schedules")]
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema.

    Every job reads its inputs through here, so this also pins the session
    settings the jobs assume (UTC wall clock, ANSI casts, adaptive execution).
    """
    apply_conf(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_places_for_cleaning(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a place table with only the fields the cleaners use."""
    apply_conf(spark)
    return spark.read.schema(PLACE_POLLS_FOR_CLEANING).parquet(table_path(root, name))
