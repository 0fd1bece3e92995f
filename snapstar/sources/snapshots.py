"""Raw snapshot files: one JSON array per poll at
``<feed>/raw/<yyyy-MM-dd>/<yyyyMMddTHHmmss>.json``.

Each file is read whole (a JSON array cannot be split), parsed strictly with
the source's declared schema, and exploded with each element's position, so
the result has the shape of the snapshot tables: ``snapshot_path``,
``entity_pos`` and the element's fields under snake_case names. Many files
are read in one scan; each becomes its own batch downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapstar.session import apply_conf
from snapstar.sources.payloads import SOURCE_PLACE
from snapstar.sources.tables import PLACE_POLLS, ROAD_POLLS

# Road segment records as the source names their fields. Both spellings of
# the segment id are declared: the source misspelt it for a while.
SOURCE_ROAD = T.StructType(
    [
        T.StructField("$type", T.StringType()),
        T.StructField("streetName", T.StringType()),
        T.StructField("closure", T.StringType()),
        T.StructField("directions", T.StringType()),
        T.StructField("lineString", T.StringType()),
        T.StructField("distruptedStreetId", T.StringType()),
        T.StructField("disruptedStreetId", T.StringType()),
        T.StructField("disruptionId", T.StringType()),
        T.StructField("startLat", T.DoubleType()),
        T.StructField("startLon", T.DoubleType()),
        T.StructField("endLat", T.DoubleType()),
        T.StructField("endLon", T.DoubleType()),
        T.StructField("severity", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subCategory", T.StringType()),
        T.StructField("comments", T.StringType()),
        T.StructField("startDateTime", T.StringType()),
        T.StructField("endDateTime", T.StringType()),
        T.StructField("levelOfInterest", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("recurringSchedules", T.ArrayType(T.StringType())),
    ]
)

# Source field -> table column, for the place and road element shapes.
PLACE_FIELDS = {
    "$type": "type_name",
    "id": "id",
    "url": "url",
    "commonName": "common_name",
    "placeType": "place_type",
    "additionalProperties": "additional_properties",
    "children": "children",
    "childrenUrls": "children_urls",
    "lat": "lat",
    "lon": "lon",
}
ROAD_FIELDS = {
    "$type": "type_name",
    "streetName": "street_name",
    "closure": "closure",
    "directions": "directions",
    "lineString": "line_string",
    "distruptedStreetId": "distrupted_street_id",
    "disruptedStreetId": "disrupted_street_id",
    "disruptionId": "disruption_id",
    "startLat": "start_lat",
    "startLon": "start_lon",
    "endLat": "end_lat",
    "endLon": "end_lon",
    "severity": "severity",
    "category": "category",
    "subCategory": "sub_category",
    "comments": "comments",
    "startDateTime": "start_date_time",
    "endDateTime": "end_date_time",
    "levelOfInterest": "level_of_interest",
    "location": "location",
    "recurringSchedules": "recurring_schedules",
}

_RELATIVE = r"([^/]+/raw/\d{4}-\d{2}-\d{2}/[^/]+)$"


def relative_snapshot_path(path: Column) -> Column:
    """``<feed>/raw/<date>/<file>`` from a full file path or URI."""
    return F.regexp_extract(path, _RELATIVE, 1)


def _element_columns(kind: str) -> list[Column]:
    if kind == "place":
        props = F.transform(
            F.col("e.additionalProperties"),
            lambda p: F.struct(
                p["$type"].alias("type_name"),
                p["category"].alias("category"),
                p["key"].alias("key"),
                p["sourceSystemKey"].alias("source_system_key"),
                p["value"].alias("value"),
                p["modified"].alias("modified"),
            ),
        )
        cols = {src: F.col(f"e.`{src}`") for src in PLACE_FIELDS}
        cols["additionalProperties"] = props
        return [cols[src].alias(dst) for src, dst in PLACE_FIELDS.items()]
    return [F.col(f"e.`{src}`").alias(dst) for src, dst in ROAD_FIELDS.items()]


def parse_snapshot_text(files: DataFrame, kind: str) -> DataFrame:
    """``files(file_path, value)`` with one whole JSON array per row -> one row
    per element in the snapshot-table shape. A malformed file fails the job."""
    schema = SOURCE_PLACE if kind == "place" else SOURCE_ROAD
    table = PLACE_POLLS if kind == "place" else ROAD_POLLS
    parsed = F.from_json("value", T.ArrayType(schema), {"mode": "FAILFAST"})
    rows = files.select(
        relative_snapshot_path(F.col("file_path")).alias("snapshot_path"),
        F.posexplode(parsed).alias("entity_pos", "e"),
    )
    out = rows.select("snapshot_path", F.col("entity_pos").cast("int").alias("entity_pos"), *_element_columns(kind))
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.fields])


def read_snapshot_files(spark: SparkSession, location: str, kind: str) -> DataFrame:
    """Read raw snapshot files under ``location`` (a folder or glob).

    ``kind`` is ``'place'`` (bike docks, charge connectors) or ``'road'``.
    """
    if kind not in ("place", "road"):
        raise ValueError(f"unknown snapshot kind {kind!r}")
    apply_conf(spark)
    files = (
        spark.read.option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .text(location)
        .select(F.col("_metadata.file_path").alias("file_path"), "value")
    )
    return parse_snapshot_text(files, kind)
