"""Cleaners: raw snapshot rows -> typed staging rows, one batch per file.

Every cleaner works on many files at once; ``batch_id`` (from the file
name) is part of every grouping key. A batch in which a value the cleaner
casts is non-empty text that is not an integer is quarantined whole: none of
its rows are returned, and :func:`quarantined_batches` names it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapstar.functions.text import after_first, before_last, blank_to_null, strip_token, to_int_or_null
from snapstar.functions.timeparse import parse_instant
from snapstar.operators.reshape import pivot_first
from snapstar.operators.snapshots import distinct_elements, tag_batch
from snapstar.plans.feeds import BIKE_POINTS, CHARGERS

BIKE_COLUMNS = [
    "bike_point_id",
    "common_name",
    "lat",
    "lon",
    "nb_bikes",
    "nb_docks",
    "nb_e_bikes",
    "nb_empty_docks",
    "nb_standard_bikes",
    "updated_at",
    "batch_id",
]
CHARGER_COLUMNS = [
    "connector_id",
    "station_name",
    "lat",
    "lon",
    "connector_type",
    "parent_station",
    "power_kw",
    "status",
    "updated_at",
    "batch_id",
]
ROAD_COLUMNS = [
    "street_name",
    "closure",
    "directions",
    "disrupted_road_id",
    "disruption_id",
    "start_lat",
    "start_lon",
    "end_lat",
    "end_lon",
    "severity",
    "category",
    "sub_category",
    "start_date_time",
    "end_date_time",
    "batch_id",
]
BIKE_COUNTS = ["nb_bikes", "nb_docks", "nb_e_bikes", "nb_empty_docks", "nb_standard_bikes"]


def _bad_int(text: Column) -> Column:
    """Non-empty text that is not an integer."""
    return text.isNotNull() & (text != "") & to_int_or_null(text).isNull()


def _drop_quarantined(df: DataFrame, bad: Column) -> DataFrame:
    """Drop every row of a batch in which any row is ``bad``.

    The bad-batch list is one row per batch, so it is tiny next to the rows;
    adaptive execution broadcasts it once its real size is known.
    """
    flagged = df.withColumn("_bad", bad)
    bad_batches = flagged.where(F.col("_bad")).select("batch_id").distinct()
    return flagged.join(bad_batches, "batch_id", "left_anti").drop("_bad")


# ---- bike docks -------------------------------------------------------------


def bike_points_wide(polls: DataFrame) -> DataFrame:
    """Dock entities with their kept counts still as text, plus ``updated_at``."""
    return pivot_first(tag_batch(polls), BIKE_POINTS.kept_columns)


def typed_bikes(wide: DataFrame) -> DataFrame:
    """Dock entity rows typed as staging rows (no quarantine applied)."""
    return wide.select(
        to_int_or_null(strip_token("id", "BikePoints_")).alias("bike_point_id"),
        "common_name",
        "lat",
        "lon",
        *[to_int_or_null(F.col(c)).alias(c) for c in BIKE_COUNTS],
        "updated_at",
        "batch_id",
    )


def bike_count_is_bad() -> Column:
    bad = F.lit(False)
    for c in BIKE_COUNTS:
        bad = bad | F.coalesce(_bad_int(F.col(c)), F.lit(False))
    return bad


def clean_bike_wide(wide: DataFrame) -> DataFrame:
    """Typed dock rows from wide entity rows, quarantined batches removed."""
    return typed_bikes(_drop_quarantined(wide, bike_count_is_bad())).select(*BIKE_COLUMNS)


def clean_bike_points(polls: DataFrame) -> DataFrame:
    """Typed dock rows: one per (batch, id, name, lat, lon) entity."""
    return clean_bike_wide(bike_points_wide(polls))


# ---- charge connectors ------------------------------------------------------


def chargers_wide(polls: DataFrame) -> DataFrame:
    return pivot_first(tag_batch(polls), CHARGERS.kept_columns)


def _power_text(c: str = "power") -> Column:
    return F.trim(strip_token(c, "kW"))


def power_is_bad() -> Column:
    return F.coalesce(_bad_int(_power_text()), F.lit(False))


def typed_chargers(wide: DataFrame) -> DataFrame:
    """Connector entity rows typed as staging rows (no quarantine applied)."""
    return wide.select(
        after_first("id", "-").alias("connector_id"),
        before_last("common_name", " Connector ").alias("station_name"),
        "lat",
        "lon",
        blank_to_null("connector_type").alias("connector_type"),
        blank_to_null("parent_station").alias("parent_station"),
        to_int_or_null(_power_text()).alias("power_kw"),
        blank_to_null("status").alias("status"),
        "updated_at",
        "batch_id",
    )


def clean_charger_wide(wide: DataFrame) -> DataFrame:
    """Typed connector rows from wide entity rows, quarantined batches removed."""
    return typed_chargers(_drop_quarantined(wide, power_is_bad())).select(*CHARGER_COLUMNS)


def clean_chargers(polls: DataFrame) -> DataFrame:
    """Typed connector rows: one per (batch, id, name, lat, lon) entity."""
    return clean_charger_wide(chargers_wide(polls))


# ---- roads ------------------------------------------------------------------


def _disruption_text() -> Column:
    return strip_token("disruption_id", "TIMS-")


ROAD_RECORD_COLUMNS = [
    "snapshot_path",
    "entity_pos",
    "street_name",
    "closure",
    "directions",
    "distrupted_street_id",
    "disrupted_street_id",
    "disruption_id",
    "start_lat",
    "start_lon",
    "end_lat",
    "end_lon",
    "severity",
    "category",
    "sub_category",
    "start_date_time",
    "end_date_time",
]


def road_records(polls: DataFrame) -> DataFrame:
    """One row per distinct element, with only the columns the cleaner reads."""
    narrow = polls.select(
        "snapshot_path",
        "entity_pos",
        "street_name",
        "closure",
        "directions",
        "distrupted_street_id",
        "disrupted_street_id",
        "disruption_id",
        "start_lat",
        "start_lon",
        "end_lat",
        "end_lon",
        "severity",
        "category",
        "sub_category",
        "start_date_time",
        "end_date_time",
    )
    return tag_batch(distinct_elements(narrow))


def typed_roads(records: DataFrame) -> DataFrame:
    """Distinct road records typed as staging rows (no quarantine applied)."""
    return records.select(
        "street_name",
        "closure",
        "directions",
        F.coalesce("distrupted_street_id", "disrupted_street_id").alias("disrupted_road_id"),
        to_int_or_null(_disruption_text()).alias("disruption_id"),
        "start_lat",
        "start_lon",
        "end_lat",
        "end_lon",
        "severity",
        "category",
        "sub_category",
        parse_instant("start_date_time").alias("start_date_time"),
        parse_instant("end_date_time").alias("end_date_time"),
        "batch_id",
    )


def disruption_is_bad() -> Column:
    return F.coalesce(_bad_int(_disruption_text()), F.lit(False))


def clean_road_records(records: DataFrame) -> DataFrame:
    """Typed road rows from distinct records, quarantined batches removed."""
    return typed_roads(_drop_quarantined(records, disruption_is_bad())).select(*ROAD_COLUMNS)


def clean_roads(polls: DataFrame) -> DataFrame:
    """Typed road rows: one per element (a segment listed twice gives two)."""
    return clean_road_records(road_records(polls))


# ---- quarantine -------------------------------------------------------------


def quarantined_batches(polls: DataFrame, feed: str) -> DataFrame:
    """Batches a cleaner drops whole because a chosen value does not parse."""
    if feed == "bike_points":
        rows, bad = bike_points_wide(polls), bike_count_is_bad()
    elif feed == "chargers":
        rows, bad = chargers_wide(polls), power_is_bad()
    elif feed == "roads":
        rows, bad = road_records(polls), disruption_is_bad()
    else:
        raise ValueError(f"no cleaner for feed {feed!r}")
    return rows.where(bad).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_bad_rows")).withColumn(
        "feed", F.lit(feed)
    )


CLEANERS = {"bike_points": clean_bike_points, "chargers": clean_chargers, "roads": clean_roads}


def clean_by_feed(feed: str, polls: DataFrame) -> DataFrame:
    """The cleaner registered for ``feed``; unknown feeds are an error."""
    try:
        cleaner = CLEANERS[feed]
    except KeyError:
        raise ValueError(f"no cleaner for feed {feed!r}") from None
    return cleaner(polls)
