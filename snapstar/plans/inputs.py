"""Shared inputs of the report jobs: cleaned and accepted rows per feed.

Cleaning feeds several consumers in one job (the quarantine check, the batch
validation, the accepted-row filter and the report itself). The expensive
part, one pass over the raw snapshots that pivots each entity, is written
once as Parquet to a fresh folder in the shared folder; typing is row-wise on
top of it, and the per-batch verdicts (quarantine and validation) are small
aggregates, also written once. Consumers then read the entity files and
semi-join the batch verdicts. Writing cuts the lineage too: a lost executor
re-reads those files instead of re-reading the raw snapshots.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from snapstar.plans import cleaning
from snapstar.plans.validation import validate_bike_batches, validate_charger_batches, validate_road_batches
from snapstar.sources.storage import materialize
from snapstar.sources.tables import read_places_for_cleaning, read_table


@dataclass(frozen=True)
class FeedStages:
    """Cleaned rows (quarantined batches removed), the validation report of
    every cleaned batch, the rows of accepted batches, and the batches
    quarantined because a chosen value is not an integer."""

    cleaned: DataFrame
    report: DataFrame
    accepted: DataFrame
    quarantined: DataFrame


def _stages(
    rows: DataFrame,
    bad: Column,
    typed: Callable[[DataFrame], DataFrame],
    columns: list[str],
    validate: Callable[[DataFrame], DataFrame],
    label: str,
) -> FeedStages:
    stored = materialize(rows, label)
    quarantined = stored.where(bad).select("batch_id").distinct()
    typed_rows = typed(stored).select(*columns)
    report = materialize(validate(typed_rows).join(quarantined, "batch_id", "left_anti"), f"{label}-report")
    cleaned = typed_rows.join(report.select("batch_id"), "batch_id", "left_semi").select(*columns)
    accepted = typed_rows.join(report.where("accepted").select("batch_id"), "batch_id", "left_semi").select(*columns)
    return FeedStages(cleaned, report, accepted, quarantined)


def bike_stages(spark: SparkSession, root: str) -> FeedStages:
    wide = cleaning.bike_points_wide(read_places_for_cleaning(spark, root, "dock_polls"))
    return _stages(
        wide, cleaning.bike_count_is_bad(), cleaning.typed_bikes, cleaning.BIKE_COLUMNS, validate_bike_batches,
        "dock-entities",
    )


def charger_stages(spark: SparkSession, root: str) -> FeedStages:
    wide = cleaning.chargers_wide(read_places_for_cleaning(spark, root, "connector_polls"))
    return _stages(
        wide, cleaning.power_is_bad(), cleaning.typed_chargers, cleaning.CHARGER_COLUMNS, validate_charger_batches,
        "connector-entities",
    )


def road_stages(spark: SparkSession, root: str) -> FeedStages:
    records = cleaning.road_records(read_table(spark, root, "road_polls"))
    return _stages(
        records, cleaning.disruption_is_bad(), cleaning.typed_roads, cleaning.ROAD_COLUMNS, validate_road_batches,
        "road-records",
    )


def polls(spark: SparkSession, root: str, feed: str) -> DataFrame:
    table = {"bike_points": "dock_polls", "chargers": "connector_polls", "roads": "road_polls"}[feed]
    return read_table(spark, root, table)


def cleaned_bikes(spark: SparkSession, root: str) -> DataFrame:
    return bike_stages(spark, root).cleaned


def cleaned_chargers(spark: SparkSession, root: str) -> DataFrame:
    return charger_stages(spark, root).cleaned


def cleaned_roads(spark: SparkSession, root: str) -> DataFrame:
    return road_stages(spark, root).cleaned


def accepted_bikes(spark: SparkSession, root: str) -> DataFrame:
    return bike_stages(spark, root).accepted


def accepted_chargers(spark: SparkSession, root: str) -> DataFrame:
    return charger_stages(spark, root).accepted


def accepted_roads(spark: SparkSession, root: str) -> DataFrame:
    return road_stages(spark, root).accepted
