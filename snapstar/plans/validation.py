"""Batch validation against the staging and star constraints.

A batch loads only when it has no null (or ''), no repeated staging key, no
over-long text and no dimension member with two attribute sets. The report
has one row per batch; :func:`accepted_rows` keeps the rows of accepted ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapstar.operators.quality import batch_report
from snapstar.operators.quality import with_violations as judge
from snapstar.plans.feeds import BIKE_POINTS, CHARGERS, ROADS, disruption_ambiguity, station_ambiguity


def validate_bike_batches(cleaned: DataFrame) -> DataFrame:
    return batch_report(cleaned, BIKE_POINTS.staging_key, BIKE_POINTS.length_limits)


def validate_charger_batches(cleaned: DataFrame) -> DataFrame:
    return batch_report(cleaned, CHARGERS.staging_key, CHARGERS.length_limits, [station_ambiguity()])


def validate_road_batches(cleaned: DataFrame) -> DataFrame:
    return batch_report(cleaned, ROADS.staging_key, ROADS.length_limits, [disruption_ambiguity()])


VALIDATORS = {
    "bike_points": validate_bike_batches,
    "chargers": validate_charger_batches,
    "roads": validate_road_batches,
}

_AMBIGUITY = {"bike_points": lambda: [], "chargers": lambda: [station_ambiguity()], "roads": lambda: [disruption_ambiguity()]}
_SPECS = {"bike_points": BIKE_POINTS, "chargers": CHARGERS, "roads": ROADS}


def with_violations(feed: str, cleaned: DataFrame) -> DataFrame:
    """``cleaned`` with ``violations``, the constraints that each row breaks."""
    spec = _SPECS[feed]
    return judge(cleaned, spec.staging_key, spec.length_limits, _AMBIGUITY[feed]())


def quarantine_rows(feed: str, cleaned: DataFrame) -> DataFrame:
    """Rows that break a constraint, with the rules each one breaks."""
    return with_violations(feed, cleaned).where(F.size("violations") > 0)


def accepted_rows(cleaned: DataFrame, report: DataFrame) -> DataFrame:
    """Rows of the batches the report accepts (a semi join on a one-row-per-
    batch table)."""
    return cleaned.join(report.where("accepted").select("batch_id"), "batch_id", "left_semi")


def accepted(feed: str, cleaned: DataFrame) -> DataFrame:
    return accepted_rows(cleaned, VALIDATORS[feed](cleaned))
