"""Cleaning jobs over the snapshot tables under a root folder.

Each writes the cleaned rows of every batch that parses to a staging folder
partitioned by ``batch_id`` and returns them read back; the quarantined
batches and the dropped-entity counts are written beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapstar.plans import inputs
from snapstar.plans.places import dropped_entities_report
from snapstar.session import fresh_dir


def _write_staged(spark: SparkSession, stages: inputs.FeedStages, label: str) -> DataFrame:
    """Write the cleaned rows partitioned by batch and the quarantined batch
    list beside them; return the cleaned rows read back."""
    where = fresh_dir(spark, label)
    stages.quarantined.write.mode("errorifexists").parquet(f"{where}/quarantined_batches")
    rows = stages.cleaned
    rows.hint("rebalance", "batch_id").write.mode("errorifexists").partitionBy("batch_id").parquet(f"{where}/rows")
    back = spark.read.schema(rows.schema).parquet(f"{where}/rows")
    return back.select(*rows.columns)


def clean_bike_points(spark: SparkSession, root: str) -> DataFrame:
    """Typed dock staging rows, one per dock entity per batch; the counts of
    dropped entities are written beside them."""
    dropped_entities_report(spark, root).write.mode("errorifexists").parquet(fresh_dir(spark, "clean-bikes-dropped"))
    return _write_staged(spark, inputs.bike_stages(spark, root), "clean-bikes")


def clean_chargers(spark: SparkSession, root: str) -> DataFrame:
    """Typed connector staging rows, one per connector entity per batch."""
    return _write_staged(spark, inputs.charger_stages(spark, root), "clean-chargers")


def clean_roads(spark: SparkSession, root: str) -> DataFrame:
    """Typed road staging rows, one per record per batch."""
    return _write_staged(spark, inputs.road_stages(spark, root), "clean-roads")
