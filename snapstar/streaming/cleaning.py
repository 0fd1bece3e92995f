"""Incremental cleaning of snapshot rows as they arrive.

The elements of one file may arrive over several micro-batches, and a file
may land again later. Each micro-batch therefore merges its rows with the state
of the batches it touches (mergeable entity partials for place feeds, distinct
records for roads) and writes their new state and cleaned rows to a folder of its
own. A status row per touched batch announces it as staged or without rows; a
batch's latest status says which folder holds it, so that a micro-batch reads and
writes nothing but the batches it touches. A retried one replaces its own folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snapstar.operators.reshape import entity_partials, finish_entities, merge_partials
from snapstar.operators.snapshots import ELEMENT_KEY, tag_batch
from snapstar.plans.cleaning import (
    BIKE_COLUMNS,
    CHARGER_COLUMNS,
    ROAD_COLUMNS,
    ROAD_RECORD_COLUMNS,
    bike_count_is_bad,
    disruption_is_bad,
    power_is_bad,
    typed_bikes,
    typed_chargers,
    typed_roads,
)
from snapstar.plans.feeds import BIKE_POINTS, CHARGERS
from snapstar.sources.storage import exists, materialize

EPOCH = T.StructField("epoch", T.LongType())
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        EPOCH,
    ]
)


class IncrementalCleaner:
    """Folder layout and per-epoch logic of one feed's incremental cleaner.

    ``to_partials`` makes the state of a batch from its rows, ``merge`` joins two such
    states, ``finish`` gives its rows still as text, and ``typed`` the staged rows, without
    the batches that have a ``bad`` row.
    """

    def __init__(
        self,
        root: str,
        to_partials: Callable[[DataFrame], DataFrame],
        merge: Callable[[DataFrame], DataFrame],
        finish: Callable[[DataFrame], DataFrame],
        bad: Callable[[], Column],
        typed: Callable[[DataFrame], DataFrame],
    ):
        self.root = root.rstrip("/")
        self.to_partials = to_partials
        self.merge = merge
        self.finish = finish
        self.bad = bad
        self.typed = typed

    @property
    def state_dir(self) -> str:
        return f"{self.root}/state"

    @property
    def staged_dir(self) -> str:
        return f"{self.root}/staged"

    @property
    def status_dir(self) -> str:
        return f"{self.root}/status"

    def _write(self, df: DataFrame, folder: str, epoch_id: int) -> DataFrame:
        where = f"{folder}/epoch={epoch_id:010d}"
        df.write.mode("overwrite").parquet(where)
        return df.sparkSession.read.schema(df.schema).parquet(where)

    def _earlier(self, partials: DataFrame, epoch_id: int) -> DataFrame | None:
        """The state of the batches in ``partials`` before this epoch."""
        spark = partials.sparkSession
        known = self.statuses(spark, before=epoch_id).select("batch_id", "epoch")
        held = materialize(known.join(partials.select("batch_id").distinct(), "batch_id"), "stream")
        epochs = [r[0] for r in held.select("epoch").distinct().collect()]
        if not epochs:
            return None
        state = spark.read.schema(T.StructType([*partials.schema.fields, EPOCH])).parquet(self.state_dir)
        return state.where(F.col("epoch").isin(epochs)).join(held, ["batch_id", "epoch"], "left_semi").select(*partials.columns)

    def process(self, rows: DataFrame, epoch_id: int) -> None:
        # Every use of ``rows`` reads the arrived files again, so they are used once.
        partials = materialize(self.to_partials(tag_batch(rows)), "stream")
        earlier = self._earlier(partials, epoch_id)
        merged = self._write(partials if earlier is None else self.merge(partials.unionByName(earlier)), self.state_dir, epoch_id)
        wide = self.finish(merged)
        quarantined = materialize(wide.where(self.bad()).select("batch_id").distinct(), "stream")
        cleaned = self._write(self.typed(wide.join(quarantined, "batch_id", "left_anti")), self.staged_dir, epoch_id)
        counts = cleaned.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
        status = (
            merged.select("batch_id")
            .where("batch_id is not null")
            .distinct()
            .join(counts, "batch_id", "left")
            .select(
                "batch_id",
                F.when(F.col("n_rows").isNull(), F.lit("without_rows")).otherwise(F.lit("staged")).alias("status"),
                F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            )
        )
        self._write(status.coalesce(1), self.status_dir, epoch_id)

    def statuses(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The latest status of every batch announced so far, or before an epoch."""
        if not exists(spark, self.status_dir):
            return spark.createDataFrame([], STATUS_SCHEMA)
        all_status = spark.read.schema(STATUS_SCHEMA).parquet(self.status_dir)
        if before is not None:
            all_status = all_status.where(F.col("epoch") < before)
        latest = Window.partitionBy("batch_id").orderBy(F.col("epoch").desc())
        return all_status.withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r")

    def staged(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Cleaned rows of every batch whose latest status is staged."""
        if not exists(spark, self.staged_dir):
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(T.StructType([*schema.fields, EPOCH])).parquet(self.staged_dir)
        ok = materialize(self.statuses(spark).where(F.col("status") == "staged").select("batch_id", "epoch"), "stream")
        return rows.join(ok, ["batch_id", "epoch"], "left_semi").select(*schema.names)


def dock_cleaner(root: str) -> IncrementalCleaner:
    keys = BIKE_POINTS.kept_columns
    return IncrementalCleaner(
        root,
        to_partials=lambda rows: entity_partials(rows, keys),
        merge=lambda parts: merge_partials(parts, keys),
        finish=lambda merged: finish_entities(merged, keys),
        bad=bike_count_is_bad,
        typed=lambda wide: typed_bikes(wide).select(*BIKE_COLUMNS),
    )


def connector_cleaner(root: str) -> IncrementalCleaner:
    keys = CHARGERS.kept_columns
    return IncrementalCleaner(
        root,
        to_partials=lambda rows: entity_partials(rows, keys),
        merge=lambda parts: merge_partials(parts, keys),
        finish=lambda merged: finish_entities(merged, keys),
        bad=power_is_bad,
        typed=lambda wide: typed_chargers(wide).select(*CHARGER_COLUMNS),
    )


def road_cleaner(root: str) -> IncrementalCleaner:
    return IncrementalCleaner(
        root,
        to_partials=lambda rows: rows.select(*ROAD_RECORD_COLUMNS, "batch_id").dropDuplicates(ELEMENT_KEY),
        merge=lambda records: records.dropDuplicates(ELEMENT_KEY),
        finish=lambda records: records,
        bad=disruption_is_bad,
        typed=lambda records: typed_roads(records).select(*ROAD_COLUMNS),
    )


def start(stream: DataFrame, cleaner: IncrementalCleaner, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run ``cleaner`` over ``stream`` with progress kept in ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(cleaner.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
