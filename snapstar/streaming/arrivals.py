"""Routing of file announcements as they arrive.

A streaming aggregation keyed by dataset keeps the announcement counts and
the distinct paths in the state store, so restarts resume exactly; there is
no watermark, so late announcements are always counted. Announcements
without a path are written out as errors in each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapstar.functions.paths import feed_from_uri
from snapstar.plans.feeds import LAKE_ROOT


def routing(stream: DataFrame) -> DataFrame:
    return stream.groupBy("dataset_uri").agg(
        F.count(F.lit(1)).alias("n_announcements"),
        F.count_if(F.col("file_path").isNull()).alias("n_without_path"),
        F.collect_set("file_path").alias("_paths"),
    )


def start_routing(stream: DataFrame, out_dir: str, errors_dir: str, checkpoint: str) -> StreamingQuery:
    """Keep ``out_dir`` holding the routing table; append path-less
    announcements to ``errors_dir`` (one folder per epoch)."""

    def write(table: DataFrame, epoch_id: int) -> None:
        table.select(
            "dataset_uri",
            feed_from_uri("dataset_uri", LAKE_ROOT).alias("feed"),
            F.array_sort("_paths").alias("paths"),
            "n_announcements",
            "n_without_path",
        ).write.mode("overwrite").parquet(out_dir)

    def write_errors(batch: DataFrame, epoch_id: int) -> None:
        batch.where(F.col("file_path").isNull()).write.mode("overwrite").parquet(f"{errors_dir}/epoch={epoch_id:010d}")

    errors = (
        stream.writeStream.foreachBatch(write_errors)
        .option("checkpointLocation", f"{checkpoint}/errors")
        .trigger(availableNow=True)
        .start()
    )
    errors.awaitTermination()
    return (
        routing(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint}/routing")
        .trigger(availableNow=True)
        .start()
    )
