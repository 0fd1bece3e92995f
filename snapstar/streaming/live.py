"""Latest known state per dock and per connector, over the rows a streaming
cleaner has staged. As the cleaner replaces batches, these views follow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_dock_status(accepted: DataFrame) -> DataFrame:
    """Per dock: the state with the greatest ``updated_at`` (ties: smallest
    batch), name and position from its latest batch, distinct states seen."""
    state = F.struct("updated_at", "nb_bikes", "nb_standard_bikes", "nb_e_bikes", "nb_empty_docks", "nb_docks")
    newest_first = F.struct((F.lit(0) - F.unix_micros("updated_at")).alias("t"), F.col("batch_id").alias("b"))
    agg = accepted.groupBy("bike_point_id").agg(
        F.min_by(state, newest_first).alias("_s"),
        F.max_by(F.struct("common_name", "lat", "lon"), F.col("batch_id")).alias("_p"),
        F.count_distinct("updated_at").alias("n_states"),
    )
    return agg.select(
        "bike_point_id",
        "_p.common_name",
        "_p.lat",
        "_p.lon",
        "_s.updated_at",
        "_s.nb_bikes",
        "_s.nb_standard_bikes",
        "_s.nb_e_bikes",
        "_s.nb_empty_docks",
        "_s.nb_docks",
        "n_states",
    )


def latest_connector_status(accepted: DataFrame) -> DataFrame:
    """Per connector: status and time of its latest change (ties: smallest
    batch) and the latest batch holding it."""
    newest_first = F.struct((F.lit(0) - F.unix_micros("updated_at")).alias("t"), F.col("batch_id").alias("b"))
    agg = accepted.groupBy("parent_station", "connector_id").agg(
        F.min_by(F.struct("status", "updated_at"), newest_first).alias("_s"),
        F.max("batch_id").alias("last_batch_id"),
    )
    return agg.select("parent_station", "connector_id", "_s.status", "_s.updated_at", "last_batch_id")
