"""Snapshot bookkeeping: batch tagging and re-landed copies.

The same raw file may land more than once; its rows are then exact copies,
equal in (``snapshot_path``, ``entity_pos``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapstar.functions.paths import batch_id_from_path, feed_from_path

ELEMENT_KEY = ["snapshot_path", "entity_pos"]


def tag_batch(df: DataFrame, path_col: str = "snapshot_path") -> DataFrame:
    """Add ``feed`` and ``batch_id`` derived from each row's snapshot path."""
    return df.withColumns({"feed": feed_from_path(path_col), "batch_id": batch_id_from_path(path_col)})


def distinct_elements(df: DataFrame) -> DataFrame:
    """One row per element of each file: drop the copies a re-landing made.

    Deduplication runs as a partial then final aggregate, so copies collapse
    on the map side before the shuffle.
    """
    return df.dropDuplicates(ELEMENT_KEY)


def file_element_counts(df: DataFrame) -> DataFrame:
    """Per snapshot file: distinct elements and the number of times it landed."""
    per_pos = df.groupBy(*ELEMENT_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    return per_pos.groupBy("snapshot_path").agg(
        F.count(F.lit(1)).alias("n_elements"), F.max("_copies").alias("times_landed")
    )
