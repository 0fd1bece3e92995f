"""Labelled rows for training, few enough to be sent to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows that models learn from; more are sampled down to about so many.
MOST_LABELS = 100_000


def sample_labels(labels: DataFrame, most: int = MOST_LABELS) -> DataFrame:
    """About ``most`` rows of ``labels``, chosen by a hash of ``doc_id``, or all if there are
    no more. Being bounded (a few megabytes), they are marked for broadcast, so texts can
    be joined to them where they are."""
    share = min(1.0, most / max(1, labels.count()))
    chance = F.pmod(F.xxhash64(F.lit("labels"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    return F.broadcast(labels.where(chance < share))
