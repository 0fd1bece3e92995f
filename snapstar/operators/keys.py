"""Dense, deterministic surrogate ids.

New dimension members get ``start + rank`` where rank (from 1, no gaps) follows
a total order such as (first batch, natural key). A global ``row_number``
would pull every member into one task, so instead members are range-
partitioned on the order, each partition numbers its rows locally with
``monotonically_increasing_id`` (partition index in the high bits, row
position in the low 33 bits), and per-partition counts, one small row per
partition, give each partition's offset. The range-partitioned frame is
written to the shared folder first, so the counts and the ids come from the
same materialised rows even if an executor is lost and work is redone.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapstar.sources.storage import materialize


def assign_dense_ids(
    members: DataFrame,
    order: Sequence[str],
    start: int = 0,
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Return ``members`` with ``id_col = start + rank`` by ``order`` (ascending).

    ``order`` must be a total order over the members (it should end with the
    natural key), so the ids do not depend on partitioning.
    """
    spark = members.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (
        members.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    ranked = materialize(ranked, "ranked")
    counts = {r["_part"]: r["n"] for r in ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = [counts.get(p, 0) for p in range(max(partitions, max(counts, default=0) + 1))]
    offsets = [0, *accumulate(sizes)][: len(sizes)]
    offset: Column = F.element_at(F.array(*[F.lit(int(o)) for o in offsets]), F.col("_part") + 1)
    return ranked.withColumn(id_col, F.lit(int(start)) + offset + F.col("_local") + 1).drop("_part", "_local")
