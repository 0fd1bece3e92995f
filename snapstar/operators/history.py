"""Histories from ordered observations: runs, changes and spells.

All are window computations partitioned by the entity key and ordered by
time or batch. Each partition holds one entity's history, which grows with
the length of the window, not with the number of entities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def runs(
    df: DataFrame, key: Sequence[str], order: str, values: Sequence[str], first: str, last: str, current: str | None = None
) -> DataFrame:
    """Collapse consecutive observations with equal ``values`` (null equals
    null) into runs: one row per run with its first and last ``order`` value,
    and optionally whether the run holds the key's latest observation."""
    key = list(key)
    w = Window.partitionBy(*key).orderBy(order)
    tup = F.struct(*[F.col(v) for v in values])
    marked = df.select(*key, order, *values).withColumn("_prev", F.lag(tup).over(w))
    marked = marked.withColumn(
        "_start", F.when(F.col("_prev").isNull() | ~_same(F.col("_prev"), tup), F.lit(1)).otherwise(F.lit(0))
    ).withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = marked.groupBy(*key, "_run").agg(
        F.min(order).alias(first),
        F.max(order).alias(last),
        *[F.first(v, ignorenulls=False).alias(v) for v in values],
    )
    # values are equal within a run, so any row's values describe the run
    if current is not None:
        latest = Window.partitionBy(*key)
        grouped = grouped.withColumn(current, F.col(last) == F.max(last).over(latest))
    return grouped.drop("_run")


def changes(df: DataFrame, key: Sequence[str], order: str, value: str, previous: str) -> DataFrame:
    """Observations whose ``value`` differs from the key's previous one."""
    w = Window.partitionBy(*key).orderBy(order)
    with_prev = df.withColumn(previous, F.lag(value).over(w)).withColumn("_n", F.row_number().over(w))
    return with_prev.where((F.col("_n") > 1) & ~_same(F.col(previous), F.col(value))).drop("_n")


def spells(df: DataFrame, key: Sequence[str], order: str, condition: Column) -> DataFrame:
    """Maximal runs of consecutive observations meeting ``condition``.

    One row per spell: ``started_at`` (order value of its first row),
    ``last_at`` (of its last row), ``ended_at`` (order value of the first row
    after it, null if none) and ``n_states`` (rows in it).
    """
    key = list(key)
    w = Window.partitionBy(*key).orderBy(order)
    marked = df.select(*key, order, condition.alias("_in")).withColumns(
        {"_prev_in": F.lag("_in").over(w), "_next_at": F.lead(order).over(w)}
    )
    marked = marked.withColumn(
        "_start", F.when(F.col("_in") & ~F.coalesce(F.col("_prev_in"), F.lit(False)), 1).otherwise(0)
    ).withColumn("_spell", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        marked.where(F.col("_in"))
        .groupBy(*key, "_spell")
        .agg(
            F.min(order).alias("started_at"),
            F.max(order).alias("last_at"),
            F.max_by("_next_at", order).alias("ended_at"),
            F.count(F.lit(1)).alias("n_states"),
        )
        .drop("_spell")
    )
