"""Merges of a batch source into warehouse tables, expressed as joins.

Each takes the current table and a source of staged rows tagged with
``batch_id`` and returns the new table; none does any I/O. Sources may hold
many batches: they are applied as if loaded one at a time in ``batch_id``
order, by keeping the newest (upserts) or oldest (first-write-wins inserts)
batch per key with ``max_by``/``min_by`` aggregates, which combine partially
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapstar.operators.keys import assign_dense_ids


def latest_per_key(source: DataFrame, key: Sequence[str], attrs: Sequence[str], order: str = "batch_id") -> DataFrame:
    """Per key: the attributes of the row with the greatest ``order``, and the
    smallest ``order`` holding the key (``first_batch_id``)."""
    picked = F.max_by(F.struct(*[F.col(a) for a in attrs]), F.col(order))
    return (
        source.groupBy(*key)
        .agg(picked.alias("_latest"), F.min(order).alias("first_batch_id"))
        .select(*key, *[F.col(f"_latest.{a}").alias(a) for a in attrs], "first_batch_id")
    )


def earliest_per_key(source: DataFrame, key: Sequence[str], attrs: Sequence[str], order: str = "batch_id") -> DataFrame:
    """Per key: the attributes of the row with the smallest ``order``."""
    picked = F.min_by(F.struct(*[F.col(a) for a in attrs]), F.col(order))
    return (
        source.groupBy(*key)
        .agg(picked.alias("_first"), F.min(order).alias("first_batch_id"))
        .select(*key, *[F.col(f"_first.{a}").alias(a) for a in attrs], "first_batch_id")
    )


def _max_id(target: DataFrame, id_col: str) -> int:
    row = target.agg(F.max(id_col).alias("m")).collect()[0]
    return int(row["m"] or 0)


def new_members(target: DataFrame, latest: DataFrame, key: Sequence[str], id_col: str = "id") -> DataFrame:
    """Members of ``latest`` absent from ``target``, numbered after its
    greatest id by (first batch, key); ``first_batch_id`` holds the load
    order of the member's first batch."""
    fresh = latest.join(target.select(*key), list(key), "left_anti")
    start = _max_id(target, id_col)
    return assign_dense_ids(fresh, ["first_batch_id", *key], start=start, id_col=id_col)


def upsert_dimension(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    attrs: Sequence[str],
    id_col: str = "id",
    order: str = "batch_id",
) -> DataFrame:
    """Type-1 upsert: new keys are added with fresh ids, existing members get
    the attributes of the last source batch (by ``order``) holding them and
    keep their id, members absent from the source keep their row."""
    key = list(key)
    latest = latest_per_key(source, key, attrs, order)
    added = new_members(target, latest, key, id_col).select(id_col, *key, *attrs)
    updated = (
        target.alias("t")
        .join(latest.alias("s"), key, "left")
        .select(
            F.col(f"t.{id_col}").alias(id_col),
            *[F.col(f"t.{k}").alias(k) for k in key],
            *[
                F.when(F.col("s.first_batch_id").isNotNull(), F.col(f"s.{a}")).otherwise(F.col(f"t.{a}")).alias(a)
                for a in attrs
            ],
        )
    )
    return updated.unionByName(added)


def insert_dimension(
    target: DataFrame, source: DataFrame, key: Sequence[str], id_col: str = "id", order: str = "batch_id"
) -> DataFrame:
    """Insert-only dimension: unseen keys are added, existing rows never change."""
    key = list(key)
    firsts = source.groupBy(*key).agg(F.min(order).alias("first_batch_id"))
    added = new_members(target, firsts, key, id_col).select(id_col, *key)
    return target.select(id_col, *key).unionByName(added)


def add_members(
    target: DataFrame, source: DataFrame, key: Sequence[str], attrs: Sequence[str], id_col: str = "id", order: str = "batch_id"
) -> DataFrame:
    """Unseen keys are added with the attributes of the first source batch (by ``order``)
    holding them; existing rows never change."""
    added = new_members(target, earliest_per_key(source, key, attrs, order), key, id_col)
    return target.unionByName(added.select(*target.columns))


def append_new_facts(
    target: DataFrame, source: DataFrame, key: Sequence[str], attrs: Sequence[str], order: str = "batch_id"
) -> DataFrame:
    """Rows of ``source`` whose key ``target`` lacks; the first batch loaded
    (by ``order``) wins. Returns only the rows to append.
    """
    firsts = earliest_per_key(source, key, attrs, order).drop("first_batch_id")
    return firsts.join(target.select(*key), list(key), "left_anti")


def upsert_facts(
    target: DataFrame, source: DataFrame, key: Sequence[str], attrs: Sequence[str], order: str = "batch_id"
) -> DataFrame:
    """Insert new keys and overwrite the attributes of existing ones with the
    values of the last batch (by ``order``); rows never go away."""
    latest = latest_per_key(source, key, attrs, order).drop("first_batch_id")
    kept = target.join(latest.select(*key), list(key), "left_anti")
    return kept.unionByName(latest.select(*target.columns))
