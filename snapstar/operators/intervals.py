"""Unions of intervals, and what they hold at each moment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts in which the intervals of one key are merged first.
PARTS = 32


def split_by_day(spans: DataFrame) -> DataFrame:
    """``spans`` (begin, end) cut at midnight, with the ``day`` of each part. Spans that are
    empty or lack an end are left out."""
    days = spans.where("begin < end").withColumn("day", F.explode(F.expr("sequence(to_date(begin), to_date(end - interval 1 microsecond))")))
    return days.withColumns({"begin": F.greatest("begin", F.col("day").cast("timestamp")), "end": F.least("end", F.date_add("day", 1).cast("timestamp"))})


def _merge(spans: DataFrame, keys: list[str]) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("begin", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parted = spans.withColumn("_new", F.coalesce(F.col("begin") > reached, F.lit(True)).cast("int"))
    numbered = parted.withColumn("_number", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_number").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("_number")


def merge_intervals(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys, begin, end)``: the union of each key's intervals, those that touch joined.

    A key with very many intervals is merged in PARTS parts first, so that one task only
    gets what these leave.
    """
    keys = list(keys)
    parts = spans.select(*keys, "begin", "end").distinct().withColumn("_part", F.pmod(F.xxhash64("begin", "end"), F.lit(PARTS)))
    return _merge(_merge(parts, [*keys, "_part"]).drop("_part"), keys)


def members_by_slot(spans: DataFrame, keys: Sequence[str], members: Mapping[str, Column]) -> DataFrame:
    """``(keys, slot, counts)``: how many distinct members are present in each numbered slot.

    A row of ``spans`` is present from slot ``begin`` to before slot ``end`` (whole numbers).
    ``members`` names each count and gives what it counts; nulls don't count, and slots in
    which nothing is present are absent. Only arrivals and departures are added up, so a row
    that stays for long costs no more than a short one.
    """
    keys = list(keys)
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("_count"), value.cast("string").alias("_member")) for name, value in members.items()]))
    named = spans.where("begin < end").select(*keys, "begin", "end", each.alias("_of")).select(*keys, "begin", "end", "_of.*").where("_member is not null")
    present = merge_intervals(named, [*keys, "_count", "_member"])
    steps = present.select(*keys, "_count", F.explode(F.expr("array(struct(begin as slot, 1 as step), struct(end as slot, -1 as step))")).alias("_s"))
    net = steps.groupBy(*keys, "_s.slot").agg(*[F.sum(F.when(F.col("_count") == name, F.col("_s.step")).otherwise(0)).alias(name) for name in members])
    order = Window.partitionBy(*keys).orderBy("slot")
    totals = {name: F.sum(name).over(order.rowsBetween(Window.unboundedPreceding, 0)) for name in members}
    held = net.withColumns({**totals, "_next": F.lead("slot").over(order)}).where(F.greatest(F.lit(0), *members) > 0)
    return held.withColumn("slot", F.explode(F.expr("sequence(slot, _next - 1)"))).select(*keys, "slot", *members)


def running_totals(spans: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``(keys, at, values)``: the sums of ``values`` over the intervals that hold each moment
    ``at`` in which one begins or ends. An interval holds its begin, but not its end.

    Totals are carried from minute to minute, so a key with very many intervals is spread
    over as many tasks as it has minutes.
    """
    keys, values = list(keys), list(values)
    ends = F.explode(F.expr("array(struct(begin as at, 1 as sign), struct(end as at, -1 as sign))"))
    steps = spans.where("begin < end").select(*keys, *values, ends.alias("_e"))
    net = steps.groupBy(*keys, "_e.at").agg(*[F.sum(F.col(v) * F.col("_e.sign")).alias(v) for v in values])
    net = net.withColumn("_minute", F.date_trunc("minute", "at"))
    minutes = net.groupBy(*keys, "_minute").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.withColumns({f"_{v}": F.coalesce(F.sum(f"_{v}").over(before), F.lit(0)) for v in values})
    within = Window.partitionBy(*keys, "_minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    sums = net.withColumns({v: F.sum(v).over(within) for v in values})
    return sums.join(carried, [*keys, "_minute"]).select(*keys, "at", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
