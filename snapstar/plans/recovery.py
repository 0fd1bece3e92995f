"""Recovery of the sound rows of rejected batches.

A load rejects a batch as a whole if one of its rows breaks a constraint. Where no corrected
file will come, its other rows can still be added to the star. They never change what is there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapstar.operators.merge import add_members, earliest_per_key
from snapstar.plans import stars
from snapstar.plans import warehouse as W
from snapstar.plans.loads import load_all
from snapstar.plans.validation import with_violations
from snapstar.sources.storage import materialize

#: Per feed: its staging table and fact, how its rows get surrogate ids, and the members that
#: they hold of each dimension.
STARS = {
    "bike_points": ("staging_bike_points", "fct_bikes_availability_change", stars.with_dock_ids, {"dim_bike_point": stars.dock_members}),
    "chargers": (
        "staging_chargers", "fct_connector_availability_change", stars.with_charger_ids,
        {"dim_charging_station": stars.station_members, "dim_connector": stars.connector_members},
    ),
    "roads": (
        "staging_roads", "fct_disrupted_segment", stars.with_road_ids,
        {
            "dim_closure_type": lambda rows: rows.select("closure", "directions", "batch_id"),
            "dim_disruption": stars.disruption_members,
            "dim_street_segment": stars.segment_members,
        },
    ),
}


def recover_feed(wh: W.Warehouse, feed: str) -> DataFrame:
    """Add the sound rows of the feed's staged batches to its star, the oldest batch first,
    and return ``(batch_id, n_rows, n_faulty, n_new_facts)``.

    Members are written before facts, so a run that stops can be repeated. The batches stay
    staged, as a corrected file may still replace them. Faulty rows are written to
    ``quarantine/<feed>`` of the warehouse, with the rules that they break.
    """
    table, fact, with_ids, members = STARS[feed]
    rows = wh.read(table)
    judged = materialize(with_violations(feed, W.roads_from_staging(rows) if feed == "roads" else rows), "judged")
    judged.where(F.size("violations") > 0).write.mode("overwrite").parquet(wh.path(f"quarantine/{feed}"))
    sound = judged.where(F.size("violations") == 0).drop("violations")

    dimensions = []
    for name, members_of in members.items():
        spec = W.TABLES[name]
        attributes = [c for c in spec.schema.names if c not in ("id", *spec.unique)]
        dimensions.append(wh.replace(name, add_members(wh.read(name), members_of(sound), spec.unique, attributes)))

    spec = W.TABLES[fact]
    key = list(spec.primary_key)
    keyed = earliest_per_key(with_ids(sound, *dimensions), key, [c for c in spec.schema.names if c not in key])
    keyed = materialize(keyed, "recovered")
    known = wh.read_same_parts(fact, keyed) if spec.in_parts else wh.fact_days(fact, keyed.select(F.to_date("updated_at")))
    new = materialize(keyed.join(known.select(*key), key, "left_anti"), "recovered")
    added = new.select(*spec.schema.names)
    if spec.in_parts:
        wh.write_parts(fact, wh.read_same_parts(fact, added).unionByName(added))
    else:
        wh.append(fact, added)

    brought = new.groupBy(F.col("first_batch_id").alias("batch_id")).agg(F.count("*").alias("n_new_facts"))
    batches = judged.groupBy("batch_id").agg(F.count("*").alias("n_rows"), F.count_if(F.size("violations") > 0).alias("n_faulty"))
    return batches.join(brought, "batch_id", "left").fillna(0, ["n_new_facts"])


def recover_rejected(wh: W.Warehouse) -> DataFrame:
    """:func:`recover_feed` for every feed, with its name."""
    return reduce(DataFrame.unionByName, [recover_feed(wh, feed).select(F.lit(feed).alias("feed"), "*") for feed in STARS])


def recover_rejected_batches(spark: SparkSession, root: str) -> DataFrame:
    """Load all three stars, then add what the rejected batches hold besides their faulty
    rows, and report what each brought."""
    return recover_rejected(load_all(spark, root, "recovery"))
