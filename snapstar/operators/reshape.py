"""Place snapshots: unnest, latest modification and first-value pivot.

A place element carries an id, a name, a position and a list of
key/value/modified properties, in which a key may repeat. The cleaners turn
each (batch, id, name, lat, lon) entity into one wide row:

* a declared key's column holds the first non-null value for that key in file
  order (element position, then list position);
* ``updated_at`` is the greatest ``modified`` instant over every property of
  every element sharing the id in the batch, whatever the key.

The per-key choice is made with higher-order array functions inside each
element, so the only shuffle is one aggregate keyed by the entity.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapstar.functions.timeparse import parse_instant

PROPS = "additional_properties"
ENTITY = ["id", "common_name", "lat", "lon"]


def unnest_properties(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per property list entry, with the parent's id, name and position.

    An empty or null list gives no row. ``prop_pos`` is the 0-based index.
    """
    return df.select(
        *keep,
        "entity_pos",
        *ENTITY,
        F.posexplode(PROPS).alias("prop_pos", "prop"),
    ).select(
        *keep,
        "entity_pos",
        F.col("prop_pos").cast("int").alias("prop_pos"),
        *ENTITY,
        F.col("prop.key").alias("key"),
        F.col("prop.value").alias("value"),
        F.col("prop.modified").alias("modified"),
    )


def first_value_of(key: str, props: Column | None = None) -> Column:
    """First non-null value for ``key`` in an element's property list."""
    props = F.col(PROPS) if props is None else props
    hits = F.filter(props, lambda p: (p["key"] == F.lit(key)) & p["value"].isNotNull())
    return F.get(hits, 0)["value"]


def element_latest_modified(props: Column | None = None) -> Column:
    """Greatest ``modified`` instant within one element's property list."""
    props = F.col(PROPS) if props is None else props
    return F.array_max(F.transform(props, lambda p: parse_instant(p["modified"])))


def latest_modified(df: DataFrame, group: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Per ``group`` and id: greatest modification instant and entries counted.

    ``df`` holds one row per element. Rows with a null id are ignored, as are
    ids whose entries all lack ``modified``; where no text is an instant, the
    time is null.
    """
    return (
        df.where(F.col("id").isNotNull())
        .select(
            *group,
            "id",
            element_latest_modified().alias("_m"),
            F.coalesce(F.size(PROPS), F.lit(0)).alias("_n"),
            F.exists(PROPS, lambda p: p["modified"].isNotNull()).alias("_given"),
        )
        .groupBy(*group, "id")
        .agg(F.max("_m").alias("updated_at"), F.sum("_n").cast("long").alias("n_properties"), F.max("_given").alias("_given"))
        .where("_given")
        .drop("_given")
    )


def entity_partials(df: DataFrame, keys: Mapping[str, str], group: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Per entity (``group`` + id, name, lat, lon): for each declared key the
    first non-null value as a (position, value) pair, the greatest
    ``modified`` and whether any element had properties.

    Partials of the same entity merge with :func:`merge_partials` (min of
    the pairs, max of the rest), so a file split across several inputs gives
    the same result as the whole file.
    """
    group = list(group)
    cols = dict(keys)
    elements = df.where(F.col("id").isNotNull()).select(
        *group,
        "entity_pos",
        *ENTITY,
        (F.coalesce(F.size(PROPS), F.lit(0)) > 0).alias("_has_props"),
        element_latest_modified().alias("_m"),
        *[first_value_of(k).alias(f"_v_{c}") for k, c in cols.items()],
    )
    # min of (position, value) over the rows holding a value is the first
    # non-null value in file order.
    return elements.groupBy(*group, *ENTITY).agg(
        F.max("_has_props").alias("_has_props"),
        F.max("_m").alias("_m"),
        *[
            F.min(F.when(F.col(f"_v_{c}").isNotNull(), F.struct(F.col("entity_pos").alias("pos"), F.col(f"_v_{c}").alias("v")))).alias(f"_f_{c}")
            for c in cols.values()
        ],
    )


def merge_partials(partials: DataFrame, keys: Mapping[str, str], group: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Combine partials of the same entity."""
    group = list(group)
    cols = list(keys.values())
    return partials.groupBy(*group, *ENTITY).agg(
        F.max("_has_props").alias("_has_props"),
        F.max("_m").alias("_m"),
        *[F.min(f"_f_{c}").alias(f"_f_{c}") for c in cols],
    )


def finish_entities(
    partials: DataFrame, keys: Mapping[str, str], group: Sequence[str] = ("batch_id",), with_updated_at: bool = True
) -> DataFrame:
    """Wide entity rows from merged partials: one text column per declared
    key; entities with a null name or position, or without any property, are
    dropped. ``updated_at`` is the greatest ``modified`` over all entities
    sharing the id in the group, dropped ones included."""
    group = list(group)
    cols = list(keys.values())
    wide = partials.select(*group, *ENTITY, "_has_props", "_m", *[F.col(f"_f_{c}.v").alias(c) for c in cols])
    if with_updated_at:
        wide = wide.withColumn("updated_at", F.max("_m").over(Window.partitionBy(*group, "id")))
    kept = wide.where(
        F.col("common_name").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("_has_props")
    )
    return kept.drop("_has_props", "_m")


def pivot_first(
    df: DataFrame,
    keys: Mapping[str, str],
    group: Sequence[str] = ("batch_id",),
    with_updated_at: bool = True,
) -> DataFrame:
    """One wide row per entity (``group`` + id, name, lat, lon).

    ``keys`` maps each declared key to its column, each holding the first
    non-null value in file order (element position, then list position).
    Entities with a null id, name or position, or with no property in any of
    their elements, are dropped. With ``with_updated_at`` the row also gets
    the greatest ``modified`` over all elements sharing the id, including
    elements that are themselves dropped.
    """
    return finish_entities(entity_partials(df, keys, group), keys, group, with_updated_at)
