"""Connected components of an undirected graph given as an edge table.

Each round rewires the edges twice. First every vertex connects its greater
neighbours to the smallest vertex it knows, then every vertex connects its
smaller neighbours, and itself, to the smallest of them. Both steps keep the
components and pull vertices towards their component's smallest one, so even
a long chain becomes a star after a few rounds. The loop ends when a round
leaves the edges as they were; there is no limit on the number of rounds.

The smallest neighbour is an aggregate joined back to the edges, not a window,
so a vertex with very many neighbours is combined map-side and its join
partition can be split. Each round's edges are written to the shared folder,
which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapstar.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` -> ``(vertex, component)`` where the component is
    the smallest vertex id in it (ids compare in their natural order).

    Edges from a vertex to itself give a component of one vertex; edges with
    a null end are ignored.
    """
    given = materialize(edges.select("src", "dst").where("src is not null and dst is not null").distinct(), "edges")
    links = given.where("src != dst")
    state = _fingerprint(links)
    while True:
        links = materialize(_to_smaller_side(_to_greater_side(links)), "edges")
        reached = _fingerprint(links)
        if reached == state:
            break
        state = reached
    stars = links.select(F.col("src").alias("vertex"), F.col("dst").alias("component"))
    ends = given.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    return ends.join(stars, "vertex", "left").select("vertex", F.coalesce("component", "vertex").alias("component"))


def _with_smallest(arcs: DataFrame) -> DataFrame:
    """Each arc (src, dst) with the smallest vertex among src and its dst's."""
    smallest = arcs.groupBy("src").agg(F.min("dst").alias("low"))
    return arcs.join(smallest, "src").withColumn("low", F.least("src", "low"))


def _to_greater_side(links: DataFrame) -> DataFrame:
    arcs = links.select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e"))
    return _with_smallest(arcs.select("e.*")).where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))


def _to_smaller_side(links: DataFrame) -> DataFrame:
    downward = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    ends = F.explode(F.array("src", "dst")).alias("end")
    return _with_smallest(downward).select(ends, "low").where("end != low").select(F.col("end").alias("src"), F.col("low").alias("dst")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())
