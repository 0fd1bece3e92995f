"""The nearest candidate of each point, however far away it is.

Points on the sphere are put into cubic cells of space, so neither poles nor the 180th
meridian need care. Each point looks into its own and the 26 cells around it. What it
finds there is nearest for certain if it is no farther than a cell is wide; the points for
which it isn't look again in cells four times as wide. Most are done after one or two
rounds, and cells as wide as the globe end the search.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapstar.functions.geo import EARTH_RADIUS_M, haversine_m
from snapstar.sources.storage import materialize

_AXES = ("_x", "_y", "_z")


def _in_space(rows: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return rows.withColumns({"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)})


def nearest_candidates(points: DataFrame, candidates: DataFrame, group: Sequence[str], id_col: str, first_width_m: float = 500.0) -> DataFrame:
    """The columns of ``points`` with those of the nearest of ``candidates`` in the same
    ``group`` as struct ``nearest``, and ``distance_m``. Both are null if there is none.

    Both sides have ``group``, ``id_col`` (unique in a group), ``lat`` and ``lon``; rows with
    a null in these take no part as candidates and find none. Of candidates at equal
    distances the one with the smallest ``id_col`` wins.
    """
    group, key = list(group), [*group, id_col]
    found = _in_space(candidates.dropna(subset=[*key, "lat", "lon"]))
    found = materialize(found.select(*group, *_AXES, F.struct(*candidates.columns).alias("nearest")), "candidates")
    left = _in_space(points.select(*key, "lat", "lon").dropna())
    left = materialize(left.join(found.select(*group).distinct(), group, "left_semi"), "points")
    width, rounds = first_width_m / EARTH_RADIUS_M, []
    while not left.isEmpty():
        cells = [F.floor(F.col(a) / width).alias(f"_cell{a}") for a in _AXES]
        around = left
        for a in _AXES:
            around = around.withColumn(f"_cell{a}", F.explode(F.array(*[F.floor(F.col(a) / width) + step for step in (-1, 0, 1)])))
        pairs = around.drop(*_AXES).join(found.select(*group, "nearest", *cells), [*group, *(f"_cell{a}" for a in _AXES)])
        distance = haversine_m("lat", "lon", F.col("nearest.lat"), F.col("nearest.lon"))
        best = pairs.groupBy(*key).agg(F.min(F.struct(distance.alias("distance_m"), F.col(f"nearest.{id_col}").alias("_id"), "nearest")).alias("_best"))
        if width < 2:  # else all candidates were seen
            best = best.where(F.col("_best.distance_m") <= width * EARTH_RADIUS_M)
        rounds.append(materialize(best.select(*key, "_best.nearest", "_best.distance_m"), "nearest"))
        left = materialize(left.join(rounds[-1], key, "left_anti"), "points") if width < 2 else left.limit(0)
        width *= 4
    if not rounds:
        kind = found.schema["nearest"].dataType
        return points.withColumns({"nearest": F.lit(None).cast(kind), "distance_m": F.lit(None).cast("double")})
    return points.join(reduce(DataFrame.unionByName, rounds), key, "left")
