"""Distance joins on a latitude/longitude grid.

Pairs within a radius are found with an equi-join on grid cells instead of
comparing every pair. Latitude bands are one radius tall; each band's
longitude cells are at least one radius wide up to the poleward edge of the
band's neighbours, so
any pair within the radius lies in the same or an adjacent cell. Each left
row is replicated to its 3x3 neighbourhood (per band, using that band's cell
width), right rows stay in their own cell, and the exact great-circle
distance filters the candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapstar.functions.geo import EARTH_RADIUS_M, haversine_m

_M_PER_DEG = EARTH_RADIUS_M * math.pi / 180.0


def _band_height(radius_m: float) -> float:
    # A little over one radius, so rounding never splits a qualifying pair.
    return radius_m / _M_PER_DEG * 1.0001


def _lon_width(band: Column, height: float) -> Column:
    # Widest longitude span of a radius anywhere in this band or its two
    # neighbours, so a pair split across adjacent bands is still covered. Around a
    # pole that is every longitude.
    edge = F.greatest(F.abs((band - 1) * height - 90.0), F.abs((band + 2) * height - 90.0))
    sine = math.sin(math.radians(height)) / F.cos(F.radians(edge))
    return F.when((edge < 90.0) & (sine < 1.0), F.degrees(F.asin(sine))).otherwise(360.0)


def _cell(lon: Column, band: Column, height: float, shift: int = 0) -> Column:
    """The cell of a longitude in ``band``, or the one ``shift`` columns further. A band has a
    whole number of columns, so the last one borders on the first."""
    columns = F.floor(F.lit(360.0) / _lon_width(band, height))
    column = F.floor((lon + 180.0) * columns / 360.0) + shift
    return F.struct(band.alias("band"), F.pmod(column, columns).alias("col"))


def pairs_within(left: DataFrame, right: DataFrame, radius_m: float) -> DataFrame:
    """All (left, right) row pairs whose points lie within ``radius_m``.

    Both sides have ``lat`` and ``lon`` in degrees; the result has the other
    columns of both sides and ``distance_m``.
    """
    height = _band_height(radius_m)
    l_cols = [c for c in left.columns if c not in ("lat", "lon")]
    r_cols = [c for c in right.columns if c not in ("lat", "lon")]
    l_band = F.floor((F.col("lat") + 90.0) / height)
    neighbours = F.flatten(
        F.transform(
            F.array(l_band - 1, l_band, l_band + 1),
            lambda b: F.array(*[_cell(F.col("lon"), b, height, shift) for shift in (-1, 0, 1)]),
        )
    )
    lhs = left.select(*l_cols, F.col("lat").alias("_llat"), F.col("lon").alias("_llon"), F.explode(F.array_distinct(neighbours)).alias("_cell"))
    r_band = F.floor((F.col("lat") + 90.0) / height)
    rhs = right.select(
        *r_cols, F.col("lat").alias("_rlat"), F.col("lon").alias("_rlon"), _cell(F.col("lon"), r_band, height).alias("_cell")
    )
    dist = haversine_m("_llat", "_llon", "_rlat", "_rlon")
    joined = lhs.join(rhs, "_cell").withColumn("distance_m", dist)
    return joined.where(F.col("distance_m") <= radius_m).select(*l_cols, *r_cols, "distance_m")
