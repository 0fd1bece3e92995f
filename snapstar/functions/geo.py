"""Coordinates: storage rounding and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres (IUGG), used for great-circle distances.
EARTH_RADIUS_M = 6_371_008.8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_coord(c: Column | str) -> Column:
    """A coordinate as stored: 5 decimal places, halves away from zero."""
    return _col(c).cast("decimal(8,5)")


def haversine_m(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
