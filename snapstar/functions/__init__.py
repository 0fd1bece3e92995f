"""Column expressions used by the cleaners and reports. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from snapstar.functions.paths import (
    batch_id_from_path,
    batch_instant,
    feed_from_path,
    feed_from_uri,
    folder_date,
    staging_path,
    stamp_from_path,
)
from snapstar.functions.text import (
    after_first,
    before_last,
    blank_to_null,
    is_integer_text,
    snake_case_column,
    strip_token,
    to_int_or_null,
)
from snapstar.functions.timeparse import fraction_digits, parse_instant
from snapstar.functions.geo import EARTH_RADIUS_M, haversine_m, round_coord

__all__ = [
    "EARTH_RADIUS_M",
    "after_first",
    "batch_id_from_path",
    "batch_instant",
    "before_last",
    "blank_to_null",
    "feed_from_path",
    "feed_from_uri",
    "folder_date",
    "fraction_digits",
    "haversine_m",
    "is_integer_text",
    "parse_instant",
    "round_coord",
    "snake_case_column",
    "staging_path",
    "stamp_from_path",
    "strip_token",
    "to_int_or_null",
]
