"""ISO-8601 instants with a variable-length fraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T', time, optional fraction of 1 to 6 digits (microseconds at most),
# then 'Z' or an offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """The instant an ISO-8601 text names, or null if it names none.

    The text is parsed as a whole, so ``03.55Z`` is later than ``03.5Z``
    whatever the fraction lengths. Only date-times with a 'T' separator and
    a 'Z' or offset suffix qualify; the check is a cheap shape test, and the
    parser rejects malformed digits.
    """
    text = _col(c)
    shaped = (F.substring(text, 11, 1) == "T") & (text.endswith("Z") | text.rlike(r"T.*[+-]\d{2}(:?\d{2})?$"))
    return F.when(shaped, F.try_to_timestamp(text))


def parse_instant_strict(c: Column | str) -> Column:
    """Like :func:`parse_instant`, also requiring the full ISO-8601 pattern."""
    text = _col(c)
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


def fraction_digits(c: Column | str) -> Column:
    """Digits after the seconds' point; 0 when there is no fraction."""
    digits = F.regexp_extract(_col(c), r"T\d{2}:\d{2}:\d{2}\.(\d+)", 1)
    return F.length(digits).cast("int")
