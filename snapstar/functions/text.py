"""Text rules of the cleaners: id prefixes, unit suffixes, name suffixes and
column naming."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_token(c: Column | str, token: str) -> Column:
    """Remove every occurrence of ``token``."""
    return F.replace(_col(c), F.lit(token), F.lit(""))


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optionally signed 32-bit integer, outer spaces
    ignored; null for null input."""
    text = F.trim(_col(c))
    return text.rlike(r"^[+-]?[0-9]+$") & text.try_cast("int").isNotNull()


def to_int_or_null(c: Column | str) -> Column:
    """Integer value of integer text; null for null, '' or non-integer text."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def blank_to_null(c: Column | str) -> Column:
    """'' becomes null; other values pass unchanged."""
    return F.nullif(_col(c), F.lit(""))


def after_first(c: Column | str, sep: str = "-") -> Column:
    """Text after the first ``sep``; null when there is none."""
    return F.get(F.split(_col(c), re.escape(sep), 2), 1)


def before_last(c: Column | str, sep: str = " Connector ") -> Column:
    """Text before the last ``sep``; unchanged when there is none."""
    return F.regexp_replace(_col(c), "(?s)^(.*)" + re.escape(sep) + ".*$", "$1")


def snake_case_column(c: Column | str) -> Column:
    """A source key in snake case: ``NbEBikes`` -> ``nb_e_bikes``."""
    step = F.regexp_replace(_col(c), "([A-Z]+)([A-Z][a-z])", "$1_$2")
    step = F.regexp_replace(step, "([a-z0-9])([A-Z])", "$1_$2")
    return F.lower(step)
