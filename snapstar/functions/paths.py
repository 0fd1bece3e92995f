"""Lineage columns derived from raw snapshot paths.

A raw snapshot lands at ``<feed>/raw/<yyyy-MM-dd>/<yyyyMMddTHHmmss>.json``; the
stamp in the file name is the poll's logical time. A batch is named by that
stamp without the century (``yyMMddTHHmmss``, 13 characters).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STAMP = r"(\d{8}T\d{6})\.[^./]+$"
_BATCH = r"\d{2}(\d{6}T\d{6})\.[^./]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stamp_from_path(path: Column | str) -> Column:
    """``yyyyMMddTHHmmss`` stamp of the file name; null if the name has none."""
    stamp = F.regexp_extract(_col(path), _STAMP, 1)
    return F.when(stamp != "", stamp)


def batch_id_from_path(path: Column | str) -> Column:
    """13-character batch id ``yyMMddTHHmmss`` from a snapshot path."""
    batch = F.regexp_extract(_col(path), _BATCH, 1)
    return F.when(batch != "", batch)


def batch_instant(batch_id: Column | str) -> Column:
    """The UTC instant a batch id names (century 20)."""
    return F.try_to_timestamp(F.concat(F.lit("20"), _col(batch_id)), F.lit("yyyyMMdd'T'HHmmss"))


def feed_from_path(path: Column | str) -> Column:
    """The feed is the path's first segment."""
    return F.substring_index(_col(path), "/", 1)


def feed_from_uri(uri: Column | str, root: str = "store://transit-lake/") -> Column:
    """The feed of a dataset URI: the segment right after the lake root."""
    rest = F.when(_col(uri).startswith(root), F.substr(_col(uri), F.lit(len(root) + 1)))
    return F.substring_index(rest, "/", 1)


def folder_date(path: Column | str) -> Column:
    """The ``yyyy-MM-dd`` folder of a raw path, as a date."""
    text = F.regexp_extract(_col(path), r"^[^/]*/[^/]*/(\d{4}-\d{2}-\d{2})/", 1)
    return F.try_to_date(F.when(text != "", text), "yyyy-MM-dd")


def staging_path(path: Column | str) -> Column:
    """Where the cleaned copy of a raw file is staged: the layer segment ``raw``
    becomes ``staging`` and a final ``.json`` becomes ``.csv``."""
    layer = F.regexp_replace(_col(path), r"^([^/]*)/raw/", "$1/staging/")
    return F.regexp_replace(layer, r"\.json$", ".csv")
