"""A load of announced files that stops and starts again ends with the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from snapstar.plans import warehouse as W
from snapstar.plans.announced import in_order, load_files
from snapstar.sources.storage import materialize
from snapstar.sources.tables import read_table


def test_a_stopped_load_converges(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    files = materialize(in_order(read_table(spark, root, "feed_arrivals")), "files")
    once, stopped = (W.Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-")) for _ in range(2))
    expected = sorted(map(tuple, load_files(once, root, files).collect()))
    assert sum(r[4] for r in expected) and sum(r[5] for r in expected)
    with pytest.raises(W.LoadStopped):
        load_files(stopped, root, files, stop_after="dimension")
    assert sorted(map(tuple, load_files(stopped, root, files).collect())) == expected
    for name in W.TABLES:
        assert sorted(map(str, stopped.read(name).collect())) == sorted(map(str, once.read(name).collect())), name
