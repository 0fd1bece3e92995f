"""The description of the warehouse tables."""

import os
import tempfile

import pytest

from snapstar.plans import warehouse as W
from snapstar.plans.loads import create_warehouse_tables


def test_describes_every_table(spark):
    rows = create_warehouse_tables(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001").collect()
    assert len({r.table_name for r in rows}) == 12
    assert all(r.not_null == (r.kind != "staging") for r in rows)
    keys = {(r.table_name, r.column_name) for r in rows if r.primary_key}
    assert {("dim_connector", "id"), ("staging_roads", "batch_id"), ("fct_disrupted_segment", "segment_id")} <= keys


def test_stars_refuse_nulls(spark):
    wh = W.Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    good, bad = (spark.createDataFrame([(1, c, "North")], "id long, closure string, directions string") for c in ("Open", None))
    wh.replace("dim_closure_type", good)
    with pytest.raises(Exception, match="dim_closure_type.closure takes no nulls"):
        wh.replace("dim_closure_type", good.union(bad))
    assert wh.read("dim_closure_type").count() == 1  # the last whole version
    times = spark.createDataFrame([(1, None, 1, 1, 1, 1)], "bike_point_id long, updated_at timestamp, nb_standard_bikes int, nb_e_bikes int, nb_empty_docks int, nb_docks int")
    with pytest.raises(Exception, match="updated_at takes no nulls"):
        wh.append("fct_bikes_availability_change", times)
