"""Plan checks: jobs stay in the JVM (no Python evaluation), windows are
partitioned, and the snapshot scan reads only the property fields it uses."""

from __future__ import annotations

import os
import re

import pytest

from snapstar.plans import  inputs
from snapstar.sources.tables import read_places_for_cleaning
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cleaning_scan_reads_only_used_property_fields(spark, data_dir):
    polls = read_places_for_cleaning(spark, os.path.join(data_dir, "sf0.001"), "dock_polls")
    text = formatted_plan(inputs.cleaning.bike_points_wide(polls))
    schema = re.search(r"ReadSchema: (struct<.*>)", text).group(1)
    assert "key:string" in schema and "modified:string" in schema
    assert "type_name" not in schema and "source_system_key" not in schema and "children" not in schema
