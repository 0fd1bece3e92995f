"""Merge properties on generated batches: loading many batches at once equals
loading them one at a time in batch order, and reloading changes nothing."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapstar.operators.merge import append_new_facts, upsert_dimension

BATCHES = ["260302T000000", "260302T003000", "260302T010000"]

rows = st.lists(
    st.tuples(st.sampled_from(BATCHES), st.integers(1, 6), st.sampled_from(["a", "b", "c", None])),
    min_size=1,
    max_size=12,
)


def _dim(spark, members):
    return spark.createDataFrame(members, "id long, source_id int, name string")


def _as_dict(df):
    return {r["source_id"]: (r["id"], r["name"]) for r in df.collect()}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(source_rows=rows)
def test_multi_batch_upsert_equals_ordered_single_loads(spark, source_rows):
    # One row per (batch, key): a batch never holds a key twice once validated.
    unique = {(b, k): n for b, k, n in source_rows}
    data = [(k, n, b) for (b, k), n in unique.items()]
    source = spark.createDataFrame(data, "source_id int, name string, batch_id string")
    start = _dim(spark, [(3, 2, "registered")])
    at_once = _as_dict(upsert_dimension(start, source, ["source_id"], ["name"]))
    current = start
    for batch in BATCHES:
        part = source.where(source.batch_id == batch)
        current = _dim(spark, [(i, s, n) for s, (i, n) in _as_dict(upsert_dimension(current, part, ["source_id"], ["name"])).items()])
    assert at_once == _as_dict(current)
    again = upsert_dimension(_dim(spark, [(i, s, n) for s, (i, n) in at_once.items()]), source, ["source_id"], ["name"])
    assert _as_dict(again) == at_once


fact_rows = st.lists(
    st.tuples(st.sampled_from(BATCHES), st.integers(1, 3), st.integers(1, 3), st.sampled_from(["x", "y", None])),
    min_size=1,
    max_size=15,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(source_rows=fact_rows)
def test_first_write_wins_facts_equal_ordered_single_loads(spark, source_rows):
    # One row per (batch, key); the same key may recur in other batches.
    unique = {(b, k, t): v for b, k, t, v in source_rows}
    data = [(k, t, v, b) for (b, k, t), v in unique.items()]
    source = spark.createDataFrame(data, "k int, t int, v string, batch_id string")
    empty = spark.createDataFrame([], "k int, t int, v string")
    at_once = {(r["k"], r["t"]): r["v"] for r in append_new_facts(empty, source, ["k", "t"], ["v"]).collect()}
    fact: dict = {}
    for batch in BATCHES:
        current = spark.createDataFrame([(k, t, v) for (k, t), v in fact.items()], "k int, t int, v string")
        added = append_new_facts(current, source.where(source.batch_id == batch), ["k", "t"], ["v"]).collect()
        fact.update({(r["k"], r["t"]): r["v"] for r in added})
    assert at_once == fact
