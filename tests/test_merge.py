from snapstar.operators.keys import assign_dense_ids
from snapstar.operators.merge import append_new_facts, insert_dimension, upsert_dimension, upsert_facts


def test_dense_ids_ignore_partitioning(spark):
    members = spark.createDataFrame([(f"b{i % 7}", i) for i in range(200)], "first_batch_id string, source_id int")
    a = {r["source_id"]: r["id"] for r in assign_dense_ids(members, ["first_batch_id", "source_id"], 10, partitions=3).collect()}
    b = {r["source_id"]: r["id"] for r in assign_dense_ids(members.repartition(5), ["first_batch_id", "source_id"], 10, partitions=7).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(11, 211))
    expected = sorted(range(200), key=lambda i: (f"b{i % 7}", i))
    assert [a[i] for i in expected] == list(range(11, 211))


def test_upsert_dimension_keeps_ids_and_absent_members(spark):
    target = spark.createDataFrame([(5, 1, "Old"), (9, 2, "Gone")], "id long, source_id int, name string")
    source = spark.createDataFrame(
        [(1, "New", "b2"), (1, "Newer", "b3"), (3, "Fresh", "b2"), (4, "Later", "b1")],
        "source_id int, name string, batch_id string",
    )
    out = {r["source_id"]: (r["id"], r["name"]) for r in upsert_dimension(target, source, ["source_id"], ["name"]).collect()}
    assert out == {1: (5, "Newer"), 2: (9, "Gone"), 4: (10, "Later"), 3: (11, "Fresh")}
    again = upsert_dimension(
        spark.createDataFrame([(i, s, n) for s, (i, n) in out.items()], "id long, source_id int, name string"),
        source, ["source_id"], ["name"],
    )
    assert {r["source_id"]: (r["id"], r["name"]) for r in again.collect()} == out


def test_insert_dimension_never_changes_rows(spark):
    target = spark.createDataFrame([(3, "Closed", "Both")], "id long, closure string, directions string")
    source = spark.createDataFrame(
        [("Closed", "Both", "b1"), ("Open", "North", "b2"), ("closed", "Both", "b1")],
        "closure string, directions string, batch_id string",
    )
    out = {(r["closure"], r["directions"]): r["id"] for r in insert_dimension(target, source, ["closure", "directions"]).collect()}
    assert out == {("Closed", "Both"): 3, ("closed", "Both"): 4, ("Open", "North"): 5}


def test_fact_merges(spark):
    fact = spark.createDataFrame([(1, 10, "a")], "k int, t int, v string")
    src = spark.createDataFrame(
        [(1, 10, "x", "b1"), (1, 11, "late", "b2"), (1, 11, "early", "b1"), (2, 5, "y", "b3")],
        "k int, t int, v string, batch_id string",
    )
    added = {(r["k"], r["t"]): r["v"] for r in append_new_facts(fact, src, ["k", "t"], ["v"]).collect()}
    assert added == {(1, 11): "early", (2, 5): "y"}
    upserted = {(r["k"], r["t"]): r["v"] for r in upsert_facts(fact, src, ["k", "t"], ["v"]).collect()}
    assert upserted == {(1, 10): "x", (1, 11): "late", (2, 5): "y"}
