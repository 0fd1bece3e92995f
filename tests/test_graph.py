"""Connected components on chains, stars and random graphs."""

import random

from pyspark.sql import functions as F

from snapstar.operators.graph import connected_components


def components(spark, edges, kind="long"):
    out = connected_components(spark.createDataFrame(edges, f"src {kind}, dst {kind}"))
    return {r.vertex: r.component for r in out.collect()}


def test_long_chain_with_the_smallest_ids_at_its_ends(spark, monkeypatch):
    from snapstar.operators import graph

    rounds = []
    write = graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df, label: rounds.append(label) or write(df, label))
    inner = list(range(3, 600))
    random.Random(5).shuffle(inner)
    chain = [1, *inner, 2]
    found = components(spark, list(zip(chain, chain[1:])))
    assert len(found) == 599 and set(found.values()) == {1}
    assert len(rounds) < 20


def test_random_graphs_match_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(90)]
    parent = {v: v for e in edges for v in e}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    assert components(spark, edges) == {v: find(v) for v in parent}


def test_text_ids_loops_and_null_ends(spark):
    edges = [("b", "a"), ("b", "a"), ("c", "c"), (None, "d"), ("e", None)]
    assert components(spark, edges, "string") == {"a": "a", "b": "a", "c": "c"}


def test_no_edges(spark):
    none = spark.range(0).select(F.col("id").alias("src"), F.col("id").alias("dst"))
    assert connected_components(none).count() == 0
