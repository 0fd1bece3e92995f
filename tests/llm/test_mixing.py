"""Source mixing: targets against repeated sharing, samples against their targets."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from snapstar.llm import mixing


def share_out(sizes):
    """Targets by sharing the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(order)
    while left > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            targets[s] += left * weights[s] / total
        left = 0.0
        for s in sorted(open_, key=str):
            if targets[s] >= 3 * sizes[s]:
                left += targets[s] - 3 * sizes[s]
                targets[s] = 3.0 * sizes[s]
                open_.remove(s)
    return targets


def made_up_rows(n=3000):
    rng = random.Random(8)
    names = ["a", "a", "a", "a", "B", "ä", "z", None, "tiny"]
    rows = []
    for i in range(n):
        source = rng.choice(names) if i % 50 else "tiny"
        rows.append((i, "w \t" * rng.choice([0, 1, 5, 30]), source if source != "tiny" or i % 50 == 0 else "a", "x"))
    return [*rows, rows[5], rows[5], (None, None, "a", "x"), (n, "long " * 30_000, "z", "x")]


def test_targets_and_samples(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    found = mixing.mix_sources(docs, ["doc_id", "source"]).collect()
    assert len(found) == len(rows)
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    expected, taken = share_out(sizes), defaultdict(int)
    for r in found:
        assert r.source_size == sizes[r.row.source]
        assert abs(r.target - expected[r.row.source]) < 1e-6 * (1 + r.target)
        assert 0 <= r.copies <= 3
        taken[r.row.source] += r["size"] * r.copies
    largest = defaultdict(int)
    for r in found:
        largest[r.row.source] = max(largest[r.row.source], r["size"])
    for source, words in taken.items():
        assert abs(words - expected[source]) <= largest[source]
    again = mixing.mix_sources(docs.repartition(7), ["doc_id", "source"]).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_inclusion_does_not_depend_on_length(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "repeat('w ', cast(1 + id % 4 as int)) as text", "if(id % 5 = 0, 'a', 'b') as source")
    mixed = mixing.mix_sources(docs, ["source"]).where("row.source = 'b'")
    shares = [r["avg(copies)"] for r in mixed.groupBy("size").avg("copies").collect()]
    assert max(shares) - min(shares) < 0.06


def test_the_mix_repeats_rows(spark):
    docs = spark.createDataFrame(made_up_rows(200), "doc_id long, text string, source string, size string")
    copies = sum(r.copies for r in mixing.mix_sources(docs, ["doc_id"]).collect())
    mix = mixing.take_mix(docs)
    assert mix.columns == docs.columns and mix.count() == copies


def test_empty_and_wordless_tables(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert [r.copies for r in mixing.mix_sources(docs, ["doc_id"]).collect()] == [0, 0]
    assert mixing.take_mix(docs.limit(0)).count() == 0


def test_chances_follow_the_weights(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "'w w' as text", "if(id % 5 = 0, 'a', 'b') as source", "1 + id % 3 as worth")
    mixed = mixing.mix_sources(docs, ["source", "worth"], weight=F.col("row.worth")).where("row.source = 'b'")
    found = {r.worth: (r.copies, r.target / r.source_size) for r in mixed.groupBy("row.worth", "target", "source_size").agg(F.avg("copies").alias("copies")).collect()}
    for worth, (copies, ratio) in found.items():
        assert abs(copies - int(ratio) - (ratio - int(ratio)) * worth / 2) < 0.03


def test_the_rows_taken_are_the_first_in_pareto_order(spark):
    """Chances and ranks are computed again in Python from the rows' hashes."""
    rows = [(i, "w " * (1 + i % 7), "only") for i in range(500)] + [(1000 + i, "w " * 40, "rest") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    hashes = {r.doc_id: r.h for r in docs.select("doc_id", F.xxhash64(F.lit(17), "doc_id", "text").alias("h")).collect()}
    found = mixing.mix_sources(docs, ["doc_id", "source"], weight=F.col("size")).collect()
    for source in ("only", "rest"):
        own = [r for r in found if r.row.source == source]
        ratio = own[0].target / own[0].source_size
        certain, part = int(ratio), ratio - int(ratio)
        usual = sum(r["size"] ** 2 for r in own) / own[0].source_size

        def rank(r):
            chance, inclusion = (hashes[r.row.doc_id] % (1 << 52) + 0.5) / (1 << 52), min(part * r["size"] / usual, 1 - 1e-9)
            return chance / (1 - chance) * (1 - inclusion) / inclusion

        words = 0
        for r in sorted(own, key=rank) if part else []:
            assert r.copies == certain + (words + r["size"] / 2 <= part * own[0].source_size)
            words += r["size"]
