"""The n-gram similarity join against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from snapstar.llm import jaccard


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    k = min(k, len(words))
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set()


def brute_force(rows, k, percent):
    sets = [shingles(t, k) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {}
    for (doc, _), g in zip(rows, group):
        low[g] = min(x for x in (low.get(g), doc) if x is not None) if (low.get(g), doc) != (None, None) else None
    return sorted(((d, len(s), low[g]) for (d, _), s, g in zip(rows, sets, group)), key=str)


def made_up_texts(seed, families=12, copies=9):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    notice = " ".join(rng.choices(vocabulary, k=30))
    rows = []
    for _ in range(families):
        base = rng.choices(vocabulary, k=rng.choice([2, 4, 12, 40, 150]))
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows) * 7 % 997, " ".join(words) + (f"\n{notice}" if rng.random() < 0.3 else "")))
    return rows


ODD = [(5000, None), (5001, ""), (5002, " \t\n"), (5003, "One two"), (5004, "one  TWO"), (5005, "one"), (None, "one two"), (None, None), (5003, "one two")]


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80)])
def test_matches_all_pairs(spark, k, percent, monkeypatch):
    rows = made_up_texts(k) + ODD + [(6000, "long " * 50_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, set_key string")
    expected = brute_force(rows, k, percent)
    assert sorted(map(tuple, jaccard.near_duplicates(docs, k, percent).collect()), key=str) == expected


def test_blocks_of_large_groups_lose_no_link(spark, monkeypatch):
    rows = made_up_texts(1, families=2, copies=40)
    monkeypatch.setattr(jaccard, "BLOCK_NGRAMS", 300)
    monkeypatch.setattr(jaccard, "FEW_HOLDERS", 5)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, jaccard.near_duplicates(docs, 3, 90).collect()), key=str) == brute_force(rows, 3, 90)


def test_large_groups_of_near_copies_are_sent_a_few_times(spark, monkeypatch):
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*base, f"end{i}"])) for i in range(80)]
    monkeypatch.setattr(jaccard, "BLOCK_NGRAMS", 300)
    sent, deal = [], jaccard._deal
    monkeypatch.setattr(jaccard, "_deal", lambda *given: sent.append(deal(*given)) or sent[-1])
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r.component_id for r in found} == {0}
    assert sum(cells.count() for cells in sent) < 3 * len(rows)


def test_tree_finds_the_links_of_all_pairs():
    rng = np.random.default_rng(3)
    for _ in range(30):
        base = rng.choice(300, 60, replace=False)
        sets = [np.unique(np.where(rng.random(60) < 0.04, rng.integers(0, 300, 60), base)).astype(np.uint64) for _ in range(25)]
        groups = {i: {i} for i in range(25)}
        for i in range(25):
            for j in range(i):
                both = len(np.intersect1d(sets[i], sets[j]))
                if 100 * both >= 90 * (len(sets[i]) + len(sets[j]) - both) and groups[i] is not groups[j]:
                    merged = groups[i] | groups[j]
                    groups.update(dict.fromkeys(merged, merged))
        found = {i: {i} for i in range(25)}
        for a, b in jaccard.spanning_links(sets, 90):
            merged = found[a] | found[b]
            found.update(dict.fromkeys(merged, merged))
        assert found == groups


def test_one_of_each_group_stays(spark):
    rows = made_up_texts(9) + ODD
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    kept = jaccard.keep_one_per_group(docs, 5, 80)
    assert kept.columns == docs.columns
    leaders = {c for d, _, c in brute_force(rows, 5, 80) if d is not None}
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(leaders)


def test_different_texts_under_one_id_stay(spark):
    rows = [(1, "a b c d e f"), (1, "u v w x y z"), (1, "A b c d e f"), (1, "u v w x y z"), (2, "u v w x y z"), (2, "k l m n o p")]
    kept = jaccard.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text.lower()) for r in kept) == [(1, "a b c d e f"), (1, "u v w x y z"), (2, "k l m n o p")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.near_duplicates(docs).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_similar_sets_show_a_common_mark(percent):
    rng = np.random.default_rng(percent)
    classes = jaccard.SizeClasses(percent)

    def shown(grams):
        return {m for marks, needed in classes.marks(grams) for m in np.sort(marks)[:needed].tolist()}

    for _ in range(3000):
        n = int(rng.integers(2, 300))
        a = np.unique(rng.integers(0, 1 << 64, n, np.uint64))
        changed = int(rng.integers(0, (100 - percent) * n // 100 + 1))
        added = rng.integers(0, 1 << 64, int(rng.integers(0, changed + 1)), np.uint64)
        b = np.unique(np.concatenate([rng.permutation(a)[changed:], added]))
        both = len(np.intersect1d(a, b))
        if both < n and 100 * both >= percent * (len(a) + len(b) - both):
            assert shown(a) & shown(b)


def test_chance_repeats_link_few_texts(spark):
    """Long texts of few different phrases share many n-grams, but are not compared."""
    rng = random.Random(4)
    phrases = [" ".join(f"w{rng.randrange(9999)}" for _ in range(5)) for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(phrases, k=60))) for i in range(600)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    assert jaccard._possible_links(texts, 5, 80).count() < 30


def test_large_tables_are_joined_without_moving_all_rows(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BROADCAST_ROWS", 0)
    rows = made_up_texts(9) + ODD
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = brute_force(rows, 5, 80)
    assert sorted(map(tuple, jaccard.near_duplicates(docs, 5, 80).collect()), key=str) == groups
    kept = jaccard.keep_one_per_group(docs, 5, 80)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({c for d, _, c in groups if d is not None})
