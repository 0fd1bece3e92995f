"""Counts are compared with plain Python, scores with multinomials over the n-grams themselves
(so few that no two share a bucket)."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from snapstar.llm.importance import BUCKETS, PRIOR, judge_documents, judge_texts, learn_ratios
from snapstar.llm.labels import sample_labels

ODD = [
    None,
    "",
    " \n\t\n ",
    "one",
    "a b\n\na b\n a b\nc #d $5% &|<>*\n#d",
    "ä ö ü ß " * 8,
    "k l m n o p k l m n o",
    "r r r r r r",
    "A a B b " * 3 + "é\x1fé",
]


def counted(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    again = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def grams(text: str | None) -> list:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return words + list(zip(words, words[1:]))


def made_texts() -> list:
    rng = random.Random(3)
    good, bad = ["".join(rng.sample("abcdef", 3)) for _ in range(5)], ["".join(rng.sample("uvwxyz", 3)) for _ in range(5)]
    return ODD + [rng.choice([" ", "\n", "  "]).join(rng.choices(good if i % 3 else bad, k=rng.randrange(60))) for i in range(120)]


def test_counts_and_scores_equal_plain_ones(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    trusted = [i for i in range(len(texts)) if i % 3 == 1]
    ratios = learn_ratios(docs, spark.createDataFrame([(i,) for i in trusted + trusted[:4] + [None]], "doc_id long"))
    found = {r.row.doc_id: r for r in judge_texts(docs, ratios, docs.columns).collect()}
    assert [tuple(found[i])[1:6] for i in range(len(texts))] == [counted(t) for t in texts]

    corpus, target = Counter(g for t in texts for g in grams(t)), Counter(g for i in trusted for g in grams(texts[i]))
    usual = {g: (n + 1) / (corpus.total() + BUCKETS) for g, n in corpus.items()}
    ratio = {g: math.log((target[g] + PRIOR * BUCKETS * p) / (target.total() + PRIOR * BUCKETS) / p) for g, p in usual.items()}
    for i, text in enumerate(texts):
        assert found[i].score == pytest.approx(sum(ratio[g] for g in grams(text)) / max(1, len(grams(text))), abs=1e-9)
        n_words, *_, n_repeat = counted(text)
        assert found[i].base_failed == (n_words < 10 or 100 * n_repeat > 20 * n_words)


def test_a_long_text_counts_as_a_whole(spark):
    text = "\n".join(f"line {i % 40_000} of é many" for i in range(50_000))
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    rows = judge_texts(docs, learn_ratios(docs, docs), ["doc_id"]).collect()
    assert [tuple(r)[1:6] for r in rows] == [counted(text)] * 2


def test_nothing_trusted_and_nothing_at_all(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert not learn_ratios(docs, docs.limit(0)).any()
    assert judge_texts(docs.limit(0), learn_ratios(docs.limit(0), docs), ["doc_id"]).count() == 0


def test_more_labels_than_needed_are_sampled(spark):
    labels = spark.range(20_000).withColumnRenamed("id", "doc_id")
    assert 800 < sample_labels(labels, 1000).count() < 1200
    assert sample_labels(labels, 20_000).count() == 20_000


def test_labelled_documents_get_the_verdict_of_their_label(spark, data_dir):
    sf_dir = f"{data_dir}/sf0.01"
    found = judge_documents(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id").where("not base_failed")
    rows = found.select("quality", "kept").collect()
    for quality in (0, 1):
        verdicts = [r.kept for r in rows if r.quality == quality]
        assert sum(v == bool(quality) for v in verdicts) >= 0.95 * len(verdicts)
