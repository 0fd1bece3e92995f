"""Quality scores on made-up good and bad texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from snapstar.llm import quality, words


def made_up_rows(n=900):
    rng = random.Random(6)
    rows = []
    for i in range(n):
        own = ["".join(rng.choices(["ta", "re", "on", "é"], k=rng.randrange(1, 5))) for _ in range(60)]
        good = rng.random() < 0.8
        if not good:
            kind = rng.randrange(3)
            own = [w.upper() + "!!" for w in own] if kind == 0 else [w for w in own[:12] for _ in range(5)] if kind == 1 else [w + "$$$" for w in own]
        rows.append((i, " ".join(own), int(good)))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3] + [(None, 1), (1, None), (5, 7)], "doc_id long, label int")
    model = quality.train(docs.where("doc_id % 3 > 0"), labels)
    found = {r.row.doc_id: r.score for r in quality.score(docs, model, ["doc_id", "label"]).collect()}
    held = [(found[i], q) for i, _, q in rows if i % 3 == 0]
    assert np.mean([(s >= quality.ACCEPTED) == q for s, q in held]) > 0.97
    assert abs(np.mean([s for s, _ in held]) - np.mean([q for _, q in held])) < 0.06


def test_features_of_long_texts_do_not_depend_on_pieces(monkeypatch):
    column = pa.array(["a B! a b", None, "one two " * 50, ""])
    whole = {(first + t, f) for first, _, ts, fs in quality.features(column) for t, f in zip(ts.tolist(), fs.tolist())}
    monkeypatch.setattr(words, "PIECE", 90)
    parts = {(first + t, f) for first, _, ts, fs in quality.features(column) for t, f in zip(ts.tolist(), fs.tolist())}
    assert parts == whole


def test_kept_texts_are_sent_once(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = quality.QualityModel(np.zeros(1 << quality.FEATURE_BITS), np.ones(1 << quality.FEATURE_BITS), 0.0, 0.0)
    scored = quality.score(docs, model, docs.columns)
    sent = next(line for line in scored._jdf.queryExecution().optimizedPlan().toString().splitlines() if "MapInArrow" in line)
    assert "row#" in sent and "text#" not in sent
    assert sorted((*r.row, r.score) for r in scored.collect()) == [(1, "a b", 0.5), (2, None, 0.5)]


@pytest.mark.parametrize("given", [[], [(1, 1), (2, 1)], [(1, 0)]])
def test_labels_of_one_kind_or_none(spark, given):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (2, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame(given, "doc_id long, label int")
    scores = {round(r.score) for r in quality.score(docs, quality.train(docs, labels), ["doc_id"]).collect()} if given else set()
    assert scores == {q for _, q in given}
    assert quality.keep_good(docs.limit(0), labels).count() == 0
