"""Language identification on made-up languages with their own words and letters."""

import random
import zlib

import numpy as np
import pytest

from snapstar.llm import language

SOUNDS = {"aa": ["ka", "lo", "mi", "ter"], "bb": ["sch", "ün", "ß", "eit"], "cc": ["ña", "ción", "que", "o"]}


def text(rng, lang, words=12):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randrange(1, 5))) for _ in range(words)).capitalize() + "."


def made_up_rows(n=600):
    rng = random.Random(4)
    return [(i, text(rng, lang), lang, "x") for i in range(n) for lang in [rng.choice(sorted(SOUNDS))]]


@pytest.mark.parametrize("entries", [language.MAX_ENTRIES, 40])
def test_held_out_accuracy_with_a_whole_and_a_small_vocabulary(spark, monkeypatch, entries):
    monkeypatch.setattr(language, "MAX_ENTRIES", entries)
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string, lang string, lang_pred string")
    model = language.train(docs.where("doc_id % 2 = 0"))
    assert len(model.known[0]) <= entries
    rows = language.predict(docs.where("doc_id % 2 = 1"), model, ["doc_id", "lang"]).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize("entries", [0, 40])
def test_rare_words_and_runs_count_as_much_as_broadcast_ones(spark, monkeypatch, entries):
    docs = spark.createDataFrame([*made_up_rows(300), (900, None, "aa", ""), (901, "zzzz ka-ka ñañaña", None, "")], "doc_id long, text string, lang string, source string")

    def found():
        model = language.train(docs.where("doc_id % 3 = 0"))
        return {r.doc_id: (r.lang_pred, r.score) for r in language.predict(docs, model, ["doc_id"]).collect()}

    whole = found()
    monkeypatch.setattr(language, "MAX_ENTRIES", entries)
    parted = found()
    assert {d: lang for d, (lang, _) in parted.items()} == {d: lang for d, (lang, _) in whole.items()}
    assert all(parted[d][1] == pytest.approx(whole[d][1], rel=1e-4) for d in whole)


def test_a_small_language_keeps_its_words_beside_a_large_one(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_ENTRIES", 3)
    rows = [("abc bca cab", "large")] * 50 + [("acb bac cba", "small")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    docs = spark.createDataFrame([("acb",), ("cba bac",)], "text string")
    assert [r.lang_pred for r in language.predict(docs, model, ["text"]).collect()] == ["small", "small"]


def test_counts_are_those_of_the_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "TASK_COUNTS", 8)
    docs = spark.createDataFrame([("ab ab, é", "x"), ("ab", "y"), (None, "x"), ("ab", None)], "text string, lang string")
    model = language.train(docs)
    assert model.languages == ["x", "y"]
    assert {n: len(h) for n, h in model.known.items()} == {0: 2, 1: 3, 2: 1, 3: 0, 4: 0}
    common = model.scores[0][:-1].max(axis=0)
    assert np.allclose(np.exp(common), [(2 + 0.5) / (3 + 1), (1 + 0.5) / (1 + 1)])


def test_odd_rows_have_defined_results(spark, tmp_path):
    rng = random.Random(1)
    rows = [*made_up_rows(200), (900, None, "aa", ""), (901, "", None, ""), (902, "12 — 34 ½", "bb", ""), (903, text(rng, "cc", 60_000), None, ""), (None, "loka", None, ""), (903, "lo", "aa", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = language.identify_languages(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    assert {(r.lang_pred, r.score) for r in found if r.doc_id in (900, 901, 902)} == {("und", 0.0)}
    assert {r.lang_pred for r in found if r.doc_id == 903} == {"cc", "aa"}
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)


def test_without_training_rows(spark):
    docs = spark.createDataFrame([("a b", None)], "text string, lang string")
    assert language.predict(docs, language.train(docs), ["lang"]).first().lang_pred == "und"
