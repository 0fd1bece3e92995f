"""Benchmark passages against a word-by-word search."""

import hashlib
import random
import re

from pyspark.sql import Row

from snapstar.llm import decontaminate as d


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(text, items):
    own, hit, names = words(text), set(), set()
    for name, other in items:
        known = words(other)
        size = min(13, len(known))
        windows = {tuple(known[i : i + size]) for i in range(len(known) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                names.add(name)
    return len(own), len(hit), sorted(names - {None}, key=str)


def made_up_rows():
    rng = random.Random(2)
    vocabulary = [f"wört{i}" for i in range(50)]
    items = [(str(i), " ".join(rng.choices(vocabulary, k=rng.choice([3, 13, 14, 40])))) for i in range(12)]
    items += [("7", "Same-id, other text of this item"), (None, "no id at all"), ("x", None), ("y", " ... "), ("10", items[0][1])]
    texts = [None, "", "--", items[5][1].upper(), "no ID\x00at all", "wört1 " * 40_000 + items[4][1]]
    for _ in range(40):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60)))]
        for _ in range(rng.randrange(3)):
            source = words(rng.choice(items)[1])
            cut = rng.randrange(0, 1 + len(source) // 3)
            parts += [", ".join(source[cut:]), " ".join(rng.choices(vocabulary, k=rng.randrange(20)))]
        texts.append("\n".join(parts))
    return items, [*texts, texts[-1]]


def tables(spark):
    items, texts = made_up_rows()
    docs = spark.createDataFrame([(i, t, "clash", 1.5) for i, t in enumerate(texts)], "doc_id long, text string, items string, spans double")
    return docs, spark.createDataFrame(items, "item_id string, text string"), items, texts


def test_matches_a_plain_search_whole_and_in_slices(spark, monkeypatch):
    docs, benchmark, items, texts = tables(spark)
    expected = {i: search(t, items) for i, t in enumerate(texts)}
    for limit in (d.SLICE_CHARS, 700):
        monkeypatch.setattr(d, "SLICE_CHARS", limit)
        rows = d.measure(d.find_passages(docs, benchmark)).collect()
        assert {r.row.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == expected
        for r in rows:
            assert r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words)


def test_contaminated_rows_go_and_others_stay_as_they_are(spark):
    docs, benchmark, items, texts = tables(spark)
    kept = d.drop_contaminated(docs, benchmark)
    clean = [i for i, t in enumerate(texts) if (r := search(t, items))[1] == 0 or 20 * r[1] < r[0]]
    assert kept.schema == docs.schema
    assert sorted(kept.collect()) == [Row(doc_id=i, text=texts[i], items="clash", spans=1.5) for i in clean]


def test_cut_texts_hold_no_passage(spark):
    docs, benchmark, items, texts = tables(spark)
    cut = {r.doc_id: r.text for r in d.cut_passages(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        n, hit, _ = search(text, items)
        assert (cut[i] == text) if not hit else (len(words(cut[i])) == n - hit)


def test_report_on_files(spark, tmp_path):
    docs, benchmark, items, texts = tables(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    for r in d.report_contamination(spark, str(tmp_path)).collect():
        names = search(texts[r.doc_id], items)[2]
        assert (r.n_items, r.items_sha256) == (len(names), hashlib.sha256(",".join(names).encode()).hexdigest())


def test_empty_tables(spark):
    docs, benchmark, _, texts = tables(spark)
    assert d.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert d.drop_contaminated(docs.limit(0), benchmark).count() == 0
