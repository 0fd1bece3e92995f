"""Web archives: an exact round trip through records and index."""

import hashlib

import pytest

from snapstar.llm import warc
from snapstar.llm.files import new_folder


def made_up_pages():
    pages = [(i, f"http://s{i % 5}.example.com/p/{i}?q=é", f"<p>page {i}</p>" * (i % 40)) for i in range(300)]
    same = "<p>the same on many pages</p>" * 9
    pages += [(1000 - i, f"http://copy.org/{i}", same) for i in range(40)]
    pages += [(2000 + i, "http://one.net/", f"{i} " * 60) for i in range(50)]
    pages += [(961, "http://copy.org/39", same), (3000, None, None), (3001, "", ""), (3002, "no scheme\n x", "short"), (3003, "http://x/", "short"), (None, "http://y/", same), (None, "http://null.id/", "only here " * 30)]
    return [*pages, (4000, "http://long.org/", "é" * 500_000)]


@pytest.mark.parametrize("lines", [500, 3])
def test_round_trip(spark, monkeypatch, lines):
    monkeypatch.setattr(warc, "BLOCK_LINES", lines)
    rows = made_up_pages()
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, key string").repartition(3)
    folder = new_folder(spark, "test")
    files = warc.write_archives(pages, folder)
    found = warc.find_captures(files, folder, pages).collect()
    assert sorted((str(r.page_id), r.payload_digest) for r in found) == sorted((str(i), hashlib.sha256((h or "").encode()).hexdigest()) for i, _, h in rows)
    stored = {}
    for i, _, html in rows:
        data = (html or "").encode()
        if len(data) >= 100 and i is not None:
            stored[hashlib.sha256(data).hexdigest()] = min(i, stored.get(hashlib.sha256(data).hexdigest(), i))
    texts = {hashlib.sha256((h or "").encode()).hexdigest(): (h or "").encode() for _, _, h in rows}
    responses = [r.payload_digest for r in found if r.record_type == "response" and r.payload_bytes >= 100]
    assert len(responses) == len(set(responses)) == len({d for d, t in texts.items() if len(t) >= 100})
    for r in found:
        assert r.payload_bytes == len(texts[r.payload_digest])
        if r.record_type == "response":
            assert r.payload == texts[r.payload_digest] and r.refers_to is None
            assert r.payload_bytes < 100 or r.page_id == stored.get(r.payload_digest)
        else:
            assert r.payload is None and r.refers_to == stored[r.payload_digest]


def test_lookups_find_all_captures_of_a_url_and_no_others(spark):
    pages = spark.createDataFrame(made_up_pages(), "page_id long, url string, html string")
    folder = new_folder(spark, "test")
    files = warc.write_archives(pages, folder)
    urls = spark.createDataFrame([("http://one.net/",), ("http://one.net/",), ("http://one.net/none",), ("http://s1.example.com/p/6?q=é",)], "url string")
    assert sorted(r.page_id for r in warc.find_captures(files, folder, urls).collect()) == [6, *range(2000, 2050)]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert warc.archive_pages(spark, str(tmp_path)).count() == 0
