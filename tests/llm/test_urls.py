"""URL parts and domain rules against plain string code; mined rules on made-up URLs."""

import random
import re
import time
from itertools import combinations

import pytest

from snapstar.llm import urls

ODD = [None, "", "no scheme/x", "http://", "HTTP://A.Example.NET/en/1?x=://b", "https://net", "https://net/", "https://xnet/", "https://a.net?q=/en/", "http://example.com/de/#top", "http://example.com/de", "http://a.org/fr/7\n8?r", "x://y://z/fr/", "http://a.example.net/EN/"]


def parts(url):
    if "://" not in (url or ""):
        return "", ""
    rest = url.split("://", 1)[1]
    name = re.split("[/?#]", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), name), re.split("[?#]", rest[len(name) :])[0]


def rule_of(host, path):
    rules = [("net", "/"), ("example.net", "/en/"), ("example.com", "/de/"), ("org", "/fr/")]
    fitting = [h + p for h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fitting, key=len, default=None)


def made_up_urls():
    rows = list(ODD)
    for i in range(400):
        rows += [f"http://s{i % 3}.net/casino/{i}", f"http://s{i % 4}.example.net/en/news/{i}", f"http://other.com/casino/{i}", f"http://other.com/news/{i}"]
    return [*rows, rows[-1], "http://long.com/" + "a/" * 50_000]


def test_parts_rules_and_mined_verdicts(spark):
    rows = made_up_urls()
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(rows)], "page_id long, url string, host string")
    found = urls.judge(pages, ["page_id", "url"]).collect()
    assert len(found) == len(rows)
    names = {r.name: r.verdict for r in urls.DOMAIN_RULES}
    for r in found:
        assert (r.host, r.path) == parts(r.row.url)
        assert r.rule == rule_of(r.host, r.path)
        if r.rule:
            assert r.verdict == names[r.rule]
        elif r.host == "other.com":
            assert r.verdict == ("block" if "casino" in r.path else "allow")
        else:
            assert r.verdict == "allow"


def test_long_rules_stay_unless_a_shorter_one_does(spark):
    rows = [("abcd", "block"), ("abc", "allow"), ("abd", "allow"), ("acd", "allow"), ("bcd", "allow"), ("xy", "block")]
    labelled = spark.createDataFrame([(list(t), v) for t, v in rows * 10], "tokens array<string>, verdict string")
    assert sorted(("".join(r.tokens), r.verdict) for r in urls.mine_rules(labelled).collect()) == [("abcd", "block"), ("x", "block"), ("y", "block")]


@pytest.mark.parametrize("rows", [[], [None], ["http://a.com/"]])
def test_nothing_to_learn_from(spark, rows):
    pages = spark.createDataFrame([(1, u) for u in rows], "page_id long, url string")
    assert [r.verdict for r in urls.judge(pages, ["page_id"]).collect()] == ["allow"] * len(rows)


def test_rules_equal_a_search_over_all_combinations(spark):
    rng = random.Random(12)
    rows = [(sorted({t for t in "abcdef" if rng.random() < 0.5} | {"z"}), None) for _ in range(150)]
    rows = [(t, "block" if {"a", "b"} <= set(t) or "f" in t or rng.random() < 0.03 else "allow") for t, _ in rows]
    found = {}
    for size in range(1, 8):
        for part in combinations("abcdefz", size):
            held = [v for t, v in rows if set(part) <= set(t)]
            for verdict in ("block", "allow"):
                n = held.count(verdict)
                if n >= urls.MIN_SUPPORT * len(rows) and n >= urls.MIN_CONFIDENCE * len(held):
                    found[part, verdict] = n / len(held)
    needed = {(p, v) for (p, v), c in found.items() if not any(found.get((q, v), 0) >= c for q in combinations(p, len(p) - 1))}
    labelled = spark.createDataFrame(rows, "tokens array<string>, verdict string")
    assert {(tuple(r.tokens), r.verdict) for r in urls.mine_rules(labelled).collect()} == needed


def test_many_shared_tokens_take_seconds(spark):
    shared = "/".join(f"{a}{b}" for a in "abcdef" for b in "tuvwxyz")
    rows = [f"http://s{i}.{'net' if i % 2 else 'example.com'}/{'de' if i % 2 == 0 else 'en'}/{shared}" for i in range(60)] + [f"http://else.where/{shared}"]
    began = time.monotonic()
    found = urls.judge(spark.createDataFrame([(i, u) for i, u in enumerate(rows)], "page_id long, url string"), ["page_id"]).collect()
    assert len(found) == len(rows) and time.monotonic() - began < 60
