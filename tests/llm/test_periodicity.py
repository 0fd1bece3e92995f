"""Runs are compared with a search that tries every period at every word."""

from __future__ import annotations

import random

import numpy as np
import pytest

from snapstar.llm.periodicity import collapse_runs, find_runs, report_runs
from snapstar.llm.words import mix


def runs_by_trial(words: list, least_words: int = 24, least_repeats: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of each longest stretch with its smallest period."""
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(least_words, least_repeats * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_words(rng: random.Random) -> list[int]:
    """Words with repeats of repeats, cut and joined anywhere."""
    kinds, words = rng.choice([1, 2, 3, 50]), []
    while len(words) < rng.choice([0, 5, 30, 200, 400]):
        part = [rng.randrange(kinds) for _ in range(rng.randrange(1, 40))]
        part = part[: rng.randrange(1, 5)] * rng.randrange(1, 12) + part if rng.random() < 0.5 else part
        times = rng.choice([1, 1, 2, 3, 4, 9])
        words += (part * times)[: len(part) * times - rng.randrange(len(part))]
        if words and rng.random() < 0.3:
            words[rng.randrange(len(words))] = 99
    return words


@pytest.mark.parametrize("limits", [(24, 3), (3, 3), (10, 4)])
def test_runs_equal_those_found_by_trial(limits):
    rng = random.Random(5)
    for _ in range(250):
        texts = [made_words(rng) for _ in range(rng.randrange(1, 5))]
        codes = np.array([i * 1000 + w for i, text in enumerate(texts) for w in text], np.uint64)
        expected, at = [], 0
        for text in texts:
            expected += [(at + s, n, p) for s, n, p in runs_by_trial(text, *limits)]
            at += len(text)
        found = find_runs(mix(codes + np.uint64(1)), max(map(len, texts)), *limits)
        assert [tuple(r) for r in found.T.tolist()] == expected


def test_repeats_are_cut_to_their_first_period(spark):
    rows = [
        (1, "x " + "a b c\n" * 9 + "end", "other"),
        (2, None, "other"),
        (3, "", None),
        (4, " \t ", None),
        (5, "A a " * 12, None),
        (5, "A a " * 12, None),
        (6, "ä  b" * 5, None),
        (None, "z " * 24, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = collapse_runs(docs, docs.columns)
    texts = sorted(((r.row.doc_id or 0), r.text, [tuple(x) for x in r.runs]) for r in found.collect() if r.text is not None)
    assert texts == [
        (0, "z", [(0, 24, 1)]),
        (1, "x a b c end", [(1, 27, 3)]),
        (3, "", []),
        (4, "", []),
        (5, "A a", [(0, 24, 2)]),
        (5, "A a", [(0, 24, 2)]),
        (6, "ä bä bä bä bä b", []),
    ]
    report = {r.doc_id: r for r in report_runs(docs).collect()}
    assert (report[1].n_runs, report[1].start, report[1].length, report[1].period, report[1].exponent_milli) == (1, 1, 27, 3, 9000)
    assert (report[2].n_runs, report[2].start, report[2].collapsed_sha256) == (0, None, report[3].collapsed_sha256)
    assert report_runs(docs.limit(0)).count() == 0


def test_a_very_long_text_is_searched_whole(spark):
    words = [f"w{i}" for i in range(60_000)]
    text = " ".join(words + words[:20_000] * 3)
    row = report_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period) == (1, 60_000, 60_000, 20_000)
