"""Word hashes against regular expressions."""

import re

import pyarrow as pa
import pytest

from snapstar.llm import words

TEXTS = ["Ab cd\tEF", None, "", "x", " lead trail ", "é à b ab", "ab", "a-b_c9", "  ", "one word and a veryveryverylongword é", "\x00a \x00A"]
RULES = [(words.SPACED, "[^\x20\x09-\x0D]+"), (words.ALPHANUMERIC, "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")]


@pytest.mark.parametrize(("rule", "pattern"), RULES)
@pytest.mark.parametrize("piece", [1 << 18, 16, 3])
def test_equal_words_have_equal_hashes(rule, pattern, piece, monkeypatch):
    monkeypatch.setattr(words, "PIECE", piece)
    seen, rows = {}, []
    for first, bounds, hashes in words.word_hashes(pa.array(["skipped", *TEXTS]).slice(1), rule):
        for i, (a, b) in enumerate(zip(bounds, bounds[1:]), first):
            rows.append(i)
            own = re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[i] or ""))
            assert len(own) == b - a
            assert all(seen.setdefault(w, h) == h for w, h in zip(own, hashes[a:b]))
    assert rows == list(range(len(TEXTS)))
    assert len(set(seen.values())) == len(seen)
