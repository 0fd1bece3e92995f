"""Word and n-gram hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes that are not separators, after A-Z are lower-cased
(SPACED_EXACT keeps capitals). All separators are ASCII, so words can be cut
from UTF-8 bytes directly. Every word gets a 64-bit hash; equal words have equal
hashes on every machine. Texts are handled in pieces of about PIECE bytes, so
memory stays bounded however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_U64 = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordRule:
    """Which bytes separate words, with the hash weight of every other byte."""

    def __init__(self, is_separator, exact: bool = False):
        codes = np.arange(256)
        lower = codes if exact else np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
        self.inside = np.array([not is_separator(int(c)) for c in lower])
        self.weight = mix(lower.astype(np.uint64) + np.uint64(1))


#: Words between white space: any run of bytes other than 0x20 and 0x09-0x0D.
SPACED = WordRule(lambda c: c == 0x20 or 0x09 <= c <= 0x0D)
#: The same words with capitals told apart.
SPACED_EXACT = WordRule(lambda c: c == 0x20 or 0x09 <= c <= 0x0D, exact=True)
#: Words of ASCII digits, letters and everything beyond ASCII.
ALPHANUMERIC = WordRule(lambda c: c < 0x80 and not (48 <= c <= 57 or 97 <= c <= 122))

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(18, int(n).bit_length())
    if size not in _powers:
        _powers.clear()
        steps = [np.full(size, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
        for s in steps:
            s[0] = 1
            np.multiply.accumulate(s, out=s)
        _powers[size] = tuple(steps)
    return _powers[size]


class Piece:
    """Consecutive whole texts, or a part of one long text, cut into words.

    ``first`` is the row of the first text, ``offsets`` where each text starts in
    ``data`` and where the last one ends. Word i covers bytes starts[i] to ends[i];
    no word crosses the end of a text.
    """

    def __init__(self, first: int, offsets: np.ndarray, data: np.ndarray, rule: WordRule):
        self.first, self.offsets, self.data = first, offsets, data
        inside = rule.inside[data]
        fresh = np.empty(len(data) + 1, bool)  # a word that covers this byte starts here
        fresh[0] = True
        np.logical_not(inside, out=fresh[1:])
        fresh[offsets] = True
        self.starts = np.flatnonzero(inside & fresh[:-1])
        self.ends = np.flatnonzero(inside & np.append(fresh[1:-1] | ~inside[1:], True)[: len(data)]) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        up, self._down = _power_tables(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(rule.weight[data] * up[: len(data)], out=self._sums[1:])

    @cached_property
    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each UTF-8 character starts, and the first character at or after each byte."""
        begins = (self.data & 0xC0) != 0x80
        index = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(begins, out=index[1:])
        return np.append(np.flatnonzero(begins), len(self.data)), index

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any runs of bytes; equal runs have equal hashes."""
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + np.uint64(1))


def pieces(column: pa.Array, rule: WordRule) -> Iterator[Piece]:
    """All texts of the column, a piece at a time. Null texts have no words. A text
    longer than PIECE comes in several pieces of its own, cut between words."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE, "right")) - 1)
        part = data[offsets[row] : offsets[last]]
        if len(part) <= PIECE:
            yield Piece(row, offsets[row : last + 1] - offsets[row], part, rule)
        else:
            at = 0
            while at < len(part):
                end = _last_gap(part, at, rule)
                yield Piece(row, np.array([0, end - at]), part[at:end], rule)
                at = end
        row = last


def texts_of(batch: pa.RecordBatch) -> pa.Array:
    """The texts of a batch: a column of their own, or part of the struct ``row``, so that
    rows which keep their text hold it once."""
    return batch.column("text") if "text" in batch.schema.names else pc.struct_field(batch.column("row"), "text")


def _last_gap(data: np.ndarray, at: int, rule: WordRule) -> int:
    """Where a piece that begins at ``at`` can end without cutting a word."""
    end = at + PIECE
    while end < len(data):
        gaps = np.flatnonzero(~rule.inside[data[at:end]])
        if len(gaps):
            return at + int(gaps[-1]) + 1
        end += PIECE
    return len(data)


def word_hashes(column: pa.Array, rule: WordRule) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, bounds, hashes): row ``first + i`` has the word
    hashes ``hashes[bounds[i]:bounds[i + 1]]``; each row comes once."""
    for row, same_row in groupby(pieces(column, rule), lambda p: p.first):
        found = [(p.bounds, p.hashes(p.starts, p.ends)) for p in same_row]
        if len(found) == 1:
            yield row, *found[0]
        else:
            hashes = np.concatenate([h for _, h in found])
            yield row, np.array([0, len(hashes)]), hashes


def ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + hashes[i : i + len(out)]
    return mix(out)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The hashes without repeats, sorted."""
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]]


def repeated(hashes: np.ndarray) -> np.ndarray:
    """Marks the hashes that occur more than once."""
    found = np.zeros(len(hashes), bool)
    shift = np.uint64(61 - min(30, len(hashes).bit_length()))
    slots = (hashes >> shift).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(slots)[slots] > 1) if len(hashes) else slots
    order = maybe[np.argsort(hashes[maybe], kind="stable")]
    same = hashes[order[1:]] == hashes[order[:-1]]
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


class HashTable:
    """Finds hashes among sorted, distinct ones by their leading 20 bits."""

    def __init__(self, known: np.ndarray):
        leading = (known >> np.uint64(44)).astype(np.int64)
        self._first = np.searchsorted(leading, np.arange(1 << 20)).astype(np.int32)
        self._depth = int(np.bincount(leading).max()) if len(known) else 0
        self._size, self._known = len(known), np.append(known, np.zeros(self._depth, np.uint64))

    def __len__(self) -> int:
        return self._size

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash among the known ones, or -1."""
        at, found = self._first[(hashes >> np.uint64(44)).astype(np.int64)], np.full(len(hashes), -1)
        for _ in range(self._depth):
            same = (self._known[at] == hashes) & (at < self._size)
            found[same] = at[same]
            at = np.minimum(at + 1, self._size)
        return found
