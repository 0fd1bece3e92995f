"""Periodic runs: stretches of a text in which the same few words repeat over and over.

A run with period p is a longest stretch whose words all equal those p places on. It is
found by matching inside the text:

1. A suffix array holds the places whose next words occur again in the same text.
2. The text is cut into blocks of 8, 16, 32, ... words. For each block, its occurrences
   within the next window of the same width are read off the suffix array by range
   successor on a wavelet tree. A run of period p holds a block of at most p words whose
   copy lies p words on, so these distances are the candidates. Three or more occurrences
   form a progression, since the block is periodic itself; then the candidates are the
   distances between the ends of the stretches with that smaller period.
3. Neighbouring blocks with one candidate are joined, and the ends are compared word by
   word. This takes less than a block to either side.

Time is n log n in the number of words. Many short texts are searched together; a long
one takes about 200 bytes of memory a word.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapstar.llm.words import SPACED_EXACT, mix, ngrams, repeated, word_hashes

LEAST_WORDS, LEAST_REPEATS = 24, 3
_RUNS = "array<struct<start: long, length: long, period: long>>"
#: Words compared at once.
_ROOM = 1 << 20


class WaveletTree:
    """Answers how many values of a part of ``values`` are below a bound, and which value
    of the part is the k-th smallest. Levels are rebuilt for each question, so memory
    stays in proportion to the values."""

    def __init__(self, values: np.ndarray, bits: int):
        self.values, self.bits = values, bits

    def _levels(self):
        values = self.values
        for bit in reversed(range(self.bits)):
            low = (values >> bit) & 1 == 0
            before = np.zeros(len(values) + 1, np.int64)
            np.cumsum(low, out=before[1:])
            yield 1 << bit, before
            values = np.concatenate([values[low], values[~low]])

    def count_below(self, lo: np.ndarray, hi: np.ndarray, bound: np.ndarray) -> np.ndarray:
        count = np.zeros(len(lo), np.int64)
        for bit, before in self._levels():
            above = (bound & bit) != 0
            lows, highs = before[lo], before[hi]
            count += np.where(above, highs - lows, 0)
            lo, hi = np.where(above, before[-1] + lo - lows, lows), np.where(above, before[-1] + hi - highs, highs)
        return count

    def smallest(self, lo: np.ndarray, hi: np.ndarray, k: np.ndarray) -> np.ndarray:
        found = np.zeros(len(lo), np.int64)
        for bit, before in self._levels():
            lows, highs = before[lo], before[hi]
            above = k >= highs - lows
            found += np.where(above, bit, 0)
            k = np.where(above, k - (highs - lows), k)
            lo, hi = np.where(above, before[-1] + lo - lows, lows), np.where(above, before[-1] + hi - highs, highs)
        return found


def _index_blocks(words: np.ndarray, block: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of the places whose next ``block`` words recur, and a row (width,
    place, lo, hi) for each aligned block that does: its occurrences are lo to hi there."""
    grams = ngrams(words, block)
    array = np.flatnonzero(repeated(grams))
    array = array[np.argsort(grams[array], kind="stable")]
    rank = np.arange(len(words) + 1) + len(array)  # all other places differ from each other
    members, keys, width, rows = np.arange(len(array)), grams[array], block, []
    while len(members):
        first = np.append(True, keys[1:] != keys[:-1])
        starts = np.flatnonzero(first)
        sizes = np.diff(np.append(starts, len(keys)))
        group = np.cumsum(first) - 1
        rank[array[members]] = members[starts][group]
        again = sizes[group] > 1
        members, sizes = members[again], sizes[group][again]
        places = array[members]
        own = places % width == 0
        lo = rank[places[own]]
        rows.append(np.stack([np.full(len(lo), width), places[own], lo, lo + sizes[own]]))
        if 2 * width > longest:
            break
        keys = rank[places] * (len(rank) + len(array)) + rank[places + width]
        order = np.argsort(keys, kind="stable")
        array[members], keys = places[order], keys[order]
        width *= 2
    return array, np.concatenate(rows, axis=1) if rows else np.zeros((4, 0), np.int64)


def _alike(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` and ``b`` on are equal, backwards if ``step`` is -1."""
    length, left, width = np.zeros(len(a), np.int64), np.arange(len(a)), 8
    while len(left):
        for part in np.array_split(left, -(-len(left) * width // _ROOM)):
            at = length[part, None] + np.arange(width)
            x, y = a[part, None] + step * at, b[part, None] + step * at
            inside = (at < most[part, None]) & (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(words))
            same = inside & (words[np.where(inside, x, 0)] == words[np.where(inside, y, 0)])
            whole = same.all(axis=1)
            length[part] += np.where(whole, width, same.argmin(axis=1))
            a[part[~whole]] = -1  # done
        left = left[a[left] >= 0]
        width *= 2
    return length


def find_runs(words: np.ndarray, longest: int, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Rows (start, length, period) of all runs of at least ``least_words`` words and
    ``least_repeats`` periods (3 or more), by start and period. ``words`` are numbers, all
    different between texts; ``longest`` is the length of the longest text."""
    block = 1 << (max(3, least_words) // 3).bit_length() - 1
    array, (width, place, lo, hi) = _index_blocks(words, block, longest // least_repeats)
    tree = WaveletTree(array, len(words).bit_length())

    # Occurrences at distances of up to a block for the shortest periods, else of one to two widths.
    near = np.flatnonzero(width == block)
    width, place, lo, hi = (np.concatenate([x[near], x]) for x in (width, place, lo, hi))
    short = np.arange(len(width)) < len(near)
    begin, end = np.where(short, 1, width), np.where(short, block + 1, 2 * width)
    below = tree.count_below(lo, hi, np.minimum(place + begin, len(words)))
    count = tree.count_below(lo, hi, np.minimum(place + end, len(words))) - below
    some = count > 0
    width, place, lo, hi, short, below, count = (x[some] for x in (width, place, lo, hi, short, below, count))
    first = tree.smallest(lo, hi, below)
    more = np.flatnonzero((count > 1) & ~short)
    second = tree.smallest(lo[more], hi[more], below[more] + 1)
    found = [np.stack([width, first - place, place]), np.stack([width[more], second - place[more], place[more]])]

    many = count[more] > 2
    more, inner = more[many], second[many] - first[more][many]
    for step in (1, -1):
        from_place, from_first = (_alike(words, x - (step < 0), x - (step < 0) + inner, 4 * width[more], step) for x in (place[more], first[more]))
        found.append(np.stack([width[more], first[more] - place[more] + step * (from_first - from_place), place[more]]))
    width, period, place = np.unique(np.concatenate(found, axis=1), axis=1)
    fits = np.flatnonzero((period > 0) & (period < 2 * width))
    fits = fits[_alike(words, place[fits], (place + period)[fits], width[fits], 1) == width[fits]]
    width, period, place = width[fits], period[fits], place[fits]

    apart = (width[1:] != width[:-1]) | (period[1:] != period[:-1]) | (place[1:] != place[:-1] + width[:-1])
    starts, ends = place[np.append(True, apart)[: len(place)]], (place + width)[np.append(apart, True)[: len(place)]]
    width, period = (x[np.append(True, apart)[: len(place)]] for x in (width, period))
    before = _alike(words, starts - 1, starts - 1 + period, width, -1)
    after = _alike(words, ends.copy(), ends + period, width, 1)
    start, length = starts - before, ends + after + period - starts + before
    whole = (before < width) & (after < width) & (length >= np.maximum(least_words, least_repeats * period))
    runs = np.stack([start, length, period])[:, whole]
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    # A stretch also has the multiples of its period.
    fresh = np.append(True, (runs[:2, 1:] != runs[:2, :-1]).any(axis=0))[: runs.shape[1]]
    runs = runs[:, fresh]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def collapse_runs(docs: DataFrame, keep: list[str], least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` as struct ``row``, with ``runs``, an
    array of (start, length, period) counted in words, and ``text``, in which each run is
    cut to its first period and words are joined by single spaces.

    Words are what lies between white space, and capitals count. A null text has no runs
    and stays null; an empty one or one without words becomes empty. Repeated rows are all
    returned.
    """

    def run(batches):
        for batch in batches:
            texts, runs, collapsed = batch.column("text").cast(pa.binary()), [], []
            for first, bounds, hashes in word_hashes(batch.column("text"), SPACED_EXACT):
                owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
                start, length, period = found = find_runs(mix(hashes + mix(owner + np.uint64(1))), int(np.diff(bounds).max()), least_words, least_repeats)
                change = np.bincount(start + period, minlength=len(hashes) + 1) - np.bincount(start + length, minlength=len(hashes) + 1)
                stays = np.cumsum(change) == 0
                cuts = np.searchsorted(start, bounds)
                for i, text in enumerate(texts[first : first + len(bounds) - 1]):
                    words, (a, b) = (text.as_py() or b"").split(), cuts[i : i + 2]
                    if b > a:
                        words = compress(words, stays[bounds[i] : bounds[i + 1]].tolist())
                    runs.append([{"start": s - int(bounds[i]), "length": n, "period": p} for s, n, p in found[:, a:b].T.tolist()])
                    collapsed.append(b" ".join(words) if text.is_valid else None)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())], ["row", "runs", "text"])

    rows = docs.select(F.struct(*keep).alias("row"), "text")
    return rows.mapInArrow(run, rows.select("row", F.lit(None).cast(_RUNS).alias("runs"), F.lit(None).cast("string").alias("text")).schema)


def report_runs(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): how many runs it has; start, length, period
    and thousandths of repeats of the run that repeats most, of equal ones the first and
    shortest; digests of all runs and of the text without repeats."""
    better = "(a, b) -> if(a is null or b.length * a.period > a.length * b.period, b, a)"  # runs come by start and period
    most = F.expr(f"aggregate(runs, cast(null as struct<start: long, length: long, period: long>), {better})")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapse_runs(docs, ["doc_id"]).withColumn("most", most).select(
        "row.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("collapsed_sha256"),
    )
