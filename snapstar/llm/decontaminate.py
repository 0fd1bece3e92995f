"""Find and remove benchmark passages in training texts.

Every run of 13 words of a benchmark item is a window; a shorter item is one window
as a whole. The hashes of all windows are broadcast as a set, every window of the
training texts is looked up in it, and each hit is compared word by word before it
counts. Words are runs of digits, letters and characters beyond ASCII, with A-Z
lower-cased.

What is broadcast has a limit, SLICE_CHARS of benchmark text. A larger benchmark is
taken in slices: the texts are scanned once for each, and written in between.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from snapstar.llm.words import ALPHANUMERIC, ngrams, texts_of, word_hashes
from snapstar.sources.storage import materialize

WINDOW = 13
SLICE_CHARS = 2_000_000
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}
_SPAN = StructType().add("start", "integer").add("end", "integer")
_FOUND = StructType().add("n_words", "long").add("spans", ArrayType(_SPAN)).add("items", ArrayType(StringType()))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``row`` (each row of ``docs`` as a struct), ``n_words``, ``spans`` (the word
    ranges inside any occurrence of a benchmark window, in order and disjoint) and
    ``items`` (the ids of items with such windows, distinct, sorted as strings).

    ``docs`` needs ``text``, ``benchmark`` ``item_id`` and ``text``; null texts have no
    words. Items without an id are found too but not named. Extra columns, whatever
    their names, stay in ``row``; repeated rows are all returned.
    """
    known = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    chars = known.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = -(-chars // SLICE_CHARS) or 1
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in _FOUND]
    found = docs.select(F.struct("*").alias("row"), *nothing)
    for i in range(slices):
        items = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == i).collect()
        if i:
            found = materialize(found, "passages")
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex([(r.item_id, r.text) for r in items]))
        found = found.mapInArrow(_scan(index), StructType([found.schema["row"], *_FOUND]))
    return found


def measure(found: DataFrame) -> DataFrame:
    """Adds ``n_hit``, the words inside spans, and ``contaminated``: a twentieth of the
    words or more are hit."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    found = found.withColumn("n_hit", n_hit)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    return measure(find_passages(docs, benchmark)).where("not contaminated").select("row.*")


def cut_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All rows of ``docs``, with the benchmark passages cut out of ``text``."""
    found = find_passages(docs, benchmark)
    return found.withColumn("text", _without_spans("row.text", "spans")).select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def report_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those in benchmark passages and which items they are from."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = measure(find_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet")))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, "contaminated")


@F.udf(StringType())
def _without_spans(text, spans):
    if not spans:
        return text
    places = [m.span() for m in _WORD.finditer(text.translate(_LOWER))]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : places[span["start"]][0]])
        at = places[span["end"] - 1][1]
    return "".join([*kept, text[at:]])


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.translate(_LOWER))


class WindowIndex:
    """The windows of benchmark items by hash, with their words to compare."""

    def __init__(self, items: list[tuple[str | None, str]]):
        self.items = [(name, words_of(text)) for name, text in items]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.sizes: set[int] = set()
        texts = pa.array([text for _, text in items], pa.string())
        for first, bounds, hashes in word_hashes(texts, ALPHANUMERIC):
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), first):
                if size := min(WINDOW, int(b - a)):
                    self.sizes.add(size)
                    for start, window in enumerate(ngrams(hashes[a:b], size).tolist()):
                        self.places[window].append((i, start))
        self.hashes = np.sort(np.fromiter(self.places, np.uint64, len(self.places)))
        self.filter = np.zeros(1 << 20, bool)
        self.filter[(self.hashes >> np.uint64(44)).astype(np.int64)] = True

    def candidates(self, windows: np.ndarray) -> np.ndarray:
        """Positions of the windows whose hash is in the set."""
        near = np.flatnonzero(self.filter[(windows >> np.uint64(44)).astype(np.int64)])
        return near[np.isin(windows[near], self.hashes)]

    def verify(self, words: list[str], hits: list[tuple[int, int, int]]) -> tuple[list[list[int]], set[str]]:
        """Spans and item ids of the hits (start, size, hash) that hold word by word."""
        spans: list[list[int]] = []
        names = set()
        for start, size, window in sorted(hits):
            own = words[start : start + size]
            items = [i for i, at in self.places[window] if self.items[i][1][at : at + size] == own and size == min(WINDOW, len(self.items[i][1]))]
            names.update(self.items[i][0] for i in items)
            if items:
                spans.append([start, start + size])
        return spans, names - {None}


def merge_spans(spans: list[list[int]]) -> list[dict]:
    merged: list[dict] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged


def _scan(index):
    def run(batches):
        known = index.value
        for batch in batches:
            texts = texts_of(batch)
            counts = np.zeros(len(texts), np.int64)
            spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            spans, items = [s or [] for s in spans], [i or [] for i in items]
            for first, bounds, hashes in word_hashes(texts, ALPHANUMERIC):
                counts[first : first + len(bounds) - 1] = np.diff(bounds)
                hits = defaultdict(list)
                for size in known.sizes:
                    windows = ngrams(hashes, size)
                    at = known.candidates(windows)
                    rows = np.searchsorted(bounds, at, "right") - 1
                    inside = at + size <= bounds[rows + 1]  # not across two texts
                    for row, start, window in zip(rows[inside].tolist(), at[inside].tolist(), windows[at[inside]].tolist()):
                        hits[row].append((start - int(bounds[row]), size, window))
                for row, found in hits.items():
                    more, names = known.verify(words_of(texts[first + row].as_py()), found)
                    spans[first + row] = merge_spans([*([s["start"], s["end"]] for s in spans[first + row]), *more])
                    items[first + row] = sorted({*items[first + row], *names})
            columns = [batch.column("row"), pa.array(counts), pa.array(spans, _ARROW_SPANS), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", *_FOUND.names])

    return run
