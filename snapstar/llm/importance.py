"""Quality rules: is a text more like trusted texts than like the corpus as a whole?

A text's words and pairs of words are hashed into BUCKETS buckets. Two multinomials over
the buckets, one of trusted texts and one of all texts, give each bucket the logarithm of
their ratio. A text's score is the mean over its words and pairs, so long and short texts
compare. Every text that scores at least LEAST_SCORE passes; no chance is involved.

Simple rules come first: a text of few words, or one that mostly repeats itself, fails.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapstar.llm.labels import sample_labels
from snapstar.llm.words import SPACED_EXACT, Piece, mix, ngrams, pieces, repeated

BUCKET_BITS = 14
#: Words and pairs that the corpus as a whole lends the trusted texts, for each bucket.
PRIOR = 20
LEAST_SCORE = -0.045
LEAST_WORDS, MOST_REPEATED_PERCENT, WINDOW = 10, 20, 5

BUCKETS = 1 << BUCKET_BITS
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _texts(column: pa.Array):
    """(first row, bounds, word hashes, characters in words, symbols) of whole texts; the
    last two are sums for each text. Each row comes once."""
    for first, own in groupby(pieces(column, SPACED_EXACT), lambda p: p.first):
        parts = [(p.bounds, p.hashes(p.starts, p.ends), *_characters(p)) for p in own]
        if len(parts) == 1:
            yield first, *parts[0]
        else:  # a long text
            hashes = np.concatenate([p[1] for p in parts])
            yield first, np.array([0, len(hashes)]), hashes, sum(p[2] for p in parts), sum(p[3] for p in parts)


def _buckets(bounds: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every word and pair of words."""
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = texts[1:] == texts[:-1]
    codes = np.concatenate([hashes, ngrams(hashes, 2)[whole]])
    return np.concatenate([texts, texts[1:][whole]]), (mix(codes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def learn_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """The log-ratio of each bucket, from all texts of ``docs`` and those whose doc_id is
    in ``trusted``, of which a bounded sample is used. Without trusted texts all are 0."""
    known = sample_labels(trusted.select("doc_id").where("doc_id is not null").distinct()).withColumn("trusted", F.lit(True))

    def count(batches):
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            chosen = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
            for first, bounds, hashes, *_ in _texts(batch.column("text")):
                texts, found = _buckets(bounds, hashes)
                counts[0] += np.bincount(found, minlength=BUCKETS)
                counts[1] += np.bincount(found[chosen[first : first + len(bounds) - 1][texts]], minlength=BUCKETS)
        held = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(held), *(pa.array(c[held]) for c in counts)], ["bucket", "corpus", "target"])

    texts = docs.select("doc_id", "text").join(known, "doc_id", "left").select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    table = texts.mapInArrow(count, "bucket long, corpus long, target long").groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toArrow()
    corpus, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    corpus[table["bucket"]], target[table["bucket"]] = table["corpus"], table["target"]
    corpus = (corpus + 1) / (corpus + 1).sum()
    return np.log((target + PRIOR * BUCKETS * corpus) / (target.sum() + PRIOR * BUCKETS)) - np.log(corpus)


def _in_texts(bounds: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Sums of ``marks`` between consecutive bounds."""
    return np.diff(np.append(0, np.cumsum(marks))[bounds])


def _repeated_words(bounds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Per text, the words in windows of WINDOW words that occur in it more than once."""
    texts = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    windows = ngrams(mix(hashes + mix(texts + np.uint64(1))), WINDOW)
    again = repeated(windows) & (texts[: len(windows)] == texts[WINDOW - 1 :])
    change = np.zeros(len(hashes) + 1, np.int64)
    change[: len(again)] += again
    change[WINDOW : WINDOW + len(again)] -= again
    return _in_texts(bounds, np.cumsum(change[:-1]) > 0)


def _characters(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the characters in its words and its symbols."""
    begins = np.append(0, np.cumsum((piece.data & 0xC0) != 0x80))
    return _in_texts(piece.bounds, begins[piece.ends] - begins[piece.starts]), _in_texts(piece.offsets, _SYMBOL[piece.data])


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def judge_texts(docs: DataFrame, ratios: np.ndarray, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` as struct ``row``, with what the rules
    look at, ``score``, ``base_failed`` and ``kept``.

    Words are what lies between white space. A null or empty text, and one without words,
    has no words, score 0 and fails the simple rules. Repeated rows are all returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches):
        for batch in batches:
            parts = []
            for first, bounds, hashes, letters, symbols in _texts(batch.column("text")):
                texts, found = _buckets(bounds, hashes)
                rows = len(bounds) - 1
                sums = np.bincount(texts, shared.value[found], rows) / np.maximum(1, np.bincount(texts, minlength=rows))
                lines = [_repeated_lines(t.as_py() or b"") for t in batch.column("text").slice(first, rows).cast(pa.binary())]
                parts.append([np.diff(bounds), letters, symbols, np.array(lines), _repeated_words(bounds, hashes), sums])
            columns = [pa.array(np.concatenate(c)) for c in zip(*parts)] or [pa.array([], pa.int64())] * 5 + [pa.array([], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", *names, "score"])

    rows = docs.select(F.struct(*keep).alias("row"), "text")
    found = rows.mapInArrow(run, rows.select("row", *(F.lit(0).cast("long").alias(c) for c in names), F.lit(0.0).alias("score")).schema)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= LEAST_SCORE))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every document. Trusted are those labelled good and not toxic."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    trusted = spark.read.parquet(f"{root}/labels.parquet").where("quality = 1 and coalesce(toxic, 0) = 0")
    found = judge_texts(docs, learn_ratios(docs, trusted), ["doc_id"])
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
