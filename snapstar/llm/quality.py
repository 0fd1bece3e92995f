"""Quality classifier: a linear support vector machine on naive Bayes features.

A text's features are its n-grams, present or not: words, pairs of words, and one to
three word shapes in a row. A shape says what a word starts and ends with and whether it
repeats the one before, so it also tells apart texts whose words the model never saw.
Each feature is scaled by how much more often it occurs in good texts than in bad ones
(the log-count ratio), and a hinge-loss model is fitted on the scaled features by dual
coordinate descent. A logistic curve turns margins into scores.

Ratios and machine are learned from a bounded sample of labelled rows (MOST_LABELS in
``snapstar.llm.labels``), so labels can be sent to the texts. The machine is fitted on
those that hold about SAMPLE_FEATURES features, half of each label; this bounds what
reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapstar.llm.labels import sample_labels
from snapstar.llm.words import SPACED, Piece, mix, ngrams, pieces, texts_of

FEATURE_BITS = 18
SAMPLE_FEATURES = 6_000_000
EPOCHS, COST = 12, 1.0
ACCEPTED = 0.7

_SIZE = 1 << FEATURE_BITS
# Classes of bytes: letters and what is beyond ASCII, capitals, digits; other characters are themselves.
_CLASSES = np.array([0 if 97 <= c <= 122 or c >= 128 else 1 if 65 <= c <= 90 else 2 if 48 <= c <= 57 else c + 3 for c in range(256)], np.uint64)


@dataclass
class QualityModel:
    """Weight and squared scale of each feature, and the curve from margin to score."""

    weights: np.ndarray
    squares: np.ndarray
    slope: float
    offset: float


def _edges(piece: Piece) -> np.ndarray:
    """What each word starts and ends with."""
    first, second, last = (_CLASSES[piece.data[i]] for i in (piece.starts, np.minimum(piece.starts + 1, piece.ends - 1), piece.ends - 1))
    return (first << np.uint64(32)) | (second << np.uint64(16)) | (last << np.uint64(1))


def features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields (first row, rows, text of each feature, feature); each row comes once."""
    for row, own in groupby(pieces(column, SPACED), lambda p: p.first):
        bounds, words, edges = zip(*((p.bounds, p.hashes(p.starts, p.ends), _edges(p)) for p in own))
        words, edges = np.concatenate(words), np.concatenate(edges)
        bounds = bounds[0] if len(bounds) == 1 else np.array([0, len(words)])  # a long text comes in several pieces
        repeats = np.append(False, words[1:] == words[:-1])[: len(words)]
        shapes = mix(edges | repeats.astype(np.uint64))
        texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        found = []
        for kind, (values, size) in enumerate([(words, 1), (words, 2), (shapes, 1), (shapes, 2), (shapes, 3)]):
            grams = ngrams(values, size)
            whole = texts[: len(grams)] == texts[size - 1 :]  # within one text
            codes = mix(grams[whole] + np.uint64(kind)) >> np.uint64(64 - FEATURE_BITS)
            found.append(texts[: len(grams)][whole] * _SIZE + codes.astype(np.int64))
        keys = np.sort(np.concatenate(found))
        keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
        yield row, len(bounds) - 1, keys // _SIZE, keys % _SIZE


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1). Rows
    without a text, an id or a label take no part. With labels of one kind only, or none,
    every text gets the share of label 1, or 0.5."""
    docs = docs.select("doc_id", "text").where("text is not null")
    labels = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label in (0, 1) and doc_id is not null")
    labelled = docs.join(sample_labels(labels), "doc_id")
    counted = labelled.select("text", "label").mapInArrow(_count, "feature int, bad long, good long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    table = counted.toArrow()
    counts = np.zeros((2, _SIZE + 1))
    counts[:, table["feature"].to_numpy()] = table["bad"].to_numpy(), table["good"].to_numpy()
    texts, counts = counts[:, _SIZE], counts[:, :_SIZE]  # the last place counts texts
    if not texts.all():
        share = texts[1] / texts.sum() if texts.sum() else 0.5
        return QualityModel(np.zeros(_SIZE), np.ones(_SIZE), 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    smooth = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    scales = np.log(smooth[1] / smooth[0])

    share = [min(1.0, SAMPLE_FEATURES / 2 / max(1, n)) for n in counts.sum(axis=1)]
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    some = docs.join(sample_labels(labels).where(chance < F.when(F.col("label") == 1, share[1]).otherwise(share[0])), "doc_id")
    rows = some.select("doc_id", "text", "label").mapInArrow(_list, "doc_id long, label int, features binary").collect()
    rows.sort(key=lambda r: (r.doc_id * 0x9E3779B97F4A7C15 % (1 << 64), r.label, r.features))
    vectors = [np.frombuffer(r.features, np.int32) for r in rows]
    return fit(vectors, np.array([r.label for r in rows]), scales, texts)


def fit(vectors: list[np.ndarray], labels: np.ndarray, scales: np.ndarray, texts: np.ndarray) -> QualityModel:
    """Dual coordinate descent for the hinge loss on four fifths of the sample; the rest
    fits the logistic curve, weighted to the labels' shares among all texts."""
    norms = np.array([np.sqrt((scales[v] ** 2).sum()) or 1.0 for v in vectors])
    signs = 2.0 * labels - 1
    held = np.arange(len(vectors)) % 5 == 0
    weights, bias, duals = np.zeros(len(scales)), 0.0, np.zeros(len(vectors))
    rng = np.random.default_rng(1)
    for _ in range(EPOCHS):
        for i in rng.permutation(np.flatnonzero(~held)).tolist():
            values = scales[vectors[i]] / norms[i]
            slack = 1 - signs[i] * (weights[vectors[i]] @ values + bias)
            new = min(COST, max(0.0, duals[i] + slack / 2))  # values and bias have length 2 together
            step, duals[i] = (new - duals[i]) * signs[i], new
            weights[vectors[i]] += step * values
            bias += step
    margins = np.array([weights[v] @ scales[v] / n for v, n in zip(vectors, norms)])[held] + bias
    slope, offset = _logistic(margins, labels[held], texts)
    return QualityModel(weights * scales, scales**2, slope, slope * bias + offset)


def _logistic(margins: np.ndarray, labels: np.ndarray, texts: np.ndarray) -> tuple[float, float]:
    if len(set(labels.tolist())) < 2:
        return 4.0, 0.0
    aims = np.where(labels == 1, 1 - 1 / (2 + labels.sum()), 1 / (2 + (1 - labels).sum()))
    importance = np.where(labels == 1, texts[1] / labels.sum(), texts[0] / (1 - labels).sum()) / texts.sum()
    inputs, found = np.stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        chances = 1 / (1 + np.exp(-np.clip(found @ inputs, -30, 30)))
        gradient = inputs @ (importance * (aims - chances)) - 1e-4 * found
        curvature = (inputs * (importance * chances * (1 - chances))) @ inputs.T + 1e-4 * np.eye(2)
        found = found + np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return float(max(found[0], 0.0)), float(found[1])


def _count(batches):
    counts = np.zeros((2, _SIZE + 1), np.int64)
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for first, rows, texts, found in features(batch.column("text")):
            own = labels[first : first + rows]
            for label in (0, 1):
                counts[label, :_SIZE] += np.bincount(found[own[texts] == label], minlength=_SIZE)
                counts[label, _SIZE] += np.count_nonzero(own == label)
    held = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(counts[0, held]), pa.array(counts[1, held])], ["feature", "bad", "good"])


def _list(batches):
    for batch in batches:
        for first, rows, texts, found in features(batch.column("text")):
            lists = [v.astype(np.int32).tobytes() for v in np.split(found, np.searchsorted(texts, np.arange(1, rows)))]
            own = batch.slice(first, rows)
            yield pa.RecordBatch.from_arrays([own.column("doc_id").cast(pa.int64()), own.column("label"), pa.array(lists, pa.binary())], ["doc_id", "label", "features"])


def score(docs: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` as struct ``row``, with ``score``, the
    probability of label 1. A null or empty text has no features; its score is what the
    curve gives for none. Rows come back a piece at a time, as they may hold long texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in batches:
            for first, rows, texts, found in features(texts_of(batch)):
                sums, squares = (np.bincount(texts, values[found], rows) for values in (model.weights, model.squares))
                margins = sums / np.sqrt(np.where(squares > 0, squares, 1))
                scores = 1 / (1 + np.exp(-np.clip(model.slope * margins + model.offset, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(first, rows), pa.array(scores)], ["row", "score"])

    rows = docs.select(F.struct(*keep).alias("row"), *([] if "text" in keep else ["text"]))
    return rows.mapInArrow(run, rows.select("row", F.lit(0.0).alias("score")).schema)


def _held_out(doc_id: str = "doc_id"):
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model trained on their labelled part accepts."""
    return score(docs, train(docs, labels), docs.columns).where(F.col("score") >= ACCEPTED).select("row.*")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from the labels of three quarters of
    them; ``held_out`` marks the quarter that took no part in training."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", _held_out().alias("held_out"))
    model = train(docs.where("not held_out"), _labels(spark, root))
    scored = score(docs, model, ["doc_id", "held_out"])
    return scored.select("row.doc_id", "row.held_out", "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
