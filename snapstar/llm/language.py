"""Language identification from words first, then from ever shorter n-grams.

Training counts, over all labelled texts, how often each language has each word and
each run of 4 to 1 characters within its words. A text's words are scored by their log
frequency in each language; a word that the model lacks is scored by its known
4-grams, without any by its 3-grams, and so on. The language with the best sum wins.

All counted words and n-grams take part. The most frequent MAX_ENTRIES words and as many
n-grams are broadcast; the rest stay in a table, to which the words that are not among
the broadcast ones are joined, each once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from snapstar.llm.words import HashTable, Piece, WordRule, pieces
from snapstar.sources.storage import materialize

MAX_ENTRIES = 200_000
LONGEST = 4
#: Pairs (language, n-gram) that a task counts before it passes them on.
TASK_COUNTS = 1 << 21

LETTERS = WordRule(lambda c: c < 0x80 and not 97 <= c <= 122)
_RARE = StructType().add("hash", "long").add("word", "binary")
_SCORED = StructType().add("letters", "boolean").add("sums", ArrayType(DoubleType())).add("rare", ArrayType(_RARE))


@dataclass
class LanguageModel:
    """Frequent words (size 0) and n-grams by size, each with a row of log frequencies in
    the languages; the last row is for what is not among them. ``rest`` is the table
    ``(size, hash, s0, s1, ...)`` of all others, or None if there are none."""

    languages: list[str]
    known: dict[int, HashTable]
    scores: dict[int, np.ndarray]
    rest: DataFrame | None = None

    def score_words(self, piece: Piece) -> tuple[np.ndarray, np.ndarray]:
        """Log frequency of each word of the piece in each language, and the positions of
        the words that are not among the frequent ones, which have 0."""
        rows = self.known[0].find(piece.hashes(piece.starts, piece.ends))
        return self.scores[0][rows].astype(np.float64), np.flatnonzero(rows < 0)

    def score_runs(self, piece: Piece, words: np.ndarray) -> Iterator[tuple]:
        """From the longest n-grams to single characters: the size, the words that have no
        frequent n-gram above it, how many each has of this size and the sums of their log
        frequencies, then word (as a position in these) and hash of all other n-grams."""
        for size in range(LONGEST, 0, -1):
            if not len(words):
                break
            starts, ends, owners = character_runs(piece, words, size)
            hashes = piece.hashes(starts, ends)
            rows = self.known[size].find(hashes)
            found = rows >= 0
            counts = np.bincount(owners[found], minlength=len(words))
            sums = [np.bincount(owners[found], self.scores[size][rows[found], i], len(words)) for i in range(len(self.languages))]
            yield size, words, counts, np.stack(sums, axis=1).astype(np.float64), owners[~found], hashes[~found]
            words = words[counts == 0]


def character_runs(piece: Piece, chosen: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and word (as a position in ``chosen``) of every run of ``size``
    characters within the chosen words."""
    begins, index = piece.characters
    first = index[piece.starts[chosen]]
    runs = np.maximum(0, index[piece.ends[chosen]] - first - size + 1)
    owners = np.repeat(np.arange(len(chosen)), runs)
    at = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + first[owners]
    return begins[at], begins[at + size], owners


def train(labelled: DataFrame) -> LanguageModel:
    """A model from ``text`` and ``lang``; rows without either are left out."""
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    languages = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    by_language = [F.sum(F.when(F.col("language") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(len(languages))]
    counted = labelled.mapInArrow(_count(languages), "size int, hash long, language int, n long")
    counts = materialize(counted.groupBy("size", "hash").agg(F.sum("n").alias("total"), *by_language), "language-counts")

    sums = {r["size"]: np.array(r[2:], float) for r in counts.groupBy("size").agg(F.count("*"), *[F.sum(f"n{i}") for i in range(len(languages))]).collect()}
    histogram = counts.groupBy((F.col("size") > 0).alias("gram"), "total").count().collect()
    least = _least_counts(histogram)
    frequent = F.when(F.col("size") > 0, F.col("total") >= least[True]).otherwise(F.col("total") >= least[False])
    table = counts.where(frequent).drop("total").toPandas().to_numpy(np.int64)
    known, scores = {}, {}
    for size in range(LONGEST + 1):
        own = table[table[:, 0] == size]
        hashes = np.ascontiguousarray(own[:, 1]).view(np.uint64)
        order = np.argsort(hashes)
        known[size] = HashTable(hashes[order])
        frequency = (np.vstack([own[order, 2:], np.zeros((1, len(languages)))]) + 0.5) / (sums.get(size, np.ones(len(languages))) + 1)
        scores[size] = np.log(frequency).astype(np.float32)
        scores[size][-1] = 0
    rest = None
    if any(row.total < least[row.gram] for row in histogram):
        of_size = [F.get(F.array(*[F.lit(float(sums[n][i]) if n in sums else 1.0) for n in range(LONGEST + 1)]), F.col("size")) for i in range(len(languages))]
        rest = counts.where(~frequent).select("size", "hash", *[F.log((F.col(f"n{i}") + 0.5) / (total + 1)).alias(f"s{i}") for i, total in enumerate(of_size)])
    return LanguageModel(languages, known, scores, rest)


def _least_counts(histogram: list) -> dict[bool, int]:
    """The smallest count of words, and of n-grams, of which no more than MAX_ENTRIES
    reach it."""
    least = {}
    for gram in (False, True):
        room, least[gram] = MAX_ENTRIES, 1 << 62
        for row in sorted((r for r in histogram if r.gram == gram), key=lambda r: -r.total):
            room -= row["count"]
            if room < 0:
                break
            least[gram] = row.total
    return least


def _count(languages: list[str]):
    def rows(size, language, parts):
        hashes, counts = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(hashes)
        hashes = hashes[order]
        new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
        columns = [np.full(len(new), size, np.int32), hashes[new].view(np.int64), np.full(len(new), language, np.int32), np.add.reduceat(counts[order], new)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["size", "hash", "language", "n"])

    def run(batches):
        found, held = defaultdict(list), 0
        for batch in batches:
            tongues = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            for language in np.unique(tongues).tolist():
                texts = batch.column("text").filter(pa.array(tongues == language))
                for piece in pieces(texts, LETTERS):
                    for size in range(LONGEST + 1) if len(piece.starts) else ():
                        starts, ends = character_runs(piece, np.arange(len(piece.starts)), size)[:2] if size else (piece.starts, piece.ends)
                        counted = np.unique(piece.hashes(starts, ends), return_counts=True)
                        found[size, language].append(counted)
                        held += len(counted[0])
                    if held > TASK_COUNTS:
                        yield from (rows(*kind, parts) for kind, parts in found.items())
                        found, held = defaultdict(list), 0
        yield from (rows(*kind, parts) for kind, parts in found.items())

    return run


def predict(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` with ``lang_pred``, a language of
    the model, and ``score``, its probability among them.

    A text that is null or has no letter is ``und`` with score 0, as is every text if
    the model has no language. Equal sums go to the language that sorts first.
    """
    rows = docs.select(F.struct(*keep).alias("kept"), "text")
    if not model.languages:
        return rows.select("kept.*", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(replace(model, rest=None))
    schema = StructType([rows.schema["kept"], *_SCORED])
    scored = rows.mapInArrow(_score(shared, model.rest is None), schema)
    if model.rest is not None:
        scored = _add_rare_words(materialize(scored.withColumn("id", F.monotonically_increasing_id()), "language-sums"), model, shared)
    best = F.array_max("sums")
    odds = F.aggregate("sums", F.lit(0.0), lambda total, x: total + F.exp(x - best))
    name = F.get(F.array(*map(F.lit, model.languages)), (F.array_position("sums", best) - 1).cast("int"))
    return scored.select("kept.*", F.when(F.col("letters"), name).otherwise("und").alias("lang_pred"), F.when(F.col("letters"), 1 / odds).otherwise(0.0).alias("score"))


def _score(shared, complete: bool):
    """Sums over each text's words. Words that are not among the frequent ones are scored
    by their n-grams if the model is complete, and listed in ``rare`` if not."""

    def run(batches):
        model = shared.value
        for batch in batches:
            texts = batch.column("text")
            sums, words = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts), np.int64)
            plain = np.zeros(len(texts), bool)  # has an ASCII letter
            owners, hashes, rare = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], []
            for piece in pieces(texts, LETTERS):
                here = slice(piece.first, piece.first + len(piece.bounds) - 1)
                scores, unseen = model.score_words(piece)
                if complete:
                    for _, chosen, counts, totals, _, _ in model.score_runs(piece, unseen):
                        scores[chosen] = totals / np.maximum(counts, 1)[:, None]
                else:
                    starts, ends, data = piece.starts[unseen], piece.ends[unseen], piece.data.tobytes()
                    owners.append(np.searchsorted(piece.bounds, unseen, "right") - 1 + piece.first)
                    hashes.append(piece.hashes(starts, ends))
                    rare += [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
                total = np.vstack([np.zeros((1, len(model.languages))), np.cumsum(scores, axis=0)])
                sums[here] += total[piece.bounds[1:]] - total[piece.bounds[:-1]]
                words[here] += np.diff(piece.bounds)
                ascii_words = np.append(0, np.cumsum(piece.data[piece.starts] < 0x80))
                plain[here] |= ascii_words[piece.bounds[1:]] > ascii_words[piece.bounds[:-1]]
            for i in np.flatnonzero((words > 0) & ~plain).tolist():
                words[i] *= any(map(str.isalpha, texts[i].as_py()))
            listed = pa.StructArray.from_arrays([pa.array(np.concatenate(hashes).view(np.int64)), pa.array(rare, pa.binary())], ["hash", "word"])
            bounds = np.searchsorted(np.concatenate(owners), np.arange(len(texts) + 1)).astype(np.int32)
            ends = np.arange(len(texts) + 1, dtype=np.int32) * len(model.languages)
            columns = [pa.array(words > 0), pa.ListArray.from_arrays(ends, sums.ravel()), pa.ListArray.from_arrays(bounds, listed)]
            yield pa.RecordBatch.from_arrays([batch.column("kept"), *columns], ["kept", *_SCORED.names])

    return run


def _add_rare_words(scored: DataFrame, model: LanguageModel, shared) -> DataFrame:
    """Adds to ``sums`` the scores of the words in ``rare``."""
    columns = [f"s{i}" for i in range(len(model.languages))]
    words = scored.select(F.explode("rare").alias("rare")).groupBy("rare.hash").agg(F.first("rare.word").alias("word"))
    words = materialize(words.join(model.rest.where("size = 0").drop("size"), "hash", "left"), "rare-words")

    # Words that no text of the training had: n-grams are looked up in both parts of the model.
    unseen = words.where("s0 is null").select("hash", "word")
    runs = materialize(unseen.mapInArrow(_runs(shared), ", ".join(["word long, size int, hash long, n long", *(f"{c} double" for c in columns)])), "rare-runs")
    others = runs.where("hash is not null").select("word", "size", "hash", "n").join(model.rest.where("size > 0"), ["size", "hash"])
    runs = runs.where("hash is null").unionByName(others).groupBy("word", "size").agg(*[(F.sum(c) / F.sum("n")).alias(c) for c in columns])
    longest = runs.groupBy(F.col("word").alias("hash")).agg(F.max_by(F.struct(*columns), "size").alias("best")).select("hash", "best.*")

    scores = words.where("s0 is not null").drop("word").unionByName(longest)
    sums = scored.select("id", F.explode("rare.hash").alias("hash")).join(scores, "hash").groupBy("id").agg(*[F.sum(c).alias(c) for c in columns])
    added = F.array(*[F.col("sums")[i] + F.coalesce(c, F.lit(0.0)) for i, c in enumerate(columns)])
    return scored.join(sums, "id", "left").select("kept", "letters", added.alias("sums"))


def _runs(shared):
    """For each word and size of n-grams, a row for all frequent ones, without hash, and
    one for each other n-gram, without scores."""

    def run(batches):
        model = shared.value
        names = ["word", "size", "hash", "n", *(f"s{i}" for i in range(len(model.languages)))]
        for batch in batches:
            own = batch.column("hash").to_numpy()
            for piece in pieces(batch.column("word"), LETTERS):
                for size, words, counts, sums, owners, hashes in model.score_runs(piece, np.arange(len(piece.starts))):
                    ids, some = own[piece.first + words], counts > 0
                    n = int(some.sum())
                    yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(np.full(n, size, np.int32)), pa.nulls(n, pa.int64()), pa.array(counts[some]), *map(pa.array, sums[some].T)], names)
                    n = len(owners)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[owners]), pa.array(np.full(n, size, np.int32)), pa.array(hashes.view(np.int64)), pa.array(np.ones(n, np.int64)), *[pa.nulls(n, pa.float64())] * len(sums.T)], names)

    return run


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out``
    marks the third that took no part in training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    return predict(docs, train(docs.where("not held_out")), ["doc_id", "held_out"])
