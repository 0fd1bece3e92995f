"""Token sequences in training order, as files of fixed stride.

Texts are tokenised and joined, with an end token after each, into sequences of equal
length. A keyed permutation gives every sequence a slot: a Feistel network scrambles its
number, again and again until the result lies in the domain. Ranges of slots become
files, which hold their sequences in slot order, so a reader gets shuffled sequences by
reading on, and can resume at any position with one seek.

A sequence's number is made of its input partition and its place therein. That needs no
count of all sequences beforehand, at the price of slots with gaps; ``position`` counts
the slots in use without gaps.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapstar.llm.files import new_folder, open_folder, unique_name
from snapstar.sources.storage import materialize

SEQUENCE_TOKENS = 2048
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Id of the token after each text; the first that the vocabulary leaves free.
END = 50_256
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Sequences that one input partition may hold.
PARTITION_SEQUENCES = 1 << 26
FILE_BYTES = 48 << 20


class KeyedPermutation:
    """A permutation of range(size) that depends on a key."""

    def __init__(self, size: int, key: int, rounds: int = 6):
        self.size, self.half = size, max(1, (max(size - 1, 1).bit_length() + 1) // 2)
        self.keys = np.random.default_rng(key).integers(0, 1 << 63, rounds).tolist()

    def _scramble(self, x: int) -> int:
        mask = (1 << self.half) - 1
        left, right = x >> self.half, x & mask
        for key in self.keys:
            word = ((right ^ key) * 0x9E3779B97F4A7C15) & ((1 << 64) - 1)
            left, right = right, left ^ ((word ^ (word >> 29)) * 0xBF58476D1CE4E5B9 >> 32) & mask
        return left << self.half | right

    def __call__(self, x: int) -> int:
        x = self._scramble(x)
        while x >= self.size:
            x = self._scramble(x)
        return x


def read_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The vocabulary's tokens and ids, from ``folder`` or the one that the environment
    variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def write_sequences(docs: DataFrame, folder: str, tokenizer: str | None = None, length: int = SEQUENCE_TOKENS, key: int = 23) -> DataFrame:
    """Writes ``docs`` (doc_id, text) as sequences into ``folder`` and returns a row for
    each: ``position`` in training order, ``slot``, ``file``, byte ``offset``, ``n_tokens``
    without padding, and ``doc_ids``, the texts in it in order.

    Tokens are little-endian 16-bit numbers. The last sequence of an input partition is
    filled up with end tokens. Null texts are left out; an empty text is an end token.
    Repeated rows are written as often as they come, other columns are ignored. ``docs``
    must give the same rows in the same partitions if a task is repeated, as tables do.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    files = -(-size // FILE_BYTES) or 1  # a token of two bytes stands for two bytes of text or more
    partitions = max(1, texts.rdd.getNumPartitions())
    order = KeyedPermutation(partitions * PARTITION_SEQUENCES, key)
    ranks = spark.sparkContext.broadcast(read_ranks(tokenizer))
    found = texts.mapInArrow(_tokenise(ranks, order, length), "slot long, n_tokens int, doc_ids array<long>, tokens binary")
    file = F.floor(F.col("slot") / (order.size / files)).cast("int").alias("range")
    dealt = found.select(file, "*").repartitionById(files, F.col("range")).sortWithinPartitions("range", "slot")
    written = materialize(dealt.mapInArrow(_write(folder), "range int, slot long, file string, offset long, n_tokens int, doc_ids array<long>"), "sequences")

    # Where each file begins in the order: one row for each file.
    starts = written.groupBy("range").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.select("range", F.coalesce(earlier, F.lit(0)).alias("start"))
    position = F.col("start") + F.col("offset") / (2 * length)
    return written.join(starts, "range").select(position.cast("long").alias("position"), "slot", "file", "offset", "n_tokens", "doc_ids")


def read_sequences(folder: str, file: str, start: int = 0, length: int = SEQUENCE_TOKENS) -> Iterator[np.ndarray]:
    """The sequences of a file from number ``start`` on."""
    system, path = open_folder(folder)
    with system.open_input_file(f"{path}/{file}") as source:
        source.seek(2 * length * start)
        while part := source.read(2 * length):
            yield np.frombuffer(part, "<u2")


def write_training_order(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token sequences in training order; a row for each sequence."""
    return write_sequences(spark.read.parquet(f"{root}/documents.parquet"), new_folder(spark, "training-order"))


def _tokenise(ranks, order: KeyedPermutation, length: int):
    def run(batches):
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
        number = TaskContext.get().partitionId() * PARTITION_SEQUENCES
        last = number + PARTITION_SEQUENCES
        end = np.array([END], np.uint16)
        rest, ids = np.zeros(0, np.uint16), []  # tokens of the sequence begun, and whose they are

        def rows(tokens, owners, counts):
            nonlocal number
            slots = [order(number + i) for i in range(len(tokens))]
            number += len(tokens)
            if number > last:
                raise ValueError("an input partition holds too many sequences; repartition the table")
            columns = [pa.array(slots, pa.int64()), pa.array(counts, pa.int32()), pa.array(owners, pa.list_(pa.int64())), pa.array(tokens, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["slot", "n_tokens", "doc_ids", "tokens"])

        for batch in batches:
            tokens, owners = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = np.concatenate([rest, encoding.encode_to_numpy(text.as_py()).astype(np.uint16), end])
                ids.append(doc_id)
                whole = len(found) // length
                for i in range(whole):
                    tokens.append(found[i * length : (i + 1) * length].tobytes())
                    owners.append(ids)
                    ids = [doc_id]
                rest = found[whole * length :]
                if not len(rest):
                    ids = []
            yield rows(tokens, owners, [length] * len(tokens))
        if len(rest):
            yield rows([np.append(rest, np.full(length - len(rest), END, np.uint16)).tobytes()], [ids], [len(rest)])

    return run


def _write(folder: str):
    def run(batches):
        system, path = open_folder(folder)
        current, name, target, offset = None, "", None, 0
        for batch in batches:
            names, offsets = [], []
            for part, tokens in zip(batch.column("range").to_pylist(), batch.column("tokens")):
                if part != current:
                    if target:
                        target.close()
                    current, name, offset = part, unique_name(f"{part:06d}", ".bin"), 0
                    target = system.open_output_stream(f"{path}/{name}", compression=None)
                data = tokens.as_buffer()
                target.write(data)
                names.append(name)
                offsets.append(offset)
                offset += data.size
            columns = [batch.column("range"), batch.column("slot"), pa.array(names, pa.string()), pa.array(offsets, pa.int64()), batch.column("n_tokens"), batch.column("doc_ids")]
            yield pa.RecordBatch.from_arrays(columns, ["range", "slot", "file", "offset", "n_tokens", "doc_ids"])
        if target:
            target.close()

    return run
