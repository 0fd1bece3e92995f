"""Token sequences: an exact round trip through the files."""

import random

import numpy as np
import pytest
import tiktoken

from snapstar.llm import sequences
from snapstar.llm.files import new_folder


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4096])
def test_keyed_permutations(size):
    orders = [sequences.KeyedPermutation(size, key) for key in (1, 2)]
    found = [[order(i) for i in range(size)] for order in orders]
    assert all(sorted(f) == list(range(size)) for f in found)
    assert size < 1000 or found[0] != found[1] != list(range(size))


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(sequences, "FILE_BYTES", 4000)
    rng = random.Random(3)
    texts = [(i, "".join(rng.choices("aé the ing\n", k=rng.randrange(300))), "x") for i in range(120)]
    texts += [(500, None, "x"), (501, "", "x"), (None, "no id", "x"), texts[0], (502, "long " * 20_000, "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, slot string").repartition(3)
    folder = new_folder(spark, "test")
    rows = sequences.write_sequences(docs, folder, length=64).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(len(rows)))
    assert [r.slot for r in rows] == sorted(r.slot for r in rows)

    files = {f: list(sequences.read_sequences(folder, f, length=64)) for f in {r.file for r in rows}}
    assert len(files) > 3 and sum(map(len, files.values())) == len(rows)
    encoding = tiktoken.Encoding("t", pat_str=sequences.SPLIT, mergeable_ranks=sequences.read_ranks(), special_tokens={})
    in_input_order = sorted(rows, key=lambda r: order_of(r.slot, rows, docs.rdd.getNumPartitions()))
    tokens = np.concatenate([files[r.file][r.offset // 128][: r.n_tokens] for r in in_input_order]).tolist()
    found, start = [], 0
    for end in [i for i, t in enumerate(tokens) if t == sequences.END]:
        found.append(encoding.decode(tokens[start:end]))
        start = end + 1
    assert sorted(found) == sorted(t for _, t, _ in texts if t is not None)
    assert {i for r in rows for i in r.doc_ids} == {i for i, t, _ in texts if t is not None}
    middle = rows[len(rows) // 2]
    resumed = next(sequences.read_sequences(folder, middle.file, middle.offset // 128, 64))
    assert (resumed == files[middle.file][middle.offset // 128]).all()


def order_of(slot, rows, partitions, known={}):
    """The number that was given this slot."""
    if partitions not in known:
        order = sequences.KeyedPermutation(partitions * sequences.PARTITION_SEQUENCES, 23)
        numbers = (p * sequences.PARTITION_SEQUENCES + i for p in range(partitions) for i in range(len(rows)))
        known[partitions] = {order(n): n for n in numbers}
    return known[partitions][slot]


def test_empty_table(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert sequences.write_sequences(docs, new_folder(spark, "test")).count() == 0
