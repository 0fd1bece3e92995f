"""Similarity join of texts on the Jaccard measure of their word n-grams.

Texts whose n-gram sets reach the threshold are linked, and the links' connected
components are the result. The join is exact:

1. Every set is cut into parts by the value of its n-grams, alike for all sets of similar
   size. Two sets that reach the threshold differ in few n-grams, hence in few parts, so
   each set is known by a few more of its parts than can differ: one of them is found in
   both. Parts of several n-grams hardly ever agree by chance, however large the corpus.
2. Rare parts are taken first. Frequencies come from a table of counters of fixed size,
   which every task fills over all texts. Sets are linked to the smallest holder of each
   part, and the components of that graph are the groups in which links are possible.
3. Each group's sets are stored in a prefix tree and probed with all sets of the
   group at once. Sets below a node share the overlaps counted so far; a subtree
   whose remaining lengths can't reach the threshold is left.
4. Large groups are split into blocks. All blocks first meet one of them, which is enough
   to connect a group of near copies. Only sets outside the group's largest connected part
   then meet the whole group, so what is sent grows with the group and not with its square,
   unless most of its sets are linked with few others.

Equal sets count as one throughout, so copies cost nothing after the first step.
Sets, parts and n-grams are told apart by 64-bit hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapstar.llm.words import SPACED, distinct, mix, ngrams, word_hashes
from snapstar.operators.graph import connected_components
from snapstar.sources.storage import materialize

#: Counters of the frequency table (2^22, 16 MB a task) and the pieces it travels in.
COUNTER_BITS, SLICES = 22, 64
#: N-grams that a block of a large group may hold.
BLOCK_NGRAMS = 1 << 19
#: Sets of a group, up to which they are compared pair by pair.
FEW_HOLDERS = 24
#: How much larger the largest set of a size class is than the smallest.
CLASS_WIDTH = 1.6
#: Rows of up to four numbers that are sent to all tasks, some 20 MB in all.
BROADCAST_ROWS = 400_000
#: Bits of the bitmap that tells which rows a larger table may match (16 MB).
BITMAP_BITS = 1 << 27


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two texts are linked when 100 * intersection >= percent * union of their sets of
    ``words``-grams. A text of fewer words is one n-gram as a whole; a null text or
    one without words has none, is linked with nothing and is its own component.
    ``component_id`` is the smallest id reachable over links, null only where no
    linked row has an id. Repeated rows are all returned; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return _group_texts(texts, words, percent).select("doc_id", "n_shingles", "component_id")


def _group_texts(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """For every text also ``text_key``, the hash of the text itself, ``set_key`` and
    ``component``, the name of its group; texts without words have neither of these two."""
    described = texts.withColumn("text_key", F.xxhash64("text")).mapInArrow(_describe(words), "doc_id long, text_key long, n_shingles long, set_key long")
    sets = materialize(described, "ngram-sets")
    links = _links(texts, sets, words, percent)

    classes = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    grouped = classes.join(connected_components(links), classes.set_key == F.col("vertex"), "left")
    grouped = grouped.select("set_key", "first_id", F.coalesce("component", "set_key").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("set_key", "component", "component_id")
    found = sets.select("doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")).join(named, "set_key", "left")
    return found.select("doc_id", "text_key", "n_shingles", "set_key", "component", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each linked group, the row
    with the smallest doc_id stays. Rows without an id stay, as do different texts
    under one id; of rows that repeat both, one does."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    found = materialize(_group_texts(texts, words, percent), "groups")
    first = found.where("doc_id = component_id")
    # An id can stand for several texts of a group.
    chosen = first.where("n_shingles > 0").groupBy("component", "doc_id").agg(F.min(F.struct("set_key", "text_key"))["text_key"].alias("text_key"))
    leaders = chosen.select("doc_id", "text_key").unionByName(first.where("n_shingles = 0").select("doc_id", "text_key").distinct())

    # Most rows stay, so the texts are compared with those that don't and with repeated ones.
    rows = found.groupBy("doc_id", "text_key").agg(F.count("*").alias("n"))
    rows = rows.join(leaders.withColumn("stays", F.lit(True)), ["doc_id", "text_key"], "left")
    others = rows.where("stays is null or n > 1").select(F.col("doc_id").alias("own_id"), "text_key", "stays")
    near, rest, others = _few_to_join(docs, "doc_id", materialize(others, "not-kept"), "own_id")
    same = (near.doc_id.cast("long") == others.own_id) & (F.xxhash64(near.text) == others.text_key)
    repeated = near.join(others.where("stays"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    kept = near.join(others, same, "left_anti").unionByName(repeated)
    return kept if rest is None else kept.unionByName(rest)


def _few_to_join(rows: DataFrame, key: str, table: DataFrame, table_key: str) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """What to join to a written table so that most rows stay in place: ``(near, rest, table)``,
    where no row of ``rest`` has a key of the table.

    A table of up to BROADCAST_ROWS rows is sent to all tasks, and all rows are near. Of a
    larger one only a bitmap of its keys is sent, which has a fixed size.
    """
    if table.count() <= BROADCAST_ROWS:
        return rows, None, F.broadcast(table)

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(BITMAP_BITS)) + 1

    bits = table.select(place(table_key).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    bits = F.broadcast(bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    bit = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring(bits.bits, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = (F.bitmap_bucket_number(place(key)) == bits.bucket) & (F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1)
    return rows.join(bits, known, "left_semi"), rows.join(bits, known, "left_anti"), table


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are 90 % alike."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), words=3, percent=90)


# --- n-gram sets ------------------------------------------------------------


def _text_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted n-gram set of each text."""
    for _, bounds, hashes in word_hashes(column, SPACED):
        for a, b in zip(bounds[:-1], bounds[1:]):
            grams = ngrams(hashes[a:b], min(words, b - a)) if b > a else hashes[:0]
            yield distinct(grams)


def _set_key(grams: np.ndarray) -> int:
    with np.errstate(over="ignore"):
        total = mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


class SizeClasses:
    """Into how many parts sets are cut. Sets of one class, and larger ones that can be
    linked to them, are cut alike."""

    def __init__(self, percent: int):
        self.percent = percent
        self._classes = [(1, 1, 100 // percent)]

    def _of(self, n: int) -> Iterator[tuple[int, int, int]]:
        """The classes for which a set of ``n`` n-grams is cut: smallest size, largest size
        and that of the largest set which can be linked to one of the class."""
        while self._classes[-1][1] < n:
            low = self._classes[-1][1] + 1
            high = max(low, int(low * CLASS_WIDTH))
            self._classes.append((low, high, 100 * high // self.percent))
        return (c for c in self._classes if c[0] <= n <= c[2])

    def marks(self, grams: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Marks of a set, and how many of them, in one order of all marks, it has to show.
        Two sets that reach the threshold show a common one unless they are equal."""
        n, percent = len(grams), self.percent
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(mix(grams), out=sums[1:])
        short = False
        for low, high, reach in self._of(n):
            other = high if n > high else 100 * n // percent
            differ = (100 - percent) * (n + other) // (100 + percent)
            if not differ:
                continue
            # A part has two n-grams or more on average, and more the fewer can differ.
            parts = np.uint64(-(-reach * (100 - percent) // 56))
            part = ((grams >> np.uint64(32)) * parts) >> np.uint64(32)
            cuts = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1, [n]])
            several = np.flatnonzero(np.diff(cuts) > 1)  # single n-grams agree by chance
            short |= len(several) <= differ
            yield mix(sums[cuts[several + 1]] - sums[cuts[several]] + np.uint64(low)), differ + 1
        if short:  # too few parts: two such sets share one of these n-grams
            yield grams, n + percent * n // -100 + 1


def _frequency_ranks(texts: DataFrame, words: int, percent: int) -> np.ndarray:
    """A rank from 0 to 255 for each counter, by how many texts hold its marks.

    What reaches the driver has a fixed size: 2^COUNTER_BITS bytes.
    """
    width = (1 << COUNTER_BITS) // SLICES

    def count(batches):
        counters, classes = np.zeros(1 << COUNTER_BITS, np.uint32), SizeClasses(percent)
        for batch in batches:
            for grams in _text_sets(batch.column("text"), words):
                for marks, _ in classes.marks(grams):
                    np.add.at(counters, (marks >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
        for i, part in enumerate(counters.reshape(SLICES, width)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "counters": [zlib.compress(part.tobytes(), 1)]})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, packed in zip(batch.column("slice").to_pylist(), batch.column("counters")):
                part = np.frombuffer(zlib.decompress(packed.as_py()), np.uint32)
                sums[i] = sums[i] + part if i in sums else part.astype(np.uint64)
        for i, total in sums.items():
            ranks = np.minimum(255, 6 * np.log2(1 + total.astype(np.float64))).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "ranks": [ranks.tobytes()]})

    counted = texts.select("text").mapInArrow(count, "slice int, counters binary").repartition("slice")
    ranks = np.zeros((SLICES, width), np.uint8)
    for row in counted.mapInArrow(add, "slice int, ranks binary").collect():
        ranks[row.slice] = np.frombuffer(row.ranks, np.uint8)
    return ranks.reshape(-1)


def _describe(words: int):
    """Per text: set size and set key."""

    def run(batches):
        for batch in batches:
            found = [(len(grams), _set_key(grams)) for grams in _text_sets(batch.column("text"), words)]
            sizes, keys = (pa.array([f[i] for f in found], pa.int64()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), sizes, keys], ["doc_id", "text_key", "n_shingles", "set_key"])

    return run


def _show_marks(words: int, percent: int, ranks):
    """Per text: set key and the marks of which a similar set must show one."""

    def run(batches):
        table, classes = ranks.value, SizeClasses(percent)
        for batch in batches:
            keys, counts, shown = [], [], [np.zeros(0, np.uint64)]
            for grams in _text_sets(batch.column("text"), words):
                key = _set_key(grams)
                for marks, needed in classes.marks(grams):
                    if len(marks) > needed:
                        order = (table[(marks >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (marks >> np.uint64(8))
                        marks = marks[np.argpartition(order, needed - 1)[:needed]]
                    shown.append(marks)
                    keys.append(key)
                    counts.append(len(marks))
            columns = [np.repeat(np.array(keys, np.int64), np.array(counts, np.int64)), np.concatenate(shown).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["set_key", "mark"])

    return run


# --- groups and their links -------------------------------------------------


def _links(texts: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(src, dst)`` between set keys, enough to connect all that are linked."""
    groups = connected_components(_possible_links(texts, words, percent))

    # One text stands for all that have its set.
    members = sets.join(groups, sets.set_key == groups.vertex).groupBy("set_key", "component").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_NGRAMS).cast("int").alias("blocks"))
    members = members.join(blocks, "component").withColumn("hubs", F.lit(1)).withColumn("block", _spread("blocks"))
    members = materialize(members, "members")
    links = _compare(texts, members, words, percent)
    large = members.where("blocks > 1").drop("blocks", "hubs", "block")
    if large.isEmpty():
        return links
    return links.unionByName(_compare(texts, materialize(_still_apart(large, links), "members"), words, percent))


def _spread(blocks: str) -> Column:
    return F.pmod(F.xxhash64("set_key"), F.greatest(F.col(blocks), F.lit(1))).cast("int")


def _still_apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of the groups that ``links`` leave in several parts, in new blocks: the hubs
    hold all sets outside the largest part, which have yet to meet the whole group."""
    own = links.join(members.select(F.col("set_key").alias("src")), "src", "left_semi")
    parts = connected_components(own).select(F.col("vertex").alias("set_key"), F.col("component").alias("part"))
    members = members.join(parts, "set_key", "left").withColumn("part", F.coalesce("part", "set_key"))
    sizes = members.groupBy("component", "part").agg(F.sum("n").alias("size"))
    sizes = sizes.groupBy("component").agg(F.max(F.struct("size", "part")).alias("largest"), F.sum("size").alias("size")).where("size > largest.size")
    hubs, rest = (F.ceil(size / BLOCK_NGRAMS).cast("int") for size in (F.col("size") - F.col("largest.size"), F.col("largest.size")))
    members = members.join(sizes.select("component", F.col("largest.part").alias("largest"), hubs.alias("hubs"), rest.alias("rest")), "component")
    block = F.when(F.col("part") == F.col("largest"), F.col("hubs") + _spread("rest")).otherwise(_spread("hubs"))
    return members.select("set_key", "component", "doc_id", "hubs", (F.col("hubs") + F.col("rest")).alias("blocks"), block.alias("block"))


def _compare(texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the members that meet in a cell."""
    dealt = _deal(texts, members, words).repartition("component", "cell").sortWithinPartitions("component", "cell")
    return materialize(dealt.mapInArrow(_join_cells(percent), "src long, dst long"), "links")


def _deal(texts: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """The members' n-gram sets, once for each cell. A cell is where two blocks of a group
    meet; the first blocks, its hubs, meet every block, and the others meet only them."""
    near, _, members = _few_to_join(texts, "doc_id", members, "doc_id")
    found = near.join(members, near.doc_id.eqNullSafe(members.doc_id)).select("text", "set_key", "component", "block", "hubs", "blocks")
    found = found.mapInArrow(_ship(words), "component long, set_key long, block int, hubs int, blocks int, grams binary")
    met = F.explode(F.sequence(F.lit(0), F.when(F.col("block") < F.col("hubs"), F.col("blocks")).otherwise(F.col("hubs")) - 1))
    cell = F.least("block", "met").cast("long") * F.col("blocks") + F.greatest("block", "met")
    return found.withColumn("met", met).select("component", cell.alias("cell"), "set_key", "grams")


def _possible_links(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``(src, dst)`` of set keys that connect all sets which may be linked: each
    holder of a mark with the smallest one. Marks are dealt out once, and only pairs go on."""
    ranks = texts.sparkSession.sparkContext.broadcast(_frequency_ranks(texts, words, percent))
    holders = texts.select("text").mapInArrow(_show_marks(words, percent, ranks), "set_key long, mark long")
    lowest = F.min("set_key").over(Window.partitionBy("mark"))
    return holders.select(F.col("set_key").alias("src"), lowest.alias("dst")).where("src != dst").distinct()


def _ship(words: int):
    """The n-gram sets of the texts; a text that only shares its id is left out."""

    def run(batches):
        for batch in batches:
            keys = batch.column("set_key").to_pylist()
            kept = [(i, grams.tobytes()) for i, grams in enumerate(_text_sets(batch.column("text"), words)) if _set_key(grams) == keys[i]]
            rows = pa.array([i for i, _ in kept], pa.int64())
            names = ["component", "set_key", "block", "hubs", "blocks"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(rows) for c in names), pa.array([g for _, g in kept], pa.binary())], [*names, "grams"])

    return run


def _join_cells(percent: int):
    """Join the sets of each cell; cells arrive one after the other."""

    def cells(batches):
        cell, keys, sets = None, [], []
        for batch in batches:
            names = zip(*(batch.column(c).to_pylist() for c in ("component", "cell")))
            for name, key, grams in zip(names, batch.column("set_key").to_pylist(), batch.column("grams")):
                if name != cell:
                    yield keys, sets
                    cell, keys, sets = name, [], []
                keys.append(key)
                sets.append(np.frombuffer(grams.as_py(), np.uint64))
        yield keys, sets

    def run(batches):
        for keys, sets in cells(batches):
            if len(keys) > 1:
                pairs = spanning_links(sets, percent)
                ends = [pa.array([keys[p[side]] for p in pairs], pa.int64()) for side in (0, 1)]
                yield pa.RecordBatch.from_arrays(ends, ["src", "dst"])

    return run


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of sets that reach the threshold, enough to connect all such sets.

    The sets, in one order of their n-grams, are the branches of a prefix tree. A
    node stands for the sets ``lo`` to ``hi`` that begin alike up to ``depth``; it
    keeps the overlap of that beginning with every set that may still be similar.
    """
    if len(sets) <= FEW_HOLDERS:
        pairs = ((i, j) for i in range(len(sets)) for j in range(i))
        return [(i, j) for i, j in pairs if (100 + percent) * len(np.intersect1d(sets[i], sets[j], assume_unique=True)) >= percent * (len(sets[i]) + len(sets[j]))]
    sizes = np.array([len(s) for s in sets])
    tokens, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(tokens), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(tokens))
    codes, owners = rank[codes], np.repeat(np.arange(len(sets)), sizes)
    shared = codes < np.count_nonzero(counts > 1)  # n-grams of one set alone overlap with none
    codes, owners = codes[shared], owners[shared]
    by_code = np.lexsort((owners, codes))
    holders, first = owners[by_code], np.searchsorted(codes[by_code], np.arange(np.count_nonzero(counts > 1) + 1))
    by_owner = np.lexsort((codes, owners))
    branches = np.split(codes[by_owner], np.searchsorted(owners[by_owner], np.arange(1, len(sets))))
    order = sorted(range(len(sets)), key=lambda i: branches[i].astype(">u4").tobytes())
    branches = [branches[i] for i in order]
    lengths, sizes_in_order = np.array([len(b) for b in branches]), sizes[order]
    alike = np.array([0, *(_common_prefix(a, b) for a, b in zip(branches, branches[1:]))])

    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    todo = [(0, len(sets), 0, np.arange(len(sets)), np.zeros(len(sets), np.int64))]
    while todo:
        lo, hi, depth, probes, overlap = todo.pop()
        until = int(alike[lo + 1 : hi].min()) if hi - lo > 1 else int(lengths[lo])
        if until > depth:
            segment = branches[lo][depth:until]
            met = np.concatenate([holders[first[t] : first[t + 1]] for t in segment])
            overlap = overlap + np.bincount(met, minlength=len(sets))[probes]
        smallest, left = int(sizes_in_order[lo:hi].min()), int(lengths[lo:hi].max()) - until
        needed = -(-percent * (smallest + sizes[probes]) // (100 + percent))
        possible = overlap + left >= needed
        probes, overlap = probes[possible], overlap[possible]
        if len(probes) < 2:  # none but the set itself
            continue
        ends = lo
        while ends < hi and lengths[ends] == until:
            own = order[ends]
            reached = (100 + percent) * overlap >= percent * (sizes[own] + sizes[probes])
            for other in probes[reached].tolist():
                a, b = root(own), root(other)
                if a != b:
                    parent[a] = b
                    links.append((own, other))
            ends += 1
        if ends < hi:
            cuts = [ends, *(ends + 1 + np.flatnonzero(alike[ends + 1 : hi] == until)), hi]
            todo.extend((a, b, until, probes, overlap) for a, b in zip(cuts, cuts[1:]))
    return links


def _common_prefix(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n
