"""Hard negatives for training embeddings: vectors of another label that are almost as
close to an anchor as its positives are.

All vectors are written to Parquet files in blocks of BLOCK_ROWS rows, ordered by label and
along a Hilbert curve, so a block's vectors lie close together. A zone map holds every
block's least and greatest value in each dimension. With them, interval arithmetic bounds
the scores that a block can give an anchor. A task takes some of the anchors and reads a
block only for those whose windows it may still change: first for the positives, then for
the negatives, whose window depends on the positive's score. The result is exact.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapstar.llm.files import new_folder, open_folder, unique_name
from snapstar.session import fresh_dir
from snapstar.sources.storage import materialize

POSITIVES, NEGATIVES = 5, 5
#: A negative's score is at least so many percent of the positive's.
LEAST_PERCENT = 80
BLOCK_ROWS, TASK_ANCHORS, ZONES_AT_ONCE = 1024, 2048, 4096
#: The curve runs through so many dimensions of the vectors, each cut into 2^CURVE_BITS parts.
CURVE_DIMENSIONS, CURVE_BITS = 12, 5

_ORDER = ["length", "label", "curve", "vec_id"]
_ZONES = "file string, part int, length int, label_low long, label_high long, low array<double>, high array<double>"
_FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell (a row of coordinates below 2^bits) along a Hilbert curve."""
    axes = cells.T.astype(np.int64).copy()
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for axis in axes:  # turn and mirror the smaller cubes inside each cube
            mirrored = (axis >> bit) & 1 == 1
            swapped = np.where(mirrored, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(mirrored, low, swapped)
            axis ^= swapped
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turned = np.zeros(axes.shape[1], np.int64)
    for bit in range(1, bits):
        turned ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= turned
    keys = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (axis >> bit) & 1
    return keys


def _points(column: pa.Array, length: int) -> np.ndarray:
    """Vectors as rows of whole numbers: 256 times each component, rounded down."""
    return np.floor(256 * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(len(column), length)


def _curve(points: np.ndarray) -> np.ndarray:
    """Keys by direction: components are set in relation to the usual one of the vector."""
    if not points.shape[1]:
        return np.zeros(len(points), np.int64)
    chosen = np.unique(np.linspace(0, points.shape[1] - 1, CURVE_DIMENSIONS).astype(int))
    usual = np.sqrt((points**2).mean(axis=1, keepdims=True))
    parts = 1 << CURVE_BITS
    return hilbert_keys(np.clip((points[:, chosen] / np.maximum(usual, 1) + 3) / 6 * parts, 0, parts - 1).astype(np.int64), CURVE_BITS)


def _add_curve(batches):
    for batch in batches:
        lengths, keys = batch.column("length").to_numpy(), np.zeros(batch.num_rows, np.int64)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            keys[own] = _curve(_points(batch.column("embedding").take(pa.array(own)), int(length)))
        yield batch.append_column("curve", pa.array(keys))


def _write_blocks(folder: str, block_rows: int):
    """Writes a task's rows as Parquet row groups and returns their zones."""

    def run(batches):
        system, path = open_folder(folder)
        name, left, file, zones = unique_name("vectors", ".parquet"), None, None, []

        def write(block: pa.Table):
            nonlocal file
            block = block.sort_by("vec_id")
            length, labels = block["length"][0].as_py(), block["label"].to_numpy()
            points = _points(block["embedding"].combine_chunks(), length)
            file = file or pq.ParquetWriter(f"{path}/{name}", block.schema, filesystem=system)
            file.write_table(block, row_group_size=len(block))
            zones.append((name, len(zones), length, int(labels.min()), int(labels.max()), points.min(axis=0), points.max(axis=0)))

        for batch in batches:
            rows = pa.Table.from_batches([batch.select(["vec_id", "label", "length", "embedding"])])
            left = pa.concat_tables([left, rows]) if left else rows
            while len(left):
                lengths = left["length"].slice(0, block_rows).to_numpy()
                own = int(np.count_nonzero(lengths == lengths[0]))  # rows come by length
                if own == len(left) < block_rows:
                    break  # more of the block may follow
                write(left.slice(0, own))
                left = left.slice(own)
        if left:
            write(left)
        if file:
            file.close()
        types = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64())]
        columns = list(zip(*zones)) or [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in _ZONES.split(", ")])

    return run


class BlockSearch:
    """Searches all blocks for a few anchors of one length."""

    def __init__(self, folder: str, zones: str, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        self.system, self.folder = open_folder(folder)
        zone_system, zone_path = open_folder(zones)
        self.zones = ds.dataset(zone_path, filesystem=zone_system, format="parquet")
        self.ids, self.labels, self.points = ids, labels, points
        self._open = lru_cache(16)(lambda name: pq.ParquetFile(f"{self.folder}/{name}", filesystem=self.system))
        self.blocks_read = 0

    def best(self, low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best vectors in each of the anchors' windows ``low``
        to ``high`` (a row for each anchor), -inf and -1 where there are fewer. Vectors have
        the anchor's label, or another; ties go to the smaller id."""
        scores, found = np.full((*low.shape, k), -np.inf), np.full((*low.shape, k), -1)
        above, below = np.maximum(self.points, 0), np.minimum(self.points, 0)
        length = self.points.shape[1]
        for zones in self.zones.to_batches(filter=ds.field("length") == length, batch_size=ZONES_AT_ONCE):
            least, most = (zones.column(c).flatten().to_numpy().reshape(zones.num_rows, length) for c in ("low", "high"))
            upper, lower = most @ above.T + least @ below.T, least @ above.T + most @ below.T
            first, last = (zones.column(c).to_numpy()[:, None] for c in ("label_low", "label_high"))
            fits = (first <= self.labels) & (self.labels <= last) if same_label else (first != self.labels) | (last != self.labels)
            for z in np.argsort(-upper.max(axis=1, initial=-np.inf), kind="stable"):
                wanted = fits[z][:, None] & (lower[z][:, None] <= high) & (upper[z][:, None] >= np.maximum(low, scores[:, :, -1]))
                anchors = np.flatnonzero(wanted.any(axis=1))
                if len(anchors):
                    self._read(zones.column("file")[z].as_py(), zones.column("part")[z].as_py(), anchors, wanted, low, high, same_label, scores, found)
        return scores, found

    def _read(self, file, part, anchors, wanted, low, high, same_label, scores, found):
        self.blocks_read += 1
        block = self._open(file).read_row_group(part, columns=["vec_id", "label", "embedding"])
        ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        products = self.points[anchors] @ _points(block["embedding"].combine_chunks(), self.points.shape[1]).T
        allowed = ((labels == self.labels[anchors, None]) == same_label) & (ids != self.ids[anchors, None])
        for w in range(low.shape[1]):
            least = np.where(wanted[anchors, w], np.maximum(low[anchors, w], scores[anchors, w, -1]), np.inf)[:, None]
            row, place = np.nonzero(allowed & (products >= least) & (products <= high[anchors, w, None]))
            changed = np.unique(row)
            k = scores.shape[2]
            owner = np.concatenate([np.repeat(changed, k), row])
            score = np.concatenate([scores[anchors[changed], w].ravel(), products[row, place]])
            vec_id = np.concatenate([found[anchors[changed], w].ravel(), ids[place]])
            order = np.lexsort((vec_id, -score, owner))
            starts = np.searchsorted(owner[order], changed)
            top = order[starts[:, None] + np.arange(k)]
            scores[anchors[changed], w], found[anchors[changed], w] = score[top], vec_id[top]


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    one = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("embedding", F.col("label").cast("long").alias("label"))).alias("row"))
    return one.select("vec_id", "row.label", F.size("row.embedding").alias("length"), "row.embedding")


def mine_negatives(vectors: DataFrame, is_anchor: Column, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` may use the
    first two. An anchor's positives are the POSITIVES other vectors of its label with the
    highest scores; each gets the NEGATIVES best vectors of other labels that score no
    more than it does and at least LEAST_PERCENT of it. Scores are inner products of the
    vectors in steps of 1/256, exact below 2^53.

    Rows with a null id, label, vector or component, or with a component that isn't
    finite, take no part. Of rows that repeat an id the one with the smallest vector counts.
    Vectors are compared with those of their own length only. An anchor without positives,
    or without negatives in the windows, has no rows.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors)
    keyed = usable.mapInArrow(_add_curve, usable.withColumn("curve", F.lit(0).cast("long")).schema)
    keyed = materialize(keyed, "vectors")
    folder = new_folder(spark, "vector-blocks")
    blocks = keyed.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
    zone_map = fresh_dir(spark, "zone-map")
    blocks.mapInArrow(_write_blocks(folder, block_rows), _ZONES).write.parquet(zone_map)

    anchors = keyed.where(is_anchor)
    count = anchors.count()
    tasks = max(1, -(-count // TASK_ANCHORS), min(spark.sparkContext.defaultParallelism, count // 32))
    anchors = anchors.repartitionByRange(tasks, *_ORDER).sortWithinPartitions("length")

    def search(batches):
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                for some in np.array_split(rows, -(-len(rows) // TASK_ANCHORS)):
                    own = batch.take(pa.array(some))
                    points = _points(own.column("embedding"), int(length))
                    yield _mine(BlockSearch(folder, zone_map, own.column("vec_id").to_numpy(), own.column("label").to_numpy(), points))

    return anchors.mapInArrow(search, _FOUND)


def _mine(search: BlockSearch) -> pa.RecordBatch:
    everything = np.full((len(search.ids), 1), np.inf)
    scores, positives = (x[:, 0] for x in search.best(-everything, everything, True, POSITIVES))
    low = np.where(positives >= 0, np.ceil(LEAST_PERCENT * scores / 100), np.inf)
    found, negatives = search.best(low, scores, False, NEGATIVES)
    anchor, positive, rank = np.nonzero(np.isfinite(found))
    limit = float(1 << 62)
    columns = [
        search.ids[anchor],
        positives[anchor, positive],
        (rank + 1).astype(np.int32),
        negatives[anchor, positive, rank],
        np.clip(scores[anchor, positive], -limit, limit).astype(np.int64),
        np.clip(found[anchor, positive, rank], -limit, limit).astype(np.int64),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in _FOUND.split(", ")])
