"""Approximate nearest neighbours by counting collisions of single projections.

Vectors are projected on PROJECTIONS random lines, and each line's values are sorted. A
search opens a window around the query on every line and widens all of them together
step by step. A vector that lies in enough windows is verified, that is, its exact
distance is computed. The search ends when the windows fit a radius within which there
are already enough verified vectors: a vector within that radius lies in a window with
probability 0.83, so it is missed with a probability of about one in two hundred.

Queries and vectors meet in blocks: every block of vectors is searched for every block of
queries in a task of its own, and the blocks' nearest are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapstar.sources.storage import materialize

PROJECTIONS = 60
COLLISIONS = 42
#: Width of the windows for radius 1, and how much they grow from step to step.
WIDTH, GROWTH = 2.72, 1.15
BLOCK_VECTORS, BLOCK_QUERIES = 16_000, 1_000
MOST_TASKS = 50_000


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` nearest vectors other
    than itself by Euclidean distance, ties to the smaller vec_id.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored. Rows without
    an id, and vectors that are null, zero or have null or non-finite components, take no
    part. Of rows that repeat an id the one with the smallest vector counts. Vectors are
    compared with those of their own length only.
    """
    vectors, queries = (materialize(_usable(t), name) for t, name in ((vectors, "vectors"), (queries, "queries")))
    blocks, query_blocks = -(-vectors.count() // BLOCK_VECTORS) or 1, -(-queries.count() // BLOCK_QUERIES) or 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    query_block = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("query_block")
    vectors = vectors.select("vec_id", "embedding", "length", block, _every(query_blocks).alias("query_block"))
    queries = queries.select("vec_id", "embedding", "length", _every(blocks).alias("block"), query_block)
    cell = ["length", "block", "query_block"]
    tasks = min(blocks * query_blocks, MOST_TASKS)  # by number, or small blocks would share a task
    vectors, queries = vectors.repartition(tasks, *cell), queries.repartition(tasks, *cell)

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        index = CollisionIndex(own["vec_id"].to_numpy(), _matrix(own)) if len(own) and len(asked) else None
        found = [(q, *hit) for q, point in zip(asked["vec_id"].to_pylist(), _matrix(asked)) for hit in index.search(q, point, k)] if index else []
        columns = list(zip(*found)) or [[], [], []]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["query_id", "vec_id", "score"])

    found = vectors.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_hundredths(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))


def _every(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _usable(table: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    table = table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return table.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("length", F.size("embedding"))


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False) if len(table) else np.zeros(0)
    return flat.astype(np.float64).reshape(len(table), -1)


class CollisionIndex:
    """The vectors of one block, sorted along each of the random lines."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points, self.squares = ids, points, (points**2).sum(axis=1)
        self.lines = np.random.default_rng(points.shape[1]).standard_normal((points.shape[1], PROJECTIONS))
        values = (points @ self.lines).T
        self.order = np.argsort(values, axis=1)
        self.values = np.take_along_axis(values, self.order, axis=1)
        self.first_radius = self._usual_distance()

    def _usual_distance(self) -> float:
        """How far a vector's nearest other is, by the median of a few vectors. Searches
        begin with this radius; a larger or smaller one changes their cost only."""
        some = self.points[:: max(1, len(self.points) // 16)]
        squares = self.squares + (some**2).sum(axis=1)[:, None] - 2 * some @ self.points.T
        apart = np.where(squares > 1e-9 * self.squares, squares, np.inf).min(axis=1)
        apart = apart[np.isfinite(apart)]
        return float(np.sqrt(np.median(apart))) if len(apart) else 1e-9

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, float]]:
        """Ids and distances of the nearest vectors, nearest first."""
        at, radius = query @ self.lines, self.first_radius
        low, high = self._windows(at, radius)
        hits, open_ = self._count(low, high), self.ids != query_id
        found_ids, found = np.zeros(0, np.int64), np.zeros(0)
        while True:
            fresh = np.flatnonzero(open_ & (hits >= COLLISIONS))
            open_[fresh] = False
            fresh = self._closest(fresh, query, k)
            distances = np.sqrt(((self.points[fresh] - query) ** 2).sum(axis=1))
            found_ids, found = np.append(found_ids, self.ids[fresh]), np.append(found, distances)
            best = np.lexsort((found_ids, found))[:k]
            found_ids, found = found_ids[best], found[best]
            if len(found) == k and found[-1] <= radius or not open_.any():
                return list(zip(found_ids.tolist(), found.tolist()))
            radius *= GROWTH
            lower, upper = self._windows(at, radius)
            entered = [part for o, a, b, c, d in zip(self.order, lower, low, high, upper) for part in (o[a:b], o[c:d])]
            hits += np.bincount(np.concatenate(entered), minlength=len(hits))
            low, high = lower, upper

    def _windows(self, at: np.ndarray, radius: float) -> tuple[list[int], list[int]]:
        half = radius * WIDTH / 2
        low = [int(v.searchsorted(x)) for v, x in zip(self.values, at - half)]
        return low, [int(v.searchsorted(x, "right")) for v, x in zip(self.values, at + half)]

    def _count(self, low: list[int], high: list[int]) -> np.ndarray:
        """In how many windows each vector lies. Of a window that holds most vectors, those
        outside are counted."""
        size, inside, outside, wide = len(self.ids), [self.order[0][:0]], [self.order[0][:0]], 0
        for o, a, b in zip(self.order, low, high):
            if 2 * (b - a) > size:
                wide += 1
                outside += [o[:a], o[b:]]
            else:
                inside.append(o[a:b])
        return wide + np.bincount(np.concatenate(inside), minlength=size) - np.bincount(np.concatenate(outside), minlength=size)

    def _closest(self, rows: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
        """The rows that can be among the ``k`` nearest; leaves a margin for rounding."""
        if len(rows) <= k:
            return rows
        squares = self.squares[rows] - self.points[rows] @ (2 * query)
        margin = 1e-9 * (self.squares[rows] + query @ query)
        return rows[~(squares - margin > np.partition(squares + margin, k - 1)[k - 1])]
