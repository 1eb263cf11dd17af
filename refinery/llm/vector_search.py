"""Nearest vectors by counting collisions on many single projections.

The vectors are divided into blocks that fit one task. A block keeps, for each of many random
directions, its vectors sorted by their place along that direction. A query opens a window around
its own place in every one of these arrays: vectors close to it fall into most windows, others into
fewer. Those in enough windows are verified by their true distance. The windows widen until a vector
as near as the last of the neighbours found so far would have been in enough of them with the chance
``RECALL``; where windows find too little, all vectors of the block are verified in the end.

Queries go to every block, and their best neighbours of all blocks are ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from refinery.sources.tables import table_path

BLOCK_ROWS = 1 << 14
PROJECTIONS = 64
COLLISIONS = 32
RECALL = 0.9


def window_factor(projections: int = PROJECTIONS, collisions: int = COLLISIONS, recall: float = RECALL) -> float:
    """Half a window's width for neighbours at distance 1.

    Along a random direction they lie a normally distributed step away; with the chance ``recall`` enough of
    the steps must be shorter than this.
    """
    enough = lambda p: sum(comb(projections, i) * p**i * (1 - p) ** (projections - i) for i in range(collisions, projections + 1))
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if enough(middle) < recall else (low, middle)
    return NormalDist().inv_cdf((1 + low) / 2)


class Block:
    """Vectors of one length with their sorted projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.squares = np.einsum("ij,ij->i", vectors, vectors)
        self.directions = np.random.default_rng(7).standard_normal((vectors.shape[1], PROJECTIONS))
        places = (vectors @ self.directions).T
        self.order = np.argsort(places, axis=1).astype(np.int32)
        self.sorted = np.take_along_axis(places, self.order, axis=1)
        self.factor = window_factor()
        # The first window suits some of the block's own vectors.
        known = [np.partition(self.distances(np.arange(len(ids)), v), min(k, len(ids) - 1))[min(k, len(ids) - 1)] for v in vectors[:16]]
        self.half_width = self.factor * float(np.mean(known))

    def distances(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))

    def colliding(self, places: np.ndarray, half_width: float) -> np.ndarray:
        """Vectors that lie in enough windows."""
        windows = []
        for line, order, place in zip(self.sorted, self.order, places, strict=True):
            windows.append(order[line.searchsorted(place - half_width) : line.searchsorted(place + half_width, "right")])
        return np.flatnonzero(np.bincount(np.concatenate(windows), minlength=len(self.ids)) >= COLLISIONS)

    def nearest(self, own_id: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors with other ids, ties to the smaller id."""
        places, half_width = query @ self.directions, self.half_width
        reach = np.abs(self.sorted[:, [0, -1]] - places[:, None]).max()
        while True:
            everything = not 0 < half_width < reach
            rows = np.arange(len(self.ids)) if everything else self.colliding(places, half_width)
            rows = rows[self.ids[rows] != own_id]
            if len(rows) > self.k:
                # Rounding can only matter among those that are this close to the last neighbour.
                rough = self.squares[rows] - 2 * (self.vectors[rows] @ query)
                last = np.partition(rough, self.k - 1)[self.k - 1]
                rows = rows[rough <= last + 1e-9 * (abs(last) + query @ query)]
            distances = self.distances(rows, query)
            best = np.lexsort((self.ids[rows], distances))[: self.k]
            if everything or len(best) == self.k and self.factor * distances[best[-1]] <= half_width:
                return self.ids[rows[best]], distances[best]
            half_width = self.factor * distances[best[-1]] * (1 + 1e-9) if len(best) == self.k else 2 * half_width


def search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Neighbours within one block; its vectors come first, then the queries."""
    held: dict[int, list] = {}
    blocks: dict[int, Block] = {}
    for b in batches:
        ids, asks = b.column(0).to_numpy(), b.column(2).to_numpy(zero_copy_only=False)
        sizes = np.diff(b.column(1).offsets.to_numpy())
        flat, starts = b.column(1).flatten().to_numpy(), np.cumsum(sizes) - sizes
        for size in np.unique(sizes[~asks]):
            rows = np.flatnonzero(~asks & (sizes == size))
            held.setdefault(int(size), []).append((ids[rows], flat[starts[rows][:, None] + np.arange(size)]))
        found = []
        for i in np.flatnonzero(asks):
            size = int(sizes[i])
            if size in held:
                blocks[size] = Block(*(np.concatenate(x) for x in zip(*held.pop(size), strict=True)), k)
            if size in blocks:
                near, distances = blocks[size].nearest(ids[i], flat[starts[i] : starts[i] + size])
                found.append((np.full(len(near), ids[i]), near, distances))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the nearest vectors of each row for which ``queries`` is true.

    ``score`` is the Euclidean distance in double precision. Only vectors of equal length are compared. Vectors that
    are null or zero, or hold a null or a number that is not finite, take no part, nor do rows without an id. Ids are
    whole numbers; of rows with the same id, the one with the smallest vector counts. With ``k`` or fewer candidates
    all of them are returned; an empty table gives no rows.
    """
    vector = F.col("vector")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable).groupBy("id").agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks"))
    n_blocks = -(-vectors.count() // BLOCK_ROWS) or 1
    own = F.struct(F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias("block"), F.lit(False).alias("asks"))
    everywhere = F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), lambda i: F.struct(i.alias("block"), F.lit(True).alias("asks")))
    sent = rows.select("id", "vector", F.explode(F.when(F.col("asks"), F.concat(F.array(own), everywhere)).otherwise(F.array(own))).alias("to"))
    sent = sent.select("id", "vector", "to.*").repartitionById(n_blocks, "block").sortWithinPartitions("asks")
    found = sent.select("id", "vector", "asks").mapInArrow(lambda batches: search(batches, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest of all embeddings for every hundredth one."""
    return nearest_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")), F.col("vec_id") % 100 == 0)
