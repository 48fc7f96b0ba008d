"""Nearest neighbours from a permutation index.

Pivots are a few hundred vectors of the table. A vector is represented by its nearest pivots in
order; vectors that see the pivots in a like order are near each other. Each vector is posted, with
the place the pivot has in its order, in the inverted file of every pivot it lists. A query reads the
files of its own pivots and gathers the footrule distance to all vectors posted there. Its
candidates are then reranked by their true distance, until a stretch of them changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incumbency.llm.query_blocks import compare, matrix
from incumbency.session import materialize
from incumbency.sources.tables import read_table

#: Pivots, the bounded sample that the index is fitted on, and how many of them a vector lists.
PIVOTS = 512
LISTED = 128
#: Candidates are reranked in stretches of this share of a block, and ``PATIENCE`` stretches without
#: a new neighbour end the search.
STRETCH = 0.03
PATIENCE = 4
BLOCKS = (1024, 16384)  # queries and rows that are compared in one task


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes, without those that are null, empty, zero or hold null or non-finite numbers."""
    for batch in batches:
        kept, sizes, packed = [], [], []
        for i, v in enumerate(batch.column(1)):
            x = v.values.to_numpy(zero_copy_only=False) if v.is_valid and not v.values.null_count else np.zeros(0)
            if x.any() and np.isfinite(x).all():
                kept.append(i)
                sizes.append(len(x))
                packed.append(x.astype("<f8").tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(kept, pa.int64())), pa.array(sizes, pa.int32()),
                                          pa.array(packed, pa.binary())], ["id", "size", "vector"])


def listed(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector, the nearest first."""
    apart = (pivots * pivots).sum(1) - 2 * (vectors @ pivots.T)
    return np.argsort(apart, axis=1, kind="stable")[:, :LISTED].astype("<i2")


def _index(pivots: dict[int, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, order = np.asarray(batch.column(1)), np.empty(len(batch), object)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                x = np.frombuffer(b"".join(batch.column(2).take(pa.array(at)).to_pylist()), "<f8").reshape(-1, size)
                order[at] = [row.tobytes() for row in listed(x, pivots[int(size)])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(order, pa.binary())],
                                             ["id", "size", "vector", "order"])
    return run


class InvertedFiles:
    """For each pivot the vectors that list it, and the place it has there."""

    def __init__(self, order: np.ndarray) -> None:
        self.rows, self.width = order.shape
        by_pivot = np.argsort(order.ravel(), kind="stable")
        self.vector, self.place = np.divmod(by_pivot, self.width)
        self.ends = np.searchsorted(order.ravel()[by_pivot], np.arange(order.max() + 2))

    def nearest_first(self, order: np.ndarray) -> np.ndarray:
        """All vectors by their footrule distance to a query's order.

        A pivot that only one side lists counts as if it came right after the other's list. Compared
        with no pivot in common, a common one at places p and q takes 2 * (width - max(p, q)) away.
        """
        saved = np.zeros(self.rows, np.int64)
        for place, pivot in enumerate(order):
            if pivot + 1 < len(self.ends):
                file = slice(self.ends[pivot], self.ends[pivot + 1])
                saved[self.vector[file]] += self.width - np.maximum(self.place[file], place)
        return np.argsort(-saved, kind="stable")


def _search(count: int):
    """The nearest ``count`` rows of one block to each query."""
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, vectors = np.asarray(rows["id"]), matrix(rows["vector"], "<f8")
        files = InvertedFiles(matrix(rows["order"], "<i2"))
        stretch = max(8 * count, int(STRETCH * len(ids)))
        out = []
        for query, vector, order in zip(queries["id"].to_pylist(), matrix(queries["vector"], "<f8"),
                                        matrix(queries["order"], "<i2")):
            candidates = files.nearest_first(order)
            candidates = candidates[ids[candidates] != query]
            near, apart, idle = np.zeros(0, np.int64), np.zeros(0), 0
            for at in range(0, len(candidates), stretch):
                new = candidates[at:at + stretch]
                every = np.concatenate([near, new])
                apart = np.concatenate([apart, np.sqrt(((vectors[new] - vector) ** 2).sum(1))])
                best = np.lexsort((every, apart))[:count]
                idle = idle + 1 if np.array_equal(best, np.arange(len(near))) and len(near) == count else 0
                near, apart = every[best], apart[best]
                if idle == PATIENCE:
                    break
            out.append((np.full(len(near), query), ids[near], apart))
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*out)))))
    return run


def nearest(vectors: DataFrame, every: int = 100, count: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """Rows (query_id, rank, vec_id, score): for each row whose id is divisible by ``every``, the
    ``count`` rows found nearest to it, itself left out, by Euclidean distance (``score``).

    All rows are indexed; the search is approximate in which rows it reranks. Equal distances go by
    smaller id. Where fewer than ``count`` others exist, all are returned. Rows without an id take no
    part, nor do vectors that are null, empty or zero or hold null or non-finite numbers. Vectors of
    different length are not compared.
    """
    rows = materialize(vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast(
        "array<double>").alias("v")).filter("id is not null").mapInArrow(_usable, "id long, size int, vector binary"))
    chance = Window.partitionBy("size").orderBy(F.xxhash64("id"), "vector")
    sample = rows.withColumn("n", F.row_number().over(chance)).filter(F.col("n") <= PIVOTS)
    pivots = {int(size): np.frombuffer(b"".join(part["vector"]), "<f8").reshape(len(part), -1)
              for size, part in sample.select("size", "vector").toPandas().groupby("size")}
    index = materialize(rows.mapInArrow(_index(pivots), "id long, size int, vector binary, order binary"))
    found = compare(index.filter(F.col("id") % every == 0), index, ["size"],
                    "query_id long, vec_id long, score double", _search(count), BLOCKS)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest(read_table(spark, data_dir, "embeddings"))
