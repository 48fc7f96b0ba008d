"""Hard negatives by Four-Russians scoring.

Components become integers. For every group of eight dimensions, the sums of all 256 subsets of an
anchor's values are computed once. A candidate is stored as bit planes: one byte per plane and group
says which of the eight values have that bit set. The byte is an index into the table of subset sums,
so the inner product of anchor and candidate is a sum of looked-up numbers, shifted by plane.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incumbency.llm.query_blocks import compare, matrix
from incumbency.session import materialize

MOST_BITS = 28  # of a component, its sign included: scores fit in 64 bits
BLOCKS = (1024, 8192)  # anchors and candidates that are compared in one task
ANCHOR_TILE = 128
NONE = np.iinfo(np.int64).min
SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def _fixed_point(scale: float):
    schema = pa.schema([("id", pa.int64()), ("label", pa.int64()), ("size", pa.int32()),
                        ("bits", pa.int32()), ("fixed", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, bits, fixed = [], [], [], []
            for i, v in enumerate(batch.column(2)):
                if not v.is_valid or v.values.null_count:
                    continue
                x = np.floor(scale * v.values.to_numpy(zero_copy_only=False).astype(np.float64))
                # also false for numbers that are not finite
                if not (np.abs(x) < 1 << MOST_BITS - 1).all():
                    continue
                x = x.astype("<i4")
                kept.append(i)
                sizes.append(len(x))
                bits.append(1 + max([0, *(int(e).bit_length() for e in (x.max(initial=0), ~x.min(initial=0)))]))
                fixed.append(x.tobytes())
            rows = batch.take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(sizes, pa.int32()),
                                              pa.array(bits, pa.int32()), pa.array(fixed, pa.binary())], schema=schema)
    return run


def planes(fixed: np.ndarray, bits: int) -> np.ndarray:
    """Bytes (rows, planes, groups of eight dimensions), the plane of the sign first."""
    places = np.arange(bits - 1, -1, -1)
    return np.packbits((fixed[:, None, :] >> places[:, None] & 1).astype(np.uint8), axis=2)


def _bit_planes(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [planes(np.frombuffer(x, "<i4")[None], bits).tobytes() for x in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(out, pa.binary())],
                                             ["id", "label", "size", "planes"])
    return run


def table_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products (candidates, anchors) of integer vectors and bit planes."""
    n, bits, groups = candidates.shape
    largest = int(np.abs(anchors).max(initial=0)) * anchors.shape[1] << bits
    padded = np.zeros((len(anchors), groups * 8), np.int32 if largest < 1 << 31 else np.int64)
    padded[:, :anchors.shape[1]] = anchors
    tables = [SUBSETS.astype(padded.dtype) @ padded[:, 8 * g:8 * g + 8].T for g in range(groups)]
    total = np.zeros((n, len(anchors)), padded.dtype)
    for plane in range(bits):
        total <<= 1
        for g, table in enumerate(tables):
            found = table[candidates[:, plane, g]]
            total = total - found if plane == 0 else np.add(total, found, out=total)
    return total


def _tiles(anchors: pa.Table, rows: pa.Table, bits: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Scores (anchors, rows) of some anchors at a time; an anchor's own row scores ``NONE``."""
    fixed, size = matrix(anchors["fixed"], "<i4"), anchors["size"][0].as_py()
    # an empty vector has no groups, and every product with it is 0
    packed = matrix(rows["planes"], "u1").reshape(len(rows), bits, -(-size // 8)) if size else np.zeros((len(rows), bits, 0), np.uint8)
    own, ids = np.asarray(anchors["id"]), np.asarray(rows["id"])
    for at in range(0, len(own), ANCHOR_TILE):
        tile = slice(at, at + ANCHOR_TILE)
        scores = np.ascontiguousarray(table_scores(fixed[tile], packed).T, dtype=np.int64)
        scores[own[tile, None] == ids] = NONE
        yield tile, scores


def _best(scores: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, column, score) of the ``count`` highest scores of each row; the first of equal ones
    comes first. Changes ``scores``."""
    rows = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        column = scores.argmax(1)
        score = scores[rows, column]
        found = score != NONE
        yield rows[found], column[found], score[found]
        scores[rows, column] = NONE


def _positives(bits: int, count: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        out = [(np.asarray(anchors["id"])[tile][a], np.asarray(rows["id"])[b], score)
               for tile, scores in _tiles(anchors, rows, bits) for a, b, score in _best(scores, count)]
        return pa.table(dict(zip(["anchor_id", "positive_id", "positive_score"], map(np.concatenate, zip(*out)))))
    return run


def _negatives(bits: int, count: int, low: int, high: int):
    """Per anchor and positive the best rows of other labels in the wanted range of scores."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, labels = np.asarray(rows["id"]), np.asarray(rows["label"])
        own, own_label = np.asarray(anchors["id"]), np.asarray(anchors["label"])
        positives = anchors["positives"].to_pylist()
        out = [tuple(np.zeros(0, np.int64) for _ in range(5))]
        for tile, scores in _tiles(anchors, rows, bits):
            other = (own_label[tile, None] != labels) & (scores != NONE)
            here = positives[tile]
            for k in range(max(map(len, here))):
                has = np.array([i for i, p in enumerate(here) if len(p) > k])
                positive = np.array([here[i][k]["positive_id"] for i in has])
                score = np.array([here[i][k]["positive_score"] for i in has])
                # whole numbers: low * p <= 100 * n <= high * p
                least, most = -(-low * score // 100), high * score // 100
                near = scores[has]
                near[~(other[has] & (near >= least[:, None]) & (near <= most[:, None]))] = NONE
                out += [(own[tile][has[a]], positive[a], ids[b], score[a], s) for a, b, s in _best(near, count)]
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pa.table(dict(zip(names, map(np.concatenate, zip(*out)))))
    return run


def _first(found: DataFrame, group: list[str], score: str, row: str, count: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: float = 256.0, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows whose id is divisible by ``every``. A score is the inner product of the
    components as ``floor(scale * x)``. An anchor's positives are its ``positives`` best rows of the
    same label; for each, the ``negatives`` best rows of other labels that score ``low`` to ``high``
    percent of it are returned, ``rank`` 1 the best. Equal scores go by smaller id.

    Rows without an id or a label take no part, nor do null vectors and those with a null, a
    non-finite number or one of 2^27 steps or more. Zero vectors do. Only vectors of one length are
    compared. Anchors without positives, and positives without negatives in range, give no rows.
    """
    rows = materialize(vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
        F.col(vector_col).cast("array<double>").alias("v")).filter("id is not null and label is not null").mapInArrow(
        _fixed_point(scale), "id long, label long, size int, bits int, fixed binary"))
    bits = rows.agg(F.max("bits")).first()[0] or 1
    anchors = rows.filter(F.col("id") % every == 0).drop("bits")
    candidates = materialize(rows.select("id", "label", "size", "fixed").mapInArrow(
        _bit_planes(bits), "id long, label long, size int, planes binary"))

    found = compare(anchors, candidates, ["size", "label"], "anchor_id long, positive_id long, positive_score long",
                    _positives(bits, positives), BLOCKS)
    best = _first(found, ["anchor_id"], "positive_score", "positive_id", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))  # at most ``positives``
    anchors = materialize(anchors.join(best, F.col("id") == F.col("anchor_id")).drop("anchor_id"))
    found = compare(anchors, candidates, ["size"], "anchor_id long, positive_id long, negative_id long, "
                    "positive_score long, negative_score long", _negatives(bits, negatives, low, high), BLOCKS)
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
