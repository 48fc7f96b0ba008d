"""Near duplicates of embeddings by an epsilon grid order join.

Vectors of a label are projected on their leading principal axes and sorted by the grid cells
(as wide as the largest distance of a link) they fall into. The sorted sequence is cut into
blocks. Starting from whole sequences, pairs of intervals are split again and again, and a pair
whose bounding boxes are farther apart than a link can reach is dropped. Only the pairs of
blocks that are left are compared, each as one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incumbency.llm.near_dedup import roots
from incumbency.operators.components import connected_components
from incumbency.session import materialize
from incumbency.sources.tables import read_table

AXES = 6
BLOCK = 1024
SPLIT = 8


def _floats(vectors: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), "<f4").reshape(-1, size).astype(np.float64)


def units(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(1))[:, None]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes; null where a vector is null, zero or has null or non-finite parts."""
    for batch in batches:
        out = []
        for v in batch.column(2):
            x = None if not v.is_valid else v.values.to_numpy(zero_copy_only=False).astype("<f4")
            usable = x is not None and len(x) and v.values.null_count == 0 and np.isfinite(x).all()
            out.append(x.tobytes() if usable and x.any() else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.binary())],
                                         ["id", "label", "vector"])


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        lengths = np.asarray(pa.compute.binary_length(batch.column(0))) // 4
        for size in np.unique(lengths):
            x = units(_floats(batch.column(0).filter(pa.array(lengths == size)), int(size)))
            x = np.hstack([x, np.ones((len(x), 1))])  # the last row and column hold sums and count
            sums[int(size)] = sums.get(int(size), 0) + x.T @ x
    for size, m in sums.items():
        i, j = np.indices(m.shape)
        yield pa.RecordBatch.from_pydict({"size": np.full(m.size, size, np.int32), "i": i.ravel().astype(np.int32),
                                          "j": j.ravel().astype(np.int32), "value": m.ravel()})


def principal_axes(classes: DataFrame) -> dict[int, np.ndarray]:
    """The leading axes per vector length, from the moments of all vectors."""
    sums = classes.select("vector").mapInArrow(_moments, "size int, i int, j int, value double").groupBy(
        "size", "i", "j").agg(F.sum("value").alias("value")).toPandas()
    axes = {}
    for size, part in sums.groupby("size"):
        m = np.zeros((size + 1, size + 1))
        m[part["i"], part["j"]] = part["value"]
        mean = m[-1, :-1] / m[-1, -1]
        _, vectors = np.linalg.eigh(m[:-1, :-1] / m[-1, -1] - np.outer(mean, mean))
        axes[int(size)] = vectors[:, ::-1][:, :AXES]
    return axes


def _cells(axes: dict[int, np.ndarray], reach: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(pa.compute.binary_length(batch.column(3))) // 4
            place: list = [None] * len(batch)
            for size in np.unique(lengths):
                at = np.flatnonzero(lengths == size)
                x = units(_floats(batch.column(3).take(pa.array(at)), int(size))) @ axes[int(size)]
                for i, row in zip(at, x):
                    place[i] = row
            cells = [np.floor(p / reach).astype(np.int32) for p in place]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lengths, pa.int32()), pa.array(place, pa.list_(pa.float64())),
                 pa.array(cells, pa.list_(pa.int32()))],
                ["class", "label", "copies", "vector", "size", "place", "cell"])
    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of consecutive vectors of one label and length, with their bounding boxes."""
    number, held = TaskContext.get().partitionId() << 33, []

    def block() -> pa.RecordBatch:
        nonlocal number
        number += 1
        places = np.array([r["place"] for r in held])
        row = {"block": number, "label": held[0]["label"], "size": held[0]["size"],
               "low": places.min(0).tolist(), "high": places.max(0).tolist(),
               "classes": [r["class"] for r in held], "copies": [r["copies"] for r in held],
               "vectors": b"".join(r["vector"] for r in held)}
        held.clear()
        return pa.RecordBatch.from_pylist([row], schema=pa.schema([
            ("block", pa.int64()), ("label", pa.int64()), ("size", pa.int32()), ("low", pa.list_(pa.float64())),
            ("high", pa.list_(pa.float64())), ("classes", pa.list_(pa.int64())),
            ("copies", pa.list_(pa.int64())), ("vectors", pa.binary())]))

    for batch in batches:
        for row in batch.to_pylist():
            if held and (len(held) == BLOCK or (held[0]["label"], held[0]["size"]) != (row["label"], row["size"])):
                yield block()
            held.append(row)
    if held:
        yield block()


def _near_blocks(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs (a, b) of blocks whose boxes a link can span, by splitting pairs of intervals."""
    group = ["label", "size"]
    order = F.row_number().over(Window.partitionBy(*group).orderBy("low", "block")) - 1
    boxes = materialize(blocks.select(*group, "block", "low", "high", order.cast("bigint").alias("n")))
    top, most = 0, boxes.agg(F.max("n")).first()[0] or 0
    while most >= SPLIT ** top:
        top += 1

    def level(k: int) -> DataFrame:
        sides = [f(F.get(side, F.lit(i))).alias(f"{side}{i}")
                 for i in range(AXES) for f, side in ((F.min, "low"), (F.max, "high"))]
        return boxes.groupBy(*group, F.floor(F.col("n") / SPLIT ** k).alias("n")).agg(
            F.min("block").alias("block"), *sides)

    pairs = boxes.select(*group, F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b")).distinct()
    for k in range(top - 1, -1, -1):
        children = F.sequence(F.lit(0), F.lit(SPLIT - 1))
        split = pairs.withColumn("i", F.explode(children)).withColumn("j", F.explode(children)).select(
            *group, (F.col("a") * SPLIT + F.col("i")).alias("a"), (F.col("b") * SPLIT + F.col("j")).alias("b")
        ).filter("a <= b")
        box = level(k)
        left = box.select(*group, F.col("n").alias("a"), F.struct("*").alias("x"))
        right = box.select(*group, F.col("n").alias("b"), F.struct("*").alias("y"))
        apart = sum((F.pow(F.greatest(F.col(f"x.low{i}") - F.col(f"y.high{i}"), F.col(f"y.low{i}")
                                      - F.col(f"x.high{i}"), F.lit(0.0)), 2) for i in range(1, AXES)),
                    F.pow(F.greatest(F.col("x.low0") - F.col("y.high0"), F.col("y.low0") - F.col("x.high0"),
                                     F.lit(0.0)), 2))
        near = F.coalesce(apart <= reach * reach, F.lit(True))  # short vectors have fewer axes
        pairs = materialize(split.join(left, [*group, "a"]).join(right, [*group, "b"]).filter(near).select(
            *group, "a", "b", F.col("x.block").alias("block_a"), F.col("y.block").alias("block_b")))
    return pairs.select(F.col("block_a").alias("a"), F.col("block_b").alias("b")) if top else boxes.select(
        F.col("block").alias("a"), F.col("block").alias("b"))


def _compare(threshold: float):
    """Per class of two blocks: the vectors linked to it there, and a class of its component."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        parts = [units(np.frombuffer(r["vectors"], "<f4").reshape(-1, r["size"]).astype(np.float64)) for r in rows]
        classes = np.concatenate([r["classes"] for r in rows])
        copies = np.concatenate([r["copies"] for r in rows])
        split, last = len(parts[0]), parts[-1]
        linked = parts[0] @ last.T >= threshold
        if len(rows) == 1:
            np.fill_diagonal(linked, False)
            links, (a, b) = linked @ copies, np.nonzero(np.triu(linked))
        else:
            links = np.concatenate([linked @ copies[split:], copies[:split] @ linked])
            a, b = np.nonzero(linked)
            b = b + split
        found = np.flatnonzero(links)
        return pa.table({"class": classes[found], "links": links[found].astype(np.int64),
                         "root": classes[roots(len(classes), a, b)[found]]})
    return run


def linked_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per row of ``vectors``: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked when their labels are equal and not null and their cosine is at least
    ``threshold`` (above 0). Vectors that are null, empty or zero, or hold null or non-finite
    numbers, have no links; neither have vectors of different length with each other. Equal vectors
    are compared once and counted as often as they come. An empty table gives an empty result.
    """
    reach = float(np.sqrt(2 - 2 * threshold)) * (1 + 1e-9)
    rows = materialize(vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
        F.col(vector_col).cast("array<float>").alias("v")).mapInArrow(_packed, "id long, label long, vector binary"))
    classes = materialize(rows.filter("vector is not null and label is not null").groupBy("label", "vector").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("least"))
        .withColumn("class", F.monotonically_increasing_id()))
    axes = principal_axes(classes)
    placed = classes.select("class", "label", "copies", "vector").mapInArrow(
        _cells(axes, reach), "class long, label long, copies long, vector binary, size int, "
                             "place array<double>, cell array<int>")
    sequence = placed.repartitionByRange("label", "size", "cell", "place").sortWithinPartitions(
        "label", "size", "cell", "place")
    blocks = materialize(sequence.mapInArrow(
        _blocks, "block long, label long, size int, low array<double>, high array<double>, "
                 "classes array<long>, copies array<long>, vectors binary"))
    pairs = _near_blocks(blocks, reach)
    ends = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    found = materialize(ends.join(blocks, "block").select(
        "a", "b", "size", "classes", "copies", "vectors").groupBy("a", "b").applyInArrow(
        _compare(threshold), "class long, links long, root long"))

    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    chained = connected_components(found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    known = materialize(classes.select("class", "label", "vector", "copies", "least").join(links, "class", "left").join(
        chained, F.col("class") == F.col("node"), "left").withColumn("component", F.coalesce("component", "class")))
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    named = known.join(least, "component").select(
        F.col("label").alias("l"), F.col("vector").alias("v"), "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "id")
    return rows.join(named, (F.col("label") == F.col("l")) & (F.col("vector") == F.col("v")), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings nearly repeat others of their label, and the one that stays per group."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
