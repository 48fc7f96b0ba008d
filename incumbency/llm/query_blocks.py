"""Comparing a set of queries with every row of a table, block against block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def compare(queries: DataFrame, rows: DataFrame, keys: list[str], schema: str,
            task: Callable[[pa.Table, pa.Table], pa.Table], sizes: tuple[int, int]) -> DataFrame:
    """``task(queries, rows)`` for each pair of blocks whose ``keys`` are equal.

    Both tables need a column ``id``. Each query meets each row of its keys exactly once. Blocks
    hold some ``sizes`` queries and rows however many share the keys, so a task's memory doesn't
    grow with the data. Rows whose keys no query has are not sent.
    """
    def parts(df: DataFrame, block: int, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / block).alias(name))

    queries = queries.toDF(*queries.columns)  # may be rows of the same table
    blocks = parts(queries, sizes[0], "_qs").join(parts(rows, sizes[1], "_rs"), keys)
    own = F.xxhash64("id")
    left = queries.join(blocks, keys).withColumn("_q", F.pmod(own, F.col("_qs"))).withColumn(
        "_r", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_rs") - 1)))
    right = rows.join(blocks, keys).withColumn("_r", F.pmod(own, F.col("_rs"))).withColumn(
        "_q", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_qs") - 1)))
    nothing = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def both(some: pa.Table, others: pa.Table) -> pa.Table:  # a block can be empty
        return task(some, others) if len(some) and len(others) else nothing

    pair = [*keys, "_q", "_r"]
    return left.drop("_qs", "_rs").groupBy(*pair).cogroup(right.drop("_qs", "_rs").groupBy(*pair)).applyInArrow(
        both, schema)


def matrix(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Rows of equally long binaries as a matrix."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), dtype).reshape(len(values), -1)
