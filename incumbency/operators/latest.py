"""Newest version per key.

A ``row_number() = 1`` filter over the key: Spark plans a partial group limit before the
shuffle, so each map task ships at most one row per key even when one key has many
versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column],
                   tie_columns: list[str] | None = None) -> DataFrame:
    """Keep the first row of each key under ``order``.

    Ties under ``order`` resolve by a hash of ``tie_columns``, the same way on every run. By
    default these are all columns; a short list lets scans skip the columns that a query does
    not use.
    """
    tie = F.xxhash64(*[F.col(c) for c in tie_columns or df.columns])
    w = Window.partitionBy(*keys).orderBy(*order, tie.desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
