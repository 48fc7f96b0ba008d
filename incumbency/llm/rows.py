"""Taking the decisions of a report back to the rows they were made for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_KEY = "_text_key"


def text_key(col: str = "text"):
    """64-bit key of a text; with the document's id it finds a row again."""
    return F.xxhash64(F.coalesce(F.col(col), F.lit("")))


def without(docs: DataFrame, report: DataFrame, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``report`` (id, ``_text_key``, ``kept``) drops.

    Columns stay as they are. Where a kept row and a dropped row share both id and text, one
    of the rows stays.
    """
    report = report.select(F.col(id_col).alias("_id"), F.col(TEXT_KEY).alias("_key"), "kept")
    twins = report.filter("kept").select("_id", "_key", F.lit(True).alias("_one")).distinct()
    marks = report.filter(~F.col("kept")).select("_id", "_key").distinct()
    marks = marks.join(twins.toDF("_twin", "_twin_key", "_one"), F.col("_id").eqNullSafe(F.col("_twin"))
                       & (F.col("_key") == F.col("_twin_key")), "left").select("_id", "_key", "_one")
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                        text_key(text_col).alias("key"))
    same = keyed["id"].eqNullSafe(marks["_id"]) & (keyed["key"] == marks["_key"])
    clean = keyed.join(marks, same, "left_anti")
    tied = keyed.join(marks.filter("_one"), same, "left_semi").dropDuplicates(["id", "key"])
    return clean.unionByName(tied).select("row.*")
