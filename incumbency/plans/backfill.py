"""Backfill of modified awards: the date slices it arrives in, and the days that are missing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incumbency.config import DEFAULT
from incumbency.functions.parsing import iso_timestamp_prefix
from incumbency.plans.awards import is_contract_key
from incumbency.sources.tables import read_award_raw_dir


def slice_report(raw: DataFrame, last_day: dt.date = DEFAULT.watch.as_of, length: int = 730,
                 width: int = 90) -> DataFrame:
    """One row per slice of ``width`` days over the ``length`` days before ``last_day``, with the awards
    modified in it and its longest run of days without any; the last slice ends on ``last_day``.

    Only rows of the pulls count, which have no fiscal year. A long run shows a slice cut short."""
    first = last_day - dt.timedelta(days=length)
    day = F.to_date(iso_timestamp_prefix(F.col("last_modified_date")))
    number = F.floor(F.date_diff(day, F.lit(first)) / width)
    start = F.date_add(F.lit(first), (F.col("number") * width).cast("int"))
    slices = raw.sparkSession.range(-(-length // width)).withColumnRenamed("id", "number").select(
        "number", start.alias("slice_start"),
        F.least(F.date_add(start, width - 1), F.lit(last_day)).alias("slice_end"))

    pulled = raw.filter(F.col("source_fy_signed").isNull() & is_contract_key(F.col("contract_award_unique_key")))
    days = pulled.select(number.alias("number"), day.alias("day"), F.col("contract_award_unique_key").alias("key"))
    arrived = days.filter(F.col("day").between(F.lit(first), F.lit(last_day))).groupBy("number").agg(
        F.count_distinct("key").alias("n_awards"), F.collect_set("day").alias("days"))  # at most ``width`` days

    inside = F.filter(F.coalesce("days", F.array().cast("array<date>")), lambda d: d <= F.col("slice_end"))
    marks = F.array_sort(F.concat(F.array(F.date_sub("slice_start", 1), F.date_add("slice_end", 1)), inside))
    gaps = F.zip_with(F.slice(marks, 2, F.size(marks)), F.slice(marks, 1, F.size(marks) - 1),
                      lambda later, earlier: F.date_diff(later, earlier) - 1)
    n = F.coalesce("n_awards", F.lit(0))
    return slices.join(arrived, "number", "left").select(
        "slice_start", "slice_end", n.alias("n_awards"), F.array_max(gaps).alias("longest_gap_days"),
        (n == 0).alias("missing"))


def assert_backfill_complete(report: DataFrame) -> None:
    """Stop the load when a slice is missing; the error names all missing ones."""
    missing = [f"{r.slice_start} to {r.slice_end}" for r in report.filter("missing").orderBy("slice_start").collect()]
    if missing:
        raise RuntimeError(f"nothing arrived for the backfill slices {', '.join(missing)}")


def backfill_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the two-year backfill of modified awards arrived whole, slice by slice."""
    return slice_report(read_award_raw_dir(spark, data_dir))
