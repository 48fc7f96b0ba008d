"""File-stream ingest: a restart resumes without reprocessing, and a file landing later is
merged so the table equals a full rebuild."""

import os

from pyspark.sql import functions as F

from incumbency.plans.awards import build_awards
from incumbency.sources.tables import read_award_raw_dir
from incumbency.streaming.award_stream import drain
from tests.compare import assert_same_rows


def _rows(df):
    return df.select("award_key", "vendor_id", "obligated", "end_date", "last_modified")


def _batches(spark, store):
    return spark.read.parquet(store).select("batch").distinct().count()


def test_stream_restart_and_late_file(spark, data_root, scratch_dir):
    raw = read_award_raw_dir(spark, os.path.join(data_root, "odd"))
    part = F.pmod(F.xxhash64(*[F.col(c) for c in raw.columns]), F.lit(3))
    landing = os.path.join(scratch_dir, "landing")
    store, progress = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "progress")
    raw.filter(part == 0).coalesce(1).write.parquet(os.path.join(landing, "a"))
    raw.filter(part == 1).coalesce(1).write.parquet(os.path.join(landing, "b"))
    src = os.path.join(landing, "*")

    drain(spark, src, store, progress)
    first = _batches(spark, store)
    drain(spark, src, store, progress)  # restart with nothing new
    assert _batches(spark, store) == first

    raw.filter(part == 2).coalesce(1).write.parquet(os.path.join(landing, "c"))
    table = drain(spark, src, store, progress)
    assert _batches(spark, store) == first + 1
    assert_same_rows(_rows(table), _rows(build_awards(raw)).toPandas())
