"""Award versions as a file stream, merged into the stored award table per micro-batch.

Files land in a folder in any order; the stream reads them with the fixed all-text schema,
and every micro-batch is merged into the stored award table. Progress is checkpointed, so a
restarted stream resumes after the last finished batch; a batch that ran again after a
crash merges to the same table, because merging keeps the newest version per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incumbency.sources.award_store import current_awards, merge_awards
from incumbency.sources.tables import AWARD_RAW_SCHEMA


def award_stream(spark: SparkSession, landing_dir: str, store_path: str, progress_dir: str,
                 max_files_per_trigger: int = 1):
    """Start the stream; returns the running query."""
    src = (spark.readStream.schema(AWARD_RAW_SCHEMA)
           .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_awards(batch, store_path, f"stream-{batch_id}")

    return (src.writeStream.foreachBatch(merge).option("checkpointLocation", progress_dir)
            .trigger(availableNow=True).start())


def drain(spark: SparkSession, landing_dir: str, store_path: str, progress_dir: str,
          max_files_per_trigger: int = 1) -> DataFrame:
    """Process every file present now, then return the current award table."""
    q = award_stream(spark, landing_dir, store_path, progress_dir, max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return current_awards(spark, store_path)
