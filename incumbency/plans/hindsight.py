"""What changed after the fact: awards as they stood on a date, and why listings ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incumbency.config import DEFAULT, Config
from incumbency.plans.awards import distinct_versions, kept_versions, newest_versions, stored_awards
from incumbency.plans.features import KEY, probe_rows, watch_probe_rows
from incumbency.plans.snapshots import snapshot_dates
from incumbency.sources.tables import read_award_raw_dir, read_watchlist_history


def known_then(raw: DataFrame, awards: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Each probed award as known on its observation date, beside its final state.

    The known version is the newest one modified before that day; versions without a modification
    time count as never known. Later versions are counted without exact repeats.
    """
    probes = probe_rows(awards, cfg)
    then = newest_versions(kept_versions(raw).join(probes, "award_key")
                           .filter(F.col("last_modified") < F.col("as_of")), KEY)
    then = then.select(*KEY, F.col("obligated").alias("known_obligated"),
                       F.col("end_date").alias("known_end_date"))
    later = (distinct_versions(raw).join(probes, "award_key")
             .filter(F.col("last_modified") >= F.col("as_of"))
             .groupBy(*KEY).agg(F.count(F.lit(1)).alias("later_versions")))
    final = awards.select("award_key", F.col("obligated").alias("final_obligated"),
                          F.col("end_date").alias("final_end_date"))
    return probes.join(final, "award_key").join(then, KEY, "left").join(later, KEY, "left").select(
        *KEY, "known_obligated", "known_end_date", "final_obligated", "final_end_date",
        (F.col("final_obligated") - F.col("known_obligated")).alias("obligated_after"),
        F.date_diff("final_end_date", "known_end_date").alias("end_shift_days"),
        F.coalesce("later_versions", F.lit(0)).cast("bigint").alias("later_versions"))


def known_at_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much money and time each probed contract gained after its observation date."""
    return known_then(read_award_raw_dir(spark, data_dir), stored_awards(spark, data_dir))


def dropoffs(history: DataFrame, awards: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One row for each time an award was on a published list and not on the next one.

    The reason is the first rule of the watch scope that the award fails as it is now: it is
    missing, its end moved out of the window, it is too small, or another rule. An award that
    meets them all is ``eligible``. Rows without an award key are left out.
    """
    listed = history.filter("award_key is not null").groupBy("award_key", "snapshot_date").agg(
        F.max("end_date").alias("published_end_date"))
    weeks = snapshot_dates(history).select(F.col("snapshot_date").alias("dropped_on"),
                                           F.col("previous_date").alias("last_listed"))
    gone = listed.withColumnRenamed("snapshot_date", "last_listed").join(weeks, "last_listed").join(
        listed.select("award_key", F.col("snapshot_date").alias("dropped_on")),
        ["award_key", "dropped_on"], "left_anti")
    now = awards.select("award_key", F.col("end_date").alias("current_end_date"), "obligated")
    meets = watch_probe_rows(awards, cfg).select("award_key", F.lit(True).alias("meets"))
    w = cfg.watch
    reason = (F.when(F.col("current_end_date").isNull(), "missing")
              .when(~F.col("current_end_date").between(F.lit(w.target_start), F.lit(w.target_end)), "moved")
              .when(F.col("obligated") < w.min_value, "small")
              .when(F.col("meets").isNull(), "scope").otherwise("eligible"))
    return gone.join(now, "award_key", "left").join(meets, "award_key", "left").select(
        "award_key", "last_listed", "dropped_on", "published_end_date", "current_end_date",
        reason.alias("reason"))


def dropoff_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each contract left the published watchlist."""
    return dropoffs(read_watchlist_history(spark, data_dir), stored_awards(spark, data_dir))
