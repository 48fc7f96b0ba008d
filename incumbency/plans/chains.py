"""Chains of follow-ons: where the work of an ended contract is now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incumbency.plans.linkage import follow_on_labels
from incumbency.session import materialize


def chains(labels: DataFrame) -> DataFrame:
    """Each labelled award with the last award of its chain, the follow-ons passed and how many of
    them changed the vendor.

    Every pass doubles the distance each award looks ahead, so a chain of n follow-ons takes
    log2(n) passes. A follow-on always starts after the award it replaces: chains end.
    """
    followed = F.col("succ_key").isNotNull()
    ahead = materialize(labels.select(
        F.col("pred_key").alias("award_key"), "succ_key",
        F.coalesce("succ_key", "pred_key").alias("final_key"), followed.cast("int").alias("steps"),
        (followed & (F.col("outcome") == "changed")).cast("int").alias("vendor_changes"),
        F.lit(True).alias("moved")))
    while not ahead.filter("moved").isEmpty():
        onward = ahead.filter("steps > 0").select(
            F.col("award_key").alias("at"), F.col("final_key").alias("to"),
            F.col("steps").alias("more_steps"), F.col("vendor_changes").alias("more_changes"))
        ahead = materialize(ahead.join(onward, F.col("final_key") == F.col("at"), "left").select(
            "award_key", "succ_key", F.coalesce("to", "final_key").alias("final_key"),
            (F.col("steps") + F.coalesce("more_steps", F.lit(0))).alias("steps"),
            (F.col("vendor_changes") + F.coalesce("more_changes", F.lit(0))).alias("vendor_changes"),
            F.col("at").isNotNull().alias("moved")))
    return ahead.drop("moved")


def follow_on_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ended contract traced through its successive follow-ons."""
    return chains(follow_on_labels(spark, data_dir))
