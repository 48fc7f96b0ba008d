"""Label audit: blind view of reviewed pairs and tallies of reviewer verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incumbency.sources.tables import read_audit_reviews

# Columns that reveal who won or what the matcher and reviewer concluded.
HIDDEN_COLUMNS = ["pred_vendor", "succ_vendor", "outcome", "confidence", "reviewer_verdict",
                  "reviewer_note"]


def blind_view(reviews: DataFrame) -> DataFrame:
    """Reviewed pairs with vendor identity and verdicts removed, values unchanged."""
    return reviews.drop(*HIDDEN_COLUMNS)


def audit_blind_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit pairs a reviewer can judge on the work described alone."""
    return blind_view(read_audit_reviews(spark, data_dir))


def reviewed(reviews: DataFrame) -> DataFrame:
    """Rows with a verdict, the verdict trimmed and lower-cased."""
    v = F.lower(F.regexp_replace("reviewer_verdict", r"^\s+|\s+$", ""))
    return reviews.withColumn("verdict", v).filter(F.col("verdict").isNotNull() & (F.col("verdict") != ""))


def tally(reviews: DataFrame) -> DataFrame:
    r = reviewed(reviews)
    by_group = r.groupBy("round", "outcome", "confidence", "verdict").agg(F.count(F.lit(1)).alias("n"))
    overall = (r.groupBy("round", "verdict").agg(F.count(F.lit(1)).alias("n"))
               .select("round", F.lit("all").alias("outcome"), F.lit("all").alias("confidence"),
                       "verdict", "n"))
    t = by_group.unionByName(overall)
    # tallies have one row per (round, outcome, confidence, verdict): a small frame
    w = Window.partitionBy("round", "outcome", "confidence")
    return t.withColumn("share", F.col("n") / F.sum("n").over(w))


def audit_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer verdict counts and shares per round, overall and by outcome and confidence."""
    return tally(read_audit_reviews(spark, data_dir))


def agreement(reviews: DataFrame) -> DataFrame:
    r = reviewed(reviews)
    same = (F.col("verdict") == "same_requirement").cast("int")
    high = F.col("confidence") == "high"
    return r.groupBy("round").agg(
        F.count(F.lit(1)).alias("n_reviewed"),
        F.avg(same.cast("double")).alias("same_share"),
        F.avg((F.col("verdict") == "partial").cast("double")).alias("partial_share"),
        F.avg(F.when(high, same.cast("double"))).alias("high_same_share"),
    )


def label_audit_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per audit round, share of reviewed pairs judged the same requirement."""
    return agreement(read_audit_reviews(spark, data_dir))
