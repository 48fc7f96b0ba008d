"""Bid-protest feed: one typed row per case, and the date the feed starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incumbency.functions.names import alnum_id, office6
from incumbency.functions.parsing import iso_date_prefix
from incumbency.operators.latest import latest_per_key
from incumbency.session import materialize
from incumbency.sources.tables import read_protest_cases, read_radar_pull


def protest_table(cases: DataFrame) -> DataFrame:
    """One row per case number (repeats are copies; a deterministic one is kept)."""
    typed = cases.select(
        "caseNumber",
        F.lower("outcome").alias("outcome"),
        iso_date_prefix("decisionDate").alias("decision_date"),
        alnum_id(F.coalesce(F.col("solicitationNumber"), F.col("contractNumber")))
        .alias("solicitation_id"),
    ).withColumn("office6", office6(F.col("solicitation_id")))
    return latest_per_key(typed, ["caseNumber"], [F.col("decision_date").desc_nulls_last()])


def feed_start(protests: DataFrame) -> DataFrame:
    """One row: the earliest dated decision (null when no case is dated)."""
    return protests.agg(F.min("decision_date").alias("feed_start"))


def protest_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed protest cases: outcome, decision date, solicitation and issuing office, written as
    ``protests-<id>`` to the checkpoint folder."""
    return materialize(protest_table(read_protest_cases(spark, data_dir)), "protests")


def protest_feed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date the protest feed starts; undated cases count from this day on."""
    return feed_start(protest_table(read_protest_cases(spark, data_dir)))


def radar_table(pull: DataFrame) -> DataFrame:
    """Nested radar results flattened to ``parent_child`` columns, one row per contract."""
    flat = []
    for f in pull.schema.fields:
        if hasattr(f.dataType, "fields"):
            flat += [F.col(f"{f.name}.{c.name}").alias(f"{f.name}_{c.name}")
                     for c in f.dataType.fields]
        else:
            flat.append(F.col(f.name))
    typed = pull.select(*flat).withColumn("pulled_at", F.current_timestamp())
    # the same contract comes back once per agency query; keep the agency-specific row
    return latest_per_key(typed, ["contract"], [(F.col("query_agency") == "ALL").asc()])


def radar_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened external radar pull, one row per contract, stamped with the pull time. The
    table is written as ``radar-<id>`` to the checkpoint folder."""
    r = materialize(radar_table(read_radar_pull(spark, data_dir)), "radar")
    return r.select("contract", "query_agency", "vendor_name", "vendor_uei", "score_reawardScore",
                    "period_endDate", "pulled_at")
