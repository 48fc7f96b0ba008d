"""What history, drift and training store on the way, over two made-up contracts, one ended and one live."""

import os

import pytest

from incumbency.plans.drift import feature_drift
from incumbency.plans.features import incumbent_history
from incumbency.plans.model import level_lumping
from incumbency.session import checkpoint_dir
from incumbency.sources.tables import AWARD_RAW_SCHEMA

CONTRACT = {
    "total_obligated_amount": "9000000", "award_base_action_date": "2019-01-01", "recipient_uei": "V1",
    "awarding_office_code": "O1", "naics_code": "541511", "product_or_service_code": "R425",
    "prime_award_base_transaction_description": "radar tower upkeep",
}
ENDS = {"CONT_AWD_ended": "2022-01-01", "CONT_AWD_live": "2027-01-01"}


@pytest.fixture
def tables(spark, scratch_dir):
    rows = [CONTRACT | {"contract_award_unique_key": k, "period_of_performance_current_end_date": end} for k, end in ENDS.items()]
    raw = spark.createDataFrame([tuple(r.get(c) for c in AWARD_RAW_SCHEMA.names) for r in rows], AWARD_RAW_SCHEMA)
    raw.write.parquet(os.path.join(scratch_dir, "award_raw.parquet"))
    return scratch_dir


def stored_by(spark, query, data_dir):
    """Rows of the query and the columns of each table that it stored."""
    copies = os.path.join(checkpoint_dir(spark), f"copies-{spark.sparkContext.applicationId}")
    before = set(os.listdir(copies)) if os.path.isdir(copies) else set()
    rows = query(spark, data_dir).collect()
    return rows, [set(spark.read.parquet(os.path.join(copies, t)).columns) for t in set(os.listdir(copies)) - before]


def test_history_stores_no_texts(spark, tables):
    rows, stored = stored_by(spark, incumbent_history, tables)
    assert {r.award_key: r.inc_awards_3y for r in rows} == {"CONT_AWD_ended": 1, "CONT_AWD_live": 0}
    assert stored and not any({"description", "permalink", "recipient_name"} & columns for columns in stored)


def test_drift_computes_the_features_once(spark, tables):
    rows, stored = stored_by(spark, feature_drift, tables)
    shift = {r.feature: r["shift"] for r in rows}
    assert (shift["inc_awards_3y"], shift["naics2"]) == (1, 0)
    assert sum({"live", "inc_awards_3y", "naics2"} <= columns for columns in stored) == 1
    assert not any("description" in columns for columns in stored)


def test_training_stores_only_what_features_and_labels_read(spark, tables):
    columns = "caseNumber agency solicitationNumber contractNumber decisionDate filingDate outcome protester gaoUrl".split()
    spark.createDataFrame([], ", ".join(f"{c} string" for c in columns)).write.parquet(os.path.join(tables, "protest_cases.parquet"))
    rows, stored = stored_by(spark, level_lumping, tables)
    assert rows == [] and any("description" in columns for columns in stored)  # no contract has a follow-on
    assert not any({"permalink", "recipient_name", "office", "psc_description"} & columns for columns in stored)
