"""Rules of the award, linkage and training tables on small rows worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from incumbency.functions.parsing import number
from incumbency.plans import model
from incumbency.plans.audit import reviewed
from incumbency.plans.awards import award_ingest
from incumbency.plans.linkage import match_score
from incumbency.plans.protests import protest_table, radar_table
from incumbency.plans.snapshots import current_date

# made-up award versions: (key, modified, money, end date, vendor)
VERSIONS = [
    ("CONT_AWD_A", "2024-01-01 00:00:00.000000", "100", "2024-06-30", "Old Name LLC"),
    ("CONT_AWD_A", "2024-03-01 00:00:00.000000", "250.5", "2025-06-30", "New Name, Inc."),
    ("CONT_AWD_B", "2024-01-01 00:00:00.000000", "NaN", "2024-06-30", "x"),
    ("CONT_AWD_C", "2024-01-01 00:00:00.000000", "12d", "2024-06-30", "x"),
    ("CONT_AWD_D", "2024-01-01 00:00:00.000000", "7", "2023-02-30", "x"),
    ("CONT_IDV_E", "2024-01-01 00:00:00.000000", "7", "2024-06-30", "x"),
    (None, "2024-01-01 00:00:00.000000", "7", "2024-06-30", "x"),
]


def test_newest_usable_version_of_each_contract(spark, scratch_dir):
    cols = ["contract_award_unique_key", "last_modified_date", "total_obligated_amount",
            "period_of_performance_current_end_date", "recipient_name"]
    spark.createDataFrame(VERSIONS, cols).write.parquet(os.path.join(scratch_dir, "award_raw.parquet"))
    row, = award_ingest(spark, scratch_dir).collect()
    assert (row.award_key, row.obligated, row.end_date) == ("CONT_AWD_A", 250.5, dt.date(2025, 6, 30))


def test_only_decimal_text_is_a_number(spark):
    texts = ["1", "-2.5", ".5", "3.", "1e3", " 4 ", "", "NaN", "Infinity", "12d", "0x1", "1,000", None]
    got = [r.n for r in spark.createDataFrame([(t,) for t in texts], "t string").select(number("t").alias("n")).collect()]
    assert got == [1.0, -2.5, 0.5, 3.0, 1000.0, 4.0] + [None] * 7


def test_unknown_flags_earn_no_bonus(spark):
    pairs = spark.createDataFrame(
        [(0.9, True, None, None, True, 0.0, 30), (0.9, True, True, True, True, 0.0, 30)],
        "desc_cosine double, psc_match boolean, naics_match boolean, pop_match boolean, "
        "is_service boolean, size_logratio double, gap_days int")
    assert [r.score for r in match_score(pairs).collect()] == pytest.approx([4.6, 5.6])


def test_rates_shrink_to_the_mean_of_the_training_rows(spark):
    counts = "office_changes_prior int, office_recompetes_prior int, subagency_changes_prior int, " \
             "subagency_recompetes_prior int, inc_retained_prior int, inc_recompetes_prior int"
    train = spark.createDataFrame([(1, 3, 4, 0, 0, 5, 5), (0, 1, 4, 2, 9, 0, None), (0, 0, 0, 0, 0, 0, 0),
                                   (0, 9, 9, 9, 9, 9, 9)], f"changed int, {counts}")
    first = model.apply_rates(train, model.fit_rates(train)).select(*model.RATES).first()  # one of four changed
    assert tuple(first) == pytest.approx(((3 + 10 * 0.25) / 14, 0.25, (5 + 10 * 0.75) / 15))


def test_follow_ons_known_at_observation_give_no_row(spark):
    end = dt.date(2023, 9, 30)
    as_of = end - dt.timedelta(days=180)
    keys = ["late", "known"]
    feats = spark.createDataFrame([(k, as_of) for k in keys], "award_key string, as_of date")
    awards = spark.createDataFrame([(k, end) for k in keys], "award_key string, end_date date")
    labels = spark.createDataFrame([("late", "changed", "high", -180), ("known", "changed", "high", -181)],
                                   "pred_key string, outcome string, confidence string, gap_days int")
    assert [r.award_key for r in model.labelled(feats, labels, awards).collect()] == ["late"]


def test_label_history_leaves_with_its_rates():
    names = [source for _, source, _ in model.design_names({c: [] for c in model.CATEGORICAL}, model.LABEL_HISTORY)]
    assert not set(names) & {*model.RATES, *sum(model.RATE_COUNTS.values(), ())}


def test_previous_snapshot_of_a_date_without_rows(spark):
    history = spark.createDataFrame([(dt.date(2026, 12, d),) for d in (4, 11)], "snapshot_date date")
    got = {d: current_date(history, d).first().previous_date for d in ("2026-12-04", "2026-12-11", "2026-12-18")}
    assert got == {"2026-12-04": None, "2026-12-11": dt.date(2026, 12, 4), "2026-12-18": dt.date(2026, 12, 11)}


def test_verdicts_are_trimmed_of_all_white_space(spark):
    rows = spark.createDataFrame([("\tPartial \n",), (" ",), (None,)], "reviewer_verdict string")
    assert [r.verdict for r in reviewed(rows).collect()] == ["partial"]


def test_protests_and_radar_rows(spark):
    cases = spark.createDataFrame(
        [("B-1.1", "Denied", "2026-02-03T00:00:00", "w9-q7zk-24-r-1", None)] * 2 + [("B-1.2", None, None, None, "abc")],
        "caseNumber string, outcome string, decisionDate string, solicitationNumber string, contractNumber string")
    got = {r.caseNumber: (r.outcome, r.decision_date, r.solicitation_id, r.office6) for r in protest_table(cases).collect()}
    assert got["B-1.1"] == ("denied", dt.date(2026, 2, 3), "W9Q7ZK24R1", "W9Q7ZK") and got["B-1.2"][:3] == (None, None, "ABC")
    pull = spark.createDataFrame([("ALL", "c1", ("v", "u")), ("DOD", "c1", ("v", "u")), ("ALL", "c2", None)],
                                 "query_agency string, contract string, vendor struct<name:string,uei:string>")
    assert {(r.contract, r.query_agency, r.vendor_name) for r in radar_table(pull).collect()} == {
        ("c1", "DOD", "v"), ("c2", "ALL", None)}
