"""Candidate pairs, history features and the rule score, worked out by hand on made-up awards."""

import datetime as dt
import math

import pytest

from incumbency.plans.candidates import pairs
from incumbency.plans.features import history_columns, with_rule_score

D = dt.date.fromisoformat
PROBE = ("A", "V", "O", "541511", D("2022-01-01"), 100.0)
HISTORY = [
    PROBE,
    ("first day", "V", "O", "541511", D("2021-01-01"), 50.0),
    ("last day", "V", "P", "541512", D("2023-12-31"), 30.0),
    ("no office", "V", None, "541511", D("2023-01-01"), 7.0),
    ("too late", "V", "O", "541511", D("2024-01-01"), 1000.0),
    ("too early", "V", "O", "541511", D("2020-12-31"), 1000.0),
    ("no date", "V", "O", "541511", None, 1000.0),
    ("same sector", "W", "O", "541519", D("2022-05-01"), 250.0),
    ("other sector", "X", "O", "236220", D("2022-05-01"), 100.0),
    ("same industry", "W", "Q", "541511", D("2022-06-01"), 93.0),
]
AWARD = "award_key string, vendor_id string, office_code string, naics string, base_date date, obligated double"


def test_history_of_three_years(spark):
    awards = spark.createDataFrame(HISTORY, AWARD)
    probes = spark.createDataFrame(
        [(*PROBE, D("2024-01-01"), D("2021-01-01")), ("new", "N", None, None, None, 5.0, D("2024-01-01"), D("2021-01-01"))],
        f"{AWARD}, as_of date, since date")
    got = {r.award_key: r.asDict() for r in history_columns(probes, awards).collect()}
    assert {k: v for k, v in got["A"].items() if k not in ("award_key", "as_of")} == pytest.approx({
        "inc_log_obligated_3y": math.log(1 + 50 + 30 + 7), "inc_awards_3y": 3, "inc_offices_3y": 2,
        "inc_office_awards_3y": 1, "inc_office_obligated_3y": 50,
        "office_awards_3y": 4, "office_obligated_3y": 500, "office_sector_vendors_3y": 2, "inc_office_share_3y": 0.1,
        "naics_hhi_3y": 10_000 * (157**2 + 93**2) / 250**2, "naics_vendors_3y": 2})
    assert (got["new"]["inc_awards_3y"], got["new"]["office_awards_3y"], got["new"]["inc_office_share_3y"]) == (0, 0, 0)


SCORED = "offers int, projected_ceiling_use double, contract_protests int, office_protests_3y int, " \
         "office_protests_sustained_3y int, actions_per_year double, duration_years double, extent_competed string"


def test_rule_score(spark):
    cases = [
        # offers 85 * 3, ceiling 85 * 2.5, protests 59 * 2.5, climate 80, churn 80, posture 70 * 1.5
        ((5, 0.95, 3, 12, 2, 31.0, 1.0, "a"), 880 / 11.5, 6),
        # only the ceiling votes, in its middle: no offers, protests, actions or known competition
        ((None, None, 0, 1, 1, 0.0, 2.0, "E"), 52, 1),
        # offers 25 * 3, ceiling 25 * 2.5, climate 54 + 6, churn 42, posture 30 * 1.5
        ((1, 0.25, 0, 2, 1, 3.0, 1.0, "NDO"), (75 + 62.5 + 60 + 42 + 45) / 9, 5),
        # a young contract has no churn: offers 45 * 3 and ceiling 70 * 2.5
        ((2, 0.85, 0, 0, 0, 40.0, 0.9, None), 310 / 5.5, 2),
    ]
    rows = with_rule_score(spark.createDataFrame([c[0] for c in cases], SCORED)).collect()
    assert [(r.heuristic_score, r.heuristic_signals) for r in rows] == [(round(score), n) for _, score, n in cases]


FIELDS = {"award_key": "string", "piid": "string", "parent_piid": "string", "office_code": "string", "base_date": "date",
          "start_date": "date", "end_date": "date", "psc": "string", "naics": "string", "pop_state": "string",
          "potential_value": "double", "obligated": "double", "vendor_id": "string", "recipient_uei": "string",
          "vendor_name_norm": "string"}
ENDED = dict(award_key="P", piid="p1", parent_piid="idv", office_code="O", base_date=D("2020-01-01"), start_date=None,
             end_date=D("2023-01-01"), psc="R425", naics="541511", pop_state="VA", potential_value=100.0, obligated=80.0,
             vendor_id="V", recipient_uei="U", vendor_name_norm="ACME")
LATER = ENDED | dict(parent_piid=None, piid="s", base_date=D("2023-01-31"), end_date=D("2026-01-01"))


def test_candidate_pairs(spark):
    changes = {
        "same": {}, "first day": dict(base_date=D("2022-04-06")), "day before": dict(base_date=D("2022-04-05")),
        "last day": dict(base_date=D("2024-01-01")), "day after": dict(base_date=D("2024-01-02")),
        "other office": dict(office_code="Q"), "no office": dict(office_code=None),
        "industry": dict(psc=None, pop_state="MD", vendor_id="W", recipient_uei=None, vendor_name_norm="ACME"),
        "class": dict(naics="236220", pop_state=None, vendor_id="W", recipient_uei="X", vendor_name_norm="OTHER"),
        "neither": dict(naics="236220", psc="D399"), "same vehicle": dict(parent_piid="idv"), "its order": dict(parent_piid="p1"),
        "ten times": dict(potential_value=999.0), "more": dict(potential_value=1001.0),
        "short name": dict(vendor_id="W", recipient_uei=None, vendor_name_norm="ABC"),
    }
    schema = ", ".join(f"{k} {v}" for k, v in FIELDS.items())
    def table(rows):
        return spark.createDataFrame([tuple(r[f] for f in FIELDS) for r in rows], schema)
    awards = table([ENDED, *(LATER | change | {"award_key": key} for key, change in changes.items())])
    got = {r.succ_key: r for r in pairs(table([ENDED]), awards).collect()}
    assert set(got) == {"same", "first day", "last day", "industry", "class", "ten times", "short name"}
    flags = ["psc_match", "naics_match", "is_service", "pop_match", "pop_conflict", "same_vendor"]
    assert [[got[k][f] for f in flags] for k in ("same", "industry", "class", "short name")] == [
        [True, True, True, True, False, True], [None, True, True, False, True, True],
        [True, False, True, False, False, False], [True, True, True, True, False, False]]
    assert (got["same"].gap_days, got["first day"].gap_days, got["last day"].gap_days) == (30, -270, 365)
    assert got["ten times"].size_logratio == pytest.approx(math.log(9.99))
