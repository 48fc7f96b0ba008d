"""The fixed weighted-vote vulnerability rule.

Each signal votes 0-100 or abstains (null). The score is the weighted mean of the votes
that resolve, rounded half to even, 50 when none resolve, clipped to 0-100.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Competition codes: competed (A, D, F, CDO) and not competed (B, C, G, NDO).
COMPETED_CODES = ["A", "D", "F", "CDO"]
NOT_COMPETED_CODES = ["B", "C", "G", "NDO"]

# Signal weights.
WEIGHTS = {"offers": 3.0, "ceiling": 2.5, "protests": 2.5, "climate": 1.0, "churn": 1.0,
           "posture": 1.5}


def vote_offers(offers: Column) -> Column:
    return (F.when(offers.isNull(), None).when(offers >= 5, 85.0).when(offers >= 3, 65.0)
            .when(offers == 2, 45.0).otherwise(25.0))


def vote_ceiling(projected_ceiling_use: Column) -> Column:
    pct = projected_ceiling_use * 100
    # a missing ceiling use compares false everywhere and lands on the middle vote
    return (F.when(pct >= 95, 85.0).when(pct >= 85, 70.0).when(pct <= 25, 25.0).otherwise(52.0))


def vote_protests(contract_protests: Column) -> Column:
    n = contract_protests
    return F.when(n > 0, F.least(F.greatest(50 + F.least(F.lit(40.0), n * 3.0), F.lit(0.0)),
                                 F.lit(100.0)))


def vote_climate(office_protests: Column, sustained: Column) -> Column:
    base = F.when(office_protests >= 12, 68.0).when(office_protests >= 5, 60.0).otherwise(54.0)
    v = base + F.least(F.lit(12.0), sustained * 6.0)
    return F.when(office_protests >= 2, F.least(F.greatest(v, F.lit(0.0)), F.lit(100.0)))


def vote_churn(actions_per_year: Column, duration_years: Column) -> Column:
    a = actions_per_year
    v = (F.when(a > 30, 80.0).when(a > 15, 72.0).when(a > 8, 62.0).when(a > 3, 52.0)
         .otherwise(42.0))
    return F.when((a > 0) & (duration_years >= 1), v)


def vote_posture(extent_competed: Column) -> Column:
    code = F.upper(F.coalesce(extent_competed, F.lit("")))
    return F.when(code.isin(COMPETED_CODES), 70.0).when(code.isin(NOT_COMPETED_CODES), 30.0)


def weighted_score(votes: list[tuple[Column, float]]) -> tuple[Column, Column]:
    """(score, signals) from (vote, weight) pairs; null votes abstain."""
    num = sum((F.coalesce(v * w, F.lit(0.0)) for v, w in votes), F.lit(0.0))
    den = sum((F.when(v.isNotNull(), F.lit(w)).otherwise(0.0) for v, w in votes), F.lit(0.0))
    signals = sum((v.isNotNull().cast("int") for v, _ in votes), F.lit(0))
    mean = F.bround(F.try_divide(num, den), 0)
    score = F.when(den > 0, F.least(F.greatest(mean, F.lit(0.0)), F.lit(100.0))).otherwise(50.0)
    return score.cast("double"), signals.cast("int")
