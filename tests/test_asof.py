"""The as-of window operators against a brute-force scan over small made-up rows,
including leap days, null keys, repeated facts and facts on the observation date."""

import datetime as dt
import random

from pyspark.sql import functions as F

from incumbency.functions.calendar import years_before
from incumbency.operators.asof import trailing_distinct, trailing_sum_of_squares, trailing_sums


def _facts_and_probes():
    rnd = random.Random(7)
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=rnd.randrange(0, 2200)) for _ in range(300)]
    days += [dt.date(2020, 2, 29), dt.date(2024, 2, 29), dt.date(2021, 2, 28)]
    facts = [(rnd.choice(["a", "b", "c", None]), rnd.choice(["x", "y", "z", "w", None]), d,
              float(rnd.randrange(1, 50))) for d in days]
    facts += facts[:20]  # repeated rows
    probes = [(i, rnd.choice(["a", "b", "c", None]),
               dt.date(2019, 6, 1) + dt.timedelta(days=rnd.randrange(0, 2500))) for i in range(120)]
    probes += [(500, "a", dt.date(2023, 2, 28)), (501, "a", dt.date(2023, 3, 1)),
               (502, "b", dt.date(2024, 2, 29)), (503, "c", days[0])]
    return facts, probes


def _window(as_of, years=3):
    # the same calendar rule the library uses, evaluated the slow way
    try:
        return as_of.replace(year=as_of.year - years)
    except ValueError:
        return as_of.replace(year=as_of.year - years, day=28)


def _frames(spark):
    facts, probes = _facts_and_probes()
    f = spark.createDataFrame(facts, "k string, item string, day date, v double")
    p = spark.createDataFrame(probes, "pid int, k string, as_of date")
    p = p.withColumn("since", years_before(F.col("as_of"), 3))
    return facts, probes, f, p


def test_since_rule_matches_python(spark):
    _, probes, _, p = _frames(spark)
    got = {r.pid: r.since for r in p.collect()}
    for pid, _, as_of in probes:
        assert got[pid] == _window(as_of)


def test_trailing_sums(spark):
    facts, probes, f, p = _frames(spark)
    got = {r.pid: r.v for r in trailing_sums(f, p, ["k"], "day", ["v"], "as_of", "since").collect()}
    for pid, k, as_of in probes:
        want = sum(v for fk, _, d, v in facts
                   if k is not None and fk == k and _window(as_of) <= d < as_of)
        assert abs(got[pid] - want) < 1e-9, pid


def test_trailing_distinct(spark):
    facts, probes, f, p = _frames(spark)
    rows = trailing_distinct(f, p, ["k"], "item", "day", "as_of", 3, "n").collect()
    got = {r.pid: r.n for r in rows}
    for pid, k, as_of in probes:
        want = len({it for fk, it, d, _ in facts if k is not None and fk == k and it is not None
                    and _window(as_of) <= d < as_of})
        assert got[pid] == want, pid


def test_trailing_sum_of_squares(spark):
    facts, probes, f, p = _frames(spark)
    rows = trailing_sum_of_squares(f, p, ["k"], "item", "day", "v", "as_of", 3, "sq", "tot").collect()
    got = {r.pid: (float(r.sq), float(r.tot)) for r in rows}
    for pid, k, as_of in probes:
        per = {}
        for fk, it, d, v in facts:
            if k is not None and fk == k and it is not None and _window(as_of) <= d < as_of:
                per[it] = per.get(it, 0.0) + v
        assert abs(got[pid][0] - sum(x * x for x in per.values())) < 1e-6, pid
        assert abs(got[pid][1] - sum(per.values())) < 1e-6, pid
