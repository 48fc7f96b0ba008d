"""Description weights, cosines and follow-on labels worked out by hand on made-up rows."""

import datetime as dt
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from incumbency.config import DEFAULT
from incumbency.plans import candidates, linkage
from incumbency.plans.awards import stored_awards


def test_term_weights_and_cosines(spark):
    docs = spark.createDataFrame([("a", "radar repair radar"), ("b", "radar tower"), ("c", "tower paint the"),
                                  ("d", None)], "doc_id string, description string")
    weights = linkage.tfidf(docs)
    # radar and tower are in two of four documents each; every other term is in one and dropped
    got = {(r.doc_id, r.term): r.weight for r in weights.collect()}
    assert got == pytest.approx({("a", "radar"): 1, ("b", "radar"): math.sqrt(0.5), ("b", "tower"): math.sqrt(0.5),
                                 ("c", "tower"): 1})
    pairs = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("a", "c", 3), ("a", "d", 4), ("b", "b", 5)],
                                  "pred_key string, succ_key string, n int")
    cosines = {r.n: r.desc_cosine for r in linkage.with_cosine(pairs, weights).collect()}
    assert cosines == pytest.approx({1: math.sqrt(0.5), 2: math.sqrt(0.5), 3: 0, 4: 0, 5: 1})


def test_a_text_is_split_into_words_once(spark):
    docs = spark.range(2).selectExpr("id as doc_id", "concat('radar tower ', id) as description")
    terms = linkage.document_terms(docs, ["the"])
    assert sorted(r.term for r in terms.filter("doc_id = 0").collect()) == ["radar", "radar tower", "tower"]
    plan = terms._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_descriptions_are_compared_inside_the_candidate_join(spark, data_root):
    awards = stored_awards(spark, os.path.join(data_root, "sf0.001"))
    plan = linkage.compared(awards)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2  # by class and by industry: no pair is shuffled to meet its texts


def test_words_of_a_text_weigh_by_the_logarithm_of_their_number(spark):
    docs = spark.createDataFrame([("a", "radar radar tower"), ("b", "radar"), ("c", "tower"), ("d", "x"), ("e", "x")],
                                 "doc_id string, description string")
    got = {r.term: r.weight for r in linkage.tfidf(docs).filter("doc_id = 'a'").collect()}
    radar, tower = 1 + math.log(2), 1  # equal document counts: the idf cancels out
    assert got == pytest.approx({"radar": radar / math.hypot(radar, tower), "tower": tower / math.hypot(radar, tower)})


PICKS = "pred_key string, succ_key string, score double, same_vendor boolean, desc_cosine double, psc_match boolean, " \
        "naics_match boolean, gap_days int, size_logratio double"


def labels(spark, rows):
    scored = spark.createDataFrame([(*r, 0.5, True, True, 30, 0.0) for r in rows], PICKS)
    keys = spark.createDataFrame([(k,) for k in sorted({r[0] for r in rows} | {"none"})], "award_key string")
    out = linkage.label_outcomes(keys, linkage.pick_follow_on(scored))
    return {r.pred_key: (r.succ_key, r.outcome, r.confidence, r.margin, r.n_candidates) for r in out.collect()}


def test_outcomes_and_confidence(spark):
    got = labels(spark, [
        ("kept", "s1", 3.0, True), ("kept", "s2", 2.25, False), ("kept", "s3", 2.9, True),  # margin just enough
        ("close", "s1", 3.0, False), ("close", "s2", 2.5, True),
        ("low", "s1", 2.0, False), ("below", "s1", 1.99, True),
        ("tied", "s2", 2.5, True), ("tied", "s1", 2.5, False)])
    assert got == {"kept": ("s1", "retained", "high", 0.75, 3), "close": ("s1", "changed", "medium", 0.5, 2),
                   "low": ("s1", "changed", "medium", 10.0, 1), "below": (None, "no_follow_on", "none", 10.0, 1),
                   "tied": ("s1", "changed", "medium", 0.0, 2), "none": (None, "no_follow_on", "none", None, None)}


def test_eligible_pairs(spark):
    rows = [("ok", "s", 0.3, True, False), ("far", "s", 0.29, True, False), ("place", "s", 0.9, True, True),
            ("goods", "s", 0.9, False, True), ("vague", "s", 0.9, True, False), ("ok", "vague", 0.9, True, False)]
    pairs = spark.createDataFrame(rows, "pred_key string, succ_key string, desc_cosine double, is_service boolean, "
                                        "pop_conflict boolean")
    known = spark.createDataFrame([(k, k != "vague") for k in ("ok", "far", "place", "goods", "vague", "s")],
                                  "award_key string, informative boolean")
    assert {(r.pred_key, r.succ_key) for r in linkage.eligible(pairs, known).collect()} == {("ok", "s"), ("goods", "s")}


def test_documents_that_reach_a_cosine_are_never_passed_over(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [(f"d{i}", " ".join(rng.choices(words[:rng.choice([12, 400])], k=rng.randrange(1, 200 if i < 9 else 9))))
            for i in range(150)]
    docs = linkage.packed(linkage.tfidf(spark.createDataFrame(rows, "doc_id string, description string"))).select(
        linkage.document().alias("a")).localCheckpoint()
    both = docs.crossJoin(docs.withColumnRenamed("a", "b")).select(
        F.coalesce(linkage.dot_product("a", "b"), F.lit(0.0)).alias("cosine"), linkage.can_reach("a", "b", 0.3).alias("reach"))
    n = {(r.near, r.reach): r["count"] for r in both.groupBy((F.col("cosine") >= 0.3).alias("near"), "reach").count().collect()}
    assert n[True, True] > 100 and (True, False) not in n and n[False, False] > n[False, True]


def test_paired_awards_are_found_without_listing_pairs(spark, data_root):
    awards = stored_awards(spark, os.path.join(data_root, "sf0.001"))
    preds = candidates.predecessors(awards)
    found = candidates.paired_awards(preds, awards)
    listed = candidates.pairs(preds, awards).selectExpr("explode(array(pred_key, succ_key)) as award_key").distinct()
    assert 0 < found.count() == listed.count() == found.join(listed, "award_key").count()
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") == plan.count("Join ") == 4


def test_terms_are_counted_where_their_text_is(spark):
    rows = [("a", "radar repair radar"), ("b", "radar tower"), ("c", "tower paint")]
    docs = spark.createDataFrame(rows, "doc_id string, description string")
    plan = linkage.tfidf(docs)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert dealt and not any("doc_id" in keys and "term" in keys for keys in dealt)


def test_awards_out_of_reach_of_all_ended_contracts_stay_out_of_the_join(spark):
    day = dt.date.fromisoformat
    base = dict.fromkeys(candidates.PAIR_FIELDS) | dict(
        office_code="O1", psc="R425", naics="541511", start_date=day("2016-01-01"), end_date=day("2020-01-01"), obligated=6e6)
    changes = [dict(award_key="ended", base_date=day("2016-01-01")), dict(award_key="next", base_date=day("2020-02-01"), obligated=6e5),
               dict(award_key="small", base_date=day("2020-02-01"), obligated=5e5), dict(award_key="late", base_date=day("2021-01-01"), obligated=7e5)]
    kinds = {"potential_value": "double", "obligated": "double"} | {c: "date" for c in ("base_date", "start_date", "end_date")}
    awards = spark.createDataFrame([tuple((base | c)[f] for f in candidates.PAIR_FIELDS) for c in changes],
                                   ", ".join(f"{f} {kinds.get(f, 'string')}" for f in candidates.PAIR_FIELDS))
    _, joined, _, _ = candidates._blocked(candidates.predecessors(awards), awards, candidates.PAIR_FIELDS, DEFAULT, "office_code")
    assert [r.s_award_key for r in joined.collect()] == ["next"]
    assert [r.succ_key for r in candidates.pairs(candidates.predecessors(awards), awards).collect()] == ["next"]
