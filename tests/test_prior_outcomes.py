"""Prior re-competition outcomes (prefix sums over label events) against a direct
range join on the smallest and the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from incumbency.plans.awards import stored_awards
from incumbency.plans.features import (
    KEY,
    outcome_events,
    prior_outcome_columns,
    probe_context,
    probe_rows,
)
from incumbency.plans.linkage import follow_on
from tests.compare import assert_same_rows


def _brute(pc, events):
    out = pc.select(*KEY)
    for key, n_col, c_col in [("office_code", "office_recompetes_prior", "office_changes_prior"),
                              ("sub_agency_code", "subagency_recompetes_prior", "subagency_changes_prior"),
                              ("vendor_id", "inc_recompetes_prior", "inc_changed")]:
        j = (pc.select(*KEY, key).alias("p")
             .join(events.alias("e"), (F.col(f"p.{key}") == F.col(f"e.{key}"))
                   & (F.col("e.known_at") < F.col("p.as_of")), "left")
             .groupBy(*[F.col(f"p.{k}") for k in KEY])
             .agg(F.count("e.known_at").cast("bigint").alias(n_col),
                  F.coalesce(F.sum(F.when(F.col("e.known_at").isNotNull(), F.col("e.chg"))), F.lit(0))
                  .cast("bigint").alias(c_col)))
        out = out.join(j, KEY)
    return out.withColumn("inc_retained_prior", F.col("inc_recompetes_prior") - F.col("inc_changed")) \
        .drop("inc_changed")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_prior_outcomes_match_range_join(spark, data_root, folder):
    awards = stored_awards(spark, os.path.join(data_root, folder))
    pc = probe_context(probe_rows(awards), awards)
    events = outcome_events(follow_on(awards), awards)
    got = prior_outcome_columns(pc, events)
    want = _brute(pc, events).select(*got.columns).toPandas()
    assert_same_rows(got, want)
