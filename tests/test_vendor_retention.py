"""Vendor retention against a pandas computation over the same labels."""

import os

import pytest

from incumbency.plans.awards import stored_awards
from incumbency.plans.linkage import follow_on, retention_by_vendor


def test_vendor_retention_matches_pandas(spark, data_root):
    awards = stored_awards(spark, os.path.join(data_root, "sf0.001"))
    labels = follow_on(awards)
    got = {r.vendor_id: r for r in retention_by_vendor(labels, awards).collect()}
    lab = labels.toPandas()
    aw = awards.select("award_key", "vendor_id", "obligated").toPandas()
    m = lab[lab.outcome.isin(["retained", "changed"])].merge(aw, left_on="pred_key", right_on="award_key")
    assert set(got) == set(m.vendor_id)
    for v, g in m.groupby("vendor_id"):
        r = got[v]
        assert r.recompeted == len(g)
        assert r.retained == (g.outcome == "retained").sum()
        assert r.lost == (g.outcome == "changed").sum()
        assert r.lost_obligated == pytest.approx(g.loc[g.outcome == "changed", "obligated"].sum())
        assert r.retention_rate == pytest.approx(r.retained / len(g))
