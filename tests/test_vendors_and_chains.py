"""Vendor groups, rivals, follow-on chains and drop-offs against plain Python on the same rows."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from incumbency.plans.awards import kept_versions, stored_awards
from incumbency.plans.chains import chains
from incumbency.plans.features import probe_rows, watch_probe_rows
from incumbency.plans.hindsight import dropoffs, known_then
from incumbency.sources.tables import read_award_raw_dir, read_watchlist_history


@pytest.fixture(scope="module")
def awards(spark, data_root):
    return stored_awards(spark, os.path.join(data_root, "sf0.001"))


def test_chains_follow_each_award_to_its_end(spark):
    # a -> b -> c -> d -> e and x -> c; e is not labelled itself
    rows = [("a", "b", "changed"), ("b", "c", "retained"), ("c", "d", "changed"), ("d", "e", "changed"),
            ("x", "c", "retained"), ("alone", None, "no_follow_on")]
    got = {r.award_key: (r.final_key, r.steps, r.vendor_changes)
           for r in chains(spark.createDataFrame(rows, "pred_key string, succ_key string, outcome string")).collect()}
    assert got == {"a": ("e", 4, 3), "b": ("e", 3, 2), "c": ("e", 2, 2), "d": ("e", 1, 1),
                   "x": ("e", 3, 2), "alone": ("alone", 0, 0)}


def test_known_state_is_the_newest_version_before_the_date(spark, data_root, awards):
    raw = read_award_raw_dir(spark, os.path.join(data_root, "sf0.001"))
    got = {(r.award_key, r.as_of): r for r in known_then(raw, awards).collect()}
    probes = [(r.award_key, r.as_of) for r in probe_rows(awards).collect()]
    assert sorted(got) == sorted(probes)
    versions = defaultdict(set)
    for r in kept_versions(raw).select("award_key", F.date_format("last_modified", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("at"),
                                       "end_date", "obligated").filter("last_modified is not null").collect():
        versions[r.award_key].add((r["at"], r.end_date, r.obligated))
    for key, as_of in probes:
        known = [v for v in versions[key] if v[0] < str(as_of)]
        row = got[key, as_of]
        newest = max(known) if known else (None, None, None)
        assert (row.known_end_date, row.known_obligated) == newest[1:]
        assert (row.obligated_after is None) == (not known)
        assert (row.later_versions > 0) == (len(known) < len(versions[key]))


def test_each_dropoff_has_its_reason(spark, data_root, awards):
    day = [dt.date(2026, 11, 6), dt.date(2026, 11, 13), dt.date(2026, 11, 20), dt.date(2026, 11, 27)]
    live = watch_probe_rows(awards).first().award_key
    ended = awards.filter("end_date < '2020-01-01'").first().award_key
    rows = [(live, day[0]), (live, day[2]), ("gone", day[0]), ("gone", day[1]), (ended, day[1]),
            ("stays", day[0]), ("stays", day[1]), ("stays", day[2]), ("stays", day[3]), (None, day[0])]
    history = spark.createDataFrame([(k, d, dt.date(2027, 1, 1)) for k, d in rows],
                                    "award_key string, snapshot_date date, end_date date")
    got = sorted((r.award_key, r.last_listed, r.dropped_on, r.reason) for r in dropoffs(history, awards).collect())
    assert got == sorted([(live, day[0], day[1], "eligible"), (live, day[2], day[3], "eligible"),
                          ("gone", day[1], day[2], "missing"), (ended, day[1], day[2], "moved")])
    published = read_watchlist_history(spark, os.path.join(data_root, "sf0.001"))
    found = dropoffs(published, awards)
    assert found.count() == found.select("award_key", "dropped_on").distinct().count()
