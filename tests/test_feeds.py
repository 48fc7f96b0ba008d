"""JSON feeds give the rows of the stored tables, whatever broken lines lie between."""

import os

from incumbency.plans.protests import protest_table, radar_table
from incumbency.sources.feeds import RADAR_SCHEMA, read_feed, read_protest_feed, read_radar_feed
from incumbency.sources.tables import read_protest_cases, read_radar_pull
from tests.compare import assert_same_rows

# made-up lines that a feed can't mean: cut off, no JSON, a number where there is text
BROKEN = ['{"contract": "c1", "agency": "DO', "Service Unavailable", '{"contract": "c2", "score": {"reawardScore": "high"}}']


def _land(table, folder):
    table.write.json(folder)
    with open(os.path.join(folder, "late.json"), "w") as f:
        f.write("\n".join(BROKEN))
    return folder


def test_feeds_equal_the_stored_tables(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "odd")
    radar, protests = read_radar_pull(spark, data), read_protest_cases(spark, data)
    folder = _land(radar, os.path.join(scratch_dir, "radar"))
    key = lambda rows: radar_table(rows).select("contract", "query_agency", "vendor_uei", "score_reawardScore", "period_endDate")
    assert_same_rows(key(read_radar_feed(spark, folder)), key(radar).toPandas())
    assert sorted(r.line for r in read_feed(spark, RADAR_SCHEMA, folder)[1].collect()) == sorted(BROKEN)

    protests.write.json(os.path.join(scratch_dir, "protests"))
    got = read_protest_feed(spark, os.path.join(scratch_dir, "protests"))
    assert_same_rows(protest_table(got), protest_table(protests).toPandas())
