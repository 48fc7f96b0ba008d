"""Slices of the backfill, worked out by hand on made-up pulls."""

import datetime as dt

import pytest

from incumbency.plans.backfill import assert_backfill_complete, slice_report

LAST = dt.date(2026, 1, 25)


def test_slices_and_their_gaps(spark):
    days = ["01", "03", "03", "08", "21", "25"]
    rows = [(f"CONT_AWD_{i % 3}", f"2026-01-{d} 23:59:59.5", None) for i, d in enumerate(days)]
    rows += [("CONT_IDV_1", "2026-01-12 00:00:00", None), ("CONT_AWD_1", "2026-01-12 00:00:00", 2026),
             ("CONT_AWD_1", "n/a", None), (None, "2026-01-12 00:00:00", None), ("CONT_AWD_1", "2025-12-31 00:00:00", None),
             ("CONT_AWD_1", "2026-01-26 00:00:00", None)]
    raw = spark.createDataFrame(rows, "contract_award_unique_key string, last_modified_date string, source_fy_signed long")
    report = slice_report(raw, LAST, length=24, width=10)
    day = lambda n: dt.date(2026, 1, n)
    assert [tuple(r) for r in report.orderBy("slice_start").collect()] == [
        (day(1), day(10), 3, 4, False), (day(11), day(20), 0, 10, True), (day(21), day(25), 2, 3, False)]
    with pytest.raises(RuntimeError, match="slices 2026-01-11 to 2026-01-20$"):
        assert_backfill_complete(report)
    assert_backfill_complete(report.filter("not missing"))


def test_last_slice_stops_where_the_days_do(spark):
    raw = spark.createDataFrame([], "contract_award_unique_key string, last_modified_date string, source_fy_signed long")
    ends = [(r.slice_end, r.longest_gap_days) for r in slice_report(raw, LAST, length=20, width=10).orderBy("slice_start").collect()]
    assert ends == [(dt.date(2026, 1, 14), 10), (dt.date(2026, 1, 24), 10)]
