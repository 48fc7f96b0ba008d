"""Loading raw awards: guards, written tables and columns that a report does not need."""

import dataclasses
import os

import pytest

from incumbency.config import DEFAULT
from incumbency.plans.awards import award_ingest, award_load_summary, build_awards, load_awards
from incumbency.sources.tables import read_award_raw_dir


def test_load_summary_does_not_read_descriptions(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")  # shows whole read schemas
    plan = award_load_summary(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution()
    scan = [x for x in plan.executedPlan().toString().splitlines() if "ReadSchema" in x]
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert any("total_obligated_amount" in x for x in scan)
    assert not any("base_transaction_description" in x for x in scan)


def test_load_writes_slices_and_rejects_or_stops(spark, data_root, scratch_dir):
    raw = read_award_raw_dir(spark, os.path.join(data_root, "sf0.001"))
    years = [r[0] for r in raw.select("source_fy_signed").distinct().collect() if r[0] is not None]
    cfg = dataclasses.replace(DEFAULT, first_fiscal_year=min(years), last_fiscal_year=min(years))
    got = load_awards(raw, scratch_dir, cfg)
    assert got.count() == build_awards(raw).count()
    assert spark.read.parquet(os.path.join(scratch_dir, "rejects")).columns == ["raw_key", "reason"]
    late = dataclasses.replace(cfg, last_fiscal_year=max(years) + 1)
    with pytest.raises(RuntimeError, match=str(max(years) + 1)):
        load_awards(raw, os.path.join(scratch_dir, "other"), late)


def test_ingest_reports_what_it_loaded(spark, data_root, caplog):
    caplog.set_level("INFO", "incumbency.plans.awards")
    rows = award_ingest(spark, os.path.join(data_root, "sf0.001")).collect()
    dates = [r.base_date for r in rows if r.base_date]
    want = {"n_awards": len(rows), "first_base_date": min(dates), "last_base_date": max(dates),
            "n_vendors": len({r.vendor_id for r in rows})}
    assert str(want) in caplog.text
