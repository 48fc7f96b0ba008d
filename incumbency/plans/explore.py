"""Exploration queries over a published watchlist snapshot: headline numbers, filters,
search, lookup and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incumbency.operators.ranking import positions
from incumbency.operators.topk import top_k
from incumbency.plans.snapshots import snapshot_rows
from incumbency.sources.tables import read_watchlist_history

TOP_BAND = "Top 5%"


def _rows(spark, data_dir, snapshot_date=None) -> DataFrame:
    return snapshot_rows(read_watchlist_history(spark, data_dir), snapshot_date)


def kpis(rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum("p_change").alias("expected_changes"),
        F.sum("obligated").alias("obligated"),
        F.coalesce(F.sum(F.when(F.col("risk_band") == TOP_BAND, F.col("obligated"))),
                   F.lit(0.0)).alias("top_band_obligated"),
    )


def watch_kpis(spark: SparkSession, data_dir: str, snapshot_date=None) -> DataFrame:
    """Contracts, expected vendor changes, dollars and top-band dollars of a snapshot."""
    return kpis(_rows(spark, data_dir, snapshot_date))


def filter_watch(rows: DataFrame, min_obligated_m: float = 5.0, agencies: list[str] | None = None,
                 bands: list[str] | None = None) -> DataFrame:
    cond = F.col("obligated") >= F.lit(min_obligated_m * 1e6)
    if agencies:
        cond = cond & F.coalesce(F.col("agency").isin(agencies), F.lit(False))
    if bands:
        cond = cond & F.coalesce(F.col("risk_band").isin(bands), F.lit(False))
    return rows.filter(cond)


def watch_filter(spark: SparkSession, data_dir: str, snapshot_date=None,
                 min_obligated_m: float = 5.0, agencies: list[str] | None = None,
                 bands: list[str] | None = None) -> DataFrame:
    """Snapshot rows above a dollar floor, optionally limited to agencies and bands."""
    rows = filter_watch(_rows(spark, data_dir, snapshot_date), min_obligated_m, agencies, bands)
    return rows.select("award_key", "piid", "agency", "risk_band", "obligated")


def search(rows: DataFrame, text: str) -> DataFrame:
    """Rows whose vendor, office or description contains ``text`` literally, any case."""
    hay = F.lower(F.concat_ws(" ", F.coalesce("recipient_name", F.lit("")),
                              F.coalesce("office", F.lit("")),
                              F.coalesce("description", F.lit(""))))
    return rows.filter(F.contains(hay, F.lit((text or "").lower())))


def watch_search(spark: SparkSession, data_dir: str, query: str = "",
                 snapshot_date=None) -> DataFrame:
    """Watchlist rows matching a free-text search over vendor, office and description."""
    return search(_rows(spark, data_dir, snapshot_date), query).select(
        "award_key", "piid", "recipient_name")


def lookup(rows: DataFrame, piid: str) -> DataFrame:
    key = (piid or "").strip().upper()
    return rows.filter(F.upper("piid") == F.lit(key))


def contract_lookup(spark: SparkSession, data_dir: str, piid: str | None = None,
                    snapshot_date=None) -> DataFrame:
    """Watchlist rows for a contract number, ignoring outer spaces and case.

    Without a number, every row of the snapshot is looked up by its own number (a
    self-join on the normalised key), which exercises the same matching over the table.
    """
    rows = _rows(spark, data_dir, snapshot_date)
    if piid is not None:
        out = lookup(rows, piid)
    else:
        keys = rows.select(F.upper(F.trim("piid")).alias("_key")).distinct()
        out = rows.join(keys, F.upper("piid") == F.col("_key"), "left_semi")
    return out.select("award_key", "piid", "p_change", "risk_band")


def agency_list(spark: SparkSession, data_dir: str, snapshot_date=None) -> DataFrame:
    """Distinct agencies on a snapshot, in binary string order, numbered for pick lists."""
    ag = _rows(spark, data_dir, snapshot_date).select("agency").filter(
        F.col("agency").isNotNull()).distinct()
    return positions(ag, [F.col("agency").asc()], "pos").select(
        F.col("pos").cast("int").alias("pos"), "agency")


def by_agency(rows: DataFrame, k: int = 15) -> DataFrame:
    g = rows.filter(F.col("agency").isNotNull()).groupBy("agency").agg(
        F.count(F.lit(1)).alias("contracts"), F.sum("obligated").alias("obligated"),
        F.sum("p_change").alias("expected_changes"))
    g = g.withColumn("change_rate", F.col("expected_changes") / F.col("contracts"))
    return top_k(g, k, [F.col("expected_changes").desc(), F.col("agency").asc()]).drop("pos")


def agency_rollup(spark: SparkSession, data_dir: str, snapshot_date=None) -> DataFrame:
    """The fifteen agencies with most expected vendor changes, with counts and dollars."""
    return by_agency(_rows(spark, data_dir, snapshot_date)).select(
        "agency", "contracts", "obligated", "expected_changes", "change_rate")


def by_month(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.trunc("end_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("contracts"), F.sum("p_change").alias("expected_changes"),
        (F.sum("obligated") / 1e9).alias("obligated_b"))


def month_rollup(spark: SparkSession, data_dir: str, snapshot_date=None) -> DataFrame:
    """Contracts, expected changes and billions by month of contract end."""
    return by_month(_rows(spark, data_dir, snapshot_date))


def vendor_exposure(spark: SparkSession, data_dir: str, snapshot_date=None) -> DataFrame:
    """Per incumbent vendor: contracts, dollars, expected losses and top-band count."""
    return _rows(spark, data_dir, snapshot_date).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("contracts"), F.sum("obligated").alias("obligated"),
        F.sum("p_change").alias("expected_losses"),
        F.count(F.when(F.col("risk_band") == TOP_BAND, 1)).alias("top_band"))
