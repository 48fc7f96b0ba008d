"""Award ingest: raw all-text versions to one typed, vendor-resolved row per contract award.

Also the award-level reports that read the typed table: load summary, versions, rejects,
vendor directory, size bands, agency levels, office workload and fiscal-year slices.
"""

from __future__ import annotations

import logging

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incumbency.config import CONTRACT_KEY_PREFIX, DEFAULT, Config
from incumbency.functions.calendar import fiscal_year
from incumbency.functions.names import alnum_id, norm_name, norm_upper_id, vendor_id
from incumbency.functions.parsing import (
    empty_to_null,
    integer,
    iso_date,
    iso_date_prefix,
    iso_timestamp_prefix,
    number,
)
from incumbency.operators.latest import latest_per_key
from incumbency.operators.topk import top_k
from incumbency.session import checkpoint_dir, materialize
from incumbency.sources.sinks import read_slices, write_slices
from incumbency.sources.tables import AWARD_RAW_COLUMNS, read_award_raw_dir

# Columns of the award_ingest report.
INGEST_COLUMNS = ["award_key", "piid", "office_code", "vendor_id", "obligated", "potential_value",
                  "base_date", "start_date", "end_date", "last_modified", "offers"]


# Columns that settle ties between versions of an award: codes, dates and amounts, no long texts.
TIE_COLUMNS = ["piid", "office_code", "vendor_id", "potential_value", "base_date", "start_date",
               "offers", "naics", "psc", "extent_competed", "set_aside", "pricing", "n_actions"]


def is_contract_key(key) -> "F.Column":
    return key.startswith(CONTRACT_KEY_PREFIX)


def type_awards(raw: DataFrame) -> DataFrame:
    """Raw text columns to typed, renamed award columns (one row per raw version)."""
    r = F.col
    return raw.select(
        r("contract_award_unique_key").alias("award_key"),
        r("award_id_piid").alias("piid"),
        empty_to_null(r("parent_award_id_piid")).alias("parent_piid"),
        r("award_type_code").alias("award_type"),
        number(r("total_obligated_amount")).alias("obligated"),
        number(r("current_total_value_of_award")).alias("current_value"),
        number(r("potential_total_value_of_award")).alias("potential_value"),
        iso_date(r("award_base_action_date")).alias("base_date"),
        iso_date(r("period_of_performance_start_date")).alias("start_date"),
        iso_date(r("period_of_performance_current_end_date")).alias("end_date"),
        iso_date_prefix(r("period_of_performance_potential_end_date")).alias("potential_end_date"),
        iso_timestamp_prefix(r("last_modified_date")).alias("last_modified"),
        r("awarding_agency_code").alias("agency_code"),
        r("awarding_agency_name").alias("agency"),
        r("awarding_sub_agency_code").alias("sub_agency_code"),
        r("awarding_sub_agency_name").alias("sub_agency"),
        F.upper(r("awarding_office_code")).alias("office_code"),
        r("awarding_office_name").alias("office"),
        norm_upper_id(r("recipient_uei")).alias("recipient_uei"),
        r("recipient_name"),
        norm_upper_id(r("recipient_parent_uei")).alias("parent_uei"),
        r("recipient_parent_name").alias("parent_name"),
        r("primary_place_of_performance_state_code").alias("pop_state"),
        r("naics_code").alias("naics"),
        r("naics_description"),
        F.upper(r("product_or_service_code")).alias("psc"),
        r("product_or_service_code_description").alias("psc_description"),
        F.upper(r("extent_competed_code")).alias("extent_competed"),
        r("solicitation_procedures_code").alias("solicitation_procedures"),
        r("other_than_full_and_open_competition_code").alias("not_competed_reason"),
        integer(r("number_of_offers_received")).alias("offers"),
        empty_to_null(r("type_of_set_aside_code")).alias("set_aside"),
        r("type_of_contract_pricing_code").alias("pricing"),
        alnum_id(r("solicitation_identifier")).alias("solicitation_id"),
        r("parent_award_type_code").alias("parent_type"),
        r("parent_award_single_or_multiple_code").alias("parent_single_multiple"),
        r("fair_opportunity_limited_sources_code").alias("fair_opportunity_limited"),
        r("commercial_item_acquisition_procedures_code").alias("commercial_item"),
        r("contracting_officers_determination_of_business_size").alias("business_size"),
        (r("c8a_program_participant") == "t").alias("is_8a"),
        (r("service_disabled_veteran_owned_business") == "t").alias("is_sdvosb"),
        (r("woman_owned_business") == "t").alias("is_wosb"),
        (r("historically_underutilized_business_zone_hubzone_firm") == "t").alias("is_hubzone"),
        F.when(r("national_interest_action_code") != "NONE", r("national_interest_action_code"))
        .alias("national_interest"),
        r("contract_bundling_code").alias("bundling"),
        r("consolidated_contract_code").alias("consolidated"),
        r("subcontracting_plan_code").alias("subcontracting_plan"),
        r("performance_based_service_acquisition_code").alias("performance_based"),
        integer(r("number_of_actions")).alias("n_actions"),
        r("prime_award_base_transaction_description").alias("description"),
        r("usaspending_permalink").alias("permalink"),
        r("source_fy_signed"),
        vendor_id(r("recipient_parent_uei"), r("recipient_uei"), r("recipient_name"))
        .alias("vendor_id"),
        norm_name(F.coalesce(empty_to_null(r("recipient_parent_name")), r("recipient_name")))
        .alias("vendor_name_norm"),
    )


def kept_versions(raw: DataFrame) -> DataFrame:
    """Typed versions that pass the key and required-field rules (before choosing versions)."""
    typed = type_awards(raw.filter(is_contract_key(F.col("contract_award_unique_key"))))
    return typed.filter(F.col("obligated").isNotNull() & F.col("end_date").isNotNull())


def newest_versions(versions: DataFrame, keys: tuple[str, ...] | list[str] = ("award_key",)) -> DataFrame:
    """One row per award key (or other ``keys``): latest last_modified (nulls last), then later end date, then
    larger obligated. Versions tied on all three resolve to the one with most ``TIE_COLUMNS``
    filled, then by a hash of these, so reruns pick the same row."""
    filled = sum((F.col(c).isNotNull().cast("int") for c in TIE_COLUMNS), F.lit(0))
    return latest_per_key(versions, list(keys), [
        F.col("last_modified").desc_nulls_last(),
        F.col("end_date").desc_nulls_last(),
        F.col("obligated").desc_nulls_last(),
        filled.desc(),
    ], TIE_COLUMNS)


def build_awards(raw: DataFrame) -> DataFrame:
    """The full typed award table, one row per contract award key."""
    return newest_versions(kept_versions(raw))


def awards_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_awards(read_award_raw_dir(spark, data_dir))


def stored_awards(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The award table written once to the checkpoint folder and read back.

    Jobs that use the award table several times (the candidate join reads it on both
    sides, linkage reads it again for texts) type the raw versions once instead of once
    per use, and plan against a short lineage. ``columns`` names those to store, default all."""
    return materialize(awards_from_dir(spark, data_dir).select(*(columns or ["*"])))


# ---------------------------------------------------------------------------------- queries

def award_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed award table: one row per contract award, newest version winning. The full table is
    written as ``awards-<id>`` to the checkpoint folder. How many rows and vendors it has and which
    base dates it spans is logged and written beside it as ``awards-report-<id>``."""
    awards = materialize(awards_from_dir(spark, data_dir), "awards")
    report = materialize(award_summary(awards), "awards-report", "json")  # reads two stored columns
    logging.getLogger(__name__).info("awards loaded: %s", report.first().asDict())
    return awards.select(*INGEST_COLUMNS)


def award_summary(awards: DataFrame) -> DataFrame:
    return awards.agg(
        F.count(F.lit(1)).alias("n_awards"),
        F.min("base_date").alias("first_base_date"),
        F.max("base_date").alias("last_base_date"),
        F.count_distinct("vendor_id").alias("n_vendors"),
    )


def award_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, base-date range and distinct vendors of the typed award table after a load."""
    return award_summary(awards_from_dir(spark, data_dir))


def distinct_versions(raw: DataFrame) -> DataFrame:
    """Versions that the load keeps, exact repeats once; only a digest of each row is shuffled."""
    # JSON names the fields that are filled, so a null differs from an empty text
    row = F.sha2(F.to_json(F.struct(*[F.col(c) for c in raw.columns])), 256)
    kept = raw.filter(is_contract_key(F.col("contract_award_unique_key"))).select(
        F.col("contract_award_unique_key").alias("award_key"),
        number("total_obligated_amount").alias("obligated"),
        iso_date("period_of_performance_current_end_date").alias("end_date"),
        iso_timestamp_prefix("last_modified_date").alias("last_modified"),
        row.alias("_row"),
    ).filter(F.col("obligated").isNotNull() & F.col("end_date").isNotNull())
    return kept.dropDuplicates(["award_key", "_row"])


def award_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per award: distinct versions received, their modification span and end-date drift."""
    versions = distinct_versions(read_award_raw_dir(spark, data_dir))
    return versions.groupBy("award_key").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("last_modified").alias("first_modified"),
        F.max("last_modified").alias("last_modified"),
        F.date_diff(F.max("end_date"), F.min("end_date")).cast("int").alias("end_date_shift_days"),
    )


def reject_reasons(raw: DataFrame) -> DataFrame:
    """Each raw row the load drops, with the first reason that applies."""
    key = F.col("contract_award_unique_key")
    reason = (
        F.when(key.isNull() | (key == ""), "no_key")
        .when(~is_contract_key(key), "not_contract")
        .when(number("total_obligated_amount").isNull(), "bad_obligated")
        .when(iso_date("period_of_performance_current_end_date").isNull(), "bad_end_date")
    )
    return (raw.select(key.alias("raw_key"), reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def award_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw award rows the load drops, with the reason: a bad download shows up here. They are
    written as ``award_rejects-<id>`` to the checkpoint folder."""
    return materialize(reject_reasons(read_award_raw_dir(spark, data_dir)), "award_rejects")


def vendor_rollup(awards: DataFrame) -> DataFrame:
    return awards.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("n_awards"),
        F.sum("obligated").alias("obligated"),
        F.count_distinct("office_code").alias("n_offices"),
        F.min("base_date").alias("first_base_date"),
        F.max("base_date").alias("last_base_date"),
    )


def vendor_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved vendors: award count, dollars, offices served and active years."""
    return vendor_rollup(awards_from_dir(spark, data_dir))


def size_band(size) -> "F.Column":
    """Right-closed size bands (0, 25M], (25M, 100M], (100M, 1B], (1B, inf)."""
    return (F.when(size.isNull() | (size <= 0), None)
            .when(size <= 25e6, "<=25M").when(size <= 100e6, "25-100M")
            .when(size <= 1e9, "100M-1B").otherwise(">1B"))


def award_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards and dollars by contract size band (ceiling, else obligated)."""
    a = awards_from_dir(spark, data_dir)
    band = size_band(F.coalesce(F.col("potential_value"), F.col("obligated")))
    return a.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n_awards"),
                                              F.sum("obligated").alias("obligated"))


def top_levels(df: DataFrame, column: str, k: int, other: str = "other") -> DataFrame:
    """Counts of the ``k`` most frequent non-null levels (ties by level) plus one ``other``
    row for the rest. The counting is one aggregate; only the per-level counts, whose
    number is the number of distinct levels, reach the top-k."""
    counts = df.groupBy(F.col(column).alias("level")).agg(F.count(F.lit(1)).alias("n"))
    top = top_k(counts.filter(F.col("level").isNotNull()), k,
                [F.col("n").desc(), F.col("level").asc()], "rank")
    rest = (counts.join(top.select("level"), counts["level"].eqNullSafe(top["level"]), "left_anti")
            .agg(F.sum("n").alias("n")).filter(F.col("n") > 0)
            .select(F.lit(other).alias("level"), "n", F.lit(None).cast("int").alias("rank")))
    return top.select("level", "n", "rank").unionByName(rest)


def agency_top_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight agencies with most awards, the rest lumped into ``other``."""
    lv = top_levels(awards_from_dir(spark, data_dir), "agency", DEFAULT.model.top_agencies)
    return lv.select(F.col("level").alias("agency_group"), F.col("n").alias("n_awards"), "rank")


def office_workload(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Per buying office: awards ending in the target year, their dollars and vendors."""
    w = cfg.watch
    a = awards_from_dir(spark, data_dir).filter(
        F.col("end_date").between(F.lit(w.target_start), F.lit(w.target_end)))
    return a.groupBy("office_code").agg(
        F.count(F.lit(1)).alias("n_ending"),
        F.sum("obligated").alias("obligated"),
        F.count_distinct("vendor_id").alias("n_vendors"),
    )


def award_fiscal_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards and dollars per signed fiscal year, read back from the slices that are written."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/award_slices-{uuid.uuid4().hex}"
    write_fiscal_slices(awards_from_dir(spark, data_dir), folder)
    slices = read_slices(spark, folder, "fiscal_year")
    return slices.groupBy(F.col("fiscal_year").cast("int").alias("fiscal_year")).agg(
        F.count(F.lit(1)).alias("n_awards"), F.sum("obligated").alias("obligated"))


def write_fiscal_slices(awards: DataFrame, out_dir: str, force: bool = False) -> str:
    """Write the typed awards as one folder per fiscal year. Slices already written stay as they
    are, unless forced."""
    return write_slices(awards.withColumn("fiscal_year", fiscal_year("base_date")),
                        out_dir, "fiscal_year", force)


def load_awards(raw: DataFrame, out_dir: str, cfg: Config = DEFAULT, force: bool = False) -> DataFrame:
    """Load raw award versions into ``out_dir`` and return the typed awards by fiscal year.

    Stops with an error when an expected fiscal year has no raw rows. Dropped rows go to a new
    table under ``rejects``, awards to one folder per fiscal year under ``awards``."""
    assert_slices_complete(raw, cfg.first_fiscal_year, cfg.last_fiscal_year)
    reject_reasons(raw).write.mode("append").parquet(f"{out_dir}/rejects")
    write_fiscal_slices(build_awards(raw), f"{out_dir}/awards", force)
    return read_slices(raw.sparkSession, f"{out_dir}/awards", "fiscal_year")


def missing_slices(raw: DataFrame, first_fy: int, last_fy: int) -> DataFrame:
    spark = raw.sparkSession
    years = spark.range(first_fy, last_fy + 1).select(F.col("id").alias("fiscal_year"))
    present = (raw.select(F.col("source_fy_signed").alias("fiscal_year"))
               .filter(F.col("fiscal_year").isNotNull()).distinct())
    return years.join(present, "fiscal_year", "left_anti")


def slice_completeness(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Expected fiscal-year slices with no raw rows (empty means the load may proceed)."""
    return missing_slices(read_award_raw_dir(spark, data_dir), cfg.first_fiscal_year,
                          cfg.last_fiscal_year)


def assert_slices_complete(raw: DataFrame, first_fy: int, last_fy: int) -> None:
    """Stop the run when any expected slice is missing."""
    missing = [r["fiscal_year"] for r in missing_slices(raw, first_fy, last_fy).collect()]
    if missing:
        raise RuntimeError(f"missing raw award slices for fiscal years {sorted(missing)}")


def require_raw_columns(raw: DataFrame) -> None:
    absent = [c for c in AWARD_RAW_COLUMNS if c not in raw.columns]
    if absent:
        raise ValueError(f"raw award frame lacks columns {absent}")
