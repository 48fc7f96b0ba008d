"""Table readers.

Raw award versions are read with an explicit all-text schema so that every slice file
lines up by column name whatever types its writer inferred, and columns a slice lacks read
as null. The other inputs are small feeds read as stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the award export that the workload keeps, in export order.
AWARD_RAW_COLUMNS = [
    "contract_award_unique_key", "award_id_piid", "parent_award_id_piid", "parent_award_agency_id",
    "award_type_code", "award_type", "total_obligated_amount", "current_total_value_of_award",
    "potential_total_value_of_award", "award_base_action_date", "period_of_performance_start_date",
    "period_of_performance_current_end_date", "period_of_performance_potential_end_date",
    "last_modified_date", "awarding_agency_code", "awarding_agency_name", "awarding_sub_agency_code",
    "awarding_sub_agency_name", "awarding_office_code", "awarding_office_name", "funding_office_code",
    "recipient_uei", "recipient_name", "recipient_parent_uei", "recipient_parent_name",
    "recipient_state_code", "primary_place_of_performance_state_code", "naics_code",
    "naics_description", "product_or_service_code", "product_or_service_code_description",
    "extent_competed_code", "extent_competed", "solicitation_procedures_code",
    "other_than_full_and_open_competition_code", "number_of_offers_received",
    "type_of_set_aside_code", "type_of_set_aside", "type_of_contract_pricing_code",
    "solicitation_identifier", "multiple_or_single_award_idv_code", "type_of_idc_code",
    "commercial_item_acquisition_procedures_code",
    "contracting_officers_determination_of_business_size", "c8a_program_participant",
    "service_disabled_veteran_owned_business", "woman_owned_business",
    "historically_underutilized_business_zone_hubzone_firm", "national_interest_action_code",
    "parent_award_type_code", "parent_award_single_or_multiple_code",
    "fair_opportunity_limited_sources_code", "contract_bundling_code", "consolidated_contract_code",
    "subcontracting_plan_code", "performance_based_service_acquisition_code", "number_of_actions",
    "total_outlayed_amount", "prime_award_base_transaction_description", "usaspending_permalink",
]

AWARD_RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in AWARD_RAW_COLUMNS]
    + [T.StructField("source_fy_signed", T.LongType())]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_award_raw(spark: SparkSession, *paths: str) -> DataFrame:
    """Raw award versions from one or more Parquet files, folders or globs.

    Files are unioned by column name under the fixed all-text schema; a missing column
    reads as null. Raises when no path matches, so an empty download cannot pass silently.
    """
    if not paths:
        raise ValueError("no raw award path given")
    try:
        return spark.read.schema(AWARD_RAW_SCHEMA).parquet(*paths)
    except Exception as exc:  # path not found is an AnalysisException
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"no raw award files match {paths}") from exc
        raise


def read_award_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Raw award versions from the CSV export: every column text, only empty text is null.

    Each file is read by its own header, so files may order their columns differently. Columns
    outside the keep-list are dropped and missing ones read as null; the result has the same shape
    as :func:`read_award_raw`. Raises when no path matches.
    """
    def csv(files: list[str]) -> DataFrame:
        return (spark.read.option("header", True).option("inferSchema", False)
                .option("multiLine", True).option("escape", '"').csv(files))

    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    by_header: dict[tuple[str, ...], list[str]] = {}
    for row in listed.select("path").filter("length > 0").toLocalIterator():  # contents aren't read
        by_header.setdefault(tuple(csv([row.path]).columns), []).append(row.path)
    if not by_header:
        raise FileNotFoundError(f"no raw award files match {paths}")

    def kept(raw: DataFrame) -> DataFrame:
        cols = [F.when(F.col(c) != "", F.col(c)).alias(c) if c in raw.columns
                else F.lit(None).cast("string").alias(c) for c in AWARD_RAW_COLUMNS]
        year = F.col("source_fy_signed") if "source_fy_signed" in raw.columns else F.lit(None)
        return raw.select(*cols, year.try_cast("bigint").alias("source_fy_signed"))

    return reduce(DataFrame.unionByName, [kept(csv(files)) for files in by_header.values()])


def read_award_raw_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_award_raw(spark, table_path(data_dir, "award_raw"))


def read_protest_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "protest_cases")


def read_radar_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "radar_pull")


def read_watchlist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist_history")


def read_audit_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_reviews")
