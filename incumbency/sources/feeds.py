"""The protest and radar feeds as they are received: JSON, one record per line.

Each feed has a fixed schema. A line that isn't JSON, or has a value of another type, doesn't stop the
load: it goes to a table of rejects as it came, and the good lines are returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from incumbency.session import materialize

PROTEST_SCHEMA = ("caseNumber string, protester string, agency string, contractNumber string, solicitationNumber string, "
                  "decisionDate string, filingDate string, outcome string, gaoUrl string")
RADAR_SCHEMA = ("query_agency string, contract string, agency string, vendor struct<name: string, uei: string>, "
                "score struct<reawardScore: double, tier: string>, period struct<endDate: string, potentialEndDate: string>, "
                "obligated double")


def read_feed(spark: SparkSession, schema: str, *paths: str) -> tuple[DataFrame, DataFrame]:
    """(good rows, rejected lines as ``line``) of JSON files; fields that a record lacks are null."""
    fields = StructType.fromDDL(schema).fields
    read = spark.read.schema(StructType([*fields, StructField("line", StringType())]))
    # parsed once and stored: a reader that prunes columns doesn't notice every broken line
    rows = materialize(read.option("columnNameOfCorruptRecord", "line").json(list(paths)))
    return rows.filter("line is null").drop("line"), rows.filter("line is not null").select("line")


def read_protest_feed(spark: SparkSession, *paths: str) -> DataFrame:
    """Protest cases from JSON; broken lines are written as ``protest-rejects-<id>``."""
    good, rejected = read_feed(spark, PROTEST_SCHEMA, *paths)
    materialize(rejected, "protest-rejects")
    return good


def read_radar_feed(spark: SparkSession, *paths: str) -> DataFrame:
    """Nested radar results from JSON; broken lines are written as ``radar-rejects-<id>``."""
    good, rejected = read_feed(spark, RADAR_SCHEMA, *paths)
    materialize(rejected, "radar-rejects")
    return good
