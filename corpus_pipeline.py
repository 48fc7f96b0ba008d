"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. Its result is written as
Parquet and read again as the next stage's ``docs``; all but the last keep the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incumbency.llm.exact_dedup import exact_groups
from incumbency.llm.importance import importance_sample
from incumbency.llm.mixing import mixed
from incumbency.llm.near_dedup import near_groups
from incumbency.llm.packing import packed_sequences
from incumbency.llm.rows import without
from incumbency.llm.token_ids import default_vocabulary
from incumbency.session import materialize
from incumbency.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality sample keeps."""
    return without(docs, importance_sample(docs, read_table(spark, data_dir, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose texts are equal, white space aside."""
    return without(docs, exact_groups(docs))


def keep_one_version(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without(docs, near_groups(docs, percent=80, one_each=True))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the sources' target weights ask for."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents, placed in training sequences."""
    return packed_sequences(docs, default_vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_version),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
