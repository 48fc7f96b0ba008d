"""Exact duplicates by deterministic block naming.

A normalised text is cut into blocks of fixed size. Blocks are sorted into integer names: the
64-bit bucket a block falls into, and its place among the different blocks of that bucket
(0 unless two contents collide). Adjacent names are then paired and the pairs named the same
way, level by level, until one name is left per document. Two documents share a name and a
block count exactly when their texts are equal; no hash collision can join different texts.

All steps are DataFrame operations. Block contents are shuffled once, already distinct per map
task, so a block that a third of all documents share travels as a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incumbency.llm.rows import TEXT_KEY, text_key
from incumbency.session import materialize
from incumbency.sources.tables import read_table

BLOCK_CHARS = 4096
SPACE_RUN = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " ")


def _bucket(hash_bits: int, *parts: Column) -> Column:
    full = F.xxhash64(*parts)
    return full if hash_bits == 64 else F.shiftrightunsigned(full, 64 - hash_bits)


def _collisions(items: DataFrame) -> DataFrame | None:
    """(item, place) of the different items that share a bucket; None where no two do.

    ``items`` has ``bucket`` and ``item``. Among n items about n*n / 2^65 collide, so the
    result is a handful of rows even for 10^11 items.
    """
    distinct = items.distinct()
    shared = materialize(distinct.groupBy("bucket").count().filter("count > 1").select("bucket"))
    if shared.isEmpty():
        return None
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("item")) - 1
    return distinct.join(shared, "bucket").select("item", place.alias("place"))


def _named(rows: DataFrame, bucket: Column, item: Column, source: Column) -> DataFrame:
    """``rows`` with ``names`` = one {bucket, place} per entry of the array ``source``.

    ``bucket`` and ``item`` are functions of an entry.
    """
    entries = rows.select(F.explode(source).alias("e"))
    found = _collisions(entries.select(bucket(F.col("e")).alias("bucket"),
                                       item(F.col("e")).alias("item")))
    if found is None:
        place = lambda e: F.lit(0)
    else:
        lookup = found.agg(F.map_from_entries(F.collect_list(F.struct("item", "place")))
                           .alias("_places"))
        rows = rows.crossJoin(F.broadcast(lookup))
        place = lambda e: F.coalesce(F.try_element_at("_places", item(e)), F.lit(0))
    return rows.withColumn("names", F.transform(source, lambda e: F.struct(
        bucket(e).alias("bucket"), place(e).alias("place")))).drop("_places")


def _pairs(names: Column) -> Column:
    """Adjacent names two by two; an odd last name is paired with null."""
    return F.transform(
        F.sequence(F.lit(0), F.floor((F.size(names) - 1) / 2).cast("int")),
        lambda i: F.struct(F.get(names, i * 2).alias("a"), F.get(names, i * 2 + 1).alias("b")))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 block_chars: int = BLOCK_CHARS, hash_bits: int = 64) -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` of the normalised text and the row's ``_text_key``.

    Null texts count as empty, and all empty texts are one group. In a group the row with the
    smallest id stays (null ids last); of rows that repeat an id and a text, one stays. An
    empty table gives an empty result. Other columns of ``docs`` are not read.
    ``hash_bits`` below 64 makes collisions common, which tests use.
    """
    blocks = F.regexp_extract_all(F.col("t"), F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    texts = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias(TEXT_KEY),
                        normalised(F.col(text_col)).alias("t"))
    first = _named(texts, lambda e: _bucket(hash_bits, e), lambda e: e, blocks)
    # the row number is stored with the row: later steps read it and never number rows again
    rows = materialize(first.select(
        F.monotonically_increasing_id().alias("row"), "id", TEXT_KEY,
        F.sha2("t", 256).alias("text_sha256"), F.size("names").alias("n_blocks"), "names"))
    longest = rows.agg(F.max("n_blocks")).first()[0] or 0
    done = rows.filter("n_blocks <= 1")
    left = rows.filter("n_blocks > 1")
    while longest > 1:
        paired = left.withColumn("pairs", _pairs(F.col("names")))
        named = _named(paired, lambda e: _bucket(hash_bits, e), lambda e: e, F.col("pairs"))
        level = materialize(named.drop("pairs"))
        done = done.unionByName(level.filter(F.size("names") == 1))
        left = level.filter(F.size("names") > 1)
        longest = (longest + 1) // 2
    named = done.withColumn("name", F.struct(
        "n_blocks", F.get("names", F.lit(0)).alias("last"))).drop("names")
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    # only groups of two and more: the join back is small, and a hot group is split by AQE
    groups = materialize(named.groupBy("name").agg(F.min(order).alias("first"),
                                                   F.count(F.lit(1)).alias("size"))
                         .filter("size > 1"))
    joined = named.join(groups.withColumnRenamed("name", "shared"),
                        F.col("name").eqNullSafe(F.col("shared")), "left")
    return joined.select(
        F.col("id").alias(id_col),
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256", TEXT_KEY)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents repeat another's text, white space aside, and which one stays."""
    return exact_groups(read_table(spark, data_dir, "documents")).drop(TEXT_KEY)
