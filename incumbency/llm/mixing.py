"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of all words by its weight, up to a number of repeats. A document's
expected copies are its source's target over its source's size, scaled by the document's own
weight. The whole part of that number is certain. For the rest, documents are ranked by their
random odds divided by their inclusion odds, and taken in that order until the words of the
target are used up. Documents too long for the words that are left are passed over, so a source
ends within a short document of its target.

The random number of a document is a hash of its id and text: reruns agree, whatever the
partitions. The plan is one small row per source; documents are decided where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incumbency.llm.prefix_cut import prefix_cut
from incumbency.llm.rows import text_key
from incumbency.session import materialize
from incumbency.sources.tables import read_table

MAX_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
FILLS = 4


def word_count(text: Column) -> Column:
    """Words of a text, from the places where a word begins; null as 0."""
    spaced = F.translate(text, "\t\n\x0b\f\r", "     ")
    starts = F.regexp_count(spaced, F.lit(r"(?<![^ ])[^ ]"))
    return F.coalesce(starts, F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: all words, shared by weight 1, 2, 3, 1 ...
    in code-point order of the sources (null last), no target above ``max_copies`` times its
    source. What a full source leaves is shared among the others by weight.

    One row per source; the windows order sources, not documents.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    w = sizes.withColumn("weight", ((rank - 1) % 3 + 1).cast("double"))
    w = w.withColumn("cap", (max_copies * F.col("source_size")).cast("double"))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # words per unit of weight if this source and all fuller ones stay below their cap
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(full), F.lit(0.0)))
             / F.sum("weight").over(rest))
    levels = w.withColumn("level", level).withColumn(
        "open", F.col("level") * F.col("weight") <= F.col("cap"))
    shared = F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "level")))
    return levels.withColumn("_level", shared.over(everything)["level"]).withColumn(
        "target", F.least(F.col("cap"), F.coalesce(F.col("_level") * F.col("weight"), "cap"))
    ).select("source", "source_size", "target")


def _uniform(seed: int) -> Column:
    """A number strictly between 0 and 1 from a row's id and text."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_id", "_key"), 11)
    return (bits + F.lit(0.5)) / F.lit(float(2**53))


def _decisions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source", weight_col: str | None = None,
               max_copies: int = MAX_COPIES, seed: int = 11) -> DataFrame:
    weight = (F.greatest(F.coalesce(F.col(weight_col).cast("double"), F.lit(1.0)), F.lit(0.0))
              if weight_col else F.lit(1.0))
    every = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"),
                        text_key(text_col).alias("_key"), F.col(source_col).alias("_source"),
                        weight.alias("_weight"), word_count(F.col(text_col)).alias("_size"))
    rows = materialize(every.drop("_row"))
    sources = rows.groupBy(F.col("_source").alias("source")).agg(
        F.sum("_size").alias("source_size"), F.sum(F.col("_weight") * F.col("_size")).alias("weighted"))
    plan = targets(sources.select("source", "source_size"), max_copies)
    plan = plan.join(sources.select(F.col("source").alias("s"), "weighted"),
                     F.col("source").eqNullSafe(F.col("s"))).drop("s")
    plan = plan.withColumn("ratio", F.coalesce(F.try_divide("target", "weighted"), F.lit(0.0)))
    none = F.array().cast("array<struct<cut:double,most:double>>")
    plan = materialize(plan.withColumn("group", F.monotonically_increasing_id()).withColumn("cuts", none))

    expected = F.least(F.col("ratio") * F.col("_weight"), F.lit(float(max_copies)))
    whole = F.floor(expected + 1e-12)
    chance = F.greatest(expected - whole, F.lit(1e-9))
    odds = (_uniform(seed) / (1 - _uniform(seed))) / (chance / (1 - chance))
    taken = F.exists("cuts", lambda c: (F.col("_order") <= c["cut"]) & (F.col("_size") <= c["most"]))

    def decided(frame: DataFrame) -> DataFrame:
        joined = frame.join(plan, F.col("_source").eqNullSafe(F.col("source")))
        ranked = joined.withColumns({"_whole": whole, "_order": odds / (1 + odds)})
        return ranked.withColumn("_copies", (F.col("_whole") + (
            (F.col("_whole") < max_copies) & taken).cast("int")).cast("int"))

    for _ in range(FILLS):
        now = decided(rows)
        gaps = now.groupBy("group").agg((F.first("target") - F.sum(F.col("_copies") * F.col("_size")))
                                        .alias("budget"))
        gaps = materialize(gaps.filter("budget >= 1"))
        free = now.filter((F.col("_whole") < max_copies) & ~taken & (F.col("_size") > 0)).select(
            "group", F.col("_order").alias("key"), F.col("_size").cast("double").alias("amount"))
        free = materialize(free.join(gaps.withColumnRenamed("budget", "most"), "group")
                           .filter("amount <= most"))
        cuts = prefix_cut(free.select("group", "key", "amount"), gaps)
        cuts = cuts.join(gaps.withColumnRenamed("budget", "most"), "group").filter("cut is not null")
        new = cuts.select("group", F.array(F.struct("cut", "most")).alias("new"))
        plan = materialize(plan.join(new, "group", "left").withColumn(
            "cuts", F.concat("cuts", F.coalesce("new", none))).drop("new"))
    return decided(every)


def mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` plus ``_size`` (words), ``_source_size``, ``_target`` (of its source) and
    ``_copies``; options as for :func:`mixed`. Columns of ``docs`` with these names are replaced.
    """
    new = [F.col("_size"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
           F.col("_copies")]
    old = [c for c in docs.columns if c not in ("_size", "_source_size", "_target", "_copies")]
    return _decisions(docs, **options).select(*[F.col(f"_row.`{c}`") for c in old], *new)


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken (0 to ``max_copies`` times).

    Options: ``id_col``, ``text_col``, ``source_col``, ``max_copies``, ``seed`` and ``weight_col``,
    which scales a document's expected copies within its source (null: 1, negative: 0). Null and
    empty texts have no words and fill no target; a null source is a source of its own. Rows that
    repeat an id and a text are decided alike. An empty table gives an empty result.
    """
    times = _decisions(docs, **options).filter("_copies > 0")
    return times.select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with their size, their source's size and target, and the words taken."""
    return mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_copies") * F.col("_size")).alias("taken"))
