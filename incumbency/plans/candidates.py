"""Predecessors in scope and the blocked join that finds their candidate follow-on awards.

The candidate join pairs each ended contract with later awards of the same office that
started near its end. Office equality alone would compare every predecessor of a busy office
with every award of that office, so the join is blocked further:

* time buckets: each award falls in one ``block_days`` bucket of its base date; each
  predecessor is copied into the few buckets its start window covers;
* reach: awards too early, too late, too small or too large for every predecessor are left out
  before the join;
* class or industry: the pair must share the product/service class or the industry code,
  so the join runs as two equi-joins, one on the class and one on the industry for pairs
  whose classes differ. The two branches are disjoint and need no de-duplication.

All other conditions stay residual predicates of the same joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incumbency.config import DEFAULT, Config
from incumbency.plans.awards import awards_from_dir, stored_awards
from incumbency.session import materialize



def _epoch():
    return F.lit("1970-01-01").cast("date")


def in_scope(awards: DataFrame, min_value: float, start, end, min_days: int) -> DataFrame:
    """Awards of at least ``min_value`` ending in [start, end], not construction (class not
    starting Y or Z; a missing class is kept), running at least ``min_days`` days."""
    start_ref = F.coalesce(F.col("start_date"), F.col("base_date"))
    return (awards
            .filter((F.col("obligated") >= min_value)
                    & F.col("end_date").between(F.lit(start), F.lit(end))
                    & ~F.coalesce(F.col("psc"), F.lit("")).rlike("^[YZ]")
                    & start_ref.isNotNull()
                    & (F.date_diff(F.col("end_date"), start_ref) >= min_days))
            .withColumn("start_ref", start_ref)
            .withColumn("duration_days", F.date_diff(F.col("end_date"), start_ref).cast("int")))


def predecessors(awards: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    s = cfg.scope
    return in_scope(awards, s.min_value, s.window_start, s.window_end, s.min_duration_days)


def predecessor_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ended contracts in scope for re-competition analysis, written as ``predecessors-<id>`` to
    the checkpoint folder."""
    p = materialize(predecessors(awards_from_dir(spark, data_dir)), "predecessors")
    return p.select("award_key", "office_code", "end_date", "start_ref", "duration_days",
                    "obligated")


def _size(prefix: str):
    return F.greatest(F.coalesce(F.col(f"{prefix}potential_value"), F.lit(0.0)),
                      F.col(f"{prefix}obligated"), F.lit(1.0))


PAIR_FIELDS = ["award_key", "piid", "parent_piid", "office_code", "base_date", "start_date",
               "end_date", "psc", "naics", "pop_state", "potential_value", "obligated",
               "vendor_id", "recipient_uei", "vendor_name_norm"]


def _blocked(preds: DataFrame, awards: DataFrame, fields: list[str], cfg: Config, place: str,
             quick: Column | None = None):
    """Both sides of the candidate join (``p_...``, ``s_...``), its two disjoint conditions, by class and by
    industry, and the logarithm of the size ratio."""
    s_cfg = cfg.scope
    w = s_cfg.block_days
    p = preds.select(*[F.col(c).alias("p_" + c) for c in fields]).withColumn("p_log_size", F.log(_size("p_")))
    # one row: the dates and sizes of all predecessors together
    span = p.agg(F.struct(F.min("p_end_date").alias("first"), F.max("p_end_date").alias("last"),
                          F.min("p_log_size").alias("least"), F.max("p_log_size").alias("most"))).scalar()
    lo = F.floor(F.date_diff(F.date_sub("p_end_date", s_cfg.succ_days_before_end), _epoch()) / w)
    hi = F.floor(F.date_diff(F.date_add("p_end_date", s_cfg.succ_days_after_end), _epoch()) / w)
    p = p.withColumn("p_bucket", F.explode(F.sequence(lo.cast("bigint"), hi.cast("bigint"))))
    s = (awards.select(*[F.col(c).alias("s_" + c) for c in fields if c in awards.columns])
         .filter(F.col("s_base_date").isNotNull() & F.col(f"s_{place}").isNotNull())
         .withColumn("s_bucket", F.floor(F.date_diff("s_base_date", _epoch()) / w).cast("bigint"))
         .withColumn("s_log_size", F.log(_size("s_")))
         .filter(F.col("s_base_date").between(F.date_sub(span["first"], s_cfg.succ_days_before_end),
                                              F.date_add(span["last"], s_cfg.succ_days_after_end))
                 & F.col("s_log_size").between(span["least"] - s_cfg.max_abs_log_size_ratio - 1e-6,
                                               span["most"] + s_cfg.max_abs_log_size_ratio + 1e-6)))

    logratio = F.log(_size("s_") / _size("p_"))
    # tested in this order for every pair of a block: dates and sizes are cheap and settle most pairs
    near_size = F.abs(F.col("s_log_size") - F.col("p_log_size")) <= F.lit(s_cfg.max_abs_log_size_ratio + 1e-9)
    first = (
        F.col("s_base_date").between(F.date_sub("p_end_date", s_cfg.succ_days_before_end),
                                     F.date_add("p_end_date", s_cfg.succ_days_after_end))
        & (F.col("s_base_date") > F.date_add(F.coalesce("p_base_date", "p_start_date"),
                                             s_cfg.succ_min_days_after_base))
        & near_size
    )
    if quick is not None:
        first &= quick
    residual = (
        first
        & (F.col("s_award_key") != F.col("p_award_key"))
        & ~F.coalesce(F.col("s_parent_piid") == F.col("p_parent_piid"), F.lit(False))
        & ~F.coalesce(F.col("s_parent_piid") == F.col("p_piid"), F.lit(False))
        & (F.abs(logratio) <= F.lit(s_cfg.max_abs_log_size_ratio))
    )
    same_block = (F.col(f"s_{place}") == F.col(f"p_{place}")) & (F.col("s_bucket") == F.col("p_bucket"))
    by_class = same_block & (F.col("s_psc") == F.col("p_psc")) & residual
    by_industry = (same_block & (F.col("s_naics") == F.col("p_naics"))
                   & ~F.coalesce(F.col("s_psc") == F.col("p_psc"), F.lit(False)) & residual)
    return p, s, [by_class, by_industry], logratio


def paired_awards(preds: DataFrame, awards: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """``award_key`` of every award in a candidate pair. The pairs aren't listed, since they grow faster than
    the awards: the search for an award ends at its first partner."""
    p, s, matches, _ = _blocked(preds, awards, PAIR_FIELDS, cfg, "office_code")
    found = [one.join(other, match, "left_semi").select(F.col(key).alias("award_key"))
             for match in matches for one, other, key in [(p, s, "p_award_key"), (s, p, "s_award_key")]]
    return reduce(DataFrame.unionByName, found).distinct()


def pairs(preds: DataFrame, awards: DataFrame, cfg: Config = DEFAULT, place: str = "office_code",
          keep: Column | None = None, more: dict[str, Column] | None = None,
          quick: Column | None = None) -> DataFrame:
    """Candidate (predecessor, successor) pairs with their comparison flags.

    Both awards have the same ``place``. A condition ``keep`` is tested inside the join, so pairs that
    fail it are never written or shuffled, and ``more`` adds columns. A cheap condition ``quick`` that ``keep``
    implies saves most of its work. All name the columns of the predecessor ``p_...`` and those of the
    successor ``s_...``."""
    fields = PAIR_FIELDS if keep is None else preds.columns
    p, s, matches, logratio = _blocked(preds, awards, fields, cfg, place, quick)
    by_class, by_industry = [s.join(p, match if keep is None else match & keep) for match in matches]
    both = by_class.unionByName(by_industry)
    same_vendor = (
        F.coalesce(F.col("s_vendor_id") == F.col("p_vendor_id"), F.lit(False))
        | F.coalesce(F.col("s_recipient_uei") == F.col("p_recipient_uei"), F.lit(False))
        | F.coalesce((F.length("s_vendor_name_norm") > 3)
                     & (F.col("s_vendor_name_norm") == F.col("p_vendor_name_norm")), F.lit(False))
    )
    return both.select(
        F.col("p_award_key").alias("pred_key"),
        F.col("s_award_key").alias("succ_key"),
        F.date_diff("s_base_date", "p_end_date").cast("int").alias("gap_days"),
        (F.col("s_psc") == F.col("p_psc")).alias("psc_match"),
        (F.col("s_naics") == F.col("p_naics")).alias("naics_match"),
        F.coalesce(F.col("p_psc"), F.lit("")).rlike("^[A-Z]").alias("is_service"),
        F.coalesce(F.col("s_pop_state") == F.col("p_pop_state"), F.lit(False)).alias("pop_match"),
        F.coalesce(F.col("s_pop_state") != F.col("p_pop_state"), F.lit(False)).alias("pop_conflict"),
        logratio.alias("size_logratio"),
        same_vendor.alias("same_vendor"),
        *[c.alias(name) for name, c in (more or {}).items()],
    )


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later awards of the same office that could have replaced each ended contract, written as
    ``candidates-<id>`` to the checkpoint folder."""
    awards = stored_awards(spark, data_dir, PAIR_FIELDS)
    return materialize(pairs(predecessors(awards), awards), "candidates")


def blocking_sizes(preds: DataFrame, cands: DataFrame) -> DataFrame:
    per_pred = cands.groupBy("pred_key").agg(F.count(F.lit(1)).alias("n"))
    p = preds.select("award_key", "office_code").join(
        per_pred.withColumnRenamed("pred_key", "award_key"), "award_key", "left")
    return p.groupBy("office_code").agg(
        F.count(F.lit(1)).alias("n_predecessors"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_pairs"),
        F.count("n").alias("n_matched_predecessors"))


def blocking_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per office: predecessors, candidate pairs and matched predecessors (matching work)."""
    awards = stored_awards(spark, data_dir, PAIR_FIELDS)
    preds = predecessors(awards)
    return blocking_sizes(preds, pairs(preds, awards))
