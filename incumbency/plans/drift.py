"""Where the features of live contracts lie outside those that the models learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incumbency.plans.evaluation import score_counts
from incumbency.plans.features import (
    CONTRACT_FEATURES,
    HISTORY_FIELDS,
    INCUMBENT,
    KEY,
    MARKET,
    OFFICE,
    contract_columns,
    history_columns,
    stored_context,
    watch_probe_rows,
)
from incumbency.session import materialize

# What contract features read of an award besides its history.
CONTRACT_FIELDS = ["potential_value", "n_actions", "set_aside", "pricing"]

# how long a contract has run differs between ended and live ones by construction
LEFT_OUT = "elapsed_years"


def _long(rows: DataFrame, names: list[str], kind: str) -> DataFrame:
    """(live, feature, p): one row per row and feature."""
    values = F.array(*(F.struct(F.lit(n).alias("feature"), F.col(n).cast(kind).alias("p")) for n in names))
    return rows.select("live", F.inline(values))


def drift(rows: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """(feature, train_null, watch_null, shift) of ``rows`` with a flag ``live``.

    The first two are the shares of nulls on either side. ``shift`` compares the other values: for
    numbers the largest gap between the two cumulative distributions, for texts half the sum of the
    gaps between the shares of each value. It is 0 for like sides, 1 for sides without a common
    value or range, and null where a side has no value.
    """
    both = _long(rows, numbers, "double").withColumn("p", F.col("p").cast("string")).unionByName(_long(rows, texts, "string"))
    nulls = both.groupBy("feature").agg(*(
        F.avg(F.when(side, F.col("p").isNull().cast("double"))).alias(name)
        for name, side in (("train_null", ~F.col("live")), ("watch_null", F.col("live")))))

    known = _long(rows, numbers, "double").filter("p is not null").withColumn("y", F.col("live").cast("int"))
    gap = F.abs(F.try_divide(F.col("pos_below") + F.col("pos"), F.col("positives"))
                - F.try_divide(F.col("neg_below") + F.col("neg"), F.col("negatives")))
    of_numbers = score_counts(known, ["feature"]).groupBy("feature").agg(F.round(F.max(gap), 6).alias("shift"))

    counts = _long(rows, texts, "string").filter("p is not null").groupBy("feature", "p").agg(
        F.count_if("live").alias("pos"), F.count_if(~F.col("live")).alias("neg"))
    whole = counts.groupBy("feature").agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    gap = F.abs(F.try_divide("pos", "positives") - F.try_divide("neg", "negatives"))
    of_texts = counts.join(whole, "feature").groupBy("feature").agg((F.sum(gap) / 2).alias("shift"))
    return nulls.join(of_numbers.unionByName(of_texts), "feature", "left")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the contract and history features of live watched contracts differ from those of the
    ended contracts: scores of features that moved far are guesses."""
    awards, probes = stored_context(spark, data_dir, columns=[*HISTORY_FIELDS, *CONTRACT_FIELDS])
    live = watch_probe_rows(awards).select(*KEY, F.lit(True).alias("live"))
    rows = contract_columns(probes).select(*KEY, *CONTRACT_FEATURES).join(
        history_columns(probes, awards).select(*KEY, *INCUMBENT, *OFFICE, *MARKET), KEY)
    kinds = dict(rows.dtypes)
    names = [c for c in rows.columns if c not in (*KEY, LEFT_OUT)]
    # stored, since the comparison reads the rows several times
    rows = materialize(rows.join(live, KEY, "left").withColumn("live", F.coalesce("live", F.lit(False))))
    return drift(rows, [c for c in names if kinds[c] != "string"], [c for c in names if kinds[c] == "string"])
