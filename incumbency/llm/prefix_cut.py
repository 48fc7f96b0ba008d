"""Per group, the longest prefix of rows (by a numeric key) whose amounts fit a budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incumbency.session import materialize

BINS = 4096


def prefix_cut(rows: DataFrame, budgets: DataFrame, passes: int = 2) -> DataFrame:
    """(``group``, ``cut``, ``taken``): rows with ``key`` <= ``cut`` fit into the budget.

    ``rows`` has ``group``, ``key`` (double) and ``amount`` (0 or more), ``budgets`` has
    ``group`` and ``budget``; ``cut`` is null where not even the first row fits. Rows of equal
    key are taken together or not at all.

    No group is ever sorted whole. Its keys are counted into bins, the bin where the budget
    runs out is counted into finer bins, and only the rows of the last bin are put in order.
    """
    ranges = rows.groupBy("group").agg(F.min("key").alias("lo"), F.max("key").alias("hi"))
    state = materialize(budgets.join(ranges, "group").withColumn("before", F.lit(0.0)))
    part = F.try_divide(F.col("key") - F.col("lo"), F.col("hi") - F.col("lo"))
    number = F.coalesce(F.least(F.floor(part * BINS), F.lit(BINS - 1)), F.lit(0))  # 0: one key only
    order = Window.partitionBy("group").orderBy("bin")
    for _ in range(passes):
        bins = (rows.join(state, "group").filter("key between lo and hi")
                .groupBy("group", number.alias("bin"))
                .agg(F.sum("amount").alias("amount"), F.min("key").alias("first"),
                     F.max("key").alias("last")))
        sums = bins.withColumn("sum", F.sum("amount").over(order))
        # the first bin that does not fit, or the last bin where all fit
        hit = (sums.join(state.select("group", "budget", "before"), "group")
               .withColumn("over", F.col("before") + F.col("sum") > F.col("budget"))
               .groupBy("group").agg(
                   F.first("budget").alias("budget"),
                   F.coalesce(F.min(F.when(F.col("over"), F.struct(
                       "bin", "first", "last", (F.col("before") + F.col("sum") - F.col("amount"))
                       .alias("before")))),
                       F.max(F.struct("bin", "first", "last", (F.col("before") + F.col("sum")
                             - F.col("amount")).alias("before")))).alias("b"),
                   F.first("before").alias("start")))
        # stored: one short row per group, and the next pass plans against it alone
        state = materialize(hit.select("group", "budget", F.col("b.first").alias("lo"),
                           F.col("b.last").alias("hi"), F.col("b.before").alias("before")))
    last = (rows.join(state, "group").filter("key between lo and hi")
            .groupBy("group", "key").agg(F.sum("amount").alias("amount"),
                                         F.first("budget").alias("budget"),
                                         F.first("before").alias("before")))
    upto = F.col("before") + F.sum("amount").over(Window.partitionBy("group").orderBy("key"))
    fits = last.withColumn("sum", upto).filter("sum <= budget").groupBy("group").agg(
        F.max("key").alias("cut"), F.max("sum").alias("taken"))
    # where no row of the last bin fits, the cut lies just below the bin
    below = F.when(F.col("before") > 0, F.col("lo") - F.abs("lo") * 1e-15 - 1e-300)
    return state.join(fits, "group", "left").select(
        "group", F.coalesce("cut", below).alias("cut"), F.coalesce("taken", "before").alias("taken"))
