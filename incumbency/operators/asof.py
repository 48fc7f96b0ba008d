"""Point-in-time aggregates over trailing calendar windows, without range joins.

A probe asks: over facts with the same key and ``years_before(as_of) <= day < as_of``,
what is the count, sum, number of distinct items, or sum of squared per-item totals?
A direct range join compares every probe with every fact of its key, which is quadratic
for a busy key. Here every question becomes a prefix sum over a compact stream:

* facts are first aggregated per (key, day), so a key contributes at most one row per
  calendar day however many facts it holds;
* the probe dates of a key are de-duplicated the same way and merged into the stream;
* one running-sum window per key reads the prefix at each probe date; a trailing window is
  the difference of two prefixes (at ``as_of`` and at ``years_before(as_of)``).

Distinct counts and sums of squares use a sweep: each fact is visible to probes with
``as_of`` in ``[day + 1, exit(day))``; visibility runs of one (key, item) become +1/-1
events (or changes of the item's running total), and the prefix of those events at a probe
date is the distinct count (or the sum of squares) of that probe's window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(30,6)"


def visible_from(day: Column) -> Column:
    """First observation date that sees a fact dated ``day``."""
    return F.date_add(day, 1)


def visible_until(day: Column, years: int) -> Column:
    """First observation date whose trailing ``years`` window no longer holds ``day``.

    With ``e = day + 1`` it is ``e`` plus ``years`` calendar years, one day later when
    ``e`` is 29 February (the look-back from 28 February still reaches 29 February).
    """
    e = F.date_add(day, 1)
    leap_day = (F.month(e) == 2) & (F.dayofmonth(e) == 29)
    return F.date_add(F.add_months(e, 12 * years), F.when(leap_day, 1).otherwise(0))


def _not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def prefix_at(events: DataFrame, points: DataFrame, keys: list[str], values: list[str],
              inclusive: bool) -> DataFrame:
    """Running sums of ``values`` per key read at each point date.

    ``events``: keys, ``day``, values. ``points``: keys, ``day``. Returns one row per distinct
    point (keys, day) with the sums of events dated before the point (``inclusive=False``) or
    on or before it (``inclusive=True``); null when there is none.
    """
    ev_kind, pt_kind = (0, 1) if inclusive else (1, 0)
    types = dict(events.dtypes)
    ev = (events.groupBy(*keys, "day").agg(*[F.sum(v).alias(v) for v in values])
          .withColumn("_kind", F.lit(ev_kind)))
    pt = points.select(*keys, "day").distinct().withColumn("_kind", F.lit(pt_kind))
    for v in values:
        pt = pt.withColumn(v, F.lit(None).cast(types[v]))
    stream = ev.unionByName(pt)
    w = (Window.partitionBy(*keys).orderBy("day", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    run = stream.select(*keys, "day", "_kind", *[F.sum(v).over(w).alias(v) for v in values])
    return run.filter(F.col("_kind") == pt_kind).drop("_kind")


def _lookup(probes: DataFrame, table: DataFrame, keys: list[str], probe_day: str,
            values: list[str], suffix: str) -> DataFrame:
    t = table.select(*keys, F.col("day").alias(probe_day),
                     *[F.col(v).alias(v + suffix) for v in values])
    return probes.join(t, keys + [probe_day], "left")


def trailing_sums(facts: DataFrame, probes: DataFrame, keys: list[str], fact_day: str,
                  values: list[str], as_of: str, since: str | None) -> DataFrame:
    """``probes`` plus, per value, the sum over facts with equal keys and
    ``since <= fact_day < as_of`` (``since=None``: all earlier facts). Null keys match
    nothing; sums over no fact are 0."""
    f = _not_null(facts, keys + [fact_day]).select(*keys, F.col(fact_day).alias("day"), *values)
    pts = _not_null(probes, keys).select(*keys, F.col(as_of).alias("day"))
    if since is not None:
        pts = pts.unionByName(_not_null(probes, keys).select(*keys, F.col(since).alias("day")))
    pts = pts.filter(F.col("day").isNotNull())
    table = prefix_at(f, pts, keys, values, inclusive=False)
    out = _lookup(probes, table, keys, as_of, values, "__hi")
    if since is not None:
        out = _lookup(out, table, keys, since, values, "__lo")
    for v in values:
        hi = F.coalesce(F.col(v + "__hi"), F.lit(0))
        lo = F.coalesce(F.col(v + "__lo"), F.lit(0)) if since is not None else F.lit(0)
        out = out.withColumn(v, hi - lo)
    drop = [v + "__hi" for v in values] + ([v + "__lo" for v in values] if since else [])
    return out.drop(*drop)


def _runs(facts: DataFrame, keys: list[str], item: str, fact_day: str, years: int) -> DataFrame:
    """Visibility intervals of each (key, item) merged into runs: rows (keys, day, delta)
    with +1 where a run starts and -1 where it ends."""
    f = (_not_null(facts, keys + [item, fact_day])
         .select(*keys, item, F.col(fact_day).alias("d")).distinct())
    f = f.withColumn("entry", visible_from(F.col("d"))).withColumn(
        "exit", visible_until(F.col("d"), years))
    w = Window.partitionBy(*keys, item).orderBy("d")
    prev_exit = F.lag("exit").over(w)
    next_entry = F.lead("entry").over(w)
    f = f.select(*keys, "entry", "exit",
                 (prev_exit.isNull() | (F.col("entry") >= prev_exit)).alias("starts"),
                 (next_entry.isNull() | (next_entry >= F.col("exit"))).alias("ends"))
    starts = f.filter("starts").select(*keys, F.col("entry").alias("day"), F.lit(1).alias("delta"))
    ends = f.filter("ends").select(*keys, F.col("exit").alias("day"), F.lit(-1).alias("delta"))
    return starts.unionByName(ends)


def trailing_distinct(facts: DataFrame, probes: DataFrame, keys: list[str], item: str,
                      fact_day: str, as_of: str, years: int, out: str) -> DataFrame:
    """``probes`` plus ``out`` = number of distinct non-null ``item`` among facts with
    equal keys and ``years_before(as_of) <= fact_day < as_of`` (0 when none)."""
    deltas = _runs(facts, keys, item, fact_day, years)
    pts = _not_null(probes, keys + [as_of]).select(*keys, F.col(as_of).alias("day"))
    table = prefix_at(deltas, pts, keys, ["delta"], inclusive=True)
    res = _lookup(probes, table, keys, as_of, ["delta"], "")
    return res.withColumn(out, F.coalesce(F.col("delta"), F.lit(0)).cast("bigint")).drop("delta")


def trailing_sum_of_squares(facts: DataFrame, probes: DataFrame, keys: list[str], item: str,
                            fact_day: str, value: str, as_of: str, years: int,
                            sq_out: str, sum_out: str) -> DataFrame:
    """``probes`` plus ``sq_out`` = sum over items of (item's ``value`` total in the window)^2
    and ``sum_out`` = the window total, for facts with equal keys and
    ``years_before(as_of) <= fact_day < as_of``. Exact decimal arithmetic, so adding and
    removing large totals leaves no rounding residue."""
    f = (_not_null(facts, keys + [item, fact_day])
         .select(*keys, item, F.col(fact_day).alias("d"), F.col(value).cast(MONEY).alias("v"))
         .groupBy(*keys, item, "d").agg(F.sum("v").alias("v")))
    enter = f.select(*keys, item, visible_from(F.col("d")).alias("t"), F.col("v").alias("dv"))
    leave = f.select(*keys, item, visible_until(F.col("d"), years).alias("t"),
                     (-F.col("v")).alias("dv"))
    ev = enter.unionByName(leave).groupBy(*keys, item, "t").agg(F.sum("dv").alias("dv"))
    w = (Window.partitionBy(*keys, item).orderBy("t")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    s = F.sum("dv").over(w)
    ev = ev.select(*keys, "t", "dv", s.alias("s"))
    ev = ev.select(*keys, F.col("t").alias("day"), F.col("dv").alias("ds"),
                   (F.col("s") * F.col("s") - (F.col("s") - F.col("dv")) * (F.col("s") - F.col("dv")))
                   .alias("dsq"))
    pts = _not_null(probes, keys + [as_of]).select(*keys, F.col(as_of).alias("day"))
    table = prefix_at(ev, pts, keys, ["dsq", "ds"], inclusive=True)
    res = _lookup(probes, table, keys, as_of, ["dsq", "ds"], "")
    return (res.withColumn(sq_out, F.coalesce(F.col("dsq"), F.lit(0)))
            .withColumn(sum_out, F.coalesce(F.col("ds"), F.lit(0))).drop("dsq", "ds"))
