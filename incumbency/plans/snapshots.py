"""Choosing published watchlist snapshots: the latest, a given date, and the one before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def snapshot_dates(history: DataFrame) -> DataFrame:
    """Distinct snapshot dates with the latest earlier date (``previous_date``, null for the
    first). The frame has one row per published week, so its window is tiny."""
    dates = history.select("snapshot_date").distinct()
    return dates.withColumn("previous_date",
                            F.lag("snapshot_date").over(Window.orderBy("snapshot_date")))


def current_date(history: DataFrame, snapshot_date: dt.date | str | None = None) -> DataFrame:
    """One row: the chosen snapshot date (default the latest) and the one before it."""
    if snapshot_date is None:
        chosen = history.agg(F.max("snapshot_date").alias("snapshot_date"))
    else:
        chosen = history.sparkSession.createDataFrame(
            [(dt.date.fromisoformat(str(snapshot_date)),)], "snapshot_date date")
    # the chosen date itself may have no rows yet
    dates = history.select(F.col("snapshot_date").alias("d")).distinct()
    return (chosen.join(dates, F.col("d") < F.col("snapshot_date"), "left")
            .groupBy("snapshot_date").agg(F.max("d").alias("previous_date")))


def snapshot_rows(history: DataFrame, snapshot_date: dt.date | str | None = None) -> DataFrame:
    """Rows of the chosen snapshot (default the latest)."""
    if snapshot_date is not None:
        d = dt.date.fromisoformat(str(snapshot_date))
        return history.filter(F.col("snapshot_date") == F.lit(d))
    # one-row frame: broadcasting it is always safe
    latest = history.agg(F.max("snapshot_date").alias("snapshot_date"))
    return history.join(F.broadcast(latest), "snapshot_date")


def current_and_previous(history: DataFrame, snapshot_date=None) -> tuple[DataFrame, DataFrame]:
    """(current rows, previous rows); previous is empty when the current is the first."""
    cur = current_date(history, snapshot_date)
    now = history.join(F.broadcast(cur.select("snapshot_date")), "snapshot_date")
    before = history.join(
        F.broadcast(cur.select(F.col("previous_date").alias("snapshot_date"))
                    .filter(F.col("snapshot_date").isNotNull())),
        "snapshot_date")
    return now, before
