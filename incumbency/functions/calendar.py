"""Calendar helpers: fiscal years and calendar-year look-backs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_year(c) -> Column:
    """Federal fiscal year: the calendar year, plus one from October on."""
    c = _c(c)
    return (F.year(c) + (F.month(c) >= 10).cast("int")).cast("int")


def years_before(c, years: int) -> Column:
    """The same calendar day ``years`` earlier; 29 Feb maps to 28 Feb."""
    return F.add_months(_c(c), -12 * years)
