"""Text-to-type parsing that yields null instead of failing (works with ANSI mode on)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c

_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def iso_date(c) -> Column:
    """``YYYY-MM-DD`` text as a date; anything else (including impossible days) is null."""
    c = _c(c)
    return F.when(c.rlike(_ISO_DATE), c.try_cast("date"))


def iso_date_prefix(c, n: int = 10) -> Column:
    """Date from the first ``n`` characters (e.g. the date part of a timestamp text)."""
    return iso_date(F.substring(_c(c), 1, n))


def iso_timestamp_prefix(c) -> Column:
    """Timestamp (no zone) from the first 19 characters ``YYYY-MM-DD HH:MM:SS``."""
    s = F.substring(_c(c), 1, 19)
    return F.when(s.rlike(_ISO_TS), s.try_cast("timestamp_ntz"))


def number(c) -> Column:
    """Decimal text as a double; anything else (``NaN``, ``Infinity``, ``12d``) is null."""
    c = _c(c)
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def integer(c) -> Column:
    """Integer text as an int; empty or non-numeric text is null."""
    return _c(c).try_cast("int")


def empty_to_null(c) -> Column:
    c = _c(c)
    return F.when(c != "", c)
