"""Normalisation of codes, identifiers and company names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal-form words dropped from company names before comparing them.
LEGAL_FORM_WORDS = [
    "INC", "INCORPORATED", "LLC", "L L C", "CORP", "CORPORATION", "CO", "COMPANY", "LTD", "LP",
    "LLP", "PLLC", "PC", "THE", "DBA", "JV",
]
_LEGAL_FORM_RE = r"\b(" + "|".join(LEGAL_FORM_WORDS) + r")\b"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_name(c) -> Column:
    """Upper-case, every character outside A-Z, 0-9 and space to a space, legal-form words
    deleted, outer spaces trimmed (inner runs of spaces stay). Null reads as ''."""
    up = F.upper(F.coalesce(_c(c), F.lit("")))
    spaced = F.regexp_replace(up, r"[^A-Z0-9 ]", " ")
    return F.trim(F.regexp_replace(spaced, _LEGAL_FORM_RE, ""))


def norm_upper_id(c) -> Column:
    """Upper-cased identifier, empty text as null."""
    up = F.upper(_c(c))
    return F.when(up != "", up)


def alnum_id(c) -> Column:
    """Identifier with every character outside A-Z, a-z, 0-9 removed, upper-cased; empty is null."""
    s = F.upper(F.regexp_replace(_c(c), r"[^A-Za-z0-9]", ""))
    return F.when(s != "", s)


def vendor_id(parent_uei, recipient_uei, recipient_name) -> Column:
    """Resolved vendor: the parent's id, else the recipient's own id, else ``NAME:`` plus the
    normalised name. Never null."""
    return F.coalesce(norm_upper_id(parent_uei), norm_upper_id(recipient_uei),
                      F.concat(F.lit("NAME:"), norm_name(recipient_name)))


def office6(c) -> Column:
    """Issuing office: first six characters of an id at least six long."""
    c = _c(c)
    return F.when(F.length(c) >= 6, F.substring(c, 1, 6))
