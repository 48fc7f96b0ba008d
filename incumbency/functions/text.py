"""Description text: boilerplate removal, specific-word tokens and TF-IDF terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boilerplate markers of the award feed, removed case-blind before any text comparison:
# IGF::<word chars and commas>::IGF blocks and the bare words IGF, OT, CL, CT.
BOILERPLATE_RE = r"(?iU)IGF::[\w,]+::IGF|\bIGF\b|\bOT\b|\bCL\b|\bCT\b"

# Specific-word token: a letter followed by at least two letters, digits, &, / or -.
SPECIFIC_TOKEN_RE = r"[a-z][a-z0-9&/-]{2,}"

# Words too generic to tell two requirements apart; they do not count as specific words.
GENERIC_WORDS = """
a an and the of for to in on at by with from under fy base year option period award awards
new task order orders delivery call contract contracts labor support services service costs
cost program programs project research development funding funds price clin item items
requirement requirements purpose provide provides mod modification incremental other
function technical management professional
""".split()

# Word token for similarity terms: two or more Unicode word characters.
TERM_TOKEN_RE = r"(?U)\b\w\w+\b"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Boilerplate replaced by a space, lower-cased; null becomes ''."""
    return F.lower(F.regexp_replace(F.coalesce(_c(c), F.lit("")), BOILERPLATE_RE, " "))


def specific_words(c) -> Column:
    """Distinct specific-word tokens of the cleaned text, generic words removed."""
    toks = F.regexp_extract_all(clean_text(c), F.lit(SPECIFIC_TOKEN_RE), 0)
    generic = F.array(*[F.lit(w) for w in GENERIC_WORDS])
    return F.array_except(F.array_distinct(toks), generic)


def n_specific(c) -> Column:
    return F.size(specific_words(c)).cast("int")


def word_tokens(c) -> Column:
    """Word tokens of the cleaned text, in text order."""
    return F.regexp_extract_all(clean_text(c), F.lit(TERM_TOKEN_RE), 0)


def unigrams_and_bigrams(tokens: Column) -> Column:
    """Every token plus every pair of adjacent tokens joined by a space."""
    bigrams = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(1))),
        lambda i: F.concat_ws(" ", F.try_element_at(tokens, i), F.try_element_at(tokens, i + 1)),
    )
    return F.when(F.size(tokens) >= 2, F.concat(tokens, bigrams)).otherwise(tokens)
