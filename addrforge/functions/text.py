"""Unicode-aware text cleaning.

``strip`` removes all leading and trailing Unicode whitespace, whereas Spark's ``trim`` removes
spaces only. ``fold`` builds a matching key that ignores differences in case, accents and spacing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    java_method,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Spark has no Unicode normalization function, but it bundles ICU for its collations.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def strip_to_null(text: Column | str) -> Column:
    """Strip whitespace and return null if the result is empty."""
    return nullif(strip(text), lit(""))


def strip_to_empty(text: Column | str) -> Column:
    """Strip whitespace and replace null with an empty string."""
    return coalesce(strip(text), lit(""))


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character. Never returns null."""
    return strip_to_empty(text) != ""


def parse_integer(text: Column | str) -> Column:
    """Parse an optional sign and 1 to 18 ASCII digits as a bigint, or return null if invalid.

    Surrounding whitespace is ignored.
    """
    digits = regexp_extract(text, r"(?U)\A\s*([+-]?[0-9]{1,18})\s*\z", 1)
    return nullif(digits, lit("")).cast("bigint")


def _normalize(text: Column | str, method: str) -> Column:
    """Normalize non-ASCII text with ICU.

    Spark allows this call in a projection, but not in a join or aggregate.
    """
    normalized = java_method(lit(_NORMALIZER), lit(method), text, lit(False))
    return coalesce(when(octet_length(text) != length(text), normalized), text)


def compose(text: Column | str) -> Column:
    """Normalize text to the composed Unicode form (NFC)."""
    return _normalize(text, "compose")


def remove_accents(text: Column | str) -> Column:
    """Normalize text to the decomposed Unicode form (NFD) and remove nonspacing marks."""
    return regexp_replace(_normalize(text, "decompose"), r"\p{Mn}+", "")


def fold(text: Column | str) -> Column:
    """Remove accents, convert to lowercase, and collapse and trim whitespace."""
    return trim(regexp_replace(lower(remove_accents(text)), r"(?U)\s+", " "))


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of the text."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))
