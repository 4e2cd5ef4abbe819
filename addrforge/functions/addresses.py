"""Expressions for Brazilian-style postal codes, street names and place names."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    substr,
    substring,
    trim,
    try_element_at,
    upper,
    when,
)

from addrforge.functions.documents import typed_literal
from addrforge.functions.text import fold, strip_to_empty, strip_to_null

CODE_DIGITS = 8
EMPTY_CODE = "0" * CODE_DIGITS
TEXT_WIDTH = 255

# An official municipality code is a two-digit state code followed by five more digits.
CODES_PER_STATE = 100_000

# Values of the "active" flag that mark a postal row as inactive.
INACTIVE_FLAGS = ("0", "false", "f", "n", "no", "inativo", "nao", "não")

# Recognized street type prefixes.
STREET_TYPES = (
    "Avenida",
    "Rodovia",
    "Travessa",
    "Alameda",
    "Estrada",
    "Praça",
    "Praca",
    "Conjunto",
    "Quadra",
    "Chácara",
    "Chacara",
    "Sítio",
    "Sitio",
    "Jardim",
    "Parque",
    "Servidão",
    "Servidao",
    "Passagem",
    "Caminho",
    "Largo",
    "Vila",
    "Beco",
    "Via",
    "Rua",
    "Av.",
    "Av ",
)

# Matches the parenthesized municipal seat at the end of a district name, as in "District (Seat)".
SEAT_SUFFIX = r"(?U)\(([^)]+)\)\s*\z"


def postal_code(raw: Column | str) -> Column:
    """Normalize to the first eight ASCII digits, left-padded with zeros. No input is rejected."""
    digits = regexp_replace(coalesce(raw, lit("")), "[^0-9]+", "")
    return lpad(digits, CODE_DIGITS, "0")


def is_inactive(flag: Column | str) -> Column:
    """Return whether the flag marks a row as inactive. A missing flag counts as active."""
    return lower(strip_to_empty(flag)).isin(*INACTIVE_FLAGS)


def clean_text(raw: Column | str) -> Column:
    """Trim text and truncate it to the postal code table's column width. Blanks become null."""
    return substring(strip_to_null(raw), 1, TEXT_WIDTH)


def extract_street_type(street: Column, types: Sequence[str] = STREET_TYPES) -> Column:
    """Extract the longest whole-word type prefix of a trimmed street, as spelled in ``types``."""
    alternatives = "|".join(re.escape(t) for t in sorted(types, key=len, reverse=True))
    prefix = regexp_extract(street, rf"(?iu)\A({alternatives})(?=[ \t,.;-]|\z)", 1)
    canonical_types = typed_literal({t.upper(): t for t in types}, "map<string,string>")
    return coalesce(try_element_at(canonical_types, upper(prefix)), lit(""))


def street_name(street: Column, prefix: Column) -> Column:
    """Remove the type prefix and separators from a trimmed street, unless nothing would remain."""
    rest = regexp_replace(
        substr(street, length(prefix) + 1), r"(?U)\A\s*[,.;-]*\s*", ""
    )
    name = when(prefix != "", nullif(rest, lit("")))
    return substring(coalesce(name, street), 1, TEXT_WIDTH)


def street_label(street_type: Column | str, name: Column | str) -> Column:
    """Build the normalized full street name used as the lookup key for map data."""
    return fold(concat_ws(" ", street_type, name))


def seat_text(city_name: Column | str) -> Column:
    """Extract the municipal seat from a district name's trailing parentheses, or null if absent."""
    return trim(nullif(regexp_extract(city_name, SEAT_SUFFIX, 1), lit("")))


def state_code(municipality_code: Column | str) -> Column:
    """Extract the official state code from a municipality code."""
    return call_function("div", municipality_code, lit(CODES_PER_STATE))
