"""Validate raw addresses against the address reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when, zeroifnull

from addrforge.functions.text import fold, is_not_blank
from addrforge.operators.joins import lookup_join
from addrforge.operators.postal import classify_rows
from addrforge.operators.streets import split_streets
from addrforge.sources.scratch import stage

# Verdicts that trigger a lookup for a suggested postal code.
MISMATCH_TYPES = ("unknown_code", "wrong_city", "wrong_street")

_STREET_KEY = ["city_id", "type_key", "name_key"]


def check_addresses(
    addresses: DataFrame, cities: DataFrame, streets: DataFrame, postal_codes: DataFrame
) -> DataFrame:
    """Check that the raw ``cep``, ``street`` and ``city_code`` of each ``row_no`` are consistent.

    Streets are matched on normalized type and name. On a mismatch, ``candidates`` counts the city's
    postal codes linked to a matching street, and ``suggested_cep`` is set if there is exactly one.
    """
    normalized_street = struct(
        "city_id", fold("street_type").alias("type_key"), fold("name").alias("name_key")
    )
    street_keys = streets.select(
        col("id").alias("street_id"), normalized_street.alias("linked")
    )
    codes = postal_codes.selectExpr("cep", "city_id AS stored_city_id", "street_id")
    codes = stage(lookup_join(codes, street_keys, "street_id"))
    street_codes = (
        codes.filter("linked.city_id = stored_city_id")
        .select("cep", "linked.*")
        .groupBy(*_STREET_KEY)
        .agg(count("*").alias("offered"), F.min("cep").alias("first_offer"))
    )

    parsed = split_streets(classify_rows(addresses, cities)).select(
        "row_no",
        col("code").alias("cep"),
        "city_id",
        fold("street_type").alias("type_key"),
        when(is_not_blank("street"), fold("street_name")).alias("name_key"),
    )
    verdict = (
        when(isnull("city_id"), "unknown_city")
        .when(isnull("stored_city_id"), "unknown_code")
        .when(col("stored_city_id") != col("city_id"), "wrong_city")
        .when(isnull("name_key") | isnull("linked"), "city_only")
        .when(col("linked") != struct(*_STREET_KEY), "wrong_street")
        .otherwise("confirmed")
    )
    validated = lookup_join(
        lookup_join(parsed, codes, "cep").withColumn("verdict", verdict),
        street_codes,
        _STREET_KEY,
    )
    num_candidates = zeroifnull(
        when(col("verdict").isin(*MISMATCH_TYPES), col("offered"))
    )
    suggestion = when(num_candidates == 1, col("first_offer")).alias("suggested_cep")
    return validated.select(
        "row_no",
        "cep",
        "city_id",
        "verdict",
        num_candidates.alias("candidates"),
        suggestion,
    )
