"""Build, deduplicate and analyze the street table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, trim

from addrforge.functions.addresses import STREET_TYPES, street_name, extract_street_type
from addrforge.functions.text import fold, is_not_blank, strip_to_empty
from addrforge.functions.times import timestamp
from addrforge.operators import merge
from addrforge.operators.barrier import with_columns_no_pushdown
from addrforge.operators.joins import lookup_join
from addrforge.operators.postal import IS_VALID, valid_rows
from addrforge.operators.similarity import find_similar_rows
from addrforge.sources.scratch import checkpoint

STREET_KEY = ["city_id", "street_type", "name"]

# Maps normalized abbreviations to their full street type.
TYPE_ABBREVIATIONS = {"av": "avenida", "av.": "avenida"}


def split_streets(
    df: DataFrame, column: str = "street", types: Sequence[str] = STREET_TYPES
) -> DataFrame:
    """Add ``street_type`` and ``street_name``, both empty for a blank street and never null."""
    text, prefix = col("_text"), col("_prefix")
    stripped = df.withColumn("_text", strip_to_empty(column))
    return with_columns_no_pushdown(
        stripped, _prefix=extract_street_type(text, types)
    ).select(
        *df.columns,
        trim(prefix).alias("street_type"),
        street_name(text, prefix).alias("street_name"),
    )


def get_latest_delivered_streets(
    classified: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the street and ``order_by`` columns of the latest valid row for each postal code.

    Deduplication runs first, so a code is dropped if its latest row has no street or city.
    """
    valid = classified.filter(IS_VALID)
    latest = merge.keep_last_per_key(
        valid.select("code", *order_by, "city_id", "street"), ["code"], order_by
    )
    complete = latest.filter(isnotnull("city_id") & is_not_blank("street"))
    return split_streets(complete).selectExpr(
        "code AS cep", *order_by, "city_id", "street_type", "trim(street_name) AS name"
    )


def assign_street_ids(
    delivered: DataFrame, streets: DataFrame, id_offset: int
) -> DataFrame:
    """Assign each distinct delivered street its existing id or a new one above ``id_offset``."""
    distinct_streets = delivered.select(*STREET_KEY).distinct()
    return merge.with_stored_or_new_ids(
        distinct_streets, streets, STREET_KEY, id_offset
    )


def link_postal_codes(
    postal_codes: DataFrame,
    delivered: DataFrame,
    street_ids: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Link existing postal codes to their delivered street. Never inserts codes or clears links."""
    links = lookup_join(delivered, street_ids, STREET_KEY, "inner").selectExpr(
        "cep", "id AS street_id"
    )
    return merge.update(postal_codes, merge.with_updated_at(links, as_of), ["cep"])


def with_linked_codes(streets: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Add the count and minimum of the postal codes that reference each street."""
    by_street = postal_codes.filter("street_id IS NOT NULL").groupBy(
        col("street_id").alias("id")
    )
    code_stats = by_street.agg(
        count("*").alias("linked_codes"), F.min("cep").alias("first_cep")
    )
    return streets.join(code_stats, "id", "left").fillna(0, ["linked_codes"])


def find_spelling_variants(streets: DataFrame) -> DataFrame:
    """Return streets that are spelling variants, each with its canonical (lowest-id) street."""
    dedup_key = ["city_id", "type_key", "name_key"]
    normalized = checkpoint(
        streets.withColumn("name_key", fold("name"))
        .withColumn("type_key", fold("street_type"))
        .withColumn("type_key", merge.recode(col("type_key"), TYPE_ABBREVIATIONS))
    )
    canonical = (
        normalized.groupBy(*dedup_key)
        .agg(F.min("id").alias("kept_id"), count("*").alias("members"))
        .filter("members > 1")
        .join(streets.selectExpr("id AS kept_id", "name AS kept_name"), "kept_id")
    )
    variants = lookup_join(normalized, canonical, dedup_key, "inner").filter(
        "id != kept_id"
    )
    return variants.select("id", *STREET_KEY, "kept_id", "kept_name")


def remap_street_links(
    postal_codes: DataFrame, variants: DataFrame, as_of: datetime
) -> DataFrame:
    """Remap postal codes that reference a spelling variant to its canonical street."""
    joined = lookup_join(
        postal_codes, variants.selectExpr("id AS street_id", "kept_id"), "street_id"
    )
    updates = {"street_id": col("kept_id"), "updated_at": timestamp(as_of)}
    return merge.update_where(joined, isnotnull("kept_id"), updates).select(
        *postal_codes.columns
    )


def find_similar_pairs(streets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return same-city street pairs whose normalized names meet the trigram Jaccard threshold."""
    names = streets.select("id", "city_id", fold("name").alias("text"))
    return find_similar_rows(names, "city_id", threshold)


def find_frequent_names(staged: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return normalized street names found in at least ``min_support`` of valid, named rows.

    Rows are pre-aggregated by raw text, so each distinct text is split and normalized only once.
    This makes exact counts as cheap as an approximate sketch.
    """
    text_counts = valid_rows(staged).groupBy("street").count()
    name_counts = checkpoint(
        split_streets(text_counts)
        .select(fold("street_name").alias("name_key"), "count")
        .filter("name_key != ''")
        .groupBy("name_key")
        .agg(F.sum("count").alias("approx_rows"))
    )
    counts = name_counts.withColumn(
        "total_rows", name_counts.agg(F.sum("approx_rows")).scalar()
    )
    return counts.filter(col("approx_rows") >= col("total_rows") * min_support)
