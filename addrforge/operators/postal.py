"""Cleaning, merging and analysing postal rows.

A *raw row* has the six text fields of a postal file. It is *valid* if it is not flagged inactive
and its city code is an integer, and *usable* if that code also matches a known city.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from addrforge.functions import addresses
from addrforge.functions.text import fold, parse_integer, strip_to_empty, strip_to_null
from addrforge.operators.barrier import with_columns_no_pushdown
from addrforge.operators.cities import mark_duplicates
from addrforge.operators.joins import lookup_join, resolve_code
from addrforge.operators.merge import keep_last_per_key, union_all
from addrforge.operators.ordering import collapse_runs
from addrforge.sources.scratch import checkpoint

REJECTION_REASONS = ("inactive", "bad_city_code", "unknown_city")

# Filter predicates for classified rows.
IS_USABLE = "reason IS NULL"
IS_VALID = "reason IS NULL OR reason = 'unknown_city'"

# 2^14 registers give a distinct count a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def parse_fields(raw: DataFrame) -> DataFrame:
    """Add the eight-digit ``code``, the integer ``city`` code (or null) and ``inactive``."""
    parsed_cols = {
        "city": parse_integer("city_code"),
        "inactive": addresses.is_inactive("active"),
    }
    return with_columns_no_pushdown(raw, **parsed_cols).withColumn(
        "code", addresses.postal_code("cep")
    )


def valid_rows(raw: DataFrame) -> DataFrame:
    """Parse the raw rows and keep the valid ones."""
    return parse_fields(raw).filter("city IS NOT NULL AND NOT inactive")


def classify_rows(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Parse the raw rows and add ``city_id`` and a rejection ``reason`` (null if usable)."""
    reason = (
        when(col("inactive"), "inactive")
        .when(isnull("city"), "bad_city_code")
        .when(isnull("city_id"), "unknown_city")
    )
    return resolve_code(parse_fields(raw), cities, "city", "city_id").withColumn(
        "reason", reason
    )


def clean_rows(
    raw: DataFrame, passthrough_cols: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Return valid rows with a normalised code, integer city code and trimmed, untruncated text."""
    return valid_rows(raw).select(
        *passthrough_cols,
        col("code").alias("cep"),
        col("city").alias("city_code"),
        strip_to_empty("street").alias("street"),
        strip_to_null("complement").alias("complement"),
        strip_to_null("neighborhood").alias("neighborhood"),
    )


def get_latest_usable_rows(classified: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest usable row per code, as postal code table columns plus ``order_by``."""
    return get_latest_per_code(classified.filter(IS_USABLE), order_by)


def get_latest_per_code(usable: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Like :func:`get_latest_usable_rows`, but assume that all input rows are usable."""
    latest = keep_last_per_key(
        usable.select("code", *order_by, "city_id", "neighborhood", "complement"),
        ["code"],
        order_by,
    )
    return latest.select(
        col("code").alias("cep"),
        *order_by,
        "city_id",
        addresses.clean_text("neighborhood").alias("neighborhood_name"),
        addresses.clean_text("complement").alias("complement_hint"),
    )


def with_skip_reason(staged: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``winner_row_no`` (the code's latest usable row) and a skip ``reason`` for other rows."""
    classified = classify_rows(staged, cities)
    latest = (
        classified.filter(IS_USABLE)
        .groupBy("code")
        .agg(F.max("row_no").alias("winner_row_no"))
    )
    superseded = when(col("row_no") < col("winner_row_no"), "superseded")
    return lookup_join(classified, latest, "code").select(
        *staged.columns,
        "code",
        "city_id",
        "winner_row_no",
        coalesce("reason", superseded).alias("reason"),
    )


def change_feed(
    staged: DataFrame, cities: DataFrame, postal_codes: DataFrame
) -> DataFrame:
    """Return the inserts and updates a load would make, with old and new values, except no-ops."""
    values = struct(
        "city_id",
        col("neighborhood_name").alias("neighborhood"),
        col("complement_hint").alias("complement"),
    )
    incoming = get_latest_usable_rows(classify_rows(staged, cities), ["row_no"])
    return (
        incoming.select("cep", "row_no", values.alias("new"))
        .join(postal_codes.select("cep", values.alias("old")), "cep", "left")
        .filter("NOT old <=> new")
        .selectExpr(
            "cep",
            "if(old IS NULL, 'insert', 'update') AS change",
            "row_no",
            *[
                f"{side}.{name} AS {side}_{name}"
                for name in ("city_id", "neighborhood", "complement")
                for side in ("old", "new")
            ],
        )
    )


def version_history(staged: DataFrame) -> DataFrame:
    """Collapse each code's consecutive identical rows into versions, including inactive rows."""
    text_cols = ["street", "neighborhood", "complement"]
    tracked_cols = ["city_code", *text_cols, "is_active"]
    cleaned = (
        parse_fields(staged)
        .filter("city IS NOT NULL")
        .withColumns({name: strip_to_null(name) for name in text_cols})
        .selectExpr(
            "code AS cep",
            "row_no",
            "city AS city_code",
            *text_cols,
            "NOT inactive AS is_active",
        )
    )
    return collapse_runs(cleaned, "row_no", tracked_cols, within=["cep"]).selectExpr(
        "cep",
        "run_no AS version",
        *tracked_cols,
        "first AS from_row_no",
        "next_first AS to_row_no",
        "row_count",
    )


def find_city_conflicts(staged: DataFrame) -> DataFrame:
    """Find codes whose valid rows map to several cities, with the latest and most frequent city."""
    per_city = (
        valid_rows(staged)
        .groupBy("code", "city")
        .agg(count("*").alias("rows"), F.max("row_no").alias("last_row_no"))
    )
    return (
        per_city.groupBy(col("code").alias("cep"))
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("city_codes"),
            max_by("city", "last_row_no").alias("last_city_code"),
            min_by("city", struct(-col("rows"), "city")).alias("top_city_code"),
            F.max("rows").alias("top_rows"),
        )
        .filter("city_codes > 1")
    )


def find_retired_codes(postal_codes: DataFrame, staged: DataFrame) -> DataFrame:
    """Find stored codes that are missing from ``staged`` or whose latest staged row is inactive."""
    parsed = staged.select(
        addresses.postal_code("cep").alias("cep"),
        addresses.is_inactive("active").alias("inactive"),
        "row_no",
        "received_at",
    )
    last_active = parsed.groupBy("cep").agg(
        expr("max(if(inactive, NULL, row_no)) AS last_active")
    )
    deactivated = (
        lookup_join(parsed.filter("inactive"), last_active, "cep")
        .filter("last_active IS NULL OR row_no > last_active")
        .groupBy("cep")
        .agg(
            F.min("row_no").alias("since_row_no"),
            min_by("received_at", "row_no").alias("since_received_at"),
        )
    )
    return (
        postal_codes.join(last_active, "cep", "left")
        .join(deactivated, "cep", "left")
        .filter("last_active IS NULL OR since_row_no IS NOT NULL")
        .selectExpr(
            "cep",
            "city_id",
            "if(since_row_no IS NULL, 'not_delivered', 'inactive') AS reason",
            "since_row_no",
            "since_received_at",
        )
    )


def coverage_by_state(
    staged: DataFrame, cities: DataFrame, states: DataFrame
) -> DataFrame:
    """Compute per-state coverage of a load into an empty table, after deduplicating cities.

    ``lost_rows`` counts valid rows that match no city because they reference a removed duplicate.
    """
    flagged_cities = checkpoint(
        mark_duplicates(cities).selectExpr("*", "id != kept_id AS removed")
    )
    city_by_code = flagged_cities.groupBy(col("external_code").alias("city")).agg(
        F.min(struct("removed", "id", "state_id")).alias("owner")
    )
    valid_df = valid_rows(staged).select("code", "city", "row_no")
    retained_codes = city_by_code.filter("NOT owner.removed").select(
        "city", "owner.id", "owner.state_id"
    )
    codes_per_city = (
        lookup_join(valid_df, retained_codes, "city", "inner")
        .groupBy("code")
        .agg(*[max_by(name, "row_no").alias(name) for name in ("id", "state_id")])
        .groupBy("state_id", "id")
        .agg(lit(1).alias("covered_cities"), count("*").alias("postal_codes"))
    )
    removed_codes = flagged_cities.filter("removed").selectExpr(
        "external_code AS city", "state_id"
    )
    orphaned_codes = removed_codes.distinct().join(retained_codes, "city", "left_anti")
    orphaned_counts = (
        valid_df.groupBy("city")
        .agg(count("*").alias("lost_rows"))
        .join(orphaned_codes, "city")
    )
    retained_cities = flagged_cities.filter("NOT removed").selectExpr(
        "state_id", "1 AS cities"
    )

    metric_cols = ["cities", "covered_cities", "postal_codes", "lost_rows"]
    sums = [F.sum(name).alias(name) for name in metric_cols]
    per_state = (
        union_all([retained_cities, codes_per_city.drop("id"), orphaned_counts])
        .groupBy("state_id")
        .agg(*sums)
    )
    state_metrics = states.selectExpr("id AS state_id", "uf").join(
        per_state, "state_id", "left"
    )
    return state_metrics.groupBy("uf").agg(*sums).fillna(0, metric_cols)


def build_code_ranges(postal_codes: DataFrame) -> DataFrame:
    """Collapse codes that are adjacent in sort order and belong to the same city into ranges."""
    return collapse_runs(postal_codes, "cep", ["city_id"]).selectExpr(
        "first AS first_cep", "last AS last_cep", "city_id", "row_count AS codes"
    )


def build_directory(
    postal_codes: DataFrame, streets: DataFrame, cities: DataFrame, states: DataFrame
) -> DataFrame:
    """Join each postal code to its street, city, municipality and state (null if unmatched)."""
    municipality = struct("name", col("ibge_municipality_code").alias("code"))
    parents = cities.select(
        col("id").alias("parent_city_id"), municipality.alias("parent")
    )
    cities_with_state = lookup_join(
        cities, states.selectExpr("id AS state_id", "uf"), "state_id"
    )
    city_lookup = lookup_join(cities_with_state, parents, "parent_city_id").select(
        col("id").alias("city_id"),
        col("name").alias("city_name"),
        coalesce("parent", municipality).alias("municipality"),
        "uf",
    )
    street_lookup = streets.selectExpr(
        "id AS street_id", "concat_ws(' ', nullif(street_type, ''), name) AS street"
    )
    return lookup_join(
        lookup_join(postal_codes, street_lookup, "street_id"), city_lookup, "city_id"
    ).selectExpr(
        "cep",
        "street",
        "neighborhood_name",
        "complement_hint",
        "city_name",
        "municipality.name AS municipality_name",
        "municipality.code AS municipality_code",
        "uf",
    )


def neighborhoods(postal_codes: DataFrame) -> DataFrame:
    """Return one row per city and normalised neighbourhood, using its most frequent spelling."""
    spellings = (
        postal_codes.groupBy("city_id", "neighborhood_name")
        .agg(
            count("*").alias("rows"),
            F.min("cep").alias("low"),
            F.max("cep").alias("high"),
        )
        .filter(strip_to_empty("neighborhood_name") != "")
        .withColumn("name_key", fold("neighborhood_name"))
    )
    most_frequent = F.min(struct(-col("rows"), "neighborhood_name"))[
        "neighborhood_name"
    ]
    return spellings.groupBy("city_id", "name_key").agg(
        most_frequent.alias("name"),
        count("*").alias("spellings"),
        F.sum("rows").alias("postal_codes"),
        F.min("low").alias("first_cep"),
        F.max("high").alias("last_cep"),
    )


def approximate_counts(staged: DataFrame) -> DataFrame:
    """Count valid rows and estimate distinct codes and streets, per state partition and overall.

    Only HyperLogLog sketches are shuffled, and the total comes from their union, not a second scan.
    """
    street_key = concat(col("city").cast("string"), lit("|"), strip_to_null("street"))
    sketches = (
        valid_rows(staged)
        .groupBy("uf")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("code", _SKETCH_BITS).alias("codes"),
            hll_sketch_agg(street_key, _SKETCH_BITS).alias("streets"),
        )
    )
    total = sketches.agg(
        lit("ALL").alias("uf"),
        coalesce(F.sum("rows"), lit(0)).alias("rows"),
        hll_union_agg("codes").alias("codes"),
        hll_union_agg("streets").alias("streets"),
    )
    rollup_levels = [
        sketches.withColumn("is_total", lit(False)),
        total.withColumn("is_total", lit(True)),
    ]
    return union_all(rollup_levels).selectExpr(
        "uf",
        "is_total",
        "rows AS valid_rows",
        "hll_sketch_estimate(codes) AS approx_codes",
        "hll_sketch_estimate(streets) AS approx_streets",
    )


def quality_counts() -> list[Column]:
    """Return aggregate expressions that count classified rows, in total and per category."""
    is_usable = expr(IS_USABLE)
    return [
        count("*").alias("row_count"),
        *[
            count_if(col("reason") == reason).alias(reason)
            for reason in REJECTION_REASONS
        ],
        count_if(is_usable).alias("usable"),
        count_if(is_usable & (col("code") == addresses.EMPTY_CODE)).alias("zero_codes"),
    ]
