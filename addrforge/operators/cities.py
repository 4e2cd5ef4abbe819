"""Seeding, deduplicating and rolling up states and cities."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    trim,
    when,
)

from addrforge.functions.addresses import seat_text
from addrforge.functions.text import fold, is_not_blank
from addrforge.operators.graph import find_terminal_nodes
from addrforge.operators.joins import flag_matches, lookup_join, resolve_code
from addrforge.operators.merge import (
    keep_last_per_key,
    with_updated_at,
    union_all,
    upsert,
    with_stored_or_new_ids,
)

CITY_KEY = ["state_id", "name"]
FILE_ORDER = ["path", "line_no"]

_IS_SEAT = "ibge_municipality_code IS NOT NULL AND parent_city_id IS NULL"
_IS_UNLINKED = "ibge_municipality_code IS NULL AND parent_city_id IS NULL"


def upsert_states(
    states: DataFrame, lines: DataFrame, id_offset: int, as_of: datetime
) -> DataFrame:
    """Upsert the last valid parsed line per ``uf``. New ids are greater than ``id_offset``."""
    valid_lines = lines.filter("reason IS NULL").select(
        "uf", *FILE_ORDER, "name", "external_code", "ibge_state_code"
    )
    latest = keep_last_per_key(valid_lines, ["uf"], FILE_ORDER).drop(*FILE_ORDER)
    return upsert(
        states,
        with_updated_at(
            with_stored_or_new_ids(latest, states, ["uf"], id_offset), as_of
        ),
        ["id"],
    )


def resolve_states(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``state_id`` to parsed city lines, marking those with an unknown state as rejected."""
    resolved = resolve_code(lines, states, "state_code", "state_id")
    reject_reason = when(isnull("state_id"), "unknown_state")
    return resolved.withColumn("reason", coalesce("reason", reject_reason))


def upsert_cities(
    cities: DataFrame,
    lines: DataFrame,
    id_offset: int,
    as_of: datetime,
    keep_codes: bool = False,
) -> DataFrame:
    """Upsert resolved city lines, keeping the last valid line per external code.

    An incoming city may now refer to a different place, so its IBGE code is reset unless
    ``keep_codes`` is set. New ids are greater than ``id_offset`` and follow external code order.
    """
    valid_lines = lines.filter("reason IS NULL").selectExpr(
        "code AS external_code", *FILE_ORDER, *CITY_KEY
    )
    latest = keep_last_per_key(valid_lines, ["external_code"], FILE_ORDER).drop(
        *FILE_ORDER
    )
    incoming = with_updated_at(
        with_stored_or_new_ids(latest, cities, ["external_code"], id_offset), as_of
    )
    if not keep_codes:
        incoming = incoming.withColumn(
            "ibge_municipality_code", lit(None).cast("bigint")
        )
    return upsert(cities, incoming, ["id"])


def _dedup_order() -> Column:
    return struct(isnull("external_code"), "external_code", "id")


def drop_duplicates(cities: DataFrame) -> DataFrame:
    """Deduplicate by state and exact name, keeping the lowest external code (nulls last), then id."""
    survivor = min_by(struct(*cities.columns), _dedup_order())
    return cities.groupBy(*CITY_KEY).agg(survivor.alias("city")).select("city.*")


def mark_duplicates(cities: DataFrame) -> DataFrame:
    """Add ``kept_id``: the id that :func:`drop_duplicates` keeps for the row's state and name."""
    survivors = cities.groupBy(*CITY_KEY).agg(
        min_by("id", _dedup_order()).alias("kept_id")
    )
    return lookup_join(cities, survivors, CITY_KEY).select(*cities.columns, "kept_id")


def _count_by_key(df: DataFrame, key: str, count_column: str) -> DataFrame:
    return df.groupBy(col(key).alias("id")).agg(count("*").alias(count_column))


def summarize_dedup_impact(
    cities: DataFrame, streets: DataFrame, postal_codes: DataFrame
) -> DataFrame:
    """Return each duplicate city with its ``kept_id`` and counts of the rows that reference it."""
    duplicates = mark_duplicates(cities).filter("id != kept_id")
    return (
        duplicates.select("id", *CITY_KEY, "external_code", "kept_id")
        .join(_count_by_key(streets, "city_id", "streets"), "id", "left")
        .join(_count_by_key(postal_codes, "city_id", "postal_codes"), "id", "left")
        .join(_count_by_key(cities, "parent_city_id", "districts"), "id", "left")
        .fillna(0, ["streets", "postal_codes", "districts"])
    )


def _unlinked_districts(cities: DataFrame) -> DataFrame:
    districts = cities.filter(_IS_UNLINKED).withColumn("seat_text", seat_text("name"))
    return districts.filter("seat_text IS NOT NULL").select(
        "id", "state_id", "seat_text"
    )


def match_districts_to_seats(cities: DataFrame) -> DataFrame:
    """Match each unlinked city named "District (Seat)" to its municipal seat.

    A seat is a city in the same state with an IBGE code, no parent and exactly that name.
    ``parent_city_id`` is the lowest matching id, and ``seats`` is the number of matches.
    """
    seats = (
        cities.filter(_IS_SEAT)
        .groupBy("state_id", trim("name").alias("seat_text"))
        .agg(F.min("id").alias("parent_city_id"), count("*").alias("seats"))
    )
    matched = lookup_join(
        _unlinked_districts(cities), seats, ["state_id", "seat_text"], "inner"
    )
    return matched.select("id", "parent_city_id", "seats")


def diagnose_districts(cities: DataFrame) -> DataFrame:
    """Return each unlinked district with its candidate seat and the reason it is unlinked."""
    exact_lookup = cities.groupBy("state_id", trim("name").alias("seat_text")).agg(
        expr(f"min(if({_IS_SEAT}, id, NULL)) AS linkable"),
        F.min("id").alias("seat_not_ready"),
    )
    by_normalized_name = cities.withColumn("seat_key", fold("name")).groupBy(
        "state_id", "seat_key"
    )
    districts = _unlinked_districts(cities).withColumn("seat_key", fold("seat_text"))
    matches = lookup_join(districts, exact_lookup, ["state_id", "seat_text"])
    matches = lookup_join(
        matches,
        by_normalized_name.agg(F.min("id").alias("spelling")),
        ["state_id", "seat_key"],
    )
    reasons = ["linkable", "seat_not_ready", "spelling"]
    reason = coalesce(
        *[when(isnotnull(name), name) for name in reasons], lit("no_seat")
    )
    return matches.select(
        "id", "seat_text", reason.alias("reason"), coalesce(*reasons).alias("seat_id")
    )


def find_root_cities(cities: DataFrame) -> DataFrame:
    """Resolve each city's root ancestor, flagging dangling parent references and cycles."""
    flagged = flag_matches(
        cities, cities.selectExpr("id AS parent_city_id"), "has_parent"
    )
    terminal_nodes = find_terminal_nodes(
        flagged.selectExpr("id AS node", "if(has_parent, parent_city_id, NULL) AS next")
    )
    root_lookup = cities.selectExpr(
        "id AS end",
        "ibge_municipality_code AS root_code",
        "if(parent_city_id IS NULL, 'root', 'dangling') AS outcome",
    )
    resolved = lookup_join(terminal_nodes, root_lookup, "end").withColumnRenamed(
        "node", "id"
    )
    return (
        cities.select("id")
        .join(resolved, "id", "left")
        .selectExpr(
            "id",
            "end AS root_id",
            "root_code",
            "int(steps) AS depth",
            "coalesce(outcome, 'loop') AS outcome",
        )
    )


def map_cities_to_municipalities(cities: DataFrame) -> DataFrame:
    """Map each ``city_id`` to its municipality: itself if it has an IBGE code, else its parent.

    A city is dropped if neither it nor its parent has a code.
    """
    parents = cities.selectExpr(
        "id AS parent_city_id", "ibge_municipality_code AS parent_code"
    )
    mapping = lookup_join(cities, parents, "parent_city_id").selectExpr(
        "id AS city_id",
        "if(ibge_municipality_code IS NULL, parent_city_id, id) AS municipality_id",
        "coalesce(ibge_municipality_code, parent_code) AS municipality_code",
    )
    return mapping.filter("municipality_code IS NOT NULL")


def rollup(
    cities: DataFrame, states: DataFrame, streets: DataFrame, postal_codes: DataFrame
) -> DataFrame:
    """Count streets, postal codes and distinct neighbourhoods per municipality, including districts."""
    neighborhood = when(is_not_blank("neighborhood_name"), fold("neighborhood_name"))
    per_city = union_all(
        [
            postal_codes.groupBy("city_id", "neighborhood_name")
            .agg(
                count("*").alias("postal_codes"),
                count("street_id").alias("linked_codes"),
            )
            .withColumn("neighborhood_name", neighborhood),
            streets.groupBy("city_id").agg(count("*").alias("streets")),
            cities.selectExpr(
                "id AS city_id", "int(ibge_municipality_code IS NULL) AS districts"
            ),
        ]
    )
    metric_columns = ["districts", "streets", "postal_codes", "linked_codes"]
    totals = (
        lookup_join(per_city, map_cities_to_municipalities(cities), "city_id", "inner")
        .groupBy(col("municipality_id").alias("id"))
        .agg(
            *[coalesce(F.sum(name), lit(0)).alias(name) for name in metric_columns],
            count_distinct("neighborhood_name").alias("neighborhoods"),
        )
    )
    cities_with_state = lookup_join(
        cities, states.selectExpr("id AS state_id", "uf"), "state_id"
    )
    return cities_with_state.join(totals, "id").selectExpr(
        "id AS city_id",
        "ibge_municipality_code AS municipality_code",
        "uf",
        *metric_columns,
        "neighborhoods",
    )
