"""Deduplicate cities while preserving referential integrity."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr, isnotnull, lit, min_by, struct

from addrforge.functions.times import timestamp
from addrforge.operators.cities import CITY_KEY, mark_duplicates
from addrforge.operators.joins import lookup_join
from addrforge.operators.merge import union_all, update_where
from addrforge.operators.streets import STREET_KEY
from addrforge.sources.scratch import stage


@dataclass(frozen=True)
class RepairResult:
    """The three repaired ``tables``, a change log, and (``id``, ``kept_id``) of removed rows."""

    tables: dict[str, DataFrame]
    effects: DataFrame
    removed_cities: DataFrame
    removed_streets: DataFrame

    def leftovers(
        self, cities: DataFrame, streets: DataFrame, postal_codes: DataFrame
    ) -> DataFrame:
        """Return the removed ids that these tables still reference. The result should be empty."""
        city_ids = [
            cities.select("parent_city_id"),
            *(df.select("city_id") for df in (streets, postal_codes)),
        ]
        checks = [(ids, self.removed_cities) for ids in city_ids]
        checks.append((postal_codes.select("street_id"), self.removed_streets))
        return union_all(
            lookup_join(ids.toDF("id"), removed, "id", "left_semi")
            for ids, removed in checks
        )


def _remap_references(
    df: DataFrame, column: str, id_map: DataFrame, as_of: datetime
) -> DataFrame:
    """Remap a foreign key to the kept ids, setting ``updated_at`` and ``_moved`` if it changes."""
    joined = lookup_join(
        df, id_map.selectExpr(f"id AS {column}", "kept_id AS _kept_id"), column
    )
    updates = {
        column: col("_kept_id"),
        "updated_at": timestamp(as_of),
        "_moved": lit(True),
    }
    return update_where(joined, isnotnull("_kept_id"), updates).select(*df.columns)


def _find_duplicate_streets(streets: DataFrame, removed_cities: DataFrame) -> DataFrame:
    """Find duplicates caused by remapping. Prefer to keep an unmoved street, then the lowest id."""
    target_cities = removed_cities.selectExpr("kept_id AS city_id").distinct()
    street_keys = streets.select("id", *STREET_KEY, "_moved")
    affected = stage(lookup_join(street_keys, target_cities, "city_id", "left_semi"))
    survivors = affected.groupBy(*STREET_KEY).agg(
        min_by("id", struct("_moved", "id")).alias("kept_id"),
        bool_or("_moved").alias("met"),
    )
    candidates = lookup_join(affected, survivors.filter("met"), STREET_KEY, "inner")
    return candidates.filter("id != kept_id").select("id", "kept_id", "city_id")


def repair_references(
    cities: DataFrame, streets: DataFrame, postal_codes: DataFrame, as_of: datetime
) -> RepairResult:
    """Deduplicate cities and remap their districts, streets and postal codes to the kept cities.

    A city never becomes its own parent. Null and already dangling references are left unchanged.
    """
    duplicates = mark_duplicates(cities.select("id", "external_code", *CITY_KEY))
    removed_cities = stage(duplicates.filter("id != kept_id").select("id", "kept_id"))
    cities, streets, postal_codes = (
        df.withColumn("_moved", lit(False)) for df in (cities, streets, postal_codes)
    )

    cities = cities.join(removed_cities, "id", "left_anti")
    cities = _remap_references(cities, "parent_city_id", removed_cities, as_of)
    is_own_parent = expr("_moved AND parent_city_id = id")
    cities = update_where(cities, is_own_parent, {"parent_city_id": lit(None)})

    streets = _remap_references(streets, "city_id", removed_cities, as_of)
    removed_streets = stage(_find_duplicate_streets(streets, removed_cities))
    streets = streets.join(removed_streets, "id", "left_anti")

    postal_codes = _remap_references(postal_codes, "city_id", removed_cities, as_of)
    postal_codes = _remap_references(postal_codes, "street_id", removed_streets, as_of)

    def build_effects(
        df: DataFrame, table_name: str, effect: str, *exprs: str
    ) -> DataFrame:
        key_exprs = (
            f"'{table_name}' AS table_name",
            f"string({df.columns[0]}) AS row_key",
        )
        return df.selectExpr(*key_exprs, f"'{effect}' AS effect", *exprs)

    effects = [
        build_effects(removed_cities, "cities", "removed", "kept_id AS city_id"),
        build_effects(
            cities.filter("_moved"), "cities", "updated", "parent_city_id AS city_id"
        ),
        build_effects(
            removed_streets, "streets", "removed", "city_id", "kept_id AS street_id"
        ),
        build_effects(streets.filter("_moved"), "streets", "updated", "city_id"),
        build_effects(
            postal_codes.filter("_moved"),
            "postal_codes",
            "updated",
            "city_id",
            "street_id",
        ),
    ]
    tables = {"cities": cities, "streets": streets, "postal_codes": postal_codes}
    repaired_tables = {name: df.drop("_moved") for name, df in tables.items()}
    return RepairResult(
        repaired_tables, union_all(effects), removed_cities, removed_streets
    )
