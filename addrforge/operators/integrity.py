"""Summarize the geography tables and check their referential integrity after reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrforge.operators.faces import filter_face_features
from addrforge.operators.joins import lookup_join
from addrforge.operators.merge import union_all


def _references(
    df: DataFrame, primary_key: str, foreign_key: str, *extra_columns: str
) -> DataFrame:
    return df.filter(f"{foreign_key} IS NOT NULL").selectExpr(
        f"string({primary_key}) AS row_key",
        f"{foreign_key} AS reference",
        *extra_columns,
    )


def find_invalid_references(
    states: DataFrame,
    cities: DataFrame,
    streets: DataFrame,
    postal_codes: DataFrame,
    features: DataFrame,
) -> DataFrame:
    """Return (``rule``, ``row_key``, ``reference``) per invalid reference. Nulls are ignored."""
    city_ids = cities.select("id")
    rules = {
        "city_state": (_references(cities, "id", "state_id"), states.select("id")),
        "city_parent": (_references(cities, "id", "parent_city_id"), city_ids),
        "street_city": (_references(streets, "id", "city_id"), city_ids),
        "postal_city": (_references(postal_codes, "cep", "city_id"), city_ids),
        "face_city": (
            _references(filter_face_features(features), "id", "municipality_code"),
            cities.select("ibge_municipality_code").distinct(),
        ),
    }
    orphans = [
        lookup_join(
            references, targets.toDF("reference"), "reference", "left_anti"
        ).selectExpr(f"'{rule}' AS rule", "row_key", "reference")
        for rule, (references, targets) in rules.items()
    ]
    street_references = lookup_join(
        _references(postal_codes, "cep", "street_id", "city_id"),
        streets.selectExpr("id AS reference", "city_id AS street_city_id"),
        "reference",
    )
    street_violations = street_references.filter(
        "NOT city_id <=> street_city_id"
    ).selectExpr(
        "if(street_city_id IS NULL, 'postal_street', 'postal_street_city') AS rule",
        "row_key",
        "reference",
    )
    return union_all([*orphans, street_violations])


def state_summary(
    states: DataFrame,
    cities: DataFrame,
    streets: DataFrame,
    postal_codes: DataFrame,
    features: DataFrame,
) -> DataFrame:
    """Count each table's rows by the state of their city. Orphaned rows are excluded."""
    city_metrics = union_all(
        [
            streets.selectExpr("city_id AS id", "1 AS streets"),
            postal_codes.selectExpr(
                "city_id AS id",
                "1 AS postal_codes",
                "int(street_id IS NOT NULL) AS linked_codes",
            ),
        ]
    )
    assigned_codes = cities.selectExpr(
        "state_id", "ibge_municipality_code AS code"
    ).distinct()
    face_metrics = filter_face_features(features).selectExpr(
        "municipality_code AS code", "1 AS faces"
    )
    partial_counts = [
        cities.selectExpr(
            "state_id",
            "1 AS cities",
            "int(ibge_municipality_code IS NOT NULL) AS coded_cities",
            "int(parent_city_id IS NOT NULL) AS districts",
        ),
        _sum_by_key(city_metrics, "id")
        .join(cities.select("id", "state_id"), "id")
        .drop("id"),
        _sum_by_key(face_metrics, "code").join(assigned_codes, "code").drop("code"),
    ]
    counts_by_state = _sum_by_key(union_all(partial_counts), "state_id")
    joined = states.selectExpr("id AS state_id", "uf").join(
        counts_by_state, "state_id", "left"
    )
    return _sum_by_key(joined.drop("state_id"), "uf").fillna(0)


def _sum_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in df.columns if name != key]
    )
