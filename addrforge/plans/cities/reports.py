"""Reports on the city hierarchy and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addrforge.operators import cities, integrity
from addrforge.sources.warehouse import read_tables


def unlinked_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unlinked district with its candidate municipal seat and why it is unlinked."""
    return cities.diagnose_districts(*read_tables(spark, data_dir, "cities"))


def city_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city with its root ancestor at any depth, flagging cycles."""
    return cities.find_root_cities(*read_tables(spark, data_dir, "cities"))


def municipality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streets, postal codes and neighbourhoods per municipality, including its districts."""
    tables = read_tables(spark, data_dir, "cities", "states", "streets", "postal_codes")
    return cities.rollup(*tables)


def check_geography_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling or inconsistent foreign keys across the geography tables."""
    table_names = (
        "states",
        "cities",
        "streets",
        "postal_codes",
        "cartography_features",
    )
    return integrity.find_invalid_references(
        *read_tables(spark, data_dir, *table_names)
    )
