"""Data quality checks, metrics and spatial queries on stored map features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addrforge.operators import cartography
from addrforge.sources.warehouse import read_tables

_FEATURES = "cartography_features"


def check_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find map features whose geometry is missing, empty, out of bounds or degenerate."""
    return cartography.find_invalid_geometries(*read_tables(spark, data_dir, _FEATURES))


def duplicate_feature_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate external keys within each layer. Loads never deduplicate them."""
    return cartography.find_duplicate_keys(*read_tables(spark, data_dir, _FEATURES))


def profile_feature_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types of each layer's free-form properties to show schema drift."""
    return cartography.profile_properties(*read_tables(spark, data_dir, _FEATURES))


def street_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total block-face length, in metres, of each named street per municipality."""
    return cartography.summarize_street_lengths(
        *read_tables(spark, data_dir, _FEATURES)
    )


def face_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and upper quantiles of face length per state, as outlier thresholds."""
    return cartography.compute_length_quantiles(
        *read_tables(spark, data_dir, _FEATURES)
    )


def municipality_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box and centre of each municipality per layer, for map views."""
    return cartography.compute_extents(*read_tables(spark, data_dir, _FEATURES))


def street_face_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report street name coverage per municipality: postal data only, map only, or both."""
    return cartography.compute_label_coverage(
        *read_tables(spark, data_dir, "streets", "cities", _FEATURES)
    )


def geocode_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each postal code from its street's faces, falling back to its municipality's."""
    tables = read_tables(
        spark, data_dir, "postal_codes", "streets", "cities", _FEATURES
    )
    return cartography.geocode(*tables)


def nearest_face(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest street face within 100 metres of each address point."""
    return cartography.reverse_geocode(*read_tables(spark, data_dir, _FEATURES))


def street_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each municipality's faces.

    Small components often indicate digitisation errors.
    """
    return cartography.find_network_components(*read_tables(spark, data_dir, _FEATURES))


def cluster_face_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each municipality's faces into compact zones of about 100, for fieldwork planning."""
    return cartography.zones(*read_tables(spark, data_dir, _FEATURES))
