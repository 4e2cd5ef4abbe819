"""Load street faces into the map layer and diff incoming files against it."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    size,
    when,
)

from addrforge.functions import geometry
from addrforge.functions.documents import parse_object
from addrforge.functions.ids import stable_uuid
from addrforge.functions.text import is_not_blank
from addrforge.operators.joins import lookup_join
from addrforge.operators.merge import insert_if_absent, union_all
from addrforge.sources.literals import create_literal_df

FACE_LAYER = "ibge_faces_logradouros_2022"

_FACE_LAYER_METADATA = {
    "title": "Street faces (IBGE, 2022)",
    "description": "The sides of city blocks, by municipality.",
    "meta": json.dumps(
        {"provider": "IBGE", "dataset": "faces_de_logradouros", "vintage": 2022}
    ),
}

# A loaded face's id encodes its municipality and position in the file, offset far above serial ids.
_LOADED_ID_BASE = 10**18
_IDS_PER_MUNICIPALITY = 10**10


def filter_face_features(features: DataFrame) -> DataFrame:
    """Return the features in the street-face layer."""
    return features.filter(col("layer_key") == FACE_LAYER)


def build_layer_records(layer_keys: DataFrame) -> DataFrame:
    """Build an active WGS 84 record with a deterministic id for each distinct ``layer_key``."""
    is_face_layer = col("layer_key") == FACE_LAYER
    metadata = {
        name: when(is_face_layer, text) for name, text in _FACE_LAYER_METADATA.items()
    }
    return (
        layer_keys.select("layer_key")
        .distinct()
        .select(
            stable_uuid("cartography_layers", col("layer_key")).alias("id"),
            "layer_key",
            coalesce(metadata["title"], "layer_key").alias("title"),
            metadata["description"].alias("description"),
            lit(geometry.WGS84_SRID).alias("srid"),
            coalesce(metadata["meta"], lit("{}")).alias("meta"),
            lit(True).alias("is_active"),
        )
    )


def ensure_layer(layers: DataFrame) -> DataFrame:
    """Insert the street-face layer record if absent, leaving an existing one unchanged."""
    key_df = create_literal_df(
        layers.sparkSession, [{"layer_key": FACE_LAYER}], "layer_key string"
    )
    return insert_if_absent(layers, build_layer_records(key_df), ["layer_key"])


def summarize_files(elements: DataFrame) -> DataFrame:
    """Count accepted and skipped elements per file. ``outcome`` is its problem, or ``loaded``."""
    outcome = coalesce("problem", lit("loaded")).alias("outcome")
    return elements.groupBy("path", "municipality_code", outcome).agg(
        count_if("accepted").alias("accepted"),
        count_if(~col("accepted")).alias("skipped"),
    )


def find_conflicting_files(
    existing_files: DataFrame, new_files: DataFrame
) -> DataFrame:
    """Return existing files that share a municipality with a new file, excluding rescanned paths."""
    new_codes = new_files.select("municipality_code").distinct()
    overlapping_files = lookup_join(
        existing_files, new_codes, "municipality_code", "left_semi"
    )
    return overlapping_files.join(new_files, "path", "left_anti")


def mark_superseded_files(summaries: DataFrame) -> DataFrame:
    """Mark each municipality's readable files: the last by path as loaded, the rest superseded."""
    is_readable = col("outcome").isin("loaded", "superseded")
    last_paths = (
        summaries.filter(is_readable)
        .groupBy("municipality_code")
        .agg(F.max("path").alias("last"))
    )
    outcome = when(is_readable, expr("if(path = last, 'loaded', 'superseded')"))
    joined = lookup_join(summaries, last_paths, "municipality_code")
    return joined.withColumn("outcome", coalesce(outcome, "outcome")).select(
        *summaries.columns
    )


def loaded_files(files: DataFrame) -> DataFrame:
    """Return the files marked as loaded, at most one per municipality."""
    return files.filter("outcome = 'loaded'")


def _filter_loaded_elements(elements: DataFrame, files: DataFrame) -> DataFrame:
    loaded_paths = loaded_files(files).select("path")
    return lookup_join(elements.filter("accepted"), loaded_paths, "path", "left_semi")


def build_feature_rows(elements: DataFrame, files: DataFrame) -> DataFrame:
    """Build feature table rows from the accepted elements of the loaded files.

    Ids depend only on the file, so reloading it produces identical rows.
    """
    first_id = _LOADED_ID_BASE + col("municipality_code") * _IDS_PER_MUNICIPALITY
    return _filter_loaded_elements(elements, files).select(
        (first_id + col("element_no")).alias("id"),
        lit(FACE_LAYER).alias("layer_key"),
        "municipality_code",
        "external_key",
        "name",
        "geom",
        "properties",
    )


def position_summary(geom: Column) -> list[Column]:
    """Summarize a geometry as the columns ``positions``, ``first_lon`` and ``first_lat``."""
    first_position = geometry.first_position(geom)
    return [
        size(geometry.positions(geom)).alias("positions"),
        geometry.longitude(first_position).alias("first_lon"),
        geometry.latitude(first_position).alias("first_lat"),
    ]


def flatten_features(features: DataFrame) -> DataFrame:
    """Flatten the feature table into scalar columns."""
    return features.select(
        "layer_key",
        "municipality_code",
        "external_key",
        "name",
        col("geom.type").alias("geom_type"),
        "geom.srid",
        *position_summary(col("geom")),
        greatest(size(parse_object("properties")), lit(0)).alias("property_count"),
    )


def summarize_layer(features: DataFrame, files: DataFrame) -> DataFrame:
    """Return face layer counts and the source file path for each municipality."""
    counts_by_key = (
        filter_face_features(features)
        .filter("municipality_code IS NOT NULL")
        .groupBy("municipality_code", "external_key")
        .agg(
            count("*").alias("faces"),
            count_if(is_not_blank("name")).alias("named_faces"),
            F.sum(size(geometry.positions(col("geom")))).alias("positions"),
        )
        .withColumn("distinct_keys", isnotnull("external_key").cast("int"))
    )
    source_files = loaded_files(files).select("municipality_code", "path")
    metrics = ["faces", "distinct_keys", "named_faces", "positions"]
    return (
        union_all([counts_by_key, source_files])
        .groupBy("municipality_code")
        .agg(
            F.max("path").alias("source_path"),
            *[F.sum(name).alias(name) for name in metrics],
        )
        .fillna(0, metrics)
    )


def diff_faces(elements: DataFrame, files: DataFrame, features: DataFrame) -> DataFrame:
    """Return the keys that differ between the loaded files and their municipalities' stored faces.

    A key is unchanged if both sides have the same multiset of (name, geometry type, positions).
    """
    keys = ["municipality_code", "external_key"]
    values = [
        col("name"),
        col("geom.type"),
        geometry.positions(col("geom")).alias("points"),
    ]
    loaded_codes = loaded_files(files).select("municipality_code")
    stored_faces = filter_face_features(features).filter("external_key IS NOT NULL")
    sides = [
        lookup_join(stored_faces, loaded_codes, keys[0], "left_semi").select(
            *keys, *values, lit(True).alias("old")
        ),
        _filter_loaded_elements(elements, files).select(
            *keys, *values, lit(False).alias("old")
        ),
    ]
    return (
        union_all(sides)
        .groupBy(*keys, "name", "type", "points")
        .agg(count_if("old").alias("before"), count_if(~col("old")).alias("after"))
        .groupBy(*keys)
        .agg(
            F.sum("before").alias("old_rows"),
            F.sum("after").alias("new_rows"),
            expr("bool_or(before != after) AS differs"),
        )
        .filter("differs")
        .selectExpr(
            *keys,
            "CASE 0 WHEN old_rows THEN 'added' WHEN new_rows THEN 'removed' ELSE 'changed' END"
            " AS change",
            "old_rows",
            "new_rows",
        )
    )
