"""Geospatial metrics, validation and geocoding for stored map features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    forall,
    inline,
    isnotnull,
    lit,
    map_entries,
    percentile_approx,
    posexplode_outer,
    size,
    struct,
    when,
)

from addrforge.functions import geometry
from addrforge.functions.addresses import state_code, street_label
from addrforge.functions.documents import json_type, parse_object
from addrforge.functions.text import fold, is_not_blank
from addrforge.operators.barrier import with_columns_no_pushdown
from addrforge.operators.cities import map_cities_to_municipalities
from addrforge.operators.faces import filter_face_features
from addrforge.operators.graph import connected_components
from addrforge.operators.joins import lookup_join
from addrforge.operators.merge import union_all
from addrforge.operators.nearest import nearest_segments
from addrforge.operators.zoning import assign_zones
from addrforge.sources.scratch import checkpoint

ADDRESS_LAYER = "address_points"
LENGTH_PERCENTILES = (50, 90, 99)

_MUNICIPALITY_CODE = "municipality_code"


def filter_valid_faces(features: DataFrame) -> DataFrame:
    """Return street faces that have a municipality code and a valid geometry."""
    return filter_face_features(features).filter(
        isnotnull(_MUNICIPALITY_CODE) & geometry.is_valid_geometry(col("geom"))
    )


def _filter_lines(features: DataFrame) -> DataFrame:
    return features.filter(col("geom.type").isin(*geometry.LINE_TYPES))


def _faces_with_length(features: DataFrame) -> DataFrame:
    return _filter_lines(filter_valid_faces(features)).withColumn(
        "metres", geometry.length_m(col("geom"))
    )


def find_invalid_geometries(features: DataFrame) -> DataFrame:
    """Return features whose geometry is missing, empty, out of range or degenerate."""
    geom = col("geom")
    lines = geom["coordinates"]
    is_line = geom["type"].isin(*geometry.LINE_TYPES)
    num_positions = size(geometry.positions(geom))
    has_short_line = exists(lines, lambda line: line.isNull() | (size(line) < 2))
    has_zero_length_line = exists(
        lines, lambda line: forall(line, lambda point: point == line[0])
    )
    problem = (
        when(lines.isNull(), "missing")
        .when(num_positions == 0, "empty")
        .when(~geometry.is_valid_geometry(geom), "out_of_range")
        .when(is_line & has_short_line, "short_line")
        .when(is_line.eqNullSafe(True) & has_zero_length_line, "zero_length")
    )
    return features.select(
        "id",
        "layer_key",
        _MUNICIPALITY_CODE,
        problem.alias("problem"),
        num_positions.alias("positions"),
    ).filter("problem IS NOT NULL")


def find_duplicate_keys(features: DataFrame) -> DataFrame:
    """Return external keys that are duplicated within a layer. Null keys form one group."""
    return (
        features.groupBy("layer_key", "external_key")
        .agg(
            count("*").alias("copies"),
            count_distinct("name").alias("distinct_names"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter("copies > 1")
    )


def profile_properties(features: DataFrame) -> DataFrame:
    """Compute the frequency of each top-level property and JSON type per layer."""
    parsed = with_columns_no_pushdown(
        features, members=parse_object("properties")
    ).dropna(subset="members")
    # Append a null sentinel entry per feature to count each layer's features in the same pass.
    entries = array_append(map_entries("members"), lit(None))
    counts = checkpoint(
        parsed.select("layer_key", _MUNICIPALITY_CODE, inline(entries))
        .groupBy(
            "layer_key",
            col("key").alias("property"),
            json_type(col("value")).alias("json_type"),
        )
        .agg(
            count("*").alias("features"),
            count_distinct(_MUNICIPALITY_CODE).alias("municipalities"),
        )
    )
    totals = counts.filter("property IS NULL").selectExpr(
        "layer_key", "features AS total"
    )
    return lookup_join(
        counts.filter("property IS NOT NULL"), totals, "layer_key"
    ).selectExpr(*counts.columns, "features / total AS share")


def summarize_street_lengths(features: DataFrame) -> DataFrame:
    """Compute the face count, total length and maximum face length for each named street."""
    return (
        _faces_with_length(features.filter(is_not_blank("name")))
        .groupBy(_MUNICIPALITY_CODE, "name")
        .agg(
            count("*").alias("faces"),
            F.sum("metres").alias("length_m"),
            F.max("metres").alias("longest_m"),
        )
    )


def compute_length_quantiles(features: DataFrame) -> DataFrame:
    """Compute approximate face length percentiles per state, within 0.01% rank error."""
    quantiles = [percent / 100 for percent in LENGTH_PERCENTILES]
    return (
        _faces_with_length(features)
        .groupBy(state_code(_MUNICIPALITY_CODE).alias("state_code"))
        .agg(
            count("*").alias("faces"),
            percentile_approx("metres", quantiles).alias("lengths"),
        )
        .selectExpr(
            "state_code",
            "faces",
            *[
                f"lengths[{i}] AS p{percent}_m"
                for i, percent in enumerate(LENGTH_PERCENTILES)
            ],
        )
    )


def compute_extents(features: DataFrame) -> DataFrame:
    """Compute the bounding box and mean position per layer and municipality."""
    geom = col("geom")
    points = posexplode_outer(
        when(geometry.is_valid_geometry(geom), geometry.positions(geom))
    )
    return (
        features.filter(isnotnull(_MUNICIPALITY_CODE))
        .select("layer_key", _MUNICIPALITY_CODE, points)
        .groupBy("layer_key", _MUNICIPALITY_CODE)
        .agg(
            expr("count_if(pos IS NULL OR pos = 0) AS features"),
            expr("count_if(pos = 0) AS sound_features"),
            *[
                expr(f"{function}(col[{index}]) AS {function}_{axis}")
                for function in ("min", "max", "mean")
                for index, axis in enumerate(("lon", "lat"))
            ],
        )
    )


def compute_label_coverage(
    streets: DataFrame, cities: DataFrame, features: DataFrame
) -> DataFrame:
    """Count labels per municipality found in the street list only, the map only, or both."""
    city_codes = cities.selectExpr(
        "id AS city_id", f"ibge_municipality_code AS {_MUNICIPALITY_CODE}"
    ).dropna()
    street_labels = lookup_join(streets, city_codes, "city_id", "inner").select(
        _MUNICIPALITY_CODE,
        street_label("street_type", "name").alias("label"),
        lit(False).alias("on_map"),
    )
    faces = filter_face_features(features).filter(isnotnull(_MUNICIPALITY_CODE))
    face_labels = faces.select(
        _MUNICIPALITY_CODE, fold("name").alias("label"), lit(True).alias("on_map")
    )
    return (
        union_all([street_labels, face_labels])
        .filter("label != ''")
        .groupBy(_MUNICIPALITY_CODE, "label")
        .agg(bool_or("on_map").alias("mapped"), expr("bool_or(NOT on_map) AS listed"))
        .groupBy(_MUNICIPALITY_CODE)
        .agg(
            expr("count_if(listed AND mapped) AS in_both"),
            expr("count_if(NOT mapped) AS only_streets"),
            expr("count_if(NOT listed) AS only_faces"),
        )
    )


def geocode(
    postal_codes: DataFrame, streets: DataFrame, cities: DataFrame, features: DataFrame
) -> DataFrame:
    """Geocode postal codes to their street's mean face position, or else their municipality's."""
    label_sums = checkpoint(
        filter_valid_faces(features)
        .select(
            _MUNICIPALITY_CODE,
            fold("name").alias("label"),
            *geometry.mean_position(col("geom")),
        )
        .groupBy(_MUNICIPALITY_CODE, "label")
        .agg(
            count("*").alias("faces"),
            F.sum("lon").alias("lon"),
            F.sum("lat").alias("lat"),
        )
    )
    sum_columns = ["faces", "lon", "lat"]
    by_street = label_sums.filter("label != ''").select(
        _MUNICIPALITY_CODE, "label", struct(*sum_columns).alias("street")
    )
    by_municipality = label_sums.groupBy(_MUNICIPALITY_CODE).agg(
        struct(*[F.sum(name).alias(name) for name in sum_columns]).alias("municipality")
    )
    by_city = lookup_join(
        map_cities_to_municipalities(cities), by_municipality, _MUNICIPALITY_CODE
    )
    labels = streets.select(
        col("id").alias("street_id"), street_label("street_type", "name").alias("label")
    )
    addresses = lookup_join(
        lookup_join(postal_codes, labels, "street_id"), by_city, "city_id"
    )
    return (
        lookup_join(addresses, by_street, [_MUNICIPALITY_CODE, "label"])
        .withColumn("used", coalesce("street", "municipality"))
        .selectExpr(
            "cep",
            _MUNICIPALITY_CODE,
            """CASE WHEN street IS NOT NULL THEN 'street'
                    WHEN municipality IS NOT NULL THEN 'municipality' ELSE 'none' END AS level""",
            "coalesce(used.faces, 0) AS faces",
            "used.lon / used.faces AS lon",
            "used.lat / used.faces AS lat",
        )
    )


def reverse_geocode(features: DataFrame, radius_m: float = 100.0) -> DataFrame:
    """Match each valid address point to the nearest street face within ``radius_m``, if any."""
    geom = col("geom")
    valid_features = features.filter(geometry.is_valid_geometry(geom))
    first_position = geometry.first_position(geom)
    points = valid_features.filter(col("layer_key") == ADDRESS_LAYER).select(
        col("id").alias("point_id"),
        geometry.longitude(first_position).alias("lon"),
        geometry.latitude(first_position).alias("lat"),
    )
    segments = _filter_lines(filter_face_features(valid_features)).select(
        "id", inline(geometry.segments(geom))
    )
    names = filter_face_features(features).selectExpr("id AS nearest_id", "name")
    return lookup_join(
        nearest_segments(points, segments, radius_m), names, "nearest_id"
    ).selectExpr("point_id", "nearest_id AS face_id", "name", "distance_m")


def find_network_components(features: DataFrame) -> DataFrame:
    """Assign each line face to a connected component of its municipality's street network.

    Faces that share an endpoint are linked to the one with the lowest id rather than pairwise.
    """
    faces = checkpoint(
        _filter_lines(filter_valid_faces(features)).select(
            "id", _MUNICIPALITY_CODE, geometry.line_endpoints(col("geom")).alias("ends")
        )
    )
    endpoint_key = [_MUNICIPALITY_CODE, "lon", "lat"]
    endpoints = faces.select("id", _MUNICIPALITY_CODE, explode("ends")).selectExpr(
        "id", _MUNICIPALITY_CODE, "col[0] AS lon", "col[1] AS lat"
    )
    min_ids = endpoints.groupBy(*endpoint_key).agg(F.min("id").alias("dst"))
    edges = (
        lookup_join(endpoints, min_ids, endpoint_key)
        .filter("id != dst")
        .withColumnRenamed("id", "src")
    )
    labels = connected_components(edges, near=endpoint_key).withColumnRenamed(
        "node", "id"
    )
    labelled = faces.join(labels, "id", "left")
    members = checkpoint(
        labelled.selectExpr(
            "id", _MUNICIPALITY_CODE, "coalesce(component, id) AS component"
        )
    )
    sizes = members.groupBy("component").agg(
        F.min("id").alias("component_id"), count("*").alias("component_faces")
    )
    return lookup_join(members, sizes, "component").drop("component")


def zones(features: DataFrame, faces_per_zone: int = 100) -> DataFrame:
    """Assign each valid face to a spatially compact zone within its municipality."""
    points = filter_valid_faces(features).select(
        "id", _MUNICIPALITY_CODE, *geometry.mean_position(col("geom"))
    )
    return assign_zones(points, _MUNICIPALITY_CODE, faces_per_zone)
