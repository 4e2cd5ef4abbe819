"""Expressions for geometry columns.

A geometry is a ``struct<type, srid, coordinates>``. For every geometry type, ``coordinates`` is an
array of lines, and each line is an array of ``[longitude, latitude]`` positions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    asin,
    coalesce,
    cos,
    element_at,
    flatten,
    format_string,
    get,
    least,
    lit,
    radians,
    sin,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

WGS84_SRID = 4326
EARTH_RADIUS_M = 6_371_008.8
LINE_TYPES = ("LineString", "MultiLineString")
GEOMETRY_TYPES = (*LINE_TYPES, "Point", "MultiPoint")

_LINES_TYPE = "array<array<array<double>>>"


def longitude(position: Column) -> Column:
    """Return a position's longitude (first element), or null if missing."""
    return get(position, 0)


def latitude(position: Column) -> Column:
    """Return a position's latitude (second element), or null if missing."""
    return get(position, 1)


def lines(geom: Column) -> Column:
    """Return the geometry's non-empty lines."""
    return F.filter(geom["coordinates"], lambda line: size(line) > 0)


def positions(geom: Column) -> Column:
    """Flatten all lines into one ordered array of positions, which is empty for a null geometry."""
    return coalesce(flatten(lines(geom)), array())


def first_position(geom: Column) -> Column:
    """Return the first position, or null if there is none."""
    return get(positions(geom), 0)


def is_on_globe(position: Column) -> Column:
    """Check that longitude is in [-180, 180] and latitude is in [-90, 90]. Never returns null."""
    in_bounds = (F.abs(longitude(position)) <= 180) & (F.abs(latitude(position)) <= 90)
    return in_bounds.eqNullSafe(True)


def is_valid_geometry(geom: Column) -> Column:
    """Check that the geometry is non-empty and all of its coordinates are in bounds."""
    return array_min(transform(positions(geom), is_on_globe)).eqNullSafe(True)


def mean(values: Column) -> Column:
    """Return the arithmetic mean of an array, or null if it is empty."""
    total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
    return try_divide(total, size(values))


def mean_position(geom: Column) -> list[Column]:
    """Return the unweighted mean of all positions as ``lon`` and ``lat`` columns."""
    points = positions(geom)
    return [
        mean(transform(points, longitude)).alias("lon"),
        mean(transform(points, latitude)).alias("lat"),
    ]


def segments(geom: Column) -> Column:
    """Return a ``struct<x1, y1, x2, y2>`` for each pair of consecutive positions within a line."""

    def split_into_segments(line: Column) -> Column:
        return transform(
            F.slice(line, 2, size(line)),
            lambda end, index: struct(
                longitude(line[index]).alias("x1"),
                latitude(line[index]).alias("y1"),
                longitude(end).alias("x2"),
                latitude(end).alias("y2"),
            ),
        )

    return flatten(transform(lines(geom), split_into_segments))


def line_endpoints(geom: Column) -> Column:
    """Return the first and last position of each line."""
    pairs = transform(lines(geom), lambda line: array(line[0], element_at(line, -1)))
    return flatten(pairs)


def _central_angle(segment: Column) -> Column:
    """Compute the central angle with the haversine formula, accurate even over a few metres."""
    lat1 = radians(segment["y1"])
    lat2 = radians(segment["y2"])
    lon_term = F.pow(sin(radians(segment["x2"] - segment["x1"]) / 2), 2)
    haversine = F.pow(sin((lat2 - lat1) / 2), 2) + cos(lat1) * cos(lat2) * lon_term
    return 2 * asin(sqrt(least(haversine, lit(1.0))))


def length_m(geom: Column) -> Column:
    """Return the total great-circle length of all lines in metres, excluding gaps between them."""
    angle = aggregate(
        segments(geom), lit(0.0), lambda acc, seg: acc + _central_angle(seg)
    )
    return angle * EARTH_RADIUS_M


def from_geojson(geom_type: Column, coordinates: Column) -> Column:
    """Build a geometry from a GeoJSON type and a variant of its coordinates.

    Coordinates whose nesting does not match the type produce an empty geometry.
    """
    parsed_lines = (
        when(geom_type == "MultiLineString", coordinates.try_cast(_LINES_TYPE))
        .when(geom_type == "Point", array(array(coordinates.try_cast("array<double>"))))
        .otherwise(array(coordinates.try_cast("array<array<double>>")))
    )

    def has_lon_lat(position: Column) -> Column:
        return longitude(position).isNotNull() & latitude(position).isNotNull()

    # Filter a single-element array to validate the value without evaluating the cast twice.
    validated = F.filter(
        array(parsed_lines),
        lambda value: array_min(transform(flatten(value), has_lon_lat)),
    )
    return struct(
        geom_type.alias("type"),
        lit(WGS84_SRID).alias("srid"),
        flatten(validated).alias("coordinates"),
    )


def to_geojson(geom: Column) -> Column:
    """Serialize a non-empty geometry to GeoJSON, nesting the coordinates according to its type."""
    geom_type = geom["type"]
    coordinates = (
        when(geom_type == "MultiLineString", to_json(lines(geom)))
        .when(geom_type == "Point", to_json(first_position(geom)))
        .otherwise(to_json(positions(geom)))
    )
    return format_string('{"type":"%s","coordinates":%s}', geom_type, coordinates)
