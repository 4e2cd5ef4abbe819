"""An exact nearest-segment join within a radius.

Distances use a local planar projection around each point. Points and segments are joined on a grid
whose cells are as wide as the search circle. Dense cells are subdivided into smaller boxes, each of
which keeps only the segments that could be nearest to one of its points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sequence,
    try_divide,
    xxhash64,
)

from addrforge.operators.joins import lookup_join
from addrforge.operators.merge import union_all
from addrforge.sources.scratch import checkpoint, stage

METRES_PER_DEGREE = 111_195.0
TIE_TOLERANCE_M = 0.001
POINTS_PER_CELL = 256

_ENDPOINT_COLUMNS = ["x1", "y1", "x2", "y2"]
_LOCATION_KEY = ["lon", "lat"]
_SPLITS_PER_AXIS = 4


def _clamp(fraction: Column) -> Column:
    return least(greatest(fraction, lit(0.0)), lit(1.0))


def _distance(lon_scale: Column) -> Column:
    """Return the point-to-segment distance in metres, scaling longitude by ``lon_scale``."""
    offset_x = expr("x1 - lon") * lon_scale
    offset_y = expr("y1 - lat")
    dx = expr("x2 - x1") * lon_scale
    dy = expr("y2 - y1")
    fraction = _clamp(try_divide(-(offset_x * dx + offset_y * dy), dx * dx + dy * dy))
    return hypot(offset_x + fraction * dx, offset_y + fraction * dy) * METRES_PER_DEGREE


def _longitude_scale(latitude: Column | str) -> Column:
    return cos(radians(latitude))


def _explode_to_cells(
    df: DataFrame,
    cell_height: float,
    lat_bounds: tuple[Column, Column],
    lon_bounds: tuple[Column, Column],
) -> DataFrame:
    """Explode each row into one per ``cell`` in the bounds, evaluating ``lon_bounds`` per ``band``.

    Cells widen towards the poles, so that a search circle never spans more than a few.
    """
    poleward_lat = least((F.abs(col("band") + 0.5) + 1) * cell_height, lit(90.0))
    cell_width = cell_height / greatest(
        _longitude_scale(poleward_lat), lit(cell_height / 360)
    )
    return (
        df.withColumn(
            "band", explode(sequence(*[floor(y / cell_height) for y in lat_bounds]))
        )
        .withColumn(
            "column", explode(sequence(*[floor(x / cell_width) for x in lon_bounds]))
        )
        .select(xxhash64("band", "column").alias("cell"), *df.columns)
    )


def _assign_grid_cells(
    points: DataFrame, segments: DataFrame, radius_m: float
) -> tuple[DataFrame, DataFrame]:
    """Assign points to the cells their search circle overlaps, and segments to those they cross."""
    radius_deg = (radius_m + 1) / METRES_PER_DEGREE
    cell_height = 2 * radius_deg
    lon, lat = col("lon"), col("lat")
    lon_radius = least(radius_deg / _longitude_scale(lat), lit(360.0))
    point_cells = _explode_to_cells(
        points,
        cell_height,
        (lat - radius_deg, lat + radius_deg),
        (lon - lon_radius, lon + lon_radius),
    )

    def lon_at_band_edge(edge: int) -> Column:
        fraction = try_divide(
            (col("band") + edge) * cell_height - col("y1"), expr("y2 - y1")
        )
        return col("x1") + _clamp(coalesce(fraction, lit(edge))) * expr("x2 - x1")

    segment_cells = _explode_to_cells(
        segments,
        cell_height,
        (col("y1"), col("y2")),
        (lon_at_band_edge(0), lon_at_band_edge(1)),
    )
    return point_cells, segment_cells


def _bounding_boxes(points: DataFrame, *keys: str) -> DataFrame:
    bounds = [
        "min(lon) AS west",
        "max(lon) AS east",
        "min(lat) AS south",
        "max(lat) AS north",
    ]
    return points.groupBy(*keys).agg(count("*").alias("places"), *map(expr, bounds))


def _subdivide_dense_cells(
    points: DataFrame, segments: DataFrame, dense_cells: DataFrame, radius_m: float
) -> tuple[DataFrame, DataFrame]:
    """Reassign points in dense cells to subcells and prune the candidate segments for each."""
    box_id = xxhash64(
        "cell",
        expr(
            f"least(width_bucket(lon, west, east, {_SPLITS_PER_AXIS}), {_SPLITS_PER_AXIS})"
        ),
        expr(
            f"least(width_bucket(lat, south, north, {_SPLITS_PER_AXIS}), {_SPLITS_PER_AXIS})"
        ),
    )
    dense_points = lookup_join(points, dense_cells, "cell", "inner")
    bucketed_points = stage(
        dense_points.select("cell", box_id.alias("box"), *_LOCATION_KEY)
    )
    centres = _bounding_boxes(bucketed_points, "cell", "box").selectExpr(
        "cell",
        "box",
        "(west + east) / 2 AS lon",
        "(south + north) / 2 AS lat",
        "cos(radians(greatest(-south, north))) AS narrowest",
        "cos(radians(greatest(south, -north, 0))) AS widest",
        f"hypot((east - west) * widest, north - south) / 2 * {METRES_PER_DEGREE} AS slack",
    )
    # at_least and at_most bound the distance from any point in the box to the segment.
    distance_bounds = lookup_join(segments, centres, "cell", "inner").withColumns(
        {
            "at_least": _distance(col("narrowest")) - col("slack"),
            "at_most": _distance(col("widest")) + col("slack"),
        }
    )
    thresholds = distance_bounds.groupBy("box").agg(
        least(F.min("at_most"), lit(radius_m)).alias("limit")
    )
    candidates = lookup_join(distance_bounds, thresholds, "box").filter(
        f"at_least <= limit + {2 * TIE_TOLERANCE_M}"
    )
    return (
        bucketed_points.selectExpr("box AS cell", *_LOCATION_KEY),
        stage(candidates.selectExpr("box AS cell", *_ENDPOINT_COLUMNS, "id")),
    )


def nearest_segments(
    points: DataFrame,
    segments: DataFrame,
    radius_m: float,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Add ``nearest_id`` and ``distance_m``, or nulls if no segment is within the radius.

    Points have ``lon`` and ``lat``; segments have ``id``, ``x1``, ``y1``, ``x2`` and ``y2``.
    Segments within a millimetre of the minimum distance are tied, and the lowest id is chosen.
    """
    distinct_segments = segments.groupBy(*_ENDPOINT_COLUMNS).agg(
        F.min("id").alias("id")
    )
    point_cells, candidates = _assign_grid_cells(
        points.select(*_LOCATION_KEY).distinct(), distinct_segments, radius_m
    )
    sparse_point_dfs, candidate_dfs = [], [candidates]
    while True:
        dense_cells = checkpoint(
            _bounding_boxes(point_cells, "cell").filter(col("places") > points_per_cell)
        )
        if dense_cells.isEmpty():
            break
        sparse_point_dfs.append(
            lookup_join(point_cells, dense_cells, "cell", "left_anti")
        )
        point_cells, candidates = _subdivide_dense_cells(
            point_cells, candidates, dense_cells, radius_m
        )
        candidate_dfs.append(candidates)

    # Compute distances twice (for the minimum, then for ties) to avoid shuffling the joined pairs.
    point_cells = union_all([*sparse_point_dfs, point_cells])
    candidates = union_all(candidate_dfs)
    distance = _distance(_longitude_scale("lat"))
    min_distances = (
        lookup_join(candidates, point_cells, "cell", "inner")
        .groupBy(*_LOCATION_KEY)
        .agg(F.min(distance).alias("distance_m"))
        .filter(col("distance_m") <= radius_m)
    )
    nearest = (
        lookup_join(
            candidates, point_cells.join(min_distances, _LOCATION_KEY), "cell", "inner"
        )
        .filter(distance <= col("distance_m") + TIE_TOLERANCE_M)
        .groupBy(*_LOCATION_KEY)
        .agg(F.min("id").alias("nearest_id"), F.min("distance_m").alias("distance_m"))
    )
    return lookup_join(points, nearest, _LOCATION_KEY)
