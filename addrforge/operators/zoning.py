"""Run k-means clustering within each group of points, for groups of any size.

Each group is partitioned along its longer axis into tiles of bounded size, and its zones are
allocated among them. Each tile is clustered with Lloyd's algorithm in a separate task. The result
initializes further Lloyd iterations over the whole group, in which each tile also considers nearby
centroids from other tiles, until nearly all points are assigned to their nearest centroid. The
algorithm is deterministic, so reruns produce the same zones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    floor,
    least,
    lit,
    sqrt,
    struct,
)

from addrforge.operators.checks import require_empty
from addrforge.operators.joins import lookup_join
from addrforge.operators.merge import union_all
from addrforge.operators.ordering import number_rows
from addrforge.sources.scratch import checkpoint, stage

# Together with ``points_per_zone``, this bounds the number of locations per task.
ZONES_PER_TILE = 400
# Maximum fraction of a group's points that may be nearer to another centroid than to their own.
MAX_MISPLACED_FRACTION = 0.04

_TILE_KEY = ["group", "first_zone"]
_LOCATION_KEY = ["group", "lon", "lat"]
_ZONE_KEY = ["group", "zone"]
_CENTROID_COLUMNS = ["center_lon", "center_lat"]
_TILE_MISPLACED_FRACTION = 0.005
_DISTANCE_BATCH_SIZE = 1 << 18
_CENTROID_DISTANCE = "sqrt(pow(lon - center_lon, 2) + pow(lat - center_lat, 2))"


def _bisect_into_zones(
    coords: np.ndarray, indices: np.ndarray, num_zones: int
) -> list[np.ndarray]:
    """Build initial zones of roughly equal size by bisecting along the higher-variance axis."""
    if num_zones == 1:
        return [indices]
    axis = coords[indices].var(axis=0).argmax()
    indices = indices[np.argsort(coords[indices, axis], kind="stable")]
    num_left = num_zones // 2
    split = len(indices) * num_left // num_zones
    return _bisect_into_zones(coords, indices[:split], num_left) + _bisect_into_zones(
        coords, indices[split:], num_zones - num_left
    )


def _find_nearer_centroid(
    coords: np.ndarray, assigned: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return each location's nearest centroid index, or -1 if none is nearer than ``assigned``."""
    batches = np.array_split(
        coords, len(coords) * len(centres) // _DISTANCE_BATCH_SIZE + 1
    )
    sq_dists = (
        (b[:, :1] - centres[:, 0]) ** 2 + (b[:, 1:] - centres[:, 1]) ** 2
        for b in batches
    )
    nearest = np.concatenate([sq_dist.argmin(axis=1) for sq_dist in sq_dists])
    improvement = np.hypot(*(coords - assigned).T) - np.hypot(
        *(coords - centres[nearest]).T
    )
    return np.where(improvement > 1e-13, nearest, -1)


def _cluster_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Run Lloyd's algorithm on a tile. Each iteration lowers the squared error, so it converges."""
    tile = tile.iloc[np.lexsort((tile["lat"], tile["lon"]))]
    coords = np.stack([tile["lon"], tile["lat"]], axis=1)
    weights = tile["weight"].to_numpy()
    num_zones = int(tile["zones"].iloc[0])
    labels = np.empty(len(tile), dtype=np.int64)
    for label, indices in enumerate(
        _bisect_into_zones(coords, np.arange(len(tile)), num_zones)
    ):
        labels[indices] = label
    while True:
        sums = [np.bincount(labels, weights * coords[:, axis]) for axis in (0, 1)]
        centroids = np.stack(sums, axis=1) / np.bincount(labels, weights)[:, None]
        nearer = _find_nearer_centroid(coords, centroids[labels], centroids)
        if weights[nearer >= 0].sum() <= _TILE_MISPLACED_FRACTION * weights.sum():
            break
        labels = np.where(nearer >= 0, nearer, labels)
        # Reseed each empty zone with the location farthest from its centroid in another zone.
        sq_dist = ((coords - centroids[labels]) ** 2).sum(axis=1)
        for empty_zone in np.flatnonzero(np.bincount(labels, minlength=num_zones) == 0):
            can_reassign = np.bincount(labels)[labels] > 1
            labels[np.where(can_reassign, sq_dist, -1).argmax()] = empty_zone
    centroid_cols = dict(zip(_CENTROID_COLUMNS, centroids[labels].T, strict=True))
    return tile.drop(columns="zones").assign(
        zone=labels + tile["first_zone"].iloc[0], **centroid_cols
    )


def _recompute_centroids(locations: DataFrame) -> DataFrame:
    """Update each location's zone centroid, using decimal sums to be independent of row order."""
    weighted_sql = "cast({0} AS decimal(19,16)) * cast(weight AS decimal(12))"
    means = [
        expr(f"double(sum({weighted_sql.format(axis)})) / sum(weight) AS center_{axis}")
        for axis in ("lon", "lat")
    ]
    return lookup_join(
        locations.drop(*_CENTROID_COLUMNS),
        locations.groupBy(*_ZONE_KEY).agg(*means),
        _ZONE_KEY,
    )


def _find_candidate_centroids(locations: DataFrame) -> DataFrame:
    """Return, per tile, the centroids that may be nearer to a location than its assigned one.

    Tiles are compared with bounding boxes of neighboring centroids rather than with every centroid.
    ``anchor`` is the location in a zone that is nearest to its centroid.
    """

    def build_bbox(lon: str, lat: str, margin: str) -> Column:
        lower_bounds = f"min({lon} - {margin}) AS west, min({lat} - {margin}) AS south"
        upper_bounds = f"max({lon} + {margin}) AS east, max({lat} + {margin}) AS north"
        return expr(f"struct({lower_bounds}, {upper_bounds})")

    anchor = expr(
        f"min_by(array(lon, lat), struct({_CENTROID_DISTANCE}, lon, lat)) AS anchor"
    )
    centroid_boxes = (
        locations.groupBy(*_ZONE_KEY, *_CENTROID_COLUMNS)
        .agg(anchor)
        .groupBy("group", floor(col("zone") / ZONES_PER_TILE))
        .agg(
            build_bbox(*_CENTROID_COLUMNS, "0").alias("box"),
            collect_list(struct("zone", *_CENTROID_COLUMNS, "anchor")).alias("centres"),
        )
    )
    search_boxes = locations.groupBy(*_TILE_KEY).agg(
        build_bbox("lon", "lat", f"({_CENTROID_DISTANCE} + 1e-12)").alias("reach")
    )
    return (
        lookup_join(search_boxes, centroid_boxes, "group", "inner")
        .filter("box.west <= reach.east AND box.east >= reach.west")
        .filter("box.south <= reach.north AND box.north >= reach.south")
        .selectExpr("group AS owner", "first_zone AS tile", "inline(centres)")
    )


def _propose_reassignments(tile: pd.DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
    """Add ``misplaced`` and ``next_zone``. Anchors are not reassigned, so no zone becomes empty."""
    centres = centres.sort_values("zone")
    coords = tile[["lon", "lat"]].to_numpy()
    zone_ids = centres["zone"].to_numpy()
    nearer = _find_nearer_centroid(
        coords,
        tile[_CENTROID_COLUMNS].to_numpy(),
        centres[_CENTROID_COLUMNS].to_numpy(),
    )
    anchors = np.stack(centres["anchor"])[np.searchsorted(zone_ids, tile["zone"])]
    should_reassign = (nearer >= 0) & (coords != anchors).any(axis=1)
    return tile.assign(
        misplaced=nearer >= 0,
        next_zone=np.where(should_reassign, zone_ids[nearer], tile["zone"]),
    )


def _refine_across_tiles(locations: DataFrame) -> DataFrame:
    """Run Lloyd iterations across tile boundaries, each on the groups that have not converged."""
    converged_dfs = []
    while True:
        output_template = locations.withColumns(
            {"misplaced": lit(False), "next_zone": lit(0)}
        )
        centroids_by_tile = _find_candidate_centroids(locations).groupBy(
            "owner", "tile"
        )
        cogrouped = locations.groupBy(*_TILE_KEY).cogroup(centroids_by_tile)
        proposals = stage(
            cogrouped.applyInPandas(_propose_reassignments, output_template.schema)
        )
        unconverged = stage(
            proposals.groupBy("group")
            .agg(
                expr("sum(if(misplaced, weight, 0)) / sum(weight) AS share"),
                expr("bool_and(zone = next_zone) AS is_stuck"),
            )
            .filter(col("share") > MAX_MISPLACED_FRACTION)
        )
        converged_dfs.append(
            lookup_join(proposals, unconverged, "group", "left_anti").select(
                *locations.columns
            )
        )
        if unconverged.isEmpty():
            return union_all(converged_dfs)
        require_empty(
            unconverged.filter("is_stuck"),
            "the zones of a group cannot be made compact",
        )
        reassigned = lookup_join(
            proposals.withColumn("zone", col("next_zone")), unconverged, "group", "semi"
        )
        locations = stage(_recompute_centroids(reassigned.select(*locations.columns)))


def _axis_variance(axis: str) -> Column:
    """Return an axis's unnormalized variance, using decimal sums to be independent of row order."""
    value = col(axis).cast("decimal(10,7)")
    total = F.sum(value).cast("double")
    sum_squares = F.sum(value * value).cast("double")
    return sum_squares - total * total / count("*")


def _split_tiles(tiles: DataFrame, zones_per_tile: int) -> DataFrame:
    """Split each tile into strips, each with at least one location per allocated zone."""
    stats = tiles.groupBy(*_TILE_KEY).agg(
        count("*").alias("places"),
        (_axis_variance("lon") >= _axis_variance("lat")).alias("is_wide"),
    )
    projected = lookup_join(tiles, stats, _TILE_KEY).withColumn(
        "along", expr("if(is_wide, lon, lat)")
    )
    return (
        number_rows(projected, ["along", "lon", "lat"], within=_TILE_KEY)
        .withColumn("strips", ceil(sqrt(col("zones") / zones_per_tile)))
        .withColumn(
            "slot", expr("cast(position - 1 AS decimal(19)) * zones div places")
        )
        .withColumn("strip", expr("slot * strips div zones"))
        .withColumn("start", expr("(strip * zones + strips - 1) div strips"))
        .withColumn("stop", expr("((strip + 1) * zones + strips - 1) div strips"))
        .selectExpr(
            *_LOCATION_KEY,
            "weight",
            "first_zone + start AS first_zone",
            "stop - start AS zones",
        )
    )


def assign_zones(
    points: DataFrame,
    group_col: str,
    points_per_zone: int,
    zones_per_tile: int = ZONES_PER_TILE,
) -> DataFrame:
    """Add ``zone`` (1-based per group), ``center_lon`` and ``center_lat`` to (``lon``, ``lat``).

    Each group gets one zone per ``points_per_zone`` points, rounded up and capped at its number of
    distinct locations.
    """
    keyed = checkpoint(points.withColumn("group", col(group_col)))
    locations = keyed.groupBy(*_LOCATION_KEY).agg(count("*").alias("weight"))
    num_zones = least(ceil(F.sum("weight") / points_per_zone), count("*"))
    zone_counts = locations.groupBy("group").agg(
        expr("1L AS first_zone"), num_zones.alias("zones")
    )

    tiles = lookup_join(locations, zone_counts, "group")
    leaf_tiles = []
    while True:
        tiles = checkpoint(tiles)
        leaf_tiles.append(tiles.filter(col("zones") <= zones_per_tile))
        oversized = tiles.filter(col("zones") > zones_per_tile)
        if oversized.isEmpty():
            break
        tiles = _split_tiles(oversized, zones_per_tile)

    schema = (
        f"group {dict(points.dtypes)[group_col]}, lon double, lat double, weight bigint,"
        " first_zone bigint, zone int, center_lon double, center_lat double"
    )
    zoned, *multi_tile_dfs = (
        df.groupBy(*_TILE_KEY).applyInPandas(_cluster_tile, schema) for df in leaf_tiles
    )
    # Single-tile groups need no refinement: they were already compared with all their centroids.
    if multi_tile_dfs:
        zoned = zoned.unionByName(
            _refine_across_tiles(stage(union_all(multi_tile_dfs)))
        )
    return lookup_join(
        keyed, zoned.select(*_LOCATION_KEY, "zone", *_CENTROID_COLUMNS), _LOCATION_KEY
    ).select(*points.columns, "zone", *_CENTROID_COLUMNS)
