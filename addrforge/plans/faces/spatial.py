"""Publish map features as spatial tables that GIS tools can read without conversion."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, size, to_json, when
from pyspark.sql.types import IntegralType

from addrforge.functions import wkb
from addrforge.functions.documents import parse_object
from addrforge.functions.geometry import WGS84_SRID
from addrforge.operators import faces, merge
from addrforge.operators.joins import lookup_join
from addrforge.plans.faces.load import FEATURES, LAYERS
from addrforge.sources import jdbc
from addrforge.sources.copies import (
    ChangeSet,
    DatabaseReplica,
    FolderReplica,
    Target,
    open_replica,
)
from addrforge.sources.geoparquet import write_geoparquet
from addrforge.sources.scratch import new_scratch_path, stage
from addrforge.sources.warehouse import Append, Partitions, Warehouse

SPATIAL_FEATURES = "spatial_features"
REPORT = "features_without_geometry"
# Folder targets are range-partitioned on these columns to co-locate features that are
# geographically close and that a load replaces together.
CLUSTER_KEY = ["layer_id", "municipality_code"]


def _build_missing_layers(
    features: DataFrame, existing_layers: DataFrame | None
) -> DataFrame:
    """Build a record for each layer missing from the target, using the target's id type."""
    records = faces.build_layer_records(features)
    if existing_layers is None:
        return stage(records)
    records = merge.filter_new_rows(existing_layers, records, ["layer_key"])
    if isinstance(existing_layers.schema["id"].dataType, IntegralType):
        max_id = merge.get_max_id(existing_layers.select("id"))
        records = merge.with_new_ids(records.drop("id"), ["layer_key"], max_id)
    return stage(records.select("id", *records.drop("id").columns))


def _spatial_rows(features: DataFrame, *layers: DataFrame | None) -> DataFrame:
    records = merge.union_all(
        df.select("layer_key", "id") for df in layers if df is not None
    )
    layer_ids = stage(records.groupBy("layer_key").agg(F.min("id").alias("layer_id")))
    is_json_object = parse_object("properties").isNotNull()
    return lookup_join(features, layer_ids, "layer_key").select(
        *["id", "layer_id", "municipality_code", "external_key", "name"],
        wkb.to_wkb(col("geom")).alias("geom"),
        when(is_json_object, col("properties")).otherwise("{}").alias("properties"),
    )


def _comparison_columns(rows: DataFrame) -> dict[str, Column]:
    """Return the column expressions used for change detection.

    JSON is normalized because a database may return it with different whitespace and key order.
    """
    columns = {name: col(name) for name in rows.columns[1:]}
    return columns | {"properties": to_json(parse_object("properties"))}


def _publish_to_database(
    copy: DatabaseReplica, layers: DataFrame, rows: DataFrame
) -> None:
    column_types = {"geom": "geometry", "properties": "jsonb"}
    jdbc.prepare_table(layers, copy.tables.named_for(LAYERS), {"meta": "jsonb"})
    jdbc.prepare_table(rows, copy.tables.named_for(SPATIAL_FEATURES), column_types)
    copy.send(ChangeSet.between(LAYERS, layers, None))
    copy.send(copy.compare(SPATIAL_FEATURES, stage(rows), _comparison_columns(rows)))


def as_geoparquet(partitions: Partitions) -> Partitions:
    """Return the partitions with a GeoParquet writer that declares geometry and JSON columns."""
    writer = partial(write_geoparquet, geometry="geom", documents=["properties"])
    return replace(partitions, writer=writer)


def _build_changed_partitions(
    target_warehouse: Warehouse, change_set: ChangeSet
) -> Partitions:
    """Rebuild the partitions that hold the old or new version of any changed feature."""
    upserts = change_set.only_writes().rows.select(*change_set.columns)
    if not target_warehouse.has(SPATIAL_FEATURES):
        return Partitions(upserts, CLUSTER_KEY)
    changed_ids = change_set.rows.select("id")
    stale_rows = target_warehouse.read(SPATIAL_FEATURES).join(
        changed_ids, "id", "left_semi"
    )
    partition_keys = upserts.select(*CLUSTER_KEY).union(stale_rows.select(*CLUSTER_KEY))
    existing_partitions = target_warehouse.partitions(SPATIAL_FEATURES, partition_keys)
    return existing_partitions.replaced_by(
        merge.replace_by_keys(existing_partitions.rows, upserts, changed_ids)
    )


def _publish_to_folder(copy: FolderReplica, layers: DataFrame, rows: DataFrame) -> None:
    target_warehouse, changes = copy.warehouse, {}
    if not (target_warehouse.has(LAYERS) and layers.isEmpty()):
        changes[LAYERS] = Append(layers)
    change_set = copy.compare(SPATIAL_FEATURES, rows, _comparison_columns(rows))
    if change_set or not target_warehouse.has(SPATIAL_FEATURES):
        changes[SPATIAL_FEATURES] = as_geoparquet(
            _build_changed_partitions(target_warehouse, change_set)
        )
    if changes:
        target_warehouse.commit(changes)


def run_spatial_publish(
    warehouse: Warehouse, target: Target, *, batch_size: int = jdbc.DEFAULT_BATCH_SIZE
) -> None:
    """Publish all map features to the target's ``spatial_features`` and add any missing layers.

    Existing layer records are preserved, and features reference their ids. Geometries (WGS 84) and
    JSON properties are declared through column types in a database and through GeoParquet in a
    folder. Publishing is incremental and idempotent: a database receives only the changed rows,
    and in a folder only the municipality range partitions containing them are rewritten.

    A feature whose geometry cannot be encoded as WKB is published with a null geometry and listed,
    with the reason, in the warehouse's ``features_without_geometry``.
    """
    replica = open_replica(
        warehouse.spark, target, [LAYERS, SPATIAL_FEATURES], batch_size
    )
    features = warehouse.read(FEATURES)
    existing_layers = replica.read(LAYERS, "layer_key")
    missing_layers = _build_missing_layers(features, existing_layers)
    publish = (
        _publish_to_folder
        if isinstance(replica, FolderReplica)
        else _publish_to_database
    )
    publish(
        replica,
        missing_layers,
        _spatial_rows(features, existing_layers, missing_layers),
    )
    wkb_errors = features.select(
        "id", "layer_key", wkb.wkb_error_reason(col("geom")).alias("reason")
    )
    warehouse.commit({REPORT: wkb_errors.dropna(subset="reason")})


def publish_spatial_layers(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Publish spatial tables to ``target`` (a new folder by default) and read the features back."""
    target = target or new_scratch_path(spark, "published")
    run_spatial_publish(Warehouse(spark, data_dir), target)
    replica = open_replica(spark, target)
    layers = replica.read(LAYERS, "layer_key").selectExpr(
        "string(id) AS layer_id", "layer_key"
    )
    features = replica.read(SPATIAL_FEATURES, "id").withColumn(
        "layer_id", expr("string(layer_id)")
    )
    return lookup_join(features, layers, "layer_id").select(
        *["id", "layer_key", "municipality_code", "external_key", "name"],
        F.hex("geom").alias("wkb"),
        when(isnotnull("geom"), WGS84_SRID).alias("srid"),
        size(parse_object("properties")).alias("property_count"),
    )
