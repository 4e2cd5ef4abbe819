"""Sync the geography tables with an external database or folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, to_json
from pyspark.sql.types import StructType

from addrforge.operators import faces, merge
from addrforge.plans.address_base import TABLES
from addrforge.sources import jdbc
from addrforge.sources.copies import FolderReplica, Target, open_replica
from addrforge.sources.schemas import SCHEMAS
from addrforge.sources.scratch import new_scratch_path
from addrforge.sources.warehouse import Change, Partitions, Warehouse


def _nested_types(table_name: str) -> dict[str, StructType]:
    """Return the types of a table's struct columns, which a database stores as JSON text."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return {f.name: f.dataType for f in schema if isinstance(f.dataType, StructType)}


def _diff_folder_table(
    replica: FolderReplica, table_name: str, df: DataFrame
) -> Change | None:
    """Return the change that syncs the replica table with ``df``, or None if already in sync."""
    key_cols = df.columns[:1]
    target_df = replica.read(table_name, *key_cols)
    if target_df is None:
        return Partitions(df, key_cols)
    if not set(df.columns) <= set(target_df.columns):
        evolved_df = merge.add_missing_columns(
            target_df.dropDuplicates(key_cols), df.schema
        )
        return Partitions(merge.upserted_rows(evolved_df, df, key_cols), key_cols)
    changes = replica.compare(table_name, df)
    return replica.applied(changes) if changes else None


def publish_tables(
    warehouse: Warehouse,
    target: Target,
    table_names: Sequence[str],
    batch_size: int = jdbc.DEFAULT_BATCH_SIZE,
) -> None:
    """Mirror the given warehouse tables to the target, each keyed by its first column."""
    tables = {name: warehouse.read(name, SCHEMAS[name]) for name in table_names}
    replica = open_replica(warehouse.spark, target, table_names, batch_size)
    if isinstance(replica, FolderReplica):
        changes = {
            name: _diff_folder_table(replica, name, df) for name, df in tables.items()
        }
        if pending_changes := {
            name: change for name, change in changes.items() if change
        }:
            replica.warehouse.commit(pending_changes)
        return
    for name, df in tables.items():
        encoded_df = df.withColumns(
            {column: to_json(column) for column in _nested_types(name)}
        )
        replica.send(replica.compare(name, encoded_df))


def read_published(spark: SparkSession, target: Target, table_name: str) -> DataFrame:
    """Read a published table with its warehouse column types, including target-only columns."""
    if isinstance(target, str):
        return Warehouse(spark, target).read(table_name)
    df = jdbc.read_table(
        spark, target.named_for(table_name), SCHEMAS[table_name].split()[0]
    )
    struct_types = _nested_types(table_name).items()
    return df.withColumns(
        {column: from_json(column, schema) for column, schema in struct_types}
    )


def run_base_publish(
    warehouse: Warehouse, target: Target, *, batch_size: int = jdbc.DEFAULT_BATCH_SIZE
) -> None:
    """Sync states, cities, streets, postal codes and map features to a target.

    Missing tables and columns are added, and rows whose key is no longer in the warehouse are
    deleted. Target-only columns keep their values. The sync is incremental and idempotent, so
    retries and reruns create no duplicates. For a folder, the changed key ranges of all five tables
    are replaced in one commit. For a database, changed rows are written in transactions of
    ``batch_size`` rows, with geometries serialized as JSON.
    """
    publish_tables(warehouse, target, TABLES, batch_size)


def run_base_import(warehouse: Warehouse, target: Target) -> None:
    """Import the five geography tables from a database or folder for use by the load jobs."""
    warehouse.commit(
        {name: read_published(warehouse.spark, target, name) for name in TABLES}
    )


def publish_address_base(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Publish the five tables, by default to a new folder, and read back all their rows."""
    target = target or new_scratch_path(spark, "published")
    run_base_publish(Warehouse(spark, data_dir), target)

    def read_labeled_table(name: str) -> DataFrame:
        key, *value_cols = StructType.fromDDL(SCHEMAS[name]).names
        df = read_published(spark, target, name)
        labeled_df = df.selectExpr(
            f"'{name}' AS table_name", f"string({key}) AS row_key", *value_cols
        )
        if "geom" not in value_cols:
            return labeled_df
        geometry_cols = [col("geom.type").alias("geom_type"), col("geom.srid")]
        return labeled_df.select(
            "*", *geometry_cols, *faces.position_summary(col("geom"))
        )

    return merge.union_all(map(read_labeled_table, TABLES)).select(
        *[
            "table_name",
            "row_key",
            "name",
            "uf",
            "external_code",
            "ibge_state_code",
            "state_id",
        ],
        *[
            "ibge_municipality_code",
            "parent_city_id",
            "city_id",
            "street_type",
            "street_id",
        ],
        *[
            "neighborhood_name",
            "complement_hint",
            "updated_at",
            "layer_key",
            "municipality_code",
        ],
        *[
            "external_key",
            "properties",
            "geom_type",
            "srid",
            "positions",
            "first_lon",
            "first_lat",
        ],
    )
