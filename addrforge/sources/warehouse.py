"""Parquet tables with atomic multi-table commits.

Spark cannot update a Parquet table in place or commit two tables atomically. Instead, a job writes
its changes to new folders and then adds a small manifest listing the folders of each table. If the
job fails before that, the previous manifest stays current. Files are only deleted on request.

A job that changes few keys rewrites only the affected partitions (copy-on-write). Reads are always
plain scans.
"""

from __future__ import annotations

import copy
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, TypedDict

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, regexp_extract, xxhash64
from pyspark.sql.types import StructType

from addrforge.errors import ConcurrentCommitError, MissingInputError
from addrforge.functions.ranges import bucket_index
from addrforge.session import apply_required_settings
from addrforge.sources import filesystem
from addrforge.sources.literals import create_literal_df
from addrforge.sources.schemas import SCHEMAS
from addrforge.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

PARALLEL_WRITES = 8

_RANGE_COLUMN = "key_range_no"
_CLUSTER_COLUMN = "cluster_no"
# Range boundaries are recomputed once the partitions average this many files each.
_OVERSIZED_PARTITION_FILES = 2


@dataclass(frozen=True)
class Replace:
    """A full overwrite of a table. Passing a plain DataFrame is equivalent."""

    rows: DataFrame
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class Append:
    """Rows to append to a table without rewriting it."""

    rows: DataFrame


def _write_parquet(rows: DataFrame, folder: str, partition_by: str) -> None:
    rows.write.partitionBy(partition_by).parquet(folder)


@dataclass(frozen=True)
class Partitions:
    """The ``rows`` of some or all range partitions of a table. See :meth:`Warehouse.partitions`.

    Set a custom ``writer`` to write file metadata that Spark's writer does not support.
    """

    rows: DataFrame
    keys: Sequence[str]
    starts: Sequence[str] = ("",)
    untouched: Sequence[_Part] = ()
    files: int = 0
    writer: Callable[[DataFrame, str, str], None] = _write_parquet

    def replaced_by(self, rows: DataFrame) -> Partitions:
        """Return a change that overwrites only these partitions with ``rows``."""
        return replace(self, rows=rows)


@dataclass(frozen=True)
class Clusters:
    """The ``rows`` of some or all clusters of a table. See :meth:`Warehouse.clusters`."""

    rows: DataFrame
    untouched: Sequence[_Part] = ()

    def replaced_by(self, rows: DataFrame, cluster_col: str) -> Clusters:
        """Return a change that overwrites these clusters with ``rows``.

        Each number in ``cluster_col`` gets its own folder. The column itself is not stored.
        """
        return replace(self, rows=rows.withColumnRenamed(cluster_col, _CLUSTER_COLUMN))


@dataclass(frozen=True)
class Drop:
    """Remove a table from the manifest without deleting its files."""


@dataclass(frozen=True)
class WrittenTable:
    """A full overwrite of a table with data already written by :meth:`Warehouse.write_split`."""

    folder: str
    schema: str


Change = DataFrame | Replace | Append | Partitions | Clusters | Drop | WrittenTable
_RowCounter = Callable[[DataFrame], DataFrame]


class _Part(TypedDict, total=False):
    """A manifest entry for one data folder or file, whose path is in ``rows``.

    Range partitions also record their ``keys`` and lower bound, ``start``. Only a table's last
    part stores the ``schema``.
    """

    rows: str
    schema: str
    keys: list[str]
    start: str
    is_cluster: bool


class Warehouse:
    """The tables in ``source`` with the commits in ``target`` applied.

    ``source`` is read-only. It contains ``<table>.parquet`` or is the target of earlier jobs; omit
    it to start from empty tables. ``target`` receives all writes and records its source on the
    first commit. It defaults to a new folder under ``spark.checkpoint.dir``.
    Only one job at a time may write to a target.
    """

    def __init__(
        self, spark: SparkSession, source: str | None = None, target: str | None = None
    ):
        apply_required_settings(spark)
        self.spark = spark
        self._target = target
        self._manifest = _read_latest_manifest(
            spark, target
        ) or _build_initial_manifest(spark, source)
        self._recording: Mapping[str, Any] = {}
        self._source_schemas: dict[str, StructType] = {}
        self._own_locations: set[str] = set()
        self._row_counts: dict[str, Observation] = {}

    @property
    def target(self) -> str:
        """The folder that commits are written to."""
        if self._target is None:
            self._target = new_scratch_path(self.spark, "warehouse")
        return self._target

    @property
    def progress(self) -> Mapping[str, Any]:
        """The progress metadata committed by restartable jobs."""
        return self._manifest["progress"]

    def has(self, name: str) -> bool:
        """Return whether the table has been committed or exists in the source folder."""
        return bool(self._parts(name))

    def folders(self, name: str) -> list[str]:
        """List a table's Parquet folders and files. Replaced or compacted tables have one folder."""
        return [part["rows"] for part in self._parts(name)]

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read the current version of a table, optionally limited to the columns in ``schema``.

        A standard table that does not exist yet is read as empty.
        """
        return self._read(name, self._parts(name), schema)

    def partitions(self, name: str, keys_df: DataFrame) -> Partitions:
        """Return only the partitions whose ranges cover the given keys, whether existing or new.

        Each partition is a range over the columns of ``keys_df`` that ends where the next starts.
        A table whose last write was not range-partitioned by these columns is a single partition.
        """
        parts = self._parts(name)
        if any(part.get("keys") != keys_df.columns for part in parts):
            return Partitions(self.read(name), keys_df.columns)
        starts = sorted({part["start"] for part in parts}) or [""]
        # The first range has no lower bound, even if it is only first because another was emptied.
        parts = [
            part | {"start": ""} if part["start"] == starts[0] else part
            for part in parts
        ]
        starts[0] = ""
        if len(starts) > 1:
            range_index = bucket_index(
                _serialize_key(keys_df.columns), starts[1:], "string"
            )
            starts = sorted(
                starts[row[0]]
                for row in keys_df.select(range_index).distinct().collect()
            )
        affected_starts = set(starts)
        affected_df = self._read(
            name, [part for part in parts if part["start"] in affected_starts]
        )
        untouched_parts = [
            part for part in parts if part["start"] not in affected_starts
        ]
        return Partitions(
            affected_df,
            keys_df.columns,
            starts,
            untouched_parts,
            len(parts) - len(untouched_parts),
        )

    def clusters(self, name: str, keys_df: DataFrame) -> Clusters:
        """Return only the clusters that contain at least one of the given keys.

        A cluster is a folder of rows that tend to change together, grouped by an attribute that
        the table may not store, such as a street's state. Clusters are therefore located by
        scanning the key columns, which also finds rows in unexpected clusters. A table whose last
        write was not clustered is a single cluster.
        """
        parts = self._parts(name)
        if not parts or not all(part.get("is_cluster") for part in parts):
            return Clusters(self.read(name))
        folder_col = regexp_extract(
            "_metadata.file_path", "(/[^/]+/[^/]+)/[^/]+$", 1
        ).alias(_CLUSTER_COLUMN)
        key_folders_df = self.read(name).select(*keys_df.columns, folder_col).distinct()
        matched_df = (
            key_folders_df.join(keys_df.distinct(), keys_df.columns)
            .select(_CLUSTER_COLUMN)
            .distinct()
        )
        path_suffixes = tuple(row[0] for row in matched_df.collect())
        affected_parts = [
            part for part in parts if part["rows"].endswith(path_suffixes)
        ]
        return Clusters(
            self._read(name, affected_parts),
            [part for part in parts if part not in affected_parts],
        )

    def rows_written(self, *names: str) -> dict[str, int]:
        """Return the row count observed during each table's last write.

        Counts are collected by :meth:`write_split` and by commits with a ``verify`` callback.
        """
        return {name: self._row_counts[name].get[name] for name in names}

    def discard_replaced(self) -> None:
        """Delete files written by this instance that its later commits have superseded."""
        referenced_paths = {
            part["rows"]
            for parts in self._manifest["tables"].values()
            for part in parts
        }
        for location in self._own_locations - referenced_paths:
            fs, path = filesystem.locate(self.spark, location)
            fs.delete(path, True)
        self._own_locations &= referenced_paths

    def _read(
        self, name: str, parts: Sequence[_Part], schema: str | None = None
    ) -> DataFrame:
        stored_parts = self._parts(name)
        if not stored_parts and name not in SCHEMAS:
            raise MissingInputError(f"there is no table {name}")
        schema = schema or (
            stored_parts[-1].get("schema") if stored_parts else SCHEMAS[name]
        )
        if not parts:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(
            schema or self._source_schema(name, parts[0]["rows"])
        )
        locations = [part["rows"] for part in parts]
        return reader.parquet(*locations, recursiveFileLookup="keys" in parts[0])

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read multiple tables and return them in the order given."""
        return [self.read(name) for name in names]

    def commit(
        self,
        changes: Mapping[str, Change],
        *,
        progress: Mapping[str, Any] | None = None,
        verify: Callable[[Warehouse], None] | None = None,
    ) -> None:
        """Write the changes in parallel and publish them atomically along with ``progress``.

        ``verify`` can inspect the written tables before publication and raise to abort the commit.
        """
        version = self._manifest["version"] + 1
        commit_id = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        root = filesystem.absolute(self.spark, self.target)

        def write_table(name: str) -> list[_Part]:
            folder = f"{root}/{name}/{commit_id}"
            row_counter = partial(self._counted, {name: F.count("*")} if verify else {})
            parts = self._write(name, changes[name], folder, row_counter)
            self._own_locations.update(
                p["rows"] for p in parts if p["rows"].startswith(folder)
            )
            return _keep_latest_schema(parts, self._parts(name))

        with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(write_table), name
                )
                for name in changes
            }
        manifest = {
            "version": version,
            "source": self._manifest["source"],
            "tables": self._manifest["tables"]
            | {name: f.result() for name, f in futures.items()},
            "progress": {**self.progress, **self._recording, **(progress or {})},
        }
        if verify:
            preview = copy.copy(self)
            preview._manifest = manifest
            verify(preview)
        manifest_path = f"{root}/_manifests/{version:08d}.json"
        if not filesystem.create_text(
            self.spark, manifest_path, json.dumps(manifest, indent=1)
        ):
            raise ConcurrentCommitError(f"another job has written {manifest_path}")
        self._manifest = manifest
        log.info("published %s", ", ".join(changes))

    def write_split(
        self,
        rows: DataFrame,
        table_col: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> dict[str, Change]:
        """Route rows to the tables named by ``table_col`` in one write; return changes to commit.

        ``columns_by_table`` lists each table's columns. Rows with a null table name are dropped.
        """
        folder = (
            f"{filesystem.absolute(self.spark, self.target)}/split/{uuid.uuid4().hex}"
        )
        routed_df = rows.withColumn("table", table_col).dropna(subset="table")
        count_exprs = {
            name: count_if(col("table") == name) for name in columns_by_table
        }
        self._counted(count_exprs, routed_df).write.partitionBy("table").parquet(folder)
        for name in columns_by_table:
            filesystem.make_folder(self.spark, f"{folder}/table={name}")
        return {
            name: WrittenTable(
                f"{folder}/table={name}", _get_nullable_ddl(rows.select(*columns))
            )
            for name, columns in columns_by_table.items()
        }

    @contextmanager
    def recording(self, progress: Mapping[str, Any]) -> Iterator[None]:
        """Include the caller's ``progress`` in any commit made inside this block."""
        self._recording = progress
        try:
            yield
        finally:
            self._recording = {}

    def _counted(self, count_exprs: Mapping[str, Column], rows: DataFrame) -> DataFrame:
        """Attach row count metrics to a DataFrame.

        Call this right before a write: upstream of a shuffle, rows may be counted twice.
        """
        if not count_exprs:
            return rows
        observation = Observation()
        self._row_counts.update(dict.fromkeys(count_exprs, observation))
        return rows.observe(
            observation, *[expr.alias(name) for name, expr in count_exprs.items()]
        )

    def _write(
        self, name: str, change: Change, folder: str, count: _RowCounter
    ) -> list[_Part]:
        """Write one change and return the table's updated list of parts."""
        if isinstance(change, Drop):
            return []
        if isinstance(change, WrittenTable):
            return [{"rows": change.folder, "schema": change.schema}]
        if isinstance(change, Partitions):
            num_ranges = len(change.starts)
            reuse_bounds = (
                num_ranges > 1
                and change.files < _OVERSIZED_PARTITION_FILES * num_ranges
            )
            write_ranges = _write_known_ranges if reuse_bounds else _write_new_ranges
            return [*change.untouched, *write_ranges(change, folder, count)]
        if isinstance(change, Clusters):
            return [*change.untouched, *_write_clusters(change, folder, count)]
        if isinstance(change, Append):
            df = change.rows
            existing_parts = self._parts(name)
            if existing_parts:
                empty_df = self._read(name, existing_parts[-1:]).limit(0)
                df = empty_df.unionByName(df, allowMissingColumns=True)
            return [*existing_parts, *self._write(name, df, folder, count)]
        if isinstance(change, DataFrame):
            change = Replace(change)
        count(change.rows).write.partitionBy(*change.partition_by).parquet(folder)
        return [{"rows": folder, "schema": _get_nullable_ddl(change.rows)}]

    def _parts(self, name: str) -> list[_Part]:
        if name in self._manifest["tables"]:
            return self._manifest["tables"][name]
        source = self._manifest["source"]
        table_path = f"{source}/{name}.parquet"
        if source and name in SCHEMAS and filesystem.exists(self.spark, table_path):
            return [{"rows": table_path}]
        return []

    def _source_schema(self, name: str, location: str) -> StructType:
        """Return a standard table's declared schema, followed by any extra stored columns."""
        if name not in self._source_schemas:
            declared_schema = StructType.fromDDL(SCHEMAS[name])
            stored_schema = self.spark.read.parquet(location).schema
            extra_fields = [
                field
                for field in stored_schema
                if field.name.lower() not in declared_schema.names
            ]
            self._source_schemas[name] = StructType([*declared_schema, *extra_fields])
        return self._source_schemas[name]


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the declared columns of standard tables in ``data_dir``, for read-only queries."""
    warehouse = Warehouse(spark, data_dir)
    return [warehouse.read(name, SCHEMAS[name]) for name in names]


def _serialize_key(key_cols: Sequence[str]) -> Column:
    """Serialize the range key as a string, so the manifest can store bounds for any key type."""
    return concat_ws("\t", *[col(key).cast("string") for key in key_cols])


def _write_known_ranges(
    change: Partitions, folder: str, count: _RowCounter
) -> list[_Part]:
    """Write partitions using their existing bounds, without sampling or rereading the data.

    A partition larger than the advisory size is split across tasks into multiple files.
    """
    df = change.rows
    range_key = _serialize_key(change.keys)
    metadata = {"schema": _get_nullable_ddl(df), "keys": list(change.keys)}
    bucketed_df = df.withColumn(
        _RANGE_COLUMN, bucket_index(range_key, change.starts[1:], "string")
    )
    change.writer(
        count(bucketed_df.hint("rebalance", _RANGE_COLUMN)), folder, _RANGE_COLUMN
    )
    parts = []
    for file_path in (
        df.sparkSession.read.schema(bucketed_df.schema).parquet(folder).inputFiles()
    ):
        subfolder, file_name = file_path.split("/")[-2:]
        start = change.starts[int(subfolder.partition("=")[2])]
        parts.append(
            metadata | {"rows": f"{folder}/{subfolder}/{file_name}", "start": start}
        )
    return (
        parts
        if parts or change.untouched
        else [metadata | {"rows": folder, "start": ""}]
    )


def _write_new_ranges(
    change: Partitions, folder: str, count: _RowCounter
) -> list[_Part]:
    """Repartition by range and write files of the advisory size, each starting its own range.

    A skewed key can span multiple files, which remain in a single partition.
    """
    df = change.rows
    range_key = _serialize_key(change.keys)
    metadata = {"schema": _get_nullable_ddl(df), "keys": list(change.keys)}
    repartitioned_df = df.repartitionByRange(range_key, xxhash64(df.columns[0]))
    bucketed_df = repartitioned_df.withColumn(
        _RANGE_COLUMN, bucket_index(range_key, change.starts[1:], "string")
    )
    change.writer(count(bucketed_df), folder, _RANGE_COLUMN)
    written_df = df.sparkSession.read.schema(bucketed_df.schema).parquet(folder)
    if len(change.starts) == 1 and len(written_df.inputFiles()) <= 1:
        return [metadata | {"rows": folder, "start": change.starts[0]}]

    # Collects only one row per file to the driver.
    file_stats = (
        written_df.groupBy(_RANGE_COLUMN, "_metadata.file_name")
        .agg(F.min(range_key), F.max(range_key))
        .collect()
    )
    parts, previous = [], (None, None)
    for range_index, file_name, min_key, max_key in sorted(
        file_stats, key=lambda row: row[2:]
    ):
        if range_index != previous[0]:
            start = change.starts[range_index]
        elif min_key != previous[1]:
            start = min_key
        parts.append(
            metadata
            | {
                "rows": f"{folder}/{_RANGE_COLUMN}={range_index}/{file_name}",
                "start": start,
            }
        )
        previous = (range_index, max_key)
    return (
        parts
        if parts or change.untouched
        else [metadata | {"rows": folder, "start": ""}]
    )


def _write_clusters(change: Clusters, folder: str, count: _RowCounter) -> list[_Part]:
    """Rewrite clusters, with one file per small cluster and large clusters split across tasks."""
    df = change.rows.fillna(0, [_CLUSTER_COLUMN])
    count(df.hint("rebalance", _CLUSTER_COLUMN)).write.partitionBy(
        _CLUSTER_COLUMN
    ).parquet(folder)
    names = sorted(filesystem.list_names(df.sparkSession, folder))
    folders = [
        f"{folder}/{name}" for name in names if name.startswith(_CLUSTER_COLUMN)
    ] or [folder]
    metadata = {
        "schema": _get_nullable_ddl(df.drop(_CLUSTER_COLUMN)),
        "is_cluster": True,
    }
    return [metadata | {"rows": location} for location in folders]


def _keep_latest_schema(
    parts: Sequence[_Part], previous_parts: Sequence[_Part]
) -> list[_Part]:
    """Return ``parts`` with the latest schema from either list stored only on the last part."""
    schemas = [part["schema"] for part in (*previous_parts, *parts) if "schema" in part]
    updated_parts = [
        {key: value for key, value in part.items() if key != "schema"} for part in parts
    ]
    if updated_parts and schemas:
        updated_parts[-1]["schema"] = schemas[-1]
    return updated_parts


def _get_nullable_ddl(rows: DataFrame) -> str:
    return rows.schema.toNullable().toDDL()


def _read_latest_manifest(spark: SparkSession, folder: str | None) -> dict | None:
    names = filesystem.list_names(spark, f"{folder}/_manifests") if folder else []
    latest = max((name for name in names if name.endswith(".json")), default=None)
    return latest and json.loads(
        filesystem.read_text(spark, f"{folder}/_manifests/{latest}")
    )


def _build_initial_manifest(spark: SparkSession, source: str | None) -> dict:
    base_manifest = _read_latest_manifest(spark, source)
    if base_manifest is None:
        expected_names = {f"{name}.parquet" for name in SCHEMAS}
        if source and expected_names.isdisjoint(filesystem.list_names(spark, source)):
            raise MissingInputError(f"there are no tables in {source}")
        base_manifest = {
            "source": source and filesystem.absolute(spark, source),
            "tables": {},
        }
    return base_manifest | {"version": 0, "progress": {}}
