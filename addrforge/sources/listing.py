"""Distributed breadth-first listing of a folder tree.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, so tasks list with
Arrow instead. No names are treated specially: only the caller's filter can exclude a folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, zeroifnull

from addrforge.operators.merge import union_all
from addrforge.sources import filesystem
from addrforge.sources.literals import create_literal_df
from addrforge.sources.scratch import stage_measured

# Folder entries have a null size and a trailing slash in their path.
_ENTRY = "path string, size bigint, uri string"
_ENTRIES_PER_BATCH = 8_192
_FOLDERS_PER_TASK = 200
_TASK_BYTES = 64 << 20
_OPENING_COST_BYTES = 256 << 10


def _iter_folder_entries(folder: dict) -> Iterator[dict]:
    fs, base_path = FileSystem.from_uri(folder["uri"])
    for file_info in fs.get_file_info(FileSelector(base_path)):
        is_folder = file_info.type == FileType.Directory
        yield {
            "path": folder["path"] + file_info.base_name + "/" * is_folder,
            "size": None if is_folder else file_info.size or 0,
            "uri": f"{folder['uri']}/{quote(file_info.base_name)}",
        }


def _list_folder_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = (
            entry
            for folder in batch.to_pylist()
            for entry in _iter_folder_entries(folder)
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, batch.schema)


def list_tree(
    spark: SparkSession, location: str, prefix: str = "", enter: Column | None = None
) -> DataFrame:
    """Recursively list each file's ``path`` (with ``prefix`` prepended), ``size`` and ``uri``.

    Folders are repartitioned at each depth, so no task lists a whole subtree, however skewed the
    tree is. ``enter`` is a predicate on a subfolder's ``path``; subfolders that fail it are never
    opened. A missing location returns no rows, but a folder deleted during listing raises an
    error. The result is repartitioned so that tasks get roughly equal numbers of bytes.
    """
    if not filesystem.exists(spark, location):
        return create_literal_df(spark, [], _ENTRY)
    root_entry = {"path": prefix, "uri": filesystem.arrow_uri(spark, location)}
    if filesystem.is_file(spark, location):
        name = unquote(root_entry["uri"].rpartition("/")[2])
        root_entry |= {"path": prefix + name, "size": filesystem.size(spark, location)}
        return create_literal_df(spark, [root_entry], _ENTRY)

    parallelism = spark.sparkContext.defaultParallelism
    should_traverse = isnull("size") if enter is None else isnull("size") & enter
    frontier_df = create_literal_df(spark, [root_entry], _ENTRY)
    num_folders = 1
    file_dfs = []
    cost_bytes = 0
    while num_folders:
        num_partitions = max(
            min(num_folders, parallelism), num_folders // _FOLDERS_PER_TASK
        )
        level_df, metrics = stage_measured(
            frontier_df.repartition(num_partitions, "path").mapInArrow(
                _list_folder_batches, _ENTRY
            ),
            folders=count_if(should_traverse),
            cost=zeroifnull(F.sum(col("size") + _OPENING_COST_BYTES)),
        )
        file_dfs.append(level_df.dropna(subset="size"))
        frontier_df = level_df.filter(should_traverse)
        num_folders = metrics["folders"]
        cost_bytes = cost_bytes + metrics["cost"]
    return union_all(file_dfs).repartition(
        max(parallelism, cost_bytes // _TASK_BYTES), "path"
    )
