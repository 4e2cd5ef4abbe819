"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from addrforge.errors import MissingInputError
from addrforge.sources.filesystem import locate

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_TRACKED_FOLDERS: ContextVar[list[str]] = ContextVar("own_folders")


def get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise MissingInputError(
                f"set {CHECKPOINT_SETTING} to a folder that executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="addrforge-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    folder = f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    _TRACKED_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block.

    Any data needed afterwards must be written elsewhere before the block exits.
    """
    folders: list[str] = []
    token = _TRACKED_FOLDERS.set(folders)
    try:
        yield
    finally:
        _TRACKED_FOLDERS.reset(token)
        for folder in folders:
            fs, path = locate(spark, folder)
            fs.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Best for narrow rows read back in full.

    The result inherits Spark's size estimate. An iterative self-join would square that estimate
    on every iteration until query planning stalls, so such loops must use :func:`stage`.
    """
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back.

    This enables column pruning and gives Spark accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "staged")
    rows.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def stage_measured(
    rows: DataFrame, *partition_by: str, **totals: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`stage`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[metric.alias(name) for name, metric in totals.items()]
    )
    return stage(observed_df, *partition_by), observation.get


def stage_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job, stage its result, and delete its intermediate scratch folders."""
    folder = new_scratch_path(spark, "result")
    with temporary_scratch(spark):
        result_df = job()
        result_df.write.parquet(folder)
    return spark.read.schema(result_df.schema).parquet(folder)


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk space used by completed shuffles before a job starts more large ones.

    Spark only detects that a shuffle is no longer referenced during JVM garbage collection.
    """
    spark._jvm.System.gc()
