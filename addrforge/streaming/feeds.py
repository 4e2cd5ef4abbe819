"""Streaming sources, stateful deduplication and an exactly-once micro-batch sink."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    max_by,
    spark_partition_id,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from addrforge.sources import filesystem
from addrforge.sources.schemas import SCHEMAS
from addrforge.sources.scratch import temporary_scratch
from addrforge.sources.warehouse import Change, Warehouse

FILES_PER_BATCH = 1_000

# State grows with the number of distinct events, so store it on disk instead of the JVM heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a Parquet directory as a stream, using the standard schema for ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_table(warehouse: Warehouse, table: str, batches: int = 3) -> DataFrame:
    """Replay a stored table as several micro-batches to backfill a streaming job.

    Files are streamed in place where possible. A batch reads at least one file, so a table with too
    few files is first copied, without a shuffle, into one file per task and batch. The copy is
    written once and kept in the warehouse, so a restarted job reads the same source.
    """
    spark = warehouse.spark
    table_dirs = warehouse.folders(table)
    df = warehouse.read(table, SCHEMAS[table])
    source_path = f"{warehouse.target}/_feeds/{table}"
    if not filesystem.exists(spark, source_path):
        if (
            len(table_dirs) == 1
            and _is_unpartitioned(spark, table_dirs[0])
            and len(df.inputFiles()) >= batches
        ):
            source_path = table_dirs[0]
        else:
            max_partition_rows = (
                df.groupBy(spark_partition_id()).count().agg(F.max("count")).head()[0]
            )
            temp_path = f"{source_path}.{uuid.uuid4().hex}.draft"
            df.write.option(
                "maxRecordsPerFile", ceil((max_partition_rows or 0) / batches)
            ).parquet(temp_path)
            filesystem.rename(spark, temp_path, source_path)
    num_files = len(spark.read.schema(df.schema).parquet(source_path).inputFiles())
    return read_parquet_stream(
        spark, source_path, table, min(ceil(num_files / batches), FILES_PER_BATCH)
    )


def _is_unpartitioned(spark: SparkSession, path: str) -> bool:
    return not any("=" in name for name in filesystem.list_names(spark, path))


def stream_new_files(
    warehouse: Warehouse, files: DataFrame, name: str, files_per_batch: int
) -> DataFrame:
    """Convert a delivery directory's file listing into a named stream of (``path``, ``uri``).

    Spark's file source skips empty and hidden files. Instead, each call appends the newly
    discovered paths to a manifest in the warehouse, and the stream reads that manifest.
    """
    spark = warehouse.spark
    manifest_path = f"{warehouse.target}/_feeds/{name}"
    filesystem.make_folder(spark, manifest_path)
    seen_files = spark.read.schema("path string, uri string").parquet(manifest_path)
    new_files = files.join(seen_files, "path", "left_anti")
    writer = (
        new_files.select(*seen_files.columns).hint("rebalance").write.mode("append")
    )
    writer.option("maxRecordsPerFile", files_per_batch).parquet(manifest_path)
    stream = (
        spark.readStream.schema(seen_files.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(manifest_path)
    )
    return stream.repartition(spark.sparkContext.defaultParallelism, "path")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. In a streaming query, ``current_timestamp`` is the batch
    timestamp, which is stable across retries.
    """
    return (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def stream_latest_records(
    stream: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Emit the latest record seen so far for each key once, in the batch where it arrives.

    The state store holds the record with the highest ``version_col`` per key. Duplicates and
    late-arriving older records do not replace it and are not emitted.
    """
    value_cols = [name for name in stream.columns if name not in keys]
    sort_key = struct(version_col, -col("_batch"))
    return (
        stream.withColumn("_batch", unix_micros(current_timestamp()))
        .groupBy(*keys)
        .agg(
            max_by(struct(*value_cols, "_batch"), sort_key).alias("_newest"),
            F.max("_batch").alias("_now"),
        )
        .filter("_newest._batch = _now")
        .select(*keys, *[col("_newest")[name].alias(name) for name in value_cols])
    )


@contextmanager
def _stream_settings(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Temporarily apply the session settings that a streaming query copies at startup.

    State store settings configured by the user take precedence.
    """
    original_conf = {
        key: spark.conf.get(key, None)
        for key in (*_STATE_STORE_SETTINGS, _SHUFFLE_PARTITIONS_SETTING)
    }
    num_partitions = (
        state_partitions
        or original_conf[_SHUFFLE_PARTITIONS_SETTING]
        or spark.sparkContext.defaultParallelism
    )
    for key, value in _STATE_STORE_SETTINGS.items():
        spark.conf.set(key, original_conf[key] or value)
    spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, num_partitions)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def running(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    changes: Callable[[DataFrame], Mapping[str, Change]],
    every: str | None = None,
    state_partitions: int | None = None,
    turn: AbstractContextManager = nullcontext(),
) -> Iterator[StreamingQuery]:
    """Yield a running query that commits each batch's ``changes`` under the write lock ``turn``.

    The batch ID is committed atomically with the changes. Spark may replay the last batch after a
    restart, and the stored ID shows whether it was already committed.

    ``state_partitions`` is fixed when the stream first starts, so size it for the expected state
    growth. It defaults to the session's shuffle partitions if set, otherwise to its default
    parallelism.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.progress.get(name, -1):
            with turn, temporary_scratch(warehouse.spark):
                warehouse.commit(changes(batch), progress={name: batch_id})
        else:
            # Already committed, but Spark only updates the state store if the batch is evaluated.
            batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, _stream_settings(stream.sparkSession, state_partitions):
        query = writer.start(checkpointLocation=f"{warehouse.target}/_streams/{name}")
    try:
        yield query
    finally:
        query.stop()


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    changes: Callable[[DataFrame], Mapping[str, Change]],
    every: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Commit each batch's ``changes`` until all available input is processed.

    If ``every`` is set, run indefinitely at that trigger interval.
    """
    with running(stream, warehouse, name, changes, every, state_partitions) as query:
        query.awaitTermination()
