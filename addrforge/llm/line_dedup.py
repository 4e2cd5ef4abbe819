"""Incremental cross-document line deduplication, backed by an LSM-style index of line hashes."""

from __future__ import annotations

import json
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from addrforge.errors import ConcurrentCommitError
from addrforge.llm.batches import as_bytes, map_slices
from addrforge.llm.columns import fold, select_id_and_text, unpack_columns
from addrforge.operators.barrier import with_columns_no_pushdown
from addrforge.operators.merge import union_all
from addrforge.sources import filesystem
from addrforge.sources.scratch import new_scratch_path, stage

MIN_KEY_LENGTH = 10
RUNS_PER_LEVEL = 3
BATCHES = 4
_WHITE_SPACE = " \t\n\v\f\r"


def hash_lines(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return the 128-bit ``key`` hash and ``line`` number of each line that meets ``min_length``.

    Lines are first normalized by trimming ASCII whitespace and lowercasing ASCII letters.
    ``text_hash`` distinguishes different texts that share a ``doc_id``.
    """

    def hash_batch(batch: pa.RecordBatch) -> dict:
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        keys = pc.ascii_trim(lines.flatten(), _WHITE_SPACE)
        eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        doc_idx = lines.value_parent_indices().to_numpy()[eligible_idx]
        hashes = map(xxhash.xxh3_128_digest, as_bytes(keys.take(eligible_idx)))
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "text_hash": batch["text_hash"].take(doc_idx),
            "line": (eligible_idx - lines.offsets.to_numpy()[doc_idx]).astype(np.int32),
            "key": pa.array(list(hashes), pa.binary()),
        }

    texts = select_id_and_text(docs).dropna().withColumn("text_hash", xxhash64("text"))
    return map_slices(
        texts, hash_batch, "doc_id bigint, text_hash bigint, line int, key binary"
    )


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove the listed lines from each document and add ``n_lines`` and ``n_dropped``."""
    join_keys = ["doc_id", "text_hash"]
    dropped = stage(
        duplicates.groupBy(*join_keys).agg(collect_set("line").alias("dropped"))
    )
    joined = (
        fold(docs)
        .withColumn("text_hash", xxhash64("text"))
        .join(dropped, join_keys, "left")
    )
    with_lines = with_columns_no_pushdown(
        joined, lines=split(coalesce("text", lit("")), "\n")
    )
    retained_idx = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduped_text = concat_ws("\n", transform(retained_idx, lambda i: col("lines")[i]))
    output_cols = {
        "text": when(isnull("dropped"), col("text")).otherwise(deduped_text),
        "n_lines": size("lines").cast("bigint"),
        "n_dropped": zeroifnull(array_size("dropped")).cast("bigint"),
    }
    return unpack_columns(
        with_lines.withColumns(output_cols), docs, "n_lines", "n_dropped"
    )


class LineIndex:
    """A persistent index of all line keys seen so far, stored as immutable runs in a folder.

    A run is a Parquet table of (``key``, ``doc_id``), bucketed and sorted by key so that a
    sort-merge join with a batch does not shuffle the run. Each batch adds a run at level 0. Once a
    level has ``runs_per_level`` runs, they are compacted into one run at the next level, so the run
    count grows logarithmically with the batch count. A batch is committed when its manifest is
    written, so a partial failure does not affect the index. ``buckets`` is fixed by the first batch
    and defaults to the shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        runs_per_level: int = RUNS_PER_LEVEL,
    ):
        if runs_per_level < 2:
            raise ValueError("a compaction must merge at least two runs")
        self._spark = spark
        self._runs_per_level = runs_per_level
        self._folder = filesystem.absolute(spark, folder)
        self._opened: dict[str, DataFrame] = {}
        names = filesystem.list_names(spark, f"{self._folder}/manifests")
        if latest := max(
            (name for name in names if name.endswith(".json")), default=None
        ):
            manifest = filesystem.read_text(spark, f"{self._folder}/manifests/{latest}")
            self._state = json.loads(manifest)
        else:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            self._state = {"buckets": buckets, "levels": [], "batches": {}}

    @property
    def levels(self) -> list[list[str]]:
        """The names of the active runs, grouped by level."""
        return self._state["levels"]

    def dedup(
        self, batch_id: str, docs: DataFrame, min_length: int = MIN_KEY_LENGTH
    ) -> DataFrame:
        """Deduplicate like :func:`dedup_lines`, also removing lines seen in earlier batches.

        Idempotent: replaying a batch with the same id gives the same result and adds no keys.
        """
        return _remove_lines(
            docs, self.admit(batch_id, stage(hash_lines(docs, min_length)))
        )

    def admit(self, batch_id: str, lines: DataFrame) -> DataFrame:
        """Write unseen line keys as a new run and return lines first seen in other documents."""
        if batch_id not in self._state["batches"]:
            new_keys = lines.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
            for level in self.levels:
                for run in level:
                    new_keys = new_keys.join(
                        self._read(run).hint("merge"), "key", "left_anti"
                    )
            self._commit(batch_id, self._write(new_keys))
        # Including doc_id in the join key avoids skew from very common lines.
        return lines.join(
            self._read(self._state["batches"][batch_id]), ["key", "doc_id"], "left_anti"
        )

    def _commit(self, batch_id: str, run: str) -> None:
        levels, promoted = [], [run]
        for level in self.levels:
            level, promoted = level + promoted, []
            if len(level) >= self._runs_per_level:
                level, promoted = [], [
                    self._write(union_all([self._read(name) for name in level]))
                ]
            levels.append(level)
        batches = self._state["batches"] | {batch_id: run}
        state = self._state | {
            "levels": levels + [promoted] * bool(promoted),
            "batches": batches,
        }
        location = f"{self._folder}/manifests/{len(batches):08d}.json"
        if not filesystem.create_text(self._spark, location, json.dumps(state)):
            raise ConcurrentCommitError(f"another job has written {location}")
        self._state = state

    def _write(self, keys: DataFrame) -> str:
        run = f"line_run_{uuid.uuid4().hex}"
        buckets = self._state["buckets"]
        repartitioned = keys.repartitionById(buckets, pmod(F.hash("key"), lit(buckets)))
        writer = repartitioned.write.bucketBy(buckets, "key").sortBy("key")
        writer.saveAsTable(run, format="parquet", path=f"{self._folder}/{run}")
        self._read(run)
        return run

    def _read(self, run: str) -> DataFrame:
        """Load a run via a temporary catalog entry, Spark's only source of bucketing metadata."""
        if run not in self._opened:
            location = f"{self._folder}/{run}".replace("\\", "\\\\").replace("'", "\\'")
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {run} (key binary, doc_id bigint) USING parquet "
                f"CLUSTERED BY (key) SORTED BY (key) INTO {self._state['buckets']} BUCKETS "
                f"LOCATION '{location}'"
            )
            self._opened[run] = self._spark.table(run)
            self._spark.sql(f"DROP TABLE {run}")
        return self._opened[run]


def dedup_lines(
    docs: DataFrame, min_length: int = MIN_KEY_LENGTH, batches: int = BATCHES
) -> DataFrame:
    """Remove lines from each ``text`` that also appear in a document with a smaller ``doc_id``.

    Lines are split on line feeds and compared by normalized key (see :func:`hash_lines`). Lines
    with keys shorter than ``min_length`` code points are always kept, as are duplicates within the
    first document that contains them. The input is processed through a new :class:`LineIndex` in
    ``batches`` ascending id ranges; the batch count does not affect the result. Adds ``n_lines``
    (the line count before deduplication) and ``n_dropped``.

    All rows and other columns are preserved, and output columns overwrite existing columns of the
    same name. A null or empty text counts as one line and is unchanged. Rows with a null id pass
    through unchanged and do not affect other rows. Rows that share an id are not deduplicated
    against each other. Empty input gives empty output.
    """
    spark = docs.sparkSession
    probabilities = [(i + 1) / batches for i in range(batches)]
    bounds = sorted(
        set(select_id_and_text(docs).approxQuantile("doc_id", probabilities, 0.01))
    )[:-1]
    batch_id = sum(((col("doc_id") > bound).cast("int") for bound in bounds), lit(0))
    lines = stage(hash_lines(docs, min_length).withColumn("batch", batch_id), "batch")
    index = LineIndex(spark, new_scratch_path(spark, "line-index"))
    duplicates = [
        index.admit(str(i), lines.filter(col("batch") == i))
        for i in range(len(bounds) + 1)
    ]
    return _remove_lines(docs, union_all(duplicates))
