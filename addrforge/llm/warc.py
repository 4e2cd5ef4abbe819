"""Write web pages to byte-for-byte reproducible WARC files, and read them back.

Tasks open the files through Arrow, so the folder must be on a file system that Arrow supports, such
as HDFS, S3 or a shared mount.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    first,
    floor,
    isnotnull,
    length,
    lit,
    pmod,
    sha1,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from addrforge.errors import ConcurrentCommitError, MissingInputError
from addrforge.functions.ranges import bucket_index
from addrforge.llm.batches import SLICE_BYTES, slice_batches
from addrforge.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from addrforge.operators.joins import lookup_join
from addrforge.sources import filesystem
from addrforge.sources.scratch import stage

FILE_BYTES = 100_000_000
SHARD_BYTES = 1 << 30
MIN_REVISIT_BYTES = 1000

# Target shard count for smaller inputs, subject to the minimum shard size.
_ENOUGH_SHARDS, _LEAST_SHARD_BYTES = 32, 1 << 20
_SAMPLES_PER_SHARD = 32
_HEADER_BYTES = 500
_MANIFEST_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "records": pa.int64(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "declared_bytes": pa.int64(),
        "declared_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class _AtomicFileWriter:
    """Writes to a temporary file and renames it to its final path once complete."""

    def __init__(self, uri: str, name: str, date: str):
        self._system, folder = FileSystem.from_uri(uri)
        self._path = f"{folder}/{name}"
        self._draft = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
        self._stream = self._system.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )
        self._checksum = hashlib.sha256()
        self.entry = {"file_name": name, "bytes": 0, "records": 0}
        self._write(build_warcinfo_record(name, date))

    def _write(self, member: bytes) -> None:
        self._stream.write(member)
        self._checksum.update(member)
        self.entry["bytes"] += len(member)

    def add(self, page_id: int | None, member: bytes) -> None:
        """Append a page's record."""
        self._write(member)
        self.entry["records"] += 1
        self.entry.setdefault("first_page_id", page_id)
        self.entry["last_page_id"] = page_id

    def finish(self) -> pa.RecordBatch:
        """Close the file, move it to its final path and return its manifest row."""
        self._stream.close()
        self._system.move(self._draft, self._path)
        row = self.entry | {"sha256": self._checksum.hexdigest()}
        return pa.RecordBatch.from_pylist([row], _MANIFEST_SCHEMA)


def _sample_range_bounds(sizes: DataFrame, shard_bytes: int) -> list[int]:
    """Return the page ids at which new shards start, estimated from a size-weighted sample.

    Sampling hashes the id for determinism. Spark's range partitioner would resample on every run.
    """
    weight = col("size") + _HEADER_BYTES
    total_bytes = sizes.agg(zeroifnull(F.sum(weight))).first()[0]
    shard_bytes = min(
        shard_bytes, max(total_bytes // _ENOUGH_SHARDS, _LEAST_SHARD_BYTES)
    )
    stride = max(shard_bytes // _SAMPLES_PER_SHARD, 1)
    draws = floor((pmod(xxhash64("page_id"), lit(stride)) + weight) / stride)
    sample = (
        sizes.select("page_id", draws.alias("draws"))
        .filter("draws > 0")
        .dropna()
        .toArrow()
    )
    sample = sample.sort_by("page_id")
    ids = sample["page_id"].to_numpy().repeat(sample["draws"].to_numpy())
    return sorted(set(ids[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD].tolist()))


def _find_revisits(sizes: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to its ``original``, the highest-id page with the same payload."""
    candidates = sizes.filter(col("size") >= min_bytes).dropna(subset="page_id")
    originals = candidates.groupBy("digest").agg(
        F.max(struct("page_id", "url")).alias("original"), F.count("*").alias("holders")
    )
    duplicates = lookup_join(
        candidates, originals.filter("holders > 1"), "digest", "inner"
    )
    return duplicates.filter("page_id < original.page_id").select(
        "page_id", "digest", "original"
    )


def _sorted_records(
    pages: DataFrame, shard_bytes: int, min_revisit_bytes: int
) -> DataFrame:
    """Range-partition and sort pages by id, attaching the ``original`` to each revisit.

    Revisits are detected from digests alone, then unioned in and sorted next to their pages, so
    payloads are shuffled only once.
    """
    records = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).withColumn("digest", unhex(sha1("payload")))
    sizes = stage(
        records.withColumn("size", length("payload").cast("bigint")).drop("payload")
    )
    bounds = _sample_range_bounds(sizes, shard_bytes)
    page_keys = ["shard", "page_id", "digest"]
    window = Window.partitionBy(*page_keys).orderBy(isnotnull("payload"), desc("url"))
    frame = window.rowsBetween(Window.unboundedPreceding, 0)
    columns = {
        "original": first("original").over(frame),
        "copy": F.count("payload").over(frame),
    }
    return (
        records.unionByName(
            _find_revisits(sizes, min_revisit_bytes), allowMissingColumns=True
        )
        .withColumn("shard", bucket_index(col("page_id"), bounds, "bigint"))
        .repartitionById(len(bounds) + 1, "shard")
        .withColumns(columns)
        .filter("copy > 0")
        .sortWithinPartitions(*page_keys, "copy")
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    file_bytes: int = FILE_BYTES,
    shard_bytes: int = SHARD_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the manifest.

    Pages are range-partitioned by id into shards of about ``shard_bytes``. A shard rolls over to a
    new file when the next record would push the compressed size past ``file_bytes``. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the highest-id page is written as a
    response and the rest as revisits. All headers and digests are regenerated, using
    ``captured_at`` (expected in UTC) as the date.

    A retried task writes the same bytes under a new temporary name. The manifest is written last
    and commits the archive. The job can be rerun until then; afterwards it raises
    ``ConcurrentCommitError``.

    Null html becomes an empty payload, a missing url becomes ``urn:page:<id>``, and invalid URI
    characters are percent-encoded. Rows with a null id are written first, as responses. Duplicate
    rows each get a record. Empty input produces an empty manifest, and extra columns are ignored.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, f"{folder}/manifest"):
        raise ConcurrentCommitError(f"{folder} holds a finished archive")
    filesystem.make_folder(spark, folder)
    uri = filesystem.arrow_uri(spark, folder)
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, file_index = None, 0
        for batch in slice_batches(batches, "payload"):
            for page in batch.to_pylist():
                member = build_page_record(page, date)
                if writer and writer.entry["bytes"] + len(member) > file_bytes:
                    yield writer.finish()
                    writer, file_index = None, file_index + 1
                if not writer:
                    writer = _AtomicFileWriter(
                        uri, f"pages-{page['shard']:06d}-{file_index:05d}.warc.gz", date
                    )
                writer.add(page["page_id"], member)
        if writer:
            yield writer.finish()

    records = _sorted_records(pages, shard_bytes, min_revisit_bytes)
    temp_path = f"{folder}/manifest.{uuid.uuid4().hex}.open"
    records.mapInArrow(write_shard, from_arrow_schema(_MANIFEST_SCHEMA)).write.json(
        temp_path
    )
    if not filesystem.rename(spark, temp_path, f"{folder}/manifest"):
        raise ConcurrentCommitError(f"another job has finished an archive in {folder}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed manifest: each file's name, size, checksum, record count and id range."""
    if not filesystem.exists(spark, f"{folder}/manifest"):
        raise MissingInputError(f"there is no finished archive in {folder}")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{folder}/manifest"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files listed in the manifest and return one row per response or revisit record.

    Responses include their ``payload``; revisits reference the original page and record instead.
    Both include the size and hex SHA-1 that their headers declare for the full payload.
    The job fails if a record is corrupt or a file's record count does not match the manifest.
    """
    manifest = read_manifest(spark, folder)
    uri = filesystem.arrow_uri(spark, folder)

    def read_file(name: str, expected_count: int) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        buffer, size, count = [], 0, 0
        with fs.open_input_stream(f"{root}/{name}", None) as raw:
            for page in read_pages(
                io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20)
            ):
                if size > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, size = [], 0
                buffer.append(page | {"file_name": name})
                size, count = (
                    size + len(page["payload"] or b"") + _HEADER_BYTES,
                    count + 1,
                )
        if count != expected_count:
            raise ValueError(
                f"{name} holds {count} records, and its manifest says {expected_count}"
            )
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_file(entry["file_name"], entry["records"])

    num_files, total_bytes = manifest.agg(
        F.count("*"), zeroifnull(F.sum("bytes"))
    ).first()
    num_partitions = min(
        num_files, max(spark.sparkContext.defaultParallelism, total_bytes // FILE_BYTES)
    )
    return manifest.repartition(max(num_partitions, 1)).mapInArrow(
        read_files, from_arrow_schema(_RECORD_SCHEMA)
    )
