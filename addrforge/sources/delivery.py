"""Read deliveries: trees of raw files with one section (top-level folder) per file type.

A delivery is either an unpacked folder or the same tree packed into a Parquet table with one row
per file, which avoids millions of small object store reads. Both formats give tasks a stream per
``path``, with paths starting at the section, so every parser supports both.

Tasks list and open unpacked files through Arrow, and fail with the file name if one is unreadable.
Unpacked files are never fully loaded into memory. A packed file is a single value in Spark, which
passes it to Python in small blocks.
"""

from __future__ import annotations

import hashlib
import io
import tempfile
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    substring,
    transform,
)
from pyspark.sql.types import StructType

from addrforge.errors import MissingInputError
from addrforge.session import apply_required_settings
from addrforge.sources import filesystem
from addrforge.sources.listing import list_tree
from addrforge.sources.schemas import SCHEMAS

SECTIONS = ("states", "cities", "codes", "municipalities", "postal", "faces")
UTF8_BOM = b"\xef\xbb\xbf"

_BUFFER_BYTES = 1 << 20
# Spark sends Python 10,000 rows at a time, so this block size gives batches of about 5 MB.
_BLOCK_BYTES = 512


def packed_delivery_path(data_dir: str) -> str:
    """Return the path of the packed delivery stored alongside the tables."""
    return f"{data_dir}/source_files.parquet"


def is_packed(root: str) -> bool:
    """Return whether ``root`` is a packed delivery, based on its suffix."""
    return root.rstrip("/").endswith(".parquet")


def list_delivery_files(
    spark: SparkSession, root: str, section: str | None = None
) -> DataFrame:
    """Recursively list the files in a delivery, or in one of its sections.

    Packed files have ``path`` and ``content``; unpacked files have ``path``, ``size`` and ``uri``.
    """
    prefix = f"{section}/" if section else ""
    return _list_files(spark, root, prefix, f"{root}/{prefix}")


def list_section_files(
    spark: SparkSession, root: str, section: str, enter: Column | None = None
) -> DataFrame:
    """List one section's files. ``root`` is a delivery, or just that section's folder or file.

    In an unpacked delivery, subfolders whose ``path`` fails the ``enter`` predicate are skipped.
    """
    return _list_files(
        spark, root, f"{section}/", resolve_section_folder(spark, root, section), enter
    )


def resolve_section_folder(spark: SparkSession, root: str, section: str) -> str:
    """Return the section's folder, or ``root`` itself if it is non-empty and has no sections."""
    names = set() if is_packed(root) else set(filesystem.list_names(spark, root))
    return root if names and names.isdisjoint(SECTIONS) else f"{root}/{section}"


def open_files(batch: pa.RecordBatch) -> Iterator[tuple[str, BinaryIO]]:
    """Yield the path and an open stream for each file, one at a time. Runs on executors."""
    has_uri = "uri" in batch.column_names
    for path, source in zip(
        batch["path"], batch["uri" if has_uri else "content"], strict=True
    ):
        opener = _open if has_uri and source.is_valid else io.BytesIO
        with opener(source.as_py()) as stream:
            yield path.as_py(), stream


def open_file_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, BinaryIO]]:
    """Yield each file's row, without ``content``, and an open stream. Runs on executors."""
    for batch in batches:
        metadata = batch.select(
            [name for name in batch.column_names if name != "content"]
        )
        for row, (_, stream) in zip(
            metadata.to_pylist(), open_files(batch), strict=True
        ):
            yield row, stream


def map_files(
    files: DataFrame,
    read_file: Callable[[dict, BinaryIO], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Call ``read_file`` with each file's row and a seekable stream, and return the output rows.

    Python memory usage is independent of file size and of the number of files per task. A file
    with a null ``content`` or ``uri`` is read as empty.
    """
    has_uri = "uri" in files.columns

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, stream in (
            open_file_rows(batches) if has_uri else _reassemble_packed_files(batches)
        ):
            yield from read_file(row, stream)

    return (files if has_uri else _in_blocks(files)).mapInArrow(read_partition, schema)


def with_checksums(files: DataFrame) -> DataFrame:
    """Return the ``path``, ``size_bytes`` and SHA-256 ``checksum`` of each file."""
    if "uri" not in files.columns:
        size = length("content").cast("bigint").alias("size_bytes")
        return files.select("path", size, sha2("content", 256).alias("checksum"))

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, checksums = [], []
            for _, stream in open_files(batch):
                digest = hashlib.sha256()
                while block := stream.read(_BUFFER_BYTES):
                    digest.update(block)
                sizes.append(stream.tell())
                checksums.append(digest.hexdigest())
            columns = {
                "path": batch["path"],
                "size_bytes": sizes,
                "checksum": checksums,
            }
            yield pa.record_batch(columns)

    return files.mapInArrow(
        compute_checksums, "path string, size_bytes bigint, checksum string"
    )


def _open(uri: str) -> BinaryIO:
    fs, path = FileSystem.from_uri(uri)
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


def _in_blocks(files: DataFrame) -> DataFrame:
    """Explode each packed file into one or more consecutive ``block`` rows with its ``size``."""

    def split_into_blocks(content: Column) -> Column:
        starts = sequence(lit(1), greatest(length(content), lit(1)), lit(_BLOCK_BYTES))
        return transform(starts, lambda start: substring(content, start, _BLOCK_BYTES))

    content = coalesce("content", lit(b""))
    # As a lambda argument the content is fetched once; a column reference copies it for each block.
    blocks = transform(array(content), split_into_blocks)[0]
    with_size = files.withColumn("size", length(content))
    return with_size.select("*", posexplode(blocks).alias("block_no", "block")).drop(
        "content"
    )


def _reassemble_packed_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, BinaryIO]]:
    """Reassemble packed files from blocks, in memory if small and on local disk otherwise."""

    def iter_blocks(batch: pa.RecordBatch) -> Iterator[tuple[dict | None, bytes]]:
        is_first = batch["block_no"].to_numpy() == 0
        rows = iter(
            batch.drop_columns(["block_no", "block"]).filter(is_first).to_pylist()
        )
        contents = batch["block"].to_numpy(zero_copy_only=False)
        for starts_file, block in zip(is_first, contents, strict=True):
            yield next(rows) if starts_file else None, block

    blocks = chain.from_iterable(map(iter_blocks, batches))
    for row, first_block in blocks:
        with (
            io.BytesIO() if row["size"] <= _BUFFER_BYTES else tempfile.TemporaryFile()
        ) as stream:
            remaining_bytes = row["size"] - stream.write(first_block)
            while remaining_bytes:
                remaining_bytes -= stream.write(next(blocks)[1])
            stream.seek(0)
            yield row, stream


def _list_files(
    spark: SparkSession,
    root: str,
    prefix: str,
    folder: str,
    enter: Column | None = None,
) -> DataFrame:
    if not filesystem.exists(spark, root):
        raise MissingInputError(f"there is no delivery at {root}")
    apply_required_settings(spark)
    if not is_packed(root):
        return list_tree(spark, folder, prefix, enter)
    files = spark.read.schema(SCHEMAS["source_files"]).parquet(root)
    return files.filter(col("path").startswith(prefix)).select("path", "content")


def require_files(files: DataFrame, description: str, root: str) -> DataFrame:
    """Return ``files``, or raise if there are none. The check does not read file contents."""
    if files.isEmpty():
        raise MissingInputError(f"there are no {description} under {root}")
    return files
