"""Stream a large array from a JSON file into one row per element.

Spark's JSON source loads whole documents into memory and cannot read packed files. Here each task
buffers a bounded chunk of text, and Spark parses the elements after they are repartitioned.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, TextIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.pandas.types import to_arrow_schema

from addrforge.functions.documents import SAFE_PARSE_BYTES, parse_json_as
from addrforge.operators.barrier import with_columns_no_pushdown
from addrforge.sources.delivery import map_files

# Maximum number of characters that a task reads at once or buffers from a file's elements.
CHUNK_CHARS = 4 << 20
# Text is copied several times before it reaches Spark, so read and emit it in small chunks.
_READ_SIZE_CHARS = 64 << 10

_GZIP_MAGIC = b"\x1f\x8b"
_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
# A number, literal or escape truncated by a read is within this many characters of the buffer end.
_LOOKAHEAD = 16
_CORRUPT_FILE_ERRORS = (
    ValueError,
    RecursionError,
    EOFError,
    gzip.BadGzipFile,
    zlib.error,
)


class _UnreadableFileError(Exception):
    """Raised when a file's elements cannot be read. The message is the reason code."""


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _estimate_element_size(element: str) -> int:
    """Estimate an element's buffered size, including a fixed per-element overhead."""
    return len(element) + _LOOKAHEAD


class _JsonScanner:
    """Streaming scanner for the outer JSON structure. Python's decoder validates inner values."""

    def __init__(self, text: TextIO, chunk_size: int):
        self._text = text
        self._stretch = chunk_size
        self._buffer = ""
        self._at = 0
        self._step = min(chunk_size, _READ_SIZE_CHARS)
        # Only each value's end offset is needed, so skip number conversion.
        self._decoder = json.JSONDecoder(
            parse_float=len, parse_int=len, parse_constant=_reject_constant
        )

    def _read_on(self) -> bool:
        pending_chars = len(self._buffer) - self._at
        if pending_chars > SAFE_PARSE_BYTES:
            raise _UnreadableFileError("oversized_element")
        # A truncated value is decoded again from its start, so grow the read size with the value.
        if chunk := self._text.read(min(max(pending_chars, self._step), self._stretch)):
            self._buffer, self._at = self._buffer[self._at :] + chunk, 0
        return bool(chunk)

    def peek(self) -> str:
        """Return the next non-whitespace character, or an empty string at end of input."""
        while True:
            self._at = _WHITESPACE_PATTERN.match(self._buffer, self._at).end()
            if self._at < len(self._buffer) or not self._read_on():
                return self._buffer[self._at : self._at + 1]

    def expect(self, token: str) -> None:
        """Consume ``token``, or raise ValueError if it is not next."""
        if self.peek() != token:
            raise ValueError(f"expected {token!r}")
        self._at += len(token)

    def value(self) -> str:
        """Consume one complete value and return its raw text."""
        self.peek()
        while True:
            try:
                end = self._decoder.raw_decode(self._buffer, self._at)[1]
            except json.JSONDecodeError as error:
                is_truncated = (
                    error.pos + _LOOKAHEAD > len(self._buffer)
                    or "Unterminated" in error.msg
                )
                if not (is_truncated and self._read_on()):
                    raise
            else:
                if end + _LOOKAHEAD <= len(self._buffer) or not self._read_on():
                    start, self._at = self._at, end
                    return self._buffer[start:end]

    def items(self, open_token: str, close_token: str) -> Iterator[None]:
        """Yield before each item of an array or object. The caller must consume the item."""
        self.expect(open_token)
        if self.peek() != close_token:
            yield
            while self.peek() == ",":
                self._at += 1
                yield
        self.expect(close_token)

    def names(self) -> Iterator[str]:
        """Yield each key of an object, with the scanner positioned before its value."""
        for _ in self.items("{", "}"):
            if not isinstance(name := json.loads(self.value()), str):
                raise ValueError("expected a name")
            self.expect(":")
            yield name

    def skip(self) -> None:
        """Skip one value, validating arrays and objects without loading them fully into memory."""
        token = self.peek()
        if token in ("[", "{"):
            for _ in self.names() if token == "{" else self.items("[", "]"):
                self.skip()
        else:
            self.value()

    def places(self, array_key: str | None) -> Iterator[None]:
        """Yield before each value of ``array_key`` (the root if None) and validate the rest."""
        if array_key is None:
            yield
        else:
            for name in self.names():
                if name == array_key:
                    yield
                else:
                    self.skip()
        self.expect("")

    def runs(self) -> Iterator[list[str]]:
        """Consume an array, yielding its raw elements in chunks of roughly the read size."""
        chunk, size = [], 0
        for _ in self.items("[", "]"):
            if size >= self._step:
                yield chunk
                chunk, size = [], 0
            chunk.append(self.value())
            size += _estimate_element_size(chunk[-1])
        yield chunk


def _iter_array_chunks(
    stream: BinaryIO, array_key: str | None, chunk_size: int
) -> Iterator[tuple[int, list[str] | None]]:
    """Yield ``(array_index, chunk)`` pairs. A chunk of None marks a value that is not an array."""
    stream.seek(0)
    is_gzipped = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    stream.seek(0)
    decompressed = gzip.GzipFile(fileobj=stream, mode="rb") if is_gzipped else stream
    text = io.TextIOWrapper(decompressed, "utf-8-sig", errors="replace", newline="")
    scanner = _JsonScanner(text, chunk_size)
    try:
        for index, _ in enumerate(scanner.places(array_key)):
            if scanner.peek() == "[":
                yield from ((index, chunk) for chunk in scanner.runs())
            else:
                yield index, (
                    None if json.loads(scanner.value()) or array_key is None else []
                )
    finally:
        text.detach()


def _read_validated_chunks(
    stream: BinaryIO, array_key: str | None, chunk_size: int
) -> Iterable[list[str]]:
    """Validate the whole file, then return its elements in chunks.

    If ``array_key`` is duplicated, the last value is used. A file whose elements overflow the
    ``chunk_size`` buffer is read twice.
    """
    last_index, buffered, size, chunk = None, [[]], 0, []
    try:
        for index, chunk in _iter_array_chunks(stream, array_key, chunk_size):
            if index != last_index:
                last_index, buffered, size = index, [], 0
            if size <= chunk_size:
                size += sum(map(_estimate_element_size, chunk or []))
                buffered.append(chunk)
            else:
                buffered = None
    except _CORRUPT_FILE_ERRORS as error:
        raise _UnreadableFileError("invalid_json") from error
    if chunk is None:
        raise _UnreadableFileError("not_a_list")
    return buffered or (
        chunk
        for index, chunk in _iter_array_chunks(stream, array_key, chunk_size)
        if index == last_index
    )


def explode_json_arrays(
    files_df: DataFrame, array_key: str | None = None, chunk_size: int = CHUNK_CHARS
) -> DataFrame:
    """Explode each file's JSON array into rows with a variant ``element`` and its ``element_no``.

    The array is either the root or the value of ``array_key`` in the root object. A missing, null,
    false, zero or empty value for that key yields no elements. Gzip is detected from magic bytes.

    A file with no elements produces a single row, as does a file with a ``problem`` anywhere in it:
    invalid_json, not_a_list, or oversized_element for a single element or string over 32 MB.
    Files that already have a problem are not opened. Other file columns are repeated on each row.
    """
    if "problem" not in files_df.columns:
        files_df = files_df.withColumn("problem", lit(None).cast("string"))
    metadata_df = files_df.drop("content", "uri", "size")
    schema = metadata_df.selectExpr(
        "*", "bigint(NULL) AS element_no", "string(NULL) AS element"
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def build_batch(file: dict, chunk: list[str], offset: int = 0) -> pa.RecordBatch:
        row = pa.RecordBatch.from_pylist([file], arrow_schema)
        if not chunk:
            return row
        metadata_columns = [
            pa.repeat(column[0], len(chunk)) for column in row.columns[:-2]
        ]
        element_numbers = range(offset + 1, offset + len(chunk) + 1)
        return pa.record_batch(
            [*metadata_columns, element_numbers, chunk], arrow_schema
        )

    def explode_file(file: dict, stream: BinaryIO) -> Iterator[pa.RecordBatch]:
        offset = 0
        try:
            chunks = (
                _read_validated_chunks(stream, array_key, chunk_size)
                if file["problem"] is None
                else [[]]
            )
        except _UnreadableFileError as error:
            file, chunks = file | {"problem": str(error)}, [[]]
        for chunk in chunks:
            yield build_batch(file, chunk, offset)
            offset += len(chunk)

    source_column = "uri" if "uri" in files_df.columns else "content"
    masked_df = files_df.withColumn(
        source_column, when(isnull("problem"), col(source_column))
    )
    raw_elements_df = map_files(masked_df, explode_file, schema).hint("rebalance")
    return with_columns_no_pushdown(
        raw_elements_df, element=parse_json_as("element", "variant")
    )
