"""Split large CSV files into byte ranges at record boundaries, allowing for quoted line breaks.

Whether a line break is inside quotes depends on all preceding text. Each task therefore computes
its chunk's final quote state for both possible starting states, and a window over these per-chunk
results resolves the actual state. Tasks read only one chunk at a time.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import BinaryIO, TextIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    last,
    lit,
    sequence,
    zeroifnull,
)

from addrforge.sources.delivery import UTF8_BOM, open_file_rows


@dataclass(frozen=True)
class Dialect:
    """Format options of a CSV file. The encoding must use ASCII-compatible line breaks."""

    encoding: str
    has_bom: bool
    delimiter: str

    @property
    def start(self) -> int:
        """The byte offset of the first line, after any BOM."""
        return len(UTF8_BOM) * self.has_bom

    def text(
        self, stream: BinaryIO, start: int | None = None, end: int | None = None
    ) -> TextIO:
        """Return a text stream over a whole file, or over a byte range of an unpacked file."""
        if start is None:
            stream.seek(self.start)
        else:
            stream = io.BufferedReader(
                stream.raw.get_stream(start, end - start), 1 << 20
            )
        return io.TextIOWrapper(stream, self.encoding, errors="replace", newline="")


def _find_next_line_start(stream: BinaryIO, offset: int) -> int:
    """Return the position just past the next line break from ``offset``, or the end of the file."""
    stream.seek(offset)
    reader = io.TextIOWrapper(stream, "latin-1", newline="")
    length = len(reader.readline())
    reader.detach()
    return offset + length


def _has_unclosed_quote(text: str, delimiter: str) -> bool:
    """Return whether the text ends inside quotes. An opening quote must start a field."""
    quoted_field = rf'"(?<![^{re.escape(delimiter)}\r\n]")[^"]*(?:""[^"]*)*("?)'
    return re.findall(quoted_field, text)[-1:] == [""]


def split_at_line_breaks(
    files: DataFrame,
    detect_dialect: Callable[[BinaryIO], Dialect],
    chunk_bytes: int,
    num_partitions: int,
) -> DataFrame:
    """Split unpacked files and return the ``start`` and ``end`` of each numbered ``piece``.

    Pieces are about ``chunk_bytes`` long. A boundary that would fall inside quotes is skipped,
    merging the two adjacent chunks into one piece.
    """

    def scan_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, stream in open_file_rows(batches):
            dialect, offset = detect_dialect(stream), row["offset"]
            start = _find_next_line_start(stream, offset) if offset else dialect.start
            end = _find_next_line_start(
                stream, min(offset + chunk_bytes, row.pop("size"))
            )
            text = dialect.text(stream, start, end).read()
            opens_quote, stays_quoted = (
                _has_unclosed_quote(prefix + text, dialect.delimiter)
                for prefix in ("", '"')
            )
            chunk_info = {
                "start": start,
                "end": end,
                "opens": opens_quote,
                "stays": stays_quoted,
            }
            yield pa.RecordBatch.from_pylist([row | chunk_info])

    offsets = sequence(lit(0).cast("bigint"), col("size") - 1, lit(chunk_bytes))
    schema = """path string, uri string, offset bigint, start bigint, end bigint,
        opens boolean, stays boolean"""
    chunks = (
        files.select("path", "uri", "size", explode(offsets).alias("offset"))
        .repartition(num_partitions)
        .mapInArrow(scan_chunks, schema)
    )
    # Each chunk preserves the incoming quote state, flips it, or resets it to a fixed value.
    running_window = Window.partitionBy("path").orderBy("offset")
    reset = expr("if(opens = stays, int(opens) + flips, NULL)")
    ends_piece = (
        zeroifnull(last(reset, True).over(running_window)) + col("flips")
    ) % 2 == 0
    return (
        chunks.withColumn(
            "flips", count_if(expr("opens AND NOT stays")).over(running_window)
        )
        .withColumn("ends_piece", ends_piece.cast("int"))
        .withColumn(
            "piece", F.sum("ends_piece").over(running_window) - col("ends_piece")
        )
        .groupBy("path", "uri", "piece")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
