"""Read headerless postal CSV files with per-file encoding and delimiter detection.

Spark's CSV source supports only one dialect per scan, lacks cp1252, cannot distinguish a missing
sixth field from an empty one, and reads a multiline file in a single task anyway. Instead, each
task streams its files or file splits through Python's CSV reader, one batch in memory at a time.
"""

from __future__ import annotations

import codecs
import csv
import io
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import islice
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    lit,
    regexp_extract,
    upper,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from addrforge.functions.text import WHITE_SPACE
from addrforge.operators.merge import union_all
from addrforge.operators.ordering import number_rows
from addrforge.sources.csv_pieces import Dialect, split_at_line_breaks
from addrforge.sources.delivery import (
    UTF8_BOM,
    list_section_files,
    map_files,
    open_file_rows,
)
from addrforge.sources.scratch import stage

FIELDS = ("cep", "street", "complement", "neighborhood", "city_code", "active")
DELIMITER_NAMES = {";": "semicolon", "\t": "tab", ",": "comma"}
# Pass as the delimiter to infer each file's delimiter from all lines in its sample.
SNIFF = "sniff"
SAMPLE_BYTES = 65_536
LINES_PER_BATCH = 8_192
SPLIT_BYTES = 32 << 20

_POSTAL_PATH_PATTERN = r"\Apostal/([^/]+)/(?i:[^/]*cepaberto[^/]*\.csv)\z"
_LINE_SCHEMA = pa.schema(
    {"path": pa.string(), "line_no": pa.int64(), "record_no": pa.int64()}
    | dict.fromkeys(FIELDS, pa.string())
)
# Parsed fields per line, a mask of non-blank lines, and a mask of complete records.
_LineBatch = tuple[pa.ListArray, np.ndarray, np.ndarray]


def is_postal_file(path: Column) -> Column:
    """Check whether a delivery path matches ``postal/<state>/<name>`` with a postal file name."""
    return path.rlike(_POSTAL_PATH_PATTERN)


def extract_state_folder(path: Column | str) -> Column:
    """Extract the state folder from a postal file path, in uppercase."""
    return upper(regexp_extract(path, _POSTAL_PATH_PATTERN, 1))


def list_postal_files(
    spark: SparkSession, root: str, ufs: Sequence[str] = ()
) -> DataFrame:
    """List a delivery's postal files without opening them, optionally filtered by state.

    Folders of other states and subfolders of a state folder are pruned from the listing.
    """
    state_filter = lit(True)
    if ufs:
        state_filter = upper(expr("split_part(path, '/', 2)")).isin(
            *[uf.upper() for uf in ufs]
        )
    is_state_folder = col("path").rlike(r"\Apostal/[^/]+/\z")
    files_df = list_section_files(
        spark, root, "postal", enter=is_state_folder & state_filter
    )
    return files_df.filter(is_postal_file(col("path")) & state_filter)


def _detect_encoding(sample: bytes) -> str:
    """Return the first encoding that decodes the sample, ignoring a truncated final character."""
    for encoding in ("utf-8", "cp1252"):
        try:
            codecs.getincrementaldecoder(encoding)().decode(
                sample, final=len(sample) < SAMPLE_BYTES
            )
        except UnicodeDecodeError:
            continue
        return encoding
    return "latin-1"


def _detect_delimiter(first_line: str) -> str:
    semicolons, tabs, commas = map(first_line.count, DELIMITER_NAMES)
    min_delimiters = len(FIELDS) - 1
    if semicolons >= min_delimiters or semicolons > commas:
        return ";"
    return "\t" if tabs >= min_delimiters else ","


def _sniff_delimiter(sample: str) -> str | None:
    """Return the delimiter that yields the most lines with the same field count, or None on a tie.

    Lines with too few fields for a record are ignored, so that titles and comments do not skew
    the result.
    """
    scores = {}
    for delimiter in DELIMITER_NAMES:
        lines = csv.reader(io.StringIO(sample, newline=""), delimiter=delimiter)
        field_counts = Counter(len(line) for line in lines if len(line) >= len(FIELDS))
        scores[delimiter] = max(field_counts.values(), default=0)
    (best_delimiter, best_score), (_, second_score) = Counter(scores).most_common(2)
    return best_delimiter if best_score > second_score else None


def _detect_dialect(stream: BinaryIO, delimiter: str | None = None) -> Dialect:
    """Detect the dialect from the beginning of a file. The stream must be at offset 0."""
    sample = stream.read(SAMPLE_BYTES)
    dialect = Dialect(_detect_encoding(sample), sample.startswith(UTF8_BOM), ",")
    if delimiter == SNIFF:
        delimiter = _sniff_delimiter(
            sample[dialect.start :].decode(dialect.encoding, "replace")
        )
    text_stream = dialect.text(stream)
    first_line = next((line for line in text_stream if line.strip(WHITE_SPACE)), "")
    text_stream.detach()
    return replace(dialect, delimiter=delimiter or _detect_delimiter(first_line))


def profile_dialects(files_df: DataFrame, sniff: bool = False) -> DataFrame:
    """Return one row per file with its size, dialect and load order."""

    def profile_file(row: dict, stream: BinaryIO) -> Iterator[pa.RecordBatch]:
        dialect = _detect_dialect(stream, SNIFF if sniff else None)
        profile = {
            "path": row["path"],
            "size_bytes": stream.seek(0, io.SEEK_END),
            "encoding": dialect.encoding,
            "has_bom": dialect.has_bom,
            "delimiter": DELIMITER_NAMES[dialect.delimiter],
        }
        yield pa.RecordBatch.from_pylist([profile])

    schema = "path string, size_bytes bigint, encoding string, has_bom boolean, delimiter string"
    profiles_df = map_files(files_df, profile_file, schema).withColumn(
        "uf", extract_state_folder("path")
    )
    # Row numbering samples its input, so shuffle first to avoid reading the files twice.
    return number_rows(
        profiles_df.hint("rebalance"), ["path"], name="load_order"
    ).select(
        "path", "uf", "load_order", "size_bytes", "encoding", "has_bom", "delimiter"
    )


def _parse_csv_batches(
    row: dict, stream: BinaryIO, delimiter: str | None
) -> Iterator[_LineBatch]:
    """Yield batches of parsed CSV lines from the file or split described by ``row``."""
    csv.field_size_limit(2**31 - 1)
    dialect = _detect_dialect(stream, delimiter)
    text_stream = dialect.text(stream, row.get("start"), row.get("end"))
    reader = csv.reader(text_stream, delimiter=dialect.delimiter)
    while len(
        lines := pa.array(list(islice(reader, LINES_PER_BATCH)), pa.list_(pa.string()))
    ):
        content = pc.utf8_trim(pc.binary_join(lines, ""), WHITE_SPACE)
        is_not_blank = pc.binary_length(content).to_numpy() > 0
        yield lines, is_not_blank, is_not_blank & (
            lines.value_lengths().to_numpy() >= len(FIELDS)
        )


def _read_lines(
    row: dict, stream: BinaryIO, delimiter: str | None
) -> Iterator[pa.RecordBatch]:
    """Yield the non-blank lines of a file or split. A blank file yields one path-only row."""
    line_offset = row.get("lines_before", 0)
    record_offset = row.get("records_before", 0)
    emit_placeholder = row.get("reports_blank", True)
    for lines, is_not_blank, is_record in _parse_csv_batches(row, stream, delimiter):
        starts, field_counts = (
            lines.offsets.to_numpy()[:-1],
            lines.value_lengths().to_numpy(),
        )
        field_indices = [
            pa.array(starts + i, mask=field_counts <= i) for i in range(len(FIELDS))
        ]
        columns = [
            pa.repeat(row["path"], len(lines)),
            np.arange(len(lines)) + line_offset + 1,
            pa.array(record_offset + is_record.cumsum(), mask=~is_record),
            *map(lines.values.take, field_indices),
        ]
        yield pa.record_batch(columns, _LINE_SCHEMA).filter(is_not_blank)
        line_offset = line_offset + len(lines)
        record_offset = record_offset + is_record.sum()
        emit_placeholder = emit_placeholder and not is_not_blank.any()
    if emit_placeholder:
        yield pa.RecordBatch.from_pylist([{"path": row["path"]}], _LINE_SCHEMA)


def _compute_split_offsets(
    files_df: DataFrame, delimiter: str | None, split_bytes: int, num_tasks: int
) -> DataFrame:
    """Split large files and compute the number of lines and records preceding each split."""

    def count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, stream in open_file_rows(batches):
            totals = Counter(lines=0, filled=0, records=0)
            for lines, is_not_blank, is_record in _parse_csv_batches(
                row, stream, delimiter
            ):
                totals.update(
                    lines=len(lines), filled=is_not_blank.sum(), records=is_record.sum()
                )
            yield pa.RecordBatch.from_pylist([{**row, **totals}])

    splits_df = split_at_line_breaks(
        files_df, partial(_detect_dialect, delimiter=delimiter), split_bytes, num_tasks
    )
    schema = f"{splits_df.schema.toDDL()}, lines bigint, filled bigint, records bigint"
    counts_df = stage(splits_df.repartition(num_tasks).mapInArrow(count_lines, schema))
    file_window = Window.partitionBy("path")
    preceding_window = file_window.orderBy("piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_columns = {
        "lines_before": zeroifnull(F.sum("lines").over(preceding_window)),
        "records_before": zeroifnull(F.sum("records").over(preceding_window)),
        "reports_blank": (col("piece") == 0) & (F.sum("filled").over(file_window) == 0),
    }
    return counts_df.withColumns(offset_columns).repartition(num_tasks)


def scan_lines(
    files_df: DataFrame, delimiter: str | None = None, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return one row per non-blank CSV line. Quoted line breaks do not end a line.

    ``line_no`` numbers all lines in a file, and ``record_no`` those with at least six fields.
    Shorter lines have a null ``record_no`` and nulls for the missing fields. A blank file yields
    one placeholder row with a null ``line_no``, so that it still appears in reports.

    By default, ``delimiter`` is detected from each file's first line. Pass it explicitly, or pass
    ``"sniff"`` to infer it from the field counts of all lines in the first 64 KB.

    Physical files larger than ``split_bytes`` are split across tasks without affecting the output.
    """
    if delimiter not in (None, SNIFF) and (len(delimiter) != 1 or delimiter in '"\r\n'):
        raise ValueError(f"{delimiter!r} cannot be a delimiter")

    input_dfs = [files_df]
    if "uri" in files_df.columns:
        large_files_df = files_df.filter(col("size") > split_bytes)
        if num_tasks := large_files_df.agg(
            F.sum(ceil(col("size") / split_bytes))
        ).head()[0]:
            small_files_df = files_df.filter(col("size") <= split_bytes)
            input_dfs = [
                _compute_split_offsets(
                    large_files_df, delimiter, split_bytes, num_tasks
                ),
                small_files_df,
            ]
    read_lines = partial(_read_lines, delimiter=delimiter)
    return union_all(
        [map_files(df, read_lines, from_arrow_schema(_LINE_SCHEMA)) for df in input_dfs]
    )
