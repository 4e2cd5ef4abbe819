"""Read unquoted UTF-8 text files with one state, city or official code per line.

Every scan keeps malformed lines, with a ``reason`` and null values, so that callers can quarantine
or reject them.

Files read by URI have no size limit. One task streams each file and splits it into chunks on line
boundaries. The chunks are repartitioned before they are decoded, split into lines and parsed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    split,
    substr,
    substring,
    when,
)

from addrforge.errors import RejectedInputError
from addrforge.functions.text import parse_integer, strip
from addrforge.operators.barrier import with_columns_no_pushdown
from addrforge.operators.checks import require_empty
from addrforge.sources import brazil
from addrforge.sources.delivery import (
    UTF8_BOM,
    list_delivery_files,
    list_section_files,
    open_file_rows,
)
from addrforge.sources.literals import create_literal_df

STRETCH_BYTES = 1 << 20

# Names may contain commas, so the numeric fields are matched from both ends of the line.
_STATE_LINE = r"(?s)\A([^,]*),(.*),([^,]+),([^,]*)\z"
_CITY_LINE = r"(?s)\A([^,]*),(.*),([^,]*)\z"
_CODE_LINE = r"(?sU)\A([^\t]*(?=\t)|[0-9]{1,18}(?=\s))(.*)\z"


def _split_into_chunks(files_df: DataFrame, size: int) -> DataFrame:
    """Split files into chunks that end at the first line feed after ``size`` bytes."""

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, stream in open_file_rows(batches):
            line_offset = 0
            while content := stream.read(size) + stream.readline():
                row = {
                    "path": file["path"],
                    "lines_before": line_offset,
                    "content": content,
                }
                yield pa.RecordBatch.from_pylist([row])
                line_offset += content.count(b"\n")

    return files_df.mapInArrow(
        read_chunks, "path string, lines_before bigint, content binary"
    )


def _split(chunks_df: DataFrame) -> DataFrame:
    """Split chunks into lines, dropping each file's BOM and replacing invalid UTF-8 with U+FFFD."""
    content = col("content")
    has_bom = (col("lines_before") == 0) & (
        substring(content, 1, len(UTF8_BOM)) == UTF8_BOM
    )
    without_bom = when(has_bom, substr(content, lit(len(UTF8_BOM) + 1))).otherwise(
        content
    )
    exploded_lines = posexplode(
        split(make_valid_utf8(without_bom.cast("string")), "\n")
    )
    lines = chunks_df.select("path", "lines_before", exploded_lines)
    return lines.selectExpr("path", "lines_before + pos + 1L AS line_no", "col AS line")


def _lines(files_df: DataFrame) -> DataFrame:
    """Return stripped, non-blank lines with their original line numbers."""
    if "uri" in files_df.columns:
        lines = _split(_split_into_chunks(files_df, STRETCH_BYTES).hint("rebalance"))
    else:
        lines = _split(files_df.withColumn("lines_before", lit(0))).hint("rebalance")
    return lines.withColumn("line", strip("line")).filter("line != ''")


def _parse_lines(
    lines: DataFrame,
    pattern: str,
    integer_groups: Mapping[str, int],
    text_columns: Mapping[str, Column],
) -> DataFrame:
    """Add integer columns from ``pattern``'s capture groups, ``text_columns`` and ``reason``."""
    integer_columns = {
        name: parse_integer(_extract_group(pattern, group))
        for name, group in integer_groups.items()
    }
    has_invalid_integer = expr(
        " OR ".join(f"{name} IS NULL" for name in integer_groups)
    )
    reason = when(~col("line").rlike(pattern), "bad_shape").when(
        has_invalid_integer, "bad_integer"
    )
    values = {name: col(name) for name in integer_groups} | dict(text_columns)
    is_valid = isnull("reason")
    return (
        with_columns_no_pushdown(lines, **integer_columns)
        .withColumn("reason", reason)
        .withColumns({name: when(is_valid, value) for name, value in values.items()})
    )


def _extract_group(pattern: str, group: int) -> Column:
    return regexp_extract("line", pattern, group)


def _parse_states(files_df: DataFrame) -> DataFrame:
    text_columns = {
        "name": _extract_group(_STATE_LINE, 2),
        "uf": strip(_extract_group(_STATE_LINE, 3)),
    }
    return _parse_lines(
        _lines(files_df),
        _STATE_LINE,
        {"external_code": 1, "ibge_state_code": 4},
        text_columns,
    )


def scan_state_lines(spark: SparkSession, root: str) -> DataFrame:
    """Parse lines of the form ``external_code,name,uf,ibge_state_code``."""
    return _parse_states(list_delivery_files(spark, root, "states"))


def brazilian_state_lines(spark: SparkSession) -> DataFrame:
    """Return the built-in Brazilian states with the same schema as :func:`scan_state_lines`."""
    file = {"path": "states/brazil", "content": brazil.STATE_LINES}
    files_df = create_literal_df(spark, [file], "path string, content string")
    return _parse_states(files_df.withColumn("content", col("content").cast("binary")))


def scan_city_lines(spark: SparkSession, root: str) -> DataFrame:
    """Parse ``code,name,state_code`` lines, preserving whitespace and commas in the name."""
    lines = _lines(list_delivery_files(spark, root, "cities"))
    return _parse_lines(
        lines,
        _CITY_LINE,
        {"code": 1, "state_code": 3},
        {"name": _extract_group(_CITY_LINE, 2)},
    )


def scan_code_lines(spark: SparkSession, root: str) -> DataFrame:
    """Parse tab- or whitespace-separated official ``code`` and ``name`` lines; skip comments."""
    lines = _lines(list_section_files(spark, root, "codes")).filter(
        ~col("line").startswith("#")
    )
    return _parse_lines(
        lines, _CODE_LINE, {"code": 1}, {"name": strip(_extract_group(_CODE_LINE, 2))}
    )


def raise_if_malformed(lines: DataFrame) -> None:
    """Enforce strict mode by raising ``RejectedInputError`` if any line is malformed."""
    rejected_df = lines.filter("reason IS NOT NULL").select(
        "path", "line_no", "line", "reason"
    )
    require_empty(rejected_df, "a line is malformed", RejectedInputError)
