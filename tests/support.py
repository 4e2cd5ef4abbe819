"""Helpers for writing test tables and comparing rows."""

from __future__ import annotations

import math
import re
import tracemalloc
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from addrforge.sources import filesystem
from addrforge.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "struct": pa.struct(
        {
            "type": pa.string(),
            "srid": pa.int32(),
            "coordinates": pa.list_(pa.list_(pa.list_(pa.float64()))),
        }
    ),
}


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dictionaries from tuples. Shorter tuples omit the trailing columns."""
    return [dict(zip(columns.split(), row, strict=False)) for row in rows]


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to one Parquet file using the table's schema. Missing columns are null."""
    columns = re.findall(r"(\w+) (\w+)", SCHEMAS[table])
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(
    folder: Path, files: Mapping[str, bytes] | None = None, **tables
) -> str:
    """Write tables to a data directory, storing delivery files in ``source_files``."""
    file_rows = [
        {"path": path, "content": content, "modified_at": datetime(2026, 6, 1)}
        for path, content in (files or {}).items()
    ]
    for name, rows in {"source_files": file_rows, **tables}.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_tree(root: Path, files: Mapping[str, bytes]) -> str:
    """Write delivery files to disk as a directory tree."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def stored(data_dir: str, table: str) -> list[dict]:
    """Read a table's rows from a data directory, or return an empty list if it is missing."""
    path = Path(data_dir, f"{table}.parquet")
    return pq.read_table(path).to_pylist() if path.exists() else []


def read_delivery_files(data_dir: str) -> dict[str, bytes]:
    """Return the file contents in the ``source_files`` table, keyed and sorted by path."""
    return dict(
        sorted(
            (row["path"], row["content"]) for row in stored(data_dir, "source_files")
        )
    )


def rows_of(table: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return table.toArrow().to_pylist()


def to_sorted_tuples(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    rows = rows_of(table.select(*columns) if columns else table)
    return sorted((tuple(row.values()) for row in rows), key=_nulls_first)


def _nulls_first(values: Iterable) -> list:
    return [(value is not None, value) for value in values]


def run_sql(statement: str, data_dir: str) -> list[dict]:
    """Run DuckDB SQL against the tables in a data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in SCHEMAS:
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    result = connection.sql(statement)
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""

    def sort_rows(rows: DataFrame | list[dict]) -> list[dict]:
        def sort_key(row: dict) -> list[str]:
            values = [row[name] for name in sorted(row)]
            non_floats = [
                repr(value) for value in values if not isinstance(value, float)
            ]
            return non_floats + [
                f"{value:.6f}" for value in values if isinstance(value, float)
            ]

        return sorted(
            rows_of(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
        )

    def is_close(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return repr(left) == repr(right) or math.isclose(
                left, right, rel_tol=1e-9, abs_tol=1e-7
            )
        # NaN != NaN, so geometries that contain NaN only compare equal by repr.
        return left == right or repr(left) == repr(right)

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        matches = row.keys() == expected_row.keys() and all(
            is_close(row[name], expected_row[name]) for name in row
        )
        assert (
            matches
        ), f"of {len(actual)} and {len(expected)} rows, got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow so that reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def evaluate(
    spark: SparkSession, values: list, expression: Callable[[Column], Column]
) -> list:
    """Evaluate a column expression on each string and return the results in input order."""
    input_df = frame(spark, enumerate(values), "n int, text string").repartition(2)
    results = rows_of(input_df.select("n", expression(col("text")).alias("result")))
    return [row["result"] for row in sorted(results, key=lambda row: row["n"])]


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the DataFrame and count the records written by shuffles that include ``column``."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children, written = node.children(), 0
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            written = node.metrics().apply("shuffleRecordsWritten").value()
        return written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def python_memory_limit(spark: SparkSession, limit: int) -> Iterator[None]:
    """Fail this block's ``mapInArrow`` tasks if peak Python memory exceeds ``limit`` bytes."""
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def map_with_limit(
        df: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        def trace_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Arrow's first conversion in a new worker imports pandas; exclude that from the peak.
            pa.array([0])
            tracemalloc.start()
            try:
                yield from func(batches)
                peak_bytes = tracemalloc.get_traced_memory()[1]
            finally:
                tracemalloc.stop()
            assert peak_bytes <= limit, f"a task held {peak_bytes} bytes"

        return original_map_in_arrow(df, trace_memory, schema)

    with patch.object(df_class, "mapInArrow", map_with_limit):
        yield


@contextmanager
def crash_at_commit(number: int, after_publishing: bool = False) -> Iterator[None]:
    """Simulate a crash at the block's nth commit, after the data has been written."""
    original_create_text = filesystem.create_text
    call_counter = count(1)

    def inject_failure(*args) -> bool:
        if next(call_counter) != number:
            return original_create_text(*args)
        if after_publishing:
            original_create_text(*args)
        raise OSError("made-up crash")

    with patch.object(filesystem, "create_text", inject_failure), pytest.raises(
        Exception, match="made-up"
    ):
        yield
