"""Data quality checks and row counts for job inputs and outputs."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    when,
)

from addrforge.errors import AddrforgeError, VerificationError
from addrforge.operators.merge import union_all

TOTAL = "TOTAL"


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count as ``copies``. Nulls are treated as equal."""
    return df.groupBy(*keys).agg(count("*").alias("copies")).filter("copies > 1")


def require_empty(
    violations: DataFrame,
    message: str,
    error_cls: type[AddrforgeError] = VerificationError,
) -> None:
    """Raise ``error_cls`` with an example row if ``violations`` is not empty."""
    example = violations.head()
    if example is not None:
        raise error_cls(f"{message}, for example {example.asDict()}")


def find_duplicate_keys_by_table(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Return duplicate keys for each labelled (table, key) pair, ignoring keys containing nulls."""
    key_values = union_all(
        df.dropna(subset=list(keys)).select(
            lit(label).alias("unique_key"),
            array(*[col(k).cast("string") for k in keys]).alias("value"),
        )
        for label, (df, keys) in tables.items()
    )
    return find_duplicate_keys(key_values, ["unique_key", "value"])


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each named DataFrame in a single Spark query."""
    labels = union_all(
        df.select(lit(name).alias("name")) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(labels.groupBy("name").count().collect())


def reconcile_row_counts(input_count: int, output_counts: Mapping[str, int]) -> None:
    """Raise unless the output row counts sum to the input row count."""
    if sum(output_counts.values()) != input_count:
        raise VerificationError(
            f"{input_count} rows came in, but {dict(output_counts)} went out"
        )


def with_total_row(report: DataFrame, label_column: str) -> DataFrame:
    """Add a grand total row, with TOTAL in ``label_column`` and the sums of all other columns."""
    sums = [F.sum(name).alias(name) for name in report.columns if name != label_column]
    return report.rollup(label_column).agg(*sums).fillna({label_column: TOTAL})


@dataclass(frozen=True)
class RowCountExpectation:
    """A named DataFrame with inclusive bounds on its expected row count."""

    name: str
    rows: DataFrame
    at_least: int = 0
    at_most: float = math.inf

    def is_met_by(self, row_count: int | Column) -> bool | Column:
        """Check whether a row count, or a column of row counts, is within bounds."""
        return (row_count >= self.at_least) & (row_count <= self.at_most)


def evaluate_expectations(expectations: Sequence[RowCountExpectation]) -> DataFrame:
    """Return one result row per expectation, plus a ``total`` row counting those that passed."""

    def evaluate(expectation: RowCountExpectation) -> DataFrame:
        return expectation.rows.agg(
            lit(expectation.name).alias("name"),
            count("*").alias("rows"),
            expectation.is_met_by(count("*")).alias("met"),
        )

    observed = when(grouping("name") == 1, count_if("met")).otherwise(F.sum("rows"))
    return (
        union_all(map(evaluate, expectations))
        .rollup("name")
        .agg(observed.alias("observed"), bool_and("met").alias("passed"))
        .select(
            coalesce("name", lit("total")).alias("check_name"), "observed", "passed"
        )
    )
