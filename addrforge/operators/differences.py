"""Diff two versions of a keyed table without shuffling either one in full.

Each version is aggregated to one checksum per key range. Only the rows in ranges with mismatched
checksums are then joined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    first,
    left,
    length,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from addrforge.operators.joins import lookup_join
from addrforge.operators.merge import add_missing_columns
from addrforge.sources.scratch import stage

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

# Number of trailing characters dropped from a key to get its range: 1,000 numeric keys per range.
_RANGE_DIGITS = 3
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _key_range(key: str) -> Column:
    text = coalesce(col(key).cast("string"), lit(""))
    return left(text, length(text) - _RANGE_DIGITS).alias("key_range")


def find_changed_ranges(
    source: DataFrame, target: DataFrame, key: str, values: Column
) -> DataFrame:
    """Return each ``key_range`` whose row count or checksum differs between the two tables."""
    row_hash = xxhash64(key, to_json(values, _MICROSECOND_TIMESTAMP_OPTIONS)).alias(
        "digest"
    )
    new, old = (
        df.select(_key_range(key), row_hash, lit(sign).alias("sign"))
        for df, sign in ((source, 1), (target, -1))
    )
    differs = expr("sum(sign) != 0 OR bit_xor(digest) != 0 AS differs")
    return (
        new.union(old)
        .groupBy("key_range")
        .agg(differs)
        .filter("differs")
        .drop("differs")
    )


def diff_rows(
    source: DataFrame,
    target: DataFrame | None,
    compare_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the changes that sync ``target`` to ``source``, keyed by the first source column.

    Returns full rows with their ``change`` type. An update lists its ``changed_columns``
    alphabetically, and a delete has only its key. ``compare_exprs`` maps column names to the
    expressions to compare; by default all non-key columns are compared with null-safe equality.

    ``target`` may be None. Its missing columns are read as null and its extra columns are ignored.
    A duplicate key in ``target`` produces an update, and its null-key rows produce a single delete.
    """
    if target is None:
        return source.selectExpr(
            "*", f"'{INSERT}' AS change", "string(NULL) AS changed_columns"
        )
    key, *value_columns = source.columns
    compare_exprs = compare_exprs or {name: col(name) for name in value_columns}
    values = struct(*[value.alias(name) for name, value in compare_exprs.items()])
    target = add_missing_columns(target, source.schema).select(
        *[col(field.name).cast(field.dataType) for field in source.schema.toNullable()]
    )
    changed_ranges = stage(find_changed_ranges(source, target, key, values))
    new, old = (
        lookup_join(
            df.select("*", _key_range(key)), changed_ranges, "key_range", "left_semi"
        )
        for df in (source, target)
    )
    old = old.groupBy(key).agg(first(values).alias("_old"), count("*").alias("_copies"))
    before, after = col("_old"), col("_new")
    change_type = (
        when(before.isNull(), INSERT)
        .when(after.isNull(), DELETE)
        .when((before != after) | (col("_copies") > 1), UPDATE)
    )
    diffs = [
        when(~before[name].eqNullSafe(after[name]), name)
        for name in sorted(compare_exprs)
    ]
    changed_columns = when(change_type == UPDATE, concat_ws(",", *diffs))
    return (
        new.withColumn("_new", values)
        .join(old, key, "full")
        .select(
            *source.columns,
            change_type.alias("change"),
            changed_columns.alias("changed_columns"),
        )
        .dropna(subset="change")
    )
