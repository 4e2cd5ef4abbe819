"""Key-based merges. Each returns the new state of a table without modifying its inputs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from addrforge.functions.documents import typed_literal
from addrforge.functions.times import timestamp
from addrforge.operators.ordering import number_rows
from addrforge.sources.scratch import checkpoint


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` values.

    Map-side aggregation means a hot key is shuffled only once per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    last_row = max_by(struct(*value_cols), struct(*order_by))
    return df.groupBy(*keys).agg(last_row.alias("_last")).select(*keys, "_last.*")


def with_updated_at(df: DataFrame, as_of: datetime) -> DataFrame:
    """Set ``updated_at`` on rows that are about to be merged, even if no other value changes."""
    return df.withColumn("updated_at", timestamp(as_of))


def _merge_on_keys(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    how: str,
    version: str | None = None,
) -> DataFrame:
    """Join on unique keys. On a match, source values overwrite target values, even when null."""
    update_cols = [name for name in source.columns if name not in keys]
    incoming = source.select(*keys, struct(*update_cols).alias("_new"))
    keep_existing = (
        f"_new IS NULL OR `{version}` >= _new.`{version}`"
        if version
        else "_new IS NULL"
    )
    select_exprs = [
        (
            f"if({keep_existing}, `{name}`, _new.`{name}`) AS `{name}`"
            if name in update_cols
            else f"`{name}`"
        )
        for name in target.columns
    ]
    return target.join(incoming, list(keys), how).selectExpr(*select_exprs)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    version: str | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target``. Omitted columns are kept on update and null on insert.

    If ``version`` names a column, an existing row is updated only by a higher version.
    """
    return _merge_on_keys(target, source, keys, "full", version)


def upserted_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return only the rows that :func:`upsert` would insert or update."""
    return _merge_on_keys(target, source, keys, "right")


def update(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update matching rows as :func:`upsert` does, ignoring unmatched source rows."""
    return _merge_on_keys(target, source, keys, "left")


def update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Apply the equivalent of SQL's ``UPDATE df SET updates WHERE condition``."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def replace_by_keys(
    target: DataFrame, source: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Delete the ``target`` rows that match ``keys_df``, then append ``source``."""
    return union_all(
        [
            target.join(keys_df, keys_df.columns, "left_anti").select(*target.columns),
            source,
        ]
    )


def filter_new_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``source`` rows whose key is not in ``target``."""
    return source.join(target.select(*keys).distinct(), list(keys), "left_anti")


def insert_if_absent(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert the ``source`` rows with new keys, leaving existing rows unchanged."""
    return union_all([target, filter_new_rows(target, source, keys)])


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the ``schema`` columns missing from ``df`` as typed nulls."""
    missing = [field for field in schema if field.name not in df.columns]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing}
    )


def align_to_table(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return ``source`` with exactly the columns of ``target``, ready to be appended to it."""
    return add_missing_columns(source, target.schema).select(*target.columns)


def recode(value: Column, mapping: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key of ``mapping``, leaving the rest unchanged."""
    return coalesce(
        try_element_at(typed_literal(mapping, "map<string,string>"), value), value
    )


def get_max_id(*id_dfs: DataFrame) -> int:
    """Return the maximum value across all columns of the given DataFrames, with a floor of 0.

    Pass foreign keys along with the ids, so that a new id never matches a dangling reference.
    """
    all_ids = union_all(
        df.select(greatest(*df.columns, lit(0)).alias("id")) for df in id_dfs
    )
    return all_ids.agg(F.max("id")).head()[0] or 0


def with_new_ids(df: DataFrame, order_by: Sequence[str], max_id: int) -> DataFrame:
    """Add a sequential ``id`` from ``max_id + 1`` in the given order, stable across reruns."""
    return number_rows(df, order_by, name="id").withColumn("id", col("id") + max_id)


def with_stored_or_new_ids(
    source: DataFrame, target: DataFrame, keys: Sequence[str], max_id: int
) -> DataFrame:
    """Add ``id`` to rows with unique keys: the key's lowest id in ``target``, or else a new one."""
    existing_ids = target.groupBy(*keys).agg(F.min("id").alias("id"))
    joined = checkpoint(source.join(existing_ids, list(keys), "left"))
    new_rows = with_new_ids(joined.filter("id IS NULL").drop("id"), keys, max_id)
    return joined.filter("id IS NOT NULL").unionByName(new_rows)


def with_old_id(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Add ``old_id``: the row's id if it exists in the ``previous`` snapshot, otherwise null."""
    return current.join(previous.selectExpr("id", "id AS old_id"), "id", "left")
