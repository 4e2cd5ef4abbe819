"""Pack and unpack passthrough columns to avoid name collisions with an operator's own columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the operators expect."""
    return fold(docs).drop("carried")


def fold(docs: DataFrame, value: str = "text", value_type: str = "string") -> DataFrame:
    """Cast ``doc_id`` and ``value``, and pack all columns but ``value`` into a ``carried`` struct."""
    passthrough_columns = [_quoted_col(name) for name in docs.columns if name != value]
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        col(value).cast(value_type).alias(value),
        struct(*passthrough_columns).alias("carried"),
    )


def unpack_columns(
    packed_df: DataFrame,
    original_df: DataFrame,
    *added_columns: str,
    value: str = "text",
) -> DataFrame:
    """Reverse :func:`fold`, restoring the columns of ``original_df`` followed by ``added_columns``.

    Added columns replace original columns with the same name.
    """
    restored_columns = [
        col(value) if name == value else col("carried").getField(name).alias(name)
        for name in original_df.columns
        if name.lower() not in added_columns
    ]
    return packed_df.select(*restored_columns, *added_columns)
