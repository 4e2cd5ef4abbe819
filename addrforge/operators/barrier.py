"""An optimizer barrier that stops Spark from re-evaluating expensive expressions for a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, blocking pushdown of filter and join predicates on them.

    Spark pushes a filter below a projection by inlining the projected expressions, so a parse
    would run once for the filter and again for the result. It cannot push a filter below the
    generator that produces the filtered column.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_columns, inline(array(values)))
