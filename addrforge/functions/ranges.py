"""Expressions for assigning values to range buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when

from addrforge.functions.documents import typed_literal


def bucket_index(value: Column, bounds: Sequence, data_type: str) -> Column:
    """Count the sorted ``bounds`` that are <= ``value`` using binary search. Nulls map to 0."""
    bounds_col = typed_literal(list(bounds), f"array<{data_type}>")
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_col, index + step - 1) <= value, index + step).otherwise(
            index
        )

    return (
        aggregate(typed_literal(steps, "array<int>"), lit(0), advance)
        if bounds
        else lit(0)
    )
