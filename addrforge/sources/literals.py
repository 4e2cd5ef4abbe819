"""Build small DataFrames from static rows defined in code, such as the standard roles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from addrforge.functions.documents import typed_literal


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Embed rows as a query plan literal. Unlike a parallelised list, it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )
