"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

_DIGEST = "_key_digest"


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large ``df`` to a ``lookup`` table that has few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime. Otherwise
    it splits skewed partitions and replicates the matching lookup rows for each split. AQE only
    does this when both sides are shuffled for this join alone, and not, for example, when the
    lookup table was just grouped by the join key or the result is about to be. Adding a hash of the
    key to the join keys forces dedicated shuffles, so skew join optimization is always possible.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    df_types = dict(df.dtypes)
    lookup_types = dict(lookup.dtypes)
    if any(df_types[key] != lookup_types[key] for key in join_keys):
        raise TypeError(
            f"the columns {join_keys} must have the same types on both sides"
        )
    key_hash = xxhash64(*join_keys)
    joined = df.withColumn(_DIGEST, key_hash).join(
        lookup.withColumn(_DIGEST, key_hash), [_DIGEST, *join_keys], how
    )
    return joined.drop(_DIGEST)


def flag_matches(df: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Add a non-null boolean column: whether the row matches ``keys`` on all columns of ``keys``."""
    joined = lookup_join(
        df, keys.distinct().withColumn(flag_column, lit(True)), keys.columns
    )
    return joined.withColumn(flag_column, col(flag_column).isNotNull())


def resolve_code(
    df: DataFrame, lookup: DataFrame, code_column: str, id_column: str
) -> DataFrame:
    """Add ``id_column``: the lowest id in ``lookup`` whose external code matches ``code_column``."""
    ids = lookup.groupBy(col("external_code").alias(code_column)).agg(
        F.min("id").alias(id_column)
    )
    return lookup_join(df, ids, code_column)
