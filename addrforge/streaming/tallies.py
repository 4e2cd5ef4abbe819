"""Incremental aggregates stored in a table rather than in the streaming state store."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrforge.sources.scratch import checkpoint
from addrforge.sources.warehouse import Change, Warehouse


def build_aggregate_upsert(
    warehouse: Warehouse,
    table: str,
    batch_aggs: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]] | None = None,
) -> Change:
    """Build the change that merges a batch's aggregates (one row per key) into ``table``.

    Only the partitions that contain the batch's keys are read and written.
    """
    if not warehouse.has(table):
        return batch_aggs
    batch_aggs = checkpoint(batch_aggs)
    target_partitions = warehouse.partitions(table, batch_aggs.select(*keys))
    return target_partitions.replaced_by(
        merge_aggregates(target_partitions.rows, batch_aggs, keys, agg_funcs)
    )


def merge_aggregates(
    existing_aggs: DataFrame,
    batch_aggs: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Merge both inputs into one row per key, summing columns not overridden in ``agg_funcs``."""
    metric_cols = [name for name in batch_aggs.columns if name not in keys]
    agg_exprs = [
        (agg_funcs or {}).get(name, F.sum)(name).alias(name) for name in metric_cols
    ]
    return existing_aggs.unionByName(batch_aggs).groupBy(*keys).agg(*agg_exprs)
