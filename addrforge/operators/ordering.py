"""Order-dependent operators that avoid processing an entire group in a single task.

A window function sorts each group in a single task. These operators instead range-partition the
rows into roughly equal partitions and process each one locally. Only a partition's first and last
groups can cross a boundary, so a few summary rows per partition are enough to combine the results.

Range boundaries are sampled, so partitioned rows are checkpointed before they are read twice: every
consumer, and every task retried after executor loss, must see the same boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from addrforge.functions.documents import typed_literal
from addrforge.operators.joins import lookup_join
from addrforge.sources.scratch import checkpoint


def _partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add consecutive row numbers starting at 1, ascending by ``order_by`` with nulls first.

    Numbering restarts for each group defined by the ``within`` columns, which must not be null.
    """
    sorted_df = _partition_by_range(df, [*within, *order_by]).sortWithinPartitions(
        *within, *order_by
    )
    indexed = checkpoint(sorted_df.withColumn("_serial", monotonically_increasing_id()))
    partition_keys = [*within, "_slice"]
    sizes = indexed.groupBy(*partition_keys).agg(
        count("*").alias("size"), F.max("_serial").alias("last")
    )
    if within:
        running_count = F.sum("size").over(
            Window.partitionBy(*within).orderBy("_slice")
        )
        offsets = sizes.select(
            *partition_keys, (running_count - col("last")).alias("_shift")
        )
        with_offsets = lookup_join(indexed, offsets, partition_keys)
    else:
        # Safe to collect: one summary row per partition, regardless of input size.
        summaries = sorted(sizes.collect())
        running_totals = accumulate(size for _, size, _ in summaries)
        offset_by_partition = {
            index: total - last
            for (index, _, last), total in zip(summaries, running_totals, strict=True)
        }
        offsets = [
            offset_by_partition.get(index)
            for index in range(max(offset_by_partition, default=0) + 1)
        ]
        with_offsets = indexed.withColumn(
            "_shift", typed_literal(offsets, "array<bigint>")[col("_slice")]
        )
    return with_offsets.select(*df.columns, expr("_serial + _shift").alias(name))


def collapse_runs(
    df: DataFrame, order_by: str, value_cols: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Collapse each run of consecutive rows with equal ``value_cols`` (null-safe) into one row.

    ``order_by`` must be unique ``within`` a group. The output has the group and value columns,
    ``run_no`` (from 1 per group), ``row_count``, the ``first`` and ``last`` values of
    ``order_by``, and ``next_first``, the ``first`` value of the next run.
    """
    packed = df.select(*within, order_by, struct(*value_cols).alias("_values"))
    partition_keys = [*within, "_slice"]
    local_window = Window.partitionBy(*partition_keys)
    is_run_start = (
        ~lag("_values").over(local_window.orderBy(order_by)).eqNullSafe(col("_values"))
    )
    local_runs = checkpoint(
        _partition_by_range(packed, [*within, order_by])
        .withColumn("_opens", is_run_start)
        .withColumn("run_no", count_if("_opens").over(local_window.orderBy(order_by)))
        .groupBy(*partition_keys, "run_no", "_values")
        .agg(
            F.min(order_by).alias("first"),
            F.max(order_by).alias("last"),
            count("*").alias("row_count"),
        )
        .withColumn("next_first", lead("first").over(local_window.orderBy("run_no")))
    )

    boundary_keys = array(
        F.min(struct(*partition_keys)), F.max(struct(*partition_keys))
    ).alias("pieces")
    boundary_groups = (
        local_runs.groupBy("_slice").agg(boundary_keys).select(inline("pieces"))
    )
    is_boundary_run = expr("run_no = 1 OR next_first IS NULL")
    group_window = Window.partitionBy(*within).orderBy("_slice")
    continues_previous_run = (
        lag("tail").over(group_window).eqNullSafe(col("head")).cast("int")
    )
    boundary_offsets = checkpoint(
        local_runs.filter(is_boundary_run)
        # At most two rows per partition, which also bounds the window across partitions.
        .join(broadcast(boundary_groups), partition_keys, "left_semi")
        .groupBy(*partition_keys)
        .agg(
            F.max("run_no").alias("runs"),
            min_by("_values", "run_no").alias("head"),
            max_by("_values", "run_no").alias("tail"),
            F.min("first").alias("start"),
        )
        .withColumn("opened", col("runs") - continues_previous_run)
        .select(
            *partition_keys,
            (F.sum("opened").over(group_window) - col("runs")).alias("_shift"),
            lead("start").over(group_window).alias("_next_slice"),
        )
    )

    runs = (
        local_runs.join(broadcast(boundary_offsets), partition_keys, "left")
        .withColumn("_may_be_cut", isnotnull("_shift") & is_boundary_run)
        .withColumn("run_no", expr("run_no + coalesce(_shift, 0)"))
    )
    merged_runs = (
        runs.filter("_may_be_cut")
        .groupBy(*within, "_values", "run_no")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            max_by(coalesce("next_first", "_next_slice"), "_slice").alias("next_first"),
            F.sum("row_count").alias("row_count"),
        )
    )
    output_cols = [
        *within,
        "_values.*",
        "run_no",
        "first",
        "last",
        "next_first",
        "row_count",
    ]
    return (
        runs.filter("NOT _may_be_cut")
        .select(*output_cols)
        .unionByName(merged_runs.select(*output_cols))
    )
