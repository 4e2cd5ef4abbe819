"""Streaming upserts and data quality metrics for staged postal rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from addrforge.operators import merge, postal
from addrforge.operators.joins import resolve_code
from addrforge.plans import AS_OF
from addrforge.sources.scratch import stage
from addrforge.sources.warehouse import Change, Warehouse
from addrforge.streaming.feeds import run_stream, stream_latest_records, replay_table
from addrforge.streaming.journals import DEFAULT_SNAPSHOT_POLICY, Journal, Snapshots
from addrforge.streaming.tallies import build_aggregate_upsert

QUALITY = "delivery_quality"


def run_postal_upserts(
    warehouse: Warehouse,
    rows: DataFrame,
    *,
    as_of: datetime,
    every: str | None = None,
    snapshots: Snapshots = DEFAULT_SNAPSHOT_POLICY,
    state_partitions: int | None = None,
) -> None:
    """Upsert a stream of postal rows into ``postal_codes``, handling late and out-of-order data.

    The state store holds the latest valid row per (code, city). City is part of the key because a
    row with an unknown city must not supersede an older row. Each batch appends only the rows that
    change this state to ``postal_codes_journal``, which is merged on the ``snapshots`` schedule.
    Each code is versioned by ``source_row_no``, so an older row never overwrites a newer one.
    """
    valid_df = postal.valid_rows(rows).select(
        "code", "city", "row_no", "neighborhood", "complement"
    )

    def compact_journal(entries: DataFrame) -> dict[str, Change]:
        resolved_df = resolve_code(entries, warehouse.read("cities"), "city", "city_id")
        latest_df = postal.get_latest_per_code(
            resolved_df.dropna(subset="city_id"), ["row_no"]
        )
        source_df = stage(
            merge.with_updated_at(latest_df, as_of).withColumnRenamed(
                "row_no", "source_row_no"
            )
        )
        target_partitions = warehouse.partitions(
            "postal_codes", source_df.select("cep")
        )
        target_df = merge.add_missing_columns(target_partitions.rows, source_df.schema)
        merged_df = merge.upsert(target_df, source_df, ["cep"], version="source_row_no")
        return {"postal_codes": target_partitions.replaced_by(merged_df)}

    updates_df = stream_latest_records(valid_df, ["code", "city"], "row_no")
    Journal(warehouse, "postal_codes", compact_journal).follow(
        updates_df, snapshots, every, state_partitions
    )


def stream_postal_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the staged rows into ``postal_codes`` and return the updated table."""
    warehouse = Warehouse(spark, data_dir)
    run_postal_upserts(warehouse, replay_table(warehouse, "postal_rows"), as_of=AS_OF)
    return warehouse.read("postal_codes")


def run_delivery_quality(
    warehouse: Warehouse, rows: DataFrame, *, every: str | None = None
) -> None:
    """Maintain daily usable and rejected row counts per state directory in ``delivery_quality``."""

    def build_changes(batch: DataFrame) -> dict[str, Change]:
        counts = (
            postal.classify_rows(batch, warehouse.read("cities"))
            .groupBy(col("received_at").cast("date").alias("day"), "uf")
            .agg(*postal.quality_counts())
        )
        return {
            QUALITY: build_aggregate_upsert(warehouse, QUALITY, counts, ["day", "uf"])
        }

    run_stream(rows, warehouse, QUALITY, build_changes, every)


def stream_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the postal rows and return usable and rejected counts per day and state directory."""
    warehouse = Warehouse(spark, data_dir)
    run_delivery_quality(warehouse, replay_table(warehouse, "postal_rows"))
    return warehouse.read(QUALITY)
