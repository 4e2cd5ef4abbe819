"""Streaming aggregations over audit events, which may be duplicated or arrive days late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lit,
    make_dt_interval,
)

from addrforge.functions.times import floor_to_minutes
from addrforge.operators import access, merge
from addrforge.sources.scratch import checkpoint, stage
from addrforge.sources.warehouse import Change, Warehouse
from addrforge.streaming.feeds import run_stream, deduplicate_stream, replay_table
from addrforge.streaming.journals import DEFAULT_SNAPSHOT_POLICY, Journal, Snapshots
from addrforge.streaming.tallies import build_aggregate_upsert, merge_aggregates

COUNTS = "audit_counts"
DENIALS = "request_tallies"
BURSTS = "login_bursts"
FAILURE_SLOTS = "login_failure_slots"

BURST_GAP_MINUTES = 10
BURST_MIN_FAILURES = 5

_WIDEN_SPAN = {"first_at": F.min, "last_at": F.max}


def _time_range_aggregates() -> list[Column]:
    return [F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")]


def run_audit_counts(
    warehouse: Warehouse,
    events: DataFrame,
    *,
    every: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Maintain distinct event counts per hour, type and severity in ``audit_counts``."""
    group_cols = ["hour_start", "event_type", "severity"]
    projected_df = events.select(
        "id", "event_type", "severity", "actor_user_id", "created_at"
    )

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        null_actor_count = count_if(isnull("actor_user_id")).alias("without_actor")
        counts_df = (
            batch_df.withColumn("hour_start", floor_to_minutes(col("created_at"), 60))
            .groupBy(*group_cols)
            .agg(
                count("*").alias("events"), null_actor_count, *_time_range_aggregates()
            )
        )
        return {
            COUNTS: build_aggregate_upsert(
                warehouse, COUNTS, counts_df, group_cols, _WIDEN_SPAN
            )
        }

    run_stream(
        deduplicate_stream(projected_df),
        warehouse,
        COUNTS,
        build_changes,
        every,
        state_partitions,
    )


def stream_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay audit events and return deduplicated counts per hour, type and severity."""
    warehouse = Warehouse(spark, data_dir)
    run_audit_counts(warehouse, replay_table(warehouse, "log_events"))
    return warehouse.read(COUNTS)


def run_request_tallies(
    warehouse: Warehouse,
    events: DataFrame,
    *,
    every: str | None = None,
    snapshots: Snapshots = DEFAULT_SNAPSHOT_POLICY,
    state_partitions: int | None = None,
) -> None:
    """Maintain per-user counts of access requests and denials in ``request_tallies``.

    Each micro-batch appends its counts per request key to a journal. Each snapshot authorizes the
    requests against the exported grants as of job start and merges the results into the totals.
    """
    permissions_df = stage(
        access.build_permission_lookup(
            access.get_user_grants(warehouse.read("app_rows"))
        )
    )
    requests_df = access.extract_access_requests(events).filter("user_id IS NOT NULL")

    def count_requests(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*access.REQUEST_KEY).agg(
            count("*").alias("times"), *_time_range_aggregates()
        )

    def build_snapshot_changes(request_counts_df: DataFrame) -> dict[str, Change]:
        user_counts_df = (
            access.authorize_requests(request_counts_df, permissions_df)
            .groupBy("user_id")
            .agg(
                F.sum("times").alias("requests"),
                expr("sum(if(allowed, 0, times)) AS denied"),
                expr("min(if(allowed, NULL, first_at)) AS first_denied_at"),
                expr("max(if(allowed, NULL, last_at)) AS last_denied_at"),
            )
        )
        merge_funcs = {"first_denied_at": F.min, "last_denied_at": F.max}
        return {
            DENIALS: build_aggregate_upsert(
                warehouse, DENIALS, user_counts_df, ["user_id"], merge_funcs
            )
        }

    journal = Journal(warehouse, DENIALS, build_snapshot_changes, count_requests)
    journal.follow(deduplicate_stream(requests_df), snapshots, every, state_partitions)


def stream_denied_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay audit events and return access request counts for users with at least one denial."""
    warehouse = Warehouse(spark, data_dir)
    run_request_tallies(warehouse, replay_table(warehouse, "log_events"))
    return warehouse.read(DENIALS).filter("denied > 0")


def detect_bursts(slots_df: DataFrame) -> DataFrame:
    """Sessionize each user's failure time slots and keep the sessions with enough failures.

    A slot is no longer than the session gap, so all its failures belong to one session. Each window
    partition holds at most 144 slots per day, regardless of how many failures the user has.
    """
    user_window = Window.partitionBy("user_id").orderBy("slot")
    session_expiry = lag("last_at").over(user_window) + make_dt_interval(
        mins=lit(BURST_GAP_MINUTES)
    )
    return (
        slots_df.withColumn("opens", col("first_at") > session_expiry)
        .withColumn("burst", count_if("opens").over(user_window))
        .groupBy("user_id", "burst")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("failures").alias("failures"),
        )
        .filter(col("failures") >= BURST_MIN_FAILURES)
        .drop("burst")
    )


def run_login_bursts(
    warehouse: Warehouse,
    events: DataFrame,
    *,
    every: str | None = None,
    snapshots: Snapshots = DEFAULT_SNAPSHOT_POLICY,
    state_partitions: int | None = None,
) -> None:
    """Maintain bursts of failed logins, including ongoing ones, in ``login_bursts``.

    Spark's session windows would have to drop late events or rewrite all sessions in every batch.
    Instead, each micro-batch appends failure counts per user and slot to a journal. Each snapshot
    recomputes bursts for the affected users only, which allows a late failure to merge two bursts.
    """
    group_cols = ["user_id", "slot"]
    failures_df = events.filter(
        "event_type = 'login.failed' AND actor_user_id IS NOT NULL"
    )
    projected_df = failures_df.selectExpr(
        "id", "actor_user_id AS user_id", "created_at"
    )

    def count_failures(batch_df: DataFrame) -> DataFrame:
        bucketed_df = batch_df.withColumn(
            "slot", floor_to_minutes(col("created_at"), BURST_GAP_MINUTES)
        )
        return bucketed_df.groupBy(*group_cols).agg(
            count("*").alias("failures"), *_time_range_aggregates()
        )

    def build_snapshot_changes(entries_df: DataFrame) -> dict[str, Change]:
        slots_df = checkpoint(
            merge_aggregates(entries_df.limit(0), entries_df, group_cols, _WIDEN_SPAN)
        )
        if not warehouse.has(FAILURE_SLOTS):
            return {FAILURE_SLOTS: slots_df, BURSTS: detect_bursts(slots_df)}
        users_df = slots_df.select("user_id")
        slot_partitions, burst_partitions = (
            warehouse.partitions(name, users_df) for name in (FAILURE_SLOTS, BURSTS)
        )
        merged_slots_df = checkpoint(
            merge_aggregates(slot_partitions.rows, slots_df, group_cols, _WIDEN_SPAN)
        )
        bursts_df = detect_bursts(
            merged_slots_df.join(users_df, "user_id", "left_semi")
        )
        return {
            FAILURE_SLOTS: slot_partitions.replaced_by(merged_slots_df),
            BURSTS: burst_partitions.replaced_by(
                merge.replace_by_keys(burst_partitions.rows, bursts_df, users_df)
            ),
        }

    journal = Journal(warehouse, BURSTS, build_snapshot_changes, count_failures)
    journal.follow(deduplicate_stream(projected_df), snapshots, every, state_partitions)


def stream_login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user bursts of five or more failed logins with gaps of at most ten minutes."""
    warehouse = Warehouse(spark, data_dir)
    run_login_bursts(warehouse, replay_table(warehouse, "log_events"))
    return warehouse.read(BURSTS)
