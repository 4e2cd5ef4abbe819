"""Operators for the run ledger, which tracks runs by package, file and environment, and its logs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    expr,
    isnull,
    lit,
    lower,
    max_by,
    row_number,
    struct,
    when,
)

from addrforge.functions.text import compose, parse_integer, remove_accents
from addrforge.functions.times import day_and_minute, timestamp
from addrforge.operators import merge
from addrforge.operators.joins import flag_matches, lookup_join
from addrforge.operators.ordering import number_rows
from addrforge.sources.scratch import checkpoint

RUN_KEY = ["package_name", "file_name", "environment"]
DEPLOYMENT_KEY = ["package_name", "environment"]

# Maps accented environment names to their unaccented spelling.
UNACCENTED_ENVIRONMENTS = {"produção": "producao", "homologação": "homologacao"}

# Lowercase statuses of successful and unsuccessful runs.
DONE_STATUSES = ("completed", "success", "ok", "applied")
ERROR_STATUSES = ("failed", "rolled_back")

ROLLBACK_NOTE = " | ROLLBACK APLICADO"

# Logs are attached to this placeholder when their package has no run.
PLACEHOLDER_RUN = {"file_name": "TEMP_LOG", "environment": "unknown"}


def _with_unaccented_environment(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "environment", merge.recode(col("environment"), UNACCENTED_ENVIRONMENTS)
    )


def split_calls(
    calls: DataFrame, kind: str, required_cols: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split calls of one kind into valid and rejected, with the missing field as ``reason``."""
    matching_calls = calls.filter(col("kind") == kind)
    reason = coalesce(
        *[when(isnull(name), f"missing_{name}") for name in required_cols]
    )
    rejected = matching_calls.withColumn("reason", reason).dropna(subset="reason")
    return matching_calls.dropna(subset=required_cols), rejected


def _as_new_runs(ledger: DataFrame, runs: DataFrame, as_of: datetime) -> DataFrame:
    new_runs = merge.with_updated_at(runs, as_of).withColumn(
        "created_at", col("updated_at")
    )
    return merge.align_to_table(ledger, new_runs)


def find_duplicate_registrations(ledger: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the run keys that already exist in the ledger or appear in multiple calls."""
    call_counts = (
        _with_unaccented_environment(calls)
        .groupBy(*RUN_KEY)
        .agg(count("*").alias("calls"))
    )
    return flag_matches(call_counts, ledger.select(*RUN_KEY), "stored").filter(
        "stored OR calls > 1"
    )


def build_new_runs(
    ledger: DataFrame, logs: DataFrame, calls: DataFrame, as_of: datetime
) -> DataFrame:
    """Build a ledger row from the first register call for each run key not yet in the ledger.

    The checksum is a hash of the package name, not of the file's content.
    """
    first_calls = (
        _with_unaccented_environment(calls)
        .groupBy(*RUN_KEY)
        .agg(F.min(struct("call_id", "status", "message")).alias("call"))
        .selectExpr(
            *RUN_KEY,
            "call.call_id",
            "coalesce(call.status, 'pending') AS status",
            "call.message AS notes",
            "sha2(package_name, 256) AS checksum",
        )
    )
    max_run_id = merge.get_max_id(ledger.select("id"), logs.select("migration_id"))
    new_runs = merge.with_new_ids(
        merge.filter_new_rows(ledger, first_calls, RUN_KEY), ["call_id"], max_run_id
    )
    return _as_new_runs(ledger, new_runs, as_of)


@dataclass(frozen=True)
class AttachedSteps:
    """The new ledger and step log rows, plus receipts mapping each log call to its run and step."""

    placeholder_runs: DataFrame
    log_rows: DataFrame
    receipts: DataFrame


def attach_steps(
    ledger: DataFrame, logs: DataFrame, calls: DataFrame, as_of: datetime
) -> AttachedSteps:
    """Append log calls to each package's latest run in call order, continuing its step numbers."""
    # A single global row number provides both the new ids and the per-package step numbers.
    numbered_calls = number_rows(
        calls.select("call_id", "package_name", "log_level", "message"),
        ["package_name", "call_id"],
    )
    runs = ledger.selectExpr(*RUN_KEY, "created_at", "id AS stored_run_id")
    latest_per_package = merge.keep_last_per_key(
        runs, ["package_name"], ["created_at", "stored_run_id"]
    )
    last_steps = logs.groupBy(col("migration_id").alias("stored_run_id")).agg(
        F.max("step_order").alias("last_step")
    )
    max_run_id = merge.get_max_id(ledger.select("id"), logs.select("migration_id"))
    target_runs = checkpoint(
        numbered_calls.groupBy("package_name")
        .agg(F.min("position").alias("first_position"))
        .join(
            latest_per_package.join(last_steps, "stored_run_id", "left"),
            "package_name",
            "left",
        )
        .fillna({**PLACEHOLDER_RUN, "last_step": 0})
        .withColumn(
            "run_id", coalesce("stored_run_id", max_run_id + col("first_position"))
        )
    )
    steps = lookup_join(numbered_calls, target_runs, "package_name").withColumns(
        {
            "step_order": expr("last_step + position - first_position + 1"),
            "log_level": coalesce("log_level", lit("INFO")),
            "log_message": col("message"),
        }
    )
    placeholders = target_runs.filter("stored_run_id IS NULL").selectExpr(
        "run_id AS id", *RUN_KEY, "'pending' AS status"
    )
    return AttachedSteps(
        placeholder_runs=_as_new_runs(ledger, placeholders, as_of),
        log_rows=steps.select(
            (merge.get_max_id(logs.select("id")) + col("position")).alias("id"),
            col("run_id").alias("migration_id"),
            col("step_order").cast("int"),
            col("message").alias("step_description"),
            "log_level",
            "log_message",
            timestamp(as_of).alias("logged_at"),
        ),
        receipts=steps.select(
            "call_id",
            *RUN_KEY,
            "stored_run_id",
            "step_order",
            "log_level",
            "log_message",
        ),
    )


def high_water_marks(
    ledger: DataFrame, logs: DataFrame, run_key: Mapping[str, str]
) -> DataFrame:
    """Return one row with the max run and log ids and the given run's id (if any) and last step."""
    matches_key = struct(*RUN_KEY) == struct(*[lit(run_key[name]) for name in RUN_KEY])
    run_id = ledger.filter(matches_key).agg(F.max("id")).scalar()
    used_ids = merge.union_all([logs, ledger.selectExpr("id AS migration_id")])
    return used_ids.withColumn("is_own", col("migration_id") == run_id).selectExpr(
        "greatest(max(migration_id), 0) AS last_run_id",
        "greatest(max(id), 0) AS last_log_id",
        "max(if(is_own, migration_id, NULL)) AS run_id",
        "coalesce(max(if(is_own, step_order, NULL)), 0) AS last_step",
    )


def mark_rolled_back(
    ledger: DataFrame, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """Mark runs as rolled back by exact key match. Duplicate requests append the note only once."""
    updates = {
        "status": lit("rolled_back"),
        "notes": concat_ws("", "notes", lit(ROLLBACK_NOTE)),
        "updated_at": timestamp(as_of),
    }
    flagged = flag_matches(ledger, requests.select(*RUN_KEY), "is_named")
    return merge.update_where(flagged, col("is_named"), updates).select(*ledger.columns)


def recode_environments(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Map environment names to their unaccented form, adding ``old_environment`` and ``outcome``.

    A row whose new key already exists is marked as a conflict and left unchanged.
    """
    proposed = ledger.withColumns(
        {
            "old_environment": col("environment"),
            "plain": merge.recode(col("environment"), UNACCENTED_ENVIRONMENTS),
        }
    )
    existing_keys = ledger.filter(
        col("environment").isin(*UNACCENTED_ENVIRONMENTS.values())
    ).selectExpr("package_name", "file_name", "environment AS plain")
    outcome = (
        when(col("plain") == col("environment"), "unchanged")
        .when(col("taken"), "conflict")
        .otherwise("recoded")
    )
    classified = flag_matches(proposed, existing_keys, "taken").withColumn(
        "outcome", outcome
    )
    updates = {"environment": col("plain"), "updated_at": timestamp(as_of)}
    recoded = merge.update_where(classified, col("outcome") == "recoded", updates)
    return recoded.select(*ledger.columns, "old_environment", "outcome")


def count_accented_runs(ledger: DataFrame) -> DataFrame:
    """Return one row counting the runs and distinct packages with an accented environment name."""
    return ledger.filter(col("environment").isin(*UNACCENTED_ENVIRONMENTS)).agg(
        count("*").alias("runs"), count_distinct("package_name").alias("packages")
    )


def recoding_impact(recoded: DataFrame) -> DataFrame:
    """Count runs and packages for each old and new environment name, before and after recoding."""
    environments = [*UNACCENTED_ENVIRONMENTS, *UNACCENTED_ENVIRONMENTS.values()]
    unpivot_expr = (
        "stack(2, old_environment, false, environment, true) AS (environment, is_after)"
    )
    return (
        recoded.filter(col("environment").isin(*environments))
        .selectExpr("package_name", unpivot_expr)
        .groupBy("environment")
        .agg(
            expr("count_if(NOT is_after) AS runs_before"),
            expr("count(DISTINCT if(is_after, NULL, package_name)) AS packages_before"),
            expr("count_if(is_after) AS runs_after"),
            expr("count(DISTINCT if(is_after, package_name, NULL)) AS packages_after"),
        )
    )


def environment_spellings(ledger: DataFrame) -> DataFrame:
    """Return each distinct environment spelling with its Unicode-composed and unaccented forms."""
    spellings = checkpoint(
        ledger.groupBy("environment")
        .agg(count("*").alias("runs"), count_distinct("package_name").alias("packages"))
        .withColumns(
            {"composed": compose("environment"), "slug": remove_accents("environment")}
        )
    )
    variant_counts = spellings.groupBy("slug").agg(count("*").alias("spellings"))
    return lookup_join(spellings, variant_counts, "slug").select(
        "environment", "composed", "slug", "runs", "packages", "spellings"
    )


def deployment_status(
    calls: DataFrame, ledger: DataFrame, collapse_failures: bool = False
) -> DataFrame:
    """Return the status of the latest run for each published package and environment.

    A package with no runs is pending. An unrecognised status still means the package was run, so
    it maps to applied. With ``collapse_failures``, failed and rolled-back runs also map to applied.
    """
    published = (
        _with_unaccented_environment(split_calls(calls, "publish", DEPLOYMENT_KEY)[0])
        .groupBy(*DEPLOYMENT_KEY)
        .agg(max_by("batch_date", "call_id").alias("batch_date"))
    )
    run_summary = ledger.groupBy(*DEPLOYMENT_KEY).agg(
        F.max(struct("created_at", "id", "status")).alias("newest"),
        count("*").alias("runs"),
    )
    latest_status = lower("newest.status")
    known_statuses = (
        DONE_STATUSES if collapse_failures else DONE_STATUSES + ERROR_STATUSES
    )
    status = when(isnull("newest"), "pending").when(
        latest_status.isin(*known_statuses), latest_status
    )
    return published.join(run_summary, DEPLOYMENT_KEY, "left").select(
        *DEPLOYMENT_KEY,
        status.otherwise("applied").alias("status"),
        col("newest.id").alias("run_id"),
        coalesce("runs", lit(0)).alias("runs"),
        "batch_date",
    )


def filter_packages(
    deployments: DataFrame,
    search: str | None = None,
    batch_date: str | None = None,
    pending_only: bool = False,
) -> DataFrame:
    """Filter packages by case-insensitive name substring (``search``) and exact ``batch_date``.

    With ``pending_only``, keep only those whose status is exactly pending.
    """
    if pending_only:
        deployments = deployments.filter(col("status") == "pending")
    if search:
        deployments = deployments.filter(
            lower("package_name").contains(lower(lit(search)))
        )
    if batch_date:
        deployments = deployments.filter(col("batch_date") == batch_date.strip())
    return deployments


def deployment_queue(deployments: DataFrame) -> DataFrame:
    """Return the packages still to be deployed, numbered by version within each environment."""
    version = coalesce(parse_integer(expr("split_part(package_name, '_', 4)")), lit(0))
    undeployed = deployments.filter(~col("status").isin(*DONE_STATUSES)).select(
        *DEPLOYMENT_KEY, "status", "batch_date", version.alias("version")
    )
    return number_rows(undeployed, ["version", "package_name"], within=["environment"])


def status_totals(deployments: DataFrame) -> DataFrame:
    """Count total, successful, pending and errored packages per environment."""
    return deployments.groupBy("environment").agg(
        count("*").alias("total"),
        count_if(col("status") == "success").alias("success"),
        count_if(col("status") == "pending").alias("pending"),
        count_if(col("status").isin(*ERROR_STATUSES)).alias("errors"),
    )


def latest_runs(
    ledger: DataFrame, limit: int = 50, environment: str | None = None
) -> DataFrame:
    """Return the latest runs, unapplied first. ``environment`` is filtered after the limit."""
    order_by = [desc_nulls_first("applied_at"), desc("id")]
    # Each task keeps only its top rows, so the unpartitioned window sees at most `limit` rows.
    top_runs = ledger.orderBy(*order_by).limit(limit)
    ranked = top_runs.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"),
        "id",
        *RUN_KEY,
        "status",
        day_and_minute(col("applied_at")).alias("applied_text"),
        "applied_by",
    )
    return (
        ranked
        if environment is None
        else ranked.filter(col("environment") == environment)
    )


def ordered_extract(ledger: DataFrame) -> DataFrame:
    """Return the full ledger with a ``position`` ordered by package, file, environment and id."""
    order_by = [*RUN_KEY, "id"]
    return number_rows(ledger, order_by).select(
        "position", *order_by, *ledger.drop(*order_by).columns
    )


def log_volume(ledger: DataFrame, logs: DataFrame) -> DataFrame:
    """Count runs and logged steps per package."""
    step_counts = logs.groupBy(col("migration_id").alias("id")).count()
    return (
        ledger.join(step_counts, "id", "left")
        .groupBy("package_name")
        .agg(
            count("*").alias("runs"), coalesce(F.sum("count"), lit(0)).alias("log_rows")
        )
        .withColumn("has_logs", col("log_rows") > 0)
    )
