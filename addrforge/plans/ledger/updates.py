"""Jobs that apply requests to the run ledger."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when, zeroifnull

from addrforge.errors import RejectedInputError
from addrforge.operators import ledger
from addrforge.operators.checks import require_empty
from addrforge.plans import AS_OF
from addrforge.sources.literals import create_literal_df
from addrforge.sources.schemas import SCHEMAS
from addrforge.sources.warehouse import Append, Change, Warehouse

_TABLES = ("migrations", "migration_logs", "ledger_calls")


@dataclass(frozen=True)
class Migration:
    """The run key and optional notes used to register a job in the ledger."""

    package_name: str
    file_name: str
    environment: str
    notes: str | None = None


def _run_row(
    key: Mapping[str, str | None], run_id: int, status: str, as_of: datetime
) -> dict:
    checksum = sha256(key["package_name"].encode()).hexdigest()
    timestamps = dict.fromkeys(["created_at", "updated_at"], as_of.isoformat())
    return {**key, **timestamps, "id": run_id, "status": status, "checksum": checksum}


def _log_rows(
    steps: Sequence[tuple[str, str]],
    run_id: int,
    last_step: int,
    last_log_id: int,
    as_of: datetime,
) -> list[dict]:
    return [
        {
            "id": last_log_id + offset,
            "migration_id": run_id,
            "step_order": last_step + offset,
            "step_description": message,
            "log_level": level,
            "log_message": message,
            "logged_at": as_of.isoformat(),
        }
        for offset, (level, message) in enumerate(steps, start=1)
    ]


def _build_appends(
    warehouse: Warehouse, run_rows: list[dict], log_rows: list[dict]
) -> dict[str, Change]:
    return {
        table: Append(create_literal_df(warehouse.spark, rows, SCHEMAS[table]))
        for table, rows in {"migrations": run_rows, "migration_logs": log_rows}.items()
        if rows
    }


def build_job_run_changes(
    warehouse: Warehouse,
    key: Mapping[str, str],
    steps: Sequence[tuple[str, str]],
    as_of: datetime,
) -> dict[str, Change]:
    """Build the changes that register a job in the ledger, if absent, and log its steps.

    ``key`` holds the three run key fields. Each step is a ``(log_level, message)`` pair.
    """
    runs, logs = warehouse.read_all("migrations", "migration_logs")
    watermarks = ledger.high_water_marks(runs, logs, key).head()
    run_id = (
        watermarks.last_run_id + 1 if watermarks.run_id is None else watermarks.run_id
    )
    run = _run_row(key, run_id, "success", as_of) | {"applied_at": as_of.isoformat()}
    log_rows = _log_rows(
        steps, run_id, watermarks.last_step, watermarks.last_log_id, as_of
    )
    return _build_appends(
        warehouse, [run] if watermarks.run_id is None else [], log_rows
    )


def register_migration(
    warehouse: Warehouse, migration: Migration, messages: Sequence[str], as_of: datetime
) -> tuple[dict[str, Change], list[dict]]:
    """Build the changes that register a migration as pending, if absent, and log its messages.

    As with any log call, steps are attached to the package's latest run across all environments.
    Also returns one record per message with that run's fields, its ``stored_run_id`` and the
    step's log fields.
    """
    runs, logs = warehouse.read_all("migrations", "migration_logs")
    watermarks = ledger.high_water_marks(runs, logs, asdict(migration)).head()
    new_run = _run_row(asdict(migration), watermarks.last_run_id + 1, "pending", as_of)
    package_runs = runs.filter(col("package_name") == migration.package_name)
    latest_run = package_runs.orderBy(desc("created_at"), desc("id")).head()
    if watermarks.run_id is None and (
        latest_run is None or latest_run.created_at <= as_of
    ):
        run, last_step = new_run, 0
    else:
        run = latest_run.asDict() | {"stored_run_id": latest_run.id}
        run_logs = logs.filter(col("migration_id") == latest_run.id)
        last_step = run_logs.agg(zeroifnull(F.max("step_order"))).head()[0]
    steps = [("INFO", message) for message in messages]
    log_rows = _log_rows(steps, run["id"], last_step, watermarks.last_log_id, as_of)
    run_fields = {
        name: run.get(name)
        for name in (*ledger.RUN_KEY, "status", "checksum", "stored_run_id")
    }
    changes = _build_appends(
        warehouse, [new_run] if watermarks.run_id is None else [], log_rows
    )
    return changes, [run_fields | row for row in log_rows]


def run_registration(
    warehouse: Warehouse, *, as_of: datetime, strict: bool = False
) -> None:
    """Append a run to the ledger for each register call, skipping runs that already exist.

    ``strict`` raises if a key already exists or is requested more than once. Calls with an
    incomplete key are written to ``rejected_register_calls``.
    """
    runs, logs, all_calls = warehouse.read_all(*_TABLES)
    calls, rejected = ledger.split_calls(all_calls, "register", ledger.RUN_KEY)
    if strict:
        duplicates = ledger.find_duplicate_registrations(runs, calls)
        require_empty(duplicates, "a run is registered twice", RejectedInputError)
    new_runs = ledger.build_new_runs(runs, logs, calls, as_of)
    warehouse.commit(
        {"migrations": Append(new_runs), "rejected_register_calls": rejected}
    )


def register_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new runs and return the updated ledger. New runs have a null ``old_id``."""
    warehouse = Warehouse(spark, data_dir)
    last_run_id = warehouse.read("migrations").agg(F.max("id")).scalar()
    run_registration(warehouse, as_of=AS_OF)
    old_id = when(col("id") <= last_run_id, col("id")).alias("old_id")
    return warehouse.read("migrations").select(
        *ledger.RUN_KEY,
        old_id,
        "status",
        "checksum",
        "notes",
        "created_at",
        "updated_at",
    )


def run_step_logging(warehouse: Warehouse, *, as_of: datetime) -> None:
    """Append each log call as a step of its package's latest run, or of a new placeholder run.

    ``step_receipts`` records the run and step assigned to each call. Calls missing a package or a
    message are written to ``rejected_log_calls``.
    """
    runs, logs, all_calls = warehouse.read_all(*_TABLES)
    calls, rejected = ledger.split_calls(all_calls, "log", ["package_name", "message"])
    attached_steps = ledger.attach_steps(runs, logs, calls, as_of)
    warehouse.commit(
        {
            "migrations": Append(attached_steps.placeholder_runs),
            "migration_logs": Append(attached_steps.log_rows),
            "step_receipts": attached_steps.receipts,
            "rejected_log_calls": rejected,
        }
    )


def append_step_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log calls and return each with its assigned run and step number."""
    warehouse = Warehouse(spark, data_dir)
    run_step_logging(warehouse, as_of=AS_OF)
    return warehouse.read("step_receipts")


def run_rollback(warehouse: Warehouse, *, as_of: datetime) -> None:
    """Mark runs that match a rollback call as rolled back, and append a note to each."""
    runs, calls = warehouse.read_all("migrations", "ledger_calls")
    rollback_calls, _ = ledger.split_calls(calls, "rollback", ledger.RUN_KEY)
    warehouse.commit(
        {"migrations": ledger.mark_rolled_back(runs, rollback_calls, as_of)}
    )


def roll_back_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rollback calls and return the status and notes of every run."""
    warehouse = Warehouse(spark, data_dir)
    run_rollback(warehouse, as_of=AS_OF)
    return warehouse.read("migrations").select("id", "status", "notes", "updated_at")


def run_environment_fix(warehouse: Warehouse, *, as_of: datetime) -> None:
    """Normalize accented environment names in the ledger to their ASCII form.

    ``environment_fix_before`` counts the affected runs and packages, ``environment_fix_after``
    counts runs per old and new name, and ``environment_fix_outcomes`` lists the affected runs.
    """
    runs = warehouse.read("migrations")
    recoded = ledger.recode_environments(runs, as_of)
    warehouse.commit(
        {
            "migrations": recoded.select(*runs.columns),
            "environment_fix_before": ledger.count_accented_runs(runs),
            "environment_fix_after": ledger.recoding_impact(recoded),
            "environment_fix_outcomes": recoded.filter("outcome != 'unchanged'").select(
                "id", "old_environment", "outcome"
            ),
        }
    )


def fix_environment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize environment names and return each run's environment and recoding outcome."""
    warehouse = Warehouse(spark, data_dir)
    run_environment_fix(warehouse, as_of=AS_OF)
    runs, outcomes = warehouse.read_all("migrations", "environment_fix_outcomes")
    return runs.join(outcomes, "id", "left").selectExpr(
        "id", "environment", "coalesce(outcome, 'unchanged') AS outcome", "updated_at"
    )
