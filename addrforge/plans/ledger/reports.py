"""Reports on deployments and their runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addrforge.operators import ledger, promotion
from addrforge.plans import AS_OF
from addrforge.sources.scratch import stage
from addrforge.sources.warehouse import Warehouse, read_tables

DRIFT = "environment_drift"
MISFITS = "environment_drift_misfits"


def _status(
    spark: SparkSession, data_dir: str, collapse_failures: bool = False
) -> DataFrame:
    calls, runs = read_tables(spark, data_dir, "ledger_calls", "migrations")
    return ledger.deployment_status(calls, runs, collapse_failures)


def package_status(
    spark: SparkSession, data_dir: str, collapse_failures: bool = False
) -> DataFrame:
    """Return the deployment status of each published package in each environment.

    With ``collapse_failures``, failed and rolled-back runs are reported as applied.
    """
    return _status(spark, data_dir, collapse_failures).drop("batch_date")


def pending_packages(
    spark: SparkSession,
    data_dir: str,
    search: str | None = None,
    batch_date: str | None = None,
    never_run: bool = False,
) -> DataFrame:
    """Return the packages awaiting deployment in each environment, in version order.

    ``search`` filters names by case-insensitive substring, and ``batch_date`` must match exactly.
    ``never_run`` keeps only pending packages, excluding failed and rolled-back ones.
    """
    return ledger.deployment_queue(
        ledger.filter_packages(_status(spark, data_dir), search, batch_date, never_run)
    )


def run_drift_report(warehouse: Warehouse) -> None:
    """Compare published packages across the three environments and write ``environment_drift``.

    Packages are named ``PKG_<tag>_V<major>_<version>_<schema>``, where the tag identifies the
    environment. ``next_environment`` is the first environment where the package is not deployed,
    and ``skipped_stage`` flags that it is deployed in a later one. ``out_of_order`` counts the
    environments where it is deployed but a package from the previous release is not. Packages with
    nonconforming names or tags are written to ``environment_drift_misfits`` with a reason.
    """
    status = ledger.deployment_status(*warehouse.read_all("ledger_calls", "migrations"))
    packages = stage(promotion.parse_package_names(status))
    rejected = packages.dropna(subset="reason").select(
        *ledger.DEPLOYMENT_KEY, "status", "reason"
    )
    drift = promotion.compare_stages(packages.filter("reason IS NULL"))
    warehouse.commit({DRIFT: drift, MISFITS: rejected})


def environment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pending promotions, skipped stages and out-of-order deployments per package."""
    warehouse = Warehouse(spark, data_dir)
    run_drift_report(warehouse)
    return warehouse.read(DRIFT)


def status_by_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, pending and failed packages per environment."""
    return ledger.status_totals(_status(spark, data_dir))


def recent_runs(
    spark: SparkSession, data_dir: str, environment: str | None = None
) -> DataFrame:
    """Return the 50 most recently applied runs. ``environment`` filters after the limit."""
    return ledger.latest_runs(
        *read_tables(spark, data_dir, "migrations"), environment=environment
    )


def logs_per_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged steps per package, including packages with no logs."""
    return ledger.log_volume(
        *read_tables(spark, data_dir, "migrations", "migration_logs")
    )


def environment_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs and packages for each Unicode spelling variant of an environment name."""
    return ledger.environment_spellings(*read_tables(spark, data_dir, "migrations"))


def environment_fix_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs before and after the fix for each accented environment name and its ASCII form."""
    return ledger.recoding_impact(
        ledger.recode_environments(*read_tables(spark, data_dir, "migrations"), AS_OF)
    )


def ledger_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all runs, numbered by package, file and environment so that copies can be diffed."""
    return ledger.ordered_extract(*read_tables(spark, data_dir, "migrations"))
