"""Restore typed tables from the unvalidated export."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from addrforge.catalog.model import Catalog
from addrforge.catalog.tables import EXPORT_CATALOG
from addrforge.operators import records, restoring
from addrforge.operators.checks import reconcile_row_counts
from addrforge.plans import AS_OF
from addrforge.sources.scratch import stage_measured
from addrforge.sources.warehouse import Warehouse

QUARANTINE = "restore_quarantine"
OUTCOMES = "restore_outcomes"


def run_restore(
    warehouse: Warehouse, *, as_of: datetime, catalog: Catalog = EXPORT_CATALOG
) -> None:
    """Write one typed table per catalog table, keeping only rows that satisfy every constraint.

    Omitted fields take their defaults. Rejected rows go to ``restore_quarantine`` with a reason,
    and ``restore_outcomes`` records the outcome of each exported row. The commit is aborted unless
    the loaded and rejected row counts sum to the input count.
    """
    export_df = warehouse.read("app_rows").filter(col("table_name").isin(catalog.names))
    parsed_df = records.parse_export(export_df, catalog)
    parsed_df, metrics = stage_measured(parsed_df, "table_name", rows_in=count("*"))
    classified_df = restoring.classify_records(parsed_df, catalog)
    valid_df = classified_df.filter("outcome = 'loaded'")
    tables = {table.name: records.to_typed(valid_df, table, as_of) for table in catalog}
    tables[QUARANTINE] = classified_df.filter("outcome != 'loaded'").drop(
        "fields", "cleared"
    )

    def verify(pending: Warehouse) -> None:
        reconcile_row_counts(metrics["rows_in"], pending.rows_written(*tables))

    outcomes = classified_df.select("row_no", "table_name", "outcome", "cleared")
    warehouse.commit({**tables, OUTCOMES: outcomes}, verify=verify)


def restore_app_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the export and return each row's outcome: loaded, invalid, duplicate or orphan."""
    warehouse = Warehouse(spark, data_dir)
    run_restore(warehouse, as_of=AS_OF)
    return warehouse.read(OUTCOMES)


def run_typing(warehouse: Warehouse, table: str, *, as_of: datetime) -> None:
    """Write a table's well-formed export rows to ``typed_<table>`` without checking constraints.

    Defaults and ids are filled in only where they were omitted; ``old_id`` is the exported id.
    """
    export_df = warehouse.read("app_rows").withColumn("old_id", col("id"))
    parsed_df = records.parse_export(export_df, EXPORT_CATALOG)
    typed_df = records.to_typed(
        parsed_df, EXPORT_CATALOG[table], as_of, "row_no", "old_id"
    )
    warehouse.commit({f"typed_{table}": typed_df})


def fill_user_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported users as typed rows with defaults and ids, excluding password hashes."""
    warehouse = Warehouse(spark, data_dir)
    run_typing(warehouse, "users", as_of=AS_OF)
    identity_cols = ["row_no", "id", "old_id", "username", "email", "name"]
    flag_cols = ["mfa_enabled", "is_blocked", "is_active"]
    return warehouse.read("typed_users").select(
        *identity_cols, "status", *flag_cols, "created_at", "updated_at"
    )
