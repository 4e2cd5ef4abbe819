"""Cascade-delete companies and users from the export and keep the audit trail consistent."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from addrforge.catalog.tables import EXPORT_CATALOG, SERVICE_CATALOG
from addrforge.operators import cascade
from addrforge.operators.checks import require_empty
from addrforge.operators.merge import union_all
from addrforge.operators.records import field_text
from addrforge.plans import AS_OF
from addrforge.sources.warehouse import Warehouse

EFFECTS = "deletion_effects"

# The status that marks a row of each table for deletion.
DOOMED_STATUS = {"companies": "inactive", "users": "excluido"}


def _deletion_conditions(*tables: str) -> dict[str, Column]:
    return {table: field_text("status") == DOOMED_STATUS[table] for table in tables}


def run_deletion(warehouse: Warehouse, table: str, *, as_of: datetime) -> None:
    """Delete the marked ``companies`` or ``users`` from the export, cascading to dependent rows.

    Nullable foreign keys to a deleted row are set to null and their rows' timestamps updated.
    ``deletion_effects`` lists each deleted row and cleared reference. The commit is aborted if any
    remaining row still references a deleted row.
    """
    app_rows = warehouse.read("app_rows")
    deletion_plan = cascade.plan_deletion(
        app_rows, EXPORT_CATALOG, _deletion_conditions(table)
    )
    effect_cols = ["row_no", "table_name", "id", "column_name", "target_id"]
    effects = [
        deletion_plan.deleted.selectExpr(*effect_cols, "'deleted' AS effect", "depth"),
        deletion_plan.cleared.selectExpr(*effect_cols, "'cleared' AS effect"),
    ]

    def verify(pending: Warehouse) -> None:
        dangling_refs = cascade.find_dangling_references(
            pending.read("app_rows"), deletion_plan
        )
        require_empty(dangling_refs, "a remaining row refers to a deleted one")

    remaining_df = cascade.apply_deletion(
        app_rows, deletion_plan, EXPORT_CATALOG, as_of
    )
    warehouse.commit(
        {"app_rows": remaining_df, EFFECTS: union_all(effects)}, verify=verify
    )


def delete_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete inactive companies and list cleared references and deleted rows with cascade depth."""
    warehouse = Warehouse(spark, data_dir)
    run_deletion(warehouse, "companies", as_of=AS_OF)
    cleared_column = "if(effect = 'cleared', column_name, NULL) AS column_name"
    return warehouse.read(EFFECTS).selectExpr(
        "row_no", "table_name", "id", "effect", cleared_column, "depth"
    )


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete marked users and list deleted rows and cleared references.

    Content authored by those users is retained.
    """
    warehouse = Warehouse(spark, data_dir)
    run_deletion(warehouse, "users", as_of=AS_OF)
    return warehouse.read(EFFECTS).selectExpr(
        "row_no", "table_name", "effect", "column_name", "target_id AS erased_user_id"
    )


def run_audit_clearing(warehouse: Warehouse) -> None:
    """Nullify audit event references to marked users and companies and their dependent rows.

    Run this before :func:`run_deletion`, while the marked rows are still in the export. Events are
    deduplicated but otherwise retained. ``audit_clearing_report`` counts cleared values per event.
    """
    app_rows, events = warehouse.read_all("app_rows", "log_events")
    catalog = EXPORT_CATALOG.only(
        {
            "users": [],
            "companies": [],
            "workspaces": ["company_id"],
            "projects": ["workspace_id"],
        }
    )
    deleted_df = cascade.plan_deletion(
        app_rows, catalog, _deletion_conditions(*DOOMED_STATUS)
    ).deleted
    cleared_df, counts = cascade.clear_references(
        events, SERVICE_CATALOG["log_events"], deleted_df
    )
    warehouse.commit({"log_events": cleared_df, "audit_clearing_report": counts})


def clear_audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run audit clearing and return each event's foreign keys and the number set to null."""
    warehouse = Warehouse(spark, data_dir)
    run_audit_clearing(warehouse)
    events, counts = warehouse.read_all("log_events", "audit_clearing_report")
    references = events.select(
        "id", "actor_user_id", "company_id", "workspace_id", "project_id"
    )
    return references.join(counts, "id", "left").fillna(0, ["cleared"])
