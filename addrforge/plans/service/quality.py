"""Data quality checks that find rows violating the declared constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from addrforge.catalog.model import Catalog
from addrforge.catalog.tables import (
    EXPORT_CATALOG,
    ADDITIONAL_EXPORT_CATALOG,
    SERVICE_CATALOG,
    TYPED_TABLES,
)
from addrforge.operators import constraints, records
from addrforge.operators.entities import entity_clusters
from addrforge.operators.merge import union_all
from addrforge.sources.scratch import checkpoint
from addrforge.sources.warehouse import Warehouse, read_tables


def _exported(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_export(
        *read_tables(spark, data_dir, "app_rows"), EXPORT_CATALOG
    )


def _read_records_with_events(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> tuple[DataFrame, Catalog]:
    """Return export records unioned with the given audit event fields, and a combined catalog."""
    table = SERVICE_CATALOG["log_events"].only(fields)
    events = records.from_typed(*read_tables(spark, data_dir, table.name), table)
    export_df = records.with_row_key(_exported(spark, data_dir))
    return export_df.unionByName(events), Catalog([*EXPORT_CATALOG, table])


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed export rows, missing required values, oversized strings and type errors."""
    violations = constraints.column_violations(
        _exported(spark, data_dir), EXPORT_CATALOG
    )
    return violations.select("row_no", "column_name", "table_name", "rule")


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blank names, invalid emails and slugs, self-references and invalid document types."""
    violations = constraints.rule_violations(_exported(spark, data_dir), EXPORT_CATALOG)
    return violations.select("row_no", "column_name", "table_name", "rule")


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export values and audit event severities that are not among the allowed values."""
    violations = constraints.domain_violations(
        *_read_records_with_events(spark, data_dir, ["severity"])
    )
    return violations.select("table_name", "row_key", "column_name", "value").distinct()


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exported rows sharing a primary key or a single, composite or conditional unique key."""
    return constraints.unique_key_violations(
        _exported(spark, data_dir), EXPORT_CATALOG
    ).selectExpr(
        "row_no", "key_name", "table_name", "sharing_rows", "first_row AS first_row_no"
    )


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the export and audit events that have no parent row."""
    foreign_keys = [
        field.name for field in SERVICE_CATALOG["log_events"].fields if field.target
    ]
    orphans = constraints.find_orphan_references(
        *_read_records_with_events(spark, data_dir, foreign_keys)
    )
    report = orphans.selectExpr(
        "table_name", "row_key", "column_name", "target_id AS missing_id"
    )
    return report.distinct()


def run_schema_audit(warehouse: Warehouse, catalog: Catalog = SERVICE_CATALOG) -> None:
    """Check every constraint of every table in the catalog, and write ``schema_violations``.

    Each table's rows come from ``app_rows``, from ``more_app_rows`` if that export covers the
    table, and from the typed warehouse table for audit events and the ledger. Unique and foreign
    keys are checked across all three sources. ``row_key`` is the export row number or the typed
    row's id. The exports are numbered independently, so ``more_app_rows`` uses ``more:<number>``.
    """
    more_app_rows = warehouse.read("more_app_rows").filter(
        col("table_name").isin(ADDITIONAL_EXPORT_CATALOG.names)
    )
    export_df, additional_df = (
        records.with_row_key(records.parse_export(df, catalog))
        for df in (warehouse.read("app_rows"), more_app_rows)
    )
    additional_df = additional_df.withColumn("row_key", concat(lit("more:"), "row_key"))
    typed_dfs = [
        records.from_typed(warehouse.read(t.name), t)
        for t in catalog
        if t.name in TYPED_TABLES
    ]
    all_records = checkpoint(union_all([export_df, additional_df, *typed_dfs]))
    warehouse.commit(
        {"schema_violations": constraints.all_violations(all_records, catalog)}
    )


def enforce_full_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all 29 tables and return each violation's table, row, column, rule and value."""
    warehouse = Warehouse(spark, data_dir)
    run_schema_audit(warehouse)
    return warehouse.read("schema_violations")


def entity_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related story entities into connected components, which may span projects."""
    return entity_clusters(*read_tables(spark, data_dir, "app_rows"))
