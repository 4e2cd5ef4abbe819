"""Build per-company extracts of the service's data, for handover or as a backup before deletion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from addrforge.catalog.model import Catalog
from addrforge.catalog.tables import EXPORT_CATALOG, ADDITIONAL_EXPORT_CATALOG
from addrforge.operators import ownership, records
from addrforge.operators.checks import reconcile_row_counts
from addrforge.operators.merge import union_all
from addrforge.sources.literals import create_literal_df
from addrforge.sources.scratch import stage
from addrforge.sources.warehouse import Partitions, Warehouse

EXTRACTS = "company_extracts"
QUARANTINE = "company_extract_quarantine"
OUTCOMES = "company_extract_outcomes"

_EXPORTS = {"app_rows": EXPORT_CATALOG, "more_app_rows": ADDITIONAL_EXPORT_CATALOG}
_EXPORT_COLUMNS = ["row_no", "table_name", "id", "doc"]


def run_company_export(warehouse: Warehouse) -> None:
    """Write the exported rows that belong to exactly one company to ``company_extracts``.

    The table is range-partitioned by company, so reading one company scans only its files. Rows
    with multiple owners, orphans and malformed rows go to ``company_extract_quarantine``. Shared
    rows that no company can own, such as users, are skipped. The commit is aborted unless the
    extracted, quarantined and shared row counts sum to the input count.
    """
    export_df = union_all(
        warehouse.read(name)
        .select(*_EXPORT_COLUMNS)
        .filter(col("table_name").isin(tables.names))
        for name, tables in _EXPORTS.items()
    )
    catalog = Catalog(table for tables in _EXPORTS.values() for table in tables)
    classified_df = ownership.with_owners(
        records.parse_export(export_df, catalog), catalog, "companies"
    )
    # Materialize the ownership join once for all three output tables, without the parsed fields.
    classified_df = stage(
        classified_df.drop("fields").withColumnRenamed("owner", "company_id")
    )
    owned_df = classified_df.filter("outcome = 'owned'").select(
        *_EXPORT_COLUMNS, "company_id"
    )
    quarantined_df = classified_df.filter("outcome NOT IN ('owned', 'shared')")
    well_formed_df = classified_df.filter("outcome != 'broken'")
    observation = Observation()
    outcomes = well_formed_df.select(*ownership.ROW, "outcome", "company_id", "owners")

    def verify(pending: Warehouse) -> None:
        row_counts = pending.rows_written(EXTRACTS, QUARANTINE) | observation.get
        reconcile_row_counts(export_df.count(), row_counts)

    tables = {
        EXTRACTS: Partitions(owned_df, ["company_id"]),
        QUARANTINE: quarantined_df.selectExpr(*_EXPORT_COLUMNS, "outcome AS reason"),
        OUTCOMES: outcomes.observe(
            observation, expr("count_if(outcome = 'shared') AS shared")
        ),
    }
    warehouse.commit(tables, verify=verify)


def company_extract(warehouse: Warehouse, company_id: str) -> DataFrame:
    """Return one company's rows in their original export format."""
    key_df = create_literal_df(
        warehouse.spark, [{"company_id": company_id}], "company_id string"
    )
    partition_df = warehouse.partitions(EXTRACTS, key_df).rows
    return partition_df.filter(col("company_id") == company_id).select(*_EXPORT_COLUMNS)


def export_company_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the company export and return each row's owning company or reason for exclusion."""
    warehouse = Warehouse(spark, data_dir)
    run_company_export(warehouse)
    return warehouse.read(OUTCOMES)
