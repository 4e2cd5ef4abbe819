"""Reports on the staged postal rows and on the postal code table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from addrforge.operators import postal
from addrforge.operators.checks import reconcile_row_counts
from addrforge.sources.warehouse import Warehouse, read_tables

ACCEPTED = "postal_rows_accepted"
QUARANTINED = "postal_rows_quarantined"


def clean_postal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active staged rows that have an integer city code, with normalized fields."""
    return postal.clean_rows(*read_tables(spark, data_dir, "postal_rows"))


def run_row_triage(warehouse: Warehouse) -> None:
    """Split ``postal_rows`` into ``postal_rows_accepted`` and ``postal_rows_quarantined``.

    Nothing is committed unless the output row counts sum to the input row count.
    """
    staged, cities = warehouse.read_all("postal_rows", "cities")
    base_columns = [*staged.columns, "code", "city_id"]
    changes = warehouse.write_split(
        postal.with_skip_reason(staged, cities),
        when(isnull("reason"), ACCEPTED).otherwise(QUARANTINED),
        {
            ACCEPTED: base_columns,
            QUARANTINED: [*base_columns, "reason", "winner_row_no"],
        },
    )

    def verify_row_counts(snapshot: Warehouse) -> None:
        # Row counts come from the Parquet footers, so no column data is scanned.
        reconcile_row_counts(staged.count(), snapshot.rows_written(*changes))

    warehouse.commit(changes, verify=verify_row_counts)


def quarantine_postal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows a load would skip, with the reason and the row applied for their code."""
    warehouse = Warehouse(spark, data_dir)
    run_row_triage(warehouse)
    return warehouse.read(QUARANTINED).selectExpr(
        "row_no", "file_path", "code AS cep", "reason", "winner_row_no"
    )


def postal_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes staged rows would make to postal codes, with old and new values."""
    tables = read_tables(spark, data_dir, "postal_rows", "cities", "postal_codes")
    return postal.change_feed(*tables)


def postal_code_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each postal code across all deliveries."""
    return postal.version_history(*read_tables(spark, data_dir, "postal_rows"))


def conflicting_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes delivered for multiple cities, where last-write-wins may pick the wrong city."""
    return postal.find_city_conflicts(*read_tables(spark, data_dir, "postal_rows"))


def retired_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored codes that are inactive or missing in the source. Loads never delete them."""
    return postal.find_retired_codes(
        *read_tables(spark, data_dir, "postal_codes", "postal_rows")
    )


def postal_coverage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct cities, cities covered by staged rows and their postal codes per state."""
    tables = read_tables(spark, data_dir, "postal_rows", "cities", "states")
    return postal.coverage_by_state(*tables)


def postal_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the postal code table into code ranges per city for compact lookups."""
    return postal.build_code_ranges(*read_tables(spark, data_dir, "postal_codes"))


def canonical_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of canonical neighbourhood names from the free text on postal codes."""
    return postal.neighborhoods(*read_tables(spark, data_dir, "postal_codes"))


def approx_postal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct codes and streets per state folder and overall, as a quick volume check."""
    return postal.approximate_counts(*read_tables(spark, data_dir, "postal_rows"))
