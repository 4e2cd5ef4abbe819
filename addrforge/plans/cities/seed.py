"""Seed the state and city tables from text files."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from addrforge.operators import checks, cities, merge
from addrforge.operators.city_repair import RepairResult, repair_references
from addrforge.operators.joins import lookup_join
from addrforge.plans import AS_OF
from addrforge.plans.ledger.updates import build_job_run_changes
from addrforge.sources import line_files
from addrforge.sources.delivery import packed_delivery_path
from addrforge.sources.literals import create_literal_df
from addrforge.sources.scratch import checkpoint
from addrforge.sources.warehouse import Change, Warehouse

log = logging.getLogger(__name__)

# Minimum row counts for a complete seed.
EXPECTED_STATES = 27
EXPECTED_CITIES = 10_000

SEED_PACKAGE = "geography_seed"
QUARANTINE = "seed_quarantine"
REPORT = "seed_report"
REPAIRS = "city_repairs"

_REPORT_SCHEMA = "check_name string, observed bigint, passed boolean"


def seed_expectations(
    states: DataFrame, seeded: DataFrame
) -> list[checks.RowCountExpectation]:
    """Return the row count expectations for the state and city tables after a complete seed."""
    has_code = "external_code IS NOT NULL"
    duplicate_keys = checks.find_duplicate_keys(seeded, cities.CITY_KEY)
    return [
        checks.RowCountExpectation(
            "states", states.filter(has_code), at_least=EXPECTED_STATES
        ),
        checks.RowCountExpectation(
            "cities", seeded.filter(has_code), at_least=EXPECTED_CITIES
        ),
        checks.RowCountExpectation("duplicate_cities", duplicate_keys, at_most=0),
    ]


def _validate(states: DataFrame, merged: DataFrame, seeded: DataFrame) -> list[dict]:
    """Run the seed checks and return the report rows. Failures are logged, not raised."""
    expectations = seed_expectations(states, seeded)
    row_counts = checks.count_rows(
        {"merged": merged, "seeded": seeded} | {e.name: e.rows for e in expectations}
    )
    removed_count = row_counts["merged"] - row_counts["seeded"]
    report = [
        {"check_name": "duplicates_removed", "observed": removed_count, "passed": True}
    ]
    for expectation in expectations:
        observed = row_counts[expectation.name]
        passed = expectation.is_met_by(observed)
        if not passed:
            log.warning(
                "the seed check %s failed with a count of %d",
                expectation.name,
                observed,
            )
        report.append(
            {"check_name": expectation.name, "observed": observed, "passed": passed}
        )
    return report


def run_seed(
    warehouse: Warehouse,
    root: str,
    *,
    as_of: datetime,
    brazilian_states: bool = False,
    keep_codes: bool = False,
    repair: bool = False,
    strict: bool = False,
    environment: str = "desenvolvimento",
) -> None:
    """Upsert states and cities from the files under ``root``, then deduplicate cities.

    Cities in the delivery have their official code cleared unless ``keep_codes`` is set. Malformed
    lines and lines with an unknown state go to ``seed_quarantine``; with ``strict``, malformed
    lines raise instead. ``seed_report`` holds the number of duplicates removed and the validation
    results. Failed checks log a warning but never abort the job. The run is recorded once in the
    ledger under ``environment``, with the report rows as its steps. All changes are written in a
    single commit.

    With ``brazilian_states``, no state file is required. With ``repair``, references to removed
    cities are remapped as in :func:`run_city_repair`.
    """
    spark = warehouse.spark
    if brazilian_states:
        state_lines = line_files.brazilian_state_lines(spark)
    else:
        state_lines = line_files.scan_state_lines(spark, root)
    city_lines = line_files.scan_city_lines(spark, root)
    if strict:
        line_files.raise_if_malformed(merge.union_all([state_lines, city_lines]))

    existing_states, existing_cities = warehouse.read_all("states", "cities")
    max_state_id = merge.get_max_id(
        existing_states.select("id"), existing_cities.select("state_id")
    )
    max_city_id = merge.get_max_id(
        existing_cities.select("id", "parent_city_id"),
        *[
            table.select("city_id")
            for table in warehouse.read_all("streets", "postal_codes")
        ],
    )
    states = checkpoint(
        cities.upsert_states(existing_states, state_lines, max_state_id, as_of)
    )
    city_lines = cities.resolve_states(city_lines, states)
    merged = checkpoint(
        cities.upsert_cities(
            existing_cities, city_lines, max_city_id, as_of, keep_codes
        )
    )
    seeded = checkpoint(cities.drop_duplicates(merged))

    report = _validate(states, merged, seeded)
    run_metadata = {
        "package_name": SEED_PACKAGE,
        "file_name": "states,cities",
        "environment": environment,
    }
    steps = [
        (
            "INFO" if row["passed"] else "WARNING",
            f"{row['check_name']}: {row['observed']}",
        )
        for row in report
    ]
    rejected_lines = merge.union_all([state_lines, city_lines]).filter(
        "reason IS NOT NULL"
    )
    changes = {
        "states": states,
        "cities": seeded,
        QUARANTINE: rejected_lines.select("path", "line_no", "line", "reason"),
        REPORT: create_literal_df(spark, report, _REPORT_SCHEMA),
        **build_job_run_changes(warehouse, run_metadata, steps, as_of),
    }
    if repair:
        dependent_tables = warehouse.read_all("streets", "postal_codes")
        _commit_repair(
            warehouse, repair_references(merged, *dependent_tables, as_of), changes
        )
    else:
        warehouse.commit(changes)


def seed_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seed and return the cities in known states, each with its previous id, if any."""
    warehouse = Warehouse(spark, data_dir)
    previous_cities = warehouse.read("cities")
    run_seed(warehouse, packed_delivery_path(data_dir), as_of=AS_OF)
    states = warehouse.read("states").selectExpr("id AS state_id", "uf")
    seeded = merge.with_old_id(warehouse.read("cities"), previous_cities)
    return lookup_join(seeded, states, "state_id", "inner").select(
        "uf",
        "name",
        "old_id",
        "external_code",
        "ibge_municipality_code",
        "parent_city_id",
        "updated_at",
    )


def audit_reference_lines(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Return the parsed fields or rejection reason for each line of the city and code files."""
    root = root or packed_delivery_path(data_dir)
    lines = merge.union_all(
        [
            line_files.scan_city_lines(spark, root),
            line_files.scan_code_lines(spark, root),
        ]
    )
    if strict:
        line_files.raise_if_malformed(lines)
    return lines.select("path", "line_no", "code", "name", "state_code", "reason")


def run_city_dedup(warehouse: Warehouse) -> None:
    """Deduplicate cities and list the dropped rows in ``removed_cities``. No other table changes."""
    existing_cities, streets, postal_codes = warehouse.read_all(
        "cities", "streets", "postal_codes"
    )

    def verify_unique_cities(pending_warehouse: Warehouse) -> None:
        duplicate_keys = checks.find_duplicate_keys(
            pending_warehouse.read("cities"), cities.CITY_KEY
        )
        checks.require_empty(duplicate_keys, "a city is still repeated")

    tables = {
        "cities": cities.drop_duplicates(existing_cities),
        "removed_cities": cities.summarize_dedup_impact(
            existing_cities, streets, postal_codes
        ),
    }
    warehouse.commit(tables, verify=verify_unique_cities)


def dedup_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cities and return each removed row with its surviving id and reference counts."""
    warehouse = Warehouse(spark, data_dir)
    run_city_dedup(warehouse)
    return warehouse.read("removed_cities")


def _commit_repair(
    warehouse: Warehouse, repair: RepairResult, extra_changes: dict[str, Change]
) -> None:
    def verify_references(pending_warehouse: Warehouse) -> None:
        dangling_references = repair.leftovers(
            *pending_warehouse.read_all(*repair.tables)
        )
        checks.require_empty(
            dangling_references, "a removed city or street is still referred to"
        )

    warehouse.commit(
        {**extra_changes, **repair.tables, REPAIRS: repair.effects},
        verify=verify_references,
    )


def run_city_repair(warehouse: Warehouse, *, as_of: datetime) -> None:
    """Deduplicate cities and remap their streets, postal codes and districts to the surviving ids.

    A remapped street that duplicates another street is merged with it. ``city_repairs`` lists
    every removed or updated row. The commit is aborted if a removed city or street is still
    referenced.
    """
    tables = warehouse.read_all("cities", "streets", "postal_codes")
    _commit_repair(warehouse, repair_references(*tables, as_of), {})


def repair_city_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the city repair and return every removed or updated city, street and postal code."""
    warehouse = Warehouse(spark, data_dir)
    run_city_repair(warehouse, as_of=AS_OF)
    return warehouse.read(REPAIRS)
