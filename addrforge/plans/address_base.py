"""End-to-end geography load from raw files to all tables, plus post-load validation."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from addrforge.catalog.tables import EXPORT_CATALOG
from addrforge.operators import checks, integrity
from addrforge.operators.checks import RowCountExpectation
from addrforge.operators.joins import lookup_join
from addrforge.operators.records import exported_table
from addrforge.plans import AS_OF
from addrforge.plans.cities.backfill import run_backfill
from addrforge.plans.cities.seed import run_seed, seed_expectations
from addrforge.plans.faces.load import run_face_load
from addrforge.plans.postal.load import commit_postal_codes, files_to_load, stage_lines
from addrforge.plans.streets.load import commit_streets
from addrforge.sources.delivery import packed_delivery_path
from addrforge.sources.registry_files import EXPECTED_MUNICIPALITIES, read_registry
from addrforge.sources.warehouse import Warehouse, read_tables

log = logging.getLogger(__name__)

TABLES = ("states", "cities", "streets", "postal_codes", "cartography_features")
KEY_REPORT = "address_base_keys"

UNIQUE_KEYS = (
    ("states", ["id"]),
    ("states", ["uf"]),
    ("cities", ["id"]),
    ("cities", ["state_id", "name"]),
    ("cities", ["external_code"]),
    ("cities", ["ibge_municipality_code"]),
    ("streets", ["id"]),
    ("streets", ["city_id", "street_type", "name"]),
    ("postal_codes", ["cep"]),
    ("cartography_features", ["id"]),
)

_PROGRESS_NAME = "address_base"


def _validate_keys(warehouse: Warehouse) -> None:
    """Report duplicate keys without failing, since they may predate this load."""
    tables = dict(zip(TABLES, warehouse.read_all(*TABLES), strict=True))
    key_checks = {
        f"{name}({','.join(key)})": (tables[name], key) for name, key in UNIQUE_KEYS
    }
    warehouse.commit({KEY_REPORT: checks.find_duplicate_keys_by_table(key_checks)})
    if not warehouse.read(KEY_REPORT).isEmpty():
        log.warning("some unique keys are repeated; see the table %s", KEY_REPORT)


def run_address_base(
    warehouse: Warehouse,
    root: str,
    *,
    as_of: datetime,
    brazilian_states: bool = False,
    stop_after: str | None = None,
) -> None:
    """Run the seed, backfill, postal, streets, faces and validate stages on a delivery.

    Each stage writes its output and records its completion in a single commit. Rerunning with the
    same warehouse and root resumes an incomplete build from its first unfinished stage, whether it
    crashed or was stopped by ``stop_after``. Duplicate keys are reported in ``address_base_keys``.
    """

    @cache
    def get_postal_lines() -> DataFrame:
        return stage_lines(
            files_to_load(warehouse.spark, root), warehouse.read("cities")
        )

    stages: dict[str, Callable[[], object]] = {
        "seed": lambda: run_seed(
            warehouse, root, as_of=as_of, brazilian_states=brazilian_states
        ),
        "backfill": lambda: run_backfill(warehouse, root, as_of=as_of),
        "postal": lambda: commit_postal_codes(warehouse, get_postal_lines(), as_of),
        "streets": lambda: commit_streets(warehouse, get_postal_lines(), as_of),
        "faces": lambda: run_face_load(warehouse, root),
        "validate": lambda: _validate_keys(warehouse),
    }
    stage_names = list(stages)
    if stop_after not in (None, *stage_names):
        raise ValueError(
            f"there is no stage {stop_after}; the stages are {stage_names}"
        )
    progress = warehouse.progress.get(_PROGRESS_NAME, {})
    should_resume = progress.get("root") == root and progress["finished"] != stage_names
    start_index = len(progress["finished"]) if should_resume else 0
    for index in range(
        start_index, stage_names.index(stop_after or stage_names[-1]) + 1
    ):
        log.info("address base: %s", stage_names[index])
        with warehouse.recording(
            {_PROGRESS_NAME: {"root": root, "finished": stage_names[: index + 1]}}
        ):
            stages[stage_names[index]]()


def build_address_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load and return city, street, postal code and face counts per state."""
    warehouse = Warehouse(spark, data_dir)
    run_address_base(warehouse, packed_delivery_path(data_dir), as_of=AS_OF)
    return integrity.state_summary(*warehouse.read_all(*TABLES))


def validation_scorecard(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the post-load check results and the number passed. Failed checks do not raise."""
    states, cities, app_rows, runs, logs = read_tables(
        spark, data_dir, "states", "cities", "app_rows", "migrations", "migration_logs"
    )
    entries = read_registry(spark, root or packed_delivery_path(data_dir)).entries
    matched_logs = lookup_join(
        logs, runs.selectExpr("id AS migration_id"), "migration_id", "left_semi"
    )
    return checks.evaluate_expectations(
        [
            *seed_expectations(states, cities),
            RowCountExpectation(
                "coded_cities", cities.filter("ibge_municipality_code IS NOT NULL"), 1
            ),
            RowCountExpectation(
                "municipalities", entries, at_least=EXPECTED_MUNICIPALITIES
            ),
            RowCountExpectation(
                "roles", exported_table(app_rows, EXPORT_CATALOG["roles"]), at_least=4
            ),
            RowCountExpectation("logs", matched_logs, at_least=1),
        ]
    )
