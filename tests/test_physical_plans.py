"""Regression tests for physical plan properties that matter at scale and are easy to break."""

import re

import pytest

from addrforge.catalog.tables import SERVICE_CATALOG
from addrforge.operators.cascade import clear_references
from addrforge.plans.faces import reports as map_reports
from addrforge.plans.ledger import reports as ledger_reports
from addrforge.plans.postal import reports as postal_reports
from addrforge.plans.service import access, quality
from addrforge.plans.streets import names
from addrforge.sources.postal_files import list_postal_files, scan_lines
from addrforge.sources.warehouse import read_tables
from tests.support import (
    get_final_plan,
    count_shuffled_rows,
    to_sorted_tuples,
    write_tree,
)


@pytest.fixture
def plan_of(spark, small_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    return lambda query: get_final_plan(query(spark, small_dir))


@pytest.mark.parametrize(
    "query",
    [
        postal_reports.clean_postal_rows,
        names.split_street_types,
        map_reports.check_geometries,
        quality.check_columns,
        quality.check_row_rules,
        ledger_reports.recent_runs,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|Python", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        postal_reports.postal_change_feed,
        postal_reports.conflicting_postal_codes,
        ledger_reports.package_status,
    ],
)
def test_latest_row_per_key_uses_partial_aggregation(plan_of, query):
    plan = plan_of(query)
    assert "partial_max" in plan and "Window" not in plan


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        (map_reports.street_lengths, "EqualTo(layer_key,", "properties"),
        (map_reports.street_face_coverage, "EqualTo(layer_key,", "geom"),
        (access.check_permissions, "EqualTo(table_name,user_roles)", "message"),
        (ledger_reports.status_by_environment, "EqualTo(kind,publish)", "notes"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    plan_of, query, pushed, unread
):
    plan = plan_of(query)
    assert pushed in plan
    assert not re.search(f"ReadSchema: .*{unread}", plan)


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (postal_reports.approx_postal_counts, 1),
        (postal_reports.retired_postal_codes, 2),
    ],
)
def test_staging_table_has_no_redundant_scans(plan_of, query, scans):
    assert plan_of(query).count("postal_rows.parquet") == scans


def test_column_check_scans_export_once(plan_of):
    assert plan_of(quality.check_columns).count("app_rows.parquet") == 1


def test_clear_references_shuffles_full_audit_rows_once(spark, small_dir, scattered):
    (events_df,) = read_tables(spark, small_dir, "log_events")
    deleted_df = events_df.selectExpr("'users' AS table_name", "actor_user_id AS id")
    cleared_df = clear_references(events_df, SERVICE_CATALOG["log_events"], deleted_df)[
        0
    ]
    # The deduplication aggregate names its columns "first". No other shuffle includes messages.
    assert 0 < count_shuffled_rows(cleared_df, "first") <= events_df.count()
    assert count_shuffled_rows(cleared_df, "message") == 0


def test_scan_skips_unselected_states_and_reports_missing_file_path(spark, tmp_path):
    root = write_tree(
        tmp_path, {"postal/AA/cepaberto.csv": b"1", "postal/BB/cepaberto.csv": b"2"}
    )
    selected_files = list_postal_files(spark, root, ["AA"])
    all_files = list_postal_files(spark, root)
    (tmp_path / "postal/BB/cepaberto.csv").unlink()
    assert to_sorted_tuples(scan_lines(selected_files), "cep") == [("1",)]
    with pytest.raises(Exception, match="BB/cepaberto.csv"):
        scan_lines(all_files).collect()
