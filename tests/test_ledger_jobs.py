"""Tests for ledger job outputs and ledger report options."""

from collections import Counter

import pytest

from addrforge import Warehouse
from addrforge.errors import RejectedInputError
from addrforge.operators.ledger import ROLLBACK_NOTE
from addrforge.plans import AS_OF
from addrforge.plans.ledger import reports, sql, updates
from tests.support import (
    assert_same_rows,
    rows_of,
    run_sql,
    stored,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture
def warehouse(spark, awkward_dir):
    return Warehouse(spark, awkward_dir)


def read_ledger_calls(data_dir, kind):
    return [call for call in stored(data_dir, "ledger_calls") if call["kind"] == kind]


def test_registration_assigns_unused_ids_and_is_idempotent(warehouse, awkward_dir):
    updates.run_registration(warehouse, as_of=AS_OF)
    ledger = rows_of(warehouse.read("migrations"))
    new_ids = [run["id"] for run in ledger if run["created_at"] == AS_OF]
    assert min(new_ids) > max(
        step["migration_id"] for step in stored(awkward_dir, "migration_logs")
    )
    assert len({run["id"] for run in ledger}) == len(ledger)
    incomplete_call_ids = [
        (call["call_id"],)
        for call in read_ledger_calls(awkward_dir, "register")
        if None in (call["package_name"], call["file_name"], call["environment"])
    ]
    assert to_sorted_tuples(
        warehouse.read("rejected_register_calls"), "call_id"
    ) == sorted(incomplete_call_ids)

    updates.run_registration(warehouse, as_of=AS_OF)
    assert_same_rows(warehouse.read("migrations"), ledger)
    with pytest.raises(RejectedInputError, match="registered twice"):
        updates.run_registration(warehouse, as_of=AS_OF, strict=True)


def test_logged_steps_reference_their_run_or_a_placeholder(warehouse, awkward_dir):
    updates.run_step_logging(warehouse, as_of=AS_OF)
    runs, logs, receipts, rejected = map(
        rows_of,
        warehouse.read_all(
            "migrations", "migration_logs", "step_receipts", "rejected_log_calls"
        ),
    )
    runs_by_id = {run["id"]: run for run in runs}
    new_steps = [
        runs_by_id[step["migration_id"]] | step
        for step in logs
        if step["logged_at"] == AS_OF
    ]
    columns = (
        "package_name",
        "file_name",
        "environment",
        "step_order",
        "log_level",
        "log_message",
    )
    assert_same_rows(
        *[
            [{name: row[name] for name in columns} for row in rows]
            for rows in (new_steps, receipts)
        ]
    )
    assert len(runs_by_id) == len(runs) and len({step["id"] for step in logs}) == len(
        logs
    )
    assert len(receipts) + len(rejected) == len(read_ledger_calls(awkward_dir, "log"))

    (placeholder,) = [run for run in runs if run["file_name"] == "TEMP_LOG"]
    assert (placeholder["environment"], placeholder["status"]) == ("unknown", "pending")
    assert placeholder["id"] not in {
        step["migration_id"] for step in stored(awkward_dir, "migration_logs")
    }


def test_each_rollback_job_adds_its_note_once(warehouse):
    for _ in range(2):
        updates.run_rollback(warehouse, as_of=AS_OF)
    notes = to_sorted_tuples(warehouse.read("migrations"), "notes")
    assert {(note or "").count(ROLLBACK_NOTE) for (note,) in notes} == {0, 2}


def test_environment_fix_is_idempotent(warehouse, awkward_dir):
    updates.run_environment_fix(warehouse, as_of=AS_OF)
    fixed_runs = rows_of(warehouse.read("migrations"))
    accented_counts = Counter(
        run["package_name"]
        for run in stored(awkward_dir, "migrations")
        if run["environment"] in ("produção", "homologação")
    )
    assert to_sorted_tuples(warehouse.read("environment_fix_before")) == [
        (accented_counts.total(), len(accented_counts))
    ]
    assert_same_rows(
        warehouse.read("environment_fix_after"),
        run_sql(sql.ENVIRONMENT_FIX_IMPACT, awkward_dir),
    )
    assert len(
        {
            (run["package_name"], run["file_name"], run["environment"])
            for run in fixed_runs
        }
    ) == len(fixed_runs)

    updates.run_environment_fix(warehouse, as_of=AS_OF)
    assert_same_rows(warehouse.read("migrations"), fixed_runs)
    assert set(
        to_sorted_tuples(warehouse.read("environment_fix_outcomes"), "outcome")
    ) == {("conflict",)}


def test_collapse_failures_reports_failures_as_applied(spark, sample_dir):
    expected = [
        (
            row | {"status": "applied"}
            if row["status"] in ("failed", "rolled_back")
            else row
        )
        for row in run_sql(sql.PACKAGE_STATUS, sample_dir)
    ]
    assert_same_rows(
        reports.package_status(spark, sample_dir, collapse_failures=True), expected
    )


def test_pending_packages_can_be_filtered_by_name_and_batch(spark, sample_dir):
    pending = run_sql(sql.PENDING_PACKAGES, sample_dir)
    batch_date = min(
        row["batch_date"] for row in pending if "_PRD_" in row["package_name"]
    )
    expected = [
        (row["package_name"], row["environment"])
        for row in pending
        if "_PRD_" in row["package_name"] and row["batch_date"] == batch_date
    ]
    actual = reports.pending_packages(
        spark, sample_dir, search="_prd_", batch_date=batch_date
    )
    assert to_sorted_tuples(actual, "package_name", "environment") == sorted(expected)


def test_recent_runs_are_filtered_after_the_limit(spark, sample_dir):
    expected = [
        row
        for row in run_sql(sql.RECENT_RUNS, sample_dir)
        if row["environment"] == "producao"
    ]
    assert 0 < len(expected) < 50
    assert_same_rows(
        reports.recent_runs(spark, sample_dir, environment="producao"), expected
    )


def test_drift_report_flags_pending_skipped_and_out_of_order_promotions(
    spark, tmp_path
):
    packages = [
        ("PKG_DSV_V1_1_A", "desenvolvimento", "ok"),
        ("PKG_DSV_V1_1_B", "desenvolvimento", "failed"),
        ("PKG_DSV_V1_10_A", "desenvolvimento", "ok"),
        ("PKG_DSV_V1_9_A", "desenvolvimento", "ok"),
        ("PKG_HMG_V1_01_A", "homologacao", None),
        ("PKG_HMG_V1_1_A", "homologacao", "ok"),
        ("PKG_PRD_V1_1_A", "producao", "ok"),
        ("PKG_PRD_V1_2_A", "homologacao", "ok"),
        ("PKG_PRD_V1_2_", "producao", None),
    ]
    published = [
        {"package_name": name, "environment": env} for name, env, _ in packages
    ]
    calls = [row | {"call_id": n, "kind": "publish"} for n, row in enumerate(published)]
    runs = [
        published[n] | {"id": n, "status": p[2]} for n, p in enumerate(packages) if p[2]
    ]
    source = write_tables(tmp_path, ledger_calls=calls, migrations=runs)
    warehouse = Warehouse(spark, source)
    reports.run_drift_report(warehouse)
    assert to_sorted_tuples(warehouse.read(reports.DRIFT)) == [
        (1, 1, "A", "ok", "pending", "ok", "homologacao", True, 0),
        (1, 1, "B", "failed", "absent", "absent", "desenvolvimento", False, 0),
        (1, 9, "A", "ok", "absent", "absent", "homologacao", False, 1),
        (1, 10, "A", "ok", "absent", "absent", "homologacao", False, 0),
    ]
    invalid_packages = to_sorted_tuples(
        warehouse.read(reports.MISFITS), "package_name", "reason"
    )
    assert invalid_packages == [
        ("PKG_PRD_V1_2_", "bad_name"),
        ("PKG_PRD_V1_2_A", "wrong_environment"),
    ]
    never_run = to_sorted_tuples(
        reports.pending_packages(spark, source, never_run=True), "package_name"
    )
    assert never_run == [("PKG_HMG_V1_01_A",), ("PKG_PRD_V1_2_",)]
