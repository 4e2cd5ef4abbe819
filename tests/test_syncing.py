"""Tests that replica sync sends only changes, in dependency order, exactly once across restarts."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import struct

from addrforge import Warehouse
from addrforge.errors import VerificationError
from addrforge.operators.differences import find_changed_ranges, diff_rows
from addrforge.plans import AS_OF, publishing, syncing
from addrforge.sources import jdbc
from tests.support import (
    assert_same_rows,
    crash_at_commit,
    frame,
    rows_of,
    stored,
    table,
    to_sorted_tuples,
    write_tables,
)

CITY = "id name parent_city_id updated_at"
STREET = "id city_id name"
POSTAL_CODE_COLUMNS = "cep city_id street_id neighborhood_name"
BEFORE = {
    "cities": table(
        CITY, (1, "stays"), (2, "goes"), (3, "goes too", 2), (4, "moves", 3)
    ),
    "streets": table(STREET, (10, 2, "goes"), (11, 2, "moves")),
    "postal_codes": table(
        POSTAL_CODE_COLUMNS,
        ("01", 2, 10),
        ("02", 1, None, ""),
        ("03", 3, 10),
        ("04", 1),
    ),
}
AFTER = {
    "cities": table(
        CITY, (1, "stays", None, AS_OF), (4, "moves", 5), (5, "new", 6), (6, "seat")
    ),
    "streets": table(STREET, (11, 5, "moves"), (12, 6, "new")),
    "postal_codes": table(
        POSTAL_CODE_COLUMNS, ("01", 6, 12), ("02", 1), ("04", 1), ("05", 5, 11)
    ),
}
EXPECTED_CHANGES = [
    ("cities", "2", "delete", None),
    ("cities", "3", "delete", None),
    ("cities", "4", "update", "parent_city_id"),
    ("cities", "5", "insert", None),
    ("cities", "6", "insert", None),
    ("postal_codes", "01", "update", "city_id,street_id"),
    ("postal_codes", "02", "update", "neighborhood_name"),
    ("postal_codes", "03", "delete", None),
    ("postal_codes", "05", "insert", None),
    ("streets", "10", "delete", None),
    ("streets", "11", "update", "city_id"),
    ("streets", "12", "insert", None),
]
FOREIGN_KEYS = [
    ("cities", "parent_city_id", "cities"),
    ("streets", "city_id", "cities"),
    ("postal_codes", "city_id", "cities"),
    ("postal_codes", "street_id", "streets"),
]


def publish_then_modify(spark, tmp_path, target):
    initial_warehouse = Warehouse(spark, write_tables(tmp_path / "before", **BEFORE))
    publishing.publish_tables(initial_warehouse, target, list(BEFORE))
    return Warehouse(spark, write_tables(tmp_path / "after", **AFTER))


def read_last_synced_changes(spark, target):
    changes_df = syncing.last_sent_rows(spark, target)
    return to_sorted_tuples(
        changes_df, "table_name", "row_key", "change", "changed_columns"
    )


def test_single_changed_row_yields_single_changed_range(spark):
    source_df = spark.range(50_000).selectExpr(
        "id", "string(id) AS a", "string(NULL) AS b"
    )
    replica_df = source_df.selectExpr(
        "id", "if(id = 31234, b, a) AS a", "if(id = 31234, a, b) AS b"
    )
    assert to_sorted_tuples(
        find_changed_ranges(source_df, replica_df, "id", struct("a", "b"))
    ) == [("31",)]
    assert to_sorted_tuples(diff_rows(source_df, replica_df)) == [
        (31234, "31234", None, "update", "a,b")
    ]


def test_diff_handles_duplicate_keys_null_keys_and_schema_drift(spark, scattered):
    timestamp = datetime(2026, 1, 1, microsecond=1)
    source_rows = [
        (1, timestamp, None),
        (2, timestamp, None),
        (3, None, None),
        (4000, timestamp, None),
        (5, None, ""),
    ]
    replica_rows = [
        (1, timestamp, 0),
        (2, timestamp, 0),
        (2, timestamp, 0),
        (2, timestamp, 0),
        (None, None, 0),
        (-7, None, 0),
    ]
    replica_rows += [(4000, timestamp.replace(microsecond=2), 0), (5, None, 0)]
    diff_df = diff_rows(
        frame(spark, source_rows, "id bigint, at timestamp_ntz, note string"),
        frame(spark, replica_rows, "id int, at timestamp_ntz, own int"),
    )
    assert to_sorted_tuples(diff_df, "id", "change", "changed_columns") == [
        (None, "delete", None),
        (-7, "delete", None),
        (2, "update", ""),
        (3, "insert", None),
        (5, "update", "note"),
        (4000, "update", "at"),
    ]


def test_row_by_row_database_sync_respects_foreign_keys_and_resumes(
    spark, tmp_path, database
):
    target = replace(database, name="{table}")
    warehouse = publish_then_modify(spark, tmp_path, target)
    with jdbc.statement_on(spark, target) as statement:
        for child, column, parent in FOREIGN_KEYS:
            constraint = f'FOREIGN KEY ("{column}") REFERENCES {parent}'
            statement.execute(f"ALTER TABLE {child} ADD {constraint}")

    assert not syncing.run_sync(warehouse, target, batch_size=1, max_commits=4)
    sync_log_df = jdbc.read_table(spark, target.named_for(syncing.SENT_ROWS), "sync_no")
    assert to_sorted_tuples(sync_log_df, "row_key") == [("11",), ("4",), ("5",), ("6",)]
    assert syncing.run_sync(warehouse, target, batch_size=1)
    assert read_last_synced_changes(spark, target) == EXPECTED_CHANGES
    assert (
        syncing.run_sync(warehouse, target)
        and read_last_synced_changes(spark, target) == []
    )


def test_failed_commit_rolls_back_and_reverted_changes_fail_verification(
    spark, tmp_path, database
):
    target = replace(database, name="{table}")
    warehouse = publish_then_modify(spark, tmp_path, target)
    with jdbc.statement_on(spark, target) as statement:
        statement.execute(
            'ALTER TABLE streets ADD CONSTRAINT refusal CHECK ("id" <> 12)'
        )
        with pytest.raises(Exception, match="REFUSAL"):
            syncing.run_sync(warehouse, target)
        streets_df = publishing.read_published(spark, target, "streets")
        assert to_sorted_tuples(streets_df, "id", "city_id") == [(10, 2), (11, 2)]
        sync_log_df = jdbc.read_table(
            spark, target.named_for(syncing.SENT_ROWS), "sync_no"
        )
        assert to_sorted_tuples(sync_log_df, "table_name") == [("cities",)] * 3

        statement.execute("ALTER TABLE streets DROP CONSTRAINT refusal")
        revert_sql = 'UPDATE cities SET "parent_city_id" = NULL'
        statement.execute(
            f"CREATE TRIGGER meddling AFTER DELETE ON streets {revert_sql}"
        )
    with pytest.raises(VerificationError, match="2 rows of cities"):
        syncing.run_sync(warehouse, target)


def test_directory_sync_resumes_after_crash_and_commit_limit(spark, tmp_path):
    target = str(tmp_path / "target")
    warehouse = publish_then_modify(spark, tmp_path, target)
    with crash_at_commit(2, after_publishing=True):
        syncing.run_sync(warehouse, target)
    assert not syncing.run_sync(warehouse, target, max_commits=1)
    assert Warehouse(spark, target).read("cities").count() == 6
    assert (
        syncing.run_sync(warehouse, target)
        and read_last_synced_changes(spark, target) == EXPECTED_CHANGES
    )

    dirs_before = Warehouse(spark, target).folders("postal_codes")
    assert (
        syncing.run_sync(warehouse, target)
        and read_last_synced_changes(spark, target) == []
    )
    assert Warehouse(spark, target).folders("postal_codes") == dirs_before


def test_sync_address_changes_reports_exact_target_diff(spark, small_dir, tmp_path):
    changes_df = syncing.sync_address_changes(spark, small_dir, str(tmp_path))
    expected = []
    for table_name, key_column in syncing.KEYS.items():
        old_by_key = {row[key_column]: row for row in stored(small_dir, table_name)}
        new_by_key = {
            row[key_column]: row
            for row in rows_of(Warehouse(spark, str(tmp_path)).read(table_name))
        }
        for row_key in old_by_key.keys() | new_by_key.keys():
            before, after = old_by_key.get(row_key, {}), new_by_key.get(row_key, {})
            changed_columns = sorted(
                c for c in after if c != "updated_at" and after[c] != before.get(c)
            )
            change = "update" if before and after else "insert" if after else "delete"
            if changed_columns or change == "delete":
                columns_csv = ",".join(changed_columns) if change == "update" else None
                values = [
                    table_name,
                    str(row_key),
                    change,
                    columns_csv,
                    *map(after.get, changes_df.columns[4:]),
                ]
                expected.append(dict(zip(changes_df.columns, values, strict=True)))
    assert {row["change"] for row in expected} == {"insert", "update", "delete"}
    assert_same_rows(changes_df, expected)
