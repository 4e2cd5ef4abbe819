"""Tests for publishing the address tables to database and directory targets."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from addrforge import Warehouse
from addrforge.plans import publishing
from addrforge.plans.address_base import TABLES
from addrforge.plans.postal import publish
from addrforge.sources import jdbc
from tests.support import (
    assert_same_rows,
    crash_at_commit,
    get_final_plan,
    frame,
    stored,
    to_sorted_tuples,
    write_tables,
)


def test_database_publish_is_idempotent(spark, small_dir, database):
    for _ in range(2):
        published_df = publish.publish_postal_codes(
            spark, small_dir, database, batch_size=100
        )
    assert published_df.rdd.getNumPartitions() == database.connections
    assert_same_rows(published_df, stored(small_dir, "postal_codes"))


def test_republish_sends_only_changed_rows(spark, small_dir, database, tmp_path):
    codes = stored(small_dir, "postal_codes")
    publish.publish_postal_codes(spark, small_dir, database)
    codes[3]["complement_hint"] = "changed here"
    with jdbc.statement_on(spark, database) as statement:
        statement.execute(f"""DELETE FROM codes WHERE "cep" = '{codes[9]["cep"]}'""")
    with patch.object(
        jdbc, "send_changes", wraps=jdbc.send_changes
    ) as send_changes_spy:
        source = write_tables(tmp_path, postal_codes=codes)
        for _ in range(2):
            assert_same_rows(
                publish.publish_postal_codes(spark, source, database), codes
            )
    (call,) = send_changes_spy.call_args_list
    expected = [("insert", codes[9]["cep"], 1), ("update", codes[3]["cep"], 1)]
    assert to_sorted_tuples(call.args[0], "change", "cep", "commit_no") == expected


def test_directory_publish_rewrites_only_changed_range_partition(
    spark, small_dir, tmp_path, tiny_partitions
):
    codes = stored(small_dir, "postal_codes")
    target = str(tmp_path / "target")
    files = []
    codes[3]["street_id"] = -1
    for source in (
        small_dir,
        write_tables(tmp_path, postal_codes=codes),
        str(tmp_path),
    ):
        published_df = publish.publish_postal_codes(spark, source, target)
        files.append(set(published_df.inputFiles()))
    assert (len(files[0]), len(files[0] - files[1])) == (8, 1) and files[1] == files[2]
    assert_same_rows(published_df, codes)


def test_database_publish_adds_missing_columns_and_deduplicates_task_retries(
    spark, awkward_dir, database
):
    codes_df = Warehouse(spark, awkward_dir).read("postal_codes")
    min_cep = min(row["cep"] for row in stored(awkward_dir, "postal_codes"))
    with jdbc.statement_on(spark, database) as statement:
        statement.execute(
            'CREATE TABLE codes ("cep" VARCHAR(8) PRIMARY KEY, "own" INT)'
        )
        statement.execute(f"INSERT INTO codes VALUES ('{min_cep}', 7)")

    original_append = jdbc._append
    with patch.object(
        jdbc, "_append", lambda df, *args: original_append(df.union(df), *args)
    ):
        publish.publish_postal_codes(spark, awkward_dir, database, batch_size=7)
    published_df = jdbc.read_table(spark, database, "cep", ["00000030"])
    assert_same_rows(published_df.drop("own"), codes_df)
    assert to_sorted_tuples(published_df.dropna(subset="own"), "cep", "own") == [
        (min_cep, 7)
    ]
    tables_df = spark.read.jdbc(database.url, "sys.systables").filter("tabletype = 'T'")
    assert to_sorted_tuples(tables_df, "tablename") == [("CODES",)]


@pytest.mark.parametrize("to_database", [False, True])
def test_publish_propagates_deletes_and_preserves_long_strings(
    spark, small_dir, database, tmp_path, to_database
):
    target = database if to_database else str(tmp_path / "target")
    publish.publish_postal_codes(spark, small_dir, target)
    remaining_rows = [
        row | {"complement_hint": " ç" * 20_000}
        for row in stored(small_dir, "postal_codes")[:10]
    ]
    source = write_tables(tmp_path / "source", postal_codes=remaining_rows)
    assert_same_rows(
        publish.publish_postal_codes(spark, source, target), remaining_rows
    )


@pytest.mark.parametrize("to_database", [False, True])
def test_address_base_round_trips_through_publish_and_import(
    spark, awkward_dir, database, tmp_path, to_database
):
    target = (
        replace(database, name="geo_{table}")
        if to_database
        else str(tmp_path / "target")
    )
    publishing.run_base_publish(Warehouse(spark, awkward_dir), target)
    combined_df = publishing.publish_address_base(spark, awkward_dir, target)
    import_warehouse, keys = Warehouse(spark), []
    publishing.run_base_import(import_warehouse, target)
    for name in TABLES:
        assert_same_rows(import_warehouse.read(name), stored(awkward_dir, name))
        keys += [
            (name, str(row.get("id", row.get("cep"))))
            for row in stored(awkward_dir, name)
        ]
    assert (
        to_sorted_tuples(combined_df, "table_name", "row_key") == sorted(keys)
        and len(combined_df.columns) == 24
    )


def test_directory_publish_preserves_target_only_columns_on_matched_rows(
    spark, tmp_path
):
    target = str(tmp_path / "target")
    existing_df = frame(
        spark, [("1", "stays"), ("2", "goes")], "cep string, own string"
    )
    Warehouse(spark, target=target).commit({"postal_codes": existing_df})
    source = write_tables(
        tmp_path, postal_codes=[{"cep": "1", "city_id": 7}, {"cep": "3"}]
    )
    publish.publish_postal_codes(spark, source, target)
    published_df = publishing.read_published(spark, target, "postal_codes")
    assert to_sorted_tuples(published_df, "cep", "city_id", "own") == [
        ("1", 7, "stays"),
        ("3", None, None),
    ]


def test_directory_publish_can_be_retried_after_failure(spark, awkward_dir, tmp_path):
    target = str(tmp_path)
    existing_df = (
        Warehouse(spark, awkward_dir)
        .read("postal_codes")
        .select("cep", lit(-1).cast("bigint").alias("city_id"))
    )
    Warehouse(spark, target=target).commit({"postal_codes": existing_df})
    with crash_at_commit(1):
        publish.publish_postal_codes(spark, awkward_dir, target)
    assert_same_rows(
        publish.publish_postal_codes(spark, awkward_dir, target),
        stored(awkward_dir, "postal_codes"),
    )


def test_address_directory_supports_partition_pruning_by_state(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, awkward_dir, str(tmp_path))
    publish.run_directory(warehouse)
    assert list(Path(tmp_path).glob("address_directory/*/uf=AA"))
    assert "PartitionFilters: [isnotnull(uf" in get_final_plan(
        warehouse.read("address_directory").filter("uf = 'AA'")
    )
