"""Tests that warehouse commits are atomic and never modify the source."""

from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, raise_error, when

from addrforge import Warehouse
from addrforge.errors import ConcurrentCommitError, MissingInputError, VerificationError
from addrforge.operators.merge import replace_by_keys
from addrforge.plans.upkeep import run_compaction
from addrforge.sources import filesystem
from addrforge.sources.scratch import get_scratch_root, stage, temporary_scratch
from addrforge.sources.warehouse import Append, Partitions
from tests.support import (
    crash_at_commit,
    get_final_plan,
    frame,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, target=str(tmp_path / "target"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: frame(spark, rows, "key int, value string")


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, target=warehouse.target)


def test_commit_is_atomic_on_write_verification_or_manifest_failure(warehouse, pairs):
    def fail_verification(staged):
        assert to_sorted_tuples(staged.read("a")) == [(2, "new")]
        raise VerificationError("made-up refusal")

    warehouse.commit({"a": pairs((1, "old"))}, progress={"job": 1})
    changes = {"a": pairs((2, "new"))}
    failing_df = warehouse.spark.range(1).filter(
        raise_error("made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.commit(changes | {"b": failing_df}, progress={"job": 2})
    with pytest.raises(VerificationError):
        warehouse.commit(changes, progress={"job": 2}, verify=fail_verification)
    with crash_at_commit(1):
        warehouse.commit(changes, progress={"job": 2})

    for instance in (warehouse, reopen_warehouse(warehouse)):
        assert to_sorted_tuples(instance.read("a")) == [(1, "old")]
        assert instance.progress == {"job": 1}
        assert not instance.has("b")


def replace_partitions(warehouse, updates_df, keys_df):
    partitions = warehouse.partitions("t", keys_df)
    warehouse.commit(
        {
            "t": partitions.replaced_by(
                replace_by_keys(partitions.rows, updates_df, keys_df)
            )
        }
    )
    return partitions


def test_replacements_overwrite_by_key_in_order_and_can_be_compacted(
    warehouse, pairs, tiny_partitions
):
    def read_values():
        return "".join(
            value
            for (value,) in to_sorted_tuples(
                reopen_warehouse(warehouse).read("t"), "value"
            )
        )

    def replace_rows(*rows, deleted_keys=()):
        replace_partitions(
            warehouse,
            pairs(*rows),
            pairs(*rows, *[(key, None) for key in deleted_keys]).select("key"),
        )
        return read_values()

    warehouse.commit({"t": pairs((1, "a"), (1, "b"), (2, "c"), (None, "d"))})
    assert replace_rows((1, "e")) == "cde"
    warehouse.commit({"t": Append(pairs((1, "f")))})
    assert read_values() == "cdef"
    assert [
        replace_rows((3, "g"), deleted_keys=[2]),
        replace_rows((1, "h")),
        replace_rows(),
    ] == ["defg", "dgh", "dgh"]
    assert [replace_rows(deleted_keys=[1, 3]), replace_rows((3, "i"), (0, "h"))] == [
        "d",
        "dhi",
    ]

    run_compaction(warehouse, "t")
    (compacted_dir,) = warehouse.folders("t")
    assert to_sorted_tuples(
        warehouse.spark.read.parquet(compacted_dir), "value"
    ) == list(zip("dhi"))


def test_replacement_reads_and_writes_only_affected_partitions(
    warehouse, pairs, tiny_partitions
):
    expected = [(n, "old") for n in range(100, 900)]
    warehouse.commit({"t": Partitions(pairs(*expected), ["key"])})
    for keys in ([101, 898], [500], [1, 999]):
        dirs_before = set(warehouse.folders("t"))
        updates_df = pairs(*[(key, "new") for key in keys])
        input_files = replace_partitions(
            warehouse, updates_df, updates_df.select("key")
        ).rows.inputFiles()
        assert (
            len(input_files)
            == len(dirs_before - set(warehouse.folders("t")))
            == len(keys)
        )
        expected = sorted((dict(expected) | dict.fromkeys(keys, "new")).items())
        assert to_sorted_tuples(warehouse.read("t")) == expected
    assert "Join" not in get_final_plan(warehouse.read("t"))


def test_skewed_key_spans_multiple_files_that_are_replaced_together(
    warehouse, pairs, tiny_partitions
):
    skewed_df = pairs(*[(n, "crowd" if n % 2 else f"{n}") for n in range(800)])
    warehouse.commit({"t": Partitions(skewed_df, ["value"])})
    input_files = replace_partitions(
        warehouse, pairs(), pairs((0, "crowd")).select("value")
    ).rows.inputFiles()
    assert 2 < len(input_files) < 8
    assert to_sorted_tuples(warehouse.read("t"), "key") == [
        (n,) for n in range(0, 800, 2)
    ]
    replace_partitions(warehouse, pairs(), skewed_df.select("value"))
    assert to_sorted_tuples(reopen_warehouse(warehouse).read("t")) == []


def test_replacement_supports_different_key_columns(warehouse, pairs, tiny_partitions):
    warehouse.commit({"t": pairs((1, "a"), (2, "b"))})
    replace_partitions(warehouse, pairs((1, "c")), pairs((1, None)).select("key"))
    replace_partitions(warehouse, pairs((3, "b")), pairs((None, "b")).select("value"))
    assert to_sorted_tuples(warehouse.read("t")) == [(1, "c"), (3, "b")]


def test_write_split_also_creates_empty_tables(warehouse, pairs):
    table_name_col = when(col("key") == 1, "ones")
    columns_by_table = {"ones": ["value"], "twos": ["key"]}
    warehouse.commit(
        warehouse.write_split(
            pairs((1, "a"), (3, "b")), table_name_col, columns_by_table
        )
    )
    assert [to_sorted_tuples(df) for df in warehouse.read_all("ones", "twos")] == [
        [("a",)],
        [],
    ]


def test_concurrent_commit_is_rejected(warehouse, pairs):
    concurrent_writer = reopen_warehouse(warehouse)
    warehouse.commit({"t": pairs((1, "first"))})
    with pytest.raises(ConcurrentCommitError):
        concurrent_writer.commit({"t": pairs((1, "second"))})
    assert to_sorted_tuples(reopen_warehouse(warehouse).read("t")) == [(1, "first")]


def test_target_inherits_source_tables_and_can_be_used_as_source(
    spark, tmp_path, pairs
):
    source = write_tables(tmp_path / "source", states=[{"id": 1, "uf": "AA"}])
    upstream = Warehouse(spark, source, str(tmp_path / "target"))
    upstream.commit({"t": pairs((1, "a"))})
    downstream = Warehouse(spark, upstream.target)
    downstream.commit({"t": Append(pairs((2, "b")))})
    assert to_sorted_tuples(downstream.read("states"), "uf") == [("AA",)]
    assert (
        downstream.read("t").count(),
        reopen_warehouse(upstream).read("t").count(),
    ) == (2, 1)
    assert downstream.read("cities").isEmpty()


def test_missing_source_or_unknown_table_raises(spark, tmp_path, warehouse):
    with pytest.raises(MissingInputError):
        Warehouse(spark, str(tmp_path / "nowhere"))
    with pytest.raises(MissingInputError):
        warehouse.read("citys")


def test_temporary_scratch_removes_only_files_staged_in_its_scope(spark):
    def file_exists(file):
        return filesystem.exists(spark, file)

    (preexisting_file,) = stage(spark.range(1).coalesce(1)).inputFiles()
    with temporary_scratch(spark):
        with temporary_scratch(spark):
            (inner_file,) = stage(spark.range(1).coalesce(1)).inputFiles()
        (outer_file,) = stage(spark.range(1).coalesce(1)).inputFiles()
        assert file_exists(outer_file) and not file_exists(inner_file)
    assert file_exists(preexisting_file) and not file_exists(outer_file)


def session_without_checkpoints(master, conf):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda directory: setattr(context, "folder", directory)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_root_requires_shared_directory_on_cluster():
    conf = {"spark.checkpoint.dir": "hdfs:///scratch"}
    assert (
        get_scratch_root(session_without_checkpoints("yarn", conf)) == "hdfs:///scratch"
    )
    assert "addrforge-" in get_scratch_root(session_without_checkpoints("local[2]", {}))
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_scratch_root(session_without_checkpoints("yarn", {}))


def test_row_counts_are_collected_during_write(warehouse, spark, tiny_partitions):
    df, row_counts = spark.range(100), {}
    split_tables = warehouse.write_split(
        df, when(df.id < 30, "a"), {"a": ["id"], "b": ["id"]}
    )
    changes = {
        "whole": df,
        "ranged": Partitions(df, ["id"]),
        "none": df.limit(0),
        **split_tables,
    }
    changes["emptied"] = Partitions(df.filter("id % 7 > 7"), ["id"])

    def verify(staged):
        with patch.object(
            Warehouse, "_read", side_effect=AssertionError("a table was read")
        ):
            row_counts.update(staged.rows_written(*changes))

    warehouse.commit(changes, verify=verify)
    assert row_counts == {
        "whole": 100,
        "ranged": 100,
        "none": 0,
        "a": 30,
        "b": 0,
        "emptied": 0,
    }


def test_multi_partition_replacement_evaluates_input_once(
    warehouse, spark, tiny_partitions
):
    df = spark.range(100, 900)
    observation = Observation()
    warehouse.commit({"numbers": Partitions(df, ["id"])})
    partitions = warehouse.partitions("numbers", df)
    even_df = partitions.rows.filter("id % 2 = 0").observe(
        observation, count("*").alias("rows")
    )
    warehouse.commit({"numbers": partitions.replaced_by(even_df)})
    assert observation.get["rows"] == warehouse.read("numbers").count() == 400
    partition_rows = to_sorted_tuples(
        warehouse.partitions("numbers", spark.range(500, 501)).rows
    )
    assert (500,) in partition_rows and len(partition_rows) < 100
