"""Tests for the generic table operators, including skewed keys and multi-partition input."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from addrforge.errors import VerificationError
from addrforge.operators import checks, merge
from addrforge.operators.joins import lookup_join
from addrforge.operators.ordering import collapse_runs, number_rows
from tests.support import get_final_plan, frame, to_sorted_tuples


@pytest.fixture
def table(spark):
    return frame(
        spark,
        [(1, "a", "kept"), (2, "b", "kept")],
        "id bigint, name string, note string",
    )


@pytest.fixture
def incoming(spark):
    return frame(spark, [(2, None), (3, "c")], "id bigint, name string")


def test_merges_overwrite_with_nulls_and_preserve_other_columns(table, incoming):
    unchanged = (1, "a", "kept")
    updated = (2, None, "kept")
    inserted = (3, "c", None)
    assert to_sorted_tuples(merge.upsert(table, incoming, ["id"])) == [
        unchanged,
        updated,
        inserted,
    ]
    assert to_sorted_tuples(merge.update(table, incoming, ["id"])) == [
        unchanged,
        updated,
    ]
    assert to_sorted_tuples(merge.upserted_rows(table, incoming, ["id"])) == [
        updated,
        inserted,
    ]
    assert to_sorted_tuples(merge.insert_if_absent(table, incoming, ["id"])) == [
        *to_sorted_tuples(table),
        inserted,
    ]


def test_new_ids_exceed_dangling_references_and_follow_key_order(spark, table):
    max_id = merge.get_max_id(
        table.select("id"), frame(spark, [(9,), (None,)], "parent_id bigint")
    )
    df = frame(spark, [("z",), ("b",), ("c",)], "name string")
    ids = dict(
        to_sorted_tuples(merge.with_stored_or_new_ids(df, table, ["name"], max_id))
    )
    assert ids["b"] == 2
    assert 9 < ids["c"] < ids["z"]


def test_lookup_join_rejects_mismatched_key_types(spark, table):
    with pytest.raises(TypeError):
        lookup_join(table, frame(spark, [(1,)], "id int"), "id")


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_splits_skewed_partition_unlike_plain_join(
    spark, settings, scattered, hot_key
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = when(col("id") % 3 == 0, hot_key).otherwise(col("id") % 500)
    df = spark.range(60_000, numPartitions=8).withColumn("key", join_key)
    summary_df = df.groupBy("key").agg(F.max("id").alias("last"))

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.sum(col("last") - col("id")))

    plain_join_df = aggregate_by_key(df.join(summary_df, "key", "left"))
    lookup_join_df = aggregate_by_key(lookup_join(df, summary_df, "key"))
    assert "skew=true" in get_final_plan(lookup_join_df)
    assert "skew=true" not in get_final_plan(plain_join_df)
    assert to_sorted_tuples(lookup_join_df) == to_sorted_tuples(plain_join_df)


def ordered_rows(seed, change_every):
    """Generate sorted (group, order, value) rows, with about half of them in a single group."""
    rng, value, rows = Random(seed), None, []
    for order in sorted(rng.sample(range(-(10**17), 10**17), 900)):
        value = (
            rng.choice([None, "a", "b"]) if rng.randrange(change_every) == 0 else value
        )
        rows.append((rng.choice([20, rng.randrange(40)]), order, value))
    return sorted(rows, key=lambda row: row[:2])


@pytest.mark.parametrize("within", [[], ["group"]])
def test_rows_are_numbered_across_partitions(spark, scattered, within):
    rows = ordered_rows(1, 2)
    group_counts = Counter()
    expected = []
    for group, order, _ in sorted(rows, key=lambda row: row[1]):
        group_counts[bool(within) and group] += 1
        expected.append((order, group_counts[bool(within) and group]))
    numbered_df = number_rows(
        frame(spark, rows, "group int, n bigint, value string"), ["n"], within
    )
    assert to_sorted_tuples(numbered_df, "n", "position") == expected


@pytest.mark.parametrize("change_every", [1, 20, 10_000])
@pytest.mark.parametrize("within", [[], ["group"]])
def test_runs_are_merged_across_partitions(spark, scattered, within, change_every):
    rows = sorted(
        (group if within else 0, n, value)
        for group, n, value in ordered_rows(2, change_every)
    )
    expected = []
    for _, group_rows in groupby(rows, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(group_rows, lambda row: row[2])]
        starts = [run[0][1] for run in runs] + [None]
        for run_no, run in enumerate(runs, 1):
            expected.append(
                (run[0][1], run[-1][1], starts[run_no], run_no, len(run), run[0][2])
            )
    runs = collapse_runs(
        frame(spark, rows, "group int, n bigint, value string"), "n", ["value"], within
    )
    assert to_sorted_tuples(
        runs, "first", "last", "next_first", "run_no", "row_count", "value"
    ) == sorted(expected)


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, scattered):
    df = (
        spark.range(5_000, numPartitions=4)
        .repartition(7)
        .withColumn("group", expr("id % 2"))
    )
    numbered_df = number_rows(df, ["id"], ["group"])
    rows_before = sorted(numbered_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        sorted(numbered_df.collect())
        == rows_before
        == [(n, n % 2, n // 2 + 1) for n in range(5_000)]
    )


def test_ordering_operators_handle_empty_input(table):
    assert number_rows(table.limit(0), ["id"]).isEmpty()
    assert collapse_runs(table.limit(0), "id", ["name"], ["note"]).isEmpty()


def test_expectations_handle_empty_table_and_report_failures_without_raising(table):
    expectations = [
        checks.RowCountExpectation("some", table, at_least=2),
        checks.RowCountExpectation("none", table.limit(0), at_most=0),
        checks.RowCountExpectation("many", table, at_least=3),
    ]
    expected = [
        ("many", 2, False),
        ("none", 0, True),
        ("some", 2, True),
        ("total", 2, False),
    ]
    assert to_sorted_tuples(checks.evaluate_expectations(expectations)) == expected


def test_row_count_reconciliation_detects_missing_rows():
    checks.reconcile_row_counts(2, {"all": 2, "none": 0})
    with pytest.raises(VerificationError, match="2 rows came in"):
        checks.reconcile_row_counts(2, {"some": 1})
