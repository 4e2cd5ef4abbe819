"""Test that the Bloom filter has no false negatives and deletions shuffle only candidate rows."""

import pytest

from addrforge.catalog.tables import EXPORT_CATALOG, SERVICE_CATALOG
from addrforge.operators import cascade
from addrforge.operators.bloom import split_by_bloom_filter
from addrforge.operators.records import field_text
from addrforge.plans import AS_OF
from addrforge.sources.warehouse import read_tables
from tests.support import count_shuffled_rows, to_sorted_tuples


@pytest.mark.parametrize(
    ("keys", "max_bytes", "most_in_vain"),
    [
        (0, 1 << 20, 0),
        (5_000, 1 << 20, 1_000),
        (5_000, 4_000, 15_000),
        (5_000, 1, 95_000),
    ],
)
def test_no_false_negatives_at_any_filter_size(spark, keys, max_bytes, most_in_vain):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(100_000), spark.range(keys), max_bytes
    )
    assert candidates_df.filter(f"id < {keys}").count() == keys
    assert (
        100_000 - unmatched_df.count() == candidates_df.count() <= keys + most_in_vain
    )


def test_matches_null_keys_and_rejects_mismatched_key_types(spark):
    df = spark.range(100).selectExpr("nullif(id, 7) AS id")
    assert split_by_bloom_filter(df, df.filter("id IS NULL"))[0].collect() == [(None,)]
    with pytest.raises(TypeError):
        split_by_bloom_filter(df, df.selectExpr("int(id) AS id"))


def test_unaffected_documents_are_not_shuffled(spark, sample_dir, scattered):
    (export_df,) = read_tables(spark, sample_dir, "app_rows")
    delete_conditions = {"users": field_text("status") == "excluido"}
    plan = cascade.plan_deletion(export_df, EXPORT_CATALOG, delete_conditions)
    affected_count = (
        plan.deleted.count() + plan.cleared.select("row_no").distinct().count()
    )
    shuffled_count = count_shuffled_rows(
        cascade.apply_deletion(export_df, plan, EXPORT_CATALOG, AS_OF), "doc"
    )
    assert (
        0 < affected_count <= shuffled_count < affected_count + 0.02 * export_df.count()
    )


def test_shuffles_only_cleared_and_duplicate_audit_events_once(
    spark, sample_dir, scattered
):
    (events_df,) = read_tables(spark, sample_dir, "log_events")
    deleted_df = events_df.selectExpr(
        "'users' AS table_name", "actor_user_id AS id"
    ).filter("id < '1'")
    cleared_df, matches_df = cascade.clear_references(
        events_df, SERVICE_CATALOG["log_events"], deleted_df
    )
    duplicates_df = events_df.groupBy("id").count().filter("count > 1")
    affected_count = (
        matches_df.select("id").union(duplicates_df.select("id")).distinct().count()
    )
    # Deduplication runs as an aggregation whose buffer columns are all named "first".
    assert (
        0
        < affected_count
        <= count_shuffled_rows(cleared_df, "first")
        < affected_count + 0.02 * events_df.count()
    )


def test_deletion_scope_includes_only_affected_references():
    scope = EXPORT_CATALOG.affected_by(["users"])
    assert {field.target for table in scope for field in table.fields} == {"users"}
    assert {"workspaces", "entity_relations", "roles"}.isdisjoint(scope.names)
    assert scope.cascade_levels(["users"]) == [["user_roles", "workspace_members"]]


@pytest.mark.parametrize(
    "root", ["companies", "users", "projects", "sparks", "mural_edges"]
)
def test_catalog_pruning_preserves_references_to_reachable_tables(root):
    reachable = {root}.union(*SERVICE_CATALOG.cascade_levels([root]))
    expected = {
        (t.name, f.name)
        for t in SERVICE_CATALOG
        for f in t.fields
        if f.target in reachable
    }
    scope = SERVICE_CATALOG.affected_by([root])
    assert {
        (table.name, field.name) for table in scope for field in table.fields
    } == expected
    assert {root}.union(*scope.cascade_levels([root])) == reachable


def test_deleting_from_unreferenced_table_does_not_cascade(spark, small_dir):
    (export_df,) = read_tables(spark, small_dir, "app_rows")
    delete_conditions = {"user_roles": field_text("user_id").isNotNull()}
    plan = cascade.plan_deletion(export_df, EXPORT_CATALOG, delete_conditions)
    assert set(to_sorted_tuples(plan.deleted, "table_name", "depth")) == {
        ("user_roles", 0)
    }
    assert plan.cleared.isEmpty()
