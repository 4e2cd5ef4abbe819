"""Tests for the catalog and the jobs that process the service export. All account data is synthetic."""

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from addrforge import Warehouse
from addrforge.catalog.tables import EXPORT_CATALOG, SERVICE_CATALOG
from addrforge.errors import VerificationError
from addrforge.operators import cascade, constraints, ownership, records
from addrforge.operators.merge import union_all
from addrforge.plans import AS_OF
from addrforge.plans.service import access, deletion, extracts, quality, restore, sql
from tests.support import (
    assert_same_rows,
    get_final_plan,
    rows_of,
    count_shuffled_rows,
    run_sql,
    stored,
    to_sorted_tuples,
    write_tables,
)

USER = {"username": "ana", "email": "ana@example.com", "hashed_password": "made-up"}


def make_app_rows(*rows):
    return [
        {"row_no": n, "table_name": table, "id": row_id, "doc": json.dumps(doc)}
        for n, (table, row_id, doc) in enumerate(rows, 1)
    ]


def write_app_export(folder, *rows, **tables):
    return write_tables(folder, app_rows=make_app_rows(*rows), **tables)


def test_catalog_is_complete():
    fields = [field for table in SERVICE_CATALOG for field in table.fields]
    assert (len(SERVICE_CATALOG.names), len(EXPORT_CATALOG.names)) == (29, 14)
    assert Counter(field.cascades for field in fields if field.target) == {
        True: 32,
        False: 25,
    }
    assert {field.target for field in fields} - {None} <= set(SERVICE_CATALOG.names)
    assert sum(len(table.unique) for table in SERVICE_CATALOG) == 20
    assert sum(field.allowed is not None for field in fields) == 16
    rule_counts = Counter(field.rule.name for field in fields if field.rule)
    assert rule_counts == {
        "not_empty": 12,
        "email_format": 1,
        "slug_format": 2,
        "not_self": 2,
        "document_kind": 1,
    }


def test_full_audit_matches_union_of_individual_checks(spark, data_dir):
    # The individual checks do not read the second export (more_app_rows).
    violations_df = quality.enforce_full_schema(spark, data_dir).filter(
        "row_key NOT LIKE 'more:%'"
    )
    report = to_sorted_tuples(
        violations_df, "table_name", "row_key", "column_name", "rule"
    )
    reference_sql = f"""
        SELECT table_name, row_no::VARCHAR, column_name, rule FROM ({sql.CHECK_COLUMNS})
        UNION SELECT table_name, row_no::VARCHAR, column_name, rule FROM ({sql.CHECK_ROW_RULES})
        UNION SELECT table_name, row_key, column_name, 'domain' FROM ({sql.CHECK_DOMAINS})
        UNION SELECT table_name, row_no::VARCHAR, key_name, 'unique'
            FROM ({sql.CHECK_UNIQUE_KEYS})
        UNION SELECT table_name, row_key, column_name, 'orphan' FROM ({sql.FIND_ORPHANS})
        UNION SELECT 'log_events', id, 'id', 'unique' FROM log_events
            GROUP BY id HAVING count(*) > 1
        UNION SELECT 'migration_logs', id::VARCHAR, 'migration_id', 'orphan' FROM migration_logs
            WHERE migration_id NOT IN (SELECT id FROM migrations)"""
    assert report == sorted(
        tuple(row.values()) for row in run_sql(reference_sql, data_dir)
    )
    expects_null_value = "rule IN ('broken', 'required', 'bad_type', 'unique')"
    assert violations_df.filter(f"isnull(value) != ({expects_null_value})").isEmpty()


def test_full_audit_covers_tables_and_fields_outside_standard_export(spark, tmp_path):
    source = write_app_export(
        tmp_path,
        ("users", "u", USER | {"phone": "9" * 21}),
        ("sessions", "s", {"user_id": "u", "refresh_token_hash": "made-up"}),
        ("sparks", "k", {"project_id": "lost", "body": " ", "source": "robot"}),
        (
            "spark_entity_links",
            "l",
            {"spark_id": "k", "entity_id": None, "link_strength": 10},
        ),
        migrations=[
            {
                "id": 7,
                "package_name": "p" * 101,
                "file_name": "f",
                "environment": "e",
                "status": "ok",
                "created_at": AS_OF,
            }
        ],
    )
    assert to_sorted_tuples(
        quality.enforce_full_schema(spark, source), "row_key", "column_name", "rule"
    ) == [
        ("1", "phone", "too_long"),
        ("2", "expires_at", "required"),
        ("3", "body", "not_empty"),
        ("3", "project_id", "orphan"),
        ("3", "source", "domain"),
        ("4", "entity_id", "required"),
        ("4", "link_strength", "bad_type"),
        ("7", "package_name", "too_long"),
        ("7", "updated_at", "required"),
    ]


def test_full_audit_resolves_foreign_keys_across_exports(spark, tmp_path):
    session = {"refresh_token_hash": "made-up", "expires_at": "2026-08-01T00:00:00"}
    more_app_rows = make_app_rows(
        ("sessions", "s", session | {"user_id": "u"}),
        ("sessions", "t", session | {"user_id": "misplaced"}),
        ("login_audit", "a", {"success": True}),
        ("login_audit", "a", {"success": "yes"}),
        ("sparks", "k", []),
        ("users", "misplaced", {}),
    )
    source = write_app_export(
        tmp_path, ("users", "u", USER), more_app_rows=more_app_rows
    )
    assert to_sorted_tuples(
        quality.enforce_full_schema(spark, source), "row_key", "column_name", "rule"
    ) == [
        ("more:2", "user_id", "orphan"),
        ("more:3", "id", "unique"),
        ("more:4", "id", "unique"),
        ("more:4", "success", "bad_type"),
        ("more:5", "doc", "broken"),
    ]


def test_defaults_apply_only_to_missing_fields(spark, tmp_path):
    null_or_invalid_fields = {
        "status": None,
        "mfa_enabled": "true",
        "is_active": None,
        "created_at": "2026-02-30T10:00:00",
    }
    parsable_fields = {
        "username": " ",
        "name": 7,
        "is_blocked": True,
        "updated_at": "2026-03-08T02:30:00",
    }
    source = write_app_export(
        tmp_path,
        ("users", None, {}),
        ("users", None, {}),
        ("users", "u", null_or_invalid_fields | parsable_fields),
        ("users", "x", []),
    )
    users = to_sorted_tuples(restore.fill_user_defaults(spark, source))
    defaults = (None, None, None, None, "ativo", False, False, True, AS_OF, AS_OF)
    assert [user[2:] for user in users[:2]] == [defaults, defaults]
    assert users[2:] == [
        (
            3,
            "u",
            "u",
            " ",
            None,
            "7",
            None,
            None,
            True,
            None,
            None,
            datetime(2026, 3, 8, 2, 30),
        )
    ]
    assert None not in {user[1] for user in users} and users[0][1] != users[1][1]
    assert to_sorted_tuples(restore.fill_user_defaults(spark, source)) == users


def test_numeric_and_json_fields_are_cast_with_defaults(spark, tmp_path):
    rows = [
        ("mural_nodes", "m", {"position_x": 1.25}),
        ("companies", "c", {"settings": {"a": 1}}),
        ("companies", "d", {}),
    ]
    warehouse = Warehouse(spark, write_app_export(tmp_path, *rows))
    for table in ("mural_nodes", "companies"):
        restore.run_typing(warehouse, table, as_of=AS_OF)
    assert to_sorted_tuples(
        warehouse.read("typed_mural_nodes"), "position_x", "position_y"
    ) == [(Decimal("1.25"), 0)]
    assert to_sorted_tuples(warehouse.read("typed_companies"), "id", "settings") == [
        ("c", '{"a":1}'),
        ("d", "{}"),
    ]


def test_restored_tables_satisfy_all_constraints(spark, sample_dir):
    warehouse = Warehouse(spark, sample_dir)
    restore.run_restore(warehouse, as_of=AS_OF)
    restored_df = union_all(
        records.from_typed(warehouse.read(table.name), table)
        for table in EXPORT_CATALOG
    )
    restored_df = restored_df.checkpoint()
    assert (
        to_sorted_tuples(constraints.all_violations(restored_df, EXPORT_CATALOG)) == []
    )
    loaded_df = warehouse.read(restore.OUTCOMES).filter("outcome = 'loaded'")
    assert to_sorted_tuples(restored_df, "table_name") == to_sorted_tuples(
        loaded_df, "table_name"
    )
    assert warehouse.read(restore.QUARANTINE).filter("reason IS NULL").isEmpty()


@pytest.mark.parametrize(
    ("table", "effects"),
    [("companies", sql.DELETE_COMPANIES), ("users", sql.ERASE_USERS)],
    ids=["companies", "users"],
)
def test_deletion_applies_exactly_the_reported_effects(
    spark, awkward_dir, table, effects
):
    warehouse = Warehouse(spark, awkward_dir)
    deletion.run_deletion(warehouse, table, as_of=AS_OF)
    remaining = {row["row_no"]: row for row in rows_of(warehouse.read("app_rows"))}
    effects = {effect["row_no"]: effect for effect in run_sql(effects, awkward_dir)}
    assert {effect["effect"] for effect in effects.values()} == {"deleted", "cleared"}
    for row in stored(awkward_dir, "app_rows"):
        effect = effects.get(row["row_no"])
        if effect is None:
            assert remaining[row["row_no"]] == row
        elif effect["effect"] == "deleted":
            assert row["row_no"] not in remaining
        else:
            timestamp_update = (
                {}
                if row["table_name"] == "chapter_revisions"
                else {"updated_at": AS_OF.isoformat()}
            )
            expected = (
                json.loads(row["doc"])
                | {effect["column_name"]: None}
                | timestamp_update
            )
            assert json.loads(remaining[row["row_no"]]["doc"]) == expected


def test_cascading_delete_over_full_catalog_nulls_multiple_foreign_keys_per_row(
    spark, tmp_path
):
    source = write_app_export(
        tmp_path,
        ("companies", "c", {"name": "doomed"}),
        ("workspaces", "w", {"company_id": "c"}),
        ("projects", "p", {"workspace_id": "w"}),
        ("sparks", "k", {"project_id": "p"}),
        ("spark_mentions", "m", {"spark_id": "k"}),
        ("sessions", "s", {"user_id": "c", "company_id": "c", "workspace_id": "w"}),
    )
    app_rows_df = Warehouse(spark, source).read("app_rows")
    plan = cascade.plan_deletion(
        app_rows_df,
        SERVICE_CATALOG,
        {"companies": records.field_text("name") == "doomed"},
    )
    assert to_sorted_tuples(plan.deleted, "depth", "id") == list(enumerate("cwpkm"))
    ((doc,),) = to_sorted_tuples(
        cascade.apply_deletion(app_rows_df, plan, SERVICE_CATALOG, AS_OF), "doc"
    )
    assert json.loads(doc) == {
        "user_id": "c",
        "company_id": None,
        "workspace_id": None,
        "updated_at": AS_OF.isoformat(),
    }


def test_clearing_audit_references_preserves_events_and_other_columns(
    spark, awkward_dir
):
    warehouse = Warehouse(spark, awkward_dir)
    other_columns = ["id", "event_type", "severity", "message", "payload", "created_at"]
    rows_before = sorted(
        set(to_sorted_tuples(warehouse.read("log_events"), *other_columns))
    )
    deletion.run_audit_clearing(warehouse)
    assert to_sorted_tuples(warehouse.read("log_events"), *other_columns) == rows_before


def test_role_seed_preserves_existing_ids_and_is_deterministic_and_idempotent(
    spark, tmp_path
):
    source = write_app_export(
        tmp_path,
        ("roles", "stored", {"name": "api_user"}),
        ("permissions", "own", {"name": "fly"}),
    )
    seeded_once = Warehouse(spark, source)
    seeded_twice = Warehouse(spark, source)
    for warehouse in (seeded_once, seeded_twice, seeded_twice):
        access.run_role_seed(warehouse, as_of=AS_OF)
    grant_counts = Counter(
        role
        for (role,) in to_sorted_tuples(
            seeded_once.read("role_seed_report").filter("is_new"), "role_name"
        )
    )
    assert grant_counts == {
        "superadmin": 12,
        "company_admin": 11,
        "company_member": 5,
        "api_user": 2,
    }
    assert ("stored", "api_user") in to_sorted_tuples(
        seeded_once.read("roles"), "id", "name"
    )
    assert seeded_twice.read("role_seed_report").filter("is_new").isEmpty()
    for table in ("roles", "permissions", "role_permissions"):
        assert_same_rows(seeded_twice.read(table), seeded_once.read(table))


def test_only_single_json_object_is_valid_regardless_of_session_config_or_length(
    spark, tmp_path, settings
):
    settings({"spark.sql.variant.allowDuplicateKeys": "false"})
    # The first documents are intentionally malformed.
    suffixes = [
        ',"b":1',
        '}},{"z":1',
        ",{}",
        '],"b":[{}',
        "]}} ",
        ']},"frame":{"b":[{}',
        " x",
        ",",
    ]
    invalid_docs = [*['{"name":"x"}' + suffix for suffix in suffixes], "", "null"]
    rows = [
        {"table_name": "roles", "doc": doc}
        for doc in [*invalid_docs, '{"name":null,"name":"b"} ']
    ]
    large_doc = {"chapter_id": "c", "revision_number": 1, "body": "x" * 21_000_000}
    rows.append({"table_name": "chapter_revisions", "doc": json.dumps(large_doc)})
    source = write_tables(
        tmp_path,
        app_rows=[row | {"row_no": n, "id": "i"} for n, row in enumerate(rows)],
    )
    violations = to_sorted_tuples(
        quality.check_columns(spark, source), "row_no", "rule"
    )
    assert violations == [(n, "broken") for n in range(len(invalid_docs))]


def test_very_large_row_is_flagged_only_if_malformed(spark, tmp_path):
    valid_doc = json.dumps(
        {"chapter_id": "c", "revision_number": 1, "body": "x" * 34_000_000}
    )
    # All but the first are intentionally malformed.
    docs = [valid_doc, valid_doc[:-9], valid_doc + "}"]
    rows = [
        {"row_no": n, "table_name": "chapter_revisions", "doc": d}
        for n, d in enumerate(docs)
    ]
    source = write_tables(tmp_path, app_rows=[row | {"id": "i"} for row in rows])
    violations = to_sorted_tuples(
        quality.check_columns(spark, source), "row_no", "rule"
    )
    assert violations == [(1, "broken"), (2, "broken")]


def test_export_is_not_published_on_row_count_mismatch(spark, tmp_path):
    warehouse = Warehouse(
        spark, write_app_export(tmp_path, ("users", "u", USER), ("companies", "c", {}))
    )
    original_with_owners = ownership.with_owners
    with patch.object(
        ownership,
        "with_owners",
        lambda *args: original_with_owners(*args).filter("id = 'c'"),
    ):
        with pytest.raises(VerificationError, match="2 rows came in"):
            extracts.run_company_export(warehouse)
    assert not warehouse.has(extracts.EXTRACTS)


def test_export_shuffles_raw_documents_at_most_twice_and_never_parsed_fields(
    spark, tmp_path, scattered
):
    owned_rows = [("companies", "c", {}), ("workspaces", "w", {"company_id": "c"})]
    other_rows = [
        ("users", "u", USER),
        ("workspaces", "x", {"company_id": "x"}),
        ("users", "b", []),
    ]
    warehouse = Warehouse(spark, write_app_export(tmp_path, *owned_rows, *other_rows))
    original_parquet = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_parquet
    ) as parquet_spy:
        extracts.run_company_export(warehouse)
    written_dfs = [call.args[0]._df for call in parquet_spy.call_args_list]
    shuffled_dfs = [df for df in written_dfs if "Exchange" in get_final_plan(df)]
    assert (
        0
        < sum(count_shuffled_rows(df, "doc") for df in shuffled_dfs)
        <= 2 * len(owned_rows) + len(other_rows)
    )
    assert sum(count_shuffled_rows(df, "fields") for df in shuffled_dfs) == 0
    assert not any("fields" in df.columns for df in written_dfs)


def test_decimal_is_truncated_toward_zero_when_rounding_would_overflow(spark, tmp_path):
    doc = {"position_x": 99999999.99996, "position_y": -99999999.99996}
    warehouse = Warehouse(spark, write_app_export(tmp_path, ("mural_nodes", "m", doc)))
    restore.run_typing(warehouse, "mural_nodes", as_of=AS_OF)
    positions = to_sorted_tuples(
        warehouse.read("typed_mural_nodes"), "position_x", "position_y"
    )
    assert positions == [(Decimal("99999999.9999"), Decimal("-99999999.9999"))]


def test_export_assigns_rows_to_their_single_owning_company(
    spark, tmp_path, tiny_partitions
):
    main_cases = {
        ("companies", "a"): ({"status": "inactive"}, "owned", "a", 1),
        ("companies", "b"): ({}, "owned", "b", 1),
        ("companies", None): ({}, "orphan", None, 0),
        ("users", "u"): ({}, "shared", None, 0),
        ("workspaces", "wa"): ({"company_id": "a"}, "owned", "a", 1),
        ("workspaces", "wb"): ({"company_id": "b"}, "owned", "b", 1),
        ("workspaces", "wx"): ({"company_id": "x"}, "orphan", None, 0),
        ("projects", "pa"): ({"workspace_id": "wa"}, "owned", "a", 1),
        ("projects", "pb"): ({"workspace_id": "wb"}, "owned", "b", 1),
        ("entities", "e"): ({"project_id": "pb"}, "owned", "b", 1),
    }
    extra_cases = {
        ("sparks", "k"): ({"project_id": "pa"}, "owned", "a", 1),
        ("spark_entity_links", "l"): (
            {"spark_id": "k", "entity_id": "e"},
            "mixed",
            None,
            2,
        ),
        ("sessions", "s"): ({"user_id": "u", "company_id": "a"}, "shared", None, 0),
    }
    app_rows, more_app_rows = (
        [(*key, case[0]) for key, case in cases.items()]
        for cases in (main_cases, extra_cases)
    )
    ignored_rows = [
        ("companies", "x", []),
        ("sparks", "elsewhere", {"project_id": "pa"}),
    ]
    warehouse = Warehouse(
        spark,
        write_app_export(
            tmp_path,
            *app_rows,
            *ignored_rows,
            more_app_rows=make_app_rows(*more_app_rows),
        ),
    )
    extracts.run_company_export(warehouse)
    assert to_sorted_tuples(warehouse.read(extracts.OUTCOMES)) == sorted(
        (table_name, row_no, *case[1:])
        for cases in (main_cases, extra_cases)
        for row_no, ((table_name, _), case) in enumerate(cases.items(), 1)
    )
    assert to_sorted_tuples(
        extracts.company_extract(warehouse, "a"), "id", "doc"
    ) == sorted(
        (row_id, json.dumps(case[0]))
        for (_, row_id), case in (main_cases | extra_cases).items()
        if case[2] == "a"
    )
    reasons = to_sorted_tuples(warehouse.read(extracts.QUARANTINE), "id", "reason")
    assert reasons == [
        (None, "orphan"),
        ("l", "mixed"),
        ("wx", "orphan"),
        ("x", "broken"),
    ]
