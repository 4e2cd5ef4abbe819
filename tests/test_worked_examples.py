"""Hand-computed test cases covering tie-breaking, null handling and filtering in each report."""

import json
from datetime import datetime

from addrforge.operators.faces import FACE_LAYER
from addrforge.plans.cities import reports as city_reports
from addrforge.plans.faces import reports as map_reports
from addrforge.plans.ledger import reports as ledger_reports
from addrforge.plans.postal import reports as postal_reports
from addrforge.plans.postal.publish import validate_addresses
from addrforge.plans.service import access
from addrforge.plans.streets.names import frequent_street_names
from tests.support import table, to_sorted_tuples, write_tables

CITY_COLUMNS = "id name state_id external_code ibge_municipality_code parent_city_id"
POSTAL_CODE_COLUMNS = "cep city_id street_id neighborhood_name complement_hint"
STREET_COLUMNS = "id city_id street_type name"


def day(day_of_month):
    return datetime(2026, 6, day_of_month)


def cep(number):
    return f"{number:08d}"


def staged(columns, *rows):
    return [
        row | {"row_no": n, "file_path": "f", "received_at": day(n)}
        for n, row in enumerate(table(columns, *rows), 1)
    ]


def features(columns, *rows):
    return [
        {"id": n, "layer_key": FACE_LAYER} | row
        for n, row in enumerate(table(columns, *rows), 1)
    ]


def line(*positions, kind="LineString"):
    return {"type": kind, "srid": 4326, "coordinates": [list(positions)]}


def make_app_rows(*rows):
    return [
        {"row_no": n, "table_name": table_name, "id": row_id, "doc": json.dumps(doc)}
        for n, (table_name, row_id, doc) in enumerate(rows, 1)
    ]


def test_postal_reports(spark, tmp_path):
    data = write_tables(
        tmp_path,
        states=table("id uf", (1, "AA"), (2, "BB")),
        cities=table(
            CITY_COLUMNS,
            (1, "A", 1, 10),
            (2, "B", 1, 20),
            (3, "B", 1, 30),
            (4, "C", 1, None),
        ),
        postal_codes=table(
            POSTAL_CODE_COLUMNS,
            (cep(1), 1, None, "Old"),
            (cep(2), 1),
            (cep(3), 2),
            (cep(9), 2),
        ),
        postal_rows=staged(
            "cep city_code active neighborhood",
            ("1", "20", "1", "x"),
            ("0000-0001", " +10", "", " New "),
            ("2", "10", None, "\t"),
            ("3", "10", "0"),
            ("3", "x", "1"),
            ("3", "99", " NÃO "),
            ("3", None, "f"),
            ("4", "30", "1"),
            ("4", "99", "1"),
        ),
    )
    assert to_sorted_tuples(postal_reports.postal_change_feed(spark, data)) == [
        (cep(1), "update", 2, 1, 1, "Old", "New", None, None),
        (cep(4), "insert", 8, None, 3, None, None, None, None),
    ]
    assert to_sorted_tuples(postal_reports.conflicting_postal_codes(spark, data)) == [
        (cep(1), 2, 2, 10, 10, 1),
        (cep(4), 2, 2, 99, 30, 1),
    ]
    assert to_sorted_tuples(postal_reports.retired_postal_codes(spark, data)) == [
        (cep(3), 2, "inactive", 6, day(6)),
        (cep(9), 2, "not_delivered", None, None),
    ]
    assert to_sorted_tuples(postal_reports.postal_coverage_by_state(spark, data)) == [
        ("AA", 3, 1, 2, 1),
        ("BB", 0, 0, 0, 0),
    ]
    assert to_sorted_tuples(postal_reports.quarantine_postal_rows(spark, data)) == [
        (1, "f", cep(1), "superseded", 2),
        (4, "f", cep(3), "inactive", None),
        (5, "f", cep(3), "bad_city_code", None),
        (6, "f", cep(3), "inactive", None),
        (7, "f", cep(3), "inactive", None),
        (9, "f", cep(4), "unknown_city", 8),
    ]


def test_street_name_counts_ignore_type_case_and_accents(spark, tmp_path):
    rows = [
        ("Rua São  João", "1"),
        ("AV. sao joao", "1"),
        ("Um", "1"),
        (" ", "1"),
        ("Rua Um", "x"),
    ]
    data = write_tables(
        tmp_path, postal_rows=staged("street city_code", *rows, (None, "1"))
    )
    assert to_sorted_tuples(frequent_street_names(spark, data)) == [
        ("sao joao", 2, 3),
        ("um", 1, 3),
    ]


def test_validate_addresses_reports_each_status(spark, tmp_path):
    data = write_tables(
        tmp_path,
        cities=table(CITY_COLUMNS, (1, "A", 1, 10), (2, "B", 1, 20)),
        streets=table(
            STREET_COLUMNS,
            (1, 1, "Rua", "São João"),
            (2, 1, "", "Dois"),
            (3, 1, "", "DOIS"),
            (4, 1, "", ""),
        ),
        postal_codes=table(
            POSTAL_CODE_COLUMNS,
            (cep(1), 1, 1),
            (cep(2), 1, 2),
            (cep(3), 1, 3),
            (cep(4), 2, 1),
            (cep(5), 1, 99),
            (cep(6), 1, 4),
        ),
        postal_rows=staged(
            "cep city_code street active",
            ("1", "10", " rua SAO  joao", "0"),
            ("1", "x", "Rua São João"),
            ("9", "10", "Rua São João"),
            ("4", "10", "Dois"),
            ("1", "10", None),
            ("5", "10", "Dois"),
            ("4", "20", "Rua São João"),
            ("9", "10", " "),
        ),
    )
    assert to_sorted_tuples(validate_addresses(spark, data)) == [
        (1, cep(1), 1, "confirmed", 0, None),
        (2, cep(1), None, "unknown_city", 0, None),
        (3, cep(9), 1, "unknown_code", 1, cep(1)),
        (4, cep(4), 1, "wrong_city", 2, None),
        (5, cep(1), 1, "city_only", 0, None),
        (6, cep(5), 1, "city_only", 0, None),
        (7, cep(4), 2, "wrong_street", 0, None),
        (8, cep(9), 1, "unknown_code", 0, None),
    ]


def test_geometry_validation_and_extents(spark, tmp_path):
    rows = features(
        "municipality_code geom",
        (1, None),
        (1, line()),
        (2, line([0, 0], [181, 0])),
        (2, line([180, -90])),
        (2, line([0, 3], [0, 3])),
        (2, line([4, 4], kind="Point")),
        (None, line([1], [1, 1])),
    )
    data = write_tables(tmp_path, cartography_features=rows)
    assert to_sorted_tuples(
        map_reports.check_geometries(spark, data), "id", "problem", "positions"
    ) == [
        (1, "missing", 0),
        (2, "empty", 0),
        (3, "out_of_range", 2),
        (4, "short_line", 1),
        (5, "zero_length", 2),
        (7, "out_of_range", 2),
    ]
    assert to_sorted_tuples(map_reports.municipality_extents(spark, data)) == [
        (FACE_LAYER, 1, 2, 0, *[None] * 6),
        (FACE_LAYER, 2, 4, 3, 0, -90, 180, 4, 46, -20),
    ]


def test_duplicate_feature_keys_and_property_types(spark, tmp_path):
    rows = features(
        "layer_key municipality_code external_key name properties",
        ("a", 1, "k", "", '{"n": 1, "z": null}'),
        ("a", None, "k", None, '{"n": 2.5}'),
        ("a", 2, None, "x", '{"n": "1"}'),
        ("a", 2, None, "X", "{}"),
        ("a", 2, "K", "x", "[1]"),
        ("b", 1, "k", "x", '{"N": [], "o": {}, "t": true}'),
    )
    data = write_tables(tmp_path, cartography_features=rows)
    assert to_sorted_tuples(map_reports.duplicate_feature_keys(spark, data)) == [
        ("a", None, 2, 2, 3, 4),
        ("a", "k", 2, 1, 1, 2),
    ]
    assert to_sorted_tuples(map_reports.profile_feature_properties(spark, data)) == [
        ("a", "n", "number", 2, 1, 0.5),
        ("a", "n", "string", 1, 1, 0.25),
        ("a", "z", "null", 1, 1, 0.25),
        ("b", "N", "array", 1, 1, 1),
        ("b", "o", "object", 1, 1, 1),
        ("b", "t", "boolean", 1, 1, 1),
    ]


def test_reports_joining_cities_streets_postal_codes_and_faces(spark, tmp_path):
    data = write_tables(
        tmp_path,
        states=table("id uf", (1, "AA")),
        cities=table(
            CITY_COLUMNS,
            (1, "A", 1, 1, 100),
            (2, "B", 1, 2, None, 1),
            (3, "C", 1, 3, None, 2),
            (4, "D", 9, 4, 400, 99),
        ),
        streets=table(
            STREET_COLUMNS,
            (1, 1, "Rua", "Três"),
            (2, 1, "", "rua tres"),
            (3, 1, "", "Só"),
            (4, 2, "", "Lá"),
            (5, 98, "", ""),
        ),
        postal_codes=table(
            POSTAL_CODE_COLUMNS,
            (cep(1), 1, 1, "Sé"),
            (cep(2), 2, 3, " SE"),
            (cep(3), 3, None, "Other"),
            (cep(4), 97, 96),
            (cep(5), 1, None, " "),
        ),
        cartography_features=features(
            "municipality_code name geom layer_key",
            (100, "RUA  TRES", line([0, 0], [2, 2])),
            (100, "", line([5, 5])),
            (100, "Rua Nova", None),
            (500, None, None),
            (600, "Só", line([9, 9]), "other"),
        ),
    )
    assert to_sorted_tuples(map_reports.street_face_coverage(spark, data)) == [
        (100, 1, 1, 1)
    ]
    assert to_sorted_tuples(map_reports.geocode_postal_codes(spark, data)) == [
        (cep(1), 100, "street", 1, 1, 1),
        (cep(2), 100, "municipality", 2, 3, 3),
        (cep(3), None, "none", 0, None, None),
        (cep(4), None, "none", 0, None, None),
        (cep(5), 100, "municipality", 2, 3, 3),
    ]
    assert to_sorted_tuples(city_reports.municipality_rollup(spark, data)) == [
        (1, 100, "AA", 1, 4, 3, 2, 1),
        (4, 400, None, 0, 0, 0, 0, 0),
    ]
    assert to_sorted_tuples(city_reports.check_geography_references(spark, data)) == [
        ("city_parent", "4", 99),
        ("city_state", "4", 9),
        ("face_city", "4", 500),
        ("postal_city", cep(4), 97),
        ("postal_street", cep(4), 96),
        ("postal_street_city", cep(2), 3),
        ("street_city", "5", 98),
    ]


def test_unlinked_districts_reports_each_reason(spark, tmp_path):
    cities = table(
        CITY_COLUMNS,
        (1, "Sé", 1),
        (2, " Sé ", 1, None, 200),
        (3, "Sé", 1, None, 300),
        (4, "Lá", 1, None, 400, 2),
        (5, "a ( Sé ) ", 1),
        (6, "b (Lá)", 1),
        (7, "c (SE)", 1),
        (8, "d (Sé)", 2),
        (9, "coded (Sé)", 1, None, 900),
        (10, "linked (Sé)", 1, None, None, 2),
    )
    data = write_tables(tmp_path, cities=cities)
    assert to_sorted_tuples(city_reports.unlinked_districts(spark, data)) == [
        (5, "Sé", "linkable", 2),
        (6, "Lá", "seat_not_ready", 4),
        (7, "SE", "spelling", 1),
        (8, "Sé", "no_seat", None),
    ]


def test_ledger_reports(spark, tmp_path):
    nfd_spelling = "produção"
    calls = [(name, "producao") for name in "aabc"] + [
        ("d", "produção"),
        (None, "x"),
        ("e", None),
    ]
    data = write_tables(
        tmp_path,
        migrations=table(
            "id package_name file_name environment status created_at notes",
            (1, "a", "1", "producao", "failed", day(1)),
            (2, "a", "2", "producao", "SUCCESS", day(1)),
            (3, "b", "1", "producao", "rolled_back", day(2)),
            (4, "b", "2", "producao", "success", day(1)),
            (5, "c", "1", "producao", "pending", day(1)),
            (6, "d", "1", "produção", "success", day(1), "noted"),
            (7, "d", "1", nfd_spelling, "success", day(1)),
        ),
        migration_logs=table("id migration_id", (1, 1), (2, 2), (3, 2), (4, 99)),
        ledger_calls=table(
            "call_id kind package_name environment",
            (0, "log", "z", "x"),
            *[(n, "publish", *call) for n, call in enumerate(calls, 1)],
        ),
    )
    assert to_sorted_tuples(ledger_reports.status_by_environment(spark, data)) == [
        ("producao", 4, 1, 1, 1)
    ]
    assert to_sorted_tuples(ledger_reports.logs_per_package(spark, data)) == [
        ("a", 2, 3, True),
        ("b", 2, 0, False),
        ("c", 1, 0, False),
        ("d", 2, 0, False),
    ]
    assert to_sorted_tuples(ledger_reports.environment_spellings(spark, data)) == [
        ("producao", "producao", "producao", 5, 3, 3),
        (nfd_spelling, "produção", "producao", 1, 1, 3),
        ("produção", "produção", "producao", 1, 1, 3),
    ]
    assert to_sorted_tuples(ledger_reports.environment_fix_impact(spark, data)) == [
        ("producao", 5, 3, 6, 4),
        ("produção", 1, 1, 0, 0),
    ]
    extract_df = ledger_reports.ledger_extract(spark, data)
    assert {"checksum", "applied_by"} < set(extract_df.columns)
    assert to_sorted_tuples(extract_df, "position", "id", "notes")[5:] == [
        (6, 7, None),
        (7, 6, "noted"),
    ]


def test_permissions_and_role_catalog(spark, tmp_path):
    def make_user_role(user_id, role_id, company_id):
        return (
            "user_roles",
            None,
            {"user_id": user_id, "role_id": role_id, "company_id": company_id},
        )

    access_requests = [
        ("1", "u", "c", "fly"),
        ("1", "u", "c", "fly"),
        ("2", "u", None, "fly"),
        ("3", "u", "other", "fly"),
        ("4", "u", "c", "Fly"),
        ("5", None, "c", "fly"),
        ("6", "u", "c", 7),
        ("7", "v", None, "fly"),
    ]
    events = [
        (*ids, json.dumps({"permission": name}), "access.request", day(1))
        for *ids, name in access_requests
    ]
    data = write_tables(
        tmp_path,
        app_rows=make_app_rows(
            ("permissions", "p", {"name": "fly"}),
            ("permissions", "q", {"name": "fly", "description": "second"}),
            ("roles", "r", {"name": "api_user", "description": "ours"}),
            *[
                ("role_permissions", None, {"role_id": r, "permission_id": "p"})
                for r in "rrs"
            ],
            *[
                make_user_role("u", "r", "c"),
                make_user_role("u", "s", "c"),
                make_user_role("u", "r", "d"),
            ],
            *[
                make_user_role("v", "r", None),
                make_user_role(None, "s", "c"),
                ("user_roles", None, ["broken"]),
            ],
        ),
        log_events=table(
            "id actor_user_id company_id payload event_type created_at",
            *events,
            ("8", "u", "c", "{}", "login.failed", day(2)),
        ),
    )
    assert to_sorted_tuples(access.check_permissions(spark, data)) == [
        ("1", "u", "c", "fly", True),
        ("2", "u", None, "fly", True),
        ("3", "u", "other", "fly", False),
        ("4", "u", "c", "Fly", False),
        ("5", None, "c", "fly", False),
        ("6", "u", "c", None, False),
        ("7", "v", None, "fly", True),
    ]
    assert to_sorted_tuples(access.effective_permissions(spark, data)) == [
        ("u", "c", "fly", 2, 1, day(1)),
        ("u", "d", "fly", 1, 0, None),
    ]
    catalog = {
        row[:2]: row[2:] for row in to_sorted_tuples(access.role_catalog(spark, data))
    }
    assert len(catalog) == 16
    assert catalog["role", "api_user"] == ("ours", False, 2, 2)
    assert catalog["role", "superadmin"] == ("Acesso total", True, 0, 0)
    assert catalog["permission", "fly"] == (None, False, 2, 2)
    assert catalog["permission", "use_ai"] == ("Usar copiloto de IA", True, 2, 2)
    assert catalog["permission", "view_audit"] == ("Visualizar auditoria", True, 0, 0)
