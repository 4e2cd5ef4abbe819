"""Generate small test tables and files by sampling short lists of edge-case values.

All data is synthetic, including the corrupted files and the account data. Because the lists are
short, duplicate keys, dangling references and ties are far more common than in real data. Only the
first column of each table is unique, and only the required columns are guaranteed to be non-null.
"""

from __future__ import annotations

import gzip
import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from addrforge.catalog.model import Field
from addrforge.catalog.tables import EXPORT_CATALOG
from tests.support import write_tables

FACE_LAYER = "ibge_faces_logradouros_2022"

UFS = {1: "AA", 2: "bb", 3: "CC"}
SEAT_NAMES = [
    "São Vale",
    "SÃO VALE",
    " São Vale ",
    "Sao Vale",
    "São Vále",
    "Porto",
    "Portos",
    "Ré",
    "Oz",
]
DISTRICTS = [
    "Alto (São Vale)",
    "Baixo ( Porto ) ",
    "Beira (sao  vale)",
    "A (B) (Ré)\t",
    "C (Oz) Sul",
]
CODES = [state * 100_000 + n for state in (11, 12, 13) for n in range(1, 9)]
STREETS = [
    "Rua das Flores",
    "RUA das Flores",
    "rua, das Flores ",
    "Av. Central",
    "Av Central",
    "Av.Central",
    "Av - Central",
    "Rua",
    "Rua.",
    "Rua - - X",
    "PRAÇA\tUm",
    "Praca Um",
    "Viaduto Sul",
    "Via; Sul",
    " Beco 😀 ",
    "Rua Colada",
    "Travessa " + "longa " * 60,
    "",
    " ",
    None,
]
NAMES = [
    "das Flores",
    "DAS  FLORES",
    "das Flôres",
    "Central",
    "Um",
    "Ab",
    "",
    "das Flores do Campo Alto",
    "das Flores do Campo Altos",
    "das Flores do Campo Alta",
    "aaa",
    "aaaa",
    "😀😀😀 Doce",
]
TEXTS = [
    "Centro",
    "centro ",
    "Céntro",
    "Céntro",
    'o "tal"; a, b\nc\\',
    "é" * 300,
    "\t",
    "",
    None,
]
RAW_CEPS = [
    "01310-100",
    "1310100",
    "013101009",
    "abc",
    "",
    None,
    *(str(n) for n in range(1, 25)),
]
CITY_CODES = [
    "1",
    " 2 ",
    "+3",
    "004",
    "5",
    "6",
    "7",
    "8",
    "-1",
    "99",
    "1.0",
    "١",
    "9" * 19,
    "",
    None,
]
FLAGS = ["1", "1", "1", "1", "", None, "2", "0", " NÃO ", "F"]
PACKAGES = [
    "P_A_V1_00002_X",
    "P_A_V1_00010_Y",
    "P_A_V1_2_Z",
    "P_A_V1_x",
    "short",
    "p_a_v1_-3_é",
]
ENVIRONMENTS = ["produção", "producao", "Produção", "produção", "homologação", "dev"]
STATUSES = ["success", "SUCCESS", "failed", "Rolled_Back", "pending", "ok", "odd"]
PERMISSIONS = ["view_users", "use_ai", "USE_AI", "custom", "7"]


def _random_timestamp(rng: Random) -> datetime:
    """Return a random timestamp around New York's spring-forward DST gap."""
    return datetime(2026, 3, 8, 1) + timedelta(
        minutes=5 * rng.randrange(40), seconds=rng.choice([0, 0, 1.5])
    )


def _random_choice_or_none(rng: Random, values, null_probability: float = 0.3):
    return None if rng.random() < null_probability else rng.choice(values)


def _random_position(rng: Random) -> list[float]:
    return [-46.5 + rng.randrange(9) * 0.0007, -23.5 + rng.randrange(9) * 0.0007]


def _random_line(rng: Random) -> list[list[float]]:
    return [_random_position(rng) for _ in range(rng.choice([1, 2, 2, 3]))]


def _random_geometry(rng: Random) -> dict | None:
    point = _random_position(rng)
    geometry_type, coordinates = rng.choice(
        [
            *[("LineString", [_random_line(rng)])] * 8,
            ("MultiLineString", [_random_line(rng), _random_line(rng)]),
            ("MultiLineString", [[], _random_line(rng), None]),
            ("MultiPoint", [_random_line(rng)]),
            ("Point", [[point]]),
            (
                "Point",
                [
                    [
                        [
                            point[0] + rng.uniform(-0.004, 0.004),
                            point[1] + rng.uniform(-0.004, 0.004),
                        ]
                    ]
                ],
            ),
            ("LineString", [[point, point]]),
            (
                "LineString",
                [
                    [
                        point,
                        rng.choice(
                            [[180.5, 0.0], [0.0], [math.nan, 0.0], [None, 1.0], None]
                        ),
                    ]
                ],
            ),
            ("LineString", rng.choice([None, [], [[]]])),
            (rng.choice(["Polygon", None]), [_random_line(rng)]),
        ]
    )
    return _random_choice_or_none(
        rng, [{"type": geometry_type, "srid": 4326, "coordinates": coordinates}], 0.05
    )


def _random_geography_tables(rng: Random) -> dict[str, list[dict]]:
    city_ids = list(range(1, 44))
    properties = [
        '{"a":1,"b/c":"1"}',
        '{"a":null,"A":[1.5],"o":{}}',
        '{"a":true}',
        "{}",
        "[]",
        "{",
        None,
    ]
    return {
        "states": [
            {
                "id": n,
                "external_code": min(n, 2),
                "name": uf,
                "uf": uf,
                "ibge_state_code": 10 + min(n, 2),
            }
            for n, uf in UFS.items()
        ],
        "cities": [
            {
                "id": n,
                "name": rng.choice(SEAT_NAMES + DISTRICTS),
                "state_id": rng.choice([1, 1, 1, 2, 2, 3, 4]),
                "external_code": _random_choice_or_none(rng, range(1, 20), 0.15),
                "ibge_municipality_code": _random_choice_or_none(rng, CODES, 0.6),
                "parent_city_id": _random_choice_or_none(rng, city_ids, 0.7),
                "updated_at": _random_choice_or_none(rng, [_random_timestamp(rng)]),
            }
            for n in range(1, 41)
        ],
        "streets": [
            {
                "id": n,
                "city_id": city_id,
                "street_type": street_type,
                "name": name,
                "updated_at": _random_timestamp(rng),
            }
            for n, (city_id, street_type, name) in enumerate(
                dict.fromkeys(
                    (
                        rng.choice([1, 1, 2, rng.choice(city_ids)]),
                        rng.choice(["Rua", "rua", "Av", "Av.", "Avenida", ""]),
                        rng.choice(NAMES),
                    )
                    for _ in range(90)
                ),
                start=1,
            )
        ],
        "postal_codes": [
            {
                "cep": f"{n:08d}",
                "city_id": rng.choice([1, 1, 2, rng.choice(city_ids)]),
                "street_id": _random_choice_or_none(rng, range(1, 95)),
                "neighborhood_name": rng.choice(TEXTS),
                "complement_hint": rng.choice(TEXTS),
                "updated_at": _random_choice_or_none(rng, [_random_timestamp(rng)]),
            }
            for n in rng.sample(range(90), 60)
        ],
        "cartography_features": [
            {
                "id": n,
                "layer_key": rng.choice(
                    [FACE_LAYER, FACE_LAYER, "address_points", "faces_antigas"]
                ),
                "municipality_code": _random_choice_or_none(
                    rng, [*CODES, *CODES[:2] * 12, 42, -100_001], 0.1
                ),
                "external_key": _random_choice_or_none(
                    rng, [f"{code}|1||" for code in CODES[:2]]
                ),
                "name": _random_choice_or_none(
                    rng, ["RUA DAS FLORES", "Rua das  Flôres", "Central", " ", ""], 0.1
                ),
                "geom": _random_geometry(rng),
                "properties": rng.choice(properties),
            }
            for n in rng.sample(range(1, 1000), 200)
        ],
        "postal_rows": [
            {
                "row_no": n,
                "file_path": f"file{n % 3}.csv",
                "uf": rng.choice(["AA", "aa", "ALL"]),
                **_random_postal_fields(rng),
                "received_at": _random_timestamp(rng)
                + timedelta(hours=rng.choice([0, 21])),
            }
            for n in rng.sample(range(-50, 10**15), 400)
        ],
    }


def _random_postal_fields(rng: Random) -> dict:
    texts = rng.choice([["Centro"], TEXTS])
    return {
        "cep": rng.choice(RAW_CEPS),
        "street": rng.choice(STREETS if texts is TEXTS else STREETS[:1]),
        "complement": rng.choice(texts),
        "neighborhood": rng.choice(texts),
        "city_code": rng.choice(CITY_CODES if texts is TEXTS else CITY_CODES[:1]),
        "active": rng.choice(FLAGS),
    }


def _random_ledger_tables(rng: Random) -> dict[str, list[dict]]:
    keys = [
        (p, f, e)
        for p in PACKAGES[:-1]
        for f in ("a.sql", "b.sql")
        for e in ENVIRONMENTS
    ]
    return {
        "migrations": [
            {
                "id": 2 * n,
                **dict(
                    zip(("package_name", "file_name", "environment"), key, strict=True)
                ),
                "status": rng.choice(STATUSES),
                "applied_at": _random_choice_or_none(rng, [_random_timestamp(rng)]),
                "notes": rng.choice(TEXTS),
                "created_at": datetime(2026, 1, rng.randint(1, 2)),
                "updated_at": _random_timestamp(rng),
            }
            for n, key in enumerate(rng.sample(keys, 30))
        ],
        "migration_logs": [
            {
                "id": n,
                "migration_id": rng.randrange(70),
                "step_order": rng.randint(-3, 9),
                "step_description": "step",
                "log_level": "INFO",
                "log_message": "step",
                "logged_at": _random_timestamp(rng),
            }
            for n in range(60)
        ],
        "ledger_calls": [
            {
                "call_id": n,
                "kind": rng.choice(["publish", "register", "rollback", "log", "LOG"]),
                "package_name": _random_choice_or_none(rng, PACKAGES, 0.1),
                "file_name": _random_choice_or_none(rng, ["a.sql", "b.sql", ""], 0.1),
                "environment": _random_choice_or_none(rng, ENVIRONMENTS, 0.1),
                "batch_date": _random_choice_or_none(rng, ["01.02.2026", "03.04.2026"]),
                "status": _random_choice_or_none(rng, STATUSES),
                "log_level": _random_choice_or_none(rng, ["WARNING", ""]),
                "message": rng.choice(TEXTS),
                "called_at": _random_timestamp(rng),
            }
            for n in rng.sample(range(10**12), 250)
        ],
    }


def _random_field_value(rng: Random, field: Field, is_edge_case: bool) -> object:
    if is_edge_case:
        timestamps = [
            "2026-02-30T10:00:00",
            "2026-03-08 02:30:00",
            "2026-03-08T24:00:00",
            "0000-01-01T00:00:00",
        ]
        texts = ["", "  ", "\t", "x" * 501, "a-", "a@b.co\n", "true", "5", "Active"]
        return rng.choice(
            [
                None,
                None,
                True,
                7,
                2.5,
                2**31,
                -(2**31),
                10**8,
                {"a": [1]},
                *texts,
                *timestamps,
            ]
        )
    if field.target:
        return f"{field.target[0]}{min(rng.randrange(12), rng.randrange(12))}"
    if field.allowed:
        return rng.choice(field.allowed)
    if field.name == "name":
        return rng.choice(
            [*PERMISSIONS, "superadmin", "api_user", f"n{rng.randrange(9)}"]
        )
    values_by_kind = {
        "bool": False,
        "int": rng.randrange(4),
        "decimal": -1.25,
        "timestamp": "2026-03-08T02:30:00",
    }
    string_value = f"w{rng.randrange(40)}" + (
        "@example.com" if field.name == "email" else ""
    )
    return values_by_kind.get(field.kind, string_value)


def _random_service_tables(rng: Random) -> dict[str, list[dict]]:
    app_rows = [{"table_name": "undeclared", "id": "u1", "doc": '{"user_id":"u1"}'}]
    for table in EXPORT_CATALOG:
        for n in range(24):
            doc = json.dumps(
                {
                    field.name: _random_field_value(rng, field, rng.random() < 0.05)
                    for field in table.fields
                    if rng.random()
                    > (0.3 if field.nullable or field.default is not None else 0.02)
                }
            )
            if rng.random() < 0.05:
                doc = rng.choice(
                    [None, "", "null", f"[{doc}]", doc[:-1], f"{doc} x", "{'a':1}"]
                )
            row_id = _random_choice_or_none(rng, [f"{table.name[0]}{n % 20}"], 0.03)
            app_rows.append({"table_name": table.name, "id": row_id, "doc": doc})
    rng.shuffle(app_rows)
    payloads = [
        json.dumps({"permission": permission})
        for permission in [*PERMISSIONS * 3, 7, None]
    ]
    events = [
        {
            "id": f"e{n}",
            "event_type": rng.choice(
                ["access.request", "login.failed", "login.failed", "Login.Failed"]
            ),
            "severity": rng.choice(["info", "error", "INFO", ""]),
            "actor_user_id": _random_choice_or_none(
                rng, ["u0", "u0", "u1", "u2", "u3", "c0"], 0.1
            ),
            "company_id": _random_choice_or_none(
                rng, ["c0", "c1", "c2", "c3", "", "*"]
            ),
            "workspace_id": _random_choice_or_none(
                rng, ["w0", "w1", "w2", "w3", "w99"]
            ),
            "project_id": _random_choice_or_none(rng, ["p0", "p1", "p2", "p3", "p99"]),
            "message": "note",
            "payload": rng.choice([*payloads, "[]", "{", "null"]),
            "created_at": _random_timestamp(rng),
        }
        for n in range(240)
    ]
    return {
        "app_rows": [{"row_no": 3 * n, **row} for n, row in enumerate(app_rows)],
        "log_events": events + rng.choices(events, k=40),
    }


def _random_postal_file(rng: Random) -> bytes:
    delimiter = rng.choice(",;\t")

    def format_csv_field(value: str | None) -> str:
        value = value or ""
        needs_quotes = any(character in value for character in f'{delimiter}"\n')
        return (
            '"' + value.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.1
            else value
        )

    lines = [delimiter.join(["cep", "rua", "c", "b", "cidade", "ativo"])]
    for _ in range(25):
        fields = [
            format_csv_field(value) for value in _random_postal_fields(rng).values()
        ]
        malformed_rows = [
            fields[:5],
            [*fields, "x"],
            [" "] * 6,
            ['""'] * 7,
            [""],
            [fields[0], 'a"b', '"a"b', *fields[3:]],
        ]
        lines.append(
            delimiter.join(
                rng.choice(malformed_rows) if rng.random() < 0.25 else fields
            )
        )
    line_ending = rng.choice(["\n", "\r\n"])
    text = (
        rng.choice(["", line_ending])
        + line_ending.join(lines)
        + rng.choice(["", line_ending, " – ", "\x81"])
    )
    return text.encode(
        rng.choice(["utf-8", "utf-8-sig", "cp1252", "latin-1"]), "replace"
    )


def _random_face_file(rng: Random) -> bytes:
    def random_element() -> object:
        geometry_type, coordinates = rng.choice(
            [
                *[("LineString", _random_line(rng))] * 5,
                ("MultiLineString", [_random_line(rng), [], _random_line(rng)]),
                ("MultiPoint", [[1, 2], [3.5, 4, 5]]),
                (
                    "Point",
                    rng.choice([_random_position(rng), [], "here", _random_line(rng)]),
                ),
                (
                    "LineString",
                    rng.choice(
                        [None, [], _random_position(rng), [_random_line(rng)], 0]
                    ),
                ),
                (rng.choice(["Polygon", "linestring", None]), _random_line(rng)),
            ]
        )
        properties = {
            "CD_SETOR": rng.choice([" 1 ", 1, "s" * 300]),
            "CD_QUADRA": rng.choice([None, 0, False, "0", 12]),
            "NM_TIP_LOG": rng.choice(["RUA ", " ", None]),
            "NM_LOG": rng.choice(["DAS FLORES", "ç" * 600, ""]),
            **rng.choice(
                [{}, {"ibge_municipality_code": 5}, {"extra": {"a": [1, None]}}]
            ),
        }
        feature = {
            "type": rng.choice([*["Feature"] * 9, "feature"]),
            "geometry": _random_choice_or_none(
                rng, [{"type": geometry_type, "coordinates": coordinates}], 0.1
            ),
            "properties": rng.choice([*[properties] * 8, None, []]),
        }
        return rng.choice([*[feature] * 12, None, 3, json.dumps(feature)])

    valid_json = json.dumps(
        {"features": [random_element() for _ in range(8)]}, ensure_ascii=False
    )
    no_features_json = json.dumps(
        {"features": rng.choice([None, False, 0, "", {}, [], {"a": 1}, "0", True])}
    )
    text = rng.choice(
        [
            *[valid_json] * 7,
            no_features_json,
            no_features_json,
            no_features_json,
            "{}",
            valid_json[:-9],
            f"{valid_json}}}",
            f"[{valid_json}]",
            "null",
            "",
        ]
    )
    return text.encode(rng.choice(["utf-8", "utf-8-sig"]))


def _random_registry_file(rng: Random) -> bytes:
    def random_entry() -> dict:
        code = rng.choice(CODES)
        uf = {"UF": {"sigla": f" {UFS[code // 100_000 - 10]}"}}
        return {
            "id": rng.choice([code, code, code, f" {code}", None, 1.5]),
            "nome": rng.choice([*SEAT_NAMES, "Sãn Vali", "Ort", " ", None]),
            "microrregiao": rng.choice(
                [{"mesorregiao": uf}, {"mesorregiao": {"UF": {"sigla": " "}}}, None]
            ),
            "regiao-imediata": rng.choice([*[{"regiao-intermediaria": uf}] * 4, 3]),
        }

    return json.dumps([*(random_entry() for _ in range(20)), None, [], "note"]).encode()


def _random_delivery_files(rng: Random) -> dict[str, bytes]:
    def random_text_file(make_line, edge_case_lines: list[str]) -> bytes:
        return (
            rng.choice(["\n", "\r\n"])
            .join(rng.sample([*(make_line() for _ in range(12)), *edge_case_lines], 15))
            .encode()
        )

    def random_city_line() -> str:
        name = rng.choice([*SEAT_NAMES, *DISTRICTS, "Alto, do Rio"])
        return f" {rng.randint(10, 30)} ,{name},{rng.randint(1, 5)}\t"

    def random_code_line() -> str:
        return (
            str(rng.choice(CODES))
            + rng.choice(["\t", "  ", " \t ", " "])
            + rng.choice(SEAT_NAMES)
        )

    files = {
        "states/states.csv": "1,Alfa,AA,11\r\n\r\n3,Gama,CC,13\n4,Délta,DD,14".encode(),
        "municipalities/a.json": _random_registry_file(rng),
        "municipalities/b.json.gz": gzip.compress(_random_registry_file(rng)),
        "municipalities/cut.json.gz": gzip.compress(_random_registry_file(rng))[:50],
        "municipalities/error.json": b'{"error":1}',
        "postal/AA/empty.cepaberto.csv": b"",
        "postal/AA/other.csv": _random_postal_file(rng),
        "postal/AA/old/deep.cepaberto.csv": _random_postal_file(rng),
        "faces/91100001_faces_de_logradouros_2022.json": _random_face_file(rng),
    }
    for name in "ab":
        files[f"cities/{name}.csv"] = random_text_file(
            random_city_line, ["", "id,name,state", "17,No State", "8,Open,", "9,,1"]
        )
        files[f"codes/{name}.txt"] = random_text_file(
            random_code_line,
            ["", " # note", "abc", "x\tName", "1100001", "+5 A", "-5\tA\tB"],
        )
    for folder in ("AA", "aa", "B b+", "CC"):
        for name in ("x.cepaberto_1.csv", "X.CEPABERTO_10.CSV"):
            files[f"postal/{folder}/{name}"] = _random_postal_file(rng)
    for folder in ("faces", "faces/AA", "faces/bb/new"):
        for code in rng.sample(CODES, 14):
            name = f"{code}_faces_de_logradouros_2022.json"
            files[f"{folder}/{rng.choice([name, name.upper()])}"] = _random_face_file(
                rng
            )
    return dict(rng.sample(sorted(files.items()), len(files)))


def write_dataset(output_dir: Path, seed: int = 1) -> str:
    """Generate a complete edge-case dataset and write it to ``output_dir``."""
    rng = Random(seed)
    return write_tables(
        output_dir,
        _random_delivery_files(rng),
        **_random_geography_tables(rng),
        **_random_ledger_tables(rng),
        **_random_service_tables(rng),
    )
