"""Brute-force Python reference implementations of the file ingestion and graph jobs.

They share no logic with the library, using row-by-row processing, nested loops and the standard
CSV and JSON parsers. A method named after a query returns that query's expected rows.
"""

from __future__ import annotations

import codecs
import csv
import gzip
import io
import json
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime

from addrforge.functions.addresses import STREET_TYPES
from tests.support import read_delivery_files, stored

AS_OF = datetime(2026, 7, 1)
FACE_LAYER = "ibge_faces_logradouros_2022"
CODE = "ibge_municipality_code"
FIELDS = ("cep", "street", "complement", "neighborhood", "city_code", "active")
DEPTHS = {"Point": 1, "MultiPoint": 2, "LineString": 2, "MultiLineString": 3}


def select_fields(row: dict, names: str, **extra_fields) -> dict:
    return {name: row.get(name) for name in names.split()} | extra_fields


def integer(text: object) -> int | None:
    text = str(text).strip()
    return int(text) if re.fullmatch("[+-]?[0-9]{1,18}", text) else None


def fold(text: str) -> str:
    unaccented = "".join(
        c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn"
    )
    return " ".join(unaccented.lower().split())


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right, 1):
            row.append(min(row[-1] + 1, prev_row[j] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]


def connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted([components[src], components[dst]], key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def parse_json(content: bytes | str | None) -> object:
    try:
        return json.loads(content)
    except (TypeError, ValueError):
        return None


def split_street(street: str) -> tuple[str, str]:
    text = street.strip()
    matches = [
        t
        for t in STREET_TYPES
        if re.match(re.escape(t) + r"([ \t,.;-]|\Z)", text, re.I)
    ]
    street_type = max(matches, key=len, default="")
    name = (
        re.sub(r"\A\s*[,.;-]*\s*", "", text[len(street_type) :]) if street_type else ""
    )
    return street_type.strip(), (name or text)[:255]


def decode(content: bytes) -> tuple[str, str, str]:
    """Return the detected encoding, delimiter and decoded text of a postal file."""

    def can_decode(encoding: str) -> bool:
        try:
            codecs.getincrementaldecoder(encoding)().decode(
                content[:65536], len(content) < 65536
            )
        except UnicodeDecodeError:
            return False
        return True

    encoding = next(filter(can_decode, ["utf-8", "cp1252", "latin-1"]))
    text = content.removeprefix(codecs.BOM_UTF8).decode(encoding, "replace")
    char_counts = Counter(next((line for line in text.split("\n") if line.strip()), ""))
    if char_counts[";"] >= 5 or char_counts[";"] > char_counts[","]:
        return encoding, ";", text
    return encoding, "\t" if char_counts["\t"] >= 5 else ",", text


def records(path: str, content: bytes) -> list[dict]:
    _, delimiter, text = decode(content)
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
    valid_rows = [row[:6] for row in reader if len(row) >= 6 and "".join(row).strip()]
    return [
        {"path": path, "record_no": record_no, **dict(zip(FIELDS, record, strict=True))}
        for record_no, record in enumerate(valid_rows, 1)
    ]


def get_positions(geom: dict | None) -> list:
    return [
        point for line in (geom or {}).get("coordinates") or [] for point in line or []
    ]


def is_valid_geometry(geom: dict | None) -> bool:
    points = [[*(point or []), None, None][:2] for point in get_positions(geom)]
    return bool(points) and all(
        None not in p and abs(p[0]) <= 180 and abs(p[1]) <= 90 for p in points
    )


def position_summary(geom: dict | None) -> dict:
    points = get_positions(geom)
    first = [*((points and points[0]) or []), None, None]
    return {"positions": len(points), "first_lon": first[0], "first_lat": first[1]}


def _normalize_to_lines(coordinates: object, depth: int) -> list:
    def has_valid_shape(value: object, depth: int) -> bool:
        if depth == 0:
            return isinstance(value, int | float)
        is_list = isinstance(value, list) and (depth > 1 or len(value) >= 2)
        return is_list and all(has_valid_shape(item, depth - 1) for item in value)

    if not has_valid_shape(coordinates, depth):
        return []
    lines = {1: [[coordinates]], 2: [coordinates], 3: coordinates}[depth]
    return [[[float(coord) for coord in point] for point in line] for line in lines]


def _parse_face(code: int, feature: dict) -> dict:
    def get_object(name: str) -> dict:
        return feature[name] if isinstance(feature.get(name), dict) else {}

    def get_props(*names: str) -> list[str]:
        return [str(get_object("properties").get(name) or "").strip() for name in names]

    geom_type = get_object("geometry").get("type")
    coordinates = get_object("geometry").get("coordinates")
    accepted = geom_type in DEPTHS and coordinates is not None
    return {
        "layer_key": FACE_LAYER,
        "municipality_code": code,
        "external_key": "|".join(
            [str(code), *get_props("CD_SETOR", "CD_QUADRA", "CD_FACE")]
        )[:255],
        "name": " ".join(filter(None, get_props("NM_TIP_LOG", "NM_TIT_LOG", "NM_LOG")))[
            :500
        ],
        "geom_type": geom_type,
        "accepted": accepted,
        "geom": accepted
        and {
            "type": geom_type,
            "srid": 4326,
            "coordinates": _normalize_to_lines(coordinates, DEPTHS[geom_type]),
        },
        "properties": json.dumps(get_object("properties") | {CODE: str(code)}),
    }


class ReferenceModel:
    """In-memory copy of a data directory's tables, which the job methods mutate in place."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.files = read_delivery_files(data_dir)
        self.states, self.cities, self.streets, self.features = (
            stored(data_dir, name)
            for name in ("states", "cities", "streets", "cartography_features")
        )
        self.postal_codes = {
            row["cep"]: row for row in stored(data_dir, "postal_codes")
        }
        for row in self.cities + self.streets:
            row["old_id"] = row["id"]
        self.new_ids = iter(range(10**15, 10**16))

    def _section(self, name: str) -> list[tuple[str, bytes]]:
        return [
            (path, content)
            for path, content in self.files.items()
            if path.startswith(f"{name}/")
        ]

    def _lines(self, section: str) -> list[tuple[str, int, str]]:
        return [
            (path, line_no, line.strip())
            for path, content in self._section(section)
            for line_no, line in enumerate(content.decode().split("\n"), 1)
            if line.strip()
        ]

    @staticmethod
    def _by(rows: list[dict], column: str) -> dict:
        """Index rows by a column's non-null values, keeping the lowest id for each key."""
        sorted_rows = sorted(rows, key=lambda row: -row["id"])
        return {row[column]: row for row in sorted_rows if row[column] is not None}

    def _listed(self, section: str) -> list[dict]:
        rows = []
        for path, line_no, line in self._lines(section):
            parts, state = None, "0"
            if section == "cities":
                if line.count(",") >= 2:
                    code, *name, state = line.split(",")
                    parts = code, ",".join(name)
            elif line.startswith("#"):
                continue
            elif "\t" in line or re.match(r"[0-9]{1,18}\s", line):
                code, name = line.split("\t" if "\t" in line else None, 1)
                parts = code, name.strip()
            row = select_fields({}, "code name state_code", path=path, line_no=line_no)
            if parts is None or None in (integer(parts[0]), integer(state)):
                rows.append(row | {"reason": "bad_integer" if parts else "bad_shape"})
            else:
                state_code = integer(state) if section == "cities" else None
                values = {
                    "code": integer(parts[0]),
                    "name": parts[1],
                    "state_code": state_code,
                }
                rows.append(row | values | {"reason": None})
        return rows

    def audit_reference_lines(self) -> list[dict]:
        return self._listed("cities") + self._listed("codes")

    def seed_geography(self) -> list[dict]:
        for _, _, line in self._lines("states"):
            code, name, uf, ibge_code = line.split(",")
            if uf not in self._by(self.states, "uf"):
                self.states.append({"id": next(self.new_ids), "uf": uf})
            state = self._by(self.states, "uf")[uf]
            state.update(
                name=name, external_code=int(code), ibge_state_code=int(ibge_code)
            )
        states = self._by(self.states, "external_code")
        cities = self._by(self.cities, "external_code")
        latest_lines = {
            line["code"]: line
            for line in self._listed("cities")
            if line["state_code"] in states
        }
        for code, line in sorted(latest_lines.items()):
            if code not in cities:
                cities[code] = {
                    "id": next(self.new_ids),
                    "external_code": code,
                    "parent_city_id": None,
                }
                self.cities.append(cities[code])
            state_id = states[line["state_code"]]["id"]
            cities[code].update(
                {CODE: None}, name=line["name"], state_id=state_id, updated_at=AS_OF
            )
        deduplicated = {}
        for city in sorted(
            self.cities,
            key=lambda c: (c["external_code"] is None, c["external_code"], c["id"]),
        ):
            deduplicated.setdefault((city["state_id"], city["name"]), city)
        self.cities = list(deduplicated.values())
        ufs = {state["id"]: state["uf"] for state in self.states}
        columns = f"name old_id external_code {CODE} parent_city_id updated_at"
        return [
            select_fields(c, columns, uf=ufs[c["state_id"]])
            for c in self.cities
            if c["state_id"] in ufs
        ]

    def entries(self) -> list[tuple[str, str, int]]:
        def get_text(value: object, *path: str) -> str:
            for key in path:
                value = value.get(key) if isinstance(value, dict) else None
            return (value or "").strip()

        entries = []
        for path, content in self._section("municipalities"):
            try:
                document = parse_json(
                    gzip.decompress(content) if path.endswith(".gz") else content
                )
            except EOFError:
                continue
            for item in document if isinstance(document, list) else []:
                uf = get_text(
                    item, "microrregiao", "mesorregiao", "UF", "sigla"
                ) or get_text(
                    item, "regiao-imediata", "regiao-intermediaria", "UF", "sigla"
                )
                if (
                    uf
                    and get_text(item, "nome")
                    and integer(item.get("id")) is not None
                ):
                    entries.append(
                        (uf.upper(), get_text(item, "nome"), integer(item["id"]))
                    )
        return entries

    def export_municipalities(self) -> list[dict]:
        return [
            {"position": position, "uf": uf, "name": name, "code": code}
            for position, (uf, name, code) in enumerate(sorted(self.entries()), 1)
        ]

    def _cities_of(self, uf: str) -> list[dict]:
        state_ids = {state["id"] for state in self.states if state["uf"].upper() == uf}
        return [city for city in self.cities if city["state_id"] in state_ids]

    def _namesakes(self, uf: str, name: str) -> list[dict]:
        return [
            city
            for city in self._cities_of(uf)
            if city["name"].strip(" ").lower() == name.lower()
        ]

    def _set_codes(self, entries: list[tuple[str, str, int]]) -> tuple[int, int]:
        cities_by_code = self._by(self.cities, CODE)
        matches = [
            (city["id"], code)
            for uf, name, code in entries
            if code not in cities_by_code
            for city in self._namesakes(uf, name)
        ]
        updates = {
            code: city_id
            for city_id, code in sorted(dict(matches).items(), reverse=True)
        }
        cities_by_id = self._by(self.cities, "id")
        for code, city_id in updates.items():
            cities_by_id[city_id].update({CODE: code}, updated_at=AS_OF)
        return len(matches), len(updates)

    def _seat_pairs(self) -> list[tuple[dict, int]]:
        parents = [
            c
            for c in self.cities
            if c[CODE] is not None and c["parent_city_id"] is None
        ]
        return [
            (city, parent["id"])
            for city in self.cities
            if city[CODE] is None and city["parent_city_id"] is None
            if (match := re.search(r"\(([^)]+)\)\s*$", city["name"]))
            for parent in parents
            if parent["state_id"] == city["state_id"]
            and parent["name"].strip(" ") == match[1].strip(" ")
        ]

    def backfill_cities(self) -> list[dict]:
        self._set_codes(self.entries())
        for city, parent_id in sorted(self._seat_pairs(), key=lambda pair: -pair[1]):
            city.update(parent_city_id=parent_id, updated_at=AS_OF)
        return [
            select_fields(city, f"id {CODE} parent_city_id updated_at")
            for city in self.cities
        ]

    def preview_city_backfill(self) -> list[dict]:
        counts = {
            "entries": len(self.entries()),
            "parent_matches": len(self._seat_pairs()),
        }
        counts["code_matches"], counts["codes_set"] = self._set_codes(self.entries())
        return [
            counts
            | {"parents_set": len({city["id"] for city, _ in self._seat_pairs()})}
        ]

    def backfill_cities_from_list(self) -> list[dict]:
        states = self._by(self.states, "ibge_state_code")
        old_codes = [c[CODE] for c in self.cities]
        lines = sorted(
            (line["code"], line["name"])
            for line in self._listed("codes")
            if not line["reason"]
        )
        entries = [
            (states.get(int(code / 100_000)), name, code) for code, name in lines
        ]
        self._set_codes(
            [
                (state["uf"].upper(), name, code)
                for state, name, code in entries
                if state
            ]
        )
        pairs = zip(self.cities, old_codes, strict=True)
        return [
            select_fields(city, f"id {CODE} updated_at", old_code=old)
            for city, old in pairs
        ]

    def backfill_until_stable(self) -> list[dict]:
        targets = {
            c["id"]: code
            for uf, name, code in self.entries()
            for c in self._namesakes(uf, name)
        }
        old_codes = {city["id"]: city[CODE] for city in self.cities}
        codes, assigned_round = dict(old_codes), {}
        for round_no in range(1, len(codes) + 2):
            used_codes = set(codes.values())
            updates = {
                code: i
                for i, code in sorted(targets.items(), reverse=True)
                if code not in used_codes
            }
            if not updates:
                break
            for code, city_id in updates.items():
                codes[city_id], assigned_round[city_id] = code, round_no
        return [
            {
                "id": i,
                "target_code": target,
                "old_code": old_codes[i],
                "final_code": codes[i],
                "round": assigned_round.get(i),
                "outcome": (
                    "assigned"
                    if i in assigned_round
                    else "already" if codes[i] == target else "blocked"
                ),
            }
            for i, target in targets.items()
        ]

    def unmatched_municipalities(self) -> list[dict]:
        rows = []
        cities_by_code = self._by(self.cities, CODE)
        for uf, name, code in set(self.entries()):
            matched_codes = [city[CODE] for city in self._namesakes(uf, name)]
            conditions = {
                "no_namesake": not matched_codes,
                "code_taken": code in cities_by_code,
                "ambiguous": len(matched_codes) > 1,
                "other_code": matched_codes != [None],
                "ready": True,
            }
            if code not in matched_codes:
                reason = next(
                    reason for reason, applies in conditions.items() if applies
                )
                details = {
                    "namesakes": len(matched_codes),
                    "holder_id": cities_by_code.get(code, {}).get("id"),
                }
                rows.append(
                    {"uf": uf, "name": name, "code": code, "reason": reason, **details}
                )
        return rows

    def suggest_city_matches(self) -> list[dict]:
        rows = []
        cities_by_code = self._by(self.cities, CODE)
        for uf, name, code in {
            entry for entry in self.entries() if entry[2] not in cities_by_code
        }:
            uncoded = [city for city in self._cities_of(uf) if city[CODE] is None]
            scored = [
                (edit_distance(fold(name), fold(c["name"])), c["id"], c["name"])
                for c in uncoded
            ]
            if matches := [candidate for candidate in scored if candidate[0] <= 2]:
                best = dict(
                    zip(("distance", "city_id", "city_name"), min(matches), strict=True)
                )
                rows.append(
                    {
                        "uf": uf,
                        "name": name,
                        "code": code,
                        "candidates": len(matches),
                        **best,
                    }
                )
        return rows

    def _postal_files(self) -> list[tuple[str, bytes]]:
        return [
            (path, content)
            for path, content in self._section("postal")
            if path.count("/") == 2
            and re.fullmatch(r".*cepaberto.*\.csv", path.split("/")[2].lower())
        ]

    def profile_postal_dialects(self) -> list[dict]:
        return [
            {
                "path": path,
                "uf": path.split("/")[1].upper(),
                "load_order": load_order,
                "size_bytes": len(content),
                "encoding": decode(content)[0],
                "has_bom": content.startswith(codecs.BOM_UTF8),
                "delimiter": {";": "semicolon", "\t": "tab", ",": "comma"}[
                    decode(content)[1]
                ],
            }
            for load_order, (path, content) in enumerate(self._postal_files(), 1)
        ]

    def scan_postal_csv(self) -> list[dict]:
        return [record for file in self._postal_files() for record in records(*file)]

    def _valid_records(self) -> list[dict]:
        cities = self._by(self.cities, "external_code")
        return [
            record
            | {
                "cep": re.sub("[^0-9]", "", record["cep"])[:8].rjust(8, "0"),
                "city_id": cities.get(integer(record["city_code"]), {}).get("id"),
            }
            for record in self.scan_postal_csv()
            if integer(record["city_code"]) is not None
            if record["active"].strip().lower()
            not in "0 false f n no inativo nao não".split()
        ]

    def load_postal_codes(self) -> list[dict]:
        for record in self._valid_records():
            if record["city_id"] is not None:
                self.postal_codes.setdefault(record["cep"], {"street_id": None}).update(
                    select_fields(record, "cep city_id", updated_at=AS_OF),
                    neighborhood_name=record["neighborhood"].strip()[:255] or None,
                    complement_hint=record["complement"].strip()[:255] or None,
                )
        return list(self.postal_codes.values())

    def resume_postal_load(self) -> list[dict]:
        valid_records = self._valid_records()
        matched_records = [
            record for record in valid_records if record["city_id"] is not None
        ]
        stages = {
            "records": self.scan_postal_csv(),
            "valid_records": valid_records,
            "known_city": matched_records,
            "applied": {record["cep"]: record for record in matched_records}.values(),
        }
        counts = {
            name: Counter(record["path"] for record in rows)
            for name, rows in stages.items()
        }
        file_stats = [
            {"path": p} | {name: counts[name][p] for name in stages}
            for p, _ in self._postal_files()
        ]
        return [
            *file_stats,
            {"path": "TOTAL"} | {name: len(rows) for name, rows in stages.items()},
        ]

    def load_streets(self) -> list[dict]:
        streets = {
            (row["city_id"], row["street_type"], row["name"]): row
            for row in self.streets
        }
        for cep, record in {
            record["cep"]: record for record in self._valid_records()
        }.items():
            if record["city_id"] is not None and record["street"].strip():
                street_type, name = split_street(record["street"])
                key = {
                    "city_id": record["city_id"],
                    "street_type": street_type,
                    "name": name.strip(" "),
                }
                street = streets.setdefault(
                    tuple(key.values()), {"id": next(self.new_ids), **key}
                )
                street["updated_at"] = AS_OF
                self.postal_codes.get(cep, {})["street_id"] = street["id"]
        self.streets = list(streets.values())
        ceps_by_street = defaultdict(list)
        for cep, row in self.postal_codes.items():
            ceps_by_street[row["street_id"]].append(cep)
        return [
            select_fields(street, "city_id street_type name old_id updated_at")
            | {
                "linked_codes": len(ceps_by_street[street["id"]]),
                "first_cep": min(ceps_by_street[street["id"]], default=None),
            }
            for street in self.streets
        ]

    def street_load_report(self) -> list[dict]:
        first_paths, link_counts = {}, Counter()
        for cep, record in {
            record["cep"]: record for record in self._valid_records()
        }.items():
            if record["city_id"] is not None and record["street"].strip():
                street_type, name = split_street(record["street"])
                key = record["city_id"], street_type, name.strip(" ")
                first_paths[key] = min(
                    record["path"], first_paths.get(key, record["path"])
                )
                link_counts[record["path"]] += cep in self.postal_codes
        street_counts = Counter(first_paths.values())
        file_stats = [
            {"path": p, "streets": street_counts[p], "links": link_counts[p]}
            for p, _ in self._postal_files()
        ]
        return [
            *file_stats,
            {
                "path": "TOTAL",
                "streets": street_counts.total(),
                "links": link_counts.total(),
            },
        ]

    def delivery_inventory(self) -> list[dict]:
        codes = {file["path"]: file["municipality_code"] for file in self._face_files()}
        postal_files = dict(self._postal_files())
        rows = []
        for path, content in self.files.items():
            section, *subpath = path.split("/")
            is_reference = subpath and section in (
                "states",
                "cities",
                "codes",
                "municipalities",
            )
            rows.append(
                {
                    "path": path,
                    "kind": (
                        section
                        if is_reference or path in postal_files or path in codes
                        else "stray"
                    ),
                    "uf": subpath[0].upper() if path in postal_files else None,
                    "municipality_code": codes.get(path),
                    "size_bytes": len(content),
                    "same_as": next(
                        (p for p, c in self.files.items() if c == content and p < path),
                        None,
                    ),
                }
            )
        return rows

    def _face_files(self) -> list[dict]:
        files = []
        for path, content in self._section("faces"):
            match = re.fullmatch(
                r"([0-9]{7})_faces_de_logradouros_2022\.json",
                path.split("/")[-1].lower(),
            )
            if not match:
                continue
            code, document = int(match[1]), parse_json(content)
            file = {
                "path": path,
                "municipality_code": code,
                "problem": None,
                "features": [],
            }
            if not isinstance(document, dict):
                file["problem"] = "invalid_json"
            elif not isinstance(elements := document.get("features") or [], list):
                file["problem"] = "not_a_list"
            else:
                file["features"] = [
                    _parse_face(code, element)
                    | {"path": path, "element_no": element_no}
                    for element_no, element in enumerate(elements, 1)
                    if isinstance(element, dict) and element.get("type") == "Feature"
                ]
            files.append(file)
        return files

    def _last_files(self, known_only: bool = True) -> dict[int, dict]:
        cities_by_code = self._by(self.cities, CODE)
        latest_files = {
            file["municipality_code"]: file
            for file in self._face_files()
            if not file["problem"]
        }
        return {
            code: file
            for code, file in latest_files.items()
            if code in cities_by_code or not known_only
        }

    def scan_face_features(self) -> list[dict]:
        columns = (
            "path element_no municipality_code external_key name geom_type accepted"
        )
        return [
            select_fields(face, f"{columns} positions first_lon first_lat")
            | (position_summary(face["geom"]) if face["accepted"] else {})
            for file in self._face_files()
            for face in file["features"]
        ]

    def _faces(self) -> list[dict]:
        return [row for row in self.features if row["layer_key"] == FACE_LAYER]

    def load_street_faces(self) -> list[dict]:
        for code, file in self._last_files().items():
            unchanged_rows = [
                r
                for r in self.features
                if (r["layer_key"], r["municipality_code"]) != (FACE_LAYER, code)
            ]
            self.features = unchanged_rows + [
                face for face in file["features"] if face["accepted"]
            ]
        return [
            select_fields(row, "layer_key municipality_code external_key name")
            | position_summary(row["geom"])
            | {
                "geom_type": (row["geom"] or {}).get("type"),
                "srid": (row["geom"] or {}).get("srid"),
                "property_count": (
                    len(props)
                    if isinstance(props := parse_json(row["properties"]), dict)
                    else 0
                ),
            }
            for row in self.features
        ]

    def resume_face_load(self) -> list[dict]:
        rows = []
        cities_by_code = self._by(self.cities, CODE)
        latest_files = self._last_files()
        for file in self._face_files():
            code = file["municipality_code"]
            error = file["problem"] if code in cities_by_code else "unknown_city"
            outcome = error or (
                "loaded" if latest_files[code]["path"] == file["path"] else "superseded"
            )
            counts = Counter(face["accepted"] for face in file["features"] if not error)
            rows.append(
                select_fields(
                    file,
                    "path municipality_code",
                    outcome=outcome,
                    accepted=counts[True],
                    skipped=counts[False],
                )
            )
        return rows

    def stream_face_reloads(self) -> list[dict]:
        self.load_street_faces()
        latest_files, rows = self._last_files(), []
        for code in {face["municipality_code"] for face in self._faces()} - {
            None
        } | set(latest_files):
            faces = [
                face for face in self._faces() if face["municipality_code"] == code
            ]
            rows.append(
                {
                    "municipality_code": code,
                    "source_path": latest_files.get(code, {}).get("path"),
                    "faces": len(faces),
                    "distinct_keys": len(
                        {face["external_key"] for face in faces} - {None}
                    ),
                    "named_faces": sum(
                        bool((face["name"] or "").strip()) for face in faces
                    ),
                    "positions": sum(
                        len(get_positions(face["geom"])) for face in faces
                    ),
                }
            )
        return rows

    def face_changes(self) -> list[dict]:
        latest_files = self._last_files(known_only=False)
        counts_by_key = defaultdict(lambda: (Counter(), Counter()))
        new_faces = [
            face
            for file in latest_files.values()
            for face in file["features"]
            if face["accepted"]
        ]
        for side, faces in enumerate([self._faces(), new_faces]):
            for face in faces:
                if (
                    face["municipality_code"] in latest_files
                    and face["external_key"] is not None
                ):
                    content = (
                        face["name"],
                        (face["geom"] or {}).get("type"),
                        repr(get_positions(face["geom"])),
                    )
                    counts_by_key[face["municipality_code"], face["external_key"]][
                        side
                    ][content] += 1
        return [
            {
                "municipality_code": code,
                "external_key": key,
                "change": "changed" if old and new else "added" if new else "removed",
                "old_rows": old.total(),
                "new_rows": new.total(),
            }
            for (code, key), (old, new) in counts_by_key.items()
            if old != new
        ]

    def build_address_base(self) -> list[dict]:
        self.seed_geography()
        self.backfill_cities()
        self.load_postal_codes()
        self.load_streets()
        self.load_street_faces()
        rows = []
        for state in self.states:
            cities = [city for city in self.cities if city["state_id"] == state["id"]]
            city_ids, codes = self._by(cities, "id"), self._by(cities, CODE)
            postal_codes = [
                row for row in self.postal_codes.values() if row["city_id"] in city_ids
            ]
            rows.append(
                {
                    "uf": state["uf"],
                    "cities": len(cities),
                    "coded_cities": sum(city[CODE] is not None for city in cities),
                    "districts": sum(
                        city["parent_city_id"] is not None for city in cities
                    ),
                    "streets": sum(
                        street["city_id"] in city_ids for street in self.streets
                    ),
                    "postal_codes": len(postal_codes),
                    "linked_codes": sum(
                        row["street_id"] is not None for row in postal_codes
                    ),
                    "faces": sum(
                        face["municipality_code"] in codes for face in self._faces()
                    ),
                }
            )
        return rows

    def _exported(self, table: str) -> list[dict]:
        rows = [
            row
            for row in stored(self.data_dir, "app_rows")
            if row["table_name"] == table
        ]
        parsed = [row | {"doc": parse_json(row["doc"])} for row in rows]
        return sorted(
            (r for r in parsed if isinstance(r["doc"], dict)), key=lambda r: r["row_no"]
        )

    def validation_scorecard(self) -> list[dict]:
        migration_ids = {row["id"] for row in stored(self.data_dir, "migrations")}
        logs = stored(self.data_dir, "migration_logs")
        count_checks = {
            "states": (
                sum(state["external_code"] is not None for state in self.states),
                27,
            ),
            "cities": (
                sum(city["external_code"] is not None for city in self.cities),
                10_000,
            ),
            "coded_cities": (sum(city[CODE] is not None for city in self.cities), 1),
            "municipalities": (len(self.entries()), 5_500),
            "roles": (len(self._exported("roles")), 4),
            "logs": (sum(row["migration_id"] in migration_ids for row in logs), 1),
        }
        checks = {
            name: (observed, observed >= minimum)
            for name, (observed, minimum) in count_checks.items()
        }
        name_counts = Counter((city["state_id"], city["name"]) for city in self.cities)
        duplicate_count = sum(count > 1 for count in name_counts.values())
        checks["duplicate_cities"] = duplicate_count, duplicate_count == 0
        passed_count = sum(ok for _, ok in checks.values())
        checks["total"] = passed_count, passed_count == 7
        return [
            {"check_name": name, "observed": n, "passed": ok}
            for name, (n, ok) in checks.items()
        ]

    def street_network_components(self) -> list[dict]:
        faces = [
            face
            for face in self._faces()
            if face["municipality_code"] is not None and is_valid_geometry(face["geom"])
            if face["geom"]["type"] in ("LineString", "MultiLineString")
        ]
        ids_by_endpoint = defaultdict(list)
        for face in faces:
            for line in filter(None, face["geom"]["coordinates"]):
                for end in (line[0], line[-1]):
                    ids_by_endpoint[face["municipality_code"], end[0], end[1]].append(
                        face["id"]
                    )
        edges = [
            (src, dst) for ids in ids_by_endpoint.values() for src in ids for dst in ids
        ]
        components = connected_components([face["id"] for face in faces], edges)
        return [
            select_fields(face, "id municipality_code")
            | {
                "component_id": min(components[face["id"]]),
                "component_faces": len(components[face["id"]]),
            }
            for face in faces
        ]

    def entity_graph_components(self) -> list[dict]:
        entities = [
            row for row in reversed(self._exported("entities")) if row["id"] is not None
        ]
        projects = {
            row["id"]: json.dumps(row["doc"].get("project_id")) for row in entities
        }
        endpoint_pairs = [
            frozenset(
                str(row["doc"].get(f"{end}_entity_id")) for end in ("source", "target")
            )
            for row in self._exported("entity_relations")
        ]
        edges = {
            pair
            for pair in endpoint_pairs
            if len(pair) == 2 and pair <= projects.keys()
        }
        degrees = Counter(node for pair in edges for node in pair)
        return [
            {
                "entity_id": node,
                "neighbors": degrees[node],
                "component_id": min(component),
                "component_size": len(component),
                "component_projects": len(
                    {projects[member] for member in component} - {"null"}
                ),
            }
            for node, component in connected_components(projects, edges).items()
        ]
