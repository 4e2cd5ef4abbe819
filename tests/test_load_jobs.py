"""Tests for the postal, street and face load jobs: output, crash recovery and idempotency."""

import json
from collections import Counter, defaultdict
from functools import partial

import pyarrow.parquet as pq
import pytest

from addrforge import Warehouse
from addrforge.errors import MissingInputError, RejectedInputError
from addrforge.operators.integrity import state_summary
from addrforge.plans import AS_OF, address_base
from addrforge.plans.cities.seed import run_city_repair
from addrforge.plans.faces import load as face_load
from addrforge.plans.faces.export import run_face_export
from addrforge.plans.postal import load as postal_load
from addrforge.plans.streets.load import run_street_load
from addrforge.plans.waves import Pace
from addrforge.sources.delivery import packed_delivery_path
from addrforge.sources.face_files import FILE_SUFFIX, format_export_version
from tests.models import FACE_LAYER, ReferenceModel, is_valid_geometry
from tests.support import (
    assert_same_rows,
    crash_at_commit,
    read_delivery_files,
    rows_of,
    stored,
    table,
    to_sorted_tuples,
    write_tables,
    write_tree,
)

POINT = {"type": "Feature", "geometry": {"type": "Point", "coordinates": [1, 2]}}


def make_face_file(code, count):
    return {
        f"faces/{code}{FILE_SUFFIX}": json.dumps({"features": [POINT] * count}).encode()
    }


def count_faces_by_municipality(warehouse):
    return dict(
        to_sorted_tuples(
            warehouse.read(face_load.FEATURES).groupBy("municipality_code").count()
        )
    )


def reopen_warehouse(warehouse, source):
    return Warehouse(warehouse.spark, source, warehouse.target)


@pytest.mark.parametrize("after_publishing", [False, True])
def test_postal_load_resumed_after_crash_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, after_publishing
):
    root, warehouse = write_tree(tmp_path, read_delivery_files(awkward_dir)), Warehouse(
        spark, awkward_dir
    )
    with crash_at_commit(2, after_publishing):
        postal_load.run_postal_load(
            warehouse, root, as_of=AS_OF, pace=Pace(files_per_commit=3)
        )

    warehouse = reopen_warehouse(warehouse, awkward_dir)
    committed = {
        path for (path,) in to_sorted_tuples(warehouse.read(postal_load.REPORT), "path")
    } - {"TOTAL"}
    partial_model = ReferenceModel(awkward_dir)
    partial_model.files = {
        path: content
        for path, content in partial_model.files.items()
        if path in committed
    }
    assert len(committed) == (6 if after_publishing else 3)
    assert_same_rows(warehouse.read("postal_codes"), partial_model.load_postal_codes())

    write_tree(
        tmp_path, dict.fromkeys(committed, b"99999999,must not be read again,,,1,1")
    )
    assert postal_load.run_postal_load(warehouse, root, as_of=AS_OF)
    assert_same_rows(
        warehouse.read("postal_codes"), ReferenceModel(awkward_dir).load_postal_codes()
    )
    assert_same_rows(
        warehouse.read(postal_load.REPORT),
        ReferenceModel(awkward_dir).resume_postal_load(),
    )


def test_resumed_postal_load_orders_late_arriving_files_by_path(
    spark, awkward_dir, tmp_path
):
    files = read_delivery_files(awkward_dir)
    warehouse = Warehouse(spark, awkward_dir)
    root = write_tree(
        tmp_path, {path: data for path, data in files.items() if "/AA/" not in path}
    )
    assert not postal_load.run_postal_load(
        warehouse, root, as_of=AS_OF, pace=Pace(4, max_commits=1)
    )
    write_tree(tmp_path, files)
    assert postal_load.run_postal_load(warehouse, root, as_of=AS_OF)

    report = ReferenceModel(awkward_dir).resume_postal_load()
    assert_same_rows(
        warehouse.read("postal_codes"), ReferenceModel(awkward_dir).load_postal_codes()
    )
    assert_same_rows(warehouse.read(postal_load.REPORT), report)
    reasons = Counter(
        reason
        for (reason,) in to_sorted_tuples(
            warehouse.read(postal_load.QUARANTINE), "reason"
        )
    )
    assert reasons.pop("short_line") > 0
    assert reasons.keys() == {"inactive", "bad_city_code", "unknown_city"}
    assert reasons.total() == report[-1]["records"] - report[-1]["known_city"]


LOADS = {
    "postal": (partial(postal_load.run_postal_load, as_of=AS_OF), ["postal_codes"]),
    "streets": (partial(run_street_load, as_of=AS_OF), ["streets", "postal_codes"]),
    "faces": (face_load.run_face_load, ["cartography_features", "cartography_layers"]),
}


@pytest.mark.parametrize("name", LOADS)
def test_load_is_idempotent(spark, small_dir, name):
    (load, tables), warehouse = LOADS[name], Warehouse(spark, small_dir)
    load(warehouse, packed_delivery_path(small_dir))
    first_run_dfs = warehouse.read_all(*tables)
    load(warehouse, packed_delivery_path(small_dir))
    for before_df, after_df in zip(
        first_run_dfs, warehouse.read_all(*tables), strict=True
    ):
        assert_same_rows(after_df, before_df)
        assert (
            after_df.count() == after_df.select(after_df.columns[0]).distinct().count()
        )


@pytest.mark.parametrize("name", LOADS)
def test_load_raises_without_input_files(spark, small_dir, tmp_path, name):
    root = write_tree(
        tmp_path, {"postal/AA/notes.txt": b"x", "faces/notes.json": b"{}"}
    )
    with pytest.raises(MissingInputError):
        LOADS[name][0](Warehouse(spark, small_dir), root)


def test_street_load_skips_dangling_ids_and_codes_whose_latest_street_is_blank(
    spark, tmp_path
):
    source = write_tables(
        tmp_path,
        {
            "postal/AA/cepaberto.csv": b"1,Rua Um,,,7,1\n2,Rua Dois,,,7,1\n2, ,,,7,1\n3,Rua Um,,,7,1"
        },
        cities=[{"id": 1, "external_code": 7}],
        postal_codes=[
            {"cep": "00000001", "city_id": 5},
            {"cep": "00000002", "city_id": 1, "street_id": 41},
        ],
    )
    warehouse = Warehouse(spark, source)
    run_street_load(warehouse, packed_delivery_path(source), as_of=AS_OF)
    assert to_sorted_tuples(warehouse.read("streets")) == [(42, 1, "Rua", "Um", AS_OF)]
    links = to_sorted_tuples(
        warehouse.read("postal_codes"), "cep", "street_id", "updated_at"
    )
    assert links == [("00000001", 42, AS_OF), ("00000002", 41, None)]
    assert ("TOTAL", 1, 1) in to_sorted_tuples(warehouse.read("street_load_report"))


def test_single_state_street_load_does_not_rewrite_other_partitions(spark, tmp_path):
    cities = table("id state_id external_code", *[(n, n % 3, n) for n in range(1, 10)])
    ids = [*range(1, 9), 99]
    streets = table("id city_id street_type name", *[(n, n, "Rua", "Um") for n in ids])
    warehouse = Warehouse(spark, write_tables(tmp_path, cities=cities, streets=streets))
    lines = {"AA": b"1,Rua Dois,,,3,1", "BB": b"2,Rua Um,,,4,1\n3,Rua Dois,,,7,1"}
    lines["CC"] = b"4,Via X,,,9,1"
    root = write_tree(
        tmp_path / "in", {f"postal/{uf}/cepaberto.csv": lines[uf] for uf in lines}
    )
    files = []
    for uf in lines:
        run_street_load(warehouse, root, as_of=AS_OF, ufs=[uf])
        files.append(set(warehouse.read("streets").inputFiles()))
    assert (len(files[0]), len(files[0] - files[1])) == (3, 1) and files[1] < files[2]
    loaded_df = warehouse.read("streets")
    assert loaded_df.columns == ["id", "city_id", "street_type", "name", "updated_at"]
    upserted_rows = to_sorted_tuples(
        loaded_df.dropna(subset="updated_at"), "id", "city_id"
    )
    assert (loaded_df.count(), upserted_rows) == (
        12,
        [(4, 4), (100, 3), (101, 7), (102, 9)],
    )


def test_face_load_commits_municipalities_atomically_and_resumes_after_crash(
    spark, awkward_dir, tmp_path
):
    def count_features(rows):
        return Counter(
            (row["layer_key"], row["municipality_code"], row["name"]) for row in rows
        )

    root, warehouse = write_tree(tmp_path, read_delivery_files(awkward_dir)), Warehouse(
        spark, awkward_dir
    )
    with crash_at_commit(2):
        face_load.run_face_load(warehouse, root, pace=Pace(files_per_commit=20))

    warehouse = reopen_warehouse(warehouse, awkward_dir)
    committed = {
        path for (path,) in to_sorted_tuples(warehouse.read(face_load.REPORT), "path")
    }
    partial_model = ReferenceModel(awkward_dir)
    full_model = ReferenceModel(awkward_dir)
    partial_model.files = {
        path: content
        for path, content in partial_model.files.items()
        if path in committed
    }
    assert len(committed) == 20
    assert count_features(
        rows_of(warehouse.read(face_load.FEATURES))
    ) == count_features(partial_model.load_street_faces())

    write_tree(tmp_path, dict.fromkeys(committed, b"{}"))
    assert face_load.run_face_load(warehouse, root)
    report = full_model.resume_face_load()
    loaded = [row for row in report if row["outcome"] == "loaded"]
    assert count_features(
        rows_of(warehouse.read(face_load.FEATURES))
    ) == count_features(full_model.load_street_faces())
    assert_same_rows(warehouse.read(face_load.REPORT), report)
    feature_totals = [
        sum(row[name] for row in loaded) for name in ("accepted", "skipped")
    ]
    assert to_sorted_tuples(warehouse.read(face_load.TOTALS)) == [
        (len(loaded), len(report) - len(loaded), *feature_totals)
    ]


def test_strict_face_load_rejects_invalid_json(spark, awkward_dir):
    warehouse = Warehouse(spark, awkward_dir)
    with pytest.raises(RejectedInputError):
        face_load.run_face_load(
            warehouse,
            packed_delivery_path(awkward_dir),
            allow_unknown_city=True,
            strict=True,
        )
    assert not warehouse.has(face_load.REPORT)


def test_json_with_trailing_text_does_not_delete_existing_faces(spark, tmp_path):
    warehouse = Warehouse(spark)
    root = write_tree(tmp_path, make_face_file(1100001, 3))
    load = partial(face_load.run_face_load, warehouse, root, allow_unknown_city=True)
    load()
    # The file is intentionally malformed.
    write_tree(
        tmp_path,
        dict.fromkeys(make_face_file(1100001, 0), b'{"type":"x"},"features":[]'),
    )
    with pytest.raises(RejectedInputError):
        load(strict=True)
    load()
    assert to_sorted_tuples(warehouse.read(face_load.REPORT), "outcome") == [
        ("invalid_json",)
    ]
    assert count_faces_by_municipality(warehouse) == {1100001: 3}


def test_reloading_a_municipality_rewrites_only_its_partition(
    spark, tmp_path, tiny_partitions
):
    warehouse = Warehouse(spark)
    codes = range(1100000, 1100040)
    all_files = {
        path: data for code in codes for path, data in make_face_file(code, 1).items()
    }
    face_load.run_face_load(
        warehouse, write_tree(tmp_path / "a", all_files), allow_unknown_city=True
    )
    folders_before = set(warehouse.folders(face_load.FEATURES))
    root = write_tree(tmp_path / "b", make_face_file(1100017, 2))
    face_load.run_face_load(warehouse, root, allow_unknown_city=True)
    assert (
        len(folders_before),
        len(folders_before - set(warehouse.folders(face_load.FEATURES))),
    ) == (8, 1)
    assert count_faces_by_municipality(warehouse) == dict.fromkeys(codes, 1) | {
        1100017: 2
    }


def test_export_drops_municipality_with_no_remaining_faces(spark, tmp_path):
    warehouse = Warehouse(spark)
    export_dir = str(tmp_path / "export")
    for files in (
        make_face_file(1100001, 3) | make_face_file(1100002, 2),
        make_face_file(1100001, 0),
    ):
        root = write_tree(tmp_path / "in", files)
        face_load.run_face_load(warehouse, root, allow_unknown_city=True)
        exported_df = run_face_export(warehouse, export_dir)
    assert to_sorted_tuples(exported_df, "municipality_code", "features") == [
        (1100002, 2)
    ]
    import_warehouse = Warehouse(spark)
    face_load.run_face_load(import_warehouse, export_dir, allow_unknown_city=True)
    assert count_faces_by_municipality(import_warehouse) == {1100002: 2}


def test_full_build_preserves_extra_columns(spark, small_dir, tmp_path):
    table_names = [*address_base.TABLES, "migrations", "migration_logs"]
    for name in table_names:
        rows = pq.read_table(f"{small_dir}/{name}.parquet")
        pq.write_table(
            rows.append_column("own note", rows[0]), tmp_path / f"{name}.parquet"
        )
    warehouse = Warehouse(spark, str(tmp_path))
    address_base.run_address_base(
        warehouse, packed_delivery_path(small_dir), as_of=AS_OF
    )
    run_city_repair(warehouse, as_of=AS_OF)
    for name, rows in zip(table_names, warehouse.read_all(*table_names), strict=True):
        original_keys = {row[rows.columns[0]] for row in stored(small_dir, name)}
        notes = to_sorted_tuples(rows, rows.columns[0], "own note")
        assert any(key in original_keys for key, _ in notes)
        assert all(
            note == (key if key in original_keys else None) for key, note in notes
        )


def test_face_load_warns_if_no_city_has_an_official_code(spark, small_dir, caplog):
    warehouse = Warehouse(spark)
    face_load.run_face_load(warehouse, packed_delivery_path(small_dir), limit=2)
    assert "no city has an official code" in caplog.text
    assert (
        to_sorted_tuples(warehouse.read(face_load.REPORT), "outcome")
        == [("unknown_city",)] * 2
    )


def test_face_export_round_trip_preserves_content_and_order(
    spark, sample_dir, tmp_path, scattered, settings
):
    def group_by_municipality(faces):
        grouped = defaultdict(list)
        for face in sorted(faces, key=lambda face: face["id"]):
            properties = json.loads(face["properties"] or "{}") | {
                "ibge_municipality_code": None
            }
            grouped[face["municipality_code"]].append((face["geom"], properties))
        return grouped

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    export_dir = tmp_path / "São 100%" / "faces"
    for _ in range(2):
        run_face_export(Warehouse(spark, sample_dir), str(export_dir))
    expected = group_by_municipality(
        face
        for face in stored(sample_dir, "cartography_features")
        if face["layer_key"] == FACE_LAYER
        and face["municipality_code"]
        and is_valid_geometry(face["geom"])
    )
    files = (export_dir / format_export_version(2)).iterdir()
    exported_docs = {
        int(file.name[:7]): json.loads(file.read_bytes()) for file in files
    }
    assert {code: len(doc["features"]) for code, doc in exported_docs.items()} == {
        c: len(f) for c, f in expected.items()
    }

    import_warehouse = Warehouse(spark)
    face_load.run_face_load(
        import_warehouse, str(export_dir.parent), allow_unknown_city=True, strict=True
    )
    assert (
        group_by_municipality(rows_of(import_warehouse.read(face_load.FEATURES)))
        == expected
    )


def test_build_from_directory_resumes_at_first_unfinished_stage(
    spark, small_dir, tmp_path
):
    root = write_tree(tmp_path, read_delivery_files(small_dir))
    warehouse = Warehouse(spark, small_dir)
    with crash_at_commit(3):
        address_base.run_address_base(warehouse, root, as_of=AS_OF)
    warehouse = reopen_warehouse(warehouse, small_dir)
    city_folders = warehouse.folders("cities")
    assert warehouse.progress["address_base"]["finished"] == ["seed", "backfill"]

    address_base.run_address_base(warehouse, root, as_of=AS_OF, stop_after="postal")
    assert warehouse.has(postal_load.REPORT) and not warehouse.has("street_load_report")
    address_base.run_address_base(warehouse, root, as_of=AS_OF)
    assert warehouse.folders("cities") == city_folders
    assert warehouse.read(address_base.KEY_REPORT).isEmpty()
    summary_df = state_summary(*warehouse.read_all(*address_base.TABLES))
    assert_same_rows(summary_df, ReferenceModel(small_dir).build_address_base())
