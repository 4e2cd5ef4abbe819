"""Tests for spatial publishing: WKB encoding, GeoParquet metadata and republishing."""

import json
import math
import struct
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from addrforge import Warehouse
from addrforge.plans.faces import spatial
from addrforge.plans.faces.load import LAYERS
from addrforge.plans.upkeep import run_compaction
from addrforge.sources import jdbc
from addrforge.sources.copies import open_replica
from addrforge.sources.geoparquet import write_geoparquet
from tests.support import (
    assert_same_rows,
    crash_at_commit,
    frame,
    stored,
    to_sorted_tuples,
    write_tables,
)

A, B = [1.0, -2.5], [1e9, 0.0, math.nan]
COORDINATES = [
    [[A]],
    [[A, B], [], [B]],
    [[], [B, A]],
    [],
    [[]],
    None,
    [None],
    [[A, None]],
]
COORDINATES += [
    [[[1.0]]],
    [[A, [None, 1.0]]],
    [[A], [[math.inf, 1.0]]],
    [[[1.0, math.nan]]],
]
KINDS = ["Point", "LineString", "MultiPoint", "MultiLineString", "Polygon", None]
PROPERTIES = [None, "[1]", "{", '{"a": 1.50, "b": {"c": null}}', '{"a": 1, "a": "2"}']
# Derby has no spatial or JSON types, so stub them with conversions that the tests can observe.
TAGGED_JSON_TYPE = jdbc.ColumnType(
    "LONG VARCHAR", "'json:' || CAST({} AS VARCHAR(999))", "SUBSTR({}, 6)"
)
STUB_COLUMN_TYPES = {
    "geometry": jdbc.ColumnType("BLOB"),
    "jsonb": TAGGED_JSON_TYPE,
    "long varchar": TAGGED_JSON_TYPE,
}


def reference_wkb(geom):
    if not geom or geom["coordinates"] is None or None in geom["coordinates"]:
        return None
    lines = geom["coordinates"]
    points = [(position or [])[:2] for line in lines for position in line]
    if not all(
        len(p) == 2 and None not in p and all(map(math.isfinite, p)) for p in points
    ):
        return None

    def encode_parts(type_code, parts):
        return struct.pack("<BII", 1, type_code, len(parts)) + b"".join(parts)

    def encode_line_string(line):
        return encode_parts(2, [struct.pack("<dd", *position[:2]) for position in line])

    point_wkbs = [struct.pack("<BIdd", 1, 1, *point) for point in points]
    return {
        "Point": point_wkbs[0] if point_wkbs else None,
        "LineString": encode_line_string(points),
        "MultiPoint": encode_parts(4, point_wkbs),
        "MultiLineString": encode_parts(
            5, [encode_line_string(line) for line in lines]
        ),
    }.get(geom["type"])


def to_published_row(feature):
    try:
        property_count = len(json.loads(feature["properties"]).keys())
    except (TypeError, ValueError, AttributeError):
        property_count = 0
    wkb = reference_wkb(feature["geom"])
    attributes = {
        name: value
        for name, value in feature.items()
        if name not in ("geom", "properties")
    }
    geometry = {"wkb": wkb and wkb.hex().upper(), "srid": wkb and 4326}
    return attributes | geometry | {"property_count": property_count}


def read_expected_rows(source_dir):
    return [
        to_published_row(feature)
        for feature in stored(source_dir, "cartography_features")
    ]


@pytest.fixture
def odd_dir(tmp_path):
    geometries = [
        {"type": k, "srid": 1, "coordinates": c} for k in KINDS for c in COORDINATES
    ] + [None]
    features = [
        {
            "id": n,
            "layer_key": "ab"[n % 2],
            "geom": geom,
            "properties": PROPERTIES[n % 5],
        }
        for n, geom in enumerate(geometries)
    ]
    return write_tables(tmp_path / "source", cartography_features=features)


def test_published_sample_matches_reference_encoder(spark, sample_dir):
    assert_same_rows(
        spatial.publish_spatial_layers(spark, sample_dir),
        read_expected_rows(sample_dir),
    )


def test_directory_publish_declares_types_preserves_layers_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    target = str(tmp_path / "target")
    warehouse = Warehouse(spark, odd_dir)
    existing_layers_df = frame(
        spark,
        [("own id", "a", False)],
        "id string, layer_key string, is_active boolean",
    )
    Warehouse(spark, target=target).commit({LAYERS: existing_layers_df})
    with crash_at_commit(1):
        spatial.run_spatial_publish(warehouse, target)
    spatial.run_spatial_publish(warehouse, target)
    files = set(Path(target).rglob("*"))
    expected = read_expected_rows(odd_dir)
    assert_same_rows(spatial.publish_spatial_layers(spark, odd_dir, target), expected)
    assert set(Path(target).rglob("*")) == files

    replica = Warehouse(spark, target)
    layers_df = replica.read(LAYERS).selectExpr(
        "layer_key", "id = 'own id'", "srid", "is_active"
    )
    assert to_sorted_tuples(layers_df) == [
        ("a", True, None, False),
        ("b", False, 4326, True),
    ]
    null_geometry_ids = [(row["id"],) for row in expected if row["wkb"] is None]
    assert to_sorted_tuples(warehouse.read(spatial.REPORT), "id") == null_geometry_ids

    footer = pq.read_metadata(replica.read(spatial.SPATIAL_FEATURES).inputFiles()[0])
    geom_metadata = json.loads(footer.metadata[b"geo"])["columns"]["geom"]
    assert (geom_metadata["encoding"], geom_metadata["crs"]["id"]["code"]) == (
        "WKB",
        4326,
    )
    assert (
        footer.schema.column(footer.schema.names.index("properties")).logical_type.type
        == "JSON"
    )


def test_directory_republish_reflects_changed_features(
    spark, odd_dir, small_dir, tmp_path
):
    for source in (odd_dir, small_dir):
        published_df = spatial.publish_spatial_layers(
            spark, source, str(tmp_path / "target")
        )
    assert_same_rows(published_df, read_expected_rows(small_dir))


def test_directory_republish_rewrites_only_changed_partitions(
    spark, tiny_partitions, tmp_path
):
    target = str(tmp_path / "target")
    point = {"type": "Point", "srid": 1, "coordinates": [[A]]}

    def list_geoparquet_files():
        files = Warehouse(spark, target).read(spatial.SPATIAL_FEATURES).inputFiles()
        assert all(b"geo" in pq.read_metadata(file).metadata for file in files)
        return set(files)

    def publish(source_name, features):
        source = write_tables(tmp_path / source_name, cartography_features=features)
        published_df = spatial.publish_spatial_layers(spark, source, target)
        assert_same_rows(published_df, read_expected_rows(source))
        return list_geoparquet_files()

    features = [
        {"id": n, "layer_key": "a", "municipality_code": 100 + n % 400, "geom": point}
        for n in range(2_000)
    ]
    files_before = publish("first", features)
    reloaded = [
        row | {"id": -row["id"] - 1} if row["id"] % 400 == 0 else row
        for row in features
    ]
    files_after = publish("second", reloaded)
    assert (
        len(files_before) > 4
        and len(files_before - files_after) <= len(files_before) / 2
    )
    rows_added, rows_removed = (
        sum(pq.read_metadata(file).num_rows for file in files)
        for files in (files_after - files_before, files_before - files_after)
    )
    assert rows_added == rows_removed > 0
    moved = [
        row | {"municipality_code": code} for row, code in zip(reloaded, (499, None))
    ]
    publish("moved", moved + reloaded[2:])

    replica = Warehouse(spark, target=target)
    uncompacted_df = replica.read(spatial.SPATIAL_FEATURES)
    run_compaction(replica, spatial.SPATIAL_FEATURES)
    assert len({Path(file).parent.parent for file in list_geoparquet_files()}) == 1
    assert_same_rows(replica.read(spatial.SPATIAL_FEATURES), uncompacted_df)
    assert publish("emptied", []) == set()


def test_files_from_uncommitted_task_attempts_are_ignored(spark, tmp_path):
    rows = [(n, n % 3, b"") for n in range(30)]
    df = frame(spark, rows, "id int, part int, geom binary").repartition(2)
    collect = type(df).collect
    with patch.object(
        type(df), "collect", lambda self: collect(self) and collect(self)
    ):
        write_geoparquet(df, str(tmp_path), "part", "geom")
    assert len(list(tmp_path.rglob(".part-*"))) == len(list(tmp_path.rglob("part-*")))
    assert (
        to_sorted_tuples(spark.read.parquet(str(tmp_path)), "id", "part", "geom")
        == rows
    )


def test_database_publish_converts_column_types_and_continues_layer_id_sequence(
    spark, odd_dir, database
):
    target = replace(database, name="{table}", types=STUB_COLUMN_TYPES)
    with jdbc.statement_on(spark, target) as statement:
        statement.execute(
            f'CREATE TABLE {LAYERS} ("id" INT PRIMARY KEY, "layer_key" VARCHAR(9))'
        )
        statement.execute(f"INSERT INTO {LAYERS} VALUES (7, 'b')")
    for _ in range(2):
        published_df = spatial.publish_spatial_layers(spark, odd_dir, target)
    assert_same_rows(published_df, read_expected_rows(odd_dir))
    layers_df = open_replica(spark, target).read(LAYERS, "id")
    assert to_sorted_tuples(layers_df, "id", "layer_key") == [(7, "b"), (8, "a")]
    raw_df = spark.read.jdbc(target.url, spatial.SPATIAL_FEATURES)
    assert ("json:{}",) in to_sorted_tuples(raw_df, "properties")


def test_merge_casts_postgis_columns_to_target_column_types():
    column_types = {"id": "int8", "geom": '"public"."geometry"', "properties": "jsonb"}
    merge_sql = jdbc.build_merge_statements(
        jdbc.JdbcTable("jdbc:none", "features"), "batch", column_types
    )[-1]
    geometry_sql = """ST_SetSRID(CAST(encode(s."geom", 'hex') AS geometry), 4326)"""
    assert merge_sql.endswith(
        f'VALUES (s."id", {geometry_sql}, CAST(s."properties" AS jsonb))'
    )
