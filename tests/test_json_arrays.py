"""Tests comparing streaming and whole-file JSON parsing. All corrupted files are synthetic."""

import gzip
import io
import json
import tracemalloc
from random import Random

import pytest
from pyspark.sql.functions import to_json

from addrforge import Warehouse
from addrforge.plans.faces import load as face_load
from addrforge.sources import json_arrays
from addrforge.sources.face_files import FILE_SUFFIX
from addrforge.sources.registry_files import read_registry
from tests.support import (
    frame,
    python_memory_limit,
    rows_of,
    to_sorted_tuples,
    write_tables,
    write_tree,
)

SCALARS = [
    0,
    -12.5,
    1234567890123,
    True,
    False,
    None,
    "",
    'a"],\\{',
    "çã 😀\n",
    "features",
]
POINT = (
    b'{"type":"Feature","geometry":{"type":"Point","coordinates":[1,2]},"note":"%s"}'
)


def random_value(rng, depth=0):
    kind = rng.choice(["scalar", "array", "object"][: 3 if depth < 3 else 1])
    sizes = range(5)
    if kind == "scalar":
        return rng.choice(SCALARS)
    values = [random_value(rng, depth + 1) for _ in range(rng.choice(sizes))]
    return (
        values
        if kind == "array"
        else {rng.choice(["features", "a"]): v for v in values}
    )


def random_file(rng, member):
    def generate_json():
        dump_options = {
            "indent": rng.choice([None, 1]),
            "ensure_ascii": rng.random() < 0.5,
        }
        # Unescape the surrogate pair: splitting it would leave text that UTF-8 cannot encode.
        return json.dumps(random_value(rng), **dump_options).replace(
            "\\ud83d\\ude00", "😀"
        )

    keys = rng.choices(['"features"', '"f\\u0065atures"', '"type"'], k=rng.randrange(4))
    is_object = member and rng.random() < 0.9
    text = (
        "{%s}" % " ,".join(f"{key}: {generate_json()}" for key in keys)
        if is_object
        else generate_json()
    )
    if rng.random() < 0.4:
        offset = rng.randrange(len(text) + 1)
        noise = rng.choice(["", ",", "]", "}", '"', "NaN"])
        text = text[:offset] + noise + text[offset + rng.randrange(3) :]
    content = text.encode(rng.choice(["utf-8", "utf-8-sig"]))
    return content, gzip.compress(content) if rng.random() < 0.2 else content


def reference_parse(content, member):
    """Parse the whole file and return its array elements, or an error code if it is invalid."""
    try:
        value = json.loads(content.decode("utf-8-sig"), parse_constant=int)
        value = value.get(member) or [] if member else value
    except (ValueError, AttributeError):
        return "invalid_json"
    return value if isinstance(value, list) else "not_a_list"


@pytest.mark.parametrize(
    ("member", "stretch"), [("features", 1), ("features", 999), (None, 7)]
)
def test_streaming_matches_whole_file_parse_for_any_chunk_size(spark, member, stretch):
    rng = Random(stretch)
    uncompressed, contents = zip(
        *[random_file(rng, member) for _ in range(1500)], strict=True
    )
    file_rows = [(str(index), content) for index, content in enumerate(contents)]
    files = frame(spark, file_rows, "path string, content binary")
    elements = json_arrays.explode_json_arrays(files, member, stretch)
    actual = [[] for _ in uncompressed]
    for row in rows_of(
        elements.withColumn("element", to_json("element")).orderBy("element_no")
    ):
        file_elements = actual[int(row["path"])]
        if row["element_no"]:
            file_elements.append(json.loads(row["element"]))
            assert len(file_elements) == row["element_no"]
        actual[int(row["path"])] = row["problem"] or file_elements
    assert actual == [reference_parse(content, member) for content in uncompressed]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_peak_memory_does_not_grow_with_file_size(pack):
    content = b'{"features":[%s]}' % b",".join([POINT % (b"x" * 2_000)] * 10_000)
    stream = io.BytesIO(pack(content))
    tracemalloc.start()
    try:
        assert (
            sum(
                map(len, json_arrays._read_validated_chunks(stream, "features", 50_000))
            )
            == 10_000
        )
        assert tracemalloc.get_traced_memory()[1] < len(content) / 20
    finally:
        tracemalloc.stop()


def test_face_changes_does_not_load_whole_packed_file_into_python_memory(
    spark, tmp_path
):
    content = b'{"features":[%s]}' % b",".join([POINT % (b"x" * 40_000)] * 2_000)
    data_dir = write_tables(tmp_path, {f"faces/1100001{FILE_SUFFIX}": content})
    with python_memory_limit(spark, len(content) * 3 // 4):
        changes = to_sorted_tuples(face_load.face_changes(spark, data_dir))
    assert changes == [(1100001, "1100001|||", "added", 0, 2_000)]


def test_face_changes_memory_is_bounded_by_chunk_size(spark, tmp_path):
    # A single non-BMP character makes Python store the whole chunk at four bytes per character.
    points = ([POINT % "😀".encode()] + [POINT % (b"x" * 4_000)] * 99) * 40
    content = gzip.compress(b'{"features":[%s]}' % b",".join(points), 1)
    data_dir = write_tables(tmp_path, {f"faces/1100001{FILE_SUFFIX}": content})
    with python_memory_limit(spark, 2 * json_arrays.CHUNK_CHARS):
        changes = to_sorted_tuples(face_load.face_changes(spark, data_dir))
    assert changes == [(1100001, "1100001|||", "added", 0, 4_000)]


@pytest.mark.parametrize("earlier", [0, 5_000])
@pytest.mark.parametrize("count", [1, 500, 5_000])
def test_duplicate_key_yields_entire_last_array_in_small_chunks(earlier, count):
    elements = [f'"{number:01000}"' for number in range(count)]
    content = '{"features":[%s],"features":[%s]}' % (
        ",".join([elements[0]] * earlier),
        ",".join(elements),
    )
    stream = io.BytesIO(content.encode())
    chunks = list(
        json_arrays._read_validated_chunks(stream, "features", json_arrays.CHUNK_CHARS)
    )
    assert [element for chunk in chunks for element in chunk] == elements
    assert max(map(len, chunks)) <= 100


def test_oversized_element_fails_only_its_own_file(spark):
    contents = [("a", gzip.compress(b'["' + b"x" * 40_000_000 + b'"]')), ("b", b"[1]")]
    elements = json_arrays.explode_json_arrays(
        frame(spark, contents, "path string, content binary")
    )
    expected = [("a", "oversized_element", None), ("b", None, 1)]
    assert to_sorted_tuples(elements, "path", "problem", "element_no") == expected


def test_large_sibling_member_is_validated_without_hitting_size_limit(spark):
    notes = b'{"notes":{"all":[%s]},' % b",".join([b'"%s"' % (b"x" * 100_000)] * 400)
    contents = [
        ("a", notes + b'"features":[1]}'),
        ("b", notes[:-3] + b',]},"features":[1]}'),
    ]
    compressed = [(path, gzip.compress(content, 1)) for path, content in contents]
    files = frame(spark, compressed, "path string, content binary")
    elements = json_arrays.explode_json_arrays(files, "features")
    expected = [("a", None, 1), ("b", "invalid_json", None)]
    assert to_sorted_tuples(elements, "path", "problem", "element_no") == expected


def test_large_file_loads_in_order_and_truncated_reload_keeps_existing_faces(
    spark, tmp_path
):
    warehouse = Warehouse(spark)
    count = 3 * json_arrays.CHUNK_CHARS // 4_000
    valid_content = b'{"features":[%s]}' % b",".join([POINT % (b"x" * 4_000)] * count)
    for content, outcome in (
        (valid_content, "loaded"),
        (valid_content[:-5_000], "invalid_json"),
    ):
        root = write_tree(tmp_path, {f"faces/1100001{FILE_SUFFIX}": content})
        face_load.run_face_load(warehouse, root, allow_unknown_city=True)
        assert to_sorted_tuples(warehouse.read(face_load.REPORT), "outcome") == [
            (outcome,)
        ]
        positions = warehouse.read(face_load.FEATURES).selectExpr("id % 1000000")
        assert to_sorted_tuples(positions) == [(n + 1,) for n in range(count)]


def test_registry_compression_is_detected_by_content_not_extension(spark, tmp_path):
    entry = {
        "id": 1,
        "nome": "Sé",
        "microrregiao": {"mesorregiao": {"UF": {"sigla": "aa"}}},
    }
    uncompressed = json.dumps([entry]).encode()
    compressed = gzip.compress(uncompressed[:9]) + gzip.compress(uncompressed[9:])
    files = {
        "a.json": compressed,
        "b.gz": uncompressed,
        "cut": compressed[:-4],
        "sum": compressed[:-8] + b"0" * 8,
    }
    registry = read_registry(spark, write_tree(tmp_path, files)).checked()
    paths = [(f"municipalities/{name}",) for name in files]
    assert to_sorted_tuples(registry.entries.filter("name = 'Sé'"), "path") == paths[:2]
    assert to_sorted_tuples(registry.unreadable_files) == paths[2:]
