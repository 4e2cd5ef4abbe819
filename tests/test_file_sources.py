"""Tests for the delivery file readers. All corrupted files are synthetic."""

import json
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from addrforge.errors import MissingInputError, RejectedInputError
from addrforge.plans.cities.seed import audit_reference_lines
from addrforge.sources.delivery import (
    list_delivery_files,
    list_section_files,
    map_files,
    open_files,
    packed_delivery_path,
)
from addrforge.sources.face_files import list_face_files, scan_elements
from addrforge.sources.postal_files import (
    list_postal_files,
    profile_dialects,
    scan_lines,
)
from addrforge.sources.registry_files import read_registry
from tests import models
from tests.support import (
    assert_same_rows,
    read_delivery_files,
    frame,
    python_memory_limit,
    rows_of,
    to_sorted_tuples,
    write_tree,
)


def create_postal_files_df(spark, contents):
    rows = [
        (f"postal/AA/{n:04d}.cepaberto.csv", content)
        for n, content in enumerate(contents)
    ]
    return frame(spark, rows, "path string, content binary")


def read_file_contents(files):
    batches = files.toArrow().to_batches()
    return sorted(
        (path, stream.read()) for batch in batches for path, stream in open_files(batch)
    )


@pytest.mark.parametrize("section", [None, "postal", "absent"])
def test_directory_and_packed_delivery_have_same_contents(
    spark, awkward_dir, tmp_path, section
):
    root = write_tree(tmp_path / "São 100% +", read_delivery_files(awkward_dir))
    packed = list_delivery_files(spark, packed_delivery_path(awkward_dir), section)
    assert read_file_contents(
        list_delivery_files(spark, root, section)
    ) == read_file_contents(packed)


@pytest.mark.parametrize("rows_per_batch", ["3", "10000"])
def test_map_files_round_trips_packed_files_of_any_size(
    spark, settings, rows_per_batch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch})
    sizes = (0, 1, 511, 512, 513, 1024, 1024, 1 << 20, (1 << 20) + 1, 0)
    rows = [
        ("none", None),
        *[(str(size), Random(size).randbytes(size)) for size in sizes],
    ]
    files = frame(spark, rows, "path string, content binary").coalesce(1)

    def read_content(row, stream):
        yield pa.RecordBatch.from_pylist(
            [{"path": row["path"], "content": stream.read()}]
        )

    expected = sorted((path, content or b"") for path, content in rows)
    assert to_sorted_tuples(map_files(files, read_content, files.schema)) == expected


@pytest.mark.parametrize("count", [1, 200])
def test_packed_postal_files_are_read_within_python_memory_limit(spark, count):
    line = b"1;%s;;;7;1\n" % (b"x" * 400)
    files = create_postal_files_df(spark, [line * (100_000 // count)] * count).coalesce(
        1
    )
    with python_memory_limit(spark, 32 << 20):
        assert scan_lines(files).filter("length(street) = 400").count() == 100_000
        sizes = to_sorted_tuples(profile_dialects(files), "size_bytes")
    assert sizes == [(len(line) * 100_000 // count,)] * count


def test_reads_hidden_files_and_paths_with_special_characters(spark, tmp_path):
    files = {
        "postal/SP/_cepaberto_2.csv": b"1",
        "postal/_SP/.cepaberto.csv": b"2",
        "postal/SP/cepaberto [a*]:%20#?.csv": b"3",
        "faces/_2024/.old/1100001_faces_de_logradouros_2022.json": b"",
        "cities/a._COPYING_": b"4",
    }
    root = write_tree(tmp_path / "_in", files)
    assert dict(read_file_contents(list_delivery_files(spark, root))) == files
    assert to_sorted_tuples(scan_lines(list_postal_files(spark, root)), "cep") == [
        ("1",),
        ("2",),
        ("3",),
    ]
    assert list_face_files(spark, root).count() == 1


def test_large_file_has_consecutive_record_numbers_from_directory_or_table(
    spark, tmp_path
):
    lines = [
        f'{n};"Praça\r\n""{n}""";;;7;1\r\n' + "short\n\n" * (n % 7 == 0)
        for n in range(30_000)
    ]
    path = "postal/AA/0000.cepaberto.csv"
    content = "".join(lines).encode("cp1252")
    disk_files = list_postal_files(spark, write_tree(tmp_path, {path: content}))
    for files in (disk_files, create_postal_files_df(spark, [content])):
        records = scan_lines(files).filter("record_no IS NOT NULL").drop("line_no")
        assert rows_of(records) == models.records(path, content)
    assert to_sorted_tuples(profile_dialects(disk_files), "size_bytes", "encoding") == [
        (len(content), "cp1252")
    ]


@pytest.mark.parametrize("delimiter", [None, "^"])
def test_splitting_file_across_tasks_gives_same_rows(spark, tmp_path, delimiter):
    rng = Random(7)
    fragments = [
        *[delimiter or ";"] * 12,
        '"',
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        " ",
        "a",
        "ç",
    ]
    texts = [
        "1;2;3;4;5;6\n" + "".join(rng.choices(fragments, k=1000)) for _ in range(3)
    ]
    contents = [
        text.encode(encoding)
        for text, encoding in zip(texts, ("utf-8", "utf-8-sig", "cp1252"))
    ]
    contents += [b" \r\n" * 90, b'1;"' + b"never closed\n" * 20, b"x" * 250, b"1", b""]
    tree = {
        f"postal/AA/{n:04d}.cepaberto.csv": content
        for n, content in enumerate(contents)
    }
    files = list_postal_files(spark, write_tree(tmp_path, tree))
    rows = rows_of(
        scan_lines(files, delimiter, 100).withColumn("task", spark_partition_id())
    )
    file_partitions = {(row["path"], row.pop("task")) for row in rows}
    assert_same_rows(
        rows, scan_lines(create_postal_files_df(spark, contents), delimiter)
    )
    assert len(file_partitions) > 2 * len(contents)


def test_reads_section_from_standalone_directory_or_file(spark, tmp_path):
    root = write_tree(tmp_path, {"SP/sp.cepaberto_1.csv": b"1", "list.txt": b"2"})
    lines = scan_lines(list_postal_files(spark, root))
    assert to_sorted_tuples(lines, "path", "cep") == [
        ("postal/SP/sp.cepaberto_1.csv", "1")
    ]
    single_file = list_section_files(spark, f"{root}/list.txt", "codes")
    assert read_file_contents(single_file) == [("codes/list.txt", b"2")]


def test_missing_delivery_raises_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        list_section_files(spark, str(tmp_path / "nowhere"), "postal")


def test_encoding_is_detected_from_sample_only(spark):
    padding = b"x" * 65_535
    cases = [
        (b"", "utf-8"),
        (padding + "ç".encode(), "utf-8"),
        (padding[2:] + "😀".encode(), "utf-8"),
        (padding[1:] + "ç".encode() + b"\xe7", "utf-8"),
        (padding[1:] + b"\xe7o", "cp1252"),
        (b"caf\xe9", "cp1252"),
        (b"\x96 \x81", "latin-1"),
    ]
    profiles = profile_dialects(
        create_postal_files_df(spark, [content for content, _ in cases])
    )
    assert [row[1] for row in to_sorted_tuples(profiles, "load_order", "encoding")] == [
        encoding for _, encoding in cases
    ]


def test_parsing_random_bytes_matches_python_csv_reader(spark):
    rng, contents = Random(1), []
    for index in range(400):
        delimiter = rng.choice([b",", b";", b"\t"])
        non_ascii = rng.choice(
            [["ç".encode(), " \x85".encode()], [b"\xe7\x80", b"\xa0"], [b"\x81"]]
        )
        fragments = [
            *[delimiter] * 9,
            b'"',
            b'"',
            b'""',
            b"\n",
            b"\r\n",
            b" ",
            b"a",
            b"\\",
            b",",
            *non_ascii,
        ]
        sample = b"," * 5 + b"x" * 65_536 + b"\n" if index % 50 == 0 else b""
        contents.append(sample + b"".join(rng.choices(fragments, k=rng.randrange(120))))
    files = create_postal_files_df(spark, contents)
    expected = [
        record
        for path, content in to_sorted_tuples(files)
        for record in models.records(path, content)
    ]
    assert len(expected) > 400
    assert_same_rows(
        scan_lines(files).filter("record_no IS NOT NULL").drop("line_no"), expected
    )


def test_short_lines_and_empty_files_still_produce_a_row(spark):
    lines = scan_lines(
        create_postal_files_df(
            spark, [b"1,2,3,4,5\n\n1,2,3,4,5,\n,,,,,\n1,2,3,4,5,6,7", b""]
        )
    )
    expected = [(None, None, None), (1, None, None), (3, 1, ""), (5, 2, "6")]
    assert to_sorted_tuples(lines, "line_no", "record_no", "active") == expected


def test_huge_fields_do_not_overflow_the_stack(spark):
    street = 'a""\n' * 200_000
    lines = scan_lines(
        create_postal_files_df(spark, [f'1,"{street}",,,1,1{"," * 200_000}'.encode()])
    )
    assert to_sorted_tuples(lines, "street") == [(street.replace('""', '"'),)]


@pytest.mark.parametrize("delimiter", ["|", "^", "]", "@", "\\"])
def test_delimiter_override_accepts_any_character(spark, delimiter):
    content = (
        delimiter.join(["1", f'"a{delimiter}b"', "c,d;e", "", "5", "1"])
        + "\n"
        + delimiter.join("123456")
    )
    lines = scan_lines(create_postal_files_df(spark, [content.encode()]), delimiter)
    assert to_sorted_tuples(lines, "street", "complement") == [
        ("2", "3"),
        (f"a{delimiter}b", "c,d;e"),
    ]


def test_delimiter_sniffing_uses_field_counts_across_lines(spark):
    contents = [
        b"Postal codes, by state\n1;Rua A, 1;;;7;1\n2;Rua B;;;7;1",
        b'1,"a;b;c;d;e;f",,,7,1\n2,Rua B,,,7,1',
        b"# one; two\n1\ta,b,c,d,e,f\t\t\t7\t1\n2\ta,b,c,d,e,f,g\t\t\t7\t1",
        b"too;short",
    ]
    files = create_postal_files_df(spark, contents)
    for sniff, expected in (
        (False, ["comma", "semicolon", "semicolon", "semicolon"]),
        (True, ["semicolon", "comma", "tab", "semicolon"]),
    ):
        profiles = to_sorted_tuples(
            profile_dialects(files, sniff), "load_order", "delimiter"
        )
        assert [name for _, name in profiles] == expected
    records = scan_lines(files, "sniff").dropna(subset="record_no")
    assert (
        to_sorted_tuples(records, "cep", "city_code")
        == [("1", "7")] * 3 + [("2", "7")] * 3
    )


def test_state_filter_is_case_insensitive_and_applied_before_limit(spark, awkward_dir):
    root = packed_delivery_path(awkward_dir)
    paths = list(read_delivery_files(awkward_dir))
    postal_paths = to_sorted_tuples(list_postal_files(spark, root, ["aa"]), "path")
    assert {path.split("/")[1] for (path,) in postal_paths} == {"AA", "aa"}
    first_three = [(path,) for path in paths if path.startswith("faces/bb/")][:3]
    assert (
        to_sorted_tuples(list_face_files(spark, root, ["BB"], limit=3), "path")
        == first_three
    )


def test_feature_properties_and_coordinates_are_preserved(spark):
    properties = {
        "n": 1.5,
        "s": "1",
        "z": None,
        "o": {"a": [True]},
        "ibge_municipality_code": 9,
    }
    line = [[-46.123456789012345, -23.1], [1e-7, 2, 3]]
    feature = {
        "type": "Feature",
        "properties": properties,
        "geometry": {"type": "LineString", "coordinates": line},
    }
    content = json.dumps({"features": [feature]}).encode()
    files = frame(
        spark,
        [("a", 1100001, content)],
        "path string, municipality_code bigint, content binary",
    )
    (row,) = rows_of(scan_elements(files))
    assert json.loads(row["properties"]) == properties | {
        "ibge_municipality_code": "1100001"
    }
    assert row["geom"] == {"type": "LineString", "srid": 4326, "coordinates": [line]}


def test_unreadable_registry_files_are_logged_or_rejected_in_strict_mode(
    spark, awkward_dir, caplog
):
    registry = read_registry(spark, packed_delivery_path(awkward_dir)).checked()
    unreadable = [("municipalities/cut.json.gz",), ("municipalities/error.json",)]
    assert to_sorted_tuples(registry.unreadable_files) == unreadable
    assert (
        "hold no JSON array" in caplog.text and "expected 5500 or more" in caplog.text
    )
    with pytest.raises(RejectedInputError, match="cut.json.gz"):
        registry.checked(strict=True)


def test_malformed_lines_are_rejected_in_strict_mode(spark, awkward_dir, tmp_path):
    with pytest.raises(RejectedInputError):
        audit_reference_lines(spark, awkward_dir, strict=True)
    root = write_tree(
        tmp_path, {"cities/a": b"11,Alto, do Rio,26", "codes/a": b"# x\n12 A B"}
    )
    lines = audit_reference_lines(spark, awkward_dir, root, strict=True)
    assert to_sorted_tuples(lines, "line_no", "code", "name") == [
        (1, 11, "Alto, do Rio"),
        (2, 12, "A B"),
    ]
