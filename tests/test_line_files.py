"""Tests for chunked line-file reads and checksums. All corrupted files are synthetic."""

import hashlib
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from addrforge.plans.inventory import delivery_inventory
from addrforge.sources import line_files
from addrforge.sources.delivery import (
    UTF8_BOM,
    list_delivery_files,
    packed_delivery_path,
    with_checksums,
)
from tests.support import (
    assert_same_rows,
    read_delivery_files,
    count_shuffled_rows,
    to_sorted_tuples,
    write_tables,
    write_tree,
)

SCANS = {
    "states": line_files.scan_state_lines,
    "cities": line_files.scan_city_lines,
    "codes": line_files.scan_code_lines,
}
FRAGMENTS = [
    b"\n",
    b"\n",
    b"\r\n",
    b"\r",
    b",",
    b",",
    b"\t",
    b" ",
    b"#",
    b"7",
    b"12",
    UTF8_BOM,
]
FRAGMENTS += [
    "São 😀".encode(),
    b"\xe7",
    b"\xf0\x9f",
    b"\n1,Acre,AC,12\n",
    b"\n3\tRio\n",
]


@pytest.mark.parametrize(
    "section, stretch", [("states", 1), ("cities", 7), ("codes", 100)]
)
def test_chunk_boundaries_do_not_affect_parsed_lines(spark, tmp_path, section, stretch):
    rng = Random(stretch)
    contents = [
        prefix + b"".join(rng.choices(FRAGMENTS, k=400)) for prefix in (b"", UTF8_BOM)
    ]
    contents += [
        b"",
        UTF8_BOM,
        b"\n" + UTF8_BOM + b"1,a,2",
        b"1," + b"x" * 5_000 + b",2",
    ]
    files = {f"{section}/{n}.txt": content for n, content in enumerate(contents)}
    expected = SCANS[section](
        spark, packed_delivery_path(write_tables(tmp_path / "packed", files))
    )
    with patch.object(line_files, "STRETCH_BYTES", stretch):
        assert_same_rows(
            SCANS[section](spark, write_tree(tmp_path / "real", files)), expected
        )


def test_large_file_is_shuffled_in_chunks_and_parsed_in_parallel(
    spark, scattered, tmp_path
):
    content = "".join(f"{n},São João, o {n},5\r\n" for n in range(1, 200_001)).encode()
    lines = line_files.scan_city_lines(
        spark, write_tree(tmp_path, {"cities/all.csv": content})
    )
    totals = lines.withColumn("task", spark_partition_id()).selectExpr(
        "count(*)",
        "count_if(line_no = code AND name = 'São João, o ' || code)",
        "count(DISTINCT task) > 1",
    )
    assert to_sorted_tuples(totals) == [(200_000, 200_000, True)]
    assert count_shuffled_rows(totals, "content") == -(
        -len(content) // line_files.STRETCH_BYTES
    )


def test_checksums_cover_every_block_of_a_file(spark, tmp_path):
    files = {"empty": b"", "short": b"1", "deep/long": Random(1).randbytes(3_000_001)}
    actual = with_checksums(list_delivery_files(spark, write_tree(tmp_path, files)))
    assert to_sorted_tuples(actual) == sorted(
        (path, len(content), hashlib.sha256(content).hexdigest())
        for path, content in files.items()
    )


def test_directory_and_packed_delivery_have_same_inventory(
    spark, awkward_dir, tmp_path
):
    actual = delivery_inventory(
        spark, awkward_dir, write_tree(tmp_path, read_delivery_files(awkward_dir))
    )
    assert_same_rows(actual, delivery_inventory(spark, awkward_dir))
