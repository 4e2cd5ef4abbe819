"""Test WARC record ordering, file rollover, byte-identical reruns and round trips."""

import gzip
import hashlib
import random
from datetime import datetime
from unittest.mock import patch

import pytest

from addrforge.errors import ConcurrentCommitError, MissingInputError
from addrforge.llm import queries, sql
from addrforge.llm.warc import read_archive, write_archive
from addrforge.sources import filesystem
from tests.llm.corpus import random_text, run_sql, with_clashing_columns
from tests.support import assert_same_rows, frame, rows_of, to_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
DATE = datetime(2026, 7, 1)
RNG = random.Random(1)
# Synthetic pages, a third of which have the same payload.
CRAWL = [
    (n, f"https://example.com/{n}", random_text(RNG, 300, "bb") if n % 3 else "é" * 500)
    for n in range(300)
]


def write(spark, archive_dir, partitions=3):
    pages_df = frame(spark, CRAWL, PAGES_SCHEMA).repartition(partitions)
    return rows_of(
        write_archive(
            pages_df, str(archive_dir), DATE, file_bytes=20_000, shard_bytes=200_000
        )
    )


def read_warc_files(archive_dir):
    return {file.name: file.read_bytes() for file in archive_dir.glob("*.warc.gz")}


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_cases = [
        (n, None, html) for n, html in enumerate([None, "", "x" * 999, "x" * 999], 300)
    ]
    frame(spark, CRAWL + edge_cases, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    for data_dir in (sample_dir, str(tmp_path)):
        expected = run_sql(sql.RESPONSES_AND_REVISITS, data_dir)
        assert_same_rows(queries.warc_round_trip(spark, data_dir), expected)


def test_files_are_sorted_roll_over_and_round_trip_payloads(spark, scattered, tmp_path):
    manifest = sorted(write(spark, tmp_path), key=lambda entry: entry["file_name"])
    files, next_id = read_warc_files(tmp_path), 0
    assert len(files) == len(manifest) > len({name[:12] for name in files}) > 2
    for entry in manifest:
        content = files[entry["file_name"]]
        assert entry["bytes"] == len(content) <= 20_000
        assert entry["sha256"] == hashlib.sha256(content).hexdigest()
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        assert entry["first_page_id"] == next_id
        next_id += entry["records"]
        assert entry["last_page_id"] == next_id - 1

    records = {
        row["record_id"]: row for row in rows_of(read_archive(spark, str(tmp_path)))
    }
    restored_pages = [
        (
            row["page_id"],
            row["url"],
            records[row["refers_to_record"] or record_id]["payload"].decode(),
        )
        for record_id, row in records.items()
    ]
    assert sorted(restored_pages) == CRAWL


def test_rerun_after_crash_writes_identical_bytes(spark, tmp_path):
    with patch.object(filesystem, "rename", side_effect=OSError), pytest.raises(
        OSError
    ):
        write(spark, tmp_path)
    with pytest.raises(MissingInputError):
        read_archive(spark, str(tmp_path))
    uncommitted_files = read_warc_files(tmp_path)
    write(spark, tmp_path, partitions=7)
    assert read_warc_files(tmp_path) == uncommitted_files
    with pytest.raises(ConcurrentCommitError):
        write(spark, tmp_path)

    # Corrupt a payload to check that the reader detects it.
    name, content = min(uncommitted_files.items())
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"sch", b"xxx"))
    )
    with pytest.raises(Exception, match="is damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_handles_edge_case_rows_clashing_columns_and_empty_input(spark, tmp_path):
    # Synthetic header and record injection attempts.
    url = "http://example.com/é \r\nWARC-Type: x"
    payload = "\r\n\r\nWARC/1.1\r\n\x00" * 500_000
    rows = [
        (None, None, payload),
        (1, "", payload),
        (1, "", payload),
        (2, url, payload),
        (2, url, payload),
    ]
    pages_df = with_clashing_columns(
        frame(spark, [*rows, (3, None, None)], PAGES_SCHEMA), "payload", "shard"
    )
    write_archive(pages_df, f"{tmp_path}/odd one", DATE)
    records_df = read_archive(spark, f"{tmp_path}/odd one")
    assert to_sorted_tuples(records_df, "page_id", "url", "refers_to", "payload") == [
        (None, "urn:page:", None, payload.encode()),
        *[(1, "urn:page:1", 2, None)] * 2,
        *[
            (
                2,
                "http://example.com/%C3%A9%20%0D%0AWARC-Type:%20x",
                None,
                payload.encode(),
            )
        ]
        * 2,
        (3, "urn:page:3", None, b""),
    ]
    assert len(set(to_sorted_tuples(records_df, "record_id"))) == 6

    assert (
        rows_of(
            write_archive(frame(spark, [], PAGES_SCHEMA), f"{tmp_path}/empty", DATE)
        )
        == []
    )
    assert rows_of(read_archive(spark, f"{tmp_path}/empty")) == []
