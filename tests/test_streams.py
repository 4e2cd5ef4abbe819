"""Tests that streaming results are independent of batching, arrival order and crashes."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest

from addrforge import Warehouse
from addrforge.operators.faces import summarize_layer
from addrforge.plans import AS_OF
from addrforge.sources.face_files import FILE_SUFFIX
from addrforge.streaming import audit, faces, postal, sql
from addrforge.streaming.feeds import run_stream, replay_table, read_parquet_stream
from addrforge.streaming.journals import Journal, Snapshots
from tests.models import ReferenceModel
from tests.support import (
    assert_same_rows,
    crash_at_commit,
    read_delivery_files,
    run_sql,
    stored,
    to_sorted_tuples,
    write_rows,
    write_tables,
    write_tree,
)

# Output table -> (streaming job, input table, SQL for the expected result).
STREAMS = {
    "postal_codes": (
        partial(postal.run_postal_upserts, as_of=AS_OF),
        "postal_rows",
        sql.STREAM_POSTAL_UPSERTS,
    ),
    postal.QUALITY: (
        postal.run_delivery_quality,
        "postal_rows",
        sql.STREAM_DELIVERY_QUALITY,
    ),
    audit.COUNTS: (audit.run_audit_counts, "log_events", sql.STREAM_AUDIT_COUNTS),
    audit.DENIALS: (
        audit.run_request_tallies,
        "log_events",
        sql.STREAM_DENIED_REQUESTS,
    ),
    audit.BURSTS: (audit.run_login_bursts, "log_events", sql.STREAM_LOGIN_BURSTS),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_crashes_before_and_after_commit(
    spark, awkward_dir, tmp_path, name
):
    job, table, expected_sql = STREAMS[name]
    rows = stored(awkward_dir, table)
    Random(1).shuffle(rows)
    for batch_id in range(3):
        write_rows(tmp_path / "inbox" / f"{batch_id}.parquet", table, rows[batch_id::3])

    def run():
        warehouse = Warehouse(spark, awkward_dir, str(tmp_path / "target"))
        job(
            warehouse,
            read_parquet_stream(
                spark, str(tmp_path / "inbox"), table, files_per_batch=1
            ),
        )
        return warehouse.read(name)

    with crash_at_commit(1, after_publishing=True):
        run()
    with crash_at_commit(1):
        run()
    result_df = run().filter("denied > 0") if name == audit.DENIALS else run()
    assert_same_rows(result_df, run_sql(expected_sql, awkward_dir))


@pytest.mark.parametrize("name", [*STREAMS, faces.REPORT])
def test_single_file_table_replay_recovers_from_crashes(
    spark, awkward_dir, tmp_path, name
):
    job, table, expected_sql = STREAMS.get(
        name, (faces.run_face_reloads, "source_files", None)
    )

    def run():
        warehouse = Warehouse(spark, awkward_dir, str(tmp_path))
        job(warehouse, replay_table(warehouse, table, batches=2))
        return warehouse.read(name)

    for after_publishing in (False, True):
        with crash_at_commit(1, after_publishing):
            run()
    result_df = run().filter("denied > 0") if name == audit.DENIALS else run()
    model = ReferenceModel(awkward_dir)
    expected = (
        run_sql(expected_sql, awkward_dir) if expected_sql else model.resume_face_load()
    )
    assert_same_rows(result_df, expected)


def test_batch_rewrites_only_affected_partition(
    spark, small_dir, tmp_path, tiny_partitions
):
    warehouse = Warehouse(spark, small_dir)
    rows = stored(small_dir, "postal_rows")
    city_code = next(
        city["external_code"]
        for city in stored(small_dir, "cities")
        if city["external_code"]
    )
    partition_dirs = []
    for batch_id, batch in enumerate(
        [rows, [{"row_no": 10**9, "cep": "5", "city_code": str(city_code)}]]
    ):
        write_rows(tmp_path / f"{batch_id}.parquet", "postal_rows", batch)
        postal.run_postal_upserts(
            warehouse,
            read_parquet_stream(spark, str(tmp_path), "postal_rows"),
            as_of=AS_OF,
        )
        partition_dirs.append(set(warehouse.folders("postal_codes")))
    assert (len(partition_dirs[0]), len(partition_dirs[0] - partition_dirs[1])) == (
        8,
        1,
    )


def total_parquet_bytes(directory):
    return sum(file.stat().st_size for file in Path(directory).rglob("*.parquet"))


def make_sparse_key_row(table, row_index, batch_id):
    """Build a row whose key is unique to its index and far from the keys of adjacent indexes."""
    key = f"{row_index * 7_654_321 % 10**8:08d}"
    if table == "postal_rows":
        return {"row_no": batch_id * 10**6 + row_index, "cep": key, "city_code": "7"}
    event_type = "access.request" if row_index % 2 else "login.failed"
    return {
        "id": f"{batch_id} {key}",
        "event_type": event_type,
        "actor_user_id": key,
        "created_at": AS_OF,
    }


@pytest.mark.parametrize("name", ["postal_codes", audit.DENIALS, audit.BURSTS])
def test_sparse_key_batches_have_bounded_write_amplification(spark, tmp_path, name):
    job, table, _ = STREAMS[name]
    source = write_tables(tmp_path / "source", cities=[{"id": 1, "external_code": 7}])
    warehouse = Warehouse(spark, source, str(tmp_path / "target"))
    sizes = []
    for batch_ids, batch_size in ((range(1), 40_000), (range(1, 5), 40)):
        for batch_id in batch_ids:
            rows = [
                make_sparse_key_row(table, row_index, batch_id)
                for row_index in range(batch_size)
            ]
            write_rows(tmp_path / "inbox" / f"{batch_id}.parquet", table, rows)
        job(
            warehouse,
            read_parquet_stream(spark, str(tmp_path / "inbox"), table, 1),
            state_partitions=2,
        )
        journal_bytes = total_parquet_bytes(f"{warehouse.target}/{name}_journal")
        sizes.append(
            (journal_bytes, total_parquet_bytes(warehouse.target) - journal_bytes)
        )
    (initial_journal_bytes, initial_snapshot_bytes), (
        total_journal_bytes,
        total_snapshot_bytes,
    ) = sizes
    assert (
        total_journal_bytes - initial_journal_bytes < initial_snapshot_bytes / 10
        and total_snapshot_bytes < 2.5 * initial_snapshot_bytes
    )
    assert not warehouse.has(f"{name}_journal")


def test_journal_records_only_rows_that_change_a_postal_code(spark, tmp_path):
    source = write_tables(tmp_path / "source", cities=[{"id": 1, "external_code": 7}])
    batches = [
        [(5, "1", "7"), (4, "1", "7"), (2, "2", "7")],
        [(5, "1", "7"), (3, "1", "7")],
    ]
    batches.append([(6, "2", "7"), (9, "1", "404")])
    for batch_id, batch in enumerate(batches):
        rows = [
            dict(zip(("row_no", "cep", "city_code"), row, strict=True)) for row in batch
        ]
        write_rows(tmp_path / "inbox" / f"{batch_id}.parquet", "postal_rows", rows)
        # The file source processes files in modification time order.
        time.sleep(0.01)
    warehouse = Warehouse(spark, source)
    stream = read_parquet_stream(spark, f"{tmp_path}/inbox", "postal_rows", 1)
    run = partial(
        postal.run_postal_upserts, warehouse, stream, as_of=AS_OF, state_partitions=2
    )
    with patch.object(Journal, "_snapshot"):
        run()
    assert to_sorted_tuples(warehouse.read("postal_codes_journal"), "row_no") == [
        (2,),
        (5,),
        (6,),
        (9,),
    ]
    run()
    postal_codes = to_sorted_tuples(
        warehouse.read("postal_codes"), "cep", "source_row_no"
    )
    assert postal_codes == [("00000001", 5), ("00000002", 6)]


def test_running_stream_takes_snapshots_and_deletes_only_its_own_stale_files(
    spark, tmp_path
):
    source = write_tables(tmp_path / "source", cities=[{"id": 1, "external_code": 7}])
    target = tmp_path / "target"
    input_dir = tmp_path / "inbox"
    previous_writer = Warehouse(spark, source, str(target))
    previous_writer.commit({"postal_codes": previous_writer.read("postal_codes")})
    preexisting_files = set(target.rglob("*.parquet"))
    input_dir.mkdir()
    options = {
        "every": "0.2 seconds",
        "snapshots": Snapshots(0.5, True),
        "state_partitions": 1,
    }
    stream = read_parquet_stream(spark, str(input_dir), "postal_rows")
    warehouse = Warehouse(spark, target=str(target))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            postal.run_postal_upserts, warehouse, stream, as_of=AS_OF, **options
        )
        try:
            for count in range(1, 5):
                row = make_sparse_key_row("postal_rows", count, 0)
                write_rows(tmp_path / "draft", "postal_rows", [row])
                (tmp_path / "draft").rename(input_dir / f"{count}.parquet")
                deadline = time.monotonic() + 120
                while (
                    Warehouse(spark, str(target)).read("postal_codes").count() < count
                ):
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.3)
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()
    assert all(file.exists() for file in preexisting_files)
    assert len(set(target.glob("postal_codes/**/*.parquet")) - preexisting_files) == 2


def test_late_login_failure_merges_bursts_and_duplicate_is_ignored(spark, tmp_path):
    start = datetime(2026, 6, 1, 23, 50)
    warehouse = Warehouse(spark, target=str(tmp_path / "target"))

    def ingest_failures(*minute_offsets):
        failure = {"event_type": "login.failed", "actor_user_id": "u"}
        events = [
            failure | {"id": str(m), "created_at": start + timedelta(minutes=m)}
            for m in minute_offsets
        ]
        write_rows(
            tmp_path / "inbox" / f"{minute_offsets[0]}.parquet", "log_events", events
        )
        stream = read_parquet_stream(spark, str(tmp_path / "inbox"), "log_events")
        audit.run_login_bursts(warehouse, stream, state_partitions=2)
        return to_sorted_tuples(warehouse.read(audit.BURSTS), "started_at", "failures")

    assert ingest_failures(*range(5), *range(24, 29), 38.01) == [
        (start, 5),
        (start + timedelta(minutes=24), 5),
    ]
    assert ingest_failures(14, 0) == [(start, 11)]
    assert len(list(tmp_path.glob("target/_streams/*/state/0/[0-9]*"))) == 2


def test_face_watch_handles_files_arriving_in_reverse_order(
    spark, awkward_dir, tmp_path
):
    model = ReferenceModel(awkward_dir)
    warehouse = Warehouse(spark, awkward_dir)
    empty_files = {
        f"faces/_new/{city['ibge_municipality_code']}{FILE_SUFFIX}": b""
        for city in model.cities
    }
    model.files = dict(sorted((read_delivery_files(awkward_dir) | empty_files).items()))
    for prefix in ("faces/bb/", "faces/"):
        root = write_tree(
            tmp_path, {p: c for p, c in model.files.items() if p.startswith(prefix)}
        )
        faces.run_face_watch(warehouse, root, files_per_batch=100)
    assert_same_rows(warehouse.read(faces.REPORT), model.resume_face_load())
    summary_df = summarize_layer(
        *warehouse.read_all("cartography_features", faces.REPORT)
    )
    assert_same_rows(summary_df, model.stream_face_reloads())


@pytest.mark.parametrize("files", [1, 7])
def test_replay_delivers_all_rows_across_multiple_batches(spark, tmp_path, files):
    for file_index in range(files):
        events = [{"id": str(n)} for n in range(file_index, 70, files)]
        write_rows(
            tmp_path / "log_events.parquet" / f"{file_index}.parquet",
            "log_events",
            events,
        )
    warehouse = Warehouse(spark, str(tmp_path))
    batch_sizes = []

    def record_batch_size(batch_df):
        batch_sizes.append(batch_df.count())
        return {}

    run_stream(
        replay_table(warehouse, "log_events"), warehouse, "sizes", record_batch_size
    )
    assert (len(batch_sizes), sum(batch_sizes)) == (3, 70)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
