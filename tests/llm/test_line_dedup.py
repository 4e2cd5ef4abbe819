"""Test line deduplication against reference SQL, and levelled compaction of the index runs."""

import random

import pyarrow.parquet as pq
import pytest

from addrforge.llm import queries, sql
from addrforge.llm.line_dedup import LineIndex, dedup_lines
from tests.llm.corpus import (
    documents,
    keeps_clashing_columns,
    random_text,
    run_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, crash_at_commit, rows_of, to_sorted_tuples

LINE = "a line that counts"


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sql.LINE_DEDUP_KEEP_FIRST, sample_dir)
    assert_same_rows(queries.line_dedup(spark, sample_dir), expected)


def test_edge_case_lines_match_reference_sql(spark, scattered, tmp_path):
    rng = random.Random(1)
    edge_cases = [
        LINE,
        f" \t{LINE.upper()}\x0b\r",
        f"\xa0{LINE}",
        "é" * 9,
        "é" * 10,
        "É" * 10,
        "😀" * 9,
        "",
    ]
    lines = [random_text(rng, 4) for _ in range(40_000)]
    texts = [None, "", "\n", "\n".join(lines), "\n".join(reversed(lines))]
    texts += [
        "\n".join(rng.choices(edge_cases + lines[:20], k=rng.randint(1, 9)))
        for _ in range(200)
    ]
    ids = rng.sample(range(-(2**40), 2**40), len(texts))
    documents(spark, zip(ids, texts, strict=True)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = run_sql(sql.LINE_DEDUP_KEEP_FIRST, str(tmp_path))
    assert_same_rows(queries.line_dedup(spark, str(tmp_path)), expected)


def test_runs_are_sorted_compacted_and_crash_safe(spark, tmp_path):
    def ingest_batch(day):
        index = LineIndex(spark, str(tmp_path), buckets=2, runs_per_level=2)
        text = "\n".join(f"{LINE} {n}" for n in range(10 * day + 10))
        result = index.dedup(f"day {day}", documents(spark, [(-day, text)]))
        return to_sorted_tuples(result, "n_dropped"), [
            len(level) for level in index.levels
        ]

    assert [ingest_batch(0), ingest_batch(1), ingest_batch(2)] == [
        ([(0,)], [1]),
        ([(10,)], [0, 1]),
        ([(20,)], [1, 1]),
    ]
    with crash_at_commit(1):
        ingest_batch(3)
    assert [ingest_batch(3), ingest_batch(1)] == [
        ([(30,)], [0, 0, 1]),
        ([(10,)], [0, 0, 1]),
    ]

    run = LineIndex(spark, str(tmp_path)).levels[2][0]
    buckets = [
        pq.read_table(file)["key"].to_pylist()
        for file in (tmp_path / run).glob("*.parquet")
    ]
    assert len(buckets) == 2 and sum(map(len, buckets)) == 40
    assert all(keys == sorted(keys) for keys in buckets)
    assert spark.catalog.listTables(pattern="line_run_*") == []


@pytest.mark.parametrize("batches", [1, 3])
def test_edge_case_rows_clashing_columns_and_empty_input(spark, batches):
    repeated = f"{LINE}\n{LINE}"
    rows = [
        (None, LINE),
        (1, repeated),
        (1, LINE),
        (2, repeated),
        (2, repeated),
        (2, f"x\n{LINE}"),
        (3, None),
    ]
    result = dedup_lines(
        with_clashing_columns(documents(spark, rows), "n_lines"), batches=batches
    )
    assert to_sorted_tuples(result, "doc_id", "text", "n_lines", "n_dropped") == [
        (None, LINE, 1, 0),
        (1, LINE, 1, 0),
        (1, repeated, 2, 0),
        (2, "", 2, 2),
        (2, "", 2, 2),
        (2, "x", 2, 1),
        (3, None, 1, 0),
    ]
    assert keeps_clashing_columns(rows_of(result))
    assert rows_of(dedup_lines(documents(spark, []), batches=batches)) == []
