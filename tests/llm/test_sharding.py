"""Test that shards are balanced and linked documents are co-located where balance allows."""

import random
import zlib
from collections import Counter, defaultdict
from unittest.mock import patch

from addrforge.llm import queries, sharding
from tests.llm.corpus import documents, keeps_clashing_columns, with_clashing_columns
from tests.support import get_final_plan, frame, rows_of, stored, to_sorted_tuples


def assign(spark, sizes, links, shards, **options):
    docs = frame(spark, sizes, "doc_id bigint, size bigint").repartition(3)
    edges = frame(spark, links, "src bigint, dst bigint")
    return rows_of(
        sharding.assign_shards(
            with_clashing_columns(docs, "shard"), edges, shards, **options
        )
    )


def get_shard_loads(rows, shards):
    loads = [0] * shards
    slots_by_shard = defaultdict(list)
    for row in rows:
        loads[row["shard"]] += row["size"] or 0
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return loads


def test_query_balances_bytes_without_splitting_groups(spark, sample_dir):
    result = queries.balanced_shards(spark, sample_dir)
    assert not any(
        keyword in get_final_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )
    rows = rows_of(result)
    texts = {d["doc_id"]: d["text"] for d in stored(sample_dir, "documents")}
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    loads = get_shard_loads(rows, 8)
    assert max(loads) < 1.02 * min(loads)
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(texts.values())
    )


def test_colocates_communities_when_every_document_is_linked(spark):
    rng = random.Random(3)
    links = [
        (n, n // 25 * 25 + rng.randrange(25)) for n in range(600) for _ in range(5)
    ]
    rows = assign(spark, [(n, 1) for n in range(600)], links, 4, max_passes=7)
    shard_by_doc = {row["doc_id"]: row["shard"] for row in rows}
    assert get_shard_loads(rows, 4) == [150] * 4
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in links
    ) < 0.15 * len(links)


def test_oversized_group_fills_one_shard_without_overloading_it(spark, scattered):
    links = [(n, 0) for n in range(1, 300)]
    rows = assign(spark, [(n, 1) for n in range(900)], links, 8)
    assert set(get_shard_loads(rows, 8)) == {112, 113}
    assert (
        max(Counter(row["shard"] for row in rows if row["doc_id"] < 300).values())
        == 112
    )


def test_small_group_edge_cut_is_no_worse_than_sequential_fill(spark):
    rng, sizes, links = random.Random(4), [], []
    for _ in range(400):
        first_id, size = len(sizes), rng.randint(200, 2000)
        sizes += [(first_id + n, size) for n in range(rng.randint(2, 40))]
        links += [(n, first_id) for n in range(first_id + 1, len(sizes))]
    baseline = {}
    cumulative_size = 0
    total_size = sum(size for _, size in sizes)
    for doc_id, size in sizes:
        baseline[doc_id], cumulative_size = (
            8 * cumulative_size // total_size,
            cumulative_size + size,
        )

    def get_cut_targets(shard_by_doc):
        return [dst for src, dst in links if shard_by_doc[src] != shard_by_doc[dst]]

    for slack in (sharding.SLACK, 0.008):
        with patch.object(sharding, "_wishes", wraps=sharding._wishes) as pass_spy:
            rows = assign(spark, sizes, links, 8, slack=slack)
        loads = get_shard_loads(rows, 8)
        cut_targets = get_cut_targets({row["doc_id"]: row["shard"] for row in rows})
        assert (
            len(set(cut_targets)) <= 7
            and max(loads) < 1.02 * min(loads)
            and pass_spy.call_count < 10
        )
    assert len(cut_targets) <= len(get_cut_targets(baseline))


def test_tie_break_prefers_current_shard_and_is_deterministic(spark):
    assignments = [(0, 0), (1, 1), *[(n, 0 if n < 50 else 2) for n in range(2, 100)]]
    labels = frame(spark, assignments, "doc_id long, shard int").selectExpr(
        "*", "1L AS size"
    )
    edges = frame(
        spark,
        [(src, dst) for src in range(2, 100) for dst in (0, 1)],
        "src long, dst long",
    )
    first, second = (
        to_sorted_tuples(sharding._wishes(labels, edges, n), "doc_id", "target")
        for n in (0, 1)
    )
    assert first == second
    assert {target for _, target in first[2:50]} == {0}
    assert {target for _, target in first[50:]} == {0, 1}


def test_move_quotas_allow_swaps_and_share_spare_capacity():
    flows = {(0, 1): 10, (1, 0): 4, (2, 1): 6}
    assert sharding.compute_move_quotas(flows, [0, 6, 0]) == {
        (0, 1): 7,
        (1, 0): 4,
        (2, 1): 3,
    }
    assert sharding.compute_move_quotas(flows, [0, -3, 0]) == {
        (0, 1): 1,
        (1, 0): 4,
        (2, 1): 0,
    }


def test_links_duplicate_texts_to_first_occurrence(spark):
    texts = ["x" * 2_000_000, "", None, "x" * 2_000_000, "", None, "", "y"]
    links = sharding.equal_text_links(
        documents(spark, [*enumerate(texts), (None, "y"), (7, "y")])
    )
    assert to_sorted_tuples(links) == [(2, 1), (3, 0), (4, 1), (5, 1), (6, 1)]


def test_edge_case_rows_clashing_columns_and_empty_input(spark):
    sizes = [
        (1, 5),
        (1, 5),
        (2, 5),
        (None, 5),
        (3, None),
        *[(n, 5) for n in range(10, 22)],
    ]
    rows = assign(spark, sizes, [(1, 2), (2, 1), (3, 3), (None, 1), (10, 99)], 2)
    assert Counter((row["doc_id"], row["size"]) for row in rows) == Counter(sizes)
    assert get_shard_loads(rows, 2) == [40, 40] and keeps_clashing_columns(rows)
    assert len({row["shard"] for row in rows if row["doc_id"] in (1, 2)}) == 1
    assert assign(spark, [], [], 8) == []
