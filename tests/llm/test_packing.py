"""Test that sequence packing uses best-fit decreasing and places every token exactly once."""

import random
import zlib
from collections import defaultdict

import numpy as np

from addrforge.llm import packing, queries
from addrforge.llm.bpe import compile_tokenizer
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import rows_of, stored, to_sorted_tuples


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return lengths


def test_segment_tree_best_fit_matches_linear_scan():
    rng = random.Random(1)
    for capacity in (1, 7, 64, 100):
        tree, free_space = packing.WindowSegmentTree(capacity), []
        for length in [rng.randint(1, capacity) for _ in range(500)]:
            best_fit = min(
                (free for free in free_space if free >= length), default=capacity
            )
            window, offset = tree.place(length)
            free_space += [capacity] * (window == len(free_space))
            assert free_space[window] == best_fit == capacity - offset
            free_space[window] -= length


def test_query_packs_every_token_once_with_low_padding(spark, sample_dir, library_ids):
    pieces = rows_of(queries.pack_sequences(spark, sample_dir))
    ids_by_doc = {
        doc["doc_id"]: [*library_ids(doc["text"]), 2]
        for doc in stored(sample_dir, "documents")
    }
    expected = [
        (
            doc_id,
            start,
            len(part),
            zlib.crc32(np.array(part, "<u4").tobytes()),
            len(token_ids),
        )
        for doc_id, token_ids in ids_by_doc.items()
        for start in range(0, len(token_ids), 4096)
        for part in [token_ids[start : start + 4096]]
    ]
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    lengths = sequence_lengths(pieces).values()
    assert max(lengths) <= 4096 and sum(lengths) / (4096 * len(lengths)) > 0.99


def test_query_matches_reference_best_fit_decreasing(spark, sample_dir):
    pieces, bin_loads = rows_of(queries.pack_sequences(spark, sample_dir)), [0]
    for piece in sorted(pieces, key=lambda p: (-p["length"], p["doc_id"], p["start"])):
        best_fit_load = max(
            load for load in bin_loads if load + piece["length"] <= 4096
        )
        assert piece["offset"] == best_fit_load
        bin_loads[bin_loads.index(best_fit_load)] += piece["length"]
        bin_loads += [0] * (best_fit_load == 0)
    assert sorted(sequence_lengths(pieces).values()) == sorted(bin_loads[:-1])


def test_packing_round_trips_and_is_independent_of_partitioning(spark, library_ids):
    rng = random.Random(2)
    texts = [None, "", "a " * 47, "a " * 48, random_text(rng, 30_000)]
    texts += [random_text(rng, rng.randint(1, 30)) for _ in range(300)]
    docs = documents(spark, enumerate(texts))
    tokenizer = compile_tokenizer(docs)
    pieces = packing.pack_documents(docs, tokenizer, window=48, pool_bytes=50_000)
    repartitioned_pieces = packing.pack_documents(
        docs.repartition(7), tokenizer, window=48, pool_bytes=50_000
    )
    assert to_sorted_tuples(pieces) == to_sorted_tuples(repartitioned_pieces)

    sequences = {}
    for row in rows_of(packing.assemble_sequences(pieces, window=48, pad_id=9)):
        ids = sequences[row["sequence_id"]] = np.frombuffer(row["ids"], "<u4").tolist()
        padding = 0 if row["length"] in (1, 2, 4, 8, 16, 32) else 48 - row["length"]
        assert ids[row["length"] :] == [9] * padding
    restored = defaultdict(list)
    placements = to_sorted_tuples(
        pieces, "doc_id", "start", "sequence_id", "offset", "length"
    )
    for doc_id, _, sequence_id, offset, length in placements:
        restored[doc_id] += sequences[sequence_id][offset : offset + length]
    assert restored == {
        doc_id: [*library_ids(text), 2] for doc_id, text in enumerate(texts)
    }


def test_edge_case_rows_clashing_columns_and_empty_input(spark):
    docs = documents(spark, [(2, "a"), (1, "a"), (1, "a"), (None, "a"), (3, None)])
    tokenizer = compile_tokenizer(docs)
    pieces = packing.pack_documents(
        with_clashing_columns(docs, "pool", "length"), tokenizer
    )
    assert to_sorted_tuples(pieces, "offset", "doc_id") == [
        (0, None),
        (2, 1),
        (4, 1),
        (6, 2),
        (8, 3),
    ]
    assert rows_of(packing.pack_documents(documents(spark, []), tokenizer)) == []
