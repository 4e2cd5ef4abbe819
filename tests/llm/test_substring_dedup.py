"""Test that chunking is shift-resistant and only long duplicate substrings are removed."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from addrforge.llm import queries
from addrforge.llm.substring_dedup import (
    MIN_WORDS,
    chunk_texts,
    dedup_substrings,
    gear_hashes,
)
from tests.llm.corpus import (
    documents,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
)
from tests.support import rows_of, stored, to_sorted_tuples


def split_into_chunks(text):
    chunks = chunk_texts(pa.array([text], pa.string()))
    return [
        text.encode()[start:end]
        for start, end in zip(chunks.start, chunks.end, strict=True)
    ]


def test_gear_hashes_match_reference_rolling_hash():
    data = np.random.default_rng(1).integers(0, 256, 300).astype(np.uint8)
    expected, rolling_hash = [], 0
    for position in range(len(data)):
        rolling_hash = (
            2 * rolling_hash + int(gear_hashes(data[position : position + 1])[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_chunking_is_lossless_and_independent_of_adjacent_texts():
    rng = random.Random(2)
    texts = [
        "",
        "ka " * 200,
        *[random_text(rng, rng.randint(1, 60), "bb") for _ in range(300)],
        "",
    ]
    batch_chunks = chunk_texts(pa.array(texts))
    for index, text in enumerate(texts):
        assert b"".join(split_into_chunks(text)).decode() == text
        text_chunks = chunk_texts(pa.array([text]))
        assert np.array_equal(
            batch_chunks.digest[batch_chunks.text == index], text_chunks.digest
        )
    assert batch_chunks.words.max() < MIN_WORDS


def test_insertion_changes_only_nearby_chunks():
    rng = random.Random(3)
    head = random_text(rng, 500)
    tail = random_text(rng, 500)
    before = split_into_chunks(f"{head} {tail}")
    after = split_into_chunks(f"x {head} something new {tail}")
    assert len(before) > 100 and len(set(before) - set(after)) <= 5


def test_query_matches_sequential_reference_and_removes_only_duplicates(
    spark, sample_dir
):
    rows_by_id = {
        row["doc_id"]: row
        for row in rows_of(queries.substring_dedup(spark, sample_dir))
    }
    seen = set()
    for doc in sorted(stored(sample_dir, "documents"), key=lambda doc: doc["doc_id"]):
        chunks, row = split_into_chunks(doc["text"]), rows_by_id.pop(doc["doc_id"])
        runs = [
            (is_seen, b"".join(run))
            for is_seen, run in groupby(chunks, seen.__contains__)
        ]
        removed = [
            run for is_seen, run in runs if is_seen and len(run.split()) >= MIN_WORDS
        ]
        assert row["text"].encode() == b"".join(
            run for _, run in runs if run not in removed
        )
        assert [
            doc["text"].encode()[r["start"] : r["end"]] for r in row["removed"]
        ] == removed
        assert row["removed_bytes"] == sum(map(len, removed))
        seen.update(chunks)
    assert not rows_by_id


def test_removes_duplicate_passages_and_preserves_surrounding_text(spark, scattered):
    rng = random.Random(4)
    passages = [random_text(rng, 51, "cc") for _ in range(100)]
    injected_passages = passages + passages + passages[:1] * 200
    short_phrase = random_text(rng, 12)
    # The numbers prevent the words adjacent to a passage from matching by chance.
    parts = [
        (
            f"{random_text(rng, rng.randint(1, 40))} {n}",
            middle,
            f"{n} {random_text(rng, rng.randint(1, 40))}",
        )
        for n, middle in enumerate(injected_passages)
    ]
    parts += [
        (random_text(rng, 80), short_phrase, random_text(rng, 80)) for _ in range(200)
    ]
    docs = documents(spark, enumerate(map(" ".join, parts)))
    rows = to_sorted_tuples(dedup_substrings(docs), "doc_id", "text")
    for (doc_id, text), (head, middle, tail) in zip(rows, parts, strict=True):
        assert text.startswith(head) and text.endswith(tail)
        assert (middle in text) == (doc_id < 100 or doc_id >= 400)


def find_texts_with_duplicate_window(texts, originals, width):
    """Return the indices of texts sharing ``width`` consecutive words with an earlier original."""

    def get_windows(text):
        words = text.split()
        return {tuple(words[n : n + width]) for n in range(len(words) - width + 1)}

    seen, duplicate_indices = set(), set()
    for index, (text, original) in enumerate(zip(texts, originals, strict=True)):
        if get_windows(text) & seen:
            duplicate_indices.add(index)
        seen |= get_windows(original)
    return duplicate_indices


@pytest.mark.parametrize("period", [1, 2, 3, 4, 7, 16, 60])
def test_removes_shifted_periodic_duplicates_found_by_sliding_window(spark, period):
    rng, texts = random.Random(period), []
    for _ in range(10):
        passage = " ".join((random_text(rng, period).split() * 60)[:60])
        heads = [random_text(rng, rng.randint(1, 40), "bb") for _ in range(101)]
        texts += [f"{head} {passage} {random_text(rng, 20, 'bb')}" for head in heads]
    rows = to_sorted_tuples(
        dedup_substrings(documents(spark, enumerate(texts))), "doc_id", "text"
    )
    duplicate_ids = find_texts_with_duplicate_window(texts, texts, 50)
    assert (
        len(duplicate_ids) == 1000
        and {n for n, text in rows if text != texts[n]} <= duplicate_ids
    )
    assert (
        len(find_texts_with_duplicate_window([text for _, text in rows], texts, 50))
        <= 10
    )


def test_edge_case_rows_clashing_columns_and_empty_input(spark):
    rng = random.Random(5)
    short = random_text(rng, 60)
    long = random_text(rng, 700_000)
    rows = [
        (None, short),
        (1, short),
        (1, short),
        (2, short),
        (2, short),
        (3, None),
        (4, ""),
        (5, " "),
    ]
    rows += [(6, long), (7, long)]
    result = dedup_substrings(with_clashing_columns(documents(spark, rows), "removed"))
    assert to_sorted_tuples(result, "doc_id", "text") == [
        (n, "" if n in (2, 7) else text) for n, text in rows
    ]
    assert keeps_clashing_columns(rows_of(result))
    assert rows_of(dedup_substrings(documents(spark, []))) == []
