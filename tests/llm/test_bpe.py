"""Test that the lexicon is a minimal transducer and encoding matches the tokenizers library."""

import hashlib
import random
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from addrforge.errors import RejectedInputError
from addrforge.llm import bpe, queries
from addrforge.llm.batches import RaggedArray
from addrforge.llm.lexicon import Lexicon
from addrforge.llm.vocabulary import WordSplitter, read_definition
from tests.llm.corpus import (
    documents,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
)
from tests.support import frame, rows_of, stored, to_sorted_tuples

RNG = random.Random(7)
# Synthetic texts that exercise tokenizer edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "It's  THEY'RE we'll 'S ''s !'t 1234 ½²",
    "ΟΔΟΣ İstanbul ǅ ẞ Å é ́ 각 日本語 👩‍👧",
    "a\x1cb\x85c\xa0d e​f﻿g\x00h",
    "x<|endoftext|>y <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|≯",
    "a" * 30_001,
    "=" * 999 + " " + "ab" * 24 + " " + "ab" * 25,
    random_text(RNG, 4000).replace(" ", ""),
    random_text(RNG, 60_000, "bb"),
    " ".join(f"{chr(code)} a{chr(code)}B '{chr(code)}" for code in range(0x500)),
    *[
        "".join(chr(RNG.choice([32, RNG.randrange(0xD800)])) for _ in range(300))
        for _ in range(30)
    ],
]


def look_up(lexicon, words):
    return (
        lexicon.look_up(RaggedArray.of_bytes(pa.array(words, pa.binary())))
        .to_arrow()
        .to_pylist()
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=5).map(str.encode),
        st.lists(st.integers(0, 2), min_size=1, max_size=3).map(tuple),
    ),
    st.lists(st.text("abéz", min_size=1, max_size=6).map(str.encode)),
)
def test_lexicon_is_exact_and_minimal(entries, extra_words):
    lexicon = Lexicon.compile(entries)
    query_words = [*entries, *extra_words]
    assert look_up(lexicon, query_words) == [
        list(entries.get(word, ())) for word in query_words
    ]

    def get_residual(prefix):
        suffixes = {
            w[len(prefix) :]: ids for w, ids in entries.items() if w.startswith(prefix)
        }
        num_emitted = len(commonprefix(list(suffixes.values())))
        return frozenset(
            (suffix, ids[num_emitted:]) for suffix, ids in suffixes.items()
        )

    residuals = {
        get_residual(word[:end]) for word in entries for end in range(len(word) + 1)
    }
    assert lexicon.states == len(residuals) + 1


@pytest.mark.parametrize("lexicon_words", [0, 50, 100_000])
def test_edge_case_texts_match_library_for_any_lexicon_size(
    spark, library, library_ids, lexicon_words
):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    tokenizer = bpe.compile_tokenizer(docs, lexicon_words=lexicon_words)
    rows = rows_of(bpe.decode(bpe.encode(docs, tokenizer), tokenizer))
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        assert row["ids"] == library_ids(row["text"]), row["doc_id"]
        assert row["decoded"] == library.decode(row["ids"], skip_special_tokens=False)


def test_memory_mapped_lexicon_contains_most_frequent_words(
    spark, tokenizer_file, library_ids
):
    docs = documents(
        spark, [(1, "Kalomi kalomi, taru"), (2, "KALOMI taru seno"), (3, None)]
    )
    counts = bpe.count_words(docs, WordSplitter.of(read_definition(tokenizer_file)))
    assert to_sorted_tuples(counts) == [
        (",", 1),
        ("kalomi", 3),
        ("seno", 1),
        ("taru", 2),
    ]
    lexicon = bpe.compile_tokenizer(docs, tokenizer_file, lexicon_words=1).lexicon
    assert look_up(lexicon, [b"kalomi", b"taru"]) == [library_ids("kalomi"), []]
    assert (
        not lexicon.arc_targets.flags.owndata
        and not lexicon.arc_targets.flags.writeable
    )


def test_query_digests_match_library(spark, small_dir, library, library_ids):
    expected = []
    for doc in stored(small_dir, "documents"):
        ids = library_ids(doc["text"])
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert to_sorted_tuples(queries.bpe_round_trip(spark, small_dir)) == sorted(
        expected
    )


def test_edge_case_rows_clashing_columns_and_empty_input(spark, library, library_ids):
    empty_df = documents(spark, [])
    tokenizer = bpe.compile_tokenizer(empty_df)
    assert rows_of(bpe.encode(empty_df, tokenizer, round_trip=True)) == []

    docs = with_clashing_columns(
        documents(spark, [(1, "ka"), (1, "ka"), (None, "ka")]), "IDS"
    )
    rows = rows_of(bpe.encode(docs, tokenizer))
    assert [row["ids"] for row in rows] == [library_ids("ka")] * 3
    assert keeps_clashing_columns(rows) and "IDS" not in rows[0]

    ids_df = frame(
        spark, [(1, None), (2, [5, None, -1, 99_999, 7])], "doc_id int, ids array<int>"
    )
    assert to_sorted_tuples(bpe.decode(ids_df, tokenizer), "decoded") == [
        ("",),
        (library.decode([5, 7]),),
    ]


def test_rejects_unsupported_tokenizer_type(tokenizer_file):
    with pytest.raises(RejectedInputError):
        read_definition(tokenizer_file.replace("word_bpe_49k", "byte_bpe_50k"))
