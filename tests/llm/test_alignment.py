"""Test token alignment against a reference that encodes whole texts with both libraries."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest
import sentencepiece
import tokenizers

from addrforge.llm import queries
from addrforge.llm.alignment import align_tokens, count_pairs, score_links
from addrforge.llm.token_pairs import TokenizerPair
from tests.llm.corpus import (
    documents,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows_of, stored, to_sorted_tuples

FRAGMENTS = [
    *[" "] * 12,
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\r\n",
    "\xa0",
    "\x85",
    "　",
    " ",
    "\x1c",
    "\0",
    "the",
    "Token",
    "izer",
    "'s",
    "'",
    "ll",
    "2024",
    "...",
    "--",
    "é",
    "é",
    "ß",
    "жи",
    "漢字",
    "😀",
    "�",
    "ﬁ",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
]


class ReferenceAlignment:
    """Reference implementation that aligns one text at a time, without caching texts or words."""

    def __init__(self, pair):
        self.a = tokenizers.Tokenizer.from_str(pair.byte_definition)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pair.piece_model)

    def tokens(self, text):
        """Return (id, end offset) lists per tokenizer; empty if SentencePiece can't round-trip."""
        a = self.a.encode(f" {text}", add_special_tokens=False)
        b = self.b.encode(text or "")
        piece_bytes = [
            (
                bytes([int(piece[1:-1], 16)])
                if self.b.is_byte(n)
                else piece.replace("▁", " ").encode()
            )
            for n, piece in zip(b, map(self.b.id_to_piece, b), strict=True)
        ]
        if not text or b"".join(piece_bytes) != f" {text}".encode():
            return [], []
        sides = ((a.ids, a.tokens), (b, piece_bytes))
        return [
            list(zip(ids, accumulate(map(len, parts)), strict=True))
            for ids, parts in sides
        ]

    def groups(self, text):
        a, b = self.tokens(text)
        shared_boundaries = {end for _, end in a} & {end for _, end in b}
        sides = ([[]], [[]])
        for runs, tokens in zip(sides, (a, b), strict=True):
            for token, end in tokens:
                runs[-1].append(token)
                if end in shared_boundaries:
                    runs.append([])
        return list(zip(*sides, strict=True))[:-1]

    def rows(self, docs):
        doc_groups = [self.groups(text) for _, text in docs]
        doc_links = [
            Counter(pair for group in groups for pair in product(*group))
            for groups in doc_groups
        ]
        counts = Counter(pair for links in doc_links for pair in links)
        max_counts = defaultdict(int)
        for (a, _), count in counts.items():
            max_counts[a] = max(max_counts[a], count)
        return [
            {
                "doc_id": doc_id,
                "n_a": sum(len(a) for a, _ in groups),
                "n_b": sum(len(b) for _, b in groups),
                "n_groups": len(groups),
                "n_links": links.total(),
                "n_best": sum(
                    n
                    for pair, n in links.items()
                    if counts[pair] == max_counts[pair[0]]
                ),
                "count_sum": sum(n * counts[pair] for pair, n in links.items()),
                "groups": ";".join(
                    "|".join(",".join(map(str, s)) for s in g) for g in groups
                ),
            }
            for (doc_id, _), groups, links in zip(
                docs, doc_groups, doc_links, strict=True
            )
        ]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.read()


@pytest.fixture(scope="module")
def plain(pair):
    return ReferenceAlignment(pair)


def random_documents(seed, count):
    rng = random.Random(seed)
    return [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(30)))) for n in range(count)
    ]


def test_query_matches_reference(spark, sample_dir, plain):
    expected = plain.rows(
        [(doc["doc_id"], doc["text"]) for doc in stored(sample_dir, "documents")]
    )
    for row in expected:
        groups = row.pop("groups")
        row["groups_sha256"] = groups and hashlib.sha256(groups.encode()).hexdigest()
    assert_same_rows(queries.token_alignment(spark, sample_dir), expected)


@pytest.mark.parametrize("common_pairs", [1, 200, 10**6])
def test_random_texts_match_reference_for_any_broadcast_size(
    spark, scattered, pair, plain, common_pairs
):
    docs = random_documents(common_pairs, 1500)
    expected = plain.rows(docs)
    result = score_links(align_tokens(documents(spark, docs), pair), common_pairs)
    assert_same_rows(result.select(*expected[0]), expected)


def test_overlaps_match_token_pairs_sharing_a_byte(spark, pair, plain):
    for row in rows_of(align_tokens(documents(spark, random_documents(2, 200)), pair)):
        a, b = plain.tokens(row["text"])
        assert (row["a_ids"], row["b_ids"]) == ([n for n, _ in a], [n for n, _ in b])
        expected = {
            tuple(sum(end <= byte for _, end in side) for side in (a, b))
            for byte in range(a[-1][1] if a else 0)
        }
        assert [(overlap["a"], overlap["b"]) for overlap in row["overlaps"]] == sorted(
            expected
        )


def test_pairs_tied_for_max_count_are_all_marked_best(spark):
    def make_link(a, b):
        return {"a_id": a, "b_id": b, "times": 3}

    rows = [
        ([make_link(1, 5), make_link(1, 6)],),
        ([make_link(1, 5), make_link(1, 6), make_link(1, 7)],),
        (None,),
    ]
    aligned = spark.createDataFrame(
        rows, "links array<struct<a_id:int, b_id:int, times:bigint>>"
    )
    assert to_sorted_tuples(count_pairs(aligned)) == [
        (1, 5, 2, True),
        (1, 6, 2, True),
        (1, 7, 1, False),
    ]


def test_edge_case_rows_clashing_columns_and_empty_input(spark, pair, plain):
    docs = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a ▁ b"),
        (5, "same"),
        (5, "same"),
        (None, "same"),
    ]
    docs += [
        (6, random_text(random.Random(3), 60_000)),
        (7, "=" * 3000),
        (8, "1" * 3000),
    ]
    expected = plain.rows(docs)
    input_df = with_clashing_columns(
        documents(spark, docs), "links", "n_best", "row", "times"
    )
    result = score_links(align_tokens(input_df, pair))
    assert_same_rows(result.select(*expected[0]), expected)
    assert [row["n_links"] for row in expected[:4]] == [0, 0, 2, 0]
    assert keeps_clashing_columns(rows_of(result))
    assert rows_of(score_links(align_tokens(documents(spark, []), pair))) == []
