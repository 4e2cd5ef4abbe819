"""Test that each stage's changes reach the packed output and clean documents are unchanged."""

import random

import numpy as np

import corpus_pipeline
from addrforge.sources.scratch import stage
from tests.llm.corpus import (
    documents,
    keeps_clashing_columns,
    random_text,
    with_clashing_columns,
)
from tests.support import frame, rows_of

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_every_stage_applies_with_edge_case_rows_and_clashing_columns(
    spark, tmp_path, library_ids
):
    rng = random.Random(1)
    clean = {n: f"{random_text(rng, 150)}\n{random_text(rng, 8)}" for n in range(40)}
    unique_line = random_text(rng, 100)
    passage = " ".join(clean[3].split()[20:90])
    edge_cases = {
        50: None,
        51: "",
        52: random_text(rng, 100, "cc"),
        53: f"{unique_line}\n{clean[1].splitlines()[1]}",
        54: clean[2].replace(" ", " new ", 1),
        55: f"{random_text(rng, 200)} {passage} {random_text(rng, 200)}",
        56: random_text(rng, 50_000),
        None: random_text(rng, 40),
    }
    rows = [
        (n, text, "aa", None, len(text)) for n, text in [*clean.items(), (0, clean[0])]
    ]
    rows += [
        (n, text, None, "web", text and len(text) or None)
        for n, text in edge_cases.items()
    ]
    docs = with_clashing_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA), "rejected", "n_dropped", "removed"
    )
    input_dtypes, outputs = docs.dtypes, {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, str(tmp_path)))
        stage_rows = rows_of(docs)
        assert docs.dtypes == input_dtypes and keeps_clashing_columns(stage_rows)
        assert all(row["n_chars"] == len(row["text"]) for row in stage_rows)
        outputs[name] = {row["doc_id"]: row["text"] for row in stage_rows}
        assert clean.items() <= outputs[name].items()

    assert outputs["language_id"].keys() - clean.keys() == {53, 54, 55, 56, None}
    assert outputs["line_dedup"][53] == unique_line
    assert outputs["line_dedup"].keys() - outputs["minhash_near_dedup"].keys() == {54}
    assert passage in outputs["minhash_near_dedup"][55]
    assert passage not in outputs["substring_dedup"][55]

    packed = dict.fromkeys(outputs["substring_dedup"], b"")
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    for piece in rows_of(pieces.orderBy("start")):
        packed[piece["doc_id"]] += piece["ids"]
    for doc_id, text in outputs["substring_dedup"].items():
        assert np.frombuffer(packed[doc_id], "<u4").tolist() == [*library_ids(text), 2]


def test_deduplicates_multiline_documents_and_drops_emptied_documents(spark, tmp_path):
    rng = random.Random(2)
    texts = ["\n".join(random_text(rng, 12) for _ in range(15)) for _ in range(40)]
    for original in texts[:10]:
        lines = original.split("\n")
        texts.append(original)
        texts += [
            "\n".join([*lines[:n], random_text(rng, 12), *lines[n + 1 :]])
            for n in range(3)
        ]
    # Not a near-duplicate, but every line appears in an earlier document.
    texts.append("\n".join(text.split("\n")[0] for text in texts[20:30]))
    rows = [(n, text, "aa", "web", len(text)) for n, text in enumerate(texts)]
    frame(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = rows_of(corpus_pipeline.run(spark, str(tmp_path)))
    assert {piece["doc_id"] for piece in pieces} == set(range(40))
    assert min(piece["doc_tokens"] for piece in pieces) > 1


def test_near_dedup_drops_nothing_when_stored_texts_differ_for_same_ids(
    spark, tmp_path
):
    rng = random.Random(3)
    documents(spark, enumerate([random_text(rng, 50)] * 3)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    docs = documents(spark, enumerate(random_text(rng, 50) for _ in range(3)))
    assert (
        corpus_pipeline.keep_one_near_duplicate(spark, docs, str(tmp_path)).count() == 3
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    frame(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows_of(corpus_pipeline.run(spark, str(tmp_path))) == []
