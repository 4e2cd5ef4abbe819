"""Test that results are independent of how a task's rows are split into batches and slices."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from addrforge.llm import bpe
from addrforge.llm.batches import SLICE_BYTES, slice_batches
from addrforge.llm.language import fit_languages, identify_languages
from addrforge.llm.line_dedup import dedup_lines
from addrforge.llm.near_dedup import near_duplicates
from addrforge.llm.packing import pack_documents
from addrforge.llm.substring_dedup import dedup_substrings
from addrforge.sources.scratch import stage
from tests.llm.corpus import documents, random_text
from tests.support import to_sorted_tuples

OPERATORS = {
    "encode": lambda docs: bpe.encode(
        docs, bpe.compile_tokenizer(docs, None, 99), round_trip=True
    ),
    "pack": lambda docs: pack_documents(docs, bpe.compile_tokenizer(docs, None, 99)),
    "language": lambda docs: identify_languages(docs, fit_languages(docs)),
    "lines": lambda docs: dedup_lines(docs, batches=1),
    "near": near_duplicates,
    "substrings": dedup_substrings,
}


@pytest.fixture(scope="module")
def three_slices(spark):
    rng = random.Random(1)
    line_pool = [random_text(rng, 500) for _ in range(300)]
    texts = rng.choices(
        [None, *["\n".join(rng.sample(line_pool, 9)) for _ in range(150)]], k=320
    )
    assert sum(len(text or "") for text in texts) > 2 * SLICE_BYTES
    docs = documents(spark, enumerate(texts)).withColumn("lang", lit("aa"))
    return stage(docs.coalesce(1))


def test_slices_are_bounded_lossless_and_have_zero_offset():
    batch = pa.record_batch({"text": ["aaa", None, "bb", "c" * 50, "", "dd", "e"]})
    slices = [
        batch_slice["text"]
        for batch_slice in slice_batches([batch, batch[:0]], limit=4)
    ]
    assert [len(text_slice) for text_slice in slices] == [3, 1, 2, 1]
    assert pa.concat_arrays(slices) == batch["text"] and not any(
        s.offset for s in slices
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_independent_of_arrow_batch_size(three_slices, settings, name):
    def compute_row_hashes():
        return to_sorted_tuples(OPERATORS[name](three_slices).select(xxhash64("*")))

    large_batch_hashes = compute_row_hashes()
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    assert large_batch_hashes == compute_row_hashes()
