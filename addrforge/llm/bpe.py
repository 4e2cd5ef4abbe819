"""BPE encoding and decoding using a memory-mapped lexicon of the corpus's frequent words.

Spark counts words across all documents. The most frequent are encoded once and compiled into a
minimal finite-state transducer, which each executor fetches once and its workers memory-map. Other
words fall back to the BPE merge rules, so token ids never depend on the lexicon's contents.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from addrforge.llm.batches import (
    RaggedArray,
    as_bytes,
    map_slices,
    with_computed_columns,
)
from addrforge.llm.columns import fold, select_id_and_text, unpack_columns
from addrforge.llm.lexicon import Lexicon
from addrforge.llm.vocabulary import (
    SHORT_WORD_BYTES,
    MergeRules,
    WordSplitter,
    read_definition,
    token_names,
)
from addrforge.sources import filesystem
from addrforge.sources.scratch import get_scratch_root, stage

DEFAULT_TOKENIZER = "word_bpe_49k.json"
LEXICON_WORDS = 100_000
_IDS_PER_SLICE = 1 << 20


@dataclass(frozen=True)
class Tokenizer:
    """A lightweight handle to compiled tables, for use in tasks. See :func:`compile_tokenizer`."""

    splitter: WordSplitter
    file_name: str
    layout: Mapping[str, tuple[str, int, int]]

    def _mapped(self, *names: str) -> list[np.ndarray]:
        data = np.memmap(SparkFiles.get(self.file_name), mode="r")
        return [np.frombuffer(data, *self.layout[name]) for name in names]

    @property
    def lexicon(self) -> Lexicon:
        """The transducer of frequent words, backed by the memory-mapped file."""
        return Lexicon(*self._mapped(*(field.name for field in fields(Lexicon))))

    @property
    def rules(self) -> MergeRules:
        """The BPE merge rules, backed by the memory-mapped file."""
        return MergeRules(*self._mapped(*(field.name for field in fields(MergeRules))))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as token ids. A null text produces an empty list."""
        unique_words, words_by_segment, segments_by_text = self.splitter.split(texts)
        words = RaggedArray.of_bytes(unique_words)
        ids = self.lexicon.look_up(words)
        miss_indices = np.flatnonzero(ids.lengths == 0)
        ids = ids.replace(miss_indices, self.rules.merge(words.take(miss_indices)))
        return ids.expand(words_by_segment).expand(segments_by_text)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each list of ids to space-separated tokens. Unknown ids are skipped."""
        offsets, data = map(pa.py_buffer, self._mapped("name_offsets", "name_bytes"))
        vocabulary = pa.StringArray.from_buffers(offsets.size // 4 - 1, offsets, data)
        valid_ids = ids.where((ids.values >= 0) & (ids.values < len(vocabulary)))
        tokens = vocabulary.take(valid_ids.values.astype(np.int32))
        token_lists = pa.ListArray.from_arrays(
            pa.array(valid_ids.offsets, pa.int32()), tokens
        )
        return pc.binary_join(token_lists, " ")


def count_words(docs: DataFrame, splitter: WordSplitter) -> DataFrame:
    """Count the occurrences (``uses``) of each ``word`` across all documents."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words, words_by_segment, segments_by_text = splitter.split(batch["text"])
        segment_counts = np.bincount(
            segments_by_text.values, minlength=len(words_by_segment)
        )
        word_counts = np.bincount(
            words_by_segment.values, segment_counts[words_by_segment.owners], len(words)
        )
        return {"word": words, "uses": word_counts.astype(np.int64)}

    partial_counts = map_slices(
        select_id_and_text(docs).select("text"), count_batch, "word string, uses bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Array:
    """Return up to ``limit`` of the most frequent short words that occur more than once.

    A frequency histogram provides a cutoff that filters out rarer words before the sort.
    """
    repeated_words = stage(
        counts.filter(f"uses > 1 AND octet_length(word) <= {SHORT_WORD_BYTES}")
    )
    # Safe to collect: n word occurrences have fewer than sqrt(2n) distinct counts.
    histogram = (
        repeated_words.groupBy("uses")
        .count()
        .toArrow()
        .sort_by([("uses", "descending")])
    )
    cutoffs = histogram["uses"].to_numpy()[
        histogram["count"].to_numpy().cumsum() >= limit
    ]
    frequent_words = repeated_words.filter(col("uses") >= int(cutoffs.max(initial=0)))
    return (
        frequent_words.orderBy(desc("uses"), "word")
        .limit(limit)
        .toArrow()["word"]
        .combine_chunks()
    )


def _distribute_tables(
    spark: SparkSession, tables: Mapping[str, np.ndarray]
) -> tuple[str, dict]:
    """Write arrays to one shared file for executors to fetch, and return its name and layout."""
    content, layout = bytearray(), {}
    for name, table in tables.items():
        layout[name] = (table.dtype.str, len(table), len(content))
        content += table.tobytes() + bytes(-table.nbytes % 8)
    file_name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = f"{get_scratch_root(spark)}/{file_name}"
    filesystem.create_file(spark, path, bytes(content))
    spark.sparkContext.addFile(path)
    return file_name, layout


def compile_tokenizer(
    docs: DataFrame, path: str | None = None, lexicon_words: int = LEXICON_WORDS
) -> Tokenizer:
    """Compile the tokenizer file at ``path`` with a lexicon of the frequent words in ``docs``.

    ``path`` defaults to ``$TOKENIZER_DIR/word_bpe_49k.json`` and is read only on the driver. The
    lexicon holds at most ``lexicon_words`` words.
    """
    definition = read_definition(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    splitter = WordSplitter.of(definition)
    rules = MergeRules.of(definition)
    words = _most_frequent_words(count_words(docs, splitter), lexicon_words)
    ids = rules.merge(RaggedArray.of_bytes(words))
    entries = dict(
        zip(
            as_bytes(words),
            (tuple(token_ids.tolist()) for token_ids in ids),
            strict=True,
        )
    )
    entries |= {
        token.encode(): (token_id,) for token, token_id in splitter.specials.items()
    }
    vocabulary = RaggedArray.of_bytes(pa.array(token_names(definition)))
    tables = {
        **vars(Lexicon.compile(entries)),
        **vars(rules),
        "name_offsets": vocabulary.offsets.astype(np.int32),
        "name_bytes": vocabulary.values,
    }
    return Tokenizer(splitter, *_distribute_tables(docs.sparkSession, tables))


def encode(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Add the token ``ids`` of each full ``text``, matching the ``tokenizers`` library's output.

    Special tokens are not added, but any that appear in the text are encoded to their ids.
    ``round_trip`` also adds the ``decoded`` column from :func:`decode` in the same pass.

    Rows are processed independently, so duplicates and rows with a null id are preserved. Null or
    blank text produces an empty list, and empty input produces empty output. Output columns
    overwrite existing columns with the same name.
    """
    output_types = (
        {"ids": "array<int>", "decoded": "string"}
        if round_trip
        else {"ids": "array<int>"}
    )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = tokenizer.encode(batch["text"])
        return {"ids": ids.to_arrow()} | (
            {"decoded": tokenizer.decode(ids)} if round_trip else {}
        )

    return unpack_columns(
        with_computed_columns(fold(docs), encode_batch, output_types),
        docs,
        *output_types,
    )


def decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, into a ``decoded`` column.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {"decoded": tokenizer.decode(RaggedArray.of_lists(batch["ids"]))}

    packed_df = fold(docs, "ids", "array<int>")
    decoded_df = with_computed_columns(
        packed_df, decode_batch, {"decoded": "string"}, "ids", _IDS_PER_SLICE
    )
    return unpack_columns(decoded_df, docs, "decoded", value="ids")
