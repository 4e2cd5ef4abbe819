"""Align two tokenizations of the same text for cross-tokenizer distillation.

Within each batch, an as-of join keyed by document matches each token to the other tokenizer's token
that covers its start offset. Joining in both directions yields all overlapping pairs. A pair with
equal end offsets closes a *group*: the shortest byte span that starts and ends on a token boundary
in both tokenizations. An A token and a B token in the same group are *linked*.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from addrforge.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    run_starts,
    slice_batches,
)
from addrforge.llm.columns import fold, unpack_columns
from addrforge.llm.token_pairs import EncodedTexts, TokenizerPair
from addrforge.operators.joins import lookup_join
from addrforge.sources.scratch import stage

OUTPUT_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "overlaps": "array<struct<a: int, b: int>>",
    "groups": "string",
    "links": "array<struct<a_id: int, b_id: int, times: bigint>>",
}
# Maximum number of id pairs to broadcast, chosen by highest document frequency.
COMMON_PAIRS = 500_000

# Larger batches reuse more words but need more memory; smaller ones keep token arrays in CPU cache.
_ENCODING_BYTES = 4 << 20
_ALIGNING_BYTES = 256 << 10


def _build_token_table(
    ids: RaggedArray, widths: np.ndarray
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return a table of each token's document, start offset and index, plus the end offsets.

    Offsets are in bytes, relative to the start of the batch.
    """
    offsets = lengths_to_offsets(widths[ids.values])
    columns = {
        "doc": ids.owners,
        "start": offsets[:-1],
        "token": np.arange(len(ids.values)),
    }
    return pd.DataFrame(columns, copy=False), offsets[1:]


def _find_covering_tokens(
    tokens: pd.DataFrame, other_tokens: pd.DataFrame
) -> np.ndarray:
    """Return the index of the token in ``other_tokens`` that covers each token's start offset."""
    matches = pd.merge_asof(
        tokens[["doc", "start"]], other_tokens, on="start", by="doc"
    )
    return matches["token"].to_numpy(np.int64)


def _counted(groups: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct ids in each group and their occurrence counts."""
    keys = np.sort(groups.owners << 32 | groups.values, kind="stable")
    starts = run_starts(keys)
    sizes = np.bincount(keys[starts] >> 32, minlength=len(groups))
    return RaggedArray(keys[starts] & 0xFFFFFFFF, lengths_to_offsets(sizes)), np.diff(
        starts, append=len(keys)
    )


@dataclass(frozen=True)
class Alignment:
    """Token alignment for a batch of documents.

    ``a`` and ``b`` hold the token ids, ``a_tokens`` and ``b_tokens`` index the overlapping token
    pairs in text order, and ``closes`` flags the pairs that end at the same offset.
    """

    a: RaggedArray
    b: RaggedArray
    a_tokens: np.ndarray
    b_tokens: np.ndarray
    closes: np.ndarray

    @staticmethod
    def of(
        a: RaggedArray, b: RaggedArray, a_widths: np.ndarray, b_widths: np.ndarray
    ) -> Alignment:
        """Align two tokenizations of the same bytes, given the byte width of each token id."""
        (left, a_ends), (right, b_ends) = _build_token_table(
            a, a_widths
        ), _build_token_table(b, b_widths)
        forward = left["token"].to_numpy() << 32 | _find_covering_tokens(left, right)
        backward = _find_covering_tokens(right, left) << 32 | right["token"].to_numpy()
        all_pairs = np.sort(np.concatenate([forward, backward]), kind="stable")
        unique_pairs = all_pairs[run_starts(all_pairs)]
        a_tokens = unique_pairs >> 32
        b_tokens = unique_pairs & 0xFFFFFFFF
        return Alignment(a, b, a_tokens, b_tokens, a_ends[a_tokens] == b_ends[b_tokens])

    @cached_property
    def _groups(self) -> tuple[RaggedArray, RaggedArray]:
        """The A ids and the B ids of each group."""
        group_ends = np.flatnonzero(self.closes)
        return (
            RaggedArray(self.a.values, np.append(0, self.a_tokens[group_ends] + 1)),
            RaggedArray(self.b.values, np.append(0, self.b_tokens[group_ends] + 1)),
        )

    def n_groups(self) -> np.ndarray:
        """Return the number of groups in each document."""
        return np.diff(np.searchsorted(self._groups[0].offsets, self.a.offsets))

    def overlaps(self) -> pa.Array:
        """Return each document's pairs of zero-based token positions whose byte ranges overlap."""
        offsets = np.searchsorted(self.a_tokens, self.a.offsets)
        a = self.a_tokens - np.repeat(self.a.offsets[:-1], np.diff(offsets))
        b = self.b_tokens - np.repeat(self.b.offsets[:-1], np.diff(offsets))
        return _build_struct_lists(offsets, a=a.astype(np.int32), b=b.astype(np.int32))

    def groups(self) -> pa.Array:
        """Serialize each document's groups in the format ``a1,a2|b1;a3|b2,b3``."""
        a, b = self._groups
        separators = [b",", b"|", b";", b""]
        sizes = np.column_stack([a.lengths, b.lengths]).ravel()
        is_a = np.repeat(np.tile([True, False], len(a)), sizes)
        ids = np.empty(len(is_a), np.int32)
        ids[is_a], ids[~is_a] = a.values, b.values
        encoded = pa.array(ids).dictionary_encode()
        id_strings = encoded.dictionary.cast(pa.string()).cast(pa.binary())
        prefixed_ids = pa.concat_arrays(
            [pc.binary_join_element_wise(s, id_strings, b"") for s in separators]
        )
        separator_codes = np.zeros(len(ids) + 1, np.int32)
        offsets = self.a.offsets + self.b.offsets
        separator_codes[a.offsets[1:] + b.offsets[:-1]] = separators.index(b"|")
        separator_codes[a.offsets + b.offsets] = separators.index(b";")
        separator_codes[offsets] = separators.index(b"")
        codes = RaggedArray(
            separator_codes[:-1] * len(id_strings) + encoded.indices.to_numpy(), offsets
        )
        return codes.spelt_with(prefixed_ids).cast(pa.string())

    def links(self) -> pa.Array:
        """Return each document's linked id pairs with their occurrence counts.

        Ids are counted per group before pairing. This avoids a quadratic blowup on a long run of
        one character, where the two tokenizations may never share a token boundary.
        """
        (a, a_counts), (b, b_counts) = map(_counted, self._groups)
        matches = RaggedArray(np.arange(len(b.values)), b.offsets).take(a.owners)
        left, right = matches.owners, matches.values
        doc_indices = np.repeat(np.arange(len(self.a)), self.n_groups())[a.owners[left]]
        shape = (len(self.a), a.values.max(initial=0) + 1, b.values.max(initial=0) + 1)
        keys = (doc_indices * shape[1] + a.values[left]) * shape[2] + b.values[right]
        codes, unique_keys = pd.factorize(keys)
        counts = np.zeros(len(unique_keys), np.int64)
        np.add.at(counts, codes, a_counts[left] * b_counts[right])
        doc_indices, a_id, b_id = (
            part.astype(np.int32) for part in np.unravel_index(unique_keys, shape)
        )
        offsets = np.searchsorted(doc_indices, np.arange(len(self.a) + 1))
        return _build_struct_lists(offsets, a_id=a_id, b_id=b_id, times=counts)

    def columns(self, names: Sequence[str]) -> dict:
        """Compute the requested ``OUTPUT_TYPES`` columns, with one value per document."""
        builders = {
            "a_ids": self.a.to_arrow,
            "b_ids": self.b.to_arrow,
            "n_a": lambda: self.a.lengths,
            "n_b": lambda: self.b.lengths,
            "n_groups": self.n_groups,
            "overlaps": self.overlaps,
            "groups": self.groups,
            "links": self.links,
        }
        return {name: builders[name]() for name in names}


def _build_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    outputs: Sequence[str] = tuple(OUTPUT_TYPES),
) -> DataFrame:
    """Encode each full ``text``, prefixed with a space, with both tokenizers and add the alignment.

    ``outputs`` selects the columns to add: token ids, counts, ``overlaps``, ``groups`` and
    ``links`` (see :class:`Alignment`). Special tokens are not added, and any that appear in the
    input are treated as plain text. No shuffle is required.

    A text that is null, empty, or does not round-trip byte for byte through both tokenizers has no
    tokens, so its outputs are zeros, empty lists and an empty string. Each input row produces one
    output row, including duplicates and rows with a null id. Input columns are preserved unless an
    output column has the same name. Empty input produces empty output.
    """
    # The broadcast holds only the two vocabulary files, so its size is independent of the corpus.
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(vars(tokenizers))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = TokenizerPair(**tokenizers_bc.value).load()
        widths = [encoder.widths for encoder in encoders]
        for batch in slice_batches(batches, limit=_ENCODING_BYTES):
            encoded = EncodedTexts.of(batch["text"], encoders)
            row_offset = 0
            for chunk in slice_batches([batch], limit=_ALIGNING_BYTES):
                alignment = Alignment.of(
                    *encoded.ids(np.arange(row_offset, row_offset + len(chunk))),
                    *widths,
                )
                input_columns = dict(
                    zip(chunk.column_names, chunk.columns, strict=True)
                )
                yield pa.record_batch(input_columns | alignment.columns(outputs))
                row_offset += len(chunk)

    packed_df = fold(docs)
    schema_df = packed_df.withColumns(
        {name: lit(None).cast(OUTPUT_TYPES[name]) for name in outputs}
    )
    return unpack_columns(packed_df.mapInArrow(align, schema_df.schema), docs, *outputs)


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Build a translation table with the document frequency of each (``a_id``, ``b_id``) pair.

    ``documents`` holds the frequency, and ``is_best`` flags the most frequent pairs for each A id.
    """
    pairs = aligned_df.select(inline("links")).groupBy("a_id", "b_id")
    counts = stage(pairs.agg(count("*").alias("documents")))
    max_counts = counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    is_best = "documents = highest AS is_best"
    return lookup_join(counts, max_counts, "a_id").selectExpr(*counts.columns, is_best)


def score_links(
    aligned_df: DataFrame, max_broadcast_pairs: int = COMMON_PAIRS
) -> DataFrame:
    """Score each row's ``links`` by their frequency across the whole DataFrame.

    ``n_links`` counts the row's links, ``n_best`` counts those whose id pair is the most frequent
    for its A id (ties included), and ``count_sum`` sums ``documents`` from :func:`count_pairs`.

    Pairs that account for more than ``1 / max_broadcast_pairs`` of the total count use a broadcast
    join, and this threshold bounds the broadcast size. Only links of the remaining pairs are
    shuffled, so the shuffle has no hot keys.

    Each input row is treated as a separate document and produces one output row, including
    duplicates and rows with a null id. Input columns are preserved unless an output column has the
    same name. Null or empty ``links`` score zero, and empty input produces empty output.
    """
    packed_df = fold(aligned_df, "links", OUTPUT_TYPES["links"])
    packed_df = stage(packed_df.withColumn("row", monotonically_increasing_id()))
    pair_counts = stage(count_pairs(packed_df))
    total = pair_counts.agg(zeroifnull(F.sum("documents"))).first()[0]
    is_common = col("documents") > total // max_broadcast_pairs
    common_pairs = broadcast(pair_counts.filter(is_common))
    join_keys = ["a_id", "b_id"]
    links = packed_df.select("row", inline("links"))
    rare_links = links.join(common_pairs, join_keys, "left_anti").join(
        pair_counts.filter(~is_common), join_keys
    )
    metrics = {
        "n_links": col("times"),
        "n_best": when(col("is_best"), col("times")),
        "count_sum": col("times") * col("documents"),
    }
    sums = [F.sum(metric).alias(name) for name, metric in metrics.items()]
    scores = (
        links.join(common_pairs, join_keys)
        .unionByName(rare_links)
        .groupBy("row")
        .agg(*sums)
    )
    result = packed_df.join(scores, "row", "left").fillna(0, list(metrics))
    return unpack_columns(result, aligned_df, *metrics, value="links")
