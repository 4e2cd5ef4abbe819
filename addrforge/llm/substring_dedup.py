"""Deduplicate passages across documents using content-defined chunking with a gear hash.

A chunk starts at a word where the gear hash (Xia et al., 2014) of the preceding bytes is no higher
than at the three words on either side. Boundaries depend only on local context, so a passage yields
the same chunks wherever it appears, apart from a few words at each end. Unlike a bit mask on the
hash, local minima also keep chunk sizes close to their mean of seven words. Ties count as minima,
so periodic text gets one equally stable boundary per period.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from addrforge.llm.batches import (
    RaggedArray,
    map_slices,
    lengths_to_offsets,
    run_starts,
    with_computed_columns,
)
from addrforge.llm.columns import fold, select_id_and_text, unpack_columns
from addrforge.operators.joins import lookup_join
from addrforge.sources.scratch import stage

MIN_WORDS = 16
_HORIZON_WORDS = 3
# Force a boundary after this many words in the rare span with no local minimum.
_MAX_CHUNK_WORDS = 15
# A byte is shifted out of the 16-bit hash after this many steps.
_GEAR_BYTES = 16
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return ``hash = (hash << 1) + gear[byte]`` after each byte, computed by doubling."""
    hashes, width = _GEAR_TABLE[data], 1
    while width < _GEAR_BYTES:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


@dataclass(frozen=True)
class Chunks:
    """Parallel arrays of each chunk's text index, byte range, word count and digest, in order."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    words: np.ndarray
    digest: np.ndarray


def chunk_texts(texts: pa.Array) -> Chunks:
    """Split texts into chunks of whole words, each including its trailing whitespace."""
    data = RaggedArray.of_bytes(texts)
    is_space = (data.values == 32) | (data.values - np.uint8(9) <= 4)
    follows_space = np.append(True, is_space)
    follows_space[data.offsets] = True
    word_starts = np.flatnonzero(follows_space[:-1] & ~is_space)
    words = RaggedArray(word_starts, np.searchsorted(word_starts, data.offsets))
    text_idx = words.owners

    # Hashes near the start of a text include bytes of the previous one, so boundaries can't use them.
    hashes = gear_hashes(data.values)[word_starts - 1].astype(np.int32)
    hashes[word_starts - data.offsets[text_idx] < _GEAR_BYTES] = -1
    padded = np.pad(hashes, _HORIZON_WORDS, constant_values=-1)
    is_boundary = hashes >= 0
    for shift in {*range(2 * _HORIZON_WORDS + 1)} - {_HORIZON_WORDS}:
        is_boundary &= hashes <= padded[shift : shift + len(hashes)]
    is_boundary[run_starts(text_idx)] = True
    word_idx = np.arange(len(is_boundary))
    boundaries = np.flatnonzero(
        (word_idx - np.maximum.accumulate(word_idx * is_boundary)) % _MAX_CHUNK_WORDS
        == 0
    )

    text_idx = text_idx[boundaries]
    start = word_starts[boundaries]
    end = np.minimum(np.append(start, len(data.values))[1:], data.offsets[text_idx + 1])
    content = data.values.tobytes()
    ranges = zip(start.tolist(), end.tolist(), strict=True)
    digests = [xxhash.xxh3_64_intdigest(content[a:b]) for a, b in ranges]
    return Chunks(
        text_idx,
        start - data.offsets[text_idx],
        end - data.offsets[text_idx],
        np.diff(boundaries, append=len(is_boundary)),
        np.array(digests, np.uint64).view(np.int64),
    )


def find_duplicate_chunks(docs: DataFrame) -> DataFrame:
    """Return (``doc_id``, ``digest``) for each chunk also found in a document with a smaller id.

    Duplicates within a batch slice are resolved map-side, so only one row per digest and slice
    enters the global comparison. This limits skew from very common chunks.
    """

    def mark_local_duplicates(batch: pa.RecordBatch) -> dict:
        chunks = chunk_texts(batch["text"])
        order = np.argsort(chunks.digest)
        digests = chunks.digest[order]
        ids = batch["doc_id"].to_numpy()[chunks.text[order]]
        starts = run_starts(digests)
        min_ids = np.repeat(
            np.minimum.reduceat(ids, starts), np.diff(starts, append=len(ids))
        )
        is_duplicate = ids != min_ids
        return {
            "digest": np.append(digests[starts], digests[is_duplicate]),
            "doc_id": np.append(min_ids[starts], ids[is_duplicate]),
            "settled": pa.concat_arrays(
                [pa.nulls(len(starts), pa.int64()), pa.array(ids[is_duplicate])]
            ),
        }

    schema = "digest bigint, doc_id bigint, settled bigint"
    chunks = map_slices(
        select_id_and_text(docs).dropna(), mark_local_duplicates, schema
    )
    min_id = F.min("doc_id").over(Window.partitionBy("digest", "settled"))
    duplicates = chunks.withColumn("first", min_id).filter(
        "settled IS NOT NULL OR doc_id > first"
    )
    return duplicates.select("doc_id", "digest")


def _find_duplicate_ranges(
    chunks: Chunks, duplicates: RaggedArray, min_words: int
) -> RaggedArray:
    """Return each text's (start, end) byte ranges of duplicate runs of at least ``min_words``."""
    is_duplicate = np.zeros(len(chunks.text), bool)
    offsets = np.searchsorted(chunks.text, np.arange(len(duplicates) + 1))
    for text_idx, (first, stop) in enumerate(pairwise(offsets)):
        duplicate_digests = set(duplicates[text_idx].tolist())
        is_duplicate[first:stop] = [
            digest in duplicate_digests for digest in chunks.digest[first:stop].tolist()
        ]
    first = run_starts(2 * chunks.text + is_duplicate)
    last = np.append(first, len(is_duplicate))[1:] - 1
    should_remove = is_duplicate[first] & (
        np.add.reduceat(chunks.words, first) >= min_words
    )
    ranges = np.column_stack(
        [chunks.start[first[should_remove]], chunks.end[last[should_remove]]]
    )
    return RaggedArray.grouped(
        ranges, chunks.text[first[should_remove]], len(duplicates)
    )


def _remove_byte_ranges(text: bytes, ranges: np.ndarray) -> str:
    bounds = [0, *ranges.ravel().tolist(), len(text)]
    remaining = b"".join(
        text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return remaining.decode(errors="replace")


def dedup_substrings(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove passages from ``text`` that also appear in a document with a smaller ``doc_id``.

    A passage is a run of duplicate chunks with at least ``min_words`` words, so common phrases are
    kept. Matching is byte-exact. The few words at each end of a duplicate that share a chunk with
    other text are also kept, so a duplicate whose chunk boundaries all lie near its ends could be
    missed. With the default, this affects fewer than one in ten thousand duplicates of over 50
    words, periodic or not. Adds ``removed``, the (``start``, ``end``) UTF-8 byte ranges in the
    original text, and ``removed_bytes``, their total length.

    Every row is returned once with its other columns; added columns overwrite any of the same name.
    Null or empty text is unchanged, and a fully duplicated text becomes empty. Repeats within the
    first document containing a passage are kept. Rows with a null id pass through and are excluded
    from matching, and rows that share an id are not deduplicated against each other. Empty input
    gives empty output.
    """

    def remove_duplicates(batch: pa.RecordBatch) -> dict:
        candidates = pc.if_else(batch["repeats"].is_valid(), batch["text"], None)
        ranges = _find_duplicate_ranges(
            chunk_texts(candidates), RaggedArray.of_lists(batch["repeats"]), min_words
        )
        data = RaggedArray.of_bytes(candidates)
        changed = ranges.lengths > 0
        cleaned_texts = [
            _remove_byte_ranges(data[row].tobytes(), ranges[row])
            for row in np.flatnonzero(changed)
        ]
        start, end = ranges.values.T
        range_structs = pa.StructArray.from_arrays([start, end], ["start", "end"])
        return {
            "text": pc.replace_with_mask(
                batch["text"], changed, pa.array(cleaned_texts, candidates.type)
            ),
            "removed": pa.ListArray.from_arrays(
                pa.array(ranges.offsets, pa.int32()), range_structs
            ),
            "removed_bytes": np.diff(lengths_to_offsets(end - start)[ranges.offsets]),
        }

    duplicates = (
        find_duplicate_chunks(docs)
        .groupBy("doc_id")
        .agg(collect_set("digest").alias("repeats"))
    )
    output_types = {
        "text": "string",
        "removed": "array<struct<start: bigint, end: bigint>>",
        "removed_bytes": "bigint",
    }
    cleaned = with_computed_columns(
        lookup_join(fold(docs), stage(duplicates), "doc_id"),
        remove_duplicates,
        output_types,
    )
    return unpack_columns(cleaned, docs, "removed", "removed_bytes")
