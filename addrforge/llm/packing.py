"""Pack tokenised documents into training windows by best-fit decreasing (Ding et al., 2024)."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from addrforge.llm.batches import map_slices, lengths_to_offsets
from addrforge.llm.bpe import Tokenizer
from addrforge.llm.columns import select_id_and_text

WINDOW = 4096
END_ID = 2
# Bytes of text per pool (partition). This fills over a thousand windows, so the waste from a
# partially filled last window is negligible.
POOL_BYTES = 16 << 20
MAX_POOLS = 1 << 18

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


class WindowSegmentTree:
    """A max segment tree that indexes windows by free space for best-fit lookups."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting window, and return the window index and offset."""
        if self._most_room[1] < length:
            window, free_space = self.opened, self.capacity
            self.opened += 1
        else:
            free_space = self._tightest(length)
            window = self._with_room[free_space].pop()
            self._update(free_space)
        if free_space > length:
            self._with_room[free_space - length].append(window)
            self._update(free_space - length)
        return window, self.capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_free = free_space if self._with_room[free_space] else 0
        while node and self._most_room[node] != max_free:
            self._most_room[node] = max_free
            max_free = max(max_free, self._most_room[node ^ 1])
            node //= 2


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, window: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split into full windows plus any remainder."""

    def split_batch(batch: pa.RecordBatch) -> dict:
        ids = tokenizer.encode(batch["text"]).ended_by(end_id)
        piece_counts = -(-ids.lengths // window)
        doc_idx = np.repeat(np.arange(len(ids)), piece_counts)
        start = (
            np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
        ) * window
        length = np.minimum(ids.lengths[doc_idx] - start, window)
        buffers = [
            (4 * lengths_to_offsets(length)).astype(np.int32),
            ids.values.astype("<u4"),
        ]
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": ids.lengths[doc_idx],
            "ids": pa.Array.from_buffers(
                pa.binary(), len(doc_idx), [None, *map(pa.py_buffer, buffers)]
            ),
        }

    return map_slices(select_id_and_text(docs), split_batch, _PIECE_SCHEMA)


def bin_pack_pieces(pieces: DataFrame, window: int, num_pools: int) -> DataFrame:
    """Hash-partition pieces into pools, and assign each piece a ``sequence_id`` and ``offset``.

    Spark sorts each partition by descending length and streams it through a task, which tracks only
    the indices of windows that still have free space.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = WindowSegmentTree(window)
        for batch in batches:
            placements = np.array(
                [tree.place(length) for length in batch["length"].to_pylist()]
            )
            sequence_ids = placements[:, 0] * num_pools + batch["pool"].to_numpy()
            packed = batch.drop_columns("pool").append_column(
                "sequence_id", pa.array(sequence_ids)
            )
            yield packed.append_column("offset", pa.array(placements[:, 1]))

    pool_id = pmod(xxhash64("doc_id", "start", "doc_tokens"), lit(num_pools)).cast(
        "int"
    )
    return (
        pieces.withColumn("pool", pool_id)
        .repartitionById(num_pools, "pool")
        .sortWithinPartitions(desc("length"), "doc_id", "start", "doc_tokens", "ids")
        .mapInArrow(
            pack_partition, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint"
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    window: int = WINDOW,
    end_id: int = END_ID,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of at most ``window`` tokens.

    Only documents longer than the window are split. Each output row is a piece with its ``doc_id``,
    its ``start`` and ``length`` within the document's ``doc_tokens``, its token ``ids`` as
    little-endian uint32, and its ``offset`` in sequence ``sequence_id``. Pieces are contiguous, but
    sequence ids may have gaps. The result is independent of input order and partitioning.

    Null or empty text produces only ``end_id``. Length ties go to the smaller ``doc_id``. Every row
    is packed, including duplicates and rows with a null id. Empty input returns no pieces. Other
    columns are ignored.
    """
    if window < 1:
        raise ValueError("a window must hold at least one id")
    doc_bytes = coalesce(octet_length("text"), lit(0)) + 1
    total_bytes = select_id_and_text(docs).agg(F.sum(doc_bytes)).first()[0] or 1
    num_pools = min(math.ceil(total_bytes / pool_bytes), MAX_POOLS)
    return bin_pack_pieces(
        split_into_pieces(docs, tokenizer, window, end_id), window, num_pools
    )


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``length`` and its ``ids``, padded to ``window`` with ``pad_id``.

    Sequences whose length is a power of two can be batched as is and are not padded.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    token_ids = aggregate(
        sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece["ids"])
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), token_ids.alias("ids")
    )
    padded = rpad("ids", 4 * window, lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", when(bit_count("length") == 1, col("ids")).otherwise(padded)
    )
