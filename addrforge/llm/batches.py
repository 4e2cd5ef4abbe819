"""Size-bounded slicing of Arrow batches, and ragged arrays backed by flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# Approximate bytes of text a task processes at once. Temporary arrays take about ten times as much.
SLICE_BYTES = 4 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with about ``limit`` bytes or list elements of ``column``.

    Slices are copied because Arrow's ``if_else`` corrupts strings in views with a nonzero offset.
    """
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        sizes = length_fn(values).fill_null(0).to_numpy()
        starts = run_starts(lengths_to_offsets(sizes)[:-1] // limit)
        for start, stop in pairwise([*starts, len(batch)]):
            yield pa.concat_batches([batch[start:stop]])
    pa.default_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], dict],
    schema: StructType | str,
    column: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute``, which returns columns by name, to each slice from :func:`slice_batches`."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, limit):
            yield pa.record_batch(compute(batch))

    return df.mapInArrow(map_partition, schema)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], dict],
    types: Mapping[str, str],
    column: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace columns of the given ``types`` by calling ``compute`` on each slice."""

    def add_columns(batch: pa.RecordBatch) -> dict:
        return dict(zip(batch.column_names, batch.columns, strict=True)) | compute(
            batch
        )

    schema_df = df.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in types.items()}
    )
    return map_slices(df, add_columns, schema_df.schema, column, limit)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a UTF-8 ``bytes`` object, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists in a flat array: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of_bytes(texts: pa.Array) -> RaggedArray:
        """Build a ragged array from the UTF-8 bytes of each text, treating null as empty."""
        data = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, values = data.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(data) + 1, 8 * data.offset)
        values = np.frombuffer(values or b"", np.uint8)[offsets[0] : offsets[-1]]
        return RaggedArray(values, offsets - offsets[0])

    @staticmethod
    def of_lists(lists: pa.Array) -> RaggedArray:
        """Build a ragged array from numeric Arrow lists, treating a null list as empty."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return RaggedArray(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @staticmethod
    def grouped(
        values: np.ndarray, group_ids: np.ndarray, min_groups: int
    ) -> RaggedArray:
        """Group values by ``group_ids`` into at least ``min_groups`` lists, preserving order."""
        order = np.argsort(group_ids, kind="stable")
        return RaggedArray(
            values[order],
            lengths_to_offsets(np.bincount(group_ids, minlength=min_groups)),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the lists at the given indices."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        offsets = lengths_to_offsets(lengths)
        positions = np.repeat(starts - offsets[:-1], lengths)
        positions += np.arange(offsets[-1])
        return RaggedArray(self.values[positions], offsets)

    def expand(self, indices: RaggedArray) -> RaggedArray:
        """For each list of indices, concatenate the lists at those indices."""
        selected = self.take(indices.values)
        return RaggedArray(selected.values, selected.offsets[indices.offsets])

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each list to the values where ``mask`` is true."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def ended_by(self, value: int) -> RaggedArray:
        """Return a copy with ``value`` appended to each list."""
        values = np.insert(self.values, self.offsets[1:], value)
        return RaggedArray(values, self.offsets + np.arange(len(self.offsets)))

    def replace(self, indices: np.ndarray, replacements: RaggedArray) -> RaggedArray:
        """Return a copy with ``replacements`` in place of the lists at ``indices``."""
        lengths = np.concatenate([self.lengths, replacements.lengths])
        combined = RaggedArray(
            np.concatenate([self.values, replacements.values]),
            lengths_to_offsets(lengths),
        )
        take_indices = np.arange(len(self))
        take_indices[indices] = np.arange(len(self), len(combined))
        return combined.take(take_indices)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        """Convert lists of bytes to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def spelt_with(self, dictionary: pa.Array) -> pa.LargeBinaryArray:
        """Look up each list's indices in ``dictionary`` and concatenate the resulting bytes."""
        decoded = RaggedArray.of_bytes(dictionary.take(self.values))
        return RaggedArray(decoded.values, decoded.offsets[self.offsets]).to_binary()

    def sums(self) -> np.ndarray:
        """Return the sum of each list, or 0 for an empty list."""
        sums = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(self.values, self.offsets[:-1][is_nonempty])
        return sums


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split on ASCII whitespace. Return the distinct segments and each text's indices into them."""
    segments = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = segments.flatten().dictionary_encode()
    indices = RaggedArray(
        encoded.indices.to_numpy(), segments.offsets.to_numpy().astype(np.int64)
    )
    empty_index = encoded.dictionary.index("").as_py()
    return encoded.dictionary, (
        indices if empty_index < 0 else indices.where(indices.values != empty_index)
    )
