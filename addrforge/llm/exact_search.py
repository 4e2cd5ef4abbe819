"""Exact top-k inner products by branch and bound on columns (de Vries et al., 2002)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    raise_error,
    sequence,
    when,
    xxhash64,
)

from addrforge.llm import vectors
from addrforge.sources.scratch import stage

DIMENSIONS_PER_STEP = 16
# Where the product of two vectors' lengths is below this, their sums are safe in 64 bits.
_SAFE_PRODUCT = 2.0**61
# This, or its negative, stands for any score beyond it, which keeps the order of all others.
_OVERFLOW = 2**63 - 1
# For each wanted match, this many leading candidates are finished early to raise the bar.
_LEADERS_PER_MATCH = 4


def _remaining_lengths(columns: np.ndarray, step: int) -> np.ndarray:
    """For each step, the length of what it and the later steps cover of each vector."""
    mass = np.add.reduceat(
        np.square(columns, dtype=np.float64), range(0, len(columns), step)
    )
    return np.sqrt(np.cumsum(mass[::-1], axis=0)[::-1])


def _narrowed(numbers: np.ndarray) -> np.ndarray:
    """As 64-bit integers. A vector that this clips stays too long to be safe with any but zero."""
    return np.clip(numbers, -_SAFE_PRODUCT, _SAFE_PRODUCT).astype(np.int64)


def _unbounded_scores(matrix: np.ndarray, query: np.ndarray) -> np.ndarray:
    exact = np.frompyfunc(int, 1, 1)
    return np.clip(exact(matrix) @ exact(query), -_OVERFLOW, _OVERFLOW).astype(np.int64)


class ColumnBlock:
    """Integer vectors stored dimension by dimension, the dimensions with the most mass first."""

    def __init__(
        self, ids: np.ndarray, matrix: np.ndarray, step: int = DIMENSIONS_PER_STEP
    ):
        self._ids = ids
        self._matrix = matrix
        self._step = step
        columns = _narrowed(matrix).T
        self._order = np.argsort(
            -np.square(columns, dtype=np.float64).sum(axis=1), kind="stable"
        )
        self._columns = np.ascontiguousarray(columns[self._order])
        self._remaining = _remaining_lengths(self._columns, step)

    def survivors(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the candidates that no bound could rule out of the best ``k``.

        The dimensions still to come add at most the product of both vectors' remaining lengths. A
        candidate is dropped once that cannot lift it to a score that ``k`` others are known to
        have. The few whose score might overflow are scored apart, in integers of any length.
        """
        given = query
        query = _narrowed(query)[self._order]
        query_remaining = _remaining_lengths(query, self._step)
        is_safe = query_remaining[0] * self._remaining[0] < _SAFE_PRODUCT
        alive = np.flatnonzero(is_safe)
        scores = np.einsum("d,dn->n", query[: self._step], self._columns[: self._step])[
            is_safe
        ]
        for number, start in enumerate(range(self._step, len(query), self._step), 1):
            if len(alive) > k:
                count = min(_LEADERS_PER_MATCH * k, len(alive))
                leaders = np.argpartition(scores, -count)[-count:]
                finished = (
                    scores[leaders]
                    + query[start:] @ self._columns[start:, alive[leaders]]
                )
                reach = query_remaining[number] * self._remaining[number, alive]
                hopeful = np.partition(finished, -k)[-k] - scores <= reach * (1 + 1e-9)
                alive, scores = alive[hopeful], scores[hopeful]
            part = slice(start, start + self._step)
            scores += np.einsum(
                "d,dn->n", query[part], self._columns[part].take(alive, axis=1)
            )
        if not is_safe.all():
            alive = np.append(alive, np.flatnonzero(~is_safe))
            scores = np.append(scores, _unbounded_scores(self._matrix[~is_safe], given))
        return self._ids[alive], scores


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 256,
    block_values: int = vectors.BLOCK_VALUES,
) -> DataFrame:
    """For each query the ``k`` candidates with the highest integer inner product, or all if fewer.

    Both tables have ``vec_id`` and ``embedding``, and a component x counts as floor(scale * x).
    Candidates are hashed into blocks of about ``block_values`` components, and all queries stream
    past each block. Returns (``query_id``, ``rank``, ``vec_id``, ``score``).

    A query never finds its own id, and ties go to the smaller id. Rows with a null id or vector, or
    a null or non-finite component, take no part; a zero or empty vector scores 0. A repeated id
    counts once, by its smallest vector, and shorter vectors end in zeros. An empty table on either
    side gives no rows, and other columns are ignored. Components may have any size; only a
    score that is to be returned and does not fit in 64 bits is an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    entries = stage(vectors.finite_vectors(candidates))
    count, dimensions = vectors.shape_of(entries)
    block_rows = vectors.rows_per_block(entries, count, dimensions, block_values)
    blocks = max(1, math.ceil(count / block_rows))

    def whole_numbers(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return np.nan_to_num(
            np.floor(vectors.to_matrix(rows["embedding"], dimensions) * scale)
        )

    def open_block(rows: pa.Table):
        block = ColumnBlock(rows["vec_id"].to_numpy(), whole_numbers(rows))
        # One match more than wanted, as the query itself may be among them.
        return lambda probes: (
            vectors.best_of(*block.survivors(query, k + 1), k + 1)
            for query in whole_numbers(probes)
        )

    own_block = pmod(xxhash64("vec_id"), lit(blocks)).cast("int")
    probes = vectors.finite_vectors(queries)
    matches = vectors.search_blocks(
        entries.withColumn("block", own_block),
        probes.withColumn("block", explode(sequence(lit(0), lit(blocks - 1)))),
        blocks,
        open_block,
        "bigint",
    )
    failure = raise_error("a score does not fit in 64 bits; choose a smaller scale")
    score = when(F.abs("score") < _OVERFLOW, col("score")).otherwise(failure)
    return vectors.rank_matches(matches, k).withColumn("score", score)
