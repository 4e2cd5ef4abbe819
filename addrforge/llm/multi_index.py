"""Approximate nearest neighbours by an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised by a codebook of its own, and the pair of centroids is its cell.
Nearness is the inner product, so a query's distance to a centroid is their negated product.
"""

from __future__ import annotations

import heapq
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    exists,
    lit,
    pmod,
    xxhash64,
)

from addrforge.llm import vectors
from addrforge.llm.batches import Ragged, offsets_of, slices, with_computed
from addrforge.sources.scratch import stage

log = logging.getLogger(__name__)

TRAINING_ROWS = 20_000
TRIAL_QUERIES = 256
TARGET_RECALL = 0.97
# Per half. This bounds the table of cell sizes, which is collected and broadcast, at 8 MB.
MAX_CENTROIDS = 1024
# Far more cells than rows make a cell's distance a close estimate of its entries'.
_CELLS_PER_ROW = 9
_TRAINING_ROWS_PER_CENTROID = 16
_TILE_SIDE = 32
_POINTS_PER_STEP = 2048
_TRAINING_PASSES = 12
_QUERIES_PER_TASK = 10_000
_VALUES_PER_SLICE = 1 << 18


def _usable(rows: DataFrame) -> DataFrame:
    exact = rows.select(
        "vec_id", col("embedding").cast("array<double>").alias("embedding")
    )
    return vectors.finite_vectors(exact.filter(exists("embedding", lambda x: x != 0)))


def _draw(rows: DataFrame, count: int, limit: int) -> pa.Table:
    """At most ``limit`` of ``count`` rows, chosen by a hash of their ids."""
    lot = pmod(xxhash64("vec_id"), lit(max(count, 1)))
    return rows.filter(lot < 2 * limit).orderBy(lot, "vec_id").limit(limit).toArrow()


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    masses = np.square(centroids).sum(axis=1)
    steps = np.array_split(points, len(points) // _POINTS_PER_STEP + 1)
    return np.concatenate(
        [np.argmin(masses - 2 * some @ centroids.T, axis=1) for some in steps]
    )


def _k_means(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` centroids, starting from the first distinct points."""
    if not points.size:
        return np.zeros((1, points.shape[1]))
    centroids = points[np.sort(np.unique(points, axis=0, return_index=True)[1])[:count]]
    for _ in range(_TRAINING_PASSES):
        members = Ragged.grouped(
            points, _nearest_centroids(points, centroids), len(centroids)
        )
        for index in np.flatnonzero(members.lengths):
            centroids[index] = members[index].mean(axis=0)
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """The centroids of both halves. Centroids i and j make the cell ``i * len(second) + j``."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimensions(self) -> int:
        """The length of a whole vector."""
        return self.first.shape[1] + self.second.shape[1]

    def cells_of(self, matrix: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        left, right = np.split(matrix, [self.first.shape[1]], axis=1)
        rows = _nearest_centroids(left, self.first)
        return (
            rows * len(self.second) + _nearest_centroids(right, self.second)
        ).astype(np.int32)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From each half of the query to each centroid of that half."""
        left, right = np.split(query, [self.first.shape[1]])
        return -(self.first @ left), -(self.second @ right)

    def traverse(
        self, query: np.ndarray, side: int = _TILE_SIDE
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All cells and their summed distances, with only the frontier of pairs in a heap.

        With both halves' centroids sorted by distance, each step yields a square tile of pairs. The
        nearest is its first, and tiles come in the rising order of those.
        """
        left, right = self.distances(query)
        rows = np.argsort(left, kind="stable")
        columns = np.argsort(right, kind="stable")
        left, right, rows = left[rows], right[columns], rows * len(right)
        frontier = [(left[0] + right[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            cells = np.add.outer(rows[i : i + side], columns[j : j + side])
            yield cells.ravel(), np.add.outer(
                left[i : i + side], right[j : j + side]
            ).ravel()
            if j + side < len(right):
                heapq.heappush(frontier, (left[i] + right[j + side], i, j + side))
            if j == 0 and i + side < len(left):
                heapq.heappush(frontier, (left[i + side] + right[0], i + side, 0))

    def nearest_cells(
        self, query: np.ndarray, sizes: np.ndarray, budget: int
    ) -> tuple[np.ndarray, float]:
        """The nearest occupied cells that hold ``budget`` entries, and how far they reach."""

        def within_budget() -> tuple[np.ndarray, float]:
            cells, distances = map(np.concatenate, zip(*seen, strict=True))
            order = np.argsort(distances)
            needed = order[: np.searchsorted(sizes[cells[order]].cumsum(), budget) + 1]
            radius = distances[needed].max(initial=-math.inf)
            return cells[distances <= radius], radius

        seen, entries, bound = [], 0, math.inf
        for cells, distances in self.traverse(query):
            if distances[0] > bound:
                break
            held = sizes[cells]
            seen.append((cells[held > 0], distances[held > 0]))
            entries += held.sum()
            if entries >= budget and bound == math.inf:
                bound = within_budget()[1]
        return within_budget()

    def distances_of(self, query: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """The summed distances from the query to some cells."""
        (left, right), (rows, columns) = self.distances(query), divmod(
            cells, len(self.second)
        )
        return left[rows] + right[columns]


@dataclass(frozen=True)
class MultiIndex:
    """Every usable vector with its ``cell``, on shared storage. See :func:`build_index`."""

    codebooks: Codebooks
    entries: DataFrame
    cell_sizes: np.ndarray

    def search(
        self,
        queries: DataFrame,
        k: int,
        budget: int | None = None,
        block_values: int = vectors.BLOCK_VALUES,
    ) -> DataFrame:
        """The ``k`` nearest entries found, as (``query_id``, ``rank``, ``vec_id``, ``score``).

        A query visits cells until it has seen ``budget`` entries, by default what
        :meth:`measure_budget` finds necessary, and all of them are reranked by their exact inner
        product in double precision. Entries are laid out in cell order and cut into blocks, a
        crowded cell into several, and a query is sent only to the blocks that hold its cells.

        A query never finds its own id, and gets all other entries if there are no more than ``k``.
        Ties go to the smaller id. Queries are cleaned as :func:`build_index` cleans entries.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = stage(_usable(queries))
        budget = max(k + 1, budget or self.measure_budget(queries, k))
        codebooks = self.codebooks
        count = int(self.cell_sizes.sum())
        dimensions = codebooks.dimensions
        block_rows = vectors.rows_per_block(
            self.entries, count, dimensions, block_values
        )

        def open_block(rows: pa.Table):
            ids = rows["vec_id"].to_numpy()
            matrix = vectors.to_matrix(rows["embedding"], dimensions)
            cells, cell_numbers = np.unique(
                rows["cell"].to_numpy(), return_inverse=True
            )

            def rerank(probes: pa.RecordBatch) -> vectors.Matches:
                asked = vectors.to_matrix(probes["embedding"], dimensions)
                for query, radius in zip(
                    asked, probes["radius"].to_numpy(), strict=True
                ):
                    # The margin allows for a machine that rounds differently.
                    is_near = codebooks.distances_of(
                        query, cells
                    ) <= radius + 1e-9 * abs(radius)
                    seen = np.flatnonzero(is_near[cell_numbers])
                    # Unlike a matrix product, this gives equal vectors exactly equal scores.
                    scores = np.einsum("nd,d->n", matrix[seen], query)
                    yield vectors.best_of(ids[seen], scores, k + 1)

            return rerank

        entries, probes = self._route(queries, budget, block_rows)
        blocks = max(1, math.ceil(count / block_rows))
        matches = vectors.search_blocks(entries, probes, blocks, open_block, "double")
        return vectors.rank_matches(matches, k)

    def _route(
        self, queries: DataFrame, budget: int, block_rows: int
    ) -> tuple[DataFrame, DataFrame]:
        """The entries with their ``block``, and each query with its ``radius`` in its blocks."""
        codebooks = self.codebooks
        shared_sizes = queries.sparkSession.sparkContext.broadcast(self.cell_sizes)

        def locate(batch: pa.RecordBatch) -> dict:
            sizes = shared_sizes.value
            cells = batch["cell"].to_numpy()
            positions = (
                offsets_of(sizes)[cells] + batch["lot"].to_numpy() % sizes[cells]
            )
            return {"block": (positions // block_rows).astype(np.int32)}

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            starts = offsets_of(shared_sizes.value)
            sizes = shared_sizes.value
            first = starts[:-1] // block_rows
            spans = (starts[1:] - 1) // block_rows - first + 1
            offsets = offsets_of(spans)
            numbers = np.repeat(first - offsets[:-1], spans) + np.arange(offsets[-1])
            blocks_of_cells = Ragged(numbers.astype(np.int32), offsets)
            for batch in slices(batches, "embedding", 64 * codebooks.dimensions):
                matrix = vectors.to_matrix(batch["embedding"], codebooks.dimensions)
                found = [
                    codebooks.nearest_cells(query, sizes, budget) for query in matrix
                ]
                blocks = [
                    np.unique(blocks_of_cells.take(cells).values) for cells, _ in found
                ]
                owners = np.repeat(np.arange(len(batch)), list(map(len, blocks)))
                copies = batch.append_column(
                    "radius", [radius for _, radius in found]
                ).take(owners)
                yield copies.append_column("block", pa.array(np.concatenate(blocks)))

        drawn = self.entries.withColumn("lot", xxhash64("vec_id"))
        entries = with_computed(drawn, locate, {"block": "int"}, "embedding").drop(
            "lot"
        )
        probe = "vec_id bigint, embedding array<double>, radius double, block int"
        # A traversal costs far more than reading its query, so tasks are not sized by bytes.
        cores = queries.sparkSession.sparkContext.defaultParallelism
        spread = queries.repartition(
            max(cores, queries.count() // _QUERIES_PER_TASK), "vec_id"
        )
        return entries, spread.mapInArrow(visit, probe)

    def measure_budget(
        self,
        queries: DataFrame,
        k: int,
        recall: float = TARGET_RECALL,
        trial_queries: int = TRIAL_QUERIES,
    ) -> int:
        """How many entries queries must see to find this share of their ``k`` true neighbours.

        At most ``trial_queries`` of them are answered by brute force, in one pass over all entries.
        """
        queries = _usable(queries)
        trial = _draw(queries, queries.count(), trial_queries)
        if not len(trial):
            return k + 1
        dimensions = self.codebooks.dimensions
        ids = trial["vec_id"].to_numpy()
        matrix = vectors.to_matrix(trial["embedding"], dimensions)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = matrix @ vectors.to_matrix(batch["embedding"], dimensions).T
                found = (
                    vectors.best_of(batch["vec_id"].to_numpy(), row, k + 1)
                    for row in scores
                )
                yield vectors.match_rows(ids, found)

        matches = self.entries.mapInArrow(
            scan, "query_id bigint, vec_id bigint, score double"
        )
        # At most k rows for each trial query.
        truth = self.entries.join(broadcast(vectors.rank_matches(matches, k)), "vec_id")
        by_id = dict(zip(ids, matrix, strict=True))
        needed = [0]
        occupied = np.flatnonzero(self.cell_sizes)
        for query_id, cells in (
            truth.groupBy("query_id").agg(collect_list("cell")).collect()
        ):
            distances = self.codebooks.distances_of(by_id[query_id], occupied)
            reaches = distances[np.searchsorted(occupied, cells)]
            needed += list((distances <= reaches[:, None]) @ self.cell_sizes[occupied])
        budget = int(np.quantile(needed, recall, method="higher"))
        log.info(
            "recall %.2f takes %d of %d entries", recall, budget, self.cell_sizes.sum()
        )
        return budget


def build_index(
    rows: DataFrame, centroids: int | None = None, training_rows: int = TRAINING_ROWS
) -> MultiIndex:
    """Index every (``vec_id``, ``embedding``), with codebooks fitted on at most ``training_rows``.

    ``centroids`` per half defaults to three times the square root of the row count, as far as the
    training rows support that, and may not exceed ``MAX_CENTROIDS``.

    Rows with a null id, or a vector that is null, all zero, or holds a null or non-finite
    component, take no part. A repeated id counts once, by its smallest vector, and shorter vectors
    end in zeros. An empty table gives an index that finds nothing, and other columns are ignored.
    """
    if centroids is not None and not 1 <= centroids <= MAX_CENTROIDS:
        raise ValueError(f"each half takes 1 to {MAX_CENTROIDS} centroids")
    usable = stage(_usable(rows))
    count, dimensions = vectors.shape_of(usable)
    supported = min(count, training_rows) // _TRAINING_ROWS_PER_CENTROID + 1
    centroids = centroids or min(
        math.isqrt(count * _CELLS_PER_ROW), supported, MAX_CENTROIDS
    )
    sample = vectors.to_matrix(
        _draw(usable, count, training_rows)["embedding"], dimensions
    )
    halves = np.split(sample, [dimensions // 2], axis=1)
    codebooks = Codebooks(*(_k_means(half, centroids) for half in halves))

    def quantise(batch: pa.RecordBatch) -> dict:
        return {
            "cell": codebooks.cells_of(
                vectors.to_matrix(batch["embedding"], dimensions)
            )
        }

    entries = stage(
        with_computed(usable, quantise, {"cell": "int"}, "embedding", _VALUES_PER_SLICE)
    )
    occupied = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    sizes[occupied["cell"].to_numpy()] = occupied["count"].to_numpy()
    return MultiIndex(codebooks, entries, sizes)
