"""What the vector searches share: clean input, blocks that queries stream past, and the ranking."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, lit, row_number, size

from addrforge.llm.batches import Ragged
from addrforge.operators.checks import duplicate_keys

# About how many vector components a task holds at most, and the fewest rows worth a task.
BLOCK_VALUES = 1 << 22
_FEWEST_BLOCK_ROWS = 512

Matches = Iterable[tuple[np.ndarray, np.ndarray]]


def is_finite() -> Column:
    """Whether a row has an ``embedding`` without a null or non-finite component."""
    return forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)


def finite_vectors(rows: DataFrame) -> DataFrame:
    """One (``vec_id``, ``embedding``) per non-null id, from the vectors that are wholly finite.

    If an id has several, the smallest in array order stands for it. Repeats are looked for among
    the ids alone, so without any no vector is shuffled.
    """
    identified = rows.selectExpr("bigint(vec_id) AS vec_id", "embedding").dropna(
        subset="vec_id"
    )
    finite = identified.filter(is_finite())
    if duplicate_keys(identified, ["vec_id"]).isEmpty():
        return finite
    return finite.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def shape_of(vectors: DataFrame) -> tuple[int, int]:
    """How many vectors there are, and the length of the longest, or 1 if that is more."""
    count, longest = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    return count, longest or 1


def rows_per_block(
    vectors: DataFrame, count: int, dimensions: int, block_values: int
) -> int:
    """A block size that fits a task's memory, and is smaller if cores would be left idle."""
    per_core = math.ceil(count / vectors.sparkSession.sparkContext.defaultParallelism)
    return max(1, min(block_values // dimensions, max(per_core, _FEWEST_BLOCK_ROWS)))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """One row per vector, filled up with zeros or cut to ``dimensions``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lists = Ragged.of_lists(vectors)
    matrix = np.zeros((len(lists), lists.lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lists.lengths[:, None]] = lists.values
    return matrix[:, :dimensions]


def best_of(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids, ties going to the smaller id."""
    if len(scores) > k:
        contenders = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[contenders], scores[contenders]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def match_rows(query_ids: np.ndarray, matches: Matches) -> pa.RecordBatch:
    """Rows (``query_id``, ``vec_id``, ``score``) from the ids and scores found for each query."""
    ids, scores = zip(*matches, strict=True)
    columns = [
        np.repeat(query_ids, list(map(len, ids))),
        *map(np.concatenate, (ids, scores)),
    ]
    return pa.record_batch(columns, names=["query_id", "vec_id", "score"])


def search_blocks(
    entries: DataFrame,
    probes: DataFrame,
    blocks: int,
    open_block: Callable[[pa.Table], Callable[[pa.RecordBatch], Matches]],
    score_type: str,
) -> DataFrame:
    """Bring entries and probes together by their ``block`` number, and list what each probe finds.

    A task hands its block's entries to ``open_block``. The block's probes, however many, then
    stream through the function which that returns.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, find = [], None
        for batch in batches:
            first_probe = batch["is_probe"].false_count
            if first_probe:
                held.append(batch[:first_probe])
            if held and first_probe < len(batch):
                find = find or open_block(pa.Table.from_batches(held))
                queries = batch[first_probe:]
                yield match_rows(queries["vec_id"].to_numpy(), find(queries))

    return (
        entries.withColumn("is_probe", lit(False))
        .unionByName(probes.withColumn("is_probe", lit(True)), allowMissingColumns=True)
        .repartitionById(blocks, "block")
        .sortWithinPartitions("is_probe")
        .mapInArrow(search, f"query_id bigint, vec_id bigint, score {score_type}")
    )


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best matches other than itself, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        matches.filter("query_id != vec_id")
        .select("query_id", row_number().over(order).alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )
