"""Complete the near-duplicate join for skewed candidate groups that span many blocks.

Pages built from one template all pass the signature match threshold, so they must be compared by
their shingles. The shingle sets are compressed first: shingles that occur in exactly the same
documents are merged into one weighted *piece*, and unshared shingles are dropped. This reduces each
page to a few numbers from which exact overlaps can still be computed.

Each candidate group starts as one posting list (``list``). Every pass applies these steps:

1. Drop lists whose documents are already connected or cannot reach the similarity threshold.
2. Hash-partition the other lists into bounded blocks and self-join each block. This connects most
   of a dense group.
3. Split each unresolved list by its documents' rarest pieces, then by the next rarest in later
   passes (prefix filtering; Xiao et al., 2008). This breaks up a sparse group.
4. If splitting would not halve the cost, compare the list's remaining unmatched documents with
   each of its blocks instead.

The join misses no links, shuffles no text and never materializes a list of candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from addrforge.llm.batches import RaggedArray, map_slices
from addrforge.llm.shingles import SimilarityConfig
from addrforge.operators.graph import connected_components
from addrforge.operators.joins import flag_matches, lookup_join
from addrforge.sources.scratch import stage

# Minimum estimated bytes per document. This also bounds the size of a block's overlap matrix.
_MIN_WEIGHT = 4096
_PIECE_BYTES = 24
_PIECES_PER_STEP = 256
_MEMBER_COLUMNS = ["doc_id", "label", "n_shingles", "pieces", "weight"]
# ``reach`` is an upper bound on the shingles a document shares with a candidate first seen in this
# list. ``undecided`` counts those that are in pieces more frequent than the list's prefix pieces.
_POSTING_COLUMNS = ["list", "reach", "undecided", *_MEMBER_COLUMNS]


def merge_connected_labels(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each ``label`` with its connected component in ``edges`` (``src``, ``dst``), if any."""
    if edges.isEmpty():
        return df
    joined_df = lookup_join(
        df, connected_components(edges).withColumnRenamed("node", "label"), "label"
    )
    return joined_df.withColumn("label", coalesce("component", "label")).drop(
        "component"
    )


def _explode_shingles(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    sizes = batch["n_shingles"].to_numpy()
    key_columns = {
        name: batch[name].to_numpy().repeat(sizes) for name in ("list", "doc_id")
    }
    shingles = np.concatenate(list(similarity.shingle_sets(batch["text"])))
    return key_columns | {"name": shingles.view(np.int64)}


def _count_shared_shingles(
    pieces: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of shared shingle counts between the ``left`` and ``right`` documents."""
    doc_indices = pc.list_parent_indices(pieces).to_numpy()
    entries = pieces.flatten()
    piece_indices = np.unique(entries.field("name").to_numpy(), return_inverse=True)[1]
    sizes, (chunk_ids, columns) = entries.field("size").to_numpy(), divmod(
        piece_indices, _PIECES_PER_STEP
    )
    overlaps = np.zeros((len(left), len(right)))
    for chunk in RaggedArray.grouped(np.arange(len(chunk_ids)), chunk_ids, 0):
        size_matrix = np.zeros((len(pieces), _PIECES_PER_STEP))
        size_matrix[doc_indices[chunk], columns[chunk]] = sizes[chunk]
        overlaps += size_matrix[left] @ np.sign(size_matrix[right]).T
    return overlaps


def _link_similar_members(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Join two blocks, or self-join one, and link each label to the smallest in its component."""
    side = tile["home"].to_numpy() - tile["partner"].to_numpy()
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    overlaps = _count_shared_shingles(tile["pieces"].combine_chunks(), left, right)
    sizes = tile["n_shingles"].to_numpy()
    match_matrix = similarity.reached(overlaps, sizes[left, None] + sizes[right])
    labels, label_indices = np.unique(tile["label"].to_numpy(), return_inverse=True)
    roots = np.arange(len(labels))
    for doc_index, is_match in zip(left, match_matrix, strict=True):
        should_merge = np.zeros(len(labels), bool)
        should_merge[roots[label_indices[np.append(right[is_match], doc_index)]]] = True
        roots[should_merge[roots]] = should_merge.argmax()
    return pa.table({"src": labels, "dst": labels[roots]}).filter(
        labels != labels[roots]
    )


@dataclass(frozen=True)
class SkewedSimilarityJoin:
    """Multi-pass similarity join over blocks of about ``block_bytes``. See the module docstring."""

    similarity: SimilarityConfig
    block_bytes: int

    def links(self, docs: DataFrame) -> Iterator[DataFrame]:
        """Yield DataFrames of label edges that connect all similar documents in each ``list``."""
        postings = stage(self._condense(docs))
        while not (postings := stage(self._open(postings))).isEmpty():
            edges = self._join(self._in_blocks(postings))
            yield edges
            oversized_df = postings.filter(col("total") > self.block_bytes)
            if (
                oversized_df.isEmpty()
                or (
                    oversized_df := stage(
                        self._open(merge_connected_labels(oversized_df, edges))
                    )
                ).isEmpty()
            ):
                return
            is_expensive = col("probes") > self.block_bytes
            flagged_df = flag_matches(
                oversized_df,
                self._not_worth_splitting(oversized_df.filter(is_expensive)),
                "whole",
            )
            yield self._join(
                self._in_tiles(flagged_df.filter(col("whole") | ~is_expensive))
            )
            postings = self._split(flagged_df.filter(~col("whole") & is_expensive))

    def _condense(self, docs: DataFrame) -> DataFrame:
        """Compress each document's shared shingles into ``pieces``.

        ``size`` is a piece's shingle count, and ``rest`` is the running total of ``size`` from the
        document's most frequent piece through this one.
        """
        explode_batch = partial(_explode_shingles, self.similarity)
        doc_shingles = map_slices(
            docs, explode_batch, "list bigint, doc_id bigint, name bigint"
        )
        pieces = stage(
            doc_shingles.groupBy("list", "name")
            .agg(count("*").alias("holders"), bit_xor(xxhash64("doc_id")).alias("who"))
            .filter("holders > 1")
            .groupBy("list", "holders", "who")
            .agg(F.min("name").alias("name"), count("*").alias("size"))
        )
        suffix_size = expr(
            "sum(size) OVER (PARTITION BY doc_id ORDER BY holders DESC, name DESC)"
        )
        doc_pieces = (
            lookup_join(doc_shingles, pieces, ["list", "name"], "inner")
            .select(
                "doc_id",
                struct("name", "size", suffix_size.alias("rest")).alias("piece"),
            )
            .groupBy("doc_id")
            .agg(
                collect_list("piece").alias("pieces"),
                F.sum("piece.size").alias("reach"),
            )
        )
        size_bytes = greatest(
            size("pieces").cast("bigint") * _PIECE_BYTES, lit(_MIN_WEIGHT)
        )
        joined_df = doc_pieces.join(docs, "doc_id")
        return joined_df.withColumns(
            {"undecided": col("reach"), "weight": size_bytes}
        ).select(*_POSTING_COLUMNS)

    def _is_anchor(self) -> Column:
        """Check whether a document is an *anchor*: it could match another of the same size.

        The smaller document in any matching pair must be an anchor.
        """
        return self.similarity.reached(col("reach"), 2 * col("n_shingles"))

    def _blocks(self, size_bytes: Column) -> Column:
        return ceil(size_bytes / self.block_bytes)

    def _plans(self, postings: DataFrame, *extra_keys: str) -> DataFrame:
        """Return the lists that may have missing edges, with the cost (``work``) of an unsplit join.

        A missing edge must involve an anchor, and must involve a document outside the list's
        largest component (``leading``). Whichever set has fewer bytes is the probe side
        (``probes``).
        """
        anchor_aggs = {
            "anchors": F.sum(when(self._is_anchor(), col("weight")).otherwise(0)),
            "fewest": F.min(when(self._is_anchor(), col("n_shingles"))),
        }
        list_stats = (
            postings.groupBy(*extra_keys, "list", "label")
            .agg(
                F.sum("weight").alias("weight"),
                *[agg.alias(name) for name, agg in anchor_aggs.items()],
            )
            .groupBy(*extra_keys, "list")
            .agg(
                F.sum("weight").alias("total"),
                F.min("fewest").alias("fewest"),
                expr("least(sum(anchors), total - max(weight)) AS probes"),
                expr(
                    "if(probes < sum(anchors), max((weight, label)).label, NULL) AS leading"
                ),
            )
        )
        cost = col("total") * self._blocks(col("probes"))
        return list_stats.filter("probes > 0").withColumn("work", cost)

    def _open(self, postings: DataFrame) -> DataFrame:
        """Join postings to their list's plan and keep those that could match its smallest anchor."""
        planned_df = lookup_join(
            postings.select(*_POSTING_COLUMNS), self._plans(postings), "list", "inner"
        )
        is_candidate = self.similarity.reached(
            col("reach"), expr("n_shingles + fewest")
        )
        return planned_df.filter(is_candidate)

    def _split(self, postings: DataFrame) -> DataFrame:
        """Index each document under every piece that could be the next it shares with a candidate.

        An empty sentinel piece, added to every document, groups candidates that share no more pieces.
        """
        pieces = expr("array_append(pieces, (0L AS name, 0L AS size, 0L AS rest))")
        max_overlap = expr("reach - undecided + rest")
        is_candidate = self.similarity.reached(
            max_overlap, col("n_shingles") + max_overlap
        )
        return (
            postings.select("*", inline(pieces))
            .filter(expr("rest <= undecided") & is_candidate)
            .select(
                struct("list", "work").alias("parent"),
                xxhash64("list", "name").alias("list"),
                max_overlap.alias("reach"),
                expr("rest - size AS undecided"),
                *_MEMBER_COLUMNS,
            )
        )

    def _not_worth_splitting(self, postings: DataFrame) -> DataFrame:
        """Return the lists where splitting would not halve the cost. This ensures termination."""
        child_plans = self._plans(self._split(postings), "parent").groupBy("parent")
        split_costs = child_plans.agg(F.sum("work").alias("work"))
        return stage(split_costs.filter("2 * work > parent.work").select("parent.list"))

    def _in_blocks(self, postings: DataFrame) -> DataFrame:
        block_id = pmod(xxhash64("list", "doc_id"), self._blocks(col("total")))
        return postings.withColumns({"home": block_id, "partner": block_id})

    def _in_tiles(self, postings: DataFrame) -> DataFrame:
        """Hash-partition probes into a list's first blocks and pair those with all of its blocks."""
        n_probe_blocks = self._blocks(col("probes"))
        n_other_blocks = self._blocks(expr("total - probes"))
        is_probe = coalesce(col("label") != col("leading"), self._is_anchor())
        doc_hash = xxhash64("doc_id")
        block_id = when(is_probe, pmod(doc_hash, n_probe_blocks)).otherwise(
            n_probe_blocks + pmod(doc_hash, n_other_blocks)
        )
        partner_blocks = sequence(
            lit(0),
            when(is_probe, n_probe_blocks + n_other_blocks).otherwise(n_probe_blocks)
            - 1,
        )
        return postings.withColumn("home", block_id).withColumn(
            "partner", explode(partner_blocks)
        )

    def _join(self, blocked_df: DataFrame) -> DataFrame:
        """Join each ``home`` block of a list to its ``partner`` and return edges between labels."""
        projected_df = blocked_df.select(
            "list", "home", "partner", "label", "n_shingles", "pieces"
        )
        tiles = projected_df.groupBy(
            "list", least("home", "partner"), greatest("home", "partner")
        )
        similarity = self.similarity
        edge_schema = "src bigint, dst bigint"
        return stage(
            tiles.applyInArrow(
                lambda tile: _link_similar_members(tile, similarity), edge_schema
            )
        )
