"""Cluster near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Each representative is indexed by all its (coordinate, value) pairs. Prefix filtering keeps only
   the rarest few, since two documents that share enough pairs must share one in their prefixes.
   Most documents share none and need no further comparison.
3. Documents connected by prefix keys form a neighbourhood; no edge crosses neighbourhoods. Within
   each, posting lists are merged, and pairs with enough collisions are verified on their full sets.
4. A large neighbourhood is split into small blocks, each with a copy of its most typical document,
   the pivot. Documents connected to the pivot are clustered without being compared to each other.
   If any remain, :mod:`.crowds` finds the edges between blocks. This preserves connectivity without
   materialising a list of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    length,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from addrforge.llm.batches import RaggedArray, map_slices
from addrforge.llm.columns import fold, select_id_and_text, unpack_columns
from addrforge.llm.crowds import SkewedSimilarityJoin, merge_connected_labels
from addrforge.llm.shingles import BlockJoin, SimilarityConfig
from addrforge.operators.graph import connected_components
from addrforge.operators.joins import lookup_join
from addrforge.operators.merge import union_all
from addrforge.sources.scratch import release_shuffles, stage, stage_result

SHINGLE_WORDS = 5
THRESHOLD = 0.75
COORDINATES = 128
MISS_RATE = 1e-6
BLOCK_BYTES = 4 << 20

# A posting key packs a 16-bit coordinate and this many 16-bit parts of the hash value.
_VALUE_PARTS = 3
# Target documents per block, so a neighbourhood spreads evenly over any number of tasks.
_BLOCK_DOCS = 32
_TEXT_KEY = ["doc_id", "text_hash"]


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle count, set ``digest``, ``signature`` and ``weight`` in bytes."""

    def compute_batch(batch: pa.RecordBatch) -> dict:
        sizes, digests, signatures = [], [], []
        for shingles in config.shingle_sets(batch["text"]):
            parts = config.signature(shingles).view(np.uint16).reshape(-1, 4)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            signatures.append(parts[:, :_VALUE_PARTS].tobytes())
        weights = RaggedArray.of_bytes(batch["text"]).lengths + 8 * len(
            config.multipliers
        )
        computed = {
            "n_shingles": sizes,
            "weight": weights,
            "digest": digests,
            "signature": signatures,
        }
        return {name: batch[name] for name in _TEXT_KEY} | computed

    computed_schema = (
        "n_shingles bigint, weight bigint, digest binary, signature binary"
    )
    return map_slices(
        texts, compute_batch, f"doc_id bigint, text_hash bigint, {computed_schema}"
    )


def _build_postings(signatures: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one (``key``, ``doc_id``) row for each coordinate of each signature."""
    coordinates = len(config.multipliers)

    def explode_signatures(batch: pa.RecordBatch) -> dict:
        parts = np.empty((len(batch), coordinates, 4), np.uint16)
        values = RaggedArray.of_bytes(batch["signature"]).values.view(np.uint16)
        parts[:, :, :_VALUE_PARTS] = values.reshape(
            len(batch), coordinates, _VALUE_PARTS
        )
        parts[:, :, _VALUE_PARTS] = np.arange(coordinates)
        ids = batch["doc_id"].to_numpy().repeat(coordinates)
        return {"key": parts.view(np.int64).ravel(), "doc_id": ids}

    projected = signatures.select("doc_id", "signature")
    return map_slices(
        projected, explode_signatures, "key bigint, doc_id bigint", "signature"
    )


def _prefixes(
    sketches: DataFrame, representatives: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the shared ``prefix`` keys of each representative that may have a near duplicate.

    ``typicality`` is the total length of a document's shared posting lists. Lengths are aggregated
    over all documents first and joined back, so a hot key is never collected into a single task.
    """
    by_key = _build_postings(sketches.filter("n_shingles > 0"), config).groupBy("key")
    lengths = stage(by_key.agg(count("*").alias("length")).filter("length > 1"))
    signatures = sketches.select("digest", "signature").dropDuplicates(["digest"])
    shared_keys = (
        _build_postings(signatures.join(representatives, "digest"), config)
        .join(lengths, "key")
        .select("doc_id", struct("length", "key").alias("list"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list("list"))["key"].alias("keys"),
            F.sum("list.length").alias("typicality"),
        )
    )
    # Keys unique to a document are its rarest, so they occupy the start of its prefix.
    prefix_length = size("keys") - config.min_matches + 1
    prefix = F.slice("keys", 1, prefix_length).alias("prefix")
    return shared_keys.filter(prefix_length > 0).select("doc_id", "typicality", prefix)


def _assign_neighbourhoods(prefixes: DataFrame) -> DataFrame:
    """Assign a ``neighbourhood`` to each document that shares a prefix key with another."""
    postings = prefixes.select(
        col("doc_id").alias("src"), explode("prefix").alias("key")
    )
    min_ids = postings.groupBy("key").agg(F.min("src").alias("dst"))
    edges = (
        lookup_join(postings, min_ids, "key", "inner")
        .filter("src != dst")
        .select("src", "dst")
    )
    components = connected_components(edges.distinct())
    return components.selectExpr("node AS doc_id", "component AS neighbourhood")


def _plan_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Return the block count and pivot ``doc_id`` of each neighbourhood that must be split."""
    by_size = ceil(F.sum("weight") / block_bytes)
    by_count = ceil(count("*") / _BLOCK_DOCS)
    return stage(
        members.groupBy("neighbourhood")
        .agg(
            greatest(by_size, by_count).alias("blocks"),
            F.max(struct("typicality", "doc_id"))["doc_id"].alias("doc_id"),
        )
        .filter("blocks > 1")
    )


def _join_within_blocks(
    members: DataFrame, plans: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Self-join each block to ``label`` its members. Those connected to the pivot take its id."""

    def label_block(table: pa.Table) -> pa.Table:
        ordered = table.sort_by(
            [("typicality", "descending"), ("doc_id", "descending")]
        )
        block = ordered.combine_chunks().to_batches()[0]
        ids = block["doc_id"].to_numpy()
        labels = BlockJoin(
            config, block["text"], RaggedArray.of_lists(block["prefix"])
        ).connect(ids)
        labels[labels == labels[0]] = ids[0]
        result = pa.table(
            {"neighbourhood": block["neighbourhood"], "doc_id": ids, "label": labels}
        )
        return result.filter(block["at_home"])

    hash_block = zeroifnull(pmod(xxhash64("doc_id"), col("blocks")))
    assigned = lookup_join(members, plans.drop("doc_id"), "neighbourhood").withColumn(
        "block", hash_block
    )
    pivots = members.join(plans.drop("neighbourhood"), "doc_id")
    blocks = assigned.select("neighbourhood", "block").distinct()
    replicas = lookup_join(blocks, pivots, "neighbourhood", "inner").filter(
        col("block") != hash_block
    )
    return (
        assigned.unionByName(replicas)
        .withColumn("at_home", col("block") == hash_block)
        .groupBy("neighbourhood", "block")
        .applyInArrow(label_block, "neighbourhood bigint, doc_id bigint, label bigint")
    )


def _find_connected_components(
    members: DataFrame, config: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Map each member's id (``first``) to the ``smallest`` id reachable through verified edges."""
    plans = _plan_blocks(members, block_bytes)
    labels = stage(_join_within_blocks(members, plans, config))
    has_multiple_labels = expr("min(label) != max(label) AS is_divided")
    multi_label = (
        labels.groupBy("neighbourhood").agg(has_multiple_labels).filter("is_divided")
    )
    unresolved = stage(plans.join(multi_label, "neighbourhood").select("neighbourhood"))
    if not unresolved.isEmpty():
        unresolved_docs = lookup_join(members, unresolved, "neighbourhood", "inner")
        texts = unresolved_docs.selectExpr(
            "neighbourhood AS list", "doc_id", "n_shingles", "text"
        )
        labelled = stage(texts.join(labels.drop("neighbourhood"), "doc_id"))
        if edges := list(SkewedSimilarityJoin(config, block_bytes).links(labelled)):
            labels = merge_connected_labels(labels, union_all(edges))
    min_ids = labels.groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return lookup_join(labels, min_ids, "label").selectExpr(
        "doc_id AS first", "smallest"
    )


def near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    words: int = SHINGLE_WORDS,
    coordinates: int = COORDINATES,
    miss_rate: float = MISS_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    Text is split on ASCII whitespace, and A to Z are lowercased. Each document becomes a set of
    shingles of ``words`` words, or a single shingle if it is shorter. Two documents match if their
    Jaccard similarity is at least ``threshold``. Each connected component is identified by its
    smallest id, which is the document kept. Matches are verified on the full sets. The signatures'
    false negative rate is ``miss_rate`` at the threshold, and much lower above it.

    Null or blank text has an empty set and matches nothing. Rows with a null id are dropped. Rows
    that share an id are deduplicated, keeping the text with the smallest ``text_hash``; that hash
    is also returned. Empty input returns no rows. Other columns are ignored.
    """
    config = SimilarityConfig.of(words, threshold, coordinates, miss_rate)
    texts = (
        select_id_and_text(docs)
        .dropna(subset="doc_id")
        .withColumn("text_hash", xxhash64("text"))
    )
    sketches = stage(_compute_signatures(texts, config))
    metadata = struct("text_hash", "n_shingles", "weight", "digest")
    unique_docs = (
        sketches.groupBy("doc_id")
        .agg(F.min(metadata).alias("own"))
        .select("doc_id", "own.*")
    )
    representatives = stage(
        unique_docs.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(struct(*_TEXT_KEY, "n_shingles", "weight")).alias("first"))
        .select("digest", "first.*")
    )

    prefixes = stage(_prefixes(sketches, representatives, config))
    release_shuffles(docs.sparkSession)
    candidates = stage(
        _assign_neighbourhoods(prefixes)
        .join(prefixes, "doc_id")
        .join(representatives, "doc_id")
    )
    members = (
        texts.join(candidates.drop("digest"), _TEXT_KEY)
        .dropDuplicates(_TEXT_KEY)
        .drop("text_hash")
    )
    components = _find_connected_components(stage(members), config, block_bytes)
    release_shuffles(docs.sparkSession)

    mapped = lookup_join(
        unique_docs, representatives.selectExpr("digest", "doc_id AS first"), "digest"
    )
    clustered = lookup_join(
        mapped.withColumn("first", coalesce("first", "doc_id")), components, "first"
    )
    component = coalesce("smallest", "first")
    is_kept = component == col("doc_id")
    return clustered.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_kept.alias("kept"),
        "text_hash",
    )


def _find_duplicates_by_original(
    docs: DataFrame, originals: DataFrame, **options
) -> DataFrame:
    """Return ids of documents whose original shares a cluster with that of a lower-id document."""
    lines = split("text", "\n")
    line_keys = transform(lines, lambda line: array(length(line), xxhash64(line)))
    longest_lines = select_id_and_text(docs).select(
        "doc_id", array_max(line_keys)[1].alias("line")
    )
    original_lines = select_id_and_text(originals).select(
        "doc_id", explode(line_keys).alias("line")
    )
    matched_ids = longest_lines.intersect(
        original_lines.selectExpr("doc_id", "line[1]")
    ).select("doc_id")
    clusters = stage(near_duplicates(originals, **options).join(matched_ids, "doc_id"))
    min_ids = clusters.groupBy("component_id").agg(F.min("doc_id").alias("first"))
    return (
        lookup_join(clusters, min_ids, "component_id")
        .filter("doc_id > first")
        .select("doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame, originals: DataFrame | None = None, **options
) -> DataFrame:
    """Return one row, with all its columns, for each document that :func:`near_duplicates` keeps.

    Line deduplication reduces a near duplicate to just the lines that differ. To catch these, pass
    the texts from before that step as ``originals``: of the documents whose originals share a
    cluster, only the first is kept. An original is used only if it has the document's id and
    contains its longest line.

    Rows with a null id are passed through unchanged.
    """
    spark = docs.sparkSession
    duplicate_ids = docs.selectExpr("bigint(doc_id) AS doc_id").limit(0)
    if originals is not None:
        duplicate_ids = stage_result(
            spark, lambda: _find_duplicates_by_original(docs, originals, **options)
        )
        release_shuffles(spark)
    representatives = near_duplicates(docs, **options).filter("kept").select(*_TEXT_KEY)
    retained_keys = stage(representatives.join(duplicate_ids, "doc_id", "left_anti"))
    hashed_docs = fold(docs).withColumn("text_hash", xxhash64("text"))
    deduplicated = hashed_docs.join(
        retained_keys, _TEXT_KEY, "left_semi"
    ).dropDuplicates(_TEXT_KEY)
    return unpack_columns(
        deduplicated.unionByName(hashed_docs.filter("doc_id IS NULL")), docs
    )
