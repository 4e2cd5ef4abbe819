"""Exact similarity joins on text.

Both joins avoid an all-pairs comparison within a block. Each generates signatures such that two
similar texts are guaranteed to share one, joins on them, and verifies the candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    explode,
    explode_outer,
    expr,
    inline,
    levenshtein,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from addrforge.functions.documents import typed_literal
from addrforge.functions.text import trigrams
from addrforge.operators.barrier import with_columns_no_pushdown
from addrforge.operators.joins import lookup_join
from addrforge.operators.merge import union_all
from addrforge.sources.scratch import checkpoint, stage

_NUM_SEGMENTS = 5
# Signatures shared by more than this many indexed texts are refined further.
_BUCKET_SIZE_THRESHOLD = 50
_FREQUENCY_SLOTS = 8_192
_HAS_TRIGRAMS = "length(text) >= 3"

# Hot keys are salted into chunks of about this many rows, each joined in a separate task.
_CHUNK_ROWS = 1_000


def _masked_signatures(texts: DataFrame, length_deltas: tuple[int, ...]) -> DataFrame:
    """Refine each ``signature`` by hashing ``rest`` with each pair of its five segments masked.

    The two masked segments become the new ``rest``. Each may have changed length by one of
    ``length_deltas``; segment boundaries are based on the length of ``rest`` before that change.
    """
    layouts = {
        (
            first,
            second,
            first_delta if second > first + 1 else 0,
            first_delta + second_delta,
        )
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for first_delta, second_delta in product(length_deltas, repeat=2)
    }
    fields = ("first", "second", "shift", "growth")
    rows = [dict(zip(fields, layout, strict=True)) for layout in sorted(layouts)]
    masks = typed_literal(
        rows, "array<struct<first:int, second:int, shift:int, growth:int>>"
    )

    def offset_sql(segment: str) -> str:
        return f"int(size * ({segment}) div {_NUM_SEGMENTS})"

    start1 = offset_sql("first")
    start2 = offset_sql("second")
    end1 = offset_sql("first + 1")
    end2 = offset_sql("second + 1")
    head = f"left(rest, {start1})"
    tail = f"right(rest, size - {end2})"
    middle = f"substr(rest, {end1} + shift + 1, {start2} - {end1})"
    segment1 = f"substr(rest, {start1} + 1, {end1} + shift - {start1})"
    segment2 = f"substr(rest, {start2} + shift + 1, {end2} + growth - {start2} - shift)"
    adjacent = f"substr(rest, {start1} + 1, {end2} + growth - {start1})"
    refined = {
        "signature": f"xxhash64(signature, size, first, second, {head}, {middle}, {tail})",
        "rest": f"if(second = first + 1, {adjacent}, {segment1} || {segment2})",
    }
    return (
        texts.select("*", inline(masks))
        .withColumn("size", expr("length(rest) - growth"))
        .withColumns({name: expr(value) for name, value in refined.items()})
        .select(*texts.columns)
    )


def two_edit_candidates(left: DataFrame, right: DataFrame, block: str) -> DataFrame:
    """Return candidate pairs (``block``, ``left_text``, ``right_text``) for edit distance up to 2.

    Two edits affect at most two of a text's five segments, so the other three are unchanged apart
    from a small, bounded shift. This is the partition filter of Li, Deng, Wang and Feng (2011) with
    more segments. When many texts share three segments (e.g. a long common prefix), the two masked
    segments are split again, until the bucket is small or its texts differ in only two characters.
    The result may contain duplicate pairs.
    """
    initial_cols = ["text AS rest", "0L AS signature"]
    probes = checkpoint(left.selectExpr(block, "text AS left_text", *initial_cols))
    index = checkpoint(right.selectExpr(block, "text AS right_text", *initial_cols))
    bucket_key = ["signature", block]
    candidate_dfs = []
    while True:
        probes, index = _masked_signatures(probes, (-1, 0, 1)), _masked_signatures(
            index, (0,)
        )
        sizes = index.filter("length(rest) > 2").groupBy(*bucket_key).count()
        hot_keys = checkpoint(
            sizes.filter(col("count") > _BUCKET_SIZE_THRESHOLD).select(*bucket_key)
        )
        is_last = hot_keys.isEmpty()
        small_buckets = (
            index if is_last else lookup_join(index, hot_keys, bucket_key, "left_anti")
        )
        # Force a sort-merge join: Spark underestimates exploded data and could broadcast it.
        pairs = probes.join(small_buckets.hint("merge"), bucket_key)
        candidate_dfs.append(pairs.select(block, "left_text", "right_text"))
        if is_last:
            return union_all(candidate_dfs)
        probes, index = (
            stage(lookup_join(side, hot_keys, bucket_key, "left_semi").distinct())
            for side in (probes, index)
        )


def find_pairs_within_two_edits(
    left: DataFrame, right: DataFrame, block: str
) -> DataFrame:
    """Return all pairs (``block``, ``left_text``, ``right_text``) with ``distance`` up to 2.

    Uses Levenshtein distance. Both inputs must have distinct (``block``, ``text``) rows.
    """
    return (
        two_edit_candidates(left, right, block)
        .withColumn("distance", levenshtein("left_text", "right_text", 2))
        .filter("distance >= 0")
        .distinct()
    )


def _trigram_sets(texts: DataFrame, block: str) -> DataFrame:
    """Return each text's hashed trigrams, roughly rarest first, their count and a bitmap sketch.

    Any ordering yields the same pairs as long as all texts use it, so a fixed-size table of
    approximate frequencies is sufficient and the lookup does not need to shuffle the trigrams.
    """
    hashed = texts.withColumn(
        "grams", transform(trigrams("text"), lambda gram: F.hash(gram))
    )
    slots = hashed.select(explode_outer("grams")).groupBy(pmod("col", _FREQUENCY_SLOTS))
    counts = dict(slots.count().collect())
    log_freq = [counts.get(slot, 0).bit_length() for slot in range(_FREQUENCY_SLOTS)]

    def to_sort_key(gram: Column) -> Column:
        return (
            typed_literal(log_freq, "array<bigint>")[pmod(gram, _FREQUENCY_SLOTS)]
            * 2**32
            + gram
        )

    return hashed.select(
        block,
        "text",
        sort_array(transform("grams", to_sort_key)).alias("grams"),
        size("grams").cast("bigint").alias("size"),
        expr(
            "aggregate(grams, 0L, (bits, g) -> bits | shiftleft(1L, pmod(g, 64))) AS sketch"
        ),
    )


def _prefix_pairs(
    gram_sets: DataFrame, block: str, overlap: Fraction, side: str
) -> DataFrame:
    """Generate a prefix-filter signature for each pair of a set's rarest trigrams.

    If a matching set contains an ``overlap`` fraction of the trigrams, only unshared trigrams can
    precede the first two shared ones, so the match must contain one of these pairs.
    """
    max_missing = (
        f"size * {overlap.denominator - overlap.numerator} div {overlap.denominator}"
    )
    return (
        gram_sets.withColumn(
            "last", expr(f"int(least({max_missing} + 1, greatest(size - 1, 1)))")
        )
        .withColumn("second", explode(sequence(lit(1), "last")))
        .withColumn("first", explode(expr("sequence(0, second - 1)")))
        .select(
            block,
            expr("xxhash64(grams[first], get(grams, second)) AS signature"),
            *[col(name).alias(f"{side}_{name}") for name in ("text", "size", "sketch")],
        )
    )


def find_similar_texts(texts: DataFrame, block: str, threshold: float) -> DataFrame:
    """Return text pairs in a block whose trigram Jaccard ``similarity`` is at least ``threshold``.

    The (``block``, ``text``) rows must be distinct. Each pair is returned once, in either order.
    Candidates must share two trigrams of a short prefix (Wang, Li and Feng, 2012), then pass a
    length filter and a bitmap filter on their sketches (Sandes, Teodoro and Melo, 2020).
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("the threshold must lie above 0.5 and be at most 1")
    min_similarity = Fraction(str(threshold))
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    gram_sets = checkpoint(_trigram_sets(texts.filter(_HAS_TRIGRAMS), block))
    probes = _prefix_pairs(gram_sets, block, min_similarity, "left")
    index = _prefix_pairs(
        gram_sets, block, 2 * min_similarity / (1 + min_similarity), "right"
    )
    candidates = (
        # Force a sort-merge join: Spark underestimates exploded data and could broadcast it.
        probes.join(index.hint("merge"), ["signature", block])
        .filter(
            "left_size > right_size OR left_size = right_size AND left_text < right_text"
        )
        .filter(f"right_size * {denominator} >= left_size * {numerator}")
        .filter(
            f"bit_count(left_sketch ^ right_sketch) * {denominator + numerator}"
            f" <= (left_size + right_size) * {denominator - numerator}"
        )
        .select(
            block, "left_text", "right_text", expr("left_size + right_size AS both")
        )
        .distinct()
    )
    intersection_size = size(
        array_intersect(trigrams("left_text"), trigrams("right_text"))
    )
    return (
        with_columns_no_pushdown(candidates, shared=intersection_size)
        .filter(f"shared * {denominator} >= (both - shared) * {numerator}")
        .selectExpr(
            block, "left_text", "right_text", "shared / (both - shared) AS similarity"
        )
    )


def _chunk_id(id_col: str) -> Column:
    return pmod(xxhash64(id_col), col("chunks"))


def find_similar_rows(df: DataFrame, block: str, threshold: float) -> DataFrame:
    """Return all similar pairs (``left_id`` < ``right_id``) of (``id``, ``block``, ``text``) rows.

    Texts are deduplicated before comparison, and text pairs are then expanded to row pairs.
    Texts too short to have a trigram are excluded.
    """
    df = checkpoint(df.filter(_HAS_TRIGRAMS))
    groups = checkpoint(df.groupBy(block, "text").agg(count("*").alias("members")))
    exact_matches = groups.filter("members > 1").selectExpr(
        block, "text AS left_text", "text AS right_text", "1D AS similarity"
    )
    pairs = find_similar_texts(groups.drop("members"), block, threshold).unionByName(
        exact_matches
    )

    right_key = [block, "right_text"]
    chunk_counts = groups.selectExpr(
        block, "text AS right_text", f"ceil(members / {_CHUNK_ROWS}) AS chunks"
    )
    left = df.selectExpr(block, "text AS left_text", "id AS one")
    right = df.selectExpr(block, "text AS right_text", "id AS other")
    salted_right = lookup_join(right, chunk_counts, right_key).select(
        *right.columns, _chunk_id("other").alias("chunk")
    )
    probes = lookup_join(
        left, lookup_join(pairs, chunk_counts, right_key), [block, "left_text"], "inner"
    )
    probes = probes.withColumn("chunk", explode(expr("sequence(0, chunks - 1)")))
    return (
        probes.join(salted_right, [*right_key, "chunk"])
        .filter("left_text != right_text OR one < other")
        .selectExpr(
            "least(one, other) AS left_id",
            "greatest(one, other) AS right_id",
            block,
            "similarity",
        )
    )
