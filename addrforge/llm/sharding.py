"""Assign documents to equal-sized shards, co-locating linked ones by balanced label propagation.

Based on Ugander and Backstrom (2013). Documents are processed only with DataFrame operations, and
only aggregates per shard or shard pair are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    octet_length,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from addrforge.llm.columns import fold, select_id_and_text, unpack_columns
from addrforge.operators.joins import lookup_join
from addrforge.operators.merge import union_all
from addrforge.sources.scratch import stage

# Fraction by which a shard may exceed the mean size, so a group's remaining documents can join it.
SLACK = 0.002
# Stop when two consecutive passes (one even, one odd) fail to reduce the edge cut by this fraction.
_LEAST_GAIN = 0.001


def text_size(text: str = "text") -> Column:
    """Return a text's size in a shard: its UTF-8 byte length (0 for null) plus one separator."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + 1


def equal_text_links(docs: DataFrame) -> DataFrame:
    """Link each duplicate (``src``) to the lowest id with equal text (``dst``); null is empty."""
    texts = select_id_and_text(docs).fillna({"text": ""})
    digests = stage(texts.select("doc_id", unhex(sha2("text", 256)).alias("digest")))
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("dst"), F.count("*").alias("n")
    )
    links = lookup_join(digests, groups.filter("n > 1"), "digest", "inner")
    return links.select(col("doc_id").alias("src"), "dst").filter("src != dst")


def compute_move_quotas(
    flows: Mapping[tuple[int, int], int], headroom: Sequence[int]
) -> dict[tuple[int, int], int]:
    """Return how much of the requested size may move between each (source, target) shard pair.

    Opposing flows cancel out and are allowed as swaps. The remaining inflows share the target's
    headroom proportionally. A shard over capacity receives less than it sends.
    """
    quotas = {}
    for target, available in enumerate(headroom):
        inflows = {pair: size for pair, size in flows.items() if pair[1] == target}
        swaps = {
            pair: min(size, flows.get(pair[::-1], 0)) for pair, size in inflows.items()
        }
        requests = (
            swaps
            if available < 0
            else {pair: inflows[pair] - swaps[pair] for pair in inflows}
        )
        demand = sum(requests.values())
        budget = max(-demand, min(available, demand))
        for pair, request in sorted(requests.items()):
            allocation = budget * request // max(demand, 1)
            quotas[pair] = swaps[pair] + allocation
            budget = budget - allocation
            demand = demand - request
    return quotas


def _water_fill(loads: Sequence[int], amount: int) -> list[int]:
    """Distribute ``amount`` so that the least loaded shards rise to a common level."""
    allocations = [0] * len(loads)
    remaining = sum(loads) + amount
    by_load_desc = sorted(range(len(loads)), key=lambda shard: -loads[shard])
    for i, shard in enumerate(by_load_desc):
        target_load = -(-remaining // (len(loads) - i))
        allocations[shard] = max(target_load - loads[shard], 0)
        remaining -= loads[shard] + allocations[shard]
    return allocations


def _assign_by_cumulative_size(
    rows: DataFrame, with_offsets: DataFrame, loads: Sequence[int]
) -> DataFrame:
    """Add ``shard`` by splitting the cumulative size ``before`` into ranges that balance loads."""
    total_size = rows.agg(zeroifnull(F.sum("size"))).first()[0]
    bounds = lit(list(accumulate(_water_fill(loads, total_size)))[:-1]).cast(
        "array<bigint>"
    )
    midpoint = col("before") + col("size") / 2
    shard = F.size(F.filter(bounds, lambda bound: bound <= midpoint))
    return stage(with_offsets.select(*rows.columns, shard.alias("shard")))


@dataclass(frozen=True)
class _Sharder:
    shards: int
    rows: int
    total: int

    def size_before(
        self,
        rows: DataFrame,
        within: Sequence[str],
        order_by: Sequence[str],
        size: Column,
        seed: str,
    ) -> DataFrame:
        """Add ``before``, the exclusive prefix sum of ``size`` per group, by ``order_by`` and hash.

        Each group is summed in about sqrt(total rows) hash buckets rather than in a single task.
        """
        bucket_bits = math.isqrt(self.rows + 1).bit_length()
        hashed = rows.withColumn("hash", xxhash64(lit(seed), "doc_id", "size"))
        bucketed = hashed.withColumn("slice", shiftright("hash", 64 - bucket_bits))
        bucket_keys = [*within, *order_by, "slice"]
        group_window = Window.partitionBy(*within or [lit(0)]).orderBy(
            *order_by, "slice"
        )
        bucket_totals = bucketed.groupBy(*bucket_keys).agg(F.sum(size).alias("total"))
        start = F.sum("total").over(group_window) - col("total")
        bucket_offsets = bucket_totals.select(*bucket_keys, start.alias("start"))
        bucket_window = Window.partitionBy(*bucket_keys).orderBy("hash", "doc_id")
        running_total = F.sum(size).over(
            bucket_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        offset = col("start") + running_total - size
        return bucketed.join(bucket_offsets, bucket_keys).select(
            *rows.columns, offset.alias("before")
        )

    def pour(self, rows: DataFrame, loads: Sequence[int]) -> DataFrame:
        """Assign each row a ``shard`` to balance the current loads."""
        return _assign_by_cumulative_size(
            rows, self.size_before(rows, [], [], col("size"), "pour"), loads
        )

    def pour_by_home(self, rows: DataFrame) -> DataFrame:
        """Fill empty shards evenly, splitting a ``home`` group only at shard boundaries."""
        group_sizes = rows.groupBy(col("home").alias("doc_id")).agg(
            F.sum("size").alias("size")
        )
        group_offsets = self.size_before(group_sizes, [], [], col("size"), "homes")
        member_offsets = self.size_before(rows, ["home"], [], col("size"), "members")
        joined = lookup_join(
            member_offsets,
            group_offsets.selectExpr("doc_id AS home", "before AS start"),
            "home",
        )
        with_offsets = joined.withColumn("before", expr("start + before"))
        return _assign_by_cumulative_size(rows, with_offsets, [0] * self.shards).drop(
            "home"
        )

    def loads(self, assigned: DataFrame) -> list[int]:
        """Return the total size of each shard."""
        sizes = dict(assigned.groupBy("shard").sum("size").collect())
        return [sizes.get(shard, 0) for shard in range(self.shards)]

    def propagate(
        self, labels: DataFrame, edges: DataFrame, slack: float, max_passes: int | None
    ) -> DataFrame:
        """Move each document to the most common shard among its neighbours, subject to quotas.

        Returns the labels with the smallest edge cut. Convergence is measured on the edge cut
        itself, because a granted quota may be too small for any document to use.
        """
        capacity = int(self.total // self.shards * (1 + slack))
        best_labels = labels
        best_cut = math.inf
        stalled_passes = 0
        for pass_number in count():
            proposals = stage(_wishes(labels, edges, pass_number))
            summary = (
                proposals.groupBy("shard", "target", "on_turn")
                .sum("size", "cut")
                .collect()
            )
            headroom, edge_cut = [capacity] * self.shards, 0
            for shard, _, _, size, group_cut in summary:
                headroom[shard] -= size
                edge_cut += group_cut
            stalled_passes = (
                0 if edge_cut < best_cut * (1 - _LEAST_GAIN) else stalled_passes + 1
            )
            if edge_cut < best_cut:
                best_labels, best_cut = labels, edge_cut
            moves = [row for row in summary if row["shard"] != row["target"]]
            if not moves or stalled_passes == 2 or pass_number == max_passes:
                return best_labels
            quotas = compute_move_quotas(
                {(a, b): size for a, b, eligible, size, _ in moves if eligible},
                headroom,
            )
            if any(quotas.values()):
                labels = stage(
                    self._move(proposals, quotas, seed=f"pass {pass_number}")
                )

    def _move(self, proposals: DataFrame, allowed: Mapping, seed: str) -> DataFrame:
        """Apply proposed moves, highest gain first, up to each shard pair's quota."""
        shard_ids = range(self.shards)
        quotas = [
            allowed.get((source, target), 0)
            for source in shard_ids
            for target in shard_ids
        ]
        quota = lit(quotas).cast("array<bigint>")[
            col("shard") * self.shards + col("target")
        ]
        is_candidate = expr("on_turn AND target != shard")
        ranked = self.size_before(
            proposals.filter(is_candidate),
            ["shard", "target"],
            ["loss"],
            col("size"),
            seed,
        )
        new_shard = when(col("before") + col("size") <= quota, col("target"))
        updated = ranked.select(
            "doc_id", "size", new_shard.otherwise(col("shard")).alias("shard")
        )
        return updated.unionByName(
            proposals.filter(~is_candidate).select(*updated.columns)
        )


def _wishes(labels: DataFrame, edges: DataFrame, number: int) -> DataFrame:
    """Propose the best ``target`` shard for each linked document in pass ``number``.

    Also adds ``loss`` (change in cut edges), ``cut`` (edges cut now) and ``on_turn`` (may move).

    Moving all neighbours at once would cause oscillation. So documents with a lower id than all
    their neighbours skip even passes, and a pseudorandom half of the others skip each odd pass.
    """
    votes = lookup_join(
        edges, labels.selectExpr("doc_id AS dst", "shard AS target"), "dst", "inner"
    )
    vote_counts = (
        votes.groupBy(col("src").alias("doc_id"), "target")
        .agg(F.count("*").alias("votes"), F.min("dst").alias("lowest"))
        .withColumn("lot", xxhash64("doc_id", "target"))
        .groupBy("doc_id")
        .agg(
            collect_list(struct("votes", "lot", "target")).alias("per_shard"),
            (F.min("lowest") > col("doc_id")).alias("leads"),
            F.sum("votes").alias("neighbours"),
        )
    )
    best = array_max("per_shard")
    current = F.filter("per_shard", lambda entry: entry["target"] == col("shard"))
    internal_edges = zeroifnull(get(current, 0)["votes"])
    loss = internal_edges - best["votes"]
    is_sampled = xxhash64("doc_id", lit(number)) < 0
    return labels.join(vote_counts, "doc_id", "left").select(
        *labels.columns,
        when(loss < 0, best["target"]).otherwise(col("shard")).alias("target"),
        loss.alias("loss"),
        (zeroifnull("neighbours") - internal_edges).alias("cut"),
        (col("leads") | is_sampled if number % 2 else ~col("leads")).alias("on_turn"),
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    slack: float = SLACK,
    max_passes: int | None = None,
) -> DataFrame:
    """Add a ``shard`` and a contiguous ``slot`` in it, both 0-based, to (``doc_id``, ``size``).

    Documents in the undirected ``links`` (``src``, ``dst``) are first distributed evenly, grouped
    by the lowest id among themselves and their neighbours. Label propagation then moves them
    towards their neighbours, with quotas limiting each shard to its share of the total size plus
    ``slack``. It stops when the edge cut no longer improves or after ``max_passes``, if given.
    Unlinked documents, large before small, even out the remaining imbalance. Balance takes
    priority: a group too large for one shard is split. Without slack, shards differ by at most the
    size of a few documents, and by at most one row if every size is 1.

    Every row is returned once with its other columns, so keep the input narrow. Existing ``shard``
    and ``slot`` columns are overwritten. A null size counts as 0, and a row with a null id is
    unlinked. Linked rows that share an id move together and each get a slot. Links are
    deduplicated; self-loops and links with a null or unknown endpoint cause no moves. On a tie, a
    document stays in its shard if that is among the best; otherwise a hash breaks the tie. Empty
    input gives empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    packed = fold(docs, "size", "bigint")
    rows = stage(packed.withColumns({"given": col("size"), "size": zeroifnull("size")}))
    sharder = _Sharder(
        shards, *rows.agg(F.count("*"), zeroifnull(F.sum("size"))).first()
    )
    both_directions = expr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    valid_links = links.selectExpr("bigint(src) AS src", "bigint(dst) AS dst").filter(
        "src != dst"
    )
    edges = stage(valid_links.select(both_directions).distinct())

    initial_groups = edges.groupBy(col("src").alias("doc_id")).agg(
        expr("min(least(src, dst)) AS home")
    )
    linked = (
        rows.join(initial_groups, "doc_id")
        .groupBy("doc_id", "home")
        .agg(F.sum("size").alias("size"))
    )
    labels = sharder.propagate(
        sharder.pour_by_home(stage(linked)), edges, slack, max_passes
    )

    rows = stage(rows.join(labels.drop("size"), "doc_id", "left"))
    assigned = [rows.filter("shard IS NOT NULL")]
    unassigned = rows.filter("shard IS NULL").drop("shard")
    is_large = col("size") > sharder.total / max(sharder.rows, 1)
    for size_tier in (unassigned.filter(is_large), unassigned.filter(~is_large)):
        assigned.append(sharder.pour(size_tier, sharder.loads(union_all(assigned))))

    numbered = sharder.size_before(union_all(assigned), ["shard"], [], lit(1), "slot")
    result = numbered.withColumns({"slot": col("before"), "size": col("given")})
    return unpack_columns(result, docs, "shard", "slot", value="size")
