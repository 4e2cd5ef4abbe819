"""Graph operators whose iteration count is logarithmic in the length of the longest path."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from addrforge.operators.joins import lookup_join
from addrforge.operators.merge import union_all
from addrforge.sources.scratch import checkpoint, stage

# Maximum number of edges that a task holds in memory at a time.
EDGES_PER_CHUNK = 2_000_000
# Coalesce to a single task once the remaining edges fit in this fraction of a chunk.
_LAST_CHUNK_FRACTION = 0.1


def _chunk_contraction(salt: int, chunk_size: int) -> Callable:
    """Build a ``mapInPandas`` function that assigns a root to every node in each chunk of edges.

    The functions are nested so that executors do not need this package installed.
    """

    def contract(edges: pd.DataFrame) -> pd.DataFrame:
        """Rank the nodes by hash, then repeatedly hook each root to its lowest-ranked neighbour."""
        indices, nodes = pd.factorize(np.concatenate([edges["src"], edges["dst"]]))
        hash_order = np.argsort(
            pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(salt))
        )
        left, right = np.split(np.argsort(hash_order)[indices], 2)
        root = np.arange(len(nodes))
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
            roots_differ = root[left] != root[right]
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
        nodes = nodes[hash_order]
        return pd.DataFrame({"node": nodes, "root": nodes[root]})

    def contract_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += len(batch)
            if edge_count >= chunk_size:
                yield contract(pd.concat(buffer))
                buffer, edge_count = [], 0
        if edge_count:
            yield contract(pd.concat(buffer))

    return contract_chunks


def connected_components(
    edges: DataFrame, near: Sequence[str] = (), chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return (``node``, ``component``) for every node in the undirected edges (``src``, ``dst``).

    A component is labelled with one of its nodes, not necessarily the lowest. ``near`` optionally
    lists range partitioning columns that co-locate connected edges; it only saves iterations.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020) on bounded chunks of edges. In
    each iteration, a task merges the nodes connected by its local edges into the node with the
    lowest hash. A node seen by several tasks links their roots, and those links form the next,
    smaller graph. The edges of a high-degree node may be spread over any number of tasks.
    """
    node_type = dict(edges.dtypes)["src"]
    symmetric_edges = expr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    levels, remaining_edges = [], math.inf
    for salt in count():
        if remaining_edges <= chunk_size * _LAST_CHUNK_FRACTION:
            partitioned = edges.coalesce(1)
        elif near and not levels:
            partitioned = edges.repartitionByRange(*near, "src", "dst").select(
                "src", "dst"
            )
        else:
            partitioned = edges.select(symmetric_edges).hint("rebalance", "src")
        contract_fn = _chunk_contraction(salt, chunk_size)
        roots = checkpoint(
            partitioned.mapInPandas(contract_fn, f"node {node_type}, root {node_type}")
        )
        level = roots.groupBy("node").agg(F.min("root").alias("component"))
        levels.append(level)
        root_links = lookup_join(roots, level, "node").filter("root != component")
        edges = stage(
            root_links.selectExpr("root AS src", "component AS dst").distinct()
        )
        if not (remaining_edges := edges.count()):
            break

    labels = levels.pop()
    for level in reversed(levels):
        merged = labels.selectExpr("node AS component", "component AS merged")
        labels = lookup_join(level, merged, "component").selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return labels


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow (``node``, ``next``) to the terminal node (null ``next``) by pointer doubling.

    Every non-null ``next`` must be a node. Returns (``node``, ``end``, ``steps``), excluding nodes
    that are on a cycle or lead into one.
    """
    state = edges.selectExpr(
        "node",
        "coalesce(next, node) AS end",
        "if(next IS NULL, 0L, 1L) AS steps",
        "next IS NULL AS arrived",
    )
    pending_count = None
    while True:
        successors = state.selectExpr(
            "node AS end", "end AS further", "steps AS more", "arrived"
        )
        joined = lookup_join(state.drop("arrived"), successors, "end")
        state = stage(
            joined.selectExpr(
                "node", "further AS end", "steps + more AS steps", "arrived"
            )
        )
        previous_count = pending_count
        pending_count = state.filter("NOT arrived").count()
        # Each iteration resolves at least one node of every unfinished acyclic path.
        if pending_count in (0, previous_count):
            return state.filter("arrived").drop("arrived")


def compute_finish_times(steps: DataFrame) -> DataFrame:
    """Compute finish times, where each step takes one time unit after its predecessors finish.

    A step (``node``, ``next``, ``stuck``) precedes the step ``next``, if there is one. Returns
    (``node``, ``finish``), excluding steps that are stuck, on a cycle or downstream of such a step.
    Each iteration doubles the lookback distance.
    """
    state = stage(
        steps.selectExpr("node", "next", "if(stuck, double('inf'), 1D) AS finish")
    )
    resolved, distance, pending_count = [], 1, None
    while True:
        propagated_times = state.groupBy(col("next").alias("node")).agg(
            (F.max("finish") + distance).alias("pushed")
        )
        successors = state.selectExpr("node AS next", "next AS further")
        state = stage(
            lookup_join(state, successors, "next")
            .join(propagated_times, "node", "left")
            .selectExpr(
                "node",
                "further AS next",
                "greatest(finish, pushed) AS finish",
                "pushed IS NOT NULL AS waits",
            )
        )
        previous_count = pending_count
        pending_count = state.filter("waits").count()
        # The count decreases every iteration unless all pending steps are on cycles.
        if pending_count in (0, previous_count):
            break
        resolved.append(state.filter("NOT waits AND next IS NULL"))
        state = state.filter("waits OR next IS NOT NULL")
        distance *= 2
    completed = union_all([*resolved, state]).filter(
        "NOT waits AND finish < double('inf')"
    )
    return completed.selectExpr("node", "bigint(finish) AS finish")
