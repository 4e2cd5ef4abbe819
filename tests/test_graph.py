"""Tests for graph operators on long paths, star graphs, cycles and random graphs."""

import subprocess
import sys
from collections import defaultdict
from random import Random

import pytest
from pyspark import cloudpickle

from addrforge.operators import graph, zoning
from addrforge.sources import face_export, postal_files
from tests import models
from tests.support import frame, to_sorted_tuples


@pytest.mark.parametrize(
    ("node_type", "named", "near"), [("bigint", int, []), ("string", str, ["dst"])]
)
def test_components_merge_across_tasks_and_chunks(
    spark, scattered, node_type, named, near
):
    rng = Random(1)
    path = [(n, n + 1) for n in range(300)]
    star = [(1_000, n) for n in range(1_001, 1_300)]
    sparse = [
        (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400)) for _ in range(200)
    ]
    edges = [
        (named(src), named(dst))
        for src, dst in [*path, *star, *sparse, *star, (-5, -5)]
    ]
    components = defaultdict(set)
    edges_df = frame(spark, edges, f"src {node_type}, dst {node_type}")
    labels = graph.connected_components(edges_df, near, chunk_size=50)
    for node, component in to_sorted_tuples(labels):
        components[component].add(node)
    expected = models.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sum(map(len, components.values())) == len(expected)
    assert all(
        members == expected[component] for component, members in components.items()
    )


def random_links(seed):
    """Build a successor map: a long chain, a cycle with a tail, a self-loop and random trees."""
    rng = Random(seed)
    successors = {n: n + 1 for n in range(70)} | {
        70: None,
        80: 81,
        81: 82,
        82: 80,
        83: 80,
        84: 84,
    }
    return successors | {
        n: rng.choice([None, *rng.sample(range(100, 200), 5)]) for n in range(100, 200)
    }


def test_finds_terminal_nodes_at_any_depth(spark):
    successors, expected = random_links(1), []
    for node in successors:
        current, depth = node, 0
        while successors[current] is not None and depth <= len(successors):
            current, depth = successors[current], depth + 1
        if successors[current] is None:
            expected.append((node, current, depth))
    assert (
        to_sorted_tuples(
            graph.find_terminal_nodes(
                frame(spark, successors.items(), "node bigint, next bigint")
            )
        )
        == expected
    )


def test_finish_times_match_sequential_simulation(spark):
    successors = random_links(2)
    stuck_nodes, finish_times = set(Random(3).sample(range(100, 200), 6)), {}
    for step in range(1, len(successors)):
        waiting = {successors[node] for node in successors if node not in finish_times}
        finish_times |= dict.fromkeys(
            successors.keys() - finish_times.keys() - waiting - stuck_nodes, step
        )
    rows = [
        (node, successor, node in stuck_nodes) for node, successor in successors.items()
    ]
    actual = graph.compute_finish_times(
        frame(spark, rows, "node bigint, next bigint, stuck boolean")
    )
    assert to_sorted_tuples(actual) == sorted(finish_times.items())
    assert finish_times[70] == 71


def test_executor_functions_unpickle_without_addrforge_installed(tmp_path):
    functions = [
        graph._chunk_contraction(0, 1),
        zoning._cluster_tile,
        postal_files._read_lines,
        face_export._make_part_writer("file:///pieces"),
        face_export._make_part_merger("file:///pieces", "file:///faces"),
    ]
    program = "import pickle, sys; sys.modules['addrforge'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", program], input=cloudpickle.dumps(functions), check=True
    )


def test_plan_size_estimate_stays_bounded_across_iterations(spark):
    terminal_nodes = graph.find_terminal_nodes(
        spark.range(200).selectExpr("id AS node", "nullif(id - 1, -1) AS next")
    )
    assert (
        terminal_nodes._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 2**30
    )
