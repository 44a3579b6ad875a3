"""Test connected components and nearest sources against a breadth-first search in Python."""

from collections import defaultdict
from itertools import pairwise
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest

from rollcall import workspace
from rollcall.operators import graph
from rollcall.plans import identity
from tests.compare import row_multiset


def search(edges, sources):
    """Map each reachable node to (distance, nearest source), breaking ties by smallest source."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited, frontier, distance = {}, {source: source for source in sources}, 0
    while frontier:
        visited |= {node: (distance, source) for node, source in frontier.items()}
        candidates = [
            (s, n)
            for node, s in frontier.items()
            for n in neighbours[node] - visited.keys()
        ]
        frontier = {node: source for source, node in sorted(candidates, reverse=True)}
        distance += 1
    return visited


def make_edges_df(spark, edges):
    schema = pa.schema({"a": pa.int64(), "b": pa.int64()})
    return spark.createDataFrame(
        pa.Table.from_pylist([{"a": a, "b": b} for a, b in edges], schema)
    )


def assert_components(spark, edges):
    nodes = {node for edge in edges for node in edge}
    roots = {node: min(search(edges, [node])) for node in nodes}
    expected = {(node, root): 1 for node, root in roots.items() if node != root}
    assert (
        row_multiset(graph.connected_components(make_edges_df(spark, edges)))
        == expected
    )


def assert_nearest_sources(spark, edges, sources):
    sources_df = spark.createDataFrame(
        pa.table({"node": pa.array(sources, pa.int64())})
    )
    expected = {(node, *nearest): 1 for node, nearest in search(edges, sources).items()}
    assert (
        row_multiset(graph.nearest_sources(make_edges_df(spark, edges), sources_df))
        == expected
    )


@pytest.fixture(scope="module")
def tangle():
    """Return the edges and sources of a mixed-topology graph with shuffled node IDs.

    The graph contains a chain, two cycles, a cycle with a tail, a star and random edges.
    """
    rng = Random(5)
    edges = [
        *pairwise(range(21)),
        *pairwise([*range(30, 37), 30]),
        *pairwise([*range(40, 48), 40]),
    ]
    edges += [*pairwise([*range(50, 62), 54]), *((70, leaf) for leaf in range(71, 110))]
    edges += {tuple(sorted(rng.sample(range(105, 160), 2))) for _ in range(70)}
    node_ids = rng.sample(range(1000), 200)
    sources = [node_ids[node] for node in (0, 20, 40, 50, 71, 72, 130, 199)]
    return [(node_ids[a], node_ids[b]) for a, b in edges], sources


def test_connected_components_on_mixed_topology(spark, tangle):
    edges, _ = tangle
    assert_components(spark, [*edges, *edges[:5], (5000, 5000)])


def test_nearest_sources_on_mixed_topology(spark, tangle):
    assert_nearest_sources(spark, *tangle)


def test_graphs_without_edges_or_sources(spark):
    assert_components(spark, [])
    assert_nearest_sources(spark, [], [1])
    assert_nearest_sources(spark, [(1, 2)], [])


def test_long_chain_converges_in_few_iterations(spark):
    nodes = Random(2).sample(range(300), 300)
    with patch.object(
        graph, "materialize_measured", wraps=graph.materialize_measured
    ) as materialize_spy:
        assert_components(spark, list(pairwise(nodes)))
        assert_nearest_sources(spark, list(pairwise(nodes)), nodes[:1])
    assert materialize_spy.call_count < 30


@pytest.mark.parametrize(
    "job",
    [identity.linked_accounts, identity.identity_clusters, identity.similar_user_pairs],
)
def test_job_cleans_up_intermediate_data(spark, awkward_dir, tmp_path, job):
    with patch.object(workspace, "shared_root", return_value=str(tmp_path)):
        assert job(spark, awkward_dir).count()
    assert len(list(tmp_path.iterdir())) == 1
    assert not spark.catalog.listTables()
