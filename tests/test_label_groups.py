"""Tests for the correlation clustering used to group labels, checked against brute-force set partitioning."""

import random
from collections import Counter
from itertools import combinations
from zlib import crc32

import pytest

from gridmill.analysis.clustering import correlation_clusters
from tests.compare import collect_rows
from tests.expected import cells
from tests.expected.corpus import group_by

VOTE_COLUMNS = ("label_a", "label_b", "same_meaning")


def find_connected_components(nodes, weights):
    components = [{node} for node in nodes]
    for pair in combinations(sorted(nodes), 2):
        if weights[pair] > 0:
            to_merge = [component for component in components if component & set(pair)]
            components = [
                component for component in components if component not in to_merge
            ] + [set().union(*to_merge)]
    return components


def partitions(nodes):
    if not nodes:
        yield []
        return
    for partition in partitions(nodes[1:]):
        yield [nodes[:1], *partition]
        yield from (
            [*partition[:i], nodes[:1] + subset, *partition[i + 1 :]]
            for i, subset in enumerate(partition)
        )


def assert_locally_optimal(cluster_by_node, weights):
    """Assert that clusters are connected, optimal in small components, and not improved by a node move or a merge."""

    def score(*node_sets):
        return sum(
            weights[pair]
            for nodes in node_sets
            for pair in combinations(sorted(nodes), 2)
        )

    clusters = {
        cluster_id: set(members)
        for cluster_id, members in group_by(
            cluster_by_node, cluster_by_node.get
        ).items()
    }
    assert set(cluster_by_node) == {node for pair in weights for node in pair}
    assert all(
        cluster_id == min(cluster)
        and len(find_connected_components(cluster, weights)) == 1
        for cluster_id, cluster in clusters.items()
    )
    for component in find_connected_components(cluster_by_node, weights):
        component_clusters = [
            cluster for cluster in clusters.values() if cluster <= component
        ]
        if len(component) <= 8:
            assert score(*component_clusters) == max(
                score(*partition) for partition in partitions(sorted(component))
            )
        assert all(
            score(a | b) <= score(a, b) for a, b in combinations(component_clusters, 2)
        )
        moves = (
            (a, b, {node})
            for a in component_clusters
            for b in [*component_clusters, set()]
            if a is not b
            for node in a
        )
        assert all(score(a - moved, b | moved) <= score(a, b) for a, b, moved in moves)


@pytest.mark.parametrize(
    "sizes, max_task_edges",
    [([*range(2, 9)] * 8 + [10, 11, 25, 60], 10_000), ([5, 16], 45)],
)
def test_in_task_and_join_based_clustering_are_locally_optimal_on_random_graphs(
    spark, sizes, max_task_edges
):
    rng = random.Random(8)
    node_groups = [
        [f"{group_id}-{i:02}" for i in range(size)]
        for group_id, size in enumerate(sizes)
    ]
    pairs = [pair for nodes in node_groups for pair in combinations(nodes, 2)]
    weights = Counter(
        {pair: rng.randint(-4, 3) for pair in pairs if rng.random() < 0.6}
    )
    edges_df = spark.createDataFrame(
        [(*pair, weights[pair]) for pair in weights], "a string, b string, weight long"
    )

    assert_locally_optimal(
        dict(collect_rows(correlation_clusters(edges_df, max_task_edges))), weights
    )
