"""Correlation clustering of a graph with signed edge weights.

The objective is to maximize the sum of edge weights within clusters; see Bansal, Blum and Chawla, *Correlation
Clustering* (2004). Extending a cluster beyond a connected component of the positive edges never improves it, so
components are solved independently: by exact search if they are tiny, by local search if they fit in one task, and
otherwise by the same local search implemented as iterative joins.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from gridmill.analysis.components import connected_components
from gridmill.operators.blocks import hash_salt, salted_join
from gridmill.workspace import materialize, materialize_and_count

# Components with up to this many nodes are clustered optimally.
MAX_EXACT_SEARCH_NODES = 10

Graph = dict[str, dict[str, int]]


def correlation_clusters(edges: DataFrame, max_task_edges: int = 100_000) -> DataFrame:
    """Assign each ``node`` to a ``group``, given edges with string endpoints ``a``, ``b`` and an integer ``weight``.

    Each pair must appear once, and ``edges`` is scanned several times. Each group is connected by positive edges and
    identified by its minimum node. Components larger than ``MAX_EXACT_SEARCH_NODES`` are locally optimal: no single
    node move or merge of two groups improves them. No task receives more than ``max_task_edges`` edges of a component.
    """
    if max_task_edges < MAX_EXACT_SEARCH_NODES * (MAX_EXACT_SEARCH_NODES - 1) // 2:
        raise ValueError(
            f"max_task_edges must let a task hold all pairs of {MAX_EXACT_SEARCH_NODES} nodes"
        )
    nodes = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    components = _group_by_component(nodes, edges)
    internal_edges = materialize(
        _with_groups(edges, components).filter("group_a = group_b").drop("group_b")
    )
    size_flags = internal_edges.groupBy("group_a").agg(
        (count("*") > max_task_edges).alias("is_large")
    )
    flagged = salted_join(internal_edges, size_flags, ["group_a"], hash_salt("a", "b"))
    flagged, n_large = materialize_and_count(flagged, col("is_large"))

    groups = (
        flagged.filter("NOT is_large")
        .groupBy("group_a")
        .applyInArrow(_cluster_locally, "node string, group string")
    )
    if n_large:
        groups = groups.unionByName(
            _distributed_local_search(
                flagged.filter("is_large").select("a", "b", "weight")
            )
        )
    return nodes.join(groups, "node", "left").selectExpr(
        "node", "ifnull(group, node) AS group"
    )


def _group_by_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    roots = connected_components(edges.filter("weight > 0").select("a", "b"))
    return materialize(
        nodes.join(roots, "node", "left").selectExpr(
            "node", "ifnull(root, node) AS group"
        )
    )


def _with_groups(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``group_a`` and ``group_b``, salting by the opposite endpoint to avoid skew on high-degree nodes."""
    for endpoint, opposite in ("ab", "ba"):
        lookup = groups.selectExpr(f"node AS {endpoint}", f"group AS group_{endpoint}")
        edges = salted_join(edges, lookup, [endpoint], hash_salt(opposite))
    return edges


def _distributed_local_search(edges: DataFrame) -> DataFrame:
    """Move nodes, merging groups when no move helps. Each iteration increases the objective, so this terminates."""
    edges = edges.unionByName(edges.selectExpr("b AS a", "a AS b", "weight"))
    groups = materialize(edges.selectExpr("a AS node", "a AS group").distinct())
    iteration, groups_connected = 0, True
    while True:
        iteration += 1
        labelled_edges = materialize(_with_groups(edges, groups))
        moves, n_moves = _select_independent_moves(labelled_edges, iteration)
        join_key = "node"
        if not n_moves:
            group_edges = (
                labelled_edges.filter("group_a != group_b")
                .groupBy("group_a", "group_b")
                .sum("weight")
            )
            group_edges = group_edges.toDF("a", "b", "weight").selectExpr(
                "*", "a AS group_a", "b AS group_b"
            )
            (moves, n_moves), join_key = (
                _select_independent_moves(group_edges, iteration),
                "group",
            )
        if n_moves:
            moved = salted_join(
                groups,
                moves.toDF(join_key, "target"),
                [join_key],
                hash_salt("node"),
                "left",
            )
            groups = materialize(
                moved.selectExpr("node", "ifnull(target, group) AS group")
            )
            groups_connected = False
        elif groups_connected:
            return groups
        else:
            groups = _group_by_component(
                groups.select("node"), labelled_edges.filter("group_a = group_b")
            )
            groups_connected = True


def _select_independent_moves(
    edges: DataFrame, iteration: int
) -> tuple[DataFrame, int]:
    """Return non-conflicting (node, best target group) moves and the number proposed before resolving conflicts.

    When neighbouring nodes both propose a move, the lower-priority move is dropped so that gains are additive.
    """
    group_weights = edges.groupBy("a", "group_a", "group_b").agg(
        F.sum("weight").alias("pull")
    )
    node_scores = group_weights.groupBy("a").agg(
        expr("sum(if(group_a = group_b, pull, 0)) AS held"),
        expr(
            "max(if(group_a != group_b AND pull > 0, struct(pull, group_b), NULL)) AS best"
        ),
    )
    proposals = node_scores.selectExpr(
        "a",
        f"ifnull(best.group_b, sha2(concat('{iteration} ', a), 256)) AS target",
        f"struct(ifnull(best.pull, 0) - held AS gain, xxhash64(a, {iteration}) AS lot, a AS node) AS priority",
    )
    proposals, n_proposals = materialize_and_count(
        proposals.filter("priority.gain > 0"), lit(True)
    )
    if not n_proposals:
        return proposals, 0
    messages = salted_join(edges.select("a", "b"), proposals, ["a"], hash_salt("b"))
    neighbour_max = messages.groupBy(col("b").alias("a")).agg(
        F.max("priority").alias("rival")
    )
    return (
        proposals.join(neighbour_max, "a", "left")
        .filter("rival IS NULL OR priority > rival")
        .select("a", "target"),
        n_proposals,
    )


def _cluster_locally(edges: pa.Table) -> pa.Table:
    graph = defaultdict(dict)
    for a, b, weight in sorted(
        zip(*(edges[name].to_pylist() for name in ("a", "b", "weight")))
    ):
        graph[a][b] = graph[b][a] = weight
    groups = map(
        sorted,
        (
            _exact_search(graph)
            if len(graph) <= MAX_EXACT_SEARCH_NODES
            else _local_search(graph)
        ),
    )
    return pa.Table.from_pylist(
        [{"node": node, "group": group[0]} for group in groups for node in group]
    )


def _exact_search(graph: Graph) -> Iterable[Iterable[str]]:
    """Find the optimal clustering by enumerating the first node's possible groups and recursing on the rest.

    Ties are broken in favour of more groups, which keeps each group connected by positive edges.
    """

    @cache
    def solve(nodes: tuple[str, ...]) -> tuple[int, int, tuple]:
        if not nodes:
            return 0, 0, ()
        splits = [(0, nodes[:1], ())]
        for node in nodes[1:]:
            weights = Counter(graph[node])
            extended = [
                (score + sum(weights[member] for member in group), (*group, node), rest)
                for score, group, rest in splits
            ]
            splits = extended + [
                (score, group, (*rest, node)) for score, group, rest in splits
            ]
        candidates = ((score, group, *solve(rest)) for score, group, rest in splits)
        return max(
            (score + rest_score, n_groups + 1, (group, *groups))
            for score, group, rest_score, n_groups, groups in candidates
        )

    return solve(tuple(graph))[2]


def _local_search(graph: Graph) -> Iterable[Iterable[str]]:
    """Greedily move single nodes and whole groups, visiting nodes in descending order of maximum edge weight."""
    nodes = sorted(graph, key=lambda node: -max(graph[node].values()))
    groups, has_moved = [{node} for node in nodes], True
    while has_moved:
        node_to_group = {
            node: group_id for group_id, group in enumerate(groups) for node in group
        }
        has_moved = any(
            [_move_to_best_group(graph, node_to_group, {node}) for node in nodes]
        )
        has_moved = has_moved or any(
            [_move_to_best_group(graph, node_to_group, group) for group in groups]
        )
        groups = _split_into_components(graph, node_to_group)
    return groups


def _move_to_best_group(
    graph: Graph, node_to_group: dict[str, object], nodes: set[str]
) -> bool:
    """Move ``nodes``, all from one group, to the existing or new group with the highest total edge weight to them.

    Update ``node_to_group`` in place and return whether it changed.
    """
    group_weights = Counter({object(): 0})
    for node in sorted(nodes):
        for neighbour, weight in graph[node].items():
            group_weights[node_to_group[neighbour]] += (
                0 if neighbour in nodes else weight
            )
    target = max(group_weights, key=group_weights.get)
    is_improvement = group_weights[target] > group_weights[node_to_group[min(nodes)]]
    if is_improvement:
        node_to_group.update(dict.fromkeys(nodes, target))
    return is_improvement


def _split_into_components(
    graph: Graph, node_to_group: dict[str, object]
) -> list[set[str]]:
    components, visited = [], set()
    for start in graph:
        component, frontier = set(), {start} - visited
        while frontier:
            component |= frontier
            neighbours = (
                other
                for node in frontier
                for other, weight in graph[node].items()
                if weight > 0
            )
            frontier = {
                other
                for other in neighbours
                if node_to_group[other] == node_to_group[start]
            } - component
        visited |= component
        components += [component] if component else []
    return components
