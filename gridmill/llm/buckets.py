"""Cluster near duplicates from hash buckets without enumerating the candidate pairs in each bucket.

Similar items collide in many buckets. Buckets with the same representative (*pivot*) are therefore merged into
one *neighbourhood*, so that each item is shuffled to a few tasks instead of one per bucket. Tasks compare blocks
of a neighbourhood with matrix operations and emit only a spanning forest of the edges they find.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    first,
    lit,
    pmod,
    posexplode,
    shiftright,
    xxhash64,
)

from gridmill.analysis.components import connected_components
from gridmill.llm.skew import compute_group_stats, join_skewed_groups
from gridmill.workspace import materialize

_BITMAP_SIZE_WORDS = 1 << 21


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct_items(items: DataFrame, *shared_cols: str) -> DataFrame:
    """Deduplicate by ``fingerprint``, returning each group's size, minimum ``node`` and ``shared_cols``."""
    aggregates = (
        F.min("node").alias("node"),
        *(first(name).alias(name) for name in shared_cols),
    )
    return materialize(
        compute_group_stats(
            items.dropna(subset="fingerprint"), "fingerprint", *aggregates
        )
    )


def shared_buckets(items: DataFrame, *aggregates: Column) -> DataFrame:
    """Explode ``keys`` to one row per ``node`` and ``place``, adding bucket aggregates and dropping singletons."""
    entries = items.select(
        *items.drop("keys").columns, posexplode("keys").alias("place", "key")
    )
    return join_skewed_groups(
        entries,
        compute_group_stats(entries, "key", *aggregates),
        "key",
        "node",
        min_size=2,
    ).drop("group_size")


def bloom_filter_rows(df: DataFrame, nodes: DataFrame, how: str = "semi") -> DataFrame:
    """Keep rows whose ``node`` is in ``nodes``, plus some false positives; ``anti`` returns the complement.

    A fixed-size Bloom filter of the node hashes is broadcast to avoid shuffling ``df``. With very many nodes the
    filter saturates, which only makes it stop pruning rows.
    """
    node_hash = xxhash64("node")
    word = pmod(shiftright(node_hash, 6), lit(_BITMAP_SIZE_WORDS))
    bit = pmod(node_hash, lit(64)).cast("int")
    set_bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit)).alias(
        "bits"
    )
    bitmap = nodes.groupBy(word.alias("word")).agg(set_bits)
    return df.join(
        broadcast(bitmap), (word == col("word")) & (bit_get("bits", bit) == 1), how
    )


def node_block_id(n_blocks: Column | str) -> Column:
    """Hash ``node`` into one of ``n_blocks`` blocks."""
    return pmod(xxhash64("node"), n_blocks)


def component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric boolean adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


class UnionFind:
    """Disjoint-set structure that tracks connected components as edges are added one node at a time."""

    def __init__(self, roots: np.ndarray):
        self.roots = roots

    def join(self, node: int, neighbours: np.ndarray) -> np.ndarray:
        """Union ``node`` with its ``neighbours`` and return one neighbour from each newly merged component."""
        disjoint = neighbours[self.roots[neighbours] != self.roots[node]]
        if not len(disjoint):
            return disjoint
        other_roots, first_indices = np.unique(self.roots[disjoint], return_index=True)
        merge_mask = np.zeros(len(self.roots), bool)
        merge_mask[other_roots] = merge_mask[self.roots[node]] = True
        self.roots[merge_mask[self.roots]] = min(other_roots[0], self.roots[node])
        return disjoint[first_indices]


def with_components(
    items: DataFrame, distinct: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add ``component_id``, the ``kept`` flag and the columns of ``distinct_items`` to ``items``.

    ``edges`` has two columns of node IDs from ``distinct``. An item with a null fingerprint forms its own component.
    """
    groups = distinct.join(connected_components(edges), "node", "left")
    groups = groups.withColumn("root", coalesce("root", "node")).drop("node")
    joined = join_skewed_groups(items, groups, "fingerprint", "node", "left")
    component_id = coalesce("root", "node")
    return joined.withColumns(
        {"component_id": component_id, "kept": col("node") == component_id}
    )
