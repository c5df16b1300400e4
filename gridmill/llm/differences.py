"""Link near-duplicates by comparing their differences from a pivot text instead of their full contents.

Let ``D`` be the symmetric difference between the shingle sets of a text and its group's pivot. Two texts then differ
in ``|D1| + |D2| - 2 * overlap`` shingles, where ``overlap`` is the intersection size of ``D1`` and ``D2``. Define each
text's *excess* as ``(100 + p) * |D| - (100 - p) * size``. Their Jaccard similarity is at least ``p`` percent iff

    2 * (100 + p) * overlap >= excess1 + excess2

A task therefore does not need the texts and can hold many thousands of members, which it joins on their shared
differences. Cross-block comparisons are only needed when a group exceeds one block, and only for members that are
still not connected to the pivot after the within-block pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)

from gridmill.llm.buckets import UnionFind
from gridmill.llm.skew import compute_group_stats, join_skewed_groups
from gridmill.llm.words import lengths_to_offsets, ranges
from gridmill.workspace import materialize, materialize_and_count

# Each member counts as at least this many differences, which bounds the number of members per block.
_MIN_CAPACITY = 64
# Differences present in at least 1 / _DENSE_THRESHOLD of members use a dense matrix; rarer ones use an inverted index.
_DENSE_THRESHOLD = 16
_MAX_CELLS_PER_BATCH = 1 << 22


def links_by_differences(
    members_df: DataFrame, threshold_pct: int, block_size: int
) -> DataFrame:
    """Return ``node``/``partner`` edges that, with the known roots, give the same components as all similar pairs.

    ``members_df`` has a ``pivot``, a ``node``, its ``size``, its ``differences`` from the pivot, and a ``root`` that it
    is known to be connected to. Each block holds about ``block_size`` differences.
    """
    total_capacity = F.sum(greatest(size("differences"), lit(_MIN_CAPACITY)))
    n_blocks = least(ceil(total_capacity / block_size), count("*"))
    group_stats_df = compute_group_stats(
        members_df,
        "pivot",
        n_blocks.alias("blocks"),
        expr("bool_or(root != pivot) AS unsettled"),
    )
    # Spread members with the same root across blocks, so that an edge found in any of those blocks connects them all.
    blocked_df = (
        join_skewed_groups(members_df, group_stats_df, "pivot", "node")
        .filter("unsettled")
        .drop("group_size", "unsettled")
    )
    blocked_df = materialize(
        blocked_df.withColumn("block", pmod(xxhash64("node", "root"), "blocks"))
    )

    is_unresolved = expr("blocks > 1 AND root != pivot AND partner IS NULL")
    diagonal_tiles_df = blocked_df.withColumns(
        {"part": col("block"), "seeks": expr("root != pivot")}
    )
    within_block_df, n_unresolved = materialize_and_count(
        _link_tiles(diagonal_tiles_df, threshold_pct), is_unresolved
    )
    edges_df = within_block_df.dropna(subset="partner").select("node", "partner")
    if not n_unresolved:
        return edges_df

    blocked_df = blocked_df.withColumnRenamed("root", "known").join(
        within_block_df.filter("partner IS NULL").select("pivot", "node", "root"),
        ["pivot", "node"],
    )
    resolved_roots_df = blocked_df.filter("root = pivot AND known != pivot").select(
        "pivot", "known"
    )
    unresolved_df = materialize(
        blocked_df.filter("blocks > 1 AND root != pivot").join(
            resolved_roots_df, ["pivot", "known"], "anti"
        )
    )
    probe_stats_df = compute_group_stats(
        unresolved_df, "pivot", n_blocks.alias("parts")
    )
    probes_df = join_skewed_groups(
        unresolved_df, probe_stats_df, "pivot", "node"
    ).withColumns({"part": pmod(xxhash64("node"), "parts"), "seeks": lit(True)})
    candidate_stats_df = compute_group_stats(blocked_df, "pivot").join(
        probe_stats_df.drop("group_size"), "pivot"
    )
    candidates_df = join_skewed_groups(
        blocked_df, candidate_stats_df, "pivot", "node"
    ).withColumn("seeks", lit(False))
    tiles_df = probes_df.withColumn(
        "block", explode(expr("sequence(0, blocks - 1)"))
    ).unionByName(
        candidates_df.withColumn("part", explode(expr("sequence(0, parts - 1)")))
    )
    return edges_df.union(
        _link_tiles(tiles_df, threshold_pct)
        .dropna(subset="partner")
        .select("node", "partner")
    )


def intersection_sizes(
    sets: pa.ListArray, probe_rows: np.ndarray
) -> Iterator[np.ndarray]:
    """For each index in ``probe_rows``, yield that set's intersection size with every other set in ``sets``."""
    elements = sets.flatten().dictionary_encode().indices.to_numpy()
    set_ids = sets.value_parent_indices().to_numpy()
    frequencies = np.bincount(elements)
    is_dense = frequencies >= max(len(sets) / _DENSE_THRESHOLD, 2)
    dense = np.zeros((len(sets), np.count_nonzero(is_dense)), np.float32)
    mask = is_dense[elements]
    dense[set_ids[mask], (np.cumsum(is_dense) - 1)[elements[mask]]] = 1

    mask = ~mask & (frequencies[elements] > 1)
    elements, set_ids = elements[mask], set_ids[mask]
    postings = set_ids[np.argsort(elements, kind="stable")]
    posting_offsets = lengths_to_offsets(
        np.bincount(elements, minlength=len(frequencies))
    )
    set_offsets = lengths_to_offsets(np.bincount(set_ids, minlength=len(sets)))

    batch_size = max(_MAX_CELLS_PER_BATCH // len(sets), 1)
    for batch in np.split(probe_rows, range(batch_size, len(probe_rows), batch_size)):
        for row, dense_overlap in zip(batch, dense[batch] @ dense.T):
            row_elements = elements[set_offsets[row] : set_offsets[row + 1]]
            yield dense_overlap + np.bincount(
                postings[
                    ranges(posting_offsets[row_elements], frequencies[row_elements])
                ],
                minlength=len(sets),
            )


def _link_tiles(tiles_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Compare each probe row (``seeks`` is true) with all other members of its tile.

    Returns one row per member with its updated ``root``, plus one row with a ``partner`` for each edge that merged
    two components.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("node", "ascending"), ("seeks", "ascending")])
        differences = tile["differences"].combine_chunks()
        roots = tile["root"].to_numpy()
        lengths = differences.value_lengths().to_numpy().astype(np.int64)
        excess = (100 + threshold_pct) * lengths - (100 - threshold_pct) * tile[
            "size"
        ].to_numpy()
        # Give the pivot's component the lowest index so that the pivot remains its root after merges.
        encoded_roots = pa.array(
            np.append(tile["pivot"][0].as_py(), roots)
        ).dictionary_encode()
        union_find = UnionFind(encoded_roots.indices.to_numpy().copy())

        probe_rows = np.flatnonzero(tile["seeks"].to_numpy())
        pairs = []
        for row, overlap in zip(
            probe_rows, intersection_sizes(differences, probe_rows)
        ):
            matches = np.flatnonzero(
                2 * (100 + threshold_pct) * overlap >= excess[row] + excess
            )
            pairs += [
                (match_idx - 1, row)
                for match_idx in union_find.join(row + 1, matches + 1)
            ]
        node_rows, partner_rows = np.array(pairs, np.int64).reshape(-1, 2).T
        members = tile.select(["pivot", "blocks", "node"])
        members = members.append_column(
            "root", encoded_roots.dictionary.take(union_find.roots[1:])
        )
        edges = members.take(node_rows).append_column(
            "partner", tile["node"].take(partner_rows)
        )
        return pa.concat_tables(
            [members.append_column("partner", pa.nulls(len(tile), pa.int64())), edges]
        )

    schema = "pivot long, blocks long, node long, root long, partner long"
    columns = (
        "pivot",
        "blocks",
        "block",
        "part",
        "seeks",
        "node",
        "size",
        "root",
        "differences",
    )
    return (
        tiles_df.select(*columns)
        .groupBy("pivot", "block", "part")
        .applyInArrow(link_tile, schema)
    )
