"""Find near-duplicate vectors with cross-polytope LSH and verify every candidate pair.

Each hash rotates a vector with three rounds of random sign flips and a fast Hadamard transform, then returns the
nearest signed axis. A table's bucket key combines several hashes, and each vector also probes the next closest
buckets (multi-probe LSH). See Andoni et al., *Practical and Optimal LSH for Angular Distance* (2015).

Identical vectors are hashed and compared once. Large candidate groups are split into blocks and each block pair
is one unit of work, so group size is not capped and no task holds more than two blocks. Vectors within half the
threshold angle of their group's centroid form a *core*. By the triangle inequality they are all linked, so links
within a large group of near-duplicates are counted without pairwise comparisons.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    sha2,
    sort_array,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from gridmill.functions.arrays import bind
from gridmill.llm.buckets import (
    UnionFind,
    node_block_id,
    distinct_items,
    mix_bits,
    shared_buckets,
    with_components,
)
from gridmill.llm.skew import compute_group_stats, join_skewed_groups
from gridmill.workspace import materialize

_ROTATION_ROUNDS = 3
# Pad shorter vectors to this dimension so that the rotations mix well.
_MIN_DIMENSIONS = 64
_COMPONENTS_PER_BATCH = 1 << 16
_BLOCK_COMPONENTS = 1 << 20
_PAIRS_PER_BATCH = 1 << 20
_MIN_CORE_SIZE = 32
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CrossPolytopeSettings:
    """LSH settings. Vectors are linked if they share a probed bucket and their similarity is at least ``cosine``.

    With the defaults, the false negative rate at similarity 0.98 is about 2 in 100,000 in 64 dimensions and about
    1 in 700 in 1024. A lower ``cosine`` needs more ``tables`` or fewer ``hashes_per_table``. A block holds
    ``block_vectors`` vectors, or fewer in high dimensions. Block size does not affect the results.
    """

    cosine: float = 0.98
    tables: int = 8
    hashes_per_table: int = 4
    probes: int = 3
    block_vectors: int = 8192
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.tables, self.hashes_per_table, self.block_vectors) < 1
            or not 0 < self.cosine <= 1
        ):
            raise ValueError(
                "cosine must lie above 0 and at most at 1, and all sizes must be positive"
            )
        if not 0 < self.probes <= _MIN_DIMENSIONS:
            raise ValueError(f"probes must lie between 1 and {_MIN_DIMENSIONS}")


def find_near_duplicate_vectors(
    vectors: DataFrame, settings: CrossPolytopeSettings = CrossPolytopeSettings()
) -> DataFrame:
    """Cluster near-duplicate embeddings and return ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    The input needs ``vec_id``, ``embedding`` and ``label`` columns. Only vectors with the same label and dimension
    are compared, in double precision. ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    minimum ``vec_id`` in the connected component, and ``kept`` marks the vector with that ID.

    A vector has no links if it or its label is null, if it is empty or all zeros, or if it contains a null or
    non-finite value. Rows are deduplicated by ``vec_id``, keeping the maximum by label and embedding, and rows with
    a null ``vec_id`` are dropped. The similarity threshold is inclusive. Vectors are never truncated.
    Empty input returns no rows.
    """
    row = struct(
        col("label").cast("string").alias("label"), col("embedding").alias("vector")
    )
    grouped_by_id = vectors.filter(col("vec_id").isNotNull()).groupBy(
        col("vec_id").cast("long").alias("node")
    )
    is_valid = expr(
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    fingerprint = unhex(sha2(concat(col("vector").cast("string"), "label"), 256))
    items = grouped_by_id.agg(F.max(row).alias("row")).select("node", "row.*")
    items = materialize(items.withColumn("fingerprint", when(is_valid, fingerprint)))
    distinct = distinct_items(items)

    unique_vectors = items.drop("fingerprint").join(
        distinct.selectExpr("node", "group_size AS copies"), "node"
    )
    bucket_entries = shared_buckets(
        materialize(_compute_bucket_keys(unique_vectors, settings)),
        F.min("node").alias("pivot"),
    )
    members = materialize(bucket_entries.select("pivot", "node").distinct())
    candidates = materialize(_assign_cores(members, unique_vectors, settings))
    links = materialize(
        _verify_candidates(members, candidates, settings).unionByName(
            _link_within_cores(candidates)
        )
    )

    link_counts = distinct.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    components = with_components(
        items.select("node", "fingerprint"), link_counts, links.select("node", "root")
    )
    n_links = "ifnull(links, 0) + ifnull(group_size - 1, 0) AS n_links"
    return components.selectExpr("node AS vec_id", n_links, "component_id", "kept")


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(n log n). Length n must be a power of two."""
    size = len(columns)
    result = columns / np.sqrt(len(columns))
    for level in range(size.bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        result = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return result.reshape(columns.shape)


def compute_probe_keys(
    unit_vectors: np.ndarray, settings: CrossPolytopeSettings
) -> np.ndarray:
    """Return the ``probes`` most likely bucket keys per hash table for each L2-normalized row."""
    padded_dim = max(1 << (unit_vectors.shape[1] - 1).bit_length(), _MIN_DIMENSIONS)
    columns = np.pad(unit_vectors.T, ((0, padded_dim - unit_vectors.shape[1]), (0, 0)))
    shape = (
        settings.tables,
        settings.hashes_per_table,
        _ROTATION_ROUNDS,
        padded_dim,
        1,
    )
    all_signs = np.random.RandomState(settings.seed).choice([-1.0, 1.0], shape)

    keys_per_table = []
    for table_idx, table_signs in enumerate(all_signs):
        keys = np.full((len(unit_vectors), 1), table_idx + 1, np.uint64)
        costs = np.zeros((len(unit_vectors), 1))
        for hash_signs in table_signs:
            rotated = columns
            for signs in hash_signs:
                rotated = hadamard_transform(rotated * signs)
            vertices, gaps = _find_nearest_vertices(rotated.T, settings.probes)
            keys = (mix_bits(keys)[:, :, None] + vertices[:, None, :]).reshape(
                len(unit_vectors), -1
            )
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(
                len(unit_vectors), -1
            )
            best = np.argsort(costs, axis=1, kind="stable")[:, : settings.probes]
            keys = np.take_along_axis(keys, best, 1)
            costs = np.take_along_axis(costs, best, 1)
        keys_per_table.append(keys)
    return np.hstack(keys_per_table).view(np.int64)


def _find_nearest_vertices(
    rotated: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``k`` nearest signed axes and their gaps to the row's largest absolute coordinate."""
    axes = np.argpartition(-np.abs(rotated), k - 1, axis=1)[:, :k]
    values = np.take_along_axis(rotated, axes, 1)
    return (2 * axes + (values < 0)).astype(np.uint64), np.abs(values).max(
        axis=1, keepdims=True
    ) - np.abs(values)


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two to avoid norm overflow or underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_bucket_keys(
    unique_vectors: DataFrame, settings: CrossPolytopeSettings
) -> DataFrame:
    """Compute the LSH bucket ``keys`` for each ``node``, namespaced by label and vector length."""
    n_keys = settings.tables * settings.probes

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                length_group = batch.filter(lengths == length)
                chunk_size = max(_COMPONENTS_PER_BATCH // length, 1)
                for start in range(0, len(length_group), chunk_size):
                    chunk = length_group.slice(start, chunk_size)
                    matrix = _to_scaled_matrix(chunk["vector"])
                    keys = compute_probe_keys(
                        matrix / np.linalg.norm(matrix, axis=1, keepdims=True), settings
                    )
                    keys = pa.ListArray.from_arrays(
                        np.arange(len(chunk) + 1) * n_keys, keys.ravel()
                    )
                    yield chunk.drop_columns("vector").append_column("keys", keys)

    rows = unique_vectors.select(
        "node", "label", F.size("vector").alias("length"), "vector"
    )
    hashed = rows.mapInArrow(
        hash_vectors, "node long, label string, length int, keys array<long>"
    )
    return hashed.selectExpr(
        "node", "transform(keys, key -> xxhash64(label, length, key)) AS keys"
    )


def _assign_cores(
    members: DataFrame, unique_vectors: DataFrame, settings: CrossPolytopeSettings
) -> DataFrame:
    """Return the candidate vectors with their ``pivots``, their minimum pivot as ``home``, and an ``in_core`` flag.

    The centroid of a ``home`` group's core is the mean direction of the group's vectors that are linked to its pivot.
    """
    pivots = members.groupBy("node").agg(
        collect_list("pivot").alias("pivots"), F.min("pivot").alias("home")
    )
    candidates = materialize(unique_vectors.join(pivots, "node"))
    group_stats = compute_group_stats(candidates, "home")
    pivot_vectors = unique_vectors.select(
        col("node").alias("home"),
        col("label").alias("kind"),
        _l2_normalize("vector").alias("axis"),
    )
    unit_vector, axis = col("unit"), col("axis")
    similarity = when(col("label") == col("kind"), _dot(unit_vector, axis))

    def join_group_axes(axes: DataFrame, how: str) -> DataFrame:
        joined = join_skewed_groups(
            candidates,
            group_stats.join(axes, "home"),
            "home",
            "node",
            how,
            _MIN_CORE_SIZE,
        )
        return joined.withColumn(
            "unit", when(axis.isNotNull(), _l2_normalize("vector"))
        )

    pivot_matches = join_group_axes(pivot_vectors, "inner").filter(
        similarity >= settings.cosine
    )
    sums = (
        pivot_matches.select("home", "kind", posexplode(unit_vector))
        .groupBy("home", "kind", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    mean = sort_array(collect_list(struct("pos", "sum")))["sum"].alias("mean")
    centroids = (
        sums.groupBy("home", "kind")
        .agg(mean)
        .select("home", "kind", _l2_normalize("mean").alias("axis"))
    )
    in_core = similarity.between(
        math.cos(math.acos(settings.cosine) / 2) + _FLOAT_TOLERANCE,
        1 + _FLOAT_TOLERANCE,
    )
    return join_group_axes(centroids, "left").select(
        *candidates.columns, coalesce(in_core, lit(False)).alias("in_core")
    )


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def _l2_normalize(vector_col: str) -> Column:
    """Scale a vector to unit length. Elements are null if the squared norm is too small for double precision."""
    squared_norm = _dot(col(vector_col), col(vector_col))
    return bind(
        squared_norm,
        lambda sq_norm: transform(
            vector_col, lambda x: when(sq_norm > 1e-290, x / sqrt(sq_norm))
        ),
    )


def _link_within_cores(candidates: DataFrame) -> DataFrame:
    core_members = candidates.filter("in_core").select("node", "copies", "home")
    core_stats = compute_group_stats(
        core_members,
        "home",
        F.sum("copies").alias("weight"),
        F.min("node").alias("root"),
    )
    return join_skewed_groups(core_members, core_stats, "home", "node").selectExpr(
        "node", "weight - copies AS links", "root"
    )


def _verify_candidates(
    members: DataFrame, candidates: DataFrame, settings: CrossPolytopeSettings
) -> DataFrame:
    """Return, per ``node`` and block pair, the number of ``links`` outside the node's core and a union-find ``root``.

    A pair that appears in several candidate groups is counted only under its minimum shared pivot. Vectors with the
    same ``home`` therefore form a ``family`` whose pairs are skipped in every other group. In the ``home`` group
    itself, the core forms the family.
    """

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        # Vectors of different lengths only share a group after a hash collision.
        lengths = block_pair["length"].to_numpy()
        return pa.concat_tables(
            _count_links(block_pair.filter(lengths == n), settings.cosine)
            for n in np.unique(lengths)
        )

    def with_family(df: DataFrame) -> DataFrame:
        family = expr("if(home < pivot OR in_core, home, NULL)")
        return df.join(candidates, "node").withColumns(
            {"family": family, "length": F.size("vector")}
        )

    # Assign each group's largest family to the last blocks, which need not be compared with each other.
    families = with_family(members).groupBy("pivot", "family")
    family_sizes = families.agg(count("*").alias("n"), F.max("length").alias("length"))
    main_family = F.max(when(isnotnull("family"), struct("n", "family")))
    main_size = coalesce(main_family["n"], lit(0))
    block_size = least(
        lit(settings.block_vectors), ceil(_BLOCK_COMPONENTS / F.max("length"))
    )
    groups = family_sizes.groupBy("pivot").agg(
        F.sum("n").alias("group_size"),
        main_family["family"].alias("main"),
        ceil(main_size / block_size).alias("main_blocks"),
        ceil((F.sum("n") - main_size) / block_size).alias("loose_blocks"),
    )
    in_main = col("family") == col("main")
    n_other_blocks = col("loose_blocks")
    n_paired_blocks = when(in_main, n_other_blocks).otherwise(
        n_other_blocks + col("main_blocks")
    )
    block_pairs = (
        with_family(
            join_skewed_groups(members, groups, "pivot", "node").filter(
                n_other_blocks > 0
            )
        )
        .withColumn(
            "block",
            when(in_main, n_other_blocks + node_block_id("main_blocks")).otherwise(
                node_block_id(n_other_blocks)
            ),
        )
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .selectExpr(
            *("pivot", "least(block, other) AS low", "greatest(block, other) AS high"),
            *("block", "node", "label", "length", "vector", "copies", "family"),
            "filter(pivots, other_pivot -> other_pivot < pivot) AS earlier",
        )
    )
    return block_pairs.groupBy("pivot", "low", "high").applyInArrow(
        compare_blocks, "node long, links long, root long"
    )


def _count_links(block_pair: pa.Table, threshold: float) -> pa.Table:
    """Count links between the ``low`` and ``high`` blocks of equal-length vectors, comparing pairs in batches."""
    rows = (
        block_pair.sort_by([("block", "ascending"), ("node", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    blocks = rows["block"].to_numpy()
    copies = rows["copies"].to_numpy()
    matrix = _to_scaled_matrix(rows["vector"])
    sq_norms = np.einsum("ij,ij->i", matrix, matrix)
    labels = rows["label"].dictionary_encode().indices.to_numpy()
    indices = np.arange(len(rows))
    earlier_pivots = _to_padded_matrix(rows["earlier"])
    families = rows["family"].dictionary_encode().indices.fill_null(-1).to_numpy()
    families = np.where(families < 0, -1 - indices, families)

    n_low = np.count_nonzero(blocks == rows["low"][0].as_py())
    high_start = np.count_nonzero(blocks < rows["high"][0].as_py())
    links = np.zeros(len(rows), np.int64)
    union_find = UnionFind(indices.copy())
    batch_size = max(_PAIRS_PER_BATCH // len(rows), 1)
    for start in range(0, n_low, batch_size):
        left = slice(start, min(start + batch_size, n_low))
        right = slice(max(start, high_start), None)
        linked = (
            matrix[left]
            @ matrix[right].T
            / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
            >= threshold
        )
        linked &= (indices[left, None] < indices[right]) & (
            labels[left, None] == labels[right]
        )
        linked &= (families[left, None] != families[right]) & ~_compute_overlap_mask(
            earlier_pivots, left, right
        )
        links[left] += linked @ copies[right]
        links[right] += copies[left] @ linked
        for row in np.flatnonzero(linked.any(axis=1)):
            union_find.join(start + row, indices[right][linked[row]])
    return pa.table(
        {
            "node": rows["node"],
            "links": links,
            "root": rows["node"].take(union_find.roots),
        }
    ).filter(links > 0)


def _to_padded_matrix(lists: pa.ListArray) -> np.ndarray:
    """Dictionary-encode the list elements, starting at 1, and return one zero-padded row per list."""
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max()), np.intp)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        lists.flatten().dictionary_encode().indices.to_numpy() + 1
    )
    return matrix


def _compute_overlap_mask(matrix: np.ndarray, left: slice, right: slice) -> np.ndarray:
    """Return a mask of the (``left``, ``right``) row pairs of a ``_to_padded_matrix`` result that share an element."""
    membership = np.zeros((matrix.max(initial=0) + 1, left.stop - left.start), bool)
    membership[matrix[left], np.arange(membership.shape[1])[:, None]] = True
    membership[0] = False
    return membership[matrix[right]].any(axis=1).T
