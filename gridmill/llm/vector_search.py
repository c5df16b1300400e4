"""Exact top-k search over fixed-point vectors, with coarse-to-fine pruning on segment statistics.

When two vectors are split into the same segments, their squared distance is at least the sum, over the segments, of
the length times the squared differences of the means and of the standard deviations; see Hwang, Han and Ahn, *A Fast
Nearest Neighbor Search Algorithm by Nonlinear Embedding* (2012). Since ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, this
also gives an upper bound on the inner product. Pairs are checked with 1, 4, 16, ... segments against the query's
current k-th best score, and the remaining candidates are scored exactly. Pruning is weak for vectors whose segments
all have similar statistics.

Both sides can be arbitrarily large, so neither is broadcast. They are hash-partitioned into blocks by id, which also
avoids skew from duplicate vectors, and each task searches one *tile*: a query block against a vector block. Vector
blocks are processed in waves of increasing size, each using the best scores so far as thresholds, so later tiles
prune more and emit very few rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from gridmill.functions.geometry import is_finite
from gridmill.llm.ranking import MAX_SCORE, TopKHeaps, merge_top_k
from gridmill.workspace import materialize

METRICS = ("inner_product", "euclidean")

_REFINEMENT_FACTOR = 4
_WAVE_GROWTH = 4
_TILES_PER_WAVE = 100_000
_ROW_COMPONENTS = 8

# Maximum vectors and components per chunk, so that the matrices being compared fit in the CPU cache.
_CHUNK_ROWS = 384
_CHUNK_COMPONENTS = 1 << 18

# Gathering a single pair costs about as much as computing this many pairs in a matrix product.
_GATHER_COST = 64
_FLOAT_TOLERANCE = 1e-9


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize a float vector to the integers ``floor(scale * x)``; non-finite components become null."""
    return transform(
        vector, lambda x: when(is_finite(x), floor(x.cast("double") * float(scale)))
    )


def find_top_k_vectors(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    metric: str = "inner_product",
    exclude_self: bool = False,
    block_components: int = 1 << 22,
) -> DataFrame:
    """Return each query's top ``k`` vectors (all, if fewer exist) as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and an integer ``embedding``; see ``quantize``. The score is the inner product,
    ranked descending, or the squared ``euclidean`` distance, ranked ascending. Ties go to the smaller ``vec_id``.
    ``exclude_self`` skips the vector with the query's own id. Each task holds two blocks of about
    ``block_components`` components each; the block size does not affect the result.

    Rows with a null id, a null vector or a null component are dropped. Rows are deduplicated by id, keeping the
    minimum vector. Vectors may have any length: shorter or empty ones are treated as zero-padded.
    Scores that overflow 64 bits saturate at plus or minus ``2**63 - 1``. If either input is empty, so is the result.
    """
    if k < 1 or block_components < 1 or metric not in METRICS:
        raise ValueError(
            f"k and block_components must be at least 1, and metric one of {METRICS}"
        )
    queries, n_query_blocks = _prepare_vectors(queries, block_components)
    vectors, n_vector_blocks = _prepare_vectors(vectors, block_components)
    first_wave_size = -(
        -vectors.sparkSession.sparkContext.defaultParallelism // n_query_blocks
    )
    n_vector_blocks = max(n_vector_blocks, first_wave_size)
    queries, vectors = _assign_blocks(queries, n_query_blocks), _assign_blocks(
        vectors, n_vector_blocks
    )
    search = partial(
        _search_tile, k=k, euclidean=metric == "euclidean", exclude_self=exclude_self
    )

    def search_wave(query_df: DataFrame, wave: range) -> DataFrame:
        return _tiles(query_df, n_query_blocks, vectors, wave).mapInArrow(
            search, "query_id long, vec_id long, score long"
        )

    first_wave, *later_waves = _plan_waves(
        n_vector_blocks, first_wave_size, max(_TILES_PER_WAVE // n_query_blocks, 1)
    )
    top_k = merge_top_k(
        search_wave(queries.withColumn("floor", lit(-MAX_SCORE)), first_wave),
        "query_id",
        "vec_id",
        k,
    )
    for wave in later_waves:
        top_k = materialize(top_k)
        thresholds = top_k.filter(col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        candidates = search_wave(queries.join(thresholds, "id", "left"), wave)
        top_k = merge_top_k(
            candidates.unionByName(top_k.drop("rank")), "query_id", "vec_id", k
        )
    return top_k.withColumn("score", -col("score")) if metric == "euclidean" else top_k


def compute_segment_summaries(vectors: np.ndarray) -> list[np.ndarray]:
    """Compute each row's segment means and standard deviations for 1, 4, 16, ... segments.

    Both are scaled by the square root of the segment length. Summaries preserve the vectors' norms, and the distance
    between two summaries is a lower bound on the distance between their vectors.
    """
    width = vectors.shape[1]
    levels = []
    n_segments = 1
    while n_segments * _REFINEMENT_FACTOR <= width:
        boundaries = np.arange(n_segments + 1) * width // n_segments
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        means = np.add.reduceat(vectors, starts, axis=1) / lengths
        sum_sq_dev = np.add.reduceat(
            (vectors - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1
        )
        levels.append(np.hstack([means * np.sqrt(lengths), np.sqrt(sum_sq_dev)]))
        n_segments *= _REFINEMENT_FACTOR
    return levels


def compute_candidate_mask(
    left_levels: list[np.ndarray],
    right_levels: list[np.ndarray],
    min_products: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs whose inner product may reach ``min_products``, given their segment summaries."""
    mask = np.ones(min_products.shape, bool)
    for left, right in zip(left_levels, right_levels):
        if mask.any():
            mask &= _compute_inner_products(left, right, mask) >= min_products
    return mask


def _prepare_vectors(df: DataFrame, block_components: int) -> tuple[DataFrame, int]:
    """Materialize one valid ``vector`` per ``id``, and return the result with the number of blocks it needs."""
    rows = df.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    if not isinstance(rows.schema["vector"].dataType.elementType, IntegralType):
        raise TypeError("embedding must hold integers; quantize real vectors first")
    rows = rows.filter(isnotnull("id") & forall("vector", isnotnull))
    deduplicated = rows.groupBy("id").agg(
        F.min("vector").cast("array<long>").alias("vector")
    )
    observation = Observation()
    materialized = materialize(
        deduplicated.observe(
            observation, F.sum(F.size("vector") + _ROW_COMPONENTS).alias("size")
        )
    )
    return materialized, (observation.get["size"] or 0) // block_components + 1


def _assign_blocks(rows: DataFrame, n_blocks: int) -> DataFrame:
    return rows.withColumn("block", pmod(xxhash64("id"), lit(n_blocks)).cast("int"))


def _plan_waves(n_blocks: int, initial_size: int, max_size: int) -> Iterator[range]:
    start = 0
    while start < n_blocks:
        stop = min(max(start * _WAVE_GROWTH, initial_size), start + max_size, n_blocks)
        yield range(start, stop)
        start = stop


def _tiles(
    queries: DataFrame, n_query_blocks: int, vectors: DataFrame, wave: range
) -> DataFrame:
    """Build one partition per (query block, vector block) pair in the wave. Only query rows have a ``floor``."""
    query_rows = queries.selectExpr(
        "id",
        "vector",
        f"ifnull(floor, {-MAX_SCORE}) AS floor",
        f"explode(sequence(block, {n_query_blocks * len(wave) - 1}, {n_query_blocks})) AS tile",
    )
    first_tile = (col("block") - wave.start) * n_query_blocks
    vector_rows = vectors.filter(col("block").between(wave[0], wave[-1])).select(
        "id",
        "vector",
        explode(sequence(first_tile, first_tile + n_query_blocks - 1)).alias("tile"),
    )
    rows = query_rows.unionByName(
        vector_rows, allowMissingColumns=True
    ).repartitionById(n_query_blocks * len(wave), "tile")
    return rows.selectExpr(
        "id", "vector", "floor", "size(vector) AS width"
    ).sortWithinPartitions("width", "id")


class _Chunk:
    """A slice of a tile's rows whose vectors all have the same dimension."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        self.ids = rows["id"].to_numpy()
        self.width = rows["width"][0].as_py()
        self.reals = self.integers().astype(np.float64)
        self.squares = np.einsum("ij,ij->i", self.reals, self.reals)
        self._summaries = compute_segment_summaries(self.reals)

    def integers(self) -> np.ndarray:
        return (
            pc.list_flatten(self.rows["vector"])
            .to_numpy()
            .reshape(len(self.ids), self.width)
        )

    def summaries(self, width: int) -> list[np.ndarray]:
        return (
            self._summaries
            if width == self.width
            else compute_segment_summaries(self.reals[:, :width])
        )


def _iter_chunks(rows: pa.Table, initial_size: int) -> Iterator[_Chunk]:
    """Split rows sorted by width into chunks that double in size from ``initial_size`` up to the chunk limits."""
    widths, start = rows["width"].to_numpy(), 0
    while start < len(rows):
        width = int(widths[start])
        size = min(
            max(start, initial_size), _CHUNK_ROWS, _CHUNK_COMPONENTS // (width + 1) + 1
        )
        stop = min(start + size, int(np.searchsorted(widths, width, "right")))
        yield _Chunk(rows[start:stop])
        start = stop


def _search_tile(
    batches: Iterator[pa.RecordBatch], k: int, euclidean: bool, exclude_self: bool
) -> Iterator[pa.RecordBatch]:
    if not (tile_batches := list(batches)):
        return
    tile = pa.Table.from_batches(tile_batches)
    is_query = pc.field("floor").is_valid()
    # Start with small chunks to raise the score thresholds before many pairs are compared.
    vector_chunks = list(_iter_chunks(tile.filter(~is_query), k))
    for query_chunk in _iter_chunks(tile.filter(is_query), _CHUNK_ROWS):
        heaps = TopKHeaps(query_chunk.rows["floor"].to_numpy(), k)
        for vector_chunk in vector_chunks:
            rows, columns, scores = _score_candidates(
                query_chunk, vector_chunk, heaps.floors, euclidean
            )
            is_eligible = (query_chunk.ids[rows] != vector_chunk.ids[columns]) | (
                not exclude_self
            )
            heaps.offer(
                rows[is_eligible],
                vector_chunk.ids[columns[is_eligible]],
                scores[is_eligible],
            )
        rows, ids, scores = heaps.contents()
        yield pa.record_batch(
            {"query_id": query_chunk.ids[rows], "vec_id": ids, "score": scores}
        )


def _score_candidates(
    queries: _Chunk, vectors: _Chunk, thresholds: np.ndarray, euclidean: bool
) -> tuple[np.ndarray, ...]:
    """Return the rows, columns and exact scores of pairs that may reach their threshold. Distances are negated."""
    width = min(queries.width, vectors.width)
    magnitudes = queries.squares + vectors.squares.max()
    min_products = np.where(
        thresholds == -MAX_SCORE, -np.inf, thresholds - _FLOAT_TOLERANCE * magnitudes
    )[:, None]
    if euclidean:
        min_products = (min_products + queries.squares[:, None] + vectors.squares) / 2
    min_products = np.broadcast_to(min_products, (len(queries.ids), len(vectors.ids)))
    is_candidate = compute_candidate_mask(
        queries.summaries(width), vectors.summaries(width), min_products
    )

    # Doubles represent integers exactly up to 2**53; larger sums need Python's arbitrary-precision integers.
    if 2 * magnitudes.max() < 2**53:
        (left, right), squared_norms = (queries.reals, vectors.reals), (
            queries.squares,
            vectors.squares,
        )
    else:
        left, right = (chunk.integers().astype(object) for chunk in (queries, vectors))
        squared_norms = [(matrix * matrix).sum(axis=1) for matrix in (left, right)]
    products = _compute_inner_products(left[:, :width], right[:, :width], is_candidate)
    rows, columns = _get_pair_indices(is_candidate & (products >= min_products))
    scores = products[rows, columns]
    if euclidean:
        scores = 2 * scores - squared_norms[0][rows] - squared_norms[1][columns]
    return rows, columns, scores.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)


def _compute_inner_products(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the matrix of inner products between rows. Only entries in ``mask`` are guaranteed to be computed."""
    if np.count_nonzero(mask) * _GATHER_COST > mask.size:
        return left @ right.T
    rows, columns = _get_pair_indices(mask)
    products = np.zeros(mask.shape, left.dtype)
    products[rows, columns] = (left[rows] * right[columns]).sum(axis=1)
    return products


def _get_pair_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])
