"""Test exact vector search against brute-force scoring with Python's arbitrary-precision integers."""

import random
from itertools import zip_longest

import numpy as np
import pytest

from gridmill.llm import queries, sql
from gridmill.llm.vector_search import (
    METRICS,
    compute_segment_summaries,
    compute_candidate_mask,
    find_top_k_vectors,
)
from tests.compare import assert_rows
from tests.llm.inputs import (
    make_arrow_table,
    make_dataframe,
    read_rows,
    run_sql,
    write_tables,
)

MAX_INT64 = 2**63 - 1


def get_valid_vectors(rows):
    return dict(
        sorted(
            (row for row in rows if None not in row and None not in row[1]),
            reverse=True,
        )
    )


def find_nearest_neighbors(query_rows, corpus_rows, k, metric, exclude_self):
    sign = 1 if metric == "euclidean" else -1
    for query_id, query in get_valid_vectors(query_rows).items():
        scores = {
            vec_id: sum(
                (a - b) ** 2 if sign > 0 else a * b
                for a, b in zip_longest(query, vector, fillvalue=0)
            )
            for vec_id, vector in get_valid_vectors(corpus_rows).items()
            if not (exclude_self and vec_id == query_id)
        }
        ranked = sorted(
            (sign * max(-MAX_INT64, min(score, MAX_INT64)), vec_id)
            for vec_id, score in scores.items()
        )
        yield from (
            (query_id, rank, vec_id, sign * sort_key)
            for rank, (sort_key, vec_id) in enumerate(ranked[:k], 1)
        )


def generate_random_walks(n_vectors, n_dims, seed=0):
    """Generate random walks, whose segments differ in mean and variance and so give tight distance bounds."""
    return (
        np.random.default_rng(seed).integers(-9, 10, (n_vectors, n_dims)).cumsum(axis=1)
    )


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(2)
    values = generate_random_walks(900, 37).tolist() + [[3] * 37] * 400
    values += [
        [rng.randint(-2, 2) for _ in range(rng.choice([0, 1, 3, 16]))]
        for _ in range(80)
    ]
    values += [[2**28 + i, 2**28 - i, 1] for i in range(30)] + [
        [2**62] * 5,
        [-(2**63)] * 5,
        [1] * 5000,
    ]
    rng.shuffle(values)
    edge_cases = [
        (None, [1]),
        (5000, None),
        (5010, [1, None]),
        (5020, [2, 2]),
        (5020, [1, 9]),
        (5020, [1, 9]),
    ]
    return [
        *enumerate(values, -50),
        *edge_cases,
        (MAX_INT64, [2**62] * 5),
        (5030, [2**28, 2**28, 3]),
        (5040, [-(2**62)] * 5),
    ]


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize(
    "options",
    [{"exclude_self": True}, {"exclude_self": False, "block_components": 3500}],
)
def test_matches_brute_force_with_single_and_multiple_batches(
    spark, vectors, metric, options
):
    query_rows = [row for row in vectors if not (row[0] or 0) % 10]
    input_dfs = (
        make_dataframe(spark, "vectors", rows) for rows in (query_rows, vectors)
    )
    result_df = find_top_k_vectors(*input_dfs, 7, metric=metric, **options)
    assert_rows(
        result_df,
        find_nearest_neighbors(query_rows, vectors, 7, metric, options["exclude_self"]),
    )


def test_sample_with_edge_cases_matches_sql(spark, sample, tmp_path):
    edge_cases = [
        None,
        [],
        [0.0] * 64,
        [float("nan")] * 64,
        [float("inf"), 1.0],
        [None, 1.0],
        [-0.001, 0.999],
    ]
    rows = read_rows(sample.folder, "embeddings") + [
        (-20 * i, vector) for i, vector in enumerate(edge_cases, 1)
    ]
    result_df = queries.top_k_vectors(spark, write_tables(tmp_path, embeddings=rows))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(
        result_df,
        run_sql(
            sql.TOP_INNER_PRODUCTS_SQL, embeddings=make_arrow_table("embeddings", rows)
        ),
    )


@pytest.mark.parametrize("width", [4, 37, 64, 300])
def test_lower_bounds_tighten_from_coarse_to_fine_without_exceeding_distance(width):
    points = generate_random_walks(60, width).astype(float)
    distances = [
        ((level[:, None] - level) ** 2).sum(axis=2)
        for level in (*compute_segment_summaries(points), points)
    ]
    assert len(distances) > 1 and (np.diff(distances, axis=0) > -1e-6).all()


def test_candidate_mask_prunes_most_pairs_when_segments_differ():
    points = generate_random_walks(2000, 64).astype(float)
    squared_norms = (points**2).sum(axis=1)
    levels = compute_segment_summaries(points)
    distances = squared_norms[:, None] + squared_norms - 2 * points @ points.T
    kth_distances = np.sort(distances, axis=1)[:, 10:11]

    candidate_mask = compute_candidate_mask(
        levels,
        levels,
        (squared_norms[:, None] + squared_norms - kth_distances - 0.5) / 2,
    )

    assert (
        candidate_mask[distances <= kth_distances].all()
        and candidate_mask.sum() < 3 * (distances <= kth_distances).sum()
    )


def test_handles_fewer_than_k_vectors_and_empty_inputs(spark):
    small_df = make_dataframe(spark, "vectors", [(1, [1, 2]), (2, [-3, 0])])
    empty_df = make_dataframe(spark, "vectors", [])
    assert_rows(
        find_top_k_vectors(small_df, small_df, 5, exclude_self=True),
        [(1, 1, 2, -3), (2, 1, 1, -3)],
    )
    assert (
        find_top_k_vectors(small_df, empty_df, 5).isEmpty()
        and find_top_k_vectors(empty_df, small_df, 5).isEmpty()
    )


def test_rejects_float_vectors_instead_of_silently_rounding(spark):
    embeddings_df = make_dataframe(spark, "embeddings", [(1, [0.5])])
    with pytest.raises(TypeError, match="quantize"):
        find_top_k_vectors(embeddings_df, embeddings_df, 1)
