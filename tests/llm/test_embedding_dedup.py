"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridmill.llm import queries, sql
from gridmill.llm.embedding_dedup import (
    CrossPolytopeSettings,
    hadamard_transform,
    find_near_duplicate_vectors,
    compute_probe_keys,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.inputs import make_arrow_table, make_dataframe, run_sql
from tests.llm.measures import shuffled_bytes


def units(rng, n_vectors, dimensions=64):
    vectors = rng.normal(size=(n_vectors, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    """Return a random unit vector with exactly the given cosine similarity to each unit vector in ``vectors``."""
    orthogonal = units(rng, *vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    columns = np.random.default_rng(0).normal(size=(16, 3))
    assert np.allclose(hadamard_transform(columns), matrix @ columns)


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_pairs_at_similarity_threshold_share_lsh_bucket(dimensions):
    rng = np.random.default_rng(1)
    settings = CrossPolytopeSettings()
    vectors = units(rng, 600, dimensions)
    base_keys, near_keys, far_keys = (
        compute_probe_keys(rows, settings)
        for rows in (
            vectors,
            rotate_vectors(rng, vectors, 0.98),
            rotate_vectors(rng, vectors, 0.3),
        )
    )
    assert (base_keys[:, :, None] == near_keys[:, None]).any(axis=(1, 2)).mean() > 0.995
    assert (base_keys[:, :, None] == far_keys[:, None]).any(axis=(1, 2)).mean() < 0.01


def test_links_and_components_match_brute_force(spark, without_broadcasts):
    rng = np.random.default_rng(2)
    base_vectors = units(rng, 120)
    centroid = units(rng, 1)
    loose_cluster = rotate_vectors(rng, centroid.repeat(150, axis=0), 0.99)
    cosines = np.repeat([0.9999, 0.9995, 0.996, 0.981], [200, 160, 20, 20])
    dense_clusters = rotate_vectors(
        rng, units(rng, 2).repeat(200, axis=0), cosines[:, None]
    )
    chain = [[np.cos(0.15 * step), np.sin(0.15 * step)] for step in range(12)]
    near_threshold = [
        rotate_vectors(rng, base_vectors[:40], 0.9805),
        rotate_vectors(rng, base_vectors[40:80], 0.9795),
    ]
    vectors = np.vstack(
        [
            base_vectors,
            *near_threshold,
            loose_cluster,
            dense_clusters,
            centroid.repeat(60, 0),
        ]
    )
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        (vector, 1)
        for vector in [
            *vectors.tolist(),
            *chain,
            *invalid_vectors,
            [3e38, 3e38],
            [1e-44, 1e-44],
        ]
    ]
    rows += [(base_vectors[0].tolist(), label) for label in (2, None, None)]
    rows = [
        (int(vec_id), *row) for vec_id, row in zip(rng.permutation(len(rows)) - 9, rows)
    ]

    duplicate_rows = [*rows[:5], (None, *rows[0][1:])]
    result_df = find_near_duplicate_vectors(
        make_dataframe(spark, "embeddings", rows + duplicate_rows),
        CrossPolytopeSettings(block_vectors=40),
    )

    expected = run_sql(
        sql.VECTOR_COMPONENTS_SQL, embeddings=make_arrow_table("embeddings", rows)
    )
    assert len({n_links for _, n_links, _, _ in expected}) > 20
    assert_rows(result_df, expected)


@pytest.mark.parametrize("cosine", [0.996, 0.99], ids=["all linked", "half linked"])
def test_shuffle_bytes_scale_linearly_with_uniform_cluster_size(spark, cosine):
    rng, shuffle_totals = np.random.default_rng(3), []
    for n_vectors in (2000, 8000):
        vectors = rotate_vectors(
            rng, units(rng, 1).repeat(n_vectors, axis=0), cosine
        ).astype(np.float32)
        df = make_dataframe(
            spark,
            "embeddings",
            [(i, vector, 1) for i, vector in enumerate(vectors.tolist())],
        )
        with shuffled_bytes(spark, shuffle_totals):
            actual = sorted(collect_rows(find_near_duplicate_vectors(df)))
        normalized = vectors / np.linalg.norm(
            vectors.astype(float), axis=1, keepdims=True
        )
        n_links = np.concatenate(
            [
                (batch @ normalized.T >= 0.98).sum(axis=1) - 1
                for batch in np.split(normalized, 20)
            ]
        )
        assert actual == [(i, n, 0, i == 0) for i, n in enumerate(n_links)]
    assert shuffle_totals[1] < 6 * shuffle_totals[0]


def test_threshold_is_inclusive_and_high_dimensional_vectors_are_not_truncated(spark):
    long_vector = [1.0] * 20_000
    vectors = [
        [1.0, 0.0],
        [24.0, 7.0],
        [24.0, -7.001],
        long_vector,
        [*long_vector[1:], 2.0],
        [*long_vector[1:], -900.0],
    ]
    df = make_dataframe(
        spark, "embeddings", [(i, vector, 1) for i, vector in enumerate(vectors)]
    )

    result_df = find_near_duplicate_vectors(
        df, CrossPolytopeSettings(cosine=24 / 25, hashes_per_table=1)
    )

    assert_rows(
        result_df.drop("kept"),
        [(0, 1, 0), (1, 1, 0), (2, 0, 2), (3, 1, 3), (4, 1, 3), (5, 0, 5)],
    )


def test_sample_matches_reference_sql(spark, sample):
    expected = run_sql(
        sql.VECTOR_COMPONENTS_SQL,
        embeddings=pq.read_table(f"{sample.folder}/embeddings.parquet"),
    )
    assert_rows(queries.near_duplicate_vectors(spark, sample.folder), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(
        make_dataframe(spark, "embeddings", [])
    ).isEmpty()
