"""Tests for the machine learning jobs, using held-out documents and synthetic corpora with known ground truth."""

import random
import re
from dataclasses import astuple
from zlib import crc32

import pytest

from gridmill.learning import synonyms
from gridmill.learning.classifier import HELD_OUT_SHARE
from gridmill.learning.label_profiles import PAIR_KEY, LabelProfiles
from gridmill.learning.likeness import Likeness
from gridmill.learning.rows import ROLES
from gridmill.learning.synonym_audit import audit_synonyms
from gridmill.queries import inputs
from gridmill.workspace import materialize
from tests.builders.tables import make_df
from tests.compare import assert_rows, collect_rows
from tests.expected import cells


def held_out(rows):
    return [row for row in rows if crc32(row[0].encode()) < HELD_OUT_SHARE * 2**32]


def get_latest_roles(corpus):
    reviews = sorted(
        corpus.table("row_reviews"),
        key=lambda row: (row["reviewed_at"], row["review_id"]),
    )
    valid_reviews = [row for row in reviews if row["row_role"] in ROLES]
    return {
        (row["doc_id"], row["page"], row["table_no"], row["row_idx"]): row["row_role"]
        for row in valid_reviews
    }


def test_fit_learns_threshold_and_weights_from_votes_and_ignores_outlier(spark):
    rng = random.Random(2)
    columns = [
        "shapes",
        "tokens",
        "beside",
        "topic",
        "left",
        "right",
        "n_same",
        "n_different",
    ]
    # Synthetic votes that depend only on shape similarity, with a low match threshold.
    shape_scores = [rng.uniform(0.05, 1) for _ in range(600)]
    votes = [
        (s, *(rng.uniform(0.3, 1) for _ in range(5)), 3 * (s > 0.3), 3 * (s <= 0.3))
        for s in shape_scores
    ]

    model, model_with_outlier = (
        Likeness().fitted(spark.createDataFrame(rows, columns))
        for rows in (votes, [*votes, (*[0.0] * 6, 1, 0)])
    )

    examples_df = spark.createDataFrame(votes, columns)
    predictions = collect_rows(
        examples_df.select(
            model.similarity() >= model.min_similarity, examples_df["n_same"] > 0
        )
    )
    assert model.shapes > 0.8 and sum(
        predicted == expected for predicted, expected in predictions
    ) > 0.97 * len(votes)
    assert astuple(model_with_outlier) == pytest.approx(astuple(model))


def test_prefix_filter_keeps_all_matches_with_custom_weights(spark, sample):
    profiles = LabelProfiles.of(
        inputs.load_repaired(spark, sample.folder),
        inputs.register(spark, sample.folder),
    )
    model = Likeness(
        shapes=0.5, tokens=0.2, company=0.2, neighbours=0.1, min_similarity=0.6
    )
    other_labels_df = profiles.labels.selectExpr(
        "series", "label AS other", "usage AS match"
    )
    pairs_df = profiles.labels.join(other_labels_df, "series").filter("match < usage")
    pairs_df = materialize(
        synonyms._filter_eligible_pairs(
            pairs_df.filter("match.senders < -1 OR match.sole != usage.sole"), profiles
        )
    )

    index = synonyms.LabelIndex(profiles, model)
    similar_pairs_df = profiles.agreements(pairs_df).filter(
        model.similarity() >= model.min_similarity
    )

    expected, candidates = (
        set(collect_rows(df.select(PAIR_KEY)))
        for df in (similar_pairs_df, index.candidates(*[index.placed] * 2))
    )
    assert (
        len(expected) > 20
        and expected <= candidates
        and len(candidates) < pairs_df.count() / 2
    )


def test_audit_compares_each_reviewed_pair_with_majority_vote(spark):
    mapping_rows = [
        ("s", "win", "win"),
        ("s", "net win", "win"),
        ("s", "tax", "win"),
        ("s", "gain", "gain"),
    ]
    mapping_df = spark.createDataFrame(
        mapping_rows, "series string, label string, canonical_label string"
    )
    # Synthetic reviews with duplicates, nulls and a misspelled label.
    review_rows = [
        *[(1, "s", "WIN ", "net  win", True), (2, "s", "net win", "win", True)],
        *[(3, "s", "win", "net win", False)] * 3,
        *[
            (4, "s", "tax", "win", False),
            (5, "s", "win", "gain", True),
            (6, "s", "gain", "tax", False),
        ],
        *[
            (7, "s", "tax", "net win", True),
            (8, "s", "tax", "net win", False),
            (9, "s", "win", "wim", True),
        ],
        *[
            (10, None, "tax", "win", True),
            (11, "s", None, "win", True),
            (12, "s", "tax", "win", None),
        ],
        (13, "s", "win", "Win", True),
    ]
    columns = ("review_id", "series", "label_a", "label_b", "same_meaning")
    reviews_df = make_df(
        spark, "label_reviews", [dict(zip(columns, row)) for row in review_rows]
    )

    expected = [
        ("s", "net win", "win", 2, 1, True, "confirmed"),
        ("s", "tax", "win", 0, 1, True, "wrongly_matched"),
        ("s", "gain", "win", 1, 0, False, "missed"),
        ("s", "gain", "tax", 0, 1, False, "rightly_apart"),
        ("s", "net win", "tax", 1, 1, True, "undecided"),
        ("s", "wim", "win", 1, 0, None, "unknown_label"),
    ]
    assert_rows(audit_synonyms(mapping_df, reviews_df), expected)
    assert audit_synonyms(mapping_df, make_df(spark, "label_reviews", [])).isEmpty()
