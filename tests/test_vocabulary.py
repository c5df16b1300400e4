"""Tests for mapping column labels to canonical names, using synthetic votes and matches and realistic reports."""

from gridmill.learning.vocabulary import label_vocabulary
from tests.builders.tables import NOON, make_df
from tests.compare import assert_rows, collect_rows
from tests.expected import cells


def test_review_votes_extend_and_override_learned_matches(spark):
    matches = [
        ("win", None, 9),
        ("net win", "win", 5),
        ("tax", "win", 3),
        ("gain", None, 2),
        ("profit", "gain", 1),
    ]
    rows = [("s", *match, 1) for match in matches] + [("t", "gain", None, 1, 1)]
    synonyms_df = spark.createDataFrame(
        rows, ["series", "label", "matched_label", "n_senders", "n_tables"]
    )
    votes = [("Tax", "win", False), ("gain", "winn", True), ("winn", "Net  Win", True)]
    reviews = [
        {
            "review_id": i,
            "series": "s",
            "label_a": a,
            "label_b": b,
            "same_meaning": same_meaning,
            "reviewed_at": NOON,
        }
        for i, (a, b, same_meaning) in enumerate(votes)
    ]

    result_df = label_vocabulary(synonyms_df, make_df(spark, "label_reviews", reviews))

    expected = [("s", label, "win") for label in ("win", "net win", "gain", "profit")]
    assert_rows(result_df, [*expected, ("s", "tax", "tax"), ("t", "gain", "gain")])
