"""Validate a label synonym mapping against manual reviews before it is used to combine tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lower,
    when,
)

from gridmill.functions.text import normalize_space
from gridmill.operators.blocks import hash_salt, salted_join
from gridmill.workspace import materialize

_PAIR_KEY = ["series", "label_a", "label_b"]


def audit_synonyms(mapping: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row per reviewed label pair, with its votes, whether ``mapping`` ``matched`` it, and the ``outcome``.

    The majority vote (``n_same`` vs. ``n_different``) classifies a pair as ``confirmed``, ``wrongly_matched``,
    ``missed`` or ``rightly_apart``. It is ``undecided`` on a tie, and ``unknown_label`` if either label is unmapped.
    """
    return audit_votes(mapping, materialize(count_pair_votes(reviews)))


def audit_votes(mapping: DataFrame, votes: DataFrame) -> DataFrame:
    """Run the same audit as ``audit_synonyms`` on the materialized output of ``count_pair_votes``."""
    exploded_votes = votes.withColumn("label", explode(array("label_a", "label_b")))
    canonical_labels = mapping.select("series", "label", "canonical_label")
    same_canonical = when(
        count("canonical_label") == 2,
        F.min("canonical_label") == F.max("canonical_label"),
    )
    pairs = (
        salted_join(
            exploded_votes,
            canonical_labels,
            ["series", "label"],
            hash_salt(*_PAIR_KEY),
            "left",
        )
        .groupBy(votes.columns)
        .agg(same_canonical.alias("matched"))
    )
    is_matched = col("matched")
    is_synonym = col("n_same") > col("n_different")
    outcome = (
        when(is_matched.isNull(), "unknown_label")
        .when(col("n_same") == col("n_different"), "undecided")
        .when(is_matched, when(is_synonym, "confirmed").otherwise("wrongly_matched"))
        .otherwise(when(is_synonym, "missed").otherwise("rightly_apart"))
    )
    return pairs.withColumn("outcome", outcome)


def evaluate_pairs(
    audited: DataFrame, least_margins: Sequence[int] = (1,)
) -> DataFrame:
    """For each ``least_margin``, compute ``precision`` and ``recall`` on audited pairs with at least that vote margin.

    Pairs with a label missing from the mapping count as unmatched; ``n_unseen`` is the number of those voted synonyms.
    """

    def compute_metrics(min_margin: int) -> DataFrame:
        return audited.filter(f"abs(n_same - n_different) >= {min_margin}").selectExpr(
            "count(*) AS n_pairs",
            "count_if(n_same > n_different) AS n_synonyms",
            "count_if(n_same > n_different AND matched IS NULL) AS n_unseen",
            "try_divide(count_if(outcome = 'confirmed'), count_if(matched)) AS precision",
            "try_divide(count_if(outcome = 'confirmed'), count_if(n_same > n_different)) AS recall",
            f"{min_margin} AS least_margin",
        )

    return reduce(DataFrame.union, map(compute_metrics, least_margins))


def count_pair_votes(reviews: DataFrame) -> DataFrame:
    """Count the ``n_same`` and ``n_different`` votes per series and label pair, with ``label_a`` < ``label_b``.

    Labels are lowercased and whitespace-normalized, and their order is ignored. Reviews are deduplicated. Those with
    a null review ID, series, label or answer, or that compare a label with itself, are dropped.
    """
    labels = [normalize_space(lower(name)) for name in ("label_a", "label_b")]
    return (
        reviews.select("review_id", *_PAIR_KEY, "same_meaning")
        .dropna()
        .distinct()
        .withColumns({"label_a": least(*labels), "label_b": greatest(*labels)})
        .filter("label_a != label_b")
        .groupBy(_PAIR_KEY)
        .agg(
            expr("count_if(same_meaning) AS n_same"),
            expr("count_if(NOT same_meaning) AS n_different"),
        )
    )
