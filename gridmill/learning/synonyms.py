"""Learn which differently spelled labels refer to the same column.

Two labels in a report series are synonyms if their columns have similar value distributions, they appear in
the same position in the same kind of table, and senders use one *instead of* the other. Labels that co-occur
in a header, like coin-in and coin-out, are never matched, nor are labels that qualify a shared word differently,
like ``gross win`` and ``net win``.
"""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    exists,
    expr,
    lit,
    size,
    struct,
    zip_with,
)

from gridmill.analysis.components import connected_components
from gridmill.learning.label_index import LabelIndex
from gridmill.learning.label_profiles import (
    LABEL_KEY,
    PAIR_KEY,
    LabelProfiles,
    label_words,
)
from gridmill.learning.likeness import Likeness
from gridmill.learning.synonym_audit import (
    audit_votes,
    evaluate_pairs,
    count_pair_votes,
)
from gridmill.operators.blocks import hash_salt, salted_join
from gridmill.workspace import materialize, materialize_and_count, write_table

logger = logging.getLogger(__name__)

# Only five parameters are fitted, so half of the reviewed pairs can be held out for evaluation.
_HELD_OUT_SHARE = 0.5


def learn_label_synonyms(
    profiles: LabelProfiles,
    reviews: DataFrame,
    model_dir: str,
    max_examples: int = 20_000,
) -> DataFrame:
    """Fit a ``Likeness`` model on at most ``max_examples`` reviewed pairs and run ``match_label_synonyms`` with it.

    Votes never directly override a pair's result. Half of the pairs are held out, using the same split in every series.
    Their ``precision`` and ``recall`` are written to ``quality`` in ``model_dir``, and the fitted parameters to
    ``likeness``. If there are no reviews, the default parameters are used.
    """
    split_hash = crc32(concat_ws("\n", "label_a", "label_b").cast("binary")) / 2**32
    votes = materialize(count_pair_votes(reviews).withColumn("lot", split_hash))
    pairs = votes.filter(col("lot") >= _HELD_OUT_SHARE).withColumnsRenamed(
        {"label_a": "label", "label_b": "other"}
    )
    examples = materialize(
        _filter_eligible_pairs(pairs, profiles)
        .orderBy("lot", *PAIR_KEY)
        .limit(max_examples)
    )
    similarity_model = Likeness().fitted(profiles.agreements(examples))
    params = {name: lit(value) for name, value in asdict(similarity_model).items()}
    votes.sparkSession.range(1, numPartitions=1).withColumns(params).drop(
        "id"
    ).write.parquet(f"{model_dir}/likeness")

    mapping = materialize(match_label_synonyms(profiles, similarity_model))
    audited = audit_votes(mapping, votes.filter(col("lot") < _HELD_OUT_SHARE))
    for row in write_table(
        evaluate_pairs(audited, least_margins=(1, 2)), f"{model_dir}/quality"
    ).collect():
        logger.info("held-out pairs: %s", row.asDict())
    return mapping


def match_label_synonyms(
    profiles: LabelProfiles, likeness: Likeness = Likeness()
) -> DataFrame:
    """Map every label that contains words to its ``canonical_label`` within its report series.

    Each label is matched to the most similar label that is more frequent and used by another sender. The most frequent
    label in each connected component is canonical. The series' common labels are tried first, which resolves their
    many corrupted variants in linear time. The remaining labels are compared, block by block, with all others in their
    series regardless of frequency. A label that is still unmatched, perhaps because it only appears in a few
    misclassified tables, inherits the match and ``similarity`` found in another series. Labels that co-occur in a
    header never share a canonical label.
    """

    def find_matches(queries: DataFrame, targets: DataFrame) -> DataFrame:
        return materialize(
            _best_matches(index.candidates(queries, targets, only_best=True))
        )

    index = LabelIndex(profiles, likeness)
    common = find_matches(index.placed, index.placed.filter("is_common"))
    direct = common.union(
        find_matches(
            index.placed.join(common, "usage", "anti"),
            index.placed.filter("NOT is_common"),
        )
    )
    best = materialize(
        direct.union(_best_matches(_propagate_matches(direct, profiles)))
    )
    roots = connected_components(best.select("usage", "match")).withColumnRenamed(
        "node", "usage"
    )
    matched = best.join(roots, "usage").selectExpr(
        "usage.series",
        "usage.label",
        "root.label AS canonical_label",
        "match.label AS matched_label",
        "similarity",
    )
    mapping = profiles.labels.join(
        _drop_conflicting_matches(materialize(matched), profiles), LABEL_KEY, "left"
    )
    canonical = "ifnull(canonical_label, label) AS canonical_label"
    return mapping.selectExpr(
        *LABEL_KEY, canonical, "matched_label", "similarity", "n_senders", "n_tables"
    )


def _best_matches(pairs: DataFrame) -> DataFrame:
    agg_exprs = (
        "min_by(match, (-similarity, match)) AS match",
        "max(similarity) AS similarity",
    )
    return pairs.groupBy("usage").agg(*map(expr, agg_exprs))


def _propagate_matches(matches: DataFrame, profiles: LabelProfiles) -> DataFrame:
    """Propagate ``matches`` to other series that contain both labels and have no match for the less frequent one."""
    label_pairs = matches.selectExpr(
        "usage.label", "match.label AS other", "similarity"
    )
    pair_scores = label_pairs.groupBy("label", "other").agg(
        F.max("similarity").alias("similarity")
    )
    labels = profiles.labels.select(*LABEL_KEY, "usage")
    pairs = pair_scores.join(labels, "label").join(
        labels.toDF("series", "other", "match"), ["series", "other"]
    )
    ordered = (
        "greatest(usage, match) AS usage",
        "least(usage, match) AS match",
        "similarity",
    )
    return (
        _filter_eligible_pairs(pairs, profiles)
        .selectExpr(*ordered)
        .join(matches.select("usage"), "usage", "anti")
    )


def _filter_eligible_pairs(pairs: DataFrame, profiles: LabelProfiles) -> DataFrame:
    """Drop label pairs that co-occur in a header or qualify a shared word differently."""
    words = label_words("label")
    other_words = label_words("other")
    qualifiers_differ = (
        exists(
            zip_with(words, other_words, lambda a, b: a.eqNullSafe(b)),
            lambda is_equal: is_equal,
        )
        & (size(array_except(words, other_words)) > 0)
        & (size(array_except(other_words, words)) > 0)
    )
    return pairs.join(profiles.side_by_side, PAIR_KEY, "anti").filter(
        ~qualifiers_differ
    )


def _drop_conflicting_matches(matched: DataFrame, profiles: LabelProfiles) -> DataFrame:
    """Drop the lower-priority match when two labels in the same group co-occur in a header.

    The canonical label is always kept. Others rank by whether they share a word with their match, then by similarity.
    """
    priority = struct(
        arrays_overlap(label_words("label"), label_words("matched_label")),
        "similarity",
        "label",
    )
    ranked = matched.select(*LABEL_KEY, "canonical_label", priority.alias("claim"))
    cooccurring = salted_join(
        profiles.side_by_side, ranked, LABEL_KEY, hash_salt("other")
    )
    others = ranked.toDF("series", "other", "canonical_label", "rival")
    outranked = salted_join(
        cooccurring, others, others.columns[:-1], hash_salt("label")
    ).filter("claim < rival")
    dropped = outranked.select(LABEL_KEY).union(
        cooccurring.filter("other = canonical_label").select(LABEL_KEY)
    )
    return matched.join(dropped.distinct(), LABEL_KEY, "anti")
