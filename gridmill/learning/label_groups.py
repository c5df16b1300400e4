"""Settling people's conflicting votes on pairs of labels into groups of one meaning.

Following every "same" would let one slip fuse two groups, and a label with two meanings chain them all. Groups are
therefore chosen to contradict as few votes as possible, of either kind.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, crc32, expr

from gridmill.analysis.clustering import correlation_clusters
from gridmill.learning.classifier import HELD_OUT_SHARE
from gridmill.learning.synonym_audit import (
    audit_votes,
    evaluate_pairs,
    count_pair_votes,
)
from gridmill.operators.blocks import hash_salt, salted_join
from gridmill.workspace import materialize, write_table

logger = logging.getLogger(__name__)


def group_reviewed_labels(reviews: DataFrame, folder: str) -> DataFrame:
    """Every voted ``label`` of a ``series`` with its group's first label, ``group_label``, and size ``n_labels``.

    Labels are compared as in ``pair_votes``, and empty ones are left out. ``correlation_clusters`` says how good the
    groups are sure to be. A trial run without a fifth of the pairs measures how well groups foresee the majority on
    pairs that nobody has reviewed, and its ``precision`` and ``recall`` are saved as ``quality`` in ``folder``.
    """
    lot = crc32(concat_ws("\n", "series", "label_a", "label_b").cast("binary")) / 2**32
    votes = materialize(
        count_pair_votes(reviews)
        .filter("label_a != ''")
        .withColumn("held_out", lot < HELD_OUT_SHARE)
    )
    # The trial is a second, separate copy of the graph, so both are settled by the same jobs.
    groups = _cluster_labels(
        votes.withColumn(
            "trial", expr("explode(if(held_out, array(false), array(false, true)))")
        )
    )

    trial = groups.filter("trial").withColumnRenamed("group_label", "canonical_label")
    quality = write_table(
        evaluate_pairs(audit_votes(trial, votes.filter("held_out"))),
        f"{folder}/quality",
    )
    logger.info("held-out pairs: %s", quality.first().asDict())
    return groups.filter("NOT trial").drop("trial")


def _cluster_labels(votes: DataFrame) -> DataFrame:
    def node(label: str) -> Column:
        # A normalised label holds no line feed, so different labels give different nodes.
        return concat_ws("\n", "trial", "series", label)

    edges = votes.select(
        node("label_a"), node("label_b"), expr("n_same - n_different")
    ).toDF("a", "b", "weight")
    labels = votes.selectExpr(
        "trial", "series", "explode(array(label_a, label_b)) AS label"
    ).distinct()
    members = materialize(
        labels.withColumn("node", node("label")).join(
            correlation_clusters(edges), "node"
        )
    )
    names = members.groupBy("group").agg(
        F.min("label").alias("group_label"), count("*").alias("n_labels")
    )
    return materialize(
        salted_join(members, names, ["group"], hash_salt("node")).drop("group", "node")
    )
