"""Build a vocabulary of canonical label names and use it to combine records from all senders.

Only some label pairs are reviewed, and learned matches can be wrong. Both are therefore combined into one signed
graph, in which a single vote outweighs a match, and conflicts are resolved by correlation clustering.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    concat_ws,
    expr,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
)

from gridmill.analysis.clustering import correlation_clusters
from gridmill.functions.arrays import or_empty
from gridmill.functions.text import normalize_space
from gridmill.learning.label_profiles import LABEL_KEY, UNKNOWN_SERIES
from gridmill.learning.synonym_audit import count_pair_votes
from gridmill.operators.blocks import hash_salt, join_by_document, salted_join
from gridmill.operators.fragments import to_records
from gridmill.schemas import FRAGMENT_KEY, RECORD_KEY
from gridmill.workspace import materialize

_VOTE_WEIGHT, _MATCH_WEIGHT = 2, 1


def label_vocabulary(synonyms: DataFrame, reviews: DataFrame) -> DataFrame:
    """Map each ``label`` to its ``meaning``, the most frequent label in its cluster.

    ``synonyms`` is the materialized output of ``match_label_synonyms``. Votes on a label that appears in no table,
    such as a typo, still connect the other labels.
    """
    votes = count_pair_votes(reviews).withColumn(
        "weight", expr("n_same - n_different") * _VOTE_WEIGHT
    )
    matches = synonyms.dropna(subset="matched_label").select(
        "series",
        least("label", "matched_label"),
        greatest("label", "matched_label"),
        lit(_MATCH_WEIGHT),
    )
    pairs = votes.select("series", "label_a", "label_b", "weight").union(matches)
    edges = pairs.groupBy(_node("label_a").alias("a"), _node("label_b").alias("b")).agg(
        F.sum("weight").alias("weight")
    )

    members = synonyms.withColumn("node", _node("label")).join(
        correlation_clusters(materialize(edges)), "node", "left"
    )
    members = materialize(members.withColumn("group", coalesce("group", "node")))
    cluster_names = members.groupBy("group").agg(
        expr("min_by(label, (-n_senders, -n_tables, label)) AS meaning")
    )
    return materialize(
        salted_join(members, cluster_names, ["group"], hash_salt("node")).select(
            *LABEL_KEY, "meaning"
        )
    )


def combine_by_meaning(
    tables: DataFrame, register: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return the records of repaired ``tables`` with their ``series`` and canonical label names (``meanings``).

    Labels missing from the vocabulary fall back to their lowercased, whitespace-normalized form. Only distinct
    headers are looked up, so the records are shuffled once.
    """
    tables = materialize(tables.select(*FRAGMENT_KEY, "labels", "records"))
    headers = join_by_document(
        tables.drop("records"), register.select("doc_id", "series")
    )
    headers = materialize(headers.fillna({"series": UNKNOWN_SERIES}))

    header_key = ["series", "labels"]
    columns = (
        headers.select(header_key)
        .distinct()
        .select("*", posexplode("labels").alias("col_idx", "label"))
    )
    columns = materialize(columns.withColumn("label", normalize_space(lower("label"))))
    sorted_meanings = sort_array(
        collect_list(struct("col_idx", coalesce("meaning", "label").alias("meaning")))
    )
    by_header = salted_join(
        columns, vocabulary, LABEL_KEY, hash_salt("labels"), "left"
    ).groupBy(header_key)
    meanings = by_header.agg(sorted_meanings["meaning"].alias("meanings"))
    mapped_headers = salted_join(
        headers, meanings, header_key, hash_salt(*FRAGMENT_KEY), "left"
    )
    records = to_records(
        tables.join(mapped_headers.drop("labels"), FRAGMENT_KEY), "series", "meanings"
    )
    return records.select(
        *RECORD_KEY, "series", "labels", or_empty("meanings").alias("meanings"), "cells"
    )


def _node(label_col: str) -> Column:
    # Normalized labels contain no newlines, so node IDs cannot collide.
    return concat_ws("\n", "series", label_col)
