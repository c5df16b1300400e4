"""Fuzzy join of two sets of strings on Levenshtein distance, using a deletion index.

Two strings within ``k`` edits become equal after deleting at most ``k`` characters from each; see Bocek, Hunt and
Stiller, *Fast Similarity Search in Large Dictionaries* (2007). The results also share a prefix, so it is enough to
index deletions from each string's prefix, which bounds the number of keys per string. An equi-join on these keys
generates all candidate pairs, which are then verified on the full strings. Candidates are not capped, and hot keys
are salted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    regexp_count,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from gridmill.hot_keys import HotKeys
from gridmill.operators.blocks import hash_salt, salted_join
from gridmill.workspace import materialize, materialize_and_count, repartition_by_keys

# Number of leading characters to index. At two edits this yields 120 keys per string.
PREFIX_LENGTH = 16


def prefilter_by_length(
    df: DataFrame, text_col: str, terms: DataFrame, max_distance: int
) -> DataFrame:
    """Keep rows whose ``text_col`` is close in length and letter count to a value in the single-column ``terms``.

    An edit changes either count by at most one, so there are no false negatives, while most numbers and prose are
    filtered out before any shuffle. There are few distinct counts, and Spark broadcasts them if they are small enough.
    """

    def count_letters(column: str) -> Column:
        return regexp_count(column, lit(r"\p{L}"))

    (term_col,) = terms.columns
    counts = terms.select(
        F.length(term_col).alias("n_characters"),
        count_letters(term_col).alias("n_letters"),
    ).distinct()
    for name in counts.columns:
        counts = counts.withColumn(
            name, explode(sequence(col(name) - max_distance, col(name) + max_distance))
        )
    counts_match = (F.length(text_col) == col("n_characters")) & (
        count_letters(text_col) == col("n_letters")
    )
    return df.join(materialize(counts.distinct()), counts_match, "semi")


def edit_distance_join(
    texts: DataFrame, terms: DataFrame, max_distance: int
) -> DataFrame:
    """Return all (``text``, ``term``) pairs with an edit ``distance`` of at most ``max_distance`` code points.

    Each input must be a single column of distinct strings and is scanned twice. Nulls never match.
    Pass the larger input as ``texts``.
    """
    if not 0 <= max_distance < PREFIX_LENGTH:
        raise ValueError(
            f"max_distance must be at least 0 and less than {PREFIX_LENGTH}"
        )
    texts = _with_length_and_affixes(texts, "text", "ours")
    terms = _with_length_and_affixes(terms, "term", "theirs")
    text_keys, n_keys = materialize_and_count(
        _deletion_keys(texts, "ours", max_distance), lit(True)
    )
    key_matches = HotKeys.among(text_keys, "key", n_keys).join(
        text_keys, _deletion_keys(terms, "theirs", max_distance), "key", "ours"
    )

    left, right = col("ours"), col("theirs")
    fits_in_prefix = greatest(left["length"], right["length"]) <= PREFIX_LENGTH
    # Truncating both strings to their suffixes can turn one edit into two, so double the threshold.
    suffix_distance = levenshtein(
        *(coalesce(side["tail"], side["head"]) for side in (left, right)),
        2 * max_distance,
    )
    is_candidate = (F.abs(left["length"] - right["length"]) <= max_distance) & (
        when(
            fits_in_prefix, levenshtein(left["head"], right["head"], max_distance)
        ).otherwise(suffix_distance)
        >= 0
    )
    candidates = materialize(
        key_matches.filter(is_candidate).select(left, right).distinct()
    )

    long_pairs = salted_join(
        candidates.filter(~fits_in_prefix), texts, ["ours"], hash_salt("theirs")
    )
    long_pairs = salted_join(long_pairs, terms, ["theirs"], hash_salt("text")).select(
        "text", "term"
    )
    pairs = long_pairs.union(
        candidates.filter(fits_in_prefix).select(left["head"], right["head"])
    )
    return pairs.withColumn(
        "distance", levenshtein("text", "term", max_distance)
    ).filter("distance >= 0")


def _with_length_and_affixes(
    texts: DataFrame, text_col: str, signature_col: str
) -> DataFrame:
    """Add a (length, prefix, suffix) signature to index in place of each string, so long ones aren't copied per key."""
    length = F.length(text_col)
    prefix = substring(text_col, 1, PREFIX_LENGTH)
    suffix = when(length > PREFIX_LENGTH, F.right(text_col, lit(PREFIX_LENGTH)))
    signature = struct(
        length.alias("length"), prefix.alias("head"), suffix.alias("tail")
    )
    return texts.toDF(text_col).dropna().withColumn(signature_col, signature)


def _deletion_keys(texts: DataFrame, signature_col: str, n_deletions: int) -> DataFrame:
    """Generate a ``key`` for each deletion variant of a prefix. Deleting past the end of a short string is a no-op."""
    variants = (
        repartition_by_keys(texts.select(signature_col), signature_col)
        .distinct()
        .selectExpr(signature_col, f"{signature_col}.head AS rest", "1 AS at")
    )
    for step in range(n_deletions):
        last_pos = least(F.length("rest") + 1, lit(PREFIX_LENGTH - step))
        variants = variants.filter(col("at") <= last_pos).withColumn(
            "at", explode(sequence("at", last_pos))
        )
        variants = variants.withColumn("rest", overlay("rest", lit(""), "at", 1))
    return variants.select(signature_col, xxhash64("rest").alias("key"))
