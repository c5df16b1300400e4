"""Exact similarity search over the labels of a series, without generating a row for every pair.

Shape and neighbour features are so common that joining on them approaches a cross join. Labels are instead hashed
into blocks of bounded size, and each task processes a *tile*: one block of queries (role ``seeker``), one of targets,
and the pairs between them that share a header. The task multiplies their profiles as matrices and emits only matches.
"""

from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    concat_ws,
    expr,
    greatest,
    lit,
    transform,
    when,
)
from pyspark.sql.types import StructType

from gridmill.functions.arrays import record
from gridmill.learning.label_profiles import LABEL_KEY, LabelProfiles, label_words
from gridmill.learning.likeness import Likeness
from gridmill.operators.blocks import hash_salt, salted_join
from gridmill.workspace import materialize, repartition_by_keys

# A label is common if it names at least 1 in N of its series' columns, so a series has at most N common labels.
_MAX_COMMON_LABELS = 1000
# When sizing blocks, a label counts as one unit per this many features, with a minimum of one.
_FEATURES_PER_LABEL = 128
# Number of queries, and of targets, that a task compares at a time.
_CHUNK_SIZE = 512
# Use dense matrices for features shared by more than 1 in N pairs.
_DENSE_THRESHOLD = 256

_TILE_KEY = ["series", "seeker_block", "target_block"]


class LabelIndex:
    """A similarity index. ``placed`` has one row per profiled label, with ``usage``, ``vectors`` and ``is_common``."""

    def __init__(
        self, profiles: LabelProfiles, likeness: Likeness, block_size: int = 8192
    ):
        self._profiles = profiles
        self._likeness = likeness
        self._block_size = block_size
        totals = profiles.labels.groupBy("series").agg(
            F.sum("n_tables").alias("n_columns")
        )
        labels = salted_join(profiles.labels, totals, ["series"], hash_salt("label"))
        labels = labels.selectExpr(
            *LABEL_KEY,
            "usage",
            f"n_tables * {_MAX_COMMON_LABELS} >= n_columns AS is_common",
        )
        self.placed = materialize(
            profiles.vectors()
            .withColumn("vectors", _with_word_vectors("vectors"))
            .join(labels, LABEL_KEY)
        )

    def candidates(
        self, queries: DataFrame, targets: DataFrame, only_best: bool = False
    ) -> DataFrame:
        """Given two subsets of ``placed``, pair each query's ``usage`` with each candidate ``match`` (label ``other``).

        Every pair's ``similarity`` meets the threshold. With ``only_best``, each query keeps only its most similar
        match per target block, with ties going to the most used label.
        """
        usage_type = queries.schema["usage"].dataType
        schema = (
            StructType()
            .add("usage", usage_type)
            .add("match", usage_type)
            .add("similarity", "double")
        )
        search = partial(_search_tile, likeness=self._likeness, only_best=only_best)
        tiles = repartition_by_keys(self._tiles(queries, targets), *_TILE_KEY).groupBy(
            _TILE_KEY
        )
        pairs = tiles.applyInArrow(lambda tile: search(tile), schema)
        return pairs.selectExpr(
            "usage.series", "usage.label", "match.label AS other", "*"
        )

    def _tiles(self, queries: DataFrame, targets: DataFrame) -> DataFrame:
        """Replicate labels to their block's tiles. A co-occurring (``rival``) pair goes only to the tile with both."""

        def count_blocks(role: str) -> Column:
            size = when(
                col("role") == role,
                greatest(col("n_features") / _FEATURES_PER_LABEL, lit(1)),
            )
            return ceil(F.sum(size) / self._block_size).alias(f"{role}_blocks")

        def assign_blocks(role: str, label_col: str) -> Column:
            hashed_block = f"array(pmod(xxhash64({label_col}), {role}_blocks))"
            all_blocks = f"sequence(0, {role}_blocks - 1)"
            return expr(
                f"explode(if({label_col} IS NULL, {all_blocks}, {hashed_block}))"
            )

        targets, join_keys = targets.withColumnRenamed("label", "other"), [
            "series",
            "other",
        ]
        exclusions = salted_join(
            self._profiles.side_by_side,
            targets.select(join_keys),
            join_keys,
            hash_salt("label"),
        )
        queries, targets, exclusions = (
            df.withColumn("role", lit(role))
            for role, df in {
                "seeker": queries,
                "target": targets,
                "rival": exclusions,
            }.items()
        )
        labels = queries.unionByName(targets, allowMissingColumns=True)
        n_blocks = materialize(
            labels.groupBy("series")
            .agg(count_blocks("seeker"), count_blocks("target"))
            .dropna()
        )
        return (
            labels.unionByName(exclusions, allowMissingColumns=True)
            .join(n_blocks, "series")
            .withColumn("seeker_block", assign_blocks("seeker", "label"))
            .withColumn("target_block", assign_blocks("target", "other"))
            .select(*_TILE_KEY, "role", "label", "other", "usage", "vectors")
        )


def _with_word_vectors(vectors_col: str) -> Column:
    """Add vectors whose inner products count two labels' shared ``words`` and same-position words (``places``)."""

    def to_vector(features: Column) -> Column:
        return transform(features, lambda feature: record(feature=feature, weight=1.0))

    words = label_words("label")
    indexed_words = transform(
        words, lambda word, i: concat_ws(" ", i.cast("string"), word)
    )
    return (
        col(vectors_col)
        .withField("words", to_vector(array_distinct(words)))
        .withField("places", to_vector(indexed_words))
    )


def _search_tile(tile: pa.Table, likeness: Likeness, only_best: bool) -> pa.Table:
    exclusions = tile.filter(pc.equal(tile["role"], "rival"))
    labels = tile.filter(pc.is_valid(tile["usage"]))
    # For a label with both roles, the query row sorts before the target row, which prevents a self-match.
    sort_keys = [
        (name, "ascending")
        for name in ("usage.senders", "usage.tables", "usage.label", "role")
    ]
    labels = labels.take(pc.sort_indices(labels.flatten(), sort_keys))
    query_chunks = _split_into_chunks(labels, "seeker")
    target_chunks = _split_into_chunks(labels, "target")
    excluded_query, excluded_target = (
        pc.index_in(exclusions[name], labels[name]).fill_null(-1).to_numpy()
        for name in ("label", "other")
    )

    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for queries in query_chunks:
        eligible_chunks = [
            targets
            for targets in target_chunks
            if targets["rank"][0] < queries["rank"][-1]
        ]
        if not eligible_chunks:
            continue
        ranks = np.concatenate([targets["rank"] for targets in eligible_chunks])
        scores = np.hstack(
            [
                _similarity_scores(queries, targets, likeness)
                for targets in eligible_chunks
            ]
        )
        mask = np.isin(excluded_query, queries["rank"]) & (
            excluded_target < excluded_query
        )
        scores[
            np.searchsorted(queries["rank"], excluded_query[mask]),
            np.searchsorted(ranks, excluded_target[mask]),
        ] = 0
        i, j = (
            (np.arange(len(scores)), scores.argmax(axis=1))
            if only_best
            else scores.nonzero()
        )
        results.append((queries["rank"][i], ranks[j], scores[i, j]))
    query_ranks, match_ranks, similarity = map(np.concatenate, zip(*results))
    usages = {
        "usage": labels["usage"].take(query_ranks),
        "match": labels["usage"].take(match_ranks),
    }
    return pa.table({**usages, "similarity": similarity}).filter(
        pa.array(similarity > 0)
    )


def _split_into_chunks(labels: pa.Table, role: str) -> list[dict]:
    """Split one role's labels into chunks, storing each vector field as (rows, features, weights) sorted by feature."""
    ranks = np.flatnonzero(pc.equal(labels["role"], role))
    n_senders = -pc.struct_field(labels["usage"], "senders").to_numpy()
    sole_sender = _factorize(pc.struct_field(labels["usage"], "sole").combine_chunks())
    batches = (
        ranks[start : start + _CHUNK_SIZE]
        for start in range(0, len(ranks), _CHUNK_SIZE)
    )
    chunks = [
        {"rank": batch, "n_senders": n_senders[batch], "sole": sole_sender[batch]}
        for batch in batches
    ]
    vectors = labels["vectors"].combine_chunks()
    for field, lists in zip(vectors.type, vectors.flatten()):
        offsets = lists.offsets.to_numpy()
        features = _factorize(lists.values.field("feature"))
        weights = lists.values.field("weight").to_numpy()
        for chunk in chunks:
            rows, entries = _expand_ranges(
                offsets[chunk["rank"]],
                offsets[chunk["rank"] + 1] - offsets[chunk["rank"]],
            )
            order = np.argsort(features[entries])
            chunk[field.name] = (
                rows[order],
                features[entries[order]],
                weights[entries[order]],
            )
    return chunks


def _similarity_scores(queries: dict, targets: dict, likeness: Likeness) -> np.ndarray:
    """Compute the similarity matrix of a query chunk and a target chunk, with 0 for pairs that cannot match."""
    shape = len(queries["rank"]), len(targets["rank"])
    products = cache(lambda name: _inner_products(queries[name], targets[name], shape))
    sole_sender = queries["sole"][:, None]
    has_other_sender = (targets["n_senders"] > 1) | (
        (sole_sender >= 0) & (targets["sole"] >= 0) & (sole_sender != targets["sole"])
    )
    has_overlap = (products("shapes") > 0) & (
        (products("beside") > 0) | (products("topic") > 0)
    )
    pairs = np.flatnonzero(
        (targets["rank"] < queries["rank"][:, None]) & has_other_sender & has_overlap
    )

    similarity = likeness.similarities(lambda aspect: products(aspect).take(pairs))
    meets_threshold = similarity >= likeness.min_similarity
    i, j = np.divmod(pairs[meets_threshold], shape[1])
    n_query_words, n_target_words = (
        np.bincount(chunk["words"][0], minlength=n)
        for chunk, n in zip((queries, targets), shape)
    )
    has_word_conflict = (products("places")[i, j] > 0) & (
        products("words")[i, j] < np.minimum(n_query_words[i], n_target_words[j])
    )
    scores = np.zeros(shape)
    scores[i, j] = np.where(has_word_conflict, 0, similarity[meets_threshold])
    return scores


def _inner_products(
    queries: tuple, targets: tuple, shape: tuple[int, int]
) -> np.ndarray:
    """Compute pairwise inner products of two sparse chunks, using dense matrices only for frequent features."""

    def to_dense(
        rows: np.ndarray, features: np.ndarray, weights: np.ndarray, n_rows: int
    ) -> np.ndarray:
        matrix = np.zeros((n_rows, len(frequent_features)))
        mask = np.isin(features, frequent_features)
        matrix[rows[mask], np.searchsorted(frequent_features, features[mask])] = (
            weights[mask]
        )
        return matrix

    (rows, features, weights), (target_rows, target_features, target_weights) = (
        queries,
        targets,
    )
    starts, ends = (
        np.searchsorted(target_features, features, side) for side in ("left", "right")
    )
    is_frequent = (
        np.bincount(features, ends - starts) * _DENSE_THRESHOLD > shape[0] * shape[1]
    )
    frequent_features = np.flatnonzero(is_frequent)
    products = to_dense(*queries, shape[0]) @ to_dense(*targets, shape[1]).T
    i, j = _expand_ranges(starts, np.where(is_frequent[features], 0, ends - starts))
    np.add.at(
        products.reshape(-1),
        rows[i] * shape[1] + target_rows[j],
        weights[i] * target_weights[j],
    )
    return products


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two parallel arrays: the range index and the position of every element."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + lengths - np.cumsum(lengths))[range_ids],
    )


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as integers, with -1 for null."""
    return values.dictionary_encode().indices.fill_null(-1).to_numpy()
