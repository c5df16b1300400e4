"""Find near-duplicate texts using circulant MinHash, LSH banding and exact Jaccard verification.

One permutation shuffles a text's shingles, and circular shifts of a second one produce every value of its
signature; see Li and Li, *C-MinHash: Improving Minwise Hashing with Circulant Permutation* (2022). Texts
that match on a whole band are candidates, and every edge is verified against the full shingle sets.

Bucket sizes are not capped. Exact duplicates count once. Oversized candidate groups, caused by a shared passage
or many edits of one original, are regrouped by their rarest shingles, which only separates texts that cannot
be similar (the prefix and positional filters of Xiao et al., *Efficient Similarity Joins for Near Duplicate
Detection*, 2008). Groups that remain large are compared using the ``differences`` module, so a text never has
to be shuffled to more than one block of its group.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    max_by,
    sha2,
    struct,
    unhex,
    when,
)
from xxhash import xxh3_64_intdigest

from gridmill.llm.buckets import (
    node_block_id,
    component_roots,
    distinct_items,
    mix_bits,
    bloom_filter_rows,
    shared_buckets,
    with_components,
)
from gridmill.llm.differences import links_by_differences
from gridmill.llm.skew import compute_group_stats, join_skewed_groups
from gridmill.llm.words import (
    as_numpy,
    rebatch_by_bytes,
    factorize_rows,
    lengths_to_offsets,
    split_words,
    text_or_empty,
)
from gridmill.workspace import materialize, materialize_and_count

# Number of slots that shingles are hashed into, and the size of each permutation.
_NUM_SLOTS = 1 << 20
_SHINGLES_PER_BATCH = 2048

_BLOCK_SHINGLES = 1 << 20
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class MinHashSettings:
    """Texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent`` / 100.

    A pair with similarity ``s`` is missed with probability ``(1 - s ** band_rows) ** bands``: about one in eight
    million at 0.8. A task compares ``block_texts`` texts at a time, or as many as differ from a shared pivot by
    a total of ``block_differences`` shingles. Neither setting affects the false negative bound.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 5
    block_texts: int = 256
    block_differences: int = 1 << 20
    seed: int = 0

    def __post_init__(self):
        sizes = (
            self.shingle_words,
            self.bands,
            self.band_rows,
            self.block_texts,
            self.block_differences,
        )
        if min(sizes) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "percent must lie between 1 and 100, and all sizes must be positive"
            )


def find_near_duplicate_texts(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each ``doc_id`` in ``docs`` (``doc_id``, ``text``).

    Words are compared after ASCII lowercasing, and a text shorter than one shingle counts as a single shingle.
    ``component_id`` is the minimum ``doc_id`` in the connected component, and that document is marked ``kept``.

    A null or blank text has no shingles and matches nothing. Long texts are never truncated. Rows that share
    a ``doc_id`` count as one document, using the text with the highest SHA-256; rows with a null ``doc_id`` are
    dropped. Empty input returns no rows.
    """
    return _cluster_documents(docs, settings).selectExpr(
        "node AS doc_id", "size AS n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return one unchanged row of ``docs`` for each document that ``find_near_duplicate_texts`` keeps."""
    duplicates = materialize(
        _cluster_documents(docs, settings)
        .filter("NOT kept OR n_rows > 1")
        .select("node", "digest", "kept")
    )
    rows = _select_text_digests(docs, struct("*").alias("document"))
    # Shuffle only the rows that might be dropped.
    candidates = bloom_filter_rows(rows, duplicates).join(
        duplicates.withColumnRenamed("digest", "chosen"), "node", "left"
    )
    deduplicated = candidates.filter(
        "ifnull(kept AND digest = chosen, true)"
    ).dropDuplicates(["node"])
    return (
        bloom_filter_rows(rows, duplicates, "anti")
        .select("document.*")
        .union(deduplicated.select("document.*"))
    )


def hash_shingles(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    windows, counts = words.windows(shingle_words)
    # The last entry is the padding hash for texts shorter than one shingle.
    word_hashes = np.array(
        [*map(xxh3_64_intdigest, as_numpy(words.vocabulary.cast(pa.binary()))), 0],
        np.uint64,
    )
    hashes = np.zeros(len(windows), np.uint64)
    for column in windows.T:
        hashes = mix_bits(hashes + word_hashes[column])
    return map(_deduplicate, np.split(hashes, lengths_to_offsets(counts)[1:-1]))


class CirculantMinHash:
    """MinHash where signature value ``k`` is the minimum ``second[first[slot] + k]`` over a set, with wraparound."""

    def __init__(self, num_hashes: int, seed: int):
        rng = np.random.RandomState(seed)
        self.first, self.second = (
            rng.permutation(_NUM_SLOTS).astype(np.int32) for _ in range(2)
        )
        wrapped = np.concatenate([self.second, self.second[: num_hashes - 1]])
        self._shifts = np.lib.stride_tricks.sliding_window_view(wrapped, num_hashes)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of one set of shingle hashes."""
        slots = self.first[_hashes_to_slots(hashes)]
        min_hashes = np.full(self._shifts.shape[1], _NUM_SLOTS, np.int32)
        for start in range(0, len(slots), _SHINGLES_PER_BATCH):
            np.minimum(
                min_hashes,
                self._shifts[slots[start : start + _SHINGLES_PER_BATCH]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes


def compute_adjacency_matrix(texts: pa.Array, settings: MinHashSettings) -> np.ndarray:
    """Return a boolean matrix of the matching texts in a block. Shingles are compared by words, not by hash."""
    windows, counts = split_words(pc.ascii_lower(texts)).windows(settings.shingle_words)
    n_texts = len(counts)
    entries = factorize_rows(windows).astype(np.int64) * n_texts + np.repeat(
        np.arange(n_texts), counts
    )
    shingle_ids, text_ids = np.divmod(_deduplicate(entries), n_texts)
    sizes = np.bincount(text_ids, minlength=n_texts)

    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    text_ids = text_ids[shared_mask]
    overlap = np.zeros((n_texts, n_texts))
    n_columns = int(is_shared.sum())
    step = _MATRIX_CELLS // n_texts
    for start in range(0, n_columns, step):
        chunk = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((n_texts, min(step, n_columns - start)), np.float32)
        incidence[text_ids[chunk], columns[chunk] - start] = 1
        overlap += incidence @ incidence.T
    return (overlap > 0) & (
        100 * overlap >= settings.percent * (sizes[:, None] + sizes - overlap)
    )


def _deduplicate(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_NUM_SLOTS - 1)


def _select_text_digests(docs: DataFrame, *extra_cols) -> DataFrame:
    digest = unhex(sha2(text_or_empty(), 256)).alias("digest")
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("node"), digest, *extra_cols
    )


def _cluster_documents(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    texts = _select_text_digests(docs, text_or_empty())
    max_sketch = F.max(struct("digest", "size", "keys")).alias("sketch")
    sketches = (
        _compute_band_keys(texts, settings)
        .groupBy("node")
        .agg(max_sketch, count("*").alias("n_rows"))
    )
    items = materialize(sketches.select("node", "n_rows", "sketch.*"))
    items = items.withColumn("fingerprint", when(col("size") > 0, col("digest")))
    unique_items = distinct_items(items, "keys")

    entries = shared_buckets(
        unique_items.select("node", "keys"), F.min("node").alias("pivot")
    )
    members = materialize(entries.select("pivot", "node").distinct())
    member_items = items.join(members.select("node").distinct(), "node", "semi").select(
        "node", "digest", "size"
    )
    candidates = bloom_filter_rows(texts, members).join(
        member_items, ["node", "digest"]
    )
    candidates = materialize(
        candidates.dropDuplicates(["node", "digest"]).drop("digest")
    )

    edges = _verify_candidates(
        _split_large_neighbourhoods(members, candidates, settings), candidates, settings
    )
    return with_components(items.drop("keys"), unique_items.drop("keys"), edges)


def _compute_band_keys(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Replace each text with its shingle count and one LSH key per band."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = CirculantMinHash(settings.bands * settings.band_rows, settings.seed)
        for batch in rebatch_by_bytes(batches, "text"):
            shingle_sets = list(hash_shingles(batch["text"], settings.shingle_words))
            signatures = np.array(
                [hasher.signature(hashes) for hashes in shingle_sets], np.uint64
            )
            keys = mix_bits(np.arange(1, settings.bands + 1, dtype=np.uint64))
            for row in range(settings.band_rows):
                keys = mix_bits(keys + signatures[:, row :: settings.band_rows])
            sizes = pa.array(map(len, shingle_sets), pa.int64())
            keys = pa.ListArray.from_arrays(
                np.arange(len(shingle_sets) + 1) * settings.bands,
                keys.view(np.int64).ravel(),
            )
            yield batch.drop_columns("text").append_column("size", sizes).append_column(
                "keys", keys
            )

    return texts.mapInArrow(
        sketch_partition, "node long, digest binary, size long, keys array<long>"
    )


def _split_large_neighbourhoods(
    members: DataFrame, candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Split candidate groups larger than one block into groups of texts that share a rare shingle."""
    is_oversized = col("group_size") > settings.block_texts
    members, n_oversized = materialize_and_count(
        join_skewed_groups(
            members, compute_group_stats(members, "pivot"), "pivot", "node"
        ),
        is_oversized,
    )
    small_groups = members.filter(~is_oversized).select("pivot", "node")
    if not n_oversized:
        return small_groups

    skewed_nodes = members.filter(is_oversized).select("node")
    skewed_texts = materialize(
        bloom_filter_rows(candidates, skewed_nodes).join(
            skewed_nodes.distinct(), "node", "semi"
        )
    )
    # Use the most typical text as the pivot: among many edits of one original, it matches most of the others.
    pivot = max_by("node", struct("typicality", "node")).alias("pivot")
    entries = shared_buckets(
        materialize(_compute_prefix_filter_keys(skewed_texts, settings)),
        pivot,
        F.min("size").alias("least"),
    )
    # Texts that share none of their rarer shingles overlap in at most (size - place) shingles.
    positional_filter = f"(100 + {settings.percent}) * (size - place) >= {settings.percent} * (size + least)"
    return materialize(
        small_groups.union(
            entries.filter(positional_filter).select("pivot", "node")
        ).distinct()
    )


def _compute_prefix_filter_keys(
    texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Select enough of each text's rarest shingles as ``keys`` that any two matching texts must share one.

    The guarantee holds for any shingle order, so a table of ``_NUM_SLOTS`` approximate counts is enough to rank them.
    """

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_SLOTS, np.int64)
        for batch in rebatch_by_bytes(batches, "text"):
            hashes = np.sort(
                np.concatenate(
                    list(hash_shingles(batch["text"], settings.shingle_words))
                )
            )
            # Count only repeats so that the many singleton shingles do not mask the frequent ones.
            counts += np.bincount(
                _hashes_to_slots(hashes[1:][hashes[1:] == hashes[:-1]]),
                minlength=_NUM_SLOTS,
            )
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "repeats": counts[counts > 0]}
        )

    slot_counts = (
        texts.select("text")
        .mapInArrow(count_repeats, "slot long, repeats long")
        .groupBy("slot")
        .sum("repeats")
        .toArrow()
    )
    repeats = np.zeros(_NUM_SLOTS, np.float32)
    repeats[slot_counts[0].to_numpy()] = slot_counts[1].to_numpy()
    broadcast_repeats = texts.sparkSession.sparkContext.broadcast(repeats)

    def select_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            typicality, keys = [], []
            for hashes in hash_shingles(batch["text"], settings.shingle_words):
                frequency = broadcast_repeats.value[_hashes_to_slots(hashes)]
                prefix = np.argsort(frequency, kind="stable")[
                    : len(hashes) * (100 - settings.percent) // 100 + 1
                ]
                typicality.append(float(np.log1p(frequency[prefix]).mean()))
                keys.append(hashes[prefix].view(np.int64))
            columns = {
                "node": batch["node"],
                "size": batch["size"],
                "typicality": typicality,
                "keys": keys,
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        select_prefixes, "node long, size long, typicality double, keys array<long>"
    )


def _verify_candidates(
    members: DataFrame, candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return edges that give each candidate group the same connected components as an all-pairs comparison.

    The texts in each block are first compared with each other and with the pivot. If a multi-block group still has
    members disconnected from the pivot, their differences from it generate more candidate edges, which are then
    verified against the texts.
    """
    is_disconnected = expr("differences IS NOT NULL AND root != pivot")
    first_pass, n_disconnected = materialize_and_count(
        _link_blocks(members, candidates, settings), is_disconnected
    )
    if not n_disconnected:
        return first_pass.select("node", "root")
    candidate_edges = links_by_differences(
        first_pass.dropna(subset="differences"),
        settings.percent,
        settings.block_differences,
    )
    partner_groups = materialize(
        candidate_edges.selectExpr("partner AS pivot", "node").distinct()
    )
    return first_pass.union(_link_blocks(partner_groups, candidates, settings)).select(
        "node", "root"
    )


def _link_blocks(
    members: DataFrame, candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Find the component ``root`` of each ``node`` within its block, which is the ``pivot`` if they are connected.

    In a multi-block group, ``differences`` is the symmetric difference of the node's and the pivot's shingle sets.
    """

    def link_block(block: pa.Table) -> pa.Table:
        nodes = block["node"].to_numpy()
        block = block.take(np.lexsort((nodes, nodes != block["pivot"].to_numpy())))
        texts = block["text"].combine_chunks()
        differences = [None] * len(block)
        if block["blocks"][0].as_py() > 1:
            shingle_sets = list(hash_shingles(texts, settings.shingle_words))
            differences = [
                np.setxor1d(hashes, shingle_sets[0], assume_unique=True).view(np.int64)
                for hashes in shingle_sets
            ]
        roots = block["node"].take(
            component_roots(compute_adjacency_matrix(texts, settings))
        )
        edges = block.select(["pivot", "node", "size"]).append_column("root", roots)
        return edges.append_column(
            "differences", pa.array(differences, pa.list_(pa.int64()))
        )[1:]

    members = members.filter("node != pivot")
    member_sizes = members.join(candidates.select("node", "size"), "node")
    required_blocks = greatest(
        count("*") / settings.block_texts, F.sum("size") / _BLOCK_SHINGLES
    )
    group_stats = compute_group_stats(
        member_sizes, "pivot", least(ceil(required_blocks), count("*")).alias("blocks")
    )
    block_members = join_skewed_groups(members, group_stats, "pivot", "node").select(
        "pivot",
        "blocks",
        node_block_id("blocks").alias("block"),
        explode(array("node", "pivot")).alias("member"),
    )
    with_texts = (
        block_members.withColumnRenamed("member", "node")
        .distinct()
        .join(candidates, "node")
    )
    schema = "pivot long, node long, size long, root long, differences array<long>"
    return with_texts.groupBy("pivot", "block").applyInArrow(link_block, schema)
