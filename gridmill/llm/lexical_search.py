"""Reverse BM25 search: index the query items and stream the corpus against that index.

The corpus is never shuffled. An inverted index over the items' terms is broadcast, and one pass over the corpus
materializes the per-document frequencies of those terms. That table is used to compute the corpus statistics and is
then scored against the posting lists, with each task keeping a top-k heap per item. Scores are integers, so they do
not depend on summation order. See Robertson and Zaragoza, *The Probabilistic Relevance Framework* (2009).
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, octet_length

from gridmill.hot_keys import slice_count
from gridmill.llm.ordering import add_running_totals, uniform
from gridmill.llm.ranking import TopKHeaps, merge_top_k
from gridmill.llm.words import (
    TokenizedTexts,
    rebatch_by_bytes,
    lengths_to_offsets,
    ranges,
    sum_runs,
    split_words,
    text_or_empty,
)
from gridmill.workspace import materialize, new_folder

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Translation table for UTF-8 bytes: lowercases term bytes and maps all other bytes to a space.
_TERM_BYTES = bytes(
    code if re.match(TERM_PATTERN, chr(code)) else ord(" ") for code in range(256)
).lower()

_ITEM_BYTES = 64
_POSTINGS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with ``k1`` in tenths and ``b`` in hundredths. Omits the constant factor ``k1 + 1``."""

    k1_tenths: int = 12
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must lie between 0 and 100"
            )

    def term_weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return the inverse document frequency (IDF) of each term, in thousandths."""
        weights = (
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * freq + 1)))
            for freq in doc_freqs.tolist()
        )
        return np.fromiter(weights, np.int64)

    def length_factors(
        self, lengths: np.ndarray, n_docs: int, n_tokens: int
    ) -> np.ndarray:
        """Return the length normalization factor of each document, where 100 corresponds to the average length."""
        b = self.b_percent
        return np.fromiter(
            (100 - b + b * length * n_docs // n_tokens for length in lengths.tolist()),
            np.int64,
        )

    def saturation(
        self, term_freqs: np.ndarray, length_factors: np.ndarray
    ) -> np.ndarray:
        """Return the saturated term frequencies, in millionths of the term weight."""
        return (
            10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * length_factors)
        )


class ItemIndex(NamedTuple):
    """Inverted index over the query items.

    The postings for ``terms[t]`` are at ``starts[t]:starts[t + 1]`` in ``items`` (the item's position in
    ``item_ids``) and ``repeats`` (the term's frequency in that item).
    """

    item_ids: pa.Array
    terms: pa.Array
    starts: np.ndarray
    items: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, texts: pa.Table) -> "ItemIndex":
        """Build the index from a table with ``item_id`` and ``text`` columns."""
        encoded_ids = texts["item_id"].combine_chunks().dictionary_encode()
        tokens = split_terms(texts["text"])
        n_items = len(encoded_ids.dictionary)
        postings = tokens.ids.astype(np.int64) * n_items + np.repeat(
            encoded_ids.indices.to_numpy(), tokens.lengths
        )
        postings, term_freqs = np.unique(postings, return_counts=True)
        offsets = lengths_to_offsets(np.bincount(postings // n_items))
        return cls(
            encoded_ids.dictionary,
            tokens.vocabulary,
            offsets,
            postings % n_items,
            term_freqs,
        )


def search_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int,
    formula: Bm25 = Bm25(),
    *,
    index_bytes: int = 16 << 20,
) -> DataFrame:
    """Return each item's top ``k`` documents scoring above 0, as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``items`` has ``item_id`` and ``text``, and ``docs`` has ``doc_id`` and ``text``. Texts are tokenized with
    ``TERM_PATTERN``, with A-Z lowercased, and are never truncated. Each term is weighted by its frequency in the
    item. Ties are broken by ascending ``doc_id``.

    Each index is built from at most ``index_bytes`` of text plus one item. Larger item sets are split across
    multiple passes over the corpus, which does not affect the result.

    Rows with a null id are ignored. A null or empty text has no terms: such an item has no matches, and such a
    document is excluded from the corpus statistics. Rows that share an ``item_id`` form one item made of their
    distinct texts. ``docs`` is not deduplicated, so duplicate rows are counted and returned separately. If either
    input is empty, so is the result.
    """
    if k < 1 or index_bytes < 1:
        raise ValueError("k and index_bytes must be at least 1")
    spark = docs.sparkSession
    output_dir = new_folder(docs.sparkSession, "matches")
    corpus = docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), text_or_empty()
    )
    passes = _assign_search_passes(items, index_bytes)
    schema = passes.selectExpr(
        "item_id",
        "int(NULL) AS rank",
        "bigint(NULL) AS doc_id",
        "bigint(NULL) AS score",
    ).schema
    paths = {
        pass_id: f"{output_dir}/{pass_id}"
        for (pass_id,) in passes.select("turn").distinct().collect()
    }
    for pass_id, path in paths.items():
        local_index = ItemIndex.of(passes.filter(col("turn") == pass_id).toArrow())
        # Broadcast a plain tuple so executors can deserialize it without this package installed.
        index = spark.sparkContext.broadcast(tuple(local_index))
        term_counts = materialize(
            corpus.mapInArrow(
                partial(_count_terms, index),
                "doc_id long, length long, terms array<int>, tf array<int>",
            )
        )
        statistics = spark.sparkContext.broadcast(
            _compute_corpus_stats(term_counts, len(local_index.terms), formula)
        )
        partition_top_k = term_counts.filter("size(terms) > 0").mapInArrow(
            partial(_search_partition, index, statistics, formula, k),
            schema[:1].add("doc_id", "long").add("score", "long"),
        )
        merge_top_k(partition_top_k, "item_id", "doc_id", k).write.parquet(path)
        index.destroy()
        statistics.destroy()
    return spark.read.schema(schema).parquet(*paths.values())


def split_terms(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Tokenize non-null texts into matches of ``TERM_PATTERN``, lowercasing A-Z."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return split_words(
        pa.array([text.translate(_TERM_BYTES) for text in encoded], pa.large_string())
    )


def _assign_search_passes(items: DataFrame, index_bytes: int) -> DataFrame:
    """Deduplicate each item's texts and assign the item to a search pass, stored in the ``turn`` column."""
    texts = (
        items.select("item_id", text_or_empty())
        .filter("item_id IS NOT NULL AND text != ''")
        .distinct()
    )
    sizes = texts.groupBy("item_id").agg(
        F.sum(octet_length("text").cast("long") + _ITEM_BYTES).alias("size")
    )
    with_sort_key = sizes.withColumn("lot", uniform("item_id"))
    key_range = floor(col("lot") * slice_count(items))
    running_totals = add_running_totals(
        with_sort_key, [], key_range, ["lot", "item_id"], {"reached": col("size")}
    )
    passes = running_totals.selectExpr(
        "item_id", f"(reached - size) DIV {index_bytes} AS turn"
    )
    return materialize(texts.join(passes, "item_id"))


def _count_terms(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's ``length``, the indexed ``terms`` it contains, and their frequencies ``tf``."""
    indexed_terms = ItemIndex(*index.value).terms
    for batch in rebatch_by_bytes(batches, "text"):
        tokens = split_terms(batch["text"])
        term_ids = (
            pc.index_in(tokens.vocabulary, value_set=indexed_terms)
            .fill_null(-1)
            .to_numpy()[tokens.ids]
        )
        doc_indices = np.repeat(np.arange(len(batch)), tokens.lengths)
        pairs, counts = np.unique(
            (doc_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
        )
        offsets = lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(batch)))
        doc_terms, tf = (
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (pairs, counts)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "length": tokens.lengths,
                "terms": doc_terms,
                "tf": tf,
            }
        )


def _compute_corpus_stats(
    term_counts: DataFrame, vocab_size: int, formula: Bm25
) -> tuple[np.ndarray, int, int]:
    """Return the IDF of each indexed term, the number of documents with any tokens, and the total token count."""
    n_docs, n_tokens = term_counts.selectExpr(
        "count_if(length > 0)", "sum(length)"
    ).first()
    docs_per_term = (
        term_counts.selectExpr("explode(terms) AS term")
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(vocab_size, np.int64)
    doc_freqs[docs_per_term["term"].to_numpy()] = docs_per_term["count"].to_numpy()
    return formula.term_weights(doc_freqs, n_docs), n_docs, n_tokens


def _search_partition(
    shared_index: Broadcast,
    statistics: Broadcast,
    formula: Bm25,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    index, (idf, n_docs, n_tokens) = ItemIndex(*shared_index.value), statistics.value
    n_items = len(index.item_ids)
    postings_per_term = np.diff(index.starts)
    heaps = TopKHeaps(np.ones(n_items), k)
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        terms_per_doc = batch["terms"].value_lengths().to_numpy()
        term_ids, tf = (
            batch[name].flatten().to_numpy().astype(np.int64)
            for name in ("terms", "tf")
        )
        doc_indices = np.repeat(np.arange(len(batch)), terms_per_doc)
        offsets = lengths_to_offsets(terms_per_doc)
        norms = formula.length_factors(batch["length"].to_numpy(), n_docs, n_tokens)
        weights = idf[term_ids] * formula.saturation(tf, norms[doc_indices])
        n_postings = postings_per_term[term_ids]
        for start, stop in _split_by_postings(sum_runs(n_postings, offsets) + n_items):
            chunk = slice(offsets[start], offsets[stop])
            postings = ranges(index.starts[term_ids[chunk]], n_postings[chunk])
            cells = (
                np.repeat((doc_indices[chunk] - start) * n_items, n_postings[chunk])
                + index.items[postings]
            )
            scores = np.zeros((stop - start, n_items), np.int64)
            np.add.at(
                scores.reshape(-1),
                cells,
                np.repeat(weights[chunk], n_postings[chunk]) * index.repeats[postings],
            )
            rows, item_indices = np.nonzero(scores >= heaps.floors)
            heaps.offer(item_indices, doc_ids[start + rows], scores[rows, item_indices])
    item_indices, doc_ids, scores = heaps.contents()
    yield pa.record_batch(
        {
            "item_id": index.item_ids.take(item_indices),
            "doc_id": doc_ids,
            "score": scores,
        }
    )


def _split_by_postings(doc_costs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split documents into ``(start, stop)`` ranges, each with a total cost of about ``_POSTINGS_PER_BATCH``."""
    batch_ids = lengths_to_offsets(doc_costs)[:-1] // _POSTINGS_PER_BATCH
    return pairwise([*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(doc_costs)])
