"""Count the tokens of a unigram tokenizer, reusing the segmentation of shared prefixes.

The best segmentation of a pre-token extends the best segmentation of one of its prefixes. Distinct
pre-tokens are therefore inserted into a trie whose nodes store the forward score and token count of their
prefix, and a pre-token's count is read from its terminal node. See Kudo, *Subword Regularization* (2018).
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from gridmill.llm.words import (
    WordCache,
    rebatch_by_bytes,
    dictionary_encode_tokens,
    cache_per_worker,
    text_or_empty,
)

# SentencePiece's space marker, and its penalty for unknown characters relative to the lowest piece score.
SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

_WORDS_PER_TRIE = 50_000


def load_unigram_vocabulary(model_file: str) -> dict[str, float]:
    """Load the non-special pieces of a SentencePiece model with their natural log probabilities.

    A BPE model stores integer merge ranks instead, which are converted to probabilities using Zipf's law. Token
    counts are then those of a unigram tokenizer with the same pieces, and only approximate the BPE counts.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(model.vocab_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    if np.array_equal(scores, scores.round()):
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights.sum())
    return dict(zip(model.id_to_piece(ids), scores.tolist()))


def count_tokens(docs: DataFrame, vocabulary: Mapping[str, float]) -> DataFrame:
    """Compute ``n_pretokens``, ``n_tokens`` and ``log_probability`` for each row of ``docs`` (``doc_id``, ``text``).

    ``vocabulary`` maps pieces to log probabilities. Each text is split on spaces into pre-tokens, which are prefixed
    with ``SPACE_MARKER`` and tokenized by their most probable segmentation. An out-of-vocabulary character, such as
    a line feed, falls back to one token per UTF-8 byte. Ties between segmentations go to the one with the longer
    last piece. No shuffle is required.

    A null or empty text has no tokens, and runtime is linear in the length of a text or pre-token. Duplicate rows
    and rows with a null ``doc_id`` are counted like any other, and empty input produces an empty result.
    """
    if not vocabulary:
        raise ValueError("the vocabulary has no pieces")
    get_segmenter = cache_per_worker(
        docs.sparkSession, _build_segmenter, dict(vocabulary)
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, "text"):
            words = pc.split_pattern(chunk["text"], " ")
            pretokens = dictionary_encode_tokens(
                pc.if_else(
                    pc.equal(chunk["text"], ""), pa.scalar([], words.type), words
                )
            )
            stats = get_segmenter()(pretokens.vocabulary)
            totals = {
                field.name: pretokens.totals(stats.field(field.name).to_numpy())
                for field in stats.type
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_pretokens": pretokens.lengths, **totals}
            )

    input_df = docs.select(col("doc_id").cast("long"), text_or_empty())
    return input_df.mapInArrow(
        count_partition_tokens,
        "doc_id long, n_pretokens long, n_tokens long, log_probability double",
    )


class ForwardTrie:
    """A trie of pre-tokens. ``scores[n]`` and ``counts[n]`` are the best score and token count of node ``n``'s prefix."""

    def __init__(self, vocabulary: Mapping[str, float]):
        # Also index suffixes that are not pieces themselves, so a lookup miss means no longer piece can match.
        self._endings = {
            piece[start:]: -math.inf
            for piece in vocabulary
            for start in range(1, len(piece))
        }
        self._endings.update(vocabulary)
        self._unknown = min(vocabulary.values()) - _UNKNOWN_PENALTY
        self.clear()

    def clear(self) -> None:
        """Remove all pre-tokens from the trie."""
        self._children: dict[int, int] = {}
        self.scores, self.counts = [0.0], [0]

    def insert(self, pretoken: str) -> int:
        """Insert a pre-token, scoring only new prefixes, and return its terminal node."""
        children, path = self._children, [0]
        for character in pretoken:
            edge = path[-1] * 0x110001 + ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._extend(pretoken, path)
            path.append(node)
        return path[-1]

    def _extend(self, pretoken: str, path: list[int]) -> int:
        """Create the next node on ``path`` from the best segmentation ending at that position, and return its index."""
        suffix_scores = self._endings
        scores = self.scores
        end = len(path)
        predecessor, n_tokens = path[-1], 1
        score = suffix_scores.get(pretoken[end - 1], -math.inf)
        if score == -math.inf:
            score = self._unknown
            n_tokens = len(pretoken[end - 1].encode())
        best_score = scores[predecessor] + score
        for start in range(end - 2, -1, -1):
            score = suffix_scores.get(pretoken[start:end])
            if score is None:
                break
            score += scores[path[start]]
            if score >= best_score:
                best_score = score
                predecessor = path[start]
                n_tokens = 1
        scores.append(best_score)
        self.counts.append(self.counts[predecessor] + n_tokens)
        return len(scores) - 1


def _build_segmenter(vocabulary: Mapping[str, float]) -> WordCache:
    trie = ForwardTrie(vocabulary)

    def segment_words(words: list[str]) -> pa.Array:
        counts = np.zeros(len(words), np.int64)
        scores = np.zeros(len(words))
        # Clear the trie periodically to bound memory. Inserting in sorted order preserves almost all prefix sharing.
        for n_processed, index in enumerate(
            sorted(range(len(words)), key=words.__getitem__)
        ):
            if n_processed % _WORDS_PER_TRIE == 0:
                trie.clear()
            terminal = trie.insert(SPACE_MARKER + words[index])
            counts[index], scores[index] = trie.counts[terminal], trie.scores[terminal]
        return pa.StructArray.from_arrays(
            [counts, scores], ["n_tokens", "log_probability"]
        )

    return WordCache(segment_words)
