"""Test token counts against the ``tokenizers`` unigram model and an exhaustive search."""

import math
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from gridmill.llm import queries
from gridmill.llm.token_counts import (
    SPACE_MARKER,
    ForwardTrie,
    count_tokens,
    load_unigram_vocabulary,
)
from tests.compare import assert_rows, assert_same_rows, collect_rows
from tests.llm.inputs import EDGE_CASE_TEXTS, make_dataframe

PIECE_LOG_PROBS = {
    "a": -3.0,
    "b": -3.5,
    "ab": -4.0,
    "ba": -7.0,
    "aba": -5.25,
    "bbab": -6.0,
}


@pytest.fixture(scope="module")
def vocabulary():
    return load_unigram_vocabulary(
        queries.get_tokenizer_path(queries.COUNTING_VOCABULARY)
    )


@pytest.fixture(scope="module")
def count(vocabulary):
    min_log_prob = min(vocabulary.values())
    fallback_pieces = [
        ("<unk>", min_log_prob),
        *((f"<0x{byte:02X}>", min_log_prob) for byte in range(256)),
    ]
    model = Unigram(
        [*fallback_pieces, *vocabulary.items()], unk_id=0, byte_fallback=True
    )
    return lambda text: (
        sum(len(model.tokenize(SPACE_MARKER + part)) for part in text.split(" "))
        if text
        else 0
    )


@given(st.lists(st.text("ab", min_size=1, max_size=9), max_size=8))
@settings(deadline=None, database=None)
def test_trie_scores_each_prefix_once_and_matches_brute_force(pretokens):
    @cache
    def compute_best_score(text):
        return max(
            (
                compute_best_score(text[: -len(piece)]) + PIECE_LOG_PROBS[piece]
                for piece in PIECE_LOG_PROBS
                if text.endswith(piece)
            ),
            default=0,
        )

    trie = ForwardTrie(PIECE_LOG_PROBS)
    assert [trie.scores[trie.insert(pretoken)] for pretoken in pretokens] == list(
        map(compute_best_score, pretokens)
    )
    assert len(trie.scores) == 1 + len(
        {text[: end + 1] for text in pretokens for end in range(len(text))}
    )


def test_ties_prefer_longer_piece_and_unknown_characters_use_byte_fallback(spark):
    docs_df = make_dataframe(spark, "documents", [(1, "aa aa"), (2, "é😀")])
    result_df = count_tokens(docs_df, {SPACE_MARKER: -1.0, "a": -1.0, "aa": -2.0})
    assert_rows(result_df, [(1, 2, 4, -6.0), (2, 1, 7, -25.0)])


def test_converts_merge_ranks_to_probability_distribution(vocabulary):
    assert sum(map(math.exp, vocabulary.values())) == pytest.approx(1)
    assert (
        vocabulary[f"{SPACE_MARKER}the"] > vocabulary[f"{SPACE_MARKER}theory"]
        and "<s>" not in vocabulary
    )


def test_sample_counts_match_unigram_tokenizer(spark, sample, documents, count):
    actual = collect_rows(
        queries.count_tokens(spark, sample.folder).select("doc_id", "n_tokens")
    )

    assert_same_rows(actual, [(doc_id, count(text)) for doc_id, text, _ in documents])
    bpe_tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.COUNTING_VOCABULARY)
    )
    bpe_total = sum(
        map(
            len, bpe_tokenizer.encode([text for _, text, _ in documents], num_threads=1)
        )
    )
    assert sum(n_tokens for _, n_tokens in actual) == pytest.approx(bpe_total, rel=0.02)


def test_counts_edge_case_and_duplicate_rows_independently(spark, vocabulary, count):
    docs = [*enumerate(EDGE_CASE_TEXTS), (None, "no  id"), (3, "one")]
    result_df = count_tokens(
        make_dataframe(spark, "documents", docs), vocabulary
    ).select("doc_id", "n_tokens")
    assert_rows(result_df, [(doc_id, count(text)) for doc_id, text in docs])


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(
        make_dataframe(spark, "documents", []), PIECE_LOG_PROBS
    ).isEmpty()
