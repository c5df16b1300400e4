"""Test the HMM against brute-force path enumeration, and document scores against SQL and held-out text."""

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from gridmill.llm import queries, sql
from gridmill.llm.hmm import HiddenMarkovModel
from gridmill.llm.language_model import (
    CLASSES,
    COUNT_UNIT,
    END_TOKEN,
    score_documents,
    train_language_model,
)
from gridmill.llm.words import lengths_to_offsets
from tests.compare import collect_rows
from tests.llm.inputs import (
    EDGE_CASE_TEXTS,
    make_arrow_table,
    make_dataframe,
    split_lowercase_words,
    generate_text,
    run_sql,
)

SEQUENCES = [[0, 1, 3], [2], [], [3, 3, 0, 1, 2], [1, 0, 0]]
FLAT_SEQUENCES = np.array(sum(SEQUENCES, [])), lengths_to_offsets(
    list(map(len, SEQUENCES))
)


@pytest.fixture
def hmm():
    rng = np.random.default_rng(0)
    return HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )


def compute_path_probabilities(hmm, symbols):
    return {
        path: hmm.start[path[0]]
        * hmm.transition[path[:-1], path[1:]].prod()
        * hmm.emission[symbols, path].prod()
        for path in product(range(len(hmm.start)), repeat=len(symbols))
    }


def test_likelihoods_and_counts_match_path_enumeration(hmm):
    likelihoods = np.zeros(len(SEQUENCES))
    counts = np.zeros((8, 3))
    for i, symbols in enumerate(SEQUENCES):
        path_probs = compute_path_probabilities(hmm, symbols) if symbols else {}
        for path, probability in path_probs.items():
            likelihoods[i] = np.log10(sum(path_probs.values()))
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(
                counts, (rows, path + path), probability / sum(path_probs.values())
            )

    assert np.allclose(hmm.log10_likelihoods(*FLAT_SEQUENCES), likelihoods)
    assert np.allclose(hmm.expected_counts(*FLAT_SEQUENCES), counts)
    tolerance = np.append(np.zeros(4), np.bincount(FLAT_SEQUENCES[0]) * COUNT_UNIT / 2)
    assert (
        np.abs(hmm.expected_counts(*FLAT_SEQUENCES, COUNT_UNIT) - counts)
        <= tolerance[:, None] + 1e-12
    ).all()


@pytest.mark.parametrize("switch", [0.2, 1e-9, 1e-60])
def test_long_low_probability_sequences_match_log_space_forward_backward(switch):
    transition = np.array([[1 - switch, switch], [switch, 1 - switch]])
    model = HiddenMarkovModel(
        np.array([0.3, 0.7]),
        transition,
        np.array([[0.5, 1e-80], [1e-80, 0.9], [0.5, 0.1]]),
    )
    offsets = lengths_to_offsets([700, 0, 1, 100, 101, 700])
    symbols = np.random.default_rng(1).integers(3, size=offsets[-1])

    log_start, log_transition, log_emission = map(np.log, model)
    likelihoods = np.zeros(6)
    emission_counts = np.zeros((3, 2))
    for i in np.flatnonzero(np.diff(offsets)):
        sequence = symbols[offsets[i] : offsets[i + 1]]
        forward = [log_start + log_emission[sequence[0]]]
        backward = [np.zeros(2)]
        for forward_symbol, backward_symbol in zip(sequence[1:], sequence[:0:-1]):
            forward.append(
                np.logaddexp.reduce(forward[-1][:, None] + log_transition)
                + log_emission[forward_symbol]
            )
            backward.append(
                np.logaddexp.reduce(
                    log_transition + log_emission[backward_symbol] + backward[-1],
                    axis=1,
                )
            )
        likelihoods[i] = np.logaddexp.reduce(forward[-1])
        np.add.at(
            emission_counts,
            sequence,
            np.exp(np.add(forward, backward[::-1]) - likelihoods[i]),
        )

    counts = model.expected_counts(symbols, offsets)
    assert np.allclose(
        model.log10_likelihoods(symbols, offsets), likelihoods / np.log(10), rtol=1e-10
    )
    assert np.allclose(counts[3:], emission_counts) and np.allclose(
        [counts[0].sum(), counts[1:3].sum()], [5, len(symbols) - 5]
    )


def collect_model(model):
    """Collect the emissions to the driver and return an in-memory HMM and a token-to-symbol function."""
    states = model.states
    words = sorted(collect_rows(model.words.dropna().select("word", "expected")))
    symbol_by_word = {word: CLASSES + index for index, (word, _) in enumerate(words)}
    emission_counts = (
        np.vstack([states.class_expected, [expected for _, expected in words]]) + 0.1
    )

    def get_symbol(token):
        return symbol_by_word.get(token) or zlib.crc32(token[-3:].encode()) % CLASSES

    return (
        HiddenMarkovModel(
            states.start,
            states.transition,
            emission_counts / emission_counts.sum(axis=0),
        ),
        get_symbol,
    )


def test_multi_block_training_iteration_matches_in_memory_for_large_vocabulary(spark):
    rng = random.Random(6)
    words = [
        *(f"w{index}" for index in range(70_000) for _ in range(2)),
        *generate_text(rng, 20_000).split(),
    ]
    rng.shuffle(words)
    texts = [words[start : start + 200] for start in range(0, len(words), 200)]
    docs_df = make_dataframe(spark, "documents", enumerate(map(" ".join, texts)))

    (initial_hmm, get_symbol), (trained_hmm, _) = (
        collect_model(
            train_language_model(
                docs_df,
                states=3,
                iterations=iterations,
                min_count=2,
                block_bytes=150_000,
            )
        )
        for iterations in (0, 1)
    )

    symbols = np.array(
        [get_symbol(token) for text in texts for token in (*text, END_TOKEN)]
    )
    flat_sequences = symbols, lengths_to_offsets([len(text) + 1 for text in texts])
    start, transition, emission_counts = np.split(
        initial_hmm.expected_counts(*flat_sequences, COUNT_UNIT) + 0.1, [1, 4]
    )
    assert len(emission_counts) > CLASSES + 70_000
    assert np.allclose(
        trained_hmm.emission,
        emission_counts / emission_counts.sum(axis=0),
        rtol=1e-5,
        atol=0,
    )
    assert np.allclose(
        trained_hmm.transition, transition / transition.sum(axis=1, keepdims=True)
    )
    assert np.allclose(trained_hmm.start, start / start.sum())
    assert (
        trained_hmm.log10_likelihoods(*flat_sequences).sum()
        > initial_hmm.log10_likelihoods(*flat_sequences).sum()
    )


def test_scores_are_exact_for_frequent_rare_and_unseen_words(spark, without_broadcasts):
    rng = random.Random(7)
    train_texts = [
        *(generate_text(rng, 80).title() for _ in range(60)),
        *EDGE_CASE_TEXTS,
    ]
    docs = [
        *enumerate([*train_texts[50:], generate_text(rng, 20_000), "Never SEEN seen"]),
        (0, train_texts[50]),
        (None, "ba de"),
    ]

    model = train_language_model(
        make_dataframe(spark, "documents", enumerate(train_texts)),
        states=3,
        iterations=2,
    )
    actual = collect_rows(
        score_documents(
            make_dataframe(spark, "documents", docs), model, block_bytes=30_000
        )
    )

    hmm, get_symbol = collect_model(model)
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_lowercase_words(text), END_TOKEN]
    )
    class_totals = Counter()
    for token, count in counts.items():
        class_totals[get_symbol(token)] += count + 0.1
    assert len(hmm.emission) - CLASSES == sum(
        count >= 4 for count in counts.values()
    ) and len(actual) == len(docs)
    for doc_id, *scores in actual:
        tokens = [*split_lowercase_words(dict(docs)[doc_id]), END_TOKEN]
        train_counts = np.array([counts[token] for token in tokens])
        score = 0
        state_probs = hmm.start
        for token, count in zip(tokens, train_counts):
            joint = state_probs * hmm.emission[get_symbol(token)]
            in_class_prob = (
                (count + 0.1) / (class_totals[get_symbol(token)] + 0.1)
                if count < 4
                else 1
            )
            score = score + np.log10(joint.sum() * in_class_prob)
            state_probs = joint / joint.sum() @ hmm.transition
        base_score = np.log10(
            (train_counts + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
        ).sum()
        assert scores == pytest.approx(
            [
                len(tokens),
                np.count_nonzero(train_counts),
                counts.total(),
                base_score,
                score,
            ],
            rel=1e-9,
        )


def test_scores_word_that_is_rare_in_training_but_frequent_in_input(spark):
    model = train_language_model(
        make_dataframe(spark, "documents", [(0, "seldom " + "often " * 9)]),
        states=2,
        iterations=1,
    )
    docs_df = make_dataframe(
        spark, "documents", [(i, "seldom unseen seldom often") for i in range(2000)]
    )

    actual = collect_rows(
        score_documents(docs_df, model).select(
            "doc_id", "n_tokens", "n_known", "base_score"
        )
    )

    base_score = np.log10((np.array([1, 0, 1, 9, 1]) + 0.1) / (11 + 0.1 * 4)).sum()
    assert np.allclose(
        sorted(actual), [(i, 5, 4, base_score) for i in range(2000)], rtol=1e-9
    )


def test_sample_baseline_matches_sql_and_hmm_outperforms_it_on_held_out_text(
    spark, sample, documents
):
    actual = sorted(collect_rows(queries.score_documents(spark, sample.folder)))

    held_out = [zlib.crc32(str(doc[0]).encode()) % 10 == 0 for doc in documents]
    table = make_arrow_table("documents", documents).append_column(
        "held_out", pa.array(held_out)
    )
    assert [row[1] for row in actual] == held_out
    expected = sorted(run_sql(sql.UNIGRAM_SCORES_SQL, documents=table))
    assert np.allclose([(row[0], *row[2:6]) for row in actual], expected, rtol=1e-9)
    gains = [
        (score - base_score) / n_tokens
        for _, is_held_out, n_tokens, _, _, base_score, score in actual
        if is_held_out
    ]
    assert np.median(gains) > 0.15 and np.mean(np.array(gains) > 0) > 0.9


def test_model_trained_on_empty_corpus_can_score_documents(spark):
    empty_df = make_dataframe(spark, "documents", [])
    model = train_language_model(empty_df)

    ((*counts, base_score, score),) = collect_rows(
        score_documents(make_dataframe(spark, "documents", [(1, "a b")]), model)
    )

    assert counts == [1, 3, 0, 0] and base_score == 0 and -20 < score < 0
    assert score_documents(empty_df, model).isEmpty()
