"""Test sequence packing against whole-document tokenization and an exhaustive search for split points."""

import random
import zlib
from collections import defaultdict
from functools import cache, partial
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridmill.llm import queries
from gridmill.llm.packing import (
    SplitCosts,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from tests.compare import collect_rows
from tests.llm.inputs import EDGE_CASE_TEXTS, make_dataframe, generate_text


@pytest.fixture(scope="module")
def vocabulary():
    return queries.get_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def collect_sorted_pieces(pieces_df):
    return sorted(collect_rows(pieces_df), key=lambda piece: piece[5:7])


def count_sequence_tokens(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous and non-empty."""
    token_counts = defaultdict(int)
    for _, _, length, _, _, sequence_id, offset in pieces:
        assert offset == token_counts[sequence_id] and length > 0
        token_counts[sequence_id] += length
    return list(token_counts.values())


@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 2, 9, 30])),
        min_size=1,
        max_size=25,
    )
)
@settings(deadline=None, database=None)
def test_monotonic_queue_finds_minimum_cost_splits(segments):
    positions = [0, *accumulate(length for length, _ in segments)]
    penalties = [0, *(penalty for _, penalty in segments)]

    def compute_cost(start, end):
        return 10 - (end - start) + penalties[positions.index(end)]

    @cache
    def compute_min_cost(end):
        return min(
            (
                compute_min_cost(start) + compute_cost(start, end)
                for start in positions
                if 0 < end - start <= 10
            ),
            default=0,
        )

    splits = find_optimal_splits(positions, penalties, 10)
    assert (splits[0], splits[-1]) == (0, positions[-1]) and np.diff(splits).max() <= 10
    assert sum(map(compute_cost, splits, splits[1:])) == compute_min_cost(positions[-1])


def test_pieces_reconstruct_documents_in_order_regardless_of_partitioning(
    spark, vocabulary, encode
):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.choice([3, 30, 300])) for _ in range(120)]
    texts += [
        *EDGE_CASE_TEXTS,
        "It's é ́ ΟΔΟΣ 12<|endoftext|>x y\x1cz",
        "no end " * 900,
    ]
    docs = [(None, "first"), *enumerate(texts), (7, texts[7]), (7, "a tie")]

    pieces, repartitioned_pieces = (
        collect_sorted_pieces(
            pack_documents(
                make_dataframe(spark, "documents", docs, n_partitions),
                vocabulary,
                2,
                length=256,
                run_bytes=9000,
            )
        )
        for n_partitions in (1, 5)
    )

    assert (
        pieces == repartitioned_pieces and len({piece[5] >> 32 for piece in pieces}) > 2
    )
    assert max(count_sequence_tokens(pieces)) <= 256
    reconstructed = []
    for doc_id, start, length, ids, doc_tokens, _, _ in pieces:
        if start == 0:
            reconstructed.append((doc_id, doc_tokens, []))
        assert start == len(reconstructed[-1][2]) and len(ids) == 4 * length
        reconstructed[-1][2].extend(np.frombuffer(ids, "<u4").tolist())
    sorted_docs = [docs[0], *sorted(docs[1:], key=lambda doc: (doc[0], doc[1] or ""))]
    assert reconstructed == [
        (doc_id, len(encode(text)), encode(text)) for doc_id, text in sorted_docs
    ]


@pytest.mark.parametrize(
    ("after_sentence", "lengths"),
    [(1, [[7, 3], [4, 4]]), (20, [[7], [7], [4]])],
    ids=["cheap cuts", "dear cuts"],
)
def test_splits_at_sentence_boundary_only_when_padding_saved_outweighs_cost(
    spark, vocabulary, after_sentence, lengths
):
    docs_df = make_dataframe(
        spark, "documents", [(1, "a b. c d."), (2, "e f. g h."), (3, "i j.")]
    )
    pieces = collect_sorted_pieces(
        pack_documents(
            docs_df, vocabulary, 2, length=10, costs=SplitCosts(after_sentence)
        )
    )
    assert [
        [piece[2] for piece in pieces if piece[5] == sequence_id]
        for sequence_id in range(pieces[-1][5] + 1)
    ] == lengths


def test_packs_all_sample_tokens_with_little_padding(spark, sample, documents, encode):
    pieces = collect_sorted_pieces(queries.pack_documents(spark, sample.folder))

    token_ids = {doc_id: np.array(encode(text), "<u4") for doc_id, text, _ in documents}
    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert (checksum, doc_tokens) == (
            zlib.crc32(token_ids[doc_id][start : start + length]),
            len(token_ids[doc_id]),
        )
    token_counts = count_sequence_tokens(pieces)
    assert max(token_counts) <= 4096 and sum(token_counts) == sum(
        map(len, token_ids.values())
    ) > 0.98 * 4096 * len(token_counts)


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(
        make_dataframe(spark, "documents", []), vocabulary, 2
    ).isEmpty()


def test_sequences_decode_to_whole_sentences_with_whitespace_preserving_tokenizer(
    spark,
):
    tokenizer_path = queries.get_tokenizer_path("byte_bpe_50k.json")
    eos_id = 50256
    docs_df = make_dataframe(
        spark,
        "documents",
        [
            (1, "One  two three. Four five\nsix seven eight nine."),
            (2, None),
            (3, "Ten"),
        ],
    )

    sequences_df = assemble_sequences(
        pack_documents(docs_df, tokenizer_path, eos_id, length=7), pad_id=0, length=7
    )

    decode = partial(
        Tokenizer.from_file(tokenizer_path).decode, skip_special_tokens=False
    )
    actual = [
        (decode(np.frombuffer(ids, "<u4").tolist()), offsets)
        for _, ids, offsets in sorted(collect_rows(sequences_df))
    ]
    assert [
        (text.replace("<|endoftext|>", "$"), offsets) for text, offsets in actual
    ] == [
        ("One  two three.!!", [0]),
        (" Four five\n!!!!", [0]),
        ("six seven eight nine.$$", [0, 6]),
        ("Ten$!!!!!", [0]),
    ]
