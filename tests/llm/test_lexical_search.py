"""Test BM25 search against brute-force scoring of every item-document pair."""

import math
import random
import re
from collections import Counter

import pytest

from gridmill.llm import queries, sql
from gridmill.llm.lexical_search import Bm25, search_documents
from tests.compare import assert_rows
from tests.llm.inputs import (
    EDGE_CASE_TEXTS,
    make_arrow_table,
    make_dataframe,
    split_lowercase_words,
    generate_text,
    read_rows,
    run_sql,
)


def terms(text):
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", " ".join(split_lowercase_words(text))
    )


def rank_by_bm25(items, docs, k, k1, b):
    doc_term_counts = [
        (doc_id, Counter(terms(text)))
        for doc_id, text in docs
        if doc_id is not None and terms(text)
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_frequencies = Counter(term for _, counts in doc_term_counts for term in counts)

    def compute_score(query_terms, counts):
        length_norm = 100 - b + b * counts.total() * n_docs // n_terms
        term_stats = (
            ((2 * n_docs + 2) / (2 * doc_frequencies[term] + 1), counts[term])
            for term in query_terms
        )
        weights = ((math.floor(1000 * math.log(ratio)), tf) for ratio, tf in term_stats)
        return sum(
            idf * (10**9 * tf // (1000 * tf + k1 * length_norm))
            for idf, tf in weights
            if tf
        )

    for item_id in {item_id for item_id, _ in items} - {None}:
        query_terms = [
            term
            for row_id, text in set(items)
            if row_id == item_id
            for term in terms(text)
        ]
        top_k = sorted(
            (-compute_score(query_terms, counts), doc_id)
            for doc_id, counts in doc_term_counts
        )[:k]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        )


@pytest.mark.parametrize("k1, b, index_bytes", [(8, 75, 1 << 20), (0, 100, 2500)])
def test_matches_brute_force_with_single_and_multiple_indexes(
    spark, k1, b, index_bytes
):
    rng = random.Random(4)
    texts = [generate_text(rng, rng.choice([3, 30, 300])) for _ in range(300)] + [
        "Same old text"
    ] * 150
    texts += [
        *EDGE_CASE_TEXTS,
        "...",
        "ÜNÏ ünï i̇ A_b-C1",
        generate_text(rng, 50_000) + " Needle",
    ]
    docs = [*enumerate(texts, -20), (0, texts[20]), (None, "needle")]
    query_texts = [generate_text(rng, 12) for _ in range(40)] + [
        *EDGE_CASE_TEXTS,
        "same SAME old",
        "needle",
        "b c1",
        "unheard",
        "?",
    ]
    items = [
        *enumerate(query_texts),
        (0, query_texts[0]),
        (1, "needle"),
        (None, "needle"),
        (99, texts[20]),
    ]

    result_df = search_documents(
        make_dataframe(spark, "benchmark", items),
        make_dataframe(spark, "documents", docs),
        5,
        Bm25(k1, b),
        index_bytes=index_bytes,
    )

    assert_rows(result_df, rank_by_bm25(items, docs, 5, k1, b))


def test_sample_results_match_sql(spark, sample):
    tables = {
        name: make_arrow_table(name, read_rows(sample.folder, name))
        for name in ("benchmark", "documents")
    }
    result_df = queries.search_documents(spark, sample.folder)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(result_df, run_sql(sql.TOP_DOCUMENTS_SQL, **tables))


def test_term_in_every_document_has_zero_weight_and_item_ids_can_be_strings(spark):
    docs_df = make_dataframe(
        spark, "documents", [(i, f"common own{i}") for i in range(600)]
    )
    items_df = spark.sql(
        "VALUES ('first', 'common'), ('second', 'common own7') AS items(item_id, text)"
    )
    assert_rows(
        search_documents(items_df, docs_df, 3).drop("score"), [("second", 1, 7)]
    )


@pytest.mark.parametrize(
    "items, docs",
    [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, "!")], [(1, "a")]),
        ([(1, "a")], [(1, None)]),
    ],
)
def test_empty_queries_or_documents_return_no_rows(spark, items, docs):
    assert search_documents(
        make_dataframe(spark, "benchmark", items),
        make_dataframe(spark, "documents", docs),
        3,
    ).isEmpty()
