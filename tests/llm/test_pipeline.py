"""Test the full pipeline, stage by stage, on a synthetic corpus with injected test cases."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from gridmill.llm.mixing import mix_sources
from gridmill.workspace import materialize
from tests.compare import collect_rows
from tests.llm.inputs import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_dataframe,
    generate_text,
    split_words,
    write_tables,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(10)
    clean_docs = [
        (i, generate_text(rng, 200), ["a", "a", "b", None][i % 4]) for i in range(120)
    ]
    low_quality_docs = [
        (200 + i, generate_text(rng, 200).replace(" ", " ### "), "a") for i in range(20)
    ]
    duplicates = [
        (300 + i, replace_random_words(rng, text, i % 2), "b")
        for i, text, _ in clean_docs[:20]
    ]
    edge_cases = [(400 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    data_dir = write_tables(
        tmp_path,
        labels=[
            (doc[0], int(doc in clean_docs))
            for doc in clean_docs[::2] + low_quality_docs[::2]
        ],
    )

    docs_df = make_dataframe(
        spark,
        "documents",
        [*clean_docs, clean_docs[0], *low_quality_docs, *duplicates, *edge_cases],
    )
    outputs = []
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        outputs.append(collect_rows(docs_df))

    filtered, deduplicated, mixed = (
        Counter(row[:3] for row in rows) for rows in outputs[:3]
    )
    assert filtered == Counter([*clean_docs, clean_docs[0], *duplicates])
    assert deduplicated == Counter(clean_docs)
    assert set(mixed) < set(clean_docs) and max(mixed.values()) == 2
    for source, weight in {"a": 1, "b": 2, None: 3}.items():
        word_count = sum(
            len(split_words(text))
            for _, text, doc_source in mixed.elements()
            if doc_source == source
        )
        assert abs(word_count - 120 * 200 * weight / 6) < 200
    first_pieces = sorted(
        (piece for piece in outputs[3] if piece[1] == 0), key=lambda piece: piece[5:7]
    )
    schedule_df = mix_sources(
        make_dataframe(spark, "documents", clean_docs), (1, 2, 3)
    ).schedule.orderBy("position")
    assert [piece[:1] for piece in first_pieces] == collect_rows(
        schedule_df.select("doc_id")
    )
    assert sum(piece[2] for piece in outputs[3]) == sum(
        piece[4] for piece in first_pieces
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name):
    rng = random.Random(11)
    clean_docs = [
        (10, generate_text(rng, 20_000), "a"),
        (11, generate_text(rng, 60), None),
        (None, generate_text(rng, 60), "a"),
    ]
    edge_cases = [
        (i, text, ["a", None][i % 2]) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows = [*clean_docs, *edge_cases, clean_docs[1], *edge_cases[:4]]
    docs_df = make_dataframe(spark, "documents", rows)

    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, write_tables(tmp_path, labels=[])
    )

    actual = collect_rows(result_df)
    assert name == "packing" or result_df.columns == docs_df.columns
    if name == "quality_rules":
        assert Counter(row[:3] for row in actual) == Counter(
            [*clean_docs, clean_docs[1]]
        )
    elif name == "minhash_near_dedup":
        assert Counter(row[:3] for row in actual) == Counter(
            [*clean_docs[:2], *edge_cases]
        )
    elif name == "mix_sources":
        input_word_counts = Counter(
            source
            for doc_id, text, source in rows
            if doc_id is not None
            for _ in split_words(text)
        )
        output_word_counts = Counter(
            source for _, text, source, *_ in actual for _ in split_words(text)
        )
        assert output_word_counts == {
            None: 3 * input_word_counts[None],
            "a": input_word_counts["a"] - 2 * input_word_counts[None],
        }
    else:
        assert Counter(piece[0] for piece in actual if piece[1] == 0) == Counter(
            row[0] for row in rows
        )
        assert sum(piece[2] for piece in actual) == sum(
            piece[4] for piece in actual if piece[1] == 0
        )
        assert len({piece[5:7] for piece in actual}) == len(actual)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=[], labels=[])
    )
    assert packed_df.isEmpty() and "ids" in packed_df.columns
