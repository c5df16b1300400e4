"""Tests for stitching tables with shifted columns, using injected shifts and a brute-force reference."""

import random

from gridmill.operators.blocks import PAGES_PER_BLOCK
from gridmill.queries import records
from tests.builders.tables import make_fragment, write_corpus
from tests.compare import assert_rows
from tests.expected import alignment
from tests.expected.corpus import Corpus

LABELS = ["Asset", "Denom", "Coin-In", "Hold %", "Plays"]
ROW = ["10001", "0.25", "1,200.50", "7.5%", "310"]


def test_realigns_dropped_and_inserted_columns_far_from_header(spark, tmp_path):
    last_page = 2 * PAGES_PER_BLOCK + 1
    grids = {
        1: [LABELS, ROW, ROW],
        last_page - 2: [ROW[:1] + ROW[2:]] * 2,
        last_page: [[*ROW[:3], "*", *ROW[3:]]] * 2,
    }
    tables = [
        make_fragment(grids.get(page, [ROW, ROW]), page)
        for page in range(1, last_page + 1)
    ]
    data_dir = write_corpus(tmp_path, raw_tables=tables)

    actual_df = records.stitch_shifted_columns(spark, data_dir).select(
        "page", "head_page", "labels", "cells", "extra_cells"
    )

    shifted_rows = {
        last_page - 2: ([ROW[0], None, *ROW[2:]], []),
        last_page: (ROW, ["*"]),
    }
    assert_rows(
        actual_df,
        [
            (page, 1, LABELS, *shifted_rows.get(page, (ROW, [])))
            for page in range(1, last_page + 1)
        ]
        * 2,
    )
    shifts_df = records.column_shifts(spark, data_dir).select(
        "page", "lost", "gained", "n_unplaced"
    )
    assert_rows(
        shifts_df, [(last_page - 2, ["Denom"], [], 0), (last_page, [], ["col_4"], 2)]
    )


def test_column_missing_from_first_page_maps_to_one_logical_column(spark, tmp_path):
    last_page = PAGES_PER_BLOCK + 2
    grids = {
        1: [LABELS[:3] + LABELS[4:], ROW[:3] + ROW[4:]],
        last_page: [[*map(str.upper, LABELS), None], [*ROW, "*"]],
    }
    data_dir = write_corpus(
        tmp_path,
        raw_tables=[
            make_fragment(grids.get(i, [LABELS, ROW]), i)
            for i in range(1, last_page + 1)
        ],
    )

    added_columns_df = (
        records.logical_columns(spark, data_dir)
        .filter("gained")
        .select("col_idx", "label", "first_page", "n_pages")
    )
    assert_rows(
        added_columns_df, [(4, "Hold %", 2, last_page - 1), (5, "col_6", last_page, 1)]
    )
    value_counts_df = (
        records.aligned_values(spark, data_dir).groupBy("label", "cell").count()
    )
    expected_counts = [
        (label, cell, last_page - (label == "Hold %"))
        for label, cell in zip(LABELS, ROW)
    ]
    assert_rows(value_counts_df, [*expected_counts, ("col_6", "*", 1)])


def test_alignment_matches_brute_force_with_ties_and_swapped_labels(spark, tmp_path):
    rng = random.Random(5)

    def make_grid():
        width = rng.randint(3, 6)
        header = [
            rng.choices(["a", "A", "b", "c", "d", "COL_2", None], k=width)
        ] * rng.randint(0, 1)
        return header + [
            rng.choices(["1", "22", "3.5", "4.5", "٣", "5é"], k=width)
            for _ in range(rng.randint(0, 3))
        ]

    tables = [
        make_fragment(make_grid(), page, doc_id=f"{doc}.pdf")
        for doc in range(120)
        for page in range(1, 7)
    ]
    corpus = Corpus(write_corpus(tmp_path, raw_tables=tables))

    assert len(list(alignment.column_shifts(corpus))) > 100
    assert_rows(
        records.stitch_shifted_columns(spark, corpus.folder),
        alignment.stitch_shifted_columns(corpus),
    )
    assert_rows(
        records.aligned_values(spark, corpus.folder), alignment.aligned_values(corpus)
    )
