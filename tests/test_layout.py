"""Tests for table detection on synthetic pages built from line segments and words."""

import random

import pytest

from gridmill import DetectionSettings
from gridmill.layout.cells import list_cells, list_tables
from gridmill.layout.tables import (
    detect_tables,
    detect_tables_by_axis,
    page_geometry,
    with_ruled_tables,
)
from gridmill.schemas import BBOX_FIELDS
from tests.builders.tables import make_df
from tests.compare import assert_rows
from tests.expected import pages as brute_force

PAGE_FIELDS = {"doc_id": "a.pdf", "page": 1, "page_height": 800.0}


def make_page(spark, segments, words=()):
    """Build page geometry from segments and words. Each word is ``(x0, y0, text)`` with a 10x10 point bounding box."""
    segment_rows = [
        PAGE_FIELDS | dict(zip(BBOX_FIELDS, segment)) for segment in segments
    ]
    word_rows = [
        PAGE_FIELDS | dict(zip(BBOX_FIELDS, (x, y, x + 10, y + 10))) | {"word": word}
        for x, y, word in words
    ]
    return page_geometry(
        make_df(spark, "page_segments", segment_rows),
        make_df(spark, "page_words", word_rows),
    )


def box(x0, y0, x1, y1):
    return [(x0, y0, x1, y0), (x0, y1, x1, y1), (x0, y0, x0, y1), (x1, y0, x1, y1)]


def test_spanned_cells_are_null_and_blank_cells_are_empty_strings(spark):
    segments = [
        *box(0, 0, 300, 100),
        (0, 50, 200, 50),
        (100, 50, 100, 100),
        (200, 0, 200, 100),
    ]
    words = [
        (130, 6, "wide"),
        (5, 5, "A"),
        (5, 25, "head"),
        (210, 70, "tall"),
        (5, 60, "x"),
        (400, 60, "outside"),
    ]
    result_df = detect_tables(make_page(spark, segments, words)).select(
        "bbox", "cell_rows"
    )
    assert_rows(
        result_df,
        [((0, 0, 300, 100), [["A wide\nhead", None, "tall"], ["x", "", None]])],
    )


def test_long_chain_of_corner_connected_cells_forms_one_table(spark):
    left_diagonal = [box(10 * i, 10 * i, 10 * i + 10, 10 * i + 10) for i in range(61)]
    right_diagonal = [
        box(1200 - 10 * i, 10 * i, 1210 - 10 * i, 10 * i + 10) for i in range(60)
    ]
    isolated_cell = box(600, 0, 610, 10)
    pages_df = with_ruled_tables(
        make_page(
            spark,
            [
                segment
                for cell in [*left_diagonal, *right_diagonal, isolated_cell]
                for segment in cell
            ],
        )
    )
    assert_rows(list_tables(pages_df), [("a.pdf", 1, 1, 0, 0, 1210, 610, 121, 61, 121)])


def test_dense_page_with_missing_lines_matches_brute_force(spark):
    rng = random.Random(3)
    lattice = [
        side
        for x in range(0, 300, 10)
        for y in range(0, 800, 10)
        for side in box(x, y, x + 10, y + 10)[::2]
    ]
    segments = [side for side in lattice if rng.random() < 0.7]
    expected = brute_force.Page(segments, [])

    pages_df = with_ruled_tables(make_page(spark, segments))

    assert_rows(list_cells(pages_df).drop("doc_id", "page"), expected.cells)
    expected_tables = [
        (table_no, *brute_force.box(table), len(table))
        for table_no, table in enumerate(expected.tables, 1)
    ]
    assert_rows(
        list_tables(pages_df).select("table_no", *BBOX_FIELDS, "n_cells"),
        expected_tables,
    )


def test_larger_join_tolerance_merges_broken_lines(spark):
    broken_lines = [
        (lo, y, hi, y) for y in (0, 50, 100) for lo, hi in ((0, 46), (54, 100))
    ]
    page_df = make_page(
        spark,
        [*broken_lines, (0, 0, 0, 100), (100, 0, 100, 100)],
        [(5, 5, "a"), (60, 5, "b"), (5, 60, "c")],
    )

    def run_detection(settings):
        return detect_tables(page_df, settings, "auto").select("strategy", "cell_rows")

    assert_rows(run_detection(DetectionSettings()), [("text", [["a", "b"], ["c", ""]])])
    assert_rows(
        run_detection(DetectionSettings(join_tolerance=8)),
        [("lines", [["a b"], ["c"]])],
    )


def test_single_axis_detection_keeps_only_words_between_lines(spark):
    segments = [(0, 0, 100, 0), (0, 25, 100, 25), (0, 60, 50, 60), (0, 90, 50, 90)]
    words = [
        (5, 5, "a"),
        (70, 5, "b"),
        (5, 20, "on"),
        (5, 40, "rule"),
        (70, 40, "open below"),
        (200, 5, "beside"),
    ]
    result_df = detect_tables_by_axis(make_page(spark, segments, words)).select(
        "ruled_axis", "cell_rows"
    )
    assert_rows(result_df, [("h", [["a", "b"], ["on\nrule", ""]])])


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError):
        DetectionSettings(snap_tolerance=-1)
    with pytest.raises(ValueError):
        DetectionSettings(vertical_strategy="auto")
    with pytest.raises(ValueError):
        detect_tables(make_page(spark, []), strategy="guess")
