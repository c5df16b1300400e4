"""Tests for merging regions into tables, using hand-written results for synthetic pages and ruled tables as ground truth."""

from pathlib import Path

import pytest

from gridmill.layout.blocks import page_blocks
from gridmill.layout.words import words_by_page
from gridmill.options import DetectionSettings
from gridmill.plans.extraction import extract_tables
from gridmill.queries import geometry
from gridmill.schemas import BBOX_FIELDS, PAGE_KEY
from tests.builders import pdf
from tests.builders.tables import make_df
from tests.compare import assert_rows, collect_rows
from tests.expected import geometry as expected
from tests.expected.corpus import Corpus, group_by
from tests.test_page_structure import make_table_words, make_word

STOCK_TABLE = [["Item", "Qty"], ["Fan", "3"], ["Belt", "4"]]
FEES_TABLE = [["Fee", "Net"], ["Lease", "10"], ["Levy", "2"]]
NOTES_COLUMN = [["Note"], [""], ["worn"]]
EXTRA_STOCK_ROWS = [["Lamp", "5"], ["Latch", "6"]]
PROSE_WORDS = [
    make_word(50 + 32 * i, 180, text)
    for i, text in enumerate(["All", "figures", "net"])
]

LAYOUTS = {
    "a wide gutter": (
        make_table_words(FEES_TABLE, 300, 100),
        [[left + right for left, right in zip(STOCK_TABLE, FEES_TABLE)]],
    ),
    "a lone column": (
        make_table_words(NOTES_COLUMN, 300, 100),
        [[left + right for left, right in zip(STOCK_TABLE, NOTES_COLUMN)]],
    ),
    "blank rows": (
        make_table_words(EXTRA_STOCK_ROWS, 50, 200),
        [STOCK_TABLE + EXTRA_STOCK_ROWS],
    ),
    "too many blank rows": (
        make_table_words(EXTRA_STOCK_ROWS, 50, 201),
        [STOCK_TABLE, EXTRA_STOCK_ROWS],
    ),
    "other baselines": (
        make_table_words(FEES_TABLE, 300, 107),
        [STOCK_TABLE, FEES_TABLE],
    ),
    "the same header beside": (
        make_table_words(STOCK_TABLE, 300, 100),
        [STOCK_TABLE, STOCK_TABLE],
    ),
    "the same header below": (
        make_table_words(STOCK_TABLE, 50, 180),
        [STOCK_TABLE, STOCK_TABLE],
    ),
    "other columns below": (
        make_table_words(FEES_TABLE, 75, 180),
        [STOCK_TABLE, FEES_TABLE],
    ),
    "prose below": (PROSE_WORDS, [STOCK_TABLE, [["All figures net"]]]),
    "a caption between": (
        [make_word(50, 165, "Fees"), *make_table_words(FEES_TABLE, 50, 197)],
        [STOCK_TABLE, [["Fees"]], FEES_TABLE],
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_merges_regions_only_when_aligned(spark, layout):
    adjacent_words, expected_grids = LAYOUTS[layout]
    result_df = page_blocks(
        words_by_page(
            make_df(
                spark,
                "page_words",
                make_table_words(STOCK_TABLE, 50, 100) + adjacent_words,
            )
        )
    )
    assert_rows(result_df.select("block_no", "cell_rows"), enumerate(expected_grids, 1))


def test_gap_thresholds_are_configurable(spark, awkward):
    settings = DetectionSettings(region_gap_y=0, region_gap_x=4, table_gap_y=12)
    result_df = geometry.page_blocks(spark, awkward.folder, settings)
    assert_rows(
        result_df, expected.page_blocks(awkward, gap_y=0, gap_x=4, table_gap=12)
    )


def test_recovers_90_percent_of_ruled_tables_from_words_alone(spark, sample):
    corpus = Corpus(Path(sample.folder).with_name("sf0.1"))

    def compute_recall(query):
        bboxes_by_page = group_by(
            collect_rows(query(spark, corpus.folder).select(*PAGE_KEY, *BBOX_FIELDS)),
            lambda row: row[:2],
        )
        match_flags = []
        for key, page in corpus.pages.items():
            tables = [
                {w for cell in table for w in page.words_in.get(cell, [])}
                for table in page.tables
            ]
            words_per_bbox = [
                {
                    w
                    for table in tables
                    for w in table
                    if x0 <= w.x0 and w.x1 <= x1 and y0 <= w.y0 and w.y1 <= y1
                }
                for *_, x0, y0, x1, y1 in bboxes_by_page[key]
            ]
            match_flags += [table in words_per_bbox for table in tables]
        return sum(match_flags) / len(match_flags)

    assert (
        compute_recall(geometry.extract_page_regions)
        < 0.9
        <= compute_recall(geometry.page_blocks)
    )


def test_mixed_decoder_extracts_ruled_and_unruled_tables_from_one_page(spark):
    page = [
        *pdf.ruled_table(STOCK_TABLE, 50, False),
        pdf.text(55, 200, "Notes"),
        *pdf.ruled_table(FEES_TABLE, 300),
    ]
    files = [
        {"doc_id": "a.pdf", "file_bytes": pdf.make_pdf([page, []])},
        {"doc_id": "empty.pdf"},
    ]
    result_df = extract_tables(make_df(spark, "report_files", files), "mixed").select(
        "table_no", "cell_rows", "decode_error"
    )
    assert_rows(
        result_df,
        [(1, STOCK_TABLE, None), (2, FEES_TABLE, None), (None, None, "empty")],
    )
