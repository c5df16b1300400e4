"""Tests for page regions and header paths, using synthetic pages with hand-written expected results."""

from gridmill.layout.regions import page_regions
from gridmill.layout.words import words_by_page
from gridmill.options import DetectionSettings
from gridmill.plans.extraction import extract_tables
from gridmill.queries import geometry, records
from gridmill.schemas import BBOX_FIELDS
from tests.builders import pdf
from tests.builders.tables import make_df, write_corpus
from tests.compare import assert_rows
from tests.expected import geometry as expected

PAGE_FIELDS = {"doc_id": "a.pdf", "page": 1, "page_height": 800.0}


def make_word(x, y, text, width=30, height=10):
    return PAGE_FIELDS | dict(
        zip(BBOX_FIELDS, (x, y, x + width, y + height)), word=text
    )


def make_table_words(rows, left, top):
    return [
        make_word(left + 50 * k, top + 15 * i, cell)
        for i, row in enumerate(rows)
        for k, cell in enumerate(row)
        if cell
    ]


def test_splits_tables_and_prose_into_separate_regions(spark, tmp_path):
    stock = [["Item", "Qty"], ["Fan", "3"], ["Belt", ""]]
    fees = [["Fee", "Net", "Tax"], ["Lease", "10", "2"]]
    heading = [
        make_word(50 + 32 * i, 20, text)
        for i, text in enumerate(["Monthly", "report", "for", "May"])
    ]
    words = (
        heading
        + make_table_words(stock, 50, 100)
        + make_table_words(fees, 300, 110)
        + [make_word(50, 700, "End")]
    )

    result_df = geometry.extract_page_regions(
        spark, write_corpus(tmp_path, page_words=words), f"{tmp_path}/out"
    )

    expected_regions = [
        ([0], False, [["Monthly report for May"]]),
        ([1, 0], True, stock),
        ([1, 1], True, fees),
    ]
    expected_regions.append(([2], False, [["End"]]))
    assert_rows(
        result_df.select("region_no", "path", "is_table", "cell_rows"),
        [(i, *r) for i, r in enumerate(expected_regions, 1)],
    )
    catalog_df = records.table_catalog(spark, f"{tmp_path}/out").select(
        "table_no", *BBOX_FIELDS, "page_height", "n_raw_rows"
    )
    assert_rows(
        catalog_df, [(1, 50, 100, 130, 140, 800, 3), (2, 300, 110, 430, 135, 800, 2)]
    )


def test_spiral_layout_is_split_to_full_depth(spark):
    bars = [
        make_word(
            50 * (i // 2), 50 * ((i + 1) // 2), "x", *[(9000, 1), (1, 9000)][i % 2]
        )
        for i in range(120)
    ]
    paths_df = page_regions(words_by_page(make_df(spark, "page_words", bars))).select(
        "path"
    )
    assert_rows(
        paths_df, [([1] * depth + [0],) for depth in range(119)] + [([1] * 119,)]
    )


def test_gap_thresholds_are_configurable(spark, awkward):
    settings = DetectionSettings(region_gap_y=0, region_gap_x=4)
    result_df = geometry.extract_page_regions(spark, awkward.folder, settings=settings)
    assert_rows(result_df, expected.extract_page_regions(awkward, gap_y=0, gap_x=4))


def test_regions_decoder_extracts_tables_from_pdf(spark):
    upper = [["a", "1"], ["b", "2"]]
    lower = [["c", "3", "4"], ["d", "5", "6"]]
    page = [
        *pdf.ruled_table(upper, 50, False),
        pdf.text(55, 200, "Notes"),
        *pdf.ruled_table(lower, 300, False),
    ]
    files_df = make_df(
        spark, "report_files", [{"doc_id": "a.pdf", "file_bytes": pdf.make_pdf([page])}]
    )
    tables_df = extract_tables(files_df, "regions", DetectionSettings(region_gap_x=200))
    assert_rows(tables_df.select("table_no", "cell_rows"), [(1, upper), (2, lower)])


def ruled(cells, page):
    """Return the border segments and words for cells given as ``(column, row, colspan, rowspan, text)``."""
    segments, words = [], []
    for column, row, colspan, rowspan, text in cells:
        x0 = 100 * column
        y0 = 20 * row
        x1 = 100 * (column + colspan)
        y1 = 20 * (row + rowspan)
        sides = [(x0, y0, x1, y0), (x0, y1, x1, y1), (x0, y0, x0, y1), (x1, y0, x1, y1)]
        segments += [
            PAGE_FIELDS | dict(zip(BBOX_FIELDS, side), page=page) for side in sides
        ]
        words.append(make_word(x0 + 5, y0 + 5, text) | {"page": page})
    return segments, words


def test_builds_header_paths_from_cells_spanning_columns_and_rows(spark, tmp_path):
    def make_row(row_idx, *texts, start_col=0):
        return [
            (column, row_idx, 1, 1, text)
            for column, text in enumerate(texts, start_col)
        ]

    nested = [
        (0, 0, 5, 1, "Results"),
        (0, 1, 1, 2, "Theme"),
        (1, 1, 2, 1, "2024"),
        (3, 1, 2, 1, "2025"),
    ]
    nested += make_row(2, "In", "Out", "In", None, start_col=1) + make_row(
        3, "Keno", "1", "2", "3", "4"
    )
    flat = make_row(0, "Item", None) + [(0, 1, 2, 1, "Aft")] + make_row(2, "Fan", "3")
    staggered = [
        (0, 0, 2, 1, "a"),
        (2, 0, 1, 1, "b"),
        (0, 1, 1, 1, "c"),
        (1, 1, 2, 1, "d"),
    ]
    segments, words = (
        sum(parts, [])
        for parts in zip(*map(ruled, (nested, flat, staggered), (1, 2, 3)))
    )
    data_dir = write_corpus(tmp_path, page_segments=segments, page_words=words)

    labels = [
        f"Results / {label}"
        for label in ("Theme", "2024 / In", "2024 / Out", "2025 / In", "2025")
    ]
    headers = [(1, 3, labels), (2, 1, ["Item", "col_2"]), (3, 1, ["a", "a", "b"])]
    result_df = geometry.header_paths(spark, data_dir).select(
        "page", "n_header_rows", "col_idx", "label"
    )
    assert_rows(
        result_df,
        [
            (page, n_rows, *column)
            for page, n_rows, page_labels in headers
            for column in enumerate(page_labels)
        ],
    )
    first_page_df = geometry.stitch_by_header_paths(spark, data_dir).filter("page = 1")
    assert_rows(
        first_page_df.select("labels", "cells"),
        [(labels, ["Keno", "1", "2", "3", "4"])],
    )
