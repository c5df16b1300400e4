"""Tests for multi-row headers in synthetic grids, against hand-written results and a recursive implementation."""

import random

from gridmill.cli import main
from gridmill.queries import passes, records
from tests.builders import pdf
from tests.builders.tables import make_fragment, write_corpus, write_files
from tests.compare import assert_rows, assert_same_rows
from tests.expected import stacked_headers
from tests.expected.corpus import Corpus
from tests.test_queries import run_sql

RECORD = ["Keno", "1", "2", "3", "4"]
YEAR_HEADER = ["Theme", "2024", None, "2025", None]
IN_OUT_HEADER = [None, "In", "Out", "In", "Out"]
HEADER_PATHS = ["Theme", "2024 / In", "2024 / Out", "2025 / In", "2025 / Out"]


def test_stacked_headers_are_flattened_into_banner_and_label_paths(spark, tmp_path):
    marker_labels = ["Game Theme", "Coin-In", "COIN-IN", "Coin-Out", "Plays"]
    deduplicated_paths = [
        "Game Theme",
        "Cash / Coin-In",
        "Cash / Coin-Out",
        "Use / Plays",
    ]
    cases = [
        ([["Results"], YEAR_HEADER, IN_OUT_HEADER], "Results", HEADER_PATHS),
        (
            [YEAR_HEADER, [None, None, "Net"], IN_OUT_HEADER],
            None,
            [*HEADER_PATHS[:2], "2024 / Net / Out", *HEADER_PATHS[3:]],
        ),
        (
            [["Aft", ""], [], ["Salon"], IN_OUT_HEADER],
            "Aft / Salon",
            ["col_1", *IN_OUT_HEADER[1:]],
        ),
        ([["", "Cash", "", "", "Use"], marker_labels], None, deduplicated_paths),
        (
            [["Salon"], ["Bingo", "KN-6", "open", "7", "F"]],
            None,
            [f"col_{i}" for i in range(1, 6)],
        ),
    ]
    tables = [
        make_fragment([*rows, RECORD], page) for page, (rows, _, _) in enumerate(cases)
    ]

    result_df = records.repair_stacked_headers(
        spark, write_corpus(tmp_path, raw_tables=tables)
    ).filter("cells[0] = 'Keno'")

    assert_rows(
        result_df.select("page", "banner", "labels"),
        [(page, *case[1:]) for page, case in enumerate(cases)],
    )


def test_random_header_spans_stay_within_parent_spans(spark, tmp_path):
    rng = random.Random(8)

    def make_random_grid():
        upper_rows = [
            rng.choices(["A", "B", "2024", "", None, None, None], k=rng.randint(0, 7))
            for _ in range(4)
        ]
        labels = rng.choices(["In", "Out", "%", "Qty", "Net", None, "nan", "2nd"], k=6)
        return [*upper_rows[: rng.randint(0, 4)], labels, *[RECORD] * rng.randint(0, 2)]

    corpus = Corpus(
        write_corpus(
            tmp_path,
            raw_tables=[make_fragment(make_random_grid(), page) for page in range(600)],
        )
    )

    expected = stacked_headers.spanning_labels(corpus)
    assert len(expected) > 150
    assert_rows(passes.spanning_labels(spark, corpus.folder), expected)
    assert_same_rows(run_sql("spanning_labels", corpus.folder), expected)
    assert_rows(
        records.repair_stacked_headers(spark, corpus.folder),
        stacked_headers.repair_stacked_headers(corpus),
    )


def test_export_writes_label_paths_as_csv_header(spark, tmp_path):
    page = pdf.ruled_table(
        [["Results", None, None, None, None], YEAR_HEADER, IN_OUT_HEADER, RECORD]
    )
    main(
        [
            "export",
            write_files(tmp_path / "drop", {"a.pdf": pdf.make_pdf([page])}),
            f"{tmp_path}/out",
            "--header-rows=3",
        ]
    )
    (csv_path,) = tmp_path.glob("out/**/a_page_1_table_1.csv")
    assert csv_path.read_text().splitlines() == [
        ",".join(["page", "row_number", *HEADER_PATHS]),
        "1,1,Keno,1,2,3,4",
    ]
