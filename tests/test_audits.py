"""Tests for fuzzy matching, misread amounts, period unpivoting and the pre-publish audit on synthetic tables."""

import random
from collections import Counter
from decimal import Decimal

import pytest

from gridmill.analysis.edit_join import (
    PREFIX_LENGTH,
    edit_distance_join,
    prefilter_by_length,
)
from gridmill.queries import passes, records, reports
from tests.builders.tables import make_fragment, write_corpus
from tests.compare import assert_rows, assert_same_rows, collect_rows
from tests.expected import audits
from tests.expected.corpus import Corpus
from tests.test_queries import run_sql

HEADER = ["Game Theme", "Coin-In", "Coin-Out", "Net Win", "Plays"]
VALID_ROWS = [
    ["Keno", "10.50", "4", "6.50", "3"],
    ["Bingo", "20", "25", "(5)", "4"],
    ["Total", "30.50", "29", "1.50", "7"],
]


def make_grid_with_errors(*overrides):
    rows = [list(row) for row in VALID_ROWS]
    for row_idx, col_idx, text in overrides:
        rows[row_idx][col_idx] = text
    return [HEADER, *rows]


@pytest.mark.parametrize("max_distance", [1, 2])
def test_edit_distance_join_matches_brute_force_on_short_long_and_similar_texts(
    spark, max_distance
):
    rng = random.Random(max_distance)

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice(
                [0, len(text), PREFIX_LENGTH - 1, rng.randint(0, len(text))]
            )
            text = (
                text[:pos]
                + rng.choice(["", "a", "1", "😀"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    lengths = [0, 1, 2, 5, *range(PREFIX_LENGTH - 3, PREFIX_LENGTH + 3), 40, 3000]
    base_texts = ["".join(rng.choices("ab1é😀", k=length)) for length in lengths]
    prefixed_texts = [f"long common beginning {i}" for i in range(150)]
    texts, terms = (
        {
            *(apply_random_edits(base) for base in base_texts * n),
            *prefixed_texts[::step],
        }
        for n, step in ((25, 1), (8, 3))
    )
    left_df, right_df = (
        spark.createDataFrame(zip([*values, None]), "value string")
        for values in (texts, terms)
    )

    actual_df = edit_distance_join(
        prefilter_by_length(left_df, "value", right_df, max_distance),
        right_df,
        max_distance,
    )

    pairs = (
        (text, term, audits.distance(text, term, max_distance))
        for text in texts
        for term in terms
    )
    assert_rows(actual_df, [pair for pair in pairs if pair[2] <= max_distance])


def test_tie_breaking_prefers_markers_then_frequent_titles(spark, tmp_path):
    titles = ["Aft Salon", "aft  salon", "Aft Balon", "Coin-Im", "Coin-Im", "Deck 5"]
    tables = [make_fragment([[title]], page) for page, title in enumerate(titles)]
    tables.append(
        make_fragment(
            [["Keno Aft Xalon", "AFT XALON", "coin-ix", "cion-out", "Deck 6"]], 9
        )
    )

    actual_df = reports.match_misread_titles(
        spark, write_corpus(tmp_path, raw_tables=tables * 2)
    )

    expected = [
        ("aft xalon", 2, False, 2, "aft salon", 1),
        ("coin-ix", 1, False, 2, "coin-in", 1),
    ]
    expected += [
        ("cion-out", 1, False, 1, "coin-out", 2),
        ("coin-im", 2, True, 1, "coin-in", 1),
    ]
    expected += [
        ("aft salon", 2, True, 1, "aft balon", 1),
        ("aft balon", 1, True, 1, "aft salon", 1),
    ]
    assert_rows(actual_df, expected)


def test_spelling_correction_enables_title_splitting_and_column_deduplication(
    spark, tmp_path
):
    grid = [
        ["Game Thme", "Coin-ln", "COIN-IN", "Coin-Out"],
        [None, "Ocean Salon", None, None],
        ["1", "Keno 0cean  Salon _", "x", "5"],
        ["2", "Keno Ocean\xa0Salon _", "x", "6"],
        [None, "Upper Deck II", None, None],
        ["3", "Keno Ocean Saloon", "x", "7"],
        ["4", "7s Upper Deck III", "x", "8"],
        ["Coin-ln", "a", "b", "9"],
    ]
    corpus = Corpus(write_corpus(tmp_path, raw_tables=[make_fragment(grid)]))

    corrections = [
        (0, 0, "game theme"),
        (0, 1, "coin-in"),
        (3, 1, "Keno Ocean Salon"),
        (5, 1, "Keno Ocean Salon"),
    ]
    expected = [
        ("a.pdf", 1, 1, row_idx, col_idx, grid[row_idx][col_idx], text)
        for row_idx, col_idx, text in corrections
    ]
    assert_rows(passes.respelled_cells(spark, corpus.folder), expected)
    assert_same_rows(run_sql("respelled_cells", corpus.folder), expected)
    actual = collect_rows(
        records.repair_misread_tables(spark, corpus.folder).select("labels", "cells")
    )
    assert {tuple(labels) for labels, _ in actual} == {
        ("game theme", "coin-in", "Coin-Out")
    }
    assert {("2", "Keno", "6"), ("3", "Keno", "7")} < {
        tuple(cells) for _, cells in actual
    }


def test_title_and_marker_corrections_match_brute_force_on_random_typos(
    spark, tmp_path
):
    rng = random.Random(3)
    titles = [
        "Aft Salon",
        "Aft Balcon",
        "Ocean  Deck 2",
        "Salón 😀 IV",
        "a b a b",
        "Atrium",
    ]

    def add_typos(text):
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "3", "I", " ", "\xa0", "é"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    def make_grid():
        page_titles = rng.sample(titles, 3)
        suffixed_rows = [
            [
                "1",
                add_typos(f"{rng.choice(['Keno', 'a', ''])} {rng.choice(titles)}"),
                None,
            ]
            for _ in range(8)
        ]
        return [
            list(map(add_typos, HEADER)),
            *([None, title] for title in page_titles),
            *suffixed_rows,
        ]

    corpus = Corpus(
        write_corpus(
            tmp_path,
            raw_tables=[make_fragment(make_grid(), page) for page in range(300)],
        )
    )
    actual = collect_rows(passes.respelled_cells(spark, corpus.folder))

    assert len(actual) > 400
    assert_same_rows(actual, audits.respelled_cells(corpus))
    assert_same_rows(actual, run_sql("respelled_cells", corpus.folder))


def test_injected_amount_errors_are_located_or_flagged_as_unresolved(spark, tmp_path):
    cases = {
        "sound": (make_grid_with_errors(), None),
        "record": (
            make_grid_with_errors((1, 1, "26")),
            (2, 1, "located", 2, 1, "26", Decimal(20)),
        ),
        "total": (
            make_grid_with_errors((2, 3, "7.50")),
            (2, 1, "located", 3, 3, "7.50", Decimal("1.5")),
        ),
        "blank": (
            make_grid_with_errors((0, 2, None)),
            (2, 1, "located", 1, 2, None, Decimal(4)),
        ),
        "plays": (make_grid_with_errors((0, 4, "8")), (1, 3, "ambiguous", *[None] * 4)),
        "twice": (
            make_grid_with_errors((0, 1, "11"), (1, 2, "24")),
            (4, 0, "unexplained", *[None] * 4),
        ),
    }
    data_dir = write_corpus(
        tmp_path,
        raw_tables=[
            make_fragment(grid, doc_id=name) for name, (grid, _) in cases.items()
        ],
    )
    expected = [
        (name, 1, 3, *outcome) for name, (_, outcome) in cases.items() if outcome
    ]
    assert_rows(reports.locate_misread_amounts(spark, data_dir), expected)


def test_amount_error_detection_and_correction_match_brute_force_across_pages(
    spark, tmp_path
):
    rng = random.Random(9)

    def make_block():
        rows = [
            [a + b, a, b, 1]
            for a, b in (
                rng.choices([0, 1, 2, 10**17], k=2) for _ in range(rng.randint(0, 3))
            )
        ]
        totals = [
            rng.choice([str(sum(row[i] for row in rows))] * 3 + [None])
            for i in range(4)
        ]
        rows = [["Keno", *map(str, row), "x", "y"] for row in rows]
        rows += [["Total", *totals, "x", "y"]] * (rng.random() < 0.8)
        for row in rng.choices(rows, k=rng.choice([0, 1, 1, 2])) if rows else []:
            row[rng.randint(1, 4)] = rng.choice(["0", "1", "2", "0.0001", "n/a", None])
        return rows

    def make_fragments(doc_id):
        rows = make_block() + make_block() + make_block()
        header = rng.choice([HEADER] * 5 + [["a", "b", "c", "d", "e"]])
        grids = (
            [[*header, "X", "Y"], *rows[i : i + 3]] for i in range(0, len(rows), 3)
        )
        return [
            make_fragment(grid, page, doc_id=doc_id)
            for page, grid in enumerate(grids, 254)
        ]

    corpus = Corpus(
        write_corpus(
            tmp_path,
            raw_tables=[table for i in range(200) for table in make_fragments(str(i))],
        )
    )
    actual = collect_rows(reports.locate_misread_amounts(spark, corpus.folder))

    assert_same_rows(actual, audits.locate_misread_amounts(corpus))
    assert_same_rows(actual, run_sql("locate_misread_amounts", corpus.folder))
    corrected = collect_rows(reports.correct_amounts(spark, corpus.folder))
    assert_same_rows(corrected, audits.correct_amounts(corpus))
    assert_same_rows(corrected, run_sql("correct_amounts", corpus.folder))
    outcome_counts = Counter((min(row[3], 2), row[5]) for row in actual)
    assert (
        min(
            outcome_counts[kind]
            for kind in [
                (1, "located"),
                (2, "located"),
                (1, "ambiguous"),
                (2, "unexplained"),
            ]
        )
        > 5
    )


def test_newly_quarantined_document_is_removed_from_published_table(spark, tmp_path):
    duplicate_column_grid = [[*HEADER, "Coin-In"], ["Keno", "2", "1", "1", "9", "3"]]
    unchecked_grid = [["a", "b", "c"], ["1", "2", "3"]]
    grids = {
        "sound": make_grid_with_errors(),
        "slip": make_grid_with_errors((0, 4, "8")),
        "doubled": duplicate_column_grid,
        "text": unchecked_grid,
    }
    tables = [make_fragment(grid, doc_id=name) for name, grid in grids.items()]
    reports.publish_checked_reports(
        spark, write_corpus(tmp_path / "before", raw_tables=tables), name="audited"
    )
    published = [("sound", "verified")] * 3 + [("text", "unchecked")]
    assert_rows(spark.table("audited").select("doc_id", "verdict"), published)

    failures = [
        make_fragment(None, None, None, name, decode_error="timed out")
        for name in ("sound", "gone")
    ] * 2
    data_dir = write_corpus(tmp_path / "after", raw_tables=tables + failures)
    actual_df = reports.publish_checked_reports(spark, data_dir, name="audited")

    assert_rows(spark.table("audited").select("doc_id"), [("text",)])
    reasons = [
        ("sound", ["not_decoded"]),
        ("slip", ["sums_disagree"]),
        ("doubled", ["values_lost"]),
    ]
    assert_rows(
        spark.table("audited_quarantine").select("doc_id", "reasons").distinct(),
        reasons,
    )
    reasons += [("gone", ["not_decoded"]), ("text", [])]
    assert_rows(spark.table("audited_audit").select("doc_id", "reasons"), reasons)
    assert_rows(
        actual_df.filter("n_failed > 0"),
        [("sound", 1, 0, 7, 0, "held", 0, 3), ("gone", 1, 0, 0, 0, "held", 0, 0)],
    )


def test_unpivot_uses_nearest_preceding_period_header(spark, tmp_path):
    grid = [
        ["1", "2", "3.5", "9"],
        [None, "1899", "2099", "1900"],
        ["8", "4", "5", ""],
        ["D0", "D01", "D32", "D9"],
    ]
    data_dir = write_corpus(
        tmp_path,
        raw_tables=[make_fragment(grid, decoder_labels=["d31\n", "D1", "Sum"])],
    )

    actual_df = reports.unpivot_period_tables(spark, data_dir).drop(
        "doc_id", "page", "table_no"
    )

    expected = [
        (1, 0, [], "day", 31, "1", 1),
        (1, 1, [], "day", 1, "2", 2),
        (3, 2, ["8", "4"], "year", 2099, "5", 5),
    ]
    expected += [
        (4, 2, ["D0", "D01"], "year", 2099, "D32", None),
        (4, 3, ["D0", "D01"], "year", 1900, "D9", None),
    ]
    assert_rows(actual_df, expected)
