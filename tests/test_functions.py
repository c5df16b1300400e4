"""Tests for column expressions on individual cells, labels and bounding boxes."""

import random
import time
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from gridmill.functions import (
    arrays,
    geometry,
    labels,
    naming,
    numbers,
    page_specs,
    text,
    titles,
)
from tests.builders.awkward import SEPARATORS, NUMBERS, WORDS
from tests.compare import plain, collect_rows
from tests.expected import cells


def evaluate_column_function(spark, function, values):
    df = spark.createDataFrame(pa.table({"value": values}))
    return [result for (result,) in collect_rows(df.select(function(F.col("value"))))]


def make_boolean_cases(true_values, false_values):
    return [(value, True) for value in true_values] + [
        (value, False) for value in false_values
    ]


EXAMPLES = {
    text.clean_cell: [
        ("net win\n_", "net win"),
        ("a b c\n_ _", "a b c"),
        ("a b\n_ _ _", "a b _"),
        (" Coin\nIn\t", "Coin In"),
        ("a  b", "a  b"),
        ("\n", ""),
        (None, None),
    ],
    text.is_blank: make_boolean_cases([None, "", " "], ["  ", "0"]),
    text.normalize_space: [(" Deck\xa0\t5 ", "Deck 5"), (None, None)],
    numbers.is_number: make_boolean_cases(
        [
            "1,234.50",
            "(42)",
            "-5",
            ".5",
            "5.",
            "1e3",
            "1_000",
            "nan",
            "Infinity",
            "1.234,56",
            ")5(",
        ],
        [None, "", "()", "-", "$5", "5%", "\N{MINUS SIGN}5", "1 000", "1d", "0x1p3"],
    ),
    numbers.parse_amount: [
        ("$1,200.50", Decimal("1200.5")),
        ("(€ 7.25)", Decimal("-7.25")),
        ("\N{MINUS SIGN}3", Decimal(-3)),
        *(
            (invalid, None)
            for invalid in ("1.234,56", "5%", ".5", "1e3", "nan", "$-5", "1,23", None)
        ),
    ],
    titles.is_title: make_boolean_cases(
        ["Deck 5", "T-9 Explorer IV", "Total", "N/A"],
        [None, "ab", "A 5", "Deck5", "T-900", "123", "---"],
    ),
    labels.default_labels: [(["Name", None, ""], ["Name", "col_2", "col_3"]), ([], [])],
    labels.normalize_header: [([" QTY ", None, " "], ["qty", "", ""])],
    labels.unique_labels: [
        (["a", "a", "", None, "a_1"], ["a", "a_1", "col", "col_1", "a_1"])
    ],
    labels.column_names: [
        (["a", "b"], ["a", "b"]),
        (
            ["a", "A", "Page", "a_1", "a__2"],
            ["a___1", "A___2", "Page___3", "a_1", "a__2"],
        ),
    ],
    naming.combined_file_name: [
        ("c:/in\\a.pdf.pdf", "c__in_a_combined.csv"),
        ("b.PDF", "b.PDF_combined.csv"),
    ],
    page_specs.page_ranges: [
        ("1, 3-4", [(1, 1), (3, 4)]),
        *((spec, [page_specs.ALL_PAGES]) for spec in ("ALL", None)),
        *((invalid, None) for invalid in ("", "0", "5-2", "1,,2", "last", "1-2-3")),
    ],
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_examples(spark, function):
    values, expected = zip(*EXAMPLES[function])
    assert plain(evaluate_column_function(spark, function, values)) == plain(expected)


@pytest.mark.parametrize(
    ("function", "brute_force"),
    [
        (text.clean_cell, cells.clean),
        (text.strip, str.strip),
        (text.normalize_space, cells.normalize),
        (numbers.is_number, cells.number),
        (numbers.parse_amount, cells.amount),
        (numbers.is_iso_date, cells.iso_date),
        (titles.is_title, cells.title_like),
    ],
    ids=lambda function: function.__name__,
)
def test_matches_brute_force_on_random_text(spark, function, brute_force):
    # Synthetic, deliberately malformed cell values.
    rng = random.Random(1)
    alphabets = [
        [*NUMBERS, *WORDS, *SEPARATORS],
        list("0019.,_()-+eE $"),
        ["a", "Z", " ", " ", "I", "5", *WORDS[-9:]],
    ]
    values = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(0, 8)))
        for _ in range(20_000)
    ]

    actual = evaluate_column_function(spark, function, values)

    assert [
        (value, result)
        for value, result in zip(values, actual)
        if result != brute_force(value)
    ] == []


def test_title_suffixes_match_brute_force_on_random_text(spark):
    rng = random.Random(2)
    words = [
        "A",
        "b",
        "Deck",
        "Pier",
        "IV",
        "X",
        "5",
        "12",
        "T-9",
        "é",
        "éa",
        "x5",
        "٣",
        ".",
    ]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 6))) for _ in range(20_000)]

    def get_expected_suffixes(value):
        splits = cells.title_suffix_splits(value)
        titles_after_space = [title for prefix, title in splits if prefix.endswith(" ")]
        return [
            "".join(titles_after_space[-1:]),
            "".join(title for prefix, title in splits[:1] if prefix),
        ]

    def extract_suffixes(col):
        return array(
            titles.shortest_title_ending(col), titles.longest_title_ending(col)
        )

    assert [
        value
        for value, actual in zip(
            texts, evaluate_column_function(spark, extract_suffixes, texts)
        )
        if actual != get_expected_suffixes(value)
    ] == []


def test_title_search_scans_long_text_in_linear_time(spark):
    long_text = "1 " + "word " * 200_000
    start_time = time.monotonic()

    assert evaluate_column_function(
        spark, titles.is_title, [long_text + "x5", long_text + "5"]
    ) == [False, True]
    assert evaluate_column_function(
        spark, titles.shortest_title_ending, [long_text + ". Deck 5"]
    ) == ["Deck 5"]
    assert evaluate_column_function(
        spark, titles.longest_title_ending, [long_text + ". Red Deck 5"]
    ) == ["Red Deck 5"]
    assert time.monotonic() - start_time < 60


def test_row_matches_header_ignoring_case_and_blanks(spark):
    pairs = [
        [[" QTY ", None], ["qty", ""]],
        [[], []],
        [["a"], ["a", ""]],
        [[None], ["col_1"]],
        [None, ["a"]],
    ]
    actual = evaluate_column_function(
        spark, lambda pair: labels.row_matches_header(pair[0], pair[1]), pairs
    )
    assert actual == [True, False, False, False, False]


def test_margin_checks_are_inclusive_and_false_for_missing_geometry(spark):
    boxes = [
        {"y0": 96.0, "y1": 704.0},
        {"y0": 97.0, "y1": 703.0},
        {"y0": float("nan"), "y1": None},
        None,
    ]
    for is_near_edge in (geometry.near_top, geometry.near_bottom):
        assert evaluate_column_function(
            spark, lambda box: is_near_edge(box, lit(800.0)), boxes
        ) == [True, False, False, False]
        assert (
            evaluate_column_function(
                spark, lambda box: is_near_edge(box, lit(0.0)), boxes
            )
            == [False] * 4
        )


def test_runs_splits_array_between_adjacent_elements(spark):
    actual = evaluate_column_function(
        spark,
        lambda items: arrays.runs(items, lambda a, b: b - a > 1),
        [[1, 2, 5, 7, 8], [], None],
    )
    assert actual == [[[1, 2], [5], [7, 8]], [], None]


def test_run_folder_name_includes_timestamp():
    assert (
        naming.run_folder_name(datetime(2025, 1, 2, 3, 4, 5))
        == "outputs_20250102_030405"
    )
