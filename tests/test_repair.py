"""The repair passes on small grids whose outcome was worked out by hand."""

from collections import Counter

import pytest

from gridmill import RepairOptions
from gridmill.operators import splitting
from gridmill.operators.duplicate_columns import drop_duplicate_columns
from gridmill.operators.fragments import get_distinct_fragments, to_records
from gridmill.operators.headers import detect_header, pad_rows
from gridmill.operators.repair import repair_tables
from gridmill.operators.wrapping import merge_wrapped_rows
from gridmill.queries import passes, records
from tests.builders.tables import make_fragment, make_df, write_corpus
from tests.compare import assert_rows, collect_rows
from tests.expected.corpus import group_by

_ = None
UNCHANGED = object()

CASES = {
    splitting.split_titles_after_blank_run: [
        (
            [[_, "a"], ["", "b"], ["7", "Lucky Star Voyager 2"]],
            [[_, "a"], ["", "b"], ["7", "Lucky Star"], [_, "Voyager 2"]],
        ),
        ([[], [], ["7", "Red Kite A IV"]], [[], [], ["7", "Red"], [_, "Kite A IV"]]),
        ([[_, "a"], ["7", "Lucky Star Voyager 2"]], UNCHANGED),
        ([[], [], ["7", "Voyager 2"]], UNCHANGED),
    ],
    splitting.split_embedded_titles: [
        (
            [[_, "Ocean Star"], ["1", "Keno Ocean Star"], ["2", "Poker Ocean Star"]],
            [[_, "Ocean Star"], ["1", "Keno"], [_, "Ocean Star"], ["2", "Poker"]],
        ),
        ([["Total", _], ["Grand Total", _]], [["Total", _], ["Grand", _]]),
        ([["1", "Keno UK"], [_, "UK"]], [[_, "UK"], ["1", "Keno"], [_, "UK"]]),
        (
            [[_, "Ocean Star"], ["T-9 Deck 5", "Keno Ocean Star"]],
            [[_, "Ocean Star"], ["Deck 5", _], ["T-9", "Keno Ocean Star"]],
        ),
        (
            [["Star"], ["1", "2", "Keno Star"]],
            [["Star"], [_, _, "Star"], ["1", "2", "Keno"]],
        ),
    ],
    splitting.split_pattern_titles: [
        ([["1", "AB-00R Voyager 2"]], [[_, "R Voyager 2"], ["1", "AB-00"]]),
        ([["1", "12 Dec 2025"]], [[_, "Dec 2025"], ["1", "12"]]),
        ([["1", "Lucky Star Voyager 2"]], UNCHANGED),
    ],
    splitting.split_numeric_suffix: [
        (
            [["a", "1,200.50 Harbour Lounge"]],
            [["a", "1,200.50"], ["Harbour Lounge", _]],
        ),
        ([["88 Keys", "5 kg"]], [["88", "5 kg"], ["Keys", _]]),
        ([["$5 Harbour", "10 20", "7", "x"]], UNCHANGED),
    ],
    drop_duplicate_columns: [
        (
            [
                ["Ship", _, _, "z"],
                ["Game Theme", "Coin-In", "Coin-Out", "COIN-IN"],
                ["k", _, "2", "9"],
            ],
            [["Ship", _, _], ["Game Theme", "Coin-In", "Coin-Out"], ["k", _, "2"]],
        ),
        ([["a", "a"], ["1", "2"]], UNCHANGED),
    ],
    merge_wrapped_rows: [
        (
            [["1", "Lucky", "10"], [_, "T-900", _], [_, _, _]],
            [["1", "Lucky T-900", "10"]],
        ),
        ([["1", "Lucky", "10"], [_, "Star", _]], UNCHANGED),
        ([["Total", _, _], [_, "5", "6"]], [["Total", "5", "6"]]),
        ([["k", "v"], ["a", "1"], ["b", "2"]], [["k a b", "v 1 2"]]),
        ([["a", "b"], [_, _, "7"], [_, _, "8"]], [["a", "b"], [_, _, "7 8"]]),
    ],
    pad_rows: [([["a"], ["b", "c"]], [["a", _], ["b", "c"]]), ([], UNCHANGED)],
}


def make_fragments_df(spark, grids):
    return get_distinct_fragments(
        make_df(
            spark,
            "raw_tables",
            [make_fragment(grid, page) for page, grid in enumerate(grids)],
        )
    )


def collect_in_page_order(result, *columns):
    return [row[1:] for row in sorted(collect_rows(result.select("page", *columns)))]


def repair_grid(spark, grid, **options):
    return collect_in_page_order(
        repair_tables(make_fragments_df(spark, [grid]), RepairOptions(**options)),
        "labels",
        "records",
    )[0]


@pytest.mark.parametrize("repair_pass", CASES, ids=lambda function: function.__name__)
def test_pass(spark, repair_pass):
    result = repair_pass(
        make_fragments_df(spark, [before for before, _after in CASES[repair_pass]])
    )
    expected = [
        (before if after is UNCHANGED else after,)
        for before, after in CASES[repair_pass]
    ]
    assert collect_in_page_order(result, "cell_rows") == expected


def test_header_verdicts(spark):
    headers = [
        [["Name", "Qty"], ["a", "1"]],
        [["Name", "Qty"]],
        [["bolt", "1", "2"], ["nut", "3", "4"]],
    ]
    others = [
        [["2024", "2025"], ["1", "2"]],
        [["Qty"], ["x"], ["$5"], ["x"], ["1"]],
        [],
    ]
    verdicts = collect_in_page_order(
        detect_header(make_fragments_df(spark, headers + others)), "has_header"
    )
    assert verdicts == [(True,)] * 3 + [(False,)] * 3


def test_header_modes(spark):
    grid = [["1", _, "3", "4"], ["a", "b", "c", "d"]]
    assert repair_grid(spark, grid, header="first") == (
        ["1", "col_2", "3", "4"],
        grid[1:],
    )
    assert repair_grid(spark, grid[::-1], header="none") == (
        ["col_1", "col_2", "col_3", "col_4"],
        grid[::-1],
    )


def test_every_pass_can_be_switched_off(spark):
    grid = [
        ["Game Theme", "Coin-In", "Coin-Out", "Coin-In"],
        [_] * 4,
        [_] * 4,
        ["5 kg", "x1 Deck 5", "1", "2"],
    ]
    switches = {
        name: False for name, value in vars(RepairOptions()).items() if value is True
    }
    assert repair_grid(spark, grid, **switches) == (grid[0], grid[1:])


def test_thresholds_and_markers_can_be_chosen(spark):
    grid = [["Item", "Qty", "QTY"], [_, "1", "1"], ["nut", "Red Kite 2", _]]
    found = repair_grid(
        spark, grid, markers=["ITEM", "Qty"], max_wrapped_cells=0, min_blank_run=1
    )
    assert found == (["Item", "Qty"], [[_, "1"], ["nut", "Red"], [_, "Kite 2"]])


@pytest.mark.parametrize(
    "options", [{"header": "Auto"}, {"markers": ()}, {"min_blank_run": -1}]
)
def test_invalid_options_are_refused(options):
    with pytest.raises(ValueError):
        RepairOptions(**options)


def test_a_fragment_delivered_thousands_of_times_counts_once(spark):
    copies = make_df(
        spark,
        "raw_tables",
        [make_fragment([["Name", "Qty", "Cost"], ["a", "1", "2"]])] * 5_000,
    )
    assert (
        to_records(repair_tables(get_distinct_fragments(copies.repartition(4)))).count()
        == 1
    )


def test_column_names_are_distinct_and_stay_close_to_the_labels(spark, corpus):
    first_rows = {
        item.key: item.grid[0]
        for item in corpus.fragments
        if item.grid and item.grid[0]
    }
    by_fragment = group_by(
        collect_rows(passes.unique_labels(spark, corpus.folder)), lambda row: row[:3]
    )

    assert set(by_fragment) == set(first_rows)
    for key, rows in by_fragment.items():
        labels, unique, names = zip(*(row[4:] for row in sorted(rows)))
        bases = [label or "col" for label in first_rows[key]]
        claims = Counter(name.lower() for name in (*unique, "page", "row_number"))
        assert list(labels) == first_rows[key]
        assert list(unique) == [
            f"{base}_{n}" if (n := bases[:i].count(base)) else base
            for i, base in enumerate(bases)
        ]
        assert len({name.lower() for name in names} - {"page", "row_number"}) == len(
            names
        )
        assert all(
            name.startswith(own) and (name == own or claims[own.lower()] > 1)
            for name, own in zip(names, unique)
        )


def test_side_outputs_account_for_what_the_records_leave_out(spark, tmp_path):
    failed = make_fragment(None, None, None, decode_error="timed out")
    keyless = make_fragment([["x"]], 1, None)
    raw_tables = [
        make_fragment([["a"], ["b"]]),
        make_fragment([["header only"]], 2),
        failed,
        failed,
        keyless,
    ]
    profiles = [
        {"profile_id": 1, "header_mode": "Auto", "page_spec": "1-3"},
        {"profile_id": 2, "header_mode": "none", "page_spec": "5-2"},
        {"profile_id": 3},
    ]
    data = write_corpus(
        tmp_path / "data", raw_tables=raw_tables * 2, parse_profiles=profiles
    )

    def written(query, *names):
        query(spark, data, f"{tmp_path}/{query.__name__}")
        return [
            spark.read.parquet(f"{tmp_path}/{query.__name__}/{name}") for name in names
        ]

    set_aside = [
        ("a.pdf", _, _, "decode_error", "timed out", _),
        ("a.pdf", 1, _, "no_key", _, [["x"]]),
    ]
    assert_rows(*written(records.repair_tables, "quarantine"), set_aside)
    assert_rows(*written(records.first_row_tables, "summary"), [(2,)])
    assert_rows(
        *written(records.select_pages, "profile_problems"), [(2, "page_spec", "5-2")]
    )
    assert_rows(
        *written(records.repair_by_profile, "profile_problems"),
        [(1, "header_mode", "Auto")],
    )
    quarantine, accepted = written(records.validate_fragments, "quarantine", "accepted")
    assert_rows(quarantine, set_aside)
    assert_rows(accepted.select("page"), [(1,), (2,)])


def test_lineage_follows_split_and_merged_rows(spark, tmp_path):
    grid = [
        ["No", "Name", "Sum"],
        ["1", "Lucky", "10 Aft Salon"],
        ["2", "Keno", "20"],
        [_, "T-900", _],
        ["", _, _],
    ]
    found = records.record_lineage(
        spark, write_corpus(tmp_path, raw_tables=[make_fragment(grid)])
    )
    assert_rows(
        found.select("row_number", "cells", "source_rows", "raw_rows"),
        [
            (0, grid[0], [0], grid[:1]),
            (1, ["1", "Lucky", "10"], [1], grid[1:2]),
            (2, ["Aft Salon", _, _], [1], grid[1:2]),
            (3, ["2", "Keno T-900", "20"], [2, 3, 4], grid[2:]),
        ],
    )
