"""Tests comparing approximate and sampled reports with exact counts, and connected components with brute force."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

from gridmill.analysis.amounts import QUANTILES, approx_amount_quantiles
from gridmill.analysis.components import connected_components
from gridmill.analysis.sampling import review_sample
from gridmill.queries import reports
from tests.builders.tables import make_df
from tests.compare import assert_rows, collect_rows
from tests.expected import grids
from tests.expected.corpus import group_by
from tests.expected.records import repair_tables
from tests.expected.reports import parse_amounts


def assert_quantiles(actual_df, labelled_amounts):
    by_label = group_by(labelled_amounts, lambda pair: pair[0].lower())
    rows = collect_rows(actual_df)
    assert sorted(row[0] for row in rows) == sorted(by_label)
    for label, n, min_amount, max_amount, *estimates in rows:
        amounts = sorted(amount for _, amount in by_label[label])
        assert (n, min_amount, max_amount) == (len(amounts), amounts[0], amounts[-1])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(abs(rank - quantile * n) <= 1 + 0.002 * n for rank in ranks), (
                label,
                quantile,
            )


def test_quantiles_are_input_values_within_rank_tolerance(spark, corpus):
    assert_quantiles(
        reports.approx_amount_quantiles(spark, corpus.folder),
        [row[-2:] for row in parse_amounts(corpus)],
    )


def test_quantiles_preserve_decimal_precision(spark):
    rng = random.Random(4)
    amounts = [("Serial", 10**17 + Decimal(i) / 100) for i in range(5_000)]
    amounts += [("Largest", Decimal("999999999999999999.9999"))]
    amounts += [
        ("Plain", Decimal(rng.randint(-(10**9), 10**9)) / 10_000) for _ in range(30_000)
    ]
    amounts_df = spark.createDataFrame(
        rng.sample(amounts, len(amounts)), "label string, amount decimal(22,4)"
    )
    assert_quantiles(approx_amount_quantiles(amounts_df), amounts)


def test_approx_distinct_counts_are_within_ten_percent(spark, corpus):
    pairs = [
        pair
        for *_, labels, cells in repair_tables(corpus)
        for pair in zip(labels, cells)
        if pair[1]
    ]
    by_label = group_by(pairs, lambda pair: pair[0].lower())

    rows = collect_rows(reports.approx_column_cardinality(spark, corpus.folder))

    assert sorted(row[:2] for row in rows) == sorted(
        (label, len(values)) for label, values in by_label.items()
    )
    for label, _, estimate in rows:
        exact = len({cell for _, cell in by_label[label]})
        assert abs(estimate - exact) <= max(2, exact / 10)


def test_frequent_titles_meet_min_support(spark, corpus):
    counts = Counter(
        title
        for fragment in corpus.fragments
        for title in grids.count_titles(fragment.grid)
    )
    expected = [entry for entry in counts.items() if entry[1] >= 0.004 * counts.total()]
    assert_rows(reports.frequent_titles(spark, corpus.folder), expected)


def test_sample_is_stratified_over_unreviewed_tables(spark, corpus):
    reviewed_keys = {
        (row["doc_id"], row["page"], row["table_no"])
        for row in corpus.table("row_reviews")
    }
    candidates = [
        fragment for fragment in corpus.fragments if fragment.key not in reviewed_keys
    ]
    strata = group_by(
        candidates,
        lambda fragment: (
            corpus.registered(fragment.doc_id, "series"),
            fragment.table.has_header,
        ),
    )

    samples_by_stratum = group_by(
        collect_rows(reports.review_sample(spark, corpus.folder)), lambda row: row[:2]
    )

    assert set(samples_by_stratum) == set(strata)
    for stratum, rows in samples_by_stratum.items():
        stratum_size = len(strata[stratum])
        assert sorted(row[2:4] for row in rows) == [
            (i + 1, stratum_size) for i in range(min(stratum_size, 20))
        ]
        assert len(
            {row[4:] for row in rows} & {fragment.key for fragment in strata[stratum]}
        ) == len(rows)


def test_sample_depends_on_seed_but_not_row_order(spark):
    tables_df = spark.range(1_000).selectExpr(
        "'a' AS doc_id", "int(id) AS page", "1 AS table_no", "true AS has_header"
    )

    def sample_pages(df, seed):
        sample_df = review_sample(
            df,
            make_df(spark, "report_docs", []),
            make_df(spark, "row_reviews", []),
            200,
            seed,
        )
        return sorted(page for (page,) in collect_rows(sample_df.select("page")))

    pages = sample_pages(tables_df, 0)
    assert (
        pages == sample_pages(tables_df.repartition(7), 0) != sample_pages(tables_df, 1)
    )
    assert 70 <= sum(page < 500 for page in pages) <= 130


def test_connected_components_on_long_chains_hubs_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1_200, spoke) for spoke in range(1_000, 1_400)),
        (7, 7),
    ]
    edges += [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(150)
    ] * 2
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)

    roots_df = connected_components(spark.createDataFrame(edges, "a int, b int"))

    assert_rows(
        roots_df,
        [
            (node, min(component))
            for node, component in component_by_node.items()
            if node != min(component)
        ],
    )
