"""Tests for merging rows by predicted role: check the decoder against exhaustive search and the model on held-out documents."""

import random
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from gridmill.functions.sequences import cheapest_path, cheapest_through
from gridmill.learning.role_sequences import learn_role_model
from gridmill.operators.repair import repair_tables
from gridmill.operators.row_roles import (
    MERGED_ROLES,
    COSTS_PER_NAT,
    ROLES,
    score_merge_confidence,
    role_costs,
)
from gridmill.queries import inputs
from gridmill.schemas import FRAGMENT_KEY
from gridmill.sources.tables import read_table
from tests.builders.tables import NOON, make_fragment, write_corpus
from tests.compare import assert_rows, collect_rows
from tests.expected import cells, grids, records
from tests.test_queries import run_sql


def make_reviewed_corpus(data_dir, reviewed, unreviewed):
    """Write a synthetic corpus from reviewed grids of ``(role, row)`` pairs, plus unreviewed grids under ``new.pdf``."""
    tables = [
        make_fragment([row for _, row in grid], doc_id=f"{i}.pdf")
        for i, grid in enumerate(reviewed)
    ]
    tables += [
        make_fragment(grid, page, doc_id="new.pdf")
        for page, grid in enumerate(unreviewed, 1)
    ]
    annotations = [
        (f"{doc}.pdf", i, role)
        for doc, grid in enumerate(reviewed)
        for i, (role, _) in enumerate(grid)
    ]
    reviews = [
        dict(
            zip(("doc_id", "row_idx", "row_role"), annotation),
            review_id=i,
            page=1,
            table_no=1,
            reviewed_at=NOON,
        )
        for i, annotation in enumerate(annotations)
    ]
    return write_corpus(data_dir, raw_tables=tables, row_reviews=reviews)


@pytest.mark.parametrize("highest", [1, 50])
def test_decoder_matches_exhaustive_search_with_and_without_ties(spark, highest):
    rng = random.Random(highest)

    def make_costs(n_rows):
        return [[rng.randint(0, highest) for _ in range(4)] for _ in range(n_rows)]

    (start_costs,), transitions, cases = (
        make_costs(1),
        make_costs(4),
        [make_costs(i % 7) for i in range(140)],
    )

    def compute_cost(emissions, path):
        transition_costs = [start_costs[state] for state in path[:1]] + [
            transitions[a][b] for a, b in pairwise(path)
        ]
        return sum(transition_costs) + sum(
            state_costs[state] for state_costs, state in zip(emissions, path)
        )

    def find_best_path(emissions):
        return min(
            product(range(4), repeat=len(emissions)),
            key=lambda path: (compute_cost(emissions, path), path[::-1]),
        )

    def compute_min_marginals(emissions):
        path_costs = {
            path: compute_cost(emissions, path)
            for path in product(range(4), repeat=len(emissions))
        }
        return [
            [
                min(path_costs[p] for p in path_costs if p[i] == state)
                for state in range(4)
            ]
            for i in range(len(emissions))
        ]

    cases_df = spark.createDataFrame(
        enumerate(cases), "case int, costs array<array<int>>"
    )
    for decode, search in (
        (cheapest_path, find_best_path),
        (cheapest_through, compute_min_marginals),
    ):
        assert_rows(
            cases_df.select("case", decode(col("costs"), start_costs, transitions)),
            enumerate(map(search, cases)),
        )


def test_merge_odds_compare_best_path_with_best_opposite_decision(
    spark, sample, tmp_path
):
    cleaned_df = inputs.load_cleaned(spark, sample.folder)
    model = learn_role_model(
        cleaned_df, read_table(spark, sample.folder, "row_reviews"), str(tmp_path)
    )
    truncated_df = cleaned_df.withColumn("cell_rows", F.slice("cell_rows", 2, 3))

    def generate_expected_rows(key, rows, emissions):
        def compute_cost(path):
            transition_cost = model.start[path[0]] + sum(
                model.transitions[a][b] for a, b in pairwise(path)
            )
            return transition_cost + sum(
                state_costs[state] for state_costs, state in zip(emissions, path)
            )

        for i in range(1, len(rows)):
            paths = list(product(range(len(ROLES)), repeat=len(rows)))
            best_path = min(paths, key=lambda path: (compute_cost(path), path[::-1]))
            opposite_paths = (
                p
                for p in paths
                if (ROLES[p[i]] in MERGED_ROLES)
                != (ROLES[best_path[i]] in MERGED_ROLES)
            )
            opposite_cost, opposite_state = min(
                (compute_cost(path), path[i]) for path in opposite_paths
            )
            yield *key, i, ROLES[best_path[i]], ROLES[
                opposite_state
            ], opposite_cost - compute_cost(best_path), rows[i - 1], rows[i]

    input_rows = collect_rows(
        truncated_df.select(
            *FRAGMENT_KEY, "cell_rows", role_costs(col("cell_rows"), model)
        )
    )
    result_df = score_merge_confidence(truncated_df, model).withColumn(
        "odds", F.round(log("odds") * COSTS_PER_NAT)
    )
    assert_rows(
        result_df,
        (
            row
            for *key, rows, emissions in input_rows
            for row in generate_expected_rows(key, rows, emissions)
        ),
    )
