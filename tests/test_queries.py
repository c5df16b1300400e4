"""Check each deterministic query against its brute-force reference implementation and its SQL equivalent, if any."""

import inspect

import duckdb
import pytest

from gridmill.cli import QUERIES
from gridmill.queries import inputs, sql
from gridmill.schemas import INPUT_SCHEMAS
from tests.compare import assert_same_rows, collect_rows
from tests.expected import (
    alignment,
    audits,
    documents,
    exports,
    geometry,
    passes,
    records,
    reissues,
    reports,
    stacked_headers,
)

EXPECTED = {
    name: function
    for module in (
        documents,
        geometry,
        passes,
        records,
        exports,
        reissues,
        reports,
        alignment,
        audits,
        stacked_headers,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if name in QUERIES
}


def run_sql(name, data_dir):
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.execute(sql.build_statement(name)).fetchall()


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, corpus, name):
    actual = collect_rows(QUERIES[name](spark, corpus.folder))

    assert actual
    assert_same_rows(actual, EXPECTED[name](corpus))
    if sql.has_statement(name):
        assert_same_rows(actual, run_sql(name, corpus.folder))


def test_input_contains_duplicates_for_queries_that_deduplicate_output(spark, corpus):
    assert inputs.deliveries(spark, corpus.folder).count() > len(corpus.fragments)


@pytest.mark.parametrize(
    "name",
    [
        "combine_tables",
        "export_flat_folder",
        "load_combined_csvs",
        "match_misread_titles",
        "publish_checked_reports",
        "publish_gaming_facts",
        "to_named_table",
        "upsert_reissues",
    ],
)
def test_queries_that_compute_input_statistics_handle_empty_input(spark, empty, name):
    assert QUERIES[name](spark, empty.folder).isEmpty()
