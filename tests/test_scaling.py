"""Tests for the physical plan properties that determine whether jobs scale to a large corpus."""

import re

import pytest

from gridmill.cli import QUERIES
from tests.stages import get_columns_in_sorts, stored_stages


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain(name, mode="simple"):
        QUERIES[name](spark, sample.folder).explain(mode)
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "name",
    [
        "repair_tables",
        "align_by_label",
        "parse_amounts",
        "repeated_header_rows",
        "repair_misread_tables",
        "respelled_cells",
    ],
)
def test_repair_shuffles_and_evaluates_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange") == 1
    assert plan.count("_ _") == 1
    assert not re.search("Python|Arrow", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("group_cells", 1), ("fill_cells", 2), ("tolerance_sweep", 2)],
)
def test_detection_shuffles_each_input_once_after_deduplication(
    plan_of, name, shuffles
):
    plan = plan_of(name, "formatted")
    assert plan.count(") Exchange") == shuffles
    assert "partial_collect_set" in plan
    assert (
        plan.count("arrays_overlap") == 2
    ), "the sweep that groups cells uses this twice and must run once"


@pytest.mark.parametrize(
    "name", ["explode_tables", "stitch_pages", "combine_tables", "reconcile_totals"]
)
def test_document_level_windows_sort_only_block_summaries(plan_of, name):
    windows = re.findall(r"Window \[.*\], \[(.*)\], \[(\w+)", plan_of(name))
    assert windows
    assert all(
        "block" in partition_by or order_by == "block"
        for partition_by, order_by in windows
    )


@pytest.mark.parametrize(
    ("name", "grid"), [("explode_tables", "cell_rows"), ("combine_tables", "records")]
)
def test_row_numbering_shuffles_grids_once(plan_of, name, grid):
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan_of(name, "formatted"))
    assert sum(f"{grid}#" in columns for columns in shuffle_inputs) == 1


@pytest.mark.parametrize(
    "name", ["match_document_titles", "frequent_titles", "validate_fragments"]
)
def test_plan_has_no_cartesian_or_nested_loop_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(name))


def test_sampling_uses_partial_window_group_limit(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("review_sample"))


def test_scan_pushes_down_decode_error_filter_and_prunes_columns(plan_of):
    scan = re.search("FileScan.*", plan_of("output_names"))[0]
    assert "IsNull(decode_error)" in scan
    assert "cell_rows" not in scan


def test_misread_amounts_are_located_without_sorting_records_or_cells(spark, sample):
    with stored_stages(spark) as stages:
        result_df = QUERIES["locate_misread_amounts"](spark, sample.folder)
        columns = get_columns_in_sorts(result_df, *(stage_df for stage_df, _ in stages))
    assert "page" in columns and not columns & {"records", "cells", "amount"}


def test_corrections_are_applied_without_sorting_records(spark, sample):
    with stored_stages(spark):
        assert not get_columns_in_sorts(
            QUERIES["correct_amounts"](spark, sample.folder)
        )
