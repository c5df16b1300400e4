"""Run the full repair pipeline, from decoded grids to labelled records."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, size

from gridmill.functions.arrays import bind
from gridmill.operators import splitting, stacked_headers
from gridmill.operators.cleaning import clean_cells
from gridmill.operators.duplicate_columns import (
    drop_duplicate_columns,
    find_duplicate_columns,
)
from gridmill.operators.headers import promote_header
from gridmill.operators.respelling import correct_grid_spelling
from gridmill.operators.row_roles import merge_rows_by_role
from gridmill.operators.wrapping import merge_wrapped_rows
from gridmill.options import RepairOptions
from gridmill.schemas import FRAGMENT_KEY


def repair_tables(
    fragments: DataFrame, options: RepairOptions = RepairOptions()
) -> DataFrame:
    """Repair every fragment, replacing ``cell_rows`` with ``has_header``, ``labels`` and ``records``.

    The order of the passes matters: titles split off after a blank run feed the title dictionary,
    and text merged from wrapped rows is not split again. If ``header_rows`` is greater than 1, the output
    also includes each table's ``banner``.
    """
    tables = promote_header(repair_grids(fragments, options), options.header)
    return (
        stacked_headers.with_label_paths(tables) if options.header_rows > 1 else tables
    )


def repair_bodies(
    fragments: DataFrame, options: RepairOptions = RepairOptions()
) -> DataFrame:
    """Like ``repair_tables``, for grids whose header the decoder has already extracted into ``decoder_labels``."""
    tables = repair_tables(
        fragments,
        replace(options, header="none", header_rows=1, drop_duplicate_columns=False),
    )
    labels = col("decoder_labels")
    return tables.withColumns(
        {"has_header": labels.isNotNull(), "labels": coalesce(labels, "labels")}
    )


def repair_per_fragment(
    fragments: DataFrame, header: Column, merge_wrapped: Column
) -> DataFrame:
    """Like ``repair_tables``, with the header mode and wrapped-row merging configured per fragment."""
    grids = repair_grids(fragments, RepairOptions(merge_wrapped_rows=False))
    return promote_header(merge_wrapped_rows(grids, only_if=merge_wrapped), header)


def repair_grids(
    fragments: DataFrame, options: RepairOptions = RepairOptions()
) -> DataFrame:
    """Apply the passes enabled in ``options`` to ``cell_rows``, without promoting the header."""
    grids = clean_cells(fragments)
    if options.header_rows > 1:
        grids = stacked_headers.extract_spanning_headers(grids, options.header_rows)
    if options.merge_wrapped_rows and options.role_model:
        grids = merge_rows_by_role(grids, options.role_model)
    if options.max_misread:
        grids = correct_grid_spelling(grids, options.max_misread, options.markers)
    if options.split_titles_after_blank_run:
        grids = splitting.split_titles_after_blank_run(grids, options.min_blank_run)
    if options.split_embedded_titles:
        grids = splitting.split_embedded_titles(grids)
    if options.split_numeric_suffix:
        grids = splitting.split_numeric_suffix(grids)
    if options.drop_duplicate_columns:
        if options.header_rows > 1:
            grids = stacked_headers.drop_duplicate_groups(grids, options.markers)
        grids = drop_duplicate_columns(grids, options.markers)
    if options.merge_wrapped_rows and not options.role_model:
        grids = merge_wrapped_rows(grids, options.max_wrapped_cells)
    return grids


def build_repair_audit(fragments: DataFrame) -> DataFrame:
    """Count the rows added or removed by each pass of the default repair, per document.

    Duplicate fragments are counted once.
    """
    n_rows = size("cell_rows")
    n_duplicate_cols = size(
        bind(
            "cell_rows",
            lambda rows: find_duplicate_columns(rows, RepairOptions.markers),
        )
    )
    with_metrics = (
        fragments.withColumn("at_start", n_rows)
        .transform(clean_cells)
        .transform(splitting.split_titles_after_blank_run)
        .withColumn("after_blank_runs", n_rows)
        .transform(splitting.split_embedded_titles)
        .withColumn("after_titles", n_rows)
        .transform(splitting.split_numeric_suffix)
        .withColumns({"after_numbers": n_rows, "duplicates": n_duplicate_cols})
        .transform(drop_duplicate_columns)
        .transform(merge_wrapped_rows)
        .withColumn("after_merging", n_rows)
        .transform(promote_header)
    )
    metrics = {
        "raw_rows": "at_start",
        "added_after_blank_run": "after_blank_runs - at_start",
        "added_titles": "after_titles - after_blank_runs",
        "added_numeric": "after_numbers - after_titles",
        "dropped_columns": "duplicates",
        "absorbed_rows": "after_numbers - after_merging",
        "header_rows": "int(has_header)",
        "n_records": "size(records)",
    }
    per_fragment = with_metrics.selectExpr(
        *FRAGMENT_KEY, *(f"{expr} AS {name}" for name, expr in metrics.items())
    )
    return (
        per_fragment.distinct()
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
