"""Merge the lines of a wrapped row, which decoders report as separate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    concat_ws,
    element_at,
    flatten,
    forall,
    get,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    when,
)

from gridmill.functions.arrays import bind, deduplicate_consecutive, record
from gridmill.functions.reuse import built_once
from gridmill.functions.text import blank_to_null, non_blank_cells, is_blank
from gridmill.functions.titles import is_title
from gridmill.options import RepairOptions
from gridmill.schemas import FRAGMENT_KEY


def merge_wrapped_rows(
    cleaned: DataFrame,
    max_cells: int = RepairOptions.max_wrapped_cells,
    only_if: Column | None = None,
) -> DataFrame:
    """Merge each row with at most ``max_cells`` values into the row above, column by column.

    A row is not merged if it is a standalone title or has a value beyond the last column of the row above.
    ``only_if`` restricts the pass to the fragments that satisfy it.
    """
    merged = anchors(max_cells)["cells"]
    if only_if is not None:
        merged = when(only_if, merged).otherwise(col("cell_rows"))
    return cleaned.withColumn("cell_rows", merged)


def trace_wrapped_rows(
    cleaned: DataFrame, max_cells: int = RepairOptions.max_wrapped_cells
) -> DataFrame:
    """Return each grid row left by ``merge_wrapped_rows``, with its source index and count of rows merged into it."""
    anchor_rows = cleaned.select(
        *FRAGMENT_KEY, posexplode(anchors(max_cells)).alias("row_idx", "anchor")
    )
    return anchor_rows.select(*FRAGMENT_KEY, "row_idx", "anchor.*")


@built_once
def anchors(max_cells: int) -> Column:
    """Return the rows left after merging (anchors) as structs of ``source_idx``, ``n_absorbed`` and ``cells``.

    Most rows can be identified as anchors from their content alone. Only the few rows between two such
    anchors depend on preceding rows, so the sequential aggregation runs only over those short ranges.
    """

    def is_anchor(row: Column, _: Column) -> Column:
        def is_dense_or_title(values: Column) -> Column:
            return (size(values) > max_cells) | (
                (size(values) == 1) & is_title(get(values, 0))
            )

        return bind(non_blank_cells(row), is_dense_or_title)

    def merge_grid(rows: Column) -> Column:
        def merge_range(first: Column, last: Column) -> Column:
            initial = array(_anchor(first, lit(0), get(rows, first)))
            merged = aggregate(
                sequence(first + 1, last),
                initial,
                lambda acc, i: _merge_or_append_row(acc, get(rows, i), i),
            )
            return when(first == last, initial).otherwise(merged)

        return flatten(deduplicate_consecutive(rows, is_anchor, merge_range))

    return bind("cell_rows", merge_grid)


def _merge_or_append_row(anchor_rows: Column, row: Column, row_idx: Column) -> Column:
    """Merge a sparse row into the last anchor, or append it if it has a value beyond that anchor's last column."""
    last_anchor = element_at(anchor_rows, -1)

    def merge_cell(anchor_cell: Column, i: Column) -> Column:
        cell = get(row, i)
        return when(is_blank(cell), anchor_cell).otherwise(
            concat_ws(" ", blank_to_null(anchor_cell), cell)
        )

    can_merge = forall(
        F.slice(row, size(last_anchor["cells"]) + 1, size(row)), is_blank
    )
    merged = _anchor(
        last_anchor["source_idx"],
        last_anchor["n_absorbed"] + 1,
        transform(last_anchor["cells"], merge_cell),
    )
    updated_rows = array_append(F.slice(anchor_rows, 1, size(anchor_rows) - 1), merged)
    return when(can_merge, updated_rows).otherwise(
        array_append(anchor_rows, _anchor(row_idx, lit(0), row))
    )


def _anchor(source_idx: Column, n_merged: Column, cells: Column) -> Column:
    return record(source_idx=source_idx, n_absorbed=n_merged, cells=cells)
