"""Multi-row header detection for decoded grids that have no cell geometry to define column spans.

The rule-based header check only inspects row 0, so a banner or a row of group labels leaves a table without a header
and its real labels among the records. This module extracts those rows before the grid is repaired. Each group label
spans the blank cells to its right, bounded by its parent label, so the spans form a tree with one path per column.
``layout.header_paths`` does the same using a page's ruling lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    exists,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    when,
)

from gridmill.functions.arrays import bind, first_result, record, unpack
from gridmill.functions.labels import PATH_SEPARATOR, default_labels, is_positional
from gridmill.functions.reuse import built_once
from gridmill.functions.text import blank_to_null, non_blank_cells, is_blank
from gridmill.operators.duplicate_columns import find_duplicate_columns
from gridmill.operators.fragments import grid_width
from gridmill.operators.headers import starts_with_header

# A value counts as numeric if a digit precedes any letter. Years are the only numeric values allowed as group labels.
_NUMERIC_START = r"^[^\p{L}\p{Nd}]*+\p{Nd}"
_YEAR = r"^(?:19|20)[0-9]{2}\z"


def extract_spanning_headers(cleaned: DataFrame, header_rows: int) -> DataFrame:
    """Remove the ``n_lifted`` rows above the label row from ``cell_rows``, if it is within the first ``header_rows``.

    The label row must have no numeric values, at least two values, more values than any row above it, and pass the
    rule-based header check. Extracted rows with only their first cell populated form the ``banner``. ``groups`` lists
    the other extracted labels that span each column, top to bottom. Both are null if no rows are extracted.
    """
    return cleaned.select(
        expr("* EXCEPT (cell_rows)"), unpack(_split_spanning_headers(header_rows))
    )


def drop_duplicate_groups(fragments: DataFrame, markers: Sequence[str]) -> DataFrame:
    """Drop the ``groups`` of the columns that ``drop_duplicate_columns`` is about to drop."""

    def filter_groups(duplicates: Column) -> Column:
        return F.filter(
            "groups", lambda _, i: ~array_contains(duplicates["col_idx"], i)
        )

    duplicates = bind("cell_rows", lambda rows: find_duplicate_columns(rows, markers))
    return fragments.withColumn(
        "groups", when(isnotnull("groups"), bind(duplicates, filter_groups))
    )


def with_label_paths(tables: DataFrame) -> DataFrame:
    """Prefix each column label with its ``groups``. The ``banner`` is excluded because later pages rarely repeat it."""

    def build_path(label: Column, i: Column) -> Column:
        return concat_ws(
            PATH_SEPARATOR, get("groups", i), when(~is_positional(label), label)
        )

    labels = when(isnull("groups"), col("labels")).otherwise(
        default_labels(transform("labels", build_path))
    )
    return tables.withColumn("labels", labels).drop("groups", "n_lifted")


@built_once
def _split_spanning_headers(header_rows: int) -> Column:
    def split_grid(rows: Column) -> Column:
        def split_at(header_idx: Column) -> Column:
            rows_above = F.slice(rows, 1, header_idx)
            banners = transform(F.filter(rows_above, _is_banner), lambda row: row[0])
            groups = _spanning_labels(
                F.filter(rows_above, lambda row: ~_is_banner(row)), grid_width(rows)
            )
            return record(
                n_lifted=header_idx,
                banner=when(
                    header_idx > 0,
                    bind(array_join(banners, PATH_SEPARATOR), blank_to_null),
                ),
                groups=when(header_idx > 0, groups),
                cell_rows=when(
                    header_idx > 0, F.slice(rows, header_idx + 1, size(rows))
                ).otherwise(rows),
            )

        def index_if_header(row: Column, i: Column) -> Column:
            return when(
                (i > 0)
                & _is_stacked_header(F.slice(rows, 1, i), row)
                & bind(slice_from(i), starts_with_header),
                i,
            )

        def slice_from(i: Column) -> Column:
            return F.slice(rows, i + 1, size(rows))

        return bind(
            coalesce(
                first_result(F.slice(rows, 1, header_rows), index_if_header), lit(0)
            ),
            split_at,
        )

    return bind("cell_rows", split_grid)


def _is_stacked_header(rows_above: Column, row: Column) -> Column:
    """Check whether ``row`` can be a label row, with ``rows_above`` as its banners and group labels."""
    max_values = greatest(
        array_max(transform(rows_above, lambda cells: size(non_blank_cells(cells)))),
        lit(1),
    )
    return (
        (size(non_blank_cells(row)) > max_values)
        & ~exists(non_blank_cells(row), lambda value: value.rlike(_NUMERIC_START))
        & ~exists(
            non_blank_cells(flatten(rows_above)),
            lambda value: value.rlike(_NUMERIC_START) & ~value.rlike(_YEAR),
        )
    )


def _is_banner(row: Column) -> Column:
    return ~is_blank(get(row, 0)) & (size(non_blank_cells(row)) == 1)


def _spanning_labels(rows: Column, width: Column) -> Column:
    """Return the labels spanning each column, top to bottom. ``starts`` tracks where a column's latest span begins."""

    def accumulate_row(acc: Column, row: Column) -> Column:
        def extend_path(column: Column, j: Column) -> Column:
            def append_label(start: Column) -> Column:
                updated = record(
                    starts=start, path=array_append(column["path"], get(row, start))
                )
                return when(start.isNull(), column).otherwise(updated)

            span_starts = transform(
                row,
                lambda cell, i: when(
                    i.between(column["starts"], j) & ~is_blank(cell), i
                ),
            )
            return bind(array_max(span_starts), append_label)

        return transform(acc, extend_path)

    initial = array_repeat(record(starts=0, path=array().cast("array<string>")), width)
    return aggregate(rows, initial, accumulate_row)["path"]
