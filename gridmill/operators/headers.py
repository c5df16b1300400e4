"""Detect header rows and convert grids into labelled records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    exists,
    expr,
    flatten,
    floor,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from gridmill.functions.arrays import (
    bind,
    count_where,
    or_empty,
    record,
    resized,
    unpack,
)
from gridmill.functions.labels import (
    column_names,
    default_labels,
    positional_labels,
    unique_labels,
)
from gridmill.functions.numbers import is_number
from gridmill.functions.reuse import built_once
from gridmill.functions.text import non_blank_cells
from gridmill.operators.fragments import grid_width, to_records
from gridmill.schemas import FRAGMENT_KEY

# Number of rows below a candidate header to scan for numeric values.
_BODY_ROWS_SEARCHED = 3


def count_first_row_text_cells(rows: Column) -> Column:
    """Count the non-blank, non-numeric cells in the first row of a cleaned grid."""
    return count_where(
        non_blank_cells(or_empty(get(rows, 0))), lambda cell: ~is_number(cell)
    )


def starts_with_header(rows: Column) -> Column:
    """Check whether a cleaned grid's first row is mostly text with numbers below, or has text and is the only row."""

    def is_header(n_text: Column) -> Column:
        has_numbers_below = exists(
            flatten(F.slice(rows, 2, _BODY_ROWS_SEARCHED)), is_number
        )
        is_mostly_text = n_text >= floor(grid_width(rows) / 2)
        return (n_text > 0) & ((size(rows) == 1) | (is_mostly_text & has_numbers_below))

    return bind(count_first_row_text_cells(rows), is_header)


def detect_header(cleaned: DataFrame) -> DataFrame:
    """Return each fragment's column count, first-row text cell count and header flag."""
    return cleaned.select(*FRAGMENT_KEY, unpack(_detect_header()))


def pad_rows(fragments: DataFrame) -> DataFrame:
    """Right-pad every row with nulls to the length of its fragment's longest row."""
    return fragments.withColumn("cell_rows", _pad_grid())


def promote_header(cleaned: DataFrame, mode: Column | str = "auto") -> DataFrame:
    """Replace ``cell_rows`` with ``has_header``, ``labels`` and equal-length ``records``.

    ``mode`` is ``auto``, ``first`` or any other value for no header. Pass a column to set it per fragment.
    Blank and missing labels default to positional names.
    """
    return pad_rows(cleaned).select(
        expr("* EXCEPT (cell_rows)"), unpack(_build_labelled_table(mode))
    )


def to_first_row_records(fragments: DataFrame) -> DataFrame:
    """Convert each row after the first into a record, using row 0 verbatim as the labels."""
    table = bind(
        "cell_rows",
        lambda rows: record(labels=get(rows, 0), records=_get_body_rows(rows)),
    )
    return to_records(pad_rows(fragments).select(*FRAGMENT_KEY, unpack(table)))


def first_row_tables(fragments: DataFrame) -> DataFrame:
    """Return the raw job's output: ``to_first_row_records`` with a zero-based table index."""
    records = to_first_row_records(fragments)
    return records.selectExpr(
        "doc_id", "page", "table_no - 1 AS table_index", "row_number", "labels", "cells"
    )


def get_first_row_names(cleaned: DataFrame) -> DataFrame:
    """Return one row per cell of each fragment's first row, with its label, deduplicated label and column name."""
    labels = col("labels")
    names = arrays_zip(
        labels.alias("label"),
        unique_labels(labels).alias("unique_label"),
        column_names(labels).alias("column_name"),
    )
    return (
        cleaned.select(*FRAGMENT_KEY, get("cell_rows", 0).alias("labels"))
        .select(*FRAGMENT_KEY, posexplode(names).alias("col_idx", "names"))
        .select(*FRAGMENT_KEY, "col_idx", "names.*")
    )


@built_once
def _detect_header() -> Column:
    def build_header_info(rows: Column) -> Column:
        return record(
            n_cols=grid_width(rows),
            n_text=count_first_row_text_cells(rows),
            has_header=starts_with_header(rows),
        )

    return bind("cell_rows", build_header_info)


@built_once
def _pad_grid() -> Column:
    def pad(rows: Column) -> Column:
        def pad_to_width(width: Column) -> Column:
            is_ragged = exists(rows, lambda row: size(row) < width)
            return when(
                is_ragged, transform(rows, lambda row: resized(row, width))
            ).otherwise(rows)

        return bind(grid_width(rows), pad_to_width)

    return bind("cell_rows", pad)


@built_once
def _build_labelled_table(mode: Column | str) -> Column:
    def build_table(rows: Column) -> Column:
        with_header = record(
            has_header=True,
            labels=default_labels(get(rows, 0)),
            records=_get_body_rows(rows),
        )
        without_header = record(
            has_header=False, labels=positional_labels(grid_width(rows)), records=rows
        )
        use_header = (lit(mode) == "first") | (
            (lit(mode) == "auto") & starts_with_header(rows)
        )
        return when(use_header & (size(rows) > 0), with_header).otherwise(
            without_header
        )

    return bind("cell_rows", build_table)


def _get_body_rows(rows: Column) -> Column:
    return F.slice(rows, 2, size(rows))
