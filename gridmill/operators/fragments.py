"""Validate decoder output and explode fragments into rows, cells or records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    forall,
    get,
    greatest,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
)

from gridmill.functions.arrays import or_empty
from gridmill.functions.text import non_blank_cells
from gridmill.schemas import FRAGMENT_KEY, RAW_TABLE_COLUMNS, RECORD_KEY


def is_fragment() -> Column:
    """Return whether a decoder output row is a valid table, with a complete key and no error."""
    return expr(
        "doc_id IS NOT NULL AND page IS NOT NULL AND table_no IS NOT NULL AND decode_error IS NULL"
    )


def get_rejection_reason() -> Column:
    """Return why a decoder output row is rejected: ``decode_error``, ``no_key``, or null if it is valid."""
    return when(isnotnull("decode_error"), "decode_error").when(
        ~is_fragment(), "no_key"
    )


def get_distinct_fragments(raw_tables: DataFrame) -> DataFrame:
    """Return the valid fragments, deduplicated by ``FRAGMENT_KEY``."""
    return as_fragments(raw_tables.filter(is_fragment()).dropDuplicates(FRAGMENT_KEY))


def get_fragments_with_duplicates(raw_tables: DataFrame) -> DataFrame:
    """Return the valid fragments without deduplication, for operations whose output is much smaller than a grid.

    Deduplicating that output instead avoids shuffling all the grids.
    """
    return as_fragments(raw_tables.filter(is_fragment()))


def as_fragments(tables: DataFrame) -> DataFrame:
    """Replace null grids and null rows with empty arrays. Assumes ``tables`` is validated and deduplicated."""
    non_null_grid = when(forall("cell_rows", isnotnull), col("cell_rows"))
    return tables.withColumn(
        "cell_rows", non_null_grid.otherwise(transform(or_empty("cell_rows"), or_empty))
    )


def as_raw_tables(tables: DataFrame, *keep: str) -> DataFrame:
    """Cast tables to the ``raw_tables`` schema. Missing columns default to null, or to now for ``extracted_at``."""
    defaults = {"extracted_at": "current_timestamp()"}
    columns = (
        f"CAST({name if name in tables.columns else defaults.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in RAW_TABLE_COLUMNS.items()
    )
    return tables.selectExpr(*columns, *keep)


def get_rejected_rows(raw_tables: DataFrame) -> DataFrame:
    """Return the deduplicated rows that failed or lack a key, with their ``problem`` and the decoder's ``error``."""
    return (
        raw_tables.filter(~is_fragment())
        .select(
            *FRAGMENT_KEY,
            get_rejection_reason().alias("problem"),
            col("decode_error").alias("error"),
            "cell_rows",
        )
        .dropDuplicates(FRAGMENT_KEY)
    )


def grid_width(rows: Column | str = "cell_rows") -> Column:
    """Return the length of a grid's longest row, or 0 if it has no rows."""
    return greatest(array_max(transform(rows, size)), lit(0))


def column_values(rows: Column | str, position: Column) -> Column:
    """Return the non-blank cells of one grid column, in row order."""
    return non_blank_cells(transform(rows, lambda row: get(row, position)))


def explode_grid_rows(fragments: DataFrame, *keep: Column | str) -> DataFrame:
    """Return one row per grid row, with the fragment key, ``keep``, a 0-based ``row_idx`` and ``cells``."""
    return explode_positions(
        fragments, "cell_rows", "row_idx", "cells", *FRAGMENT_KEY, *keep
    )


def explode_grid_cells(fragments: DataFrame) -> DataFrame:
    """Return one row per cell, with the fragment key, ``row_idx``, ``col_idx`` and ``cell``."""
    return explode_grid_rows(fragments).select(
        *FRAGMENT_KEY, "row_idx", posexplode("cells").alias("col_idx", "cell")
    )


def to_records(tables: DataFrame, *keep: str) -> DataFrame:
    """Explode ``records`` into rows with the key, a 1-based ``row_number``, ``labels``, ``cells`` and ``keep``."""
    rows = explode_positions(
        tables, "records", "position", "cells", *FRAGMENT_KEY, "labels", *keep
    )
    return rows.selectExpr(
        *FRAGMENT_KEY, "position + 1 AS row_number", "labels", "cells", *keep
    )


def explode_labelled_cells(tables: DataFrame, *keep: str) -> DataFrame:
    """Return one row per record cell, with the record key, ``col_idx``, ``label``, ``cell`` and ``keep``."""
    cells = to_records(tables, *keep).selectExpr(
        "*", "posexplode(cells) AS (col_idx, cell)"
    )
    return cells.selectExpr(
        *RECORD_KEY, "col_idx", "get(labels, col_idx) AS label", "cell", *keep
    )


def explode_positions(
    df: DataFrame,
    array_col: str,
    position_col: str,
    value_col: str,
    *keep: Column | str,
) -> DataFrame:
    """Explode a computed array column into one row per element, with its position and the ``keep`` columns.

    For a plain explode, Catalyst adds a filter on the array's size and pushes it down, which evaluates
    the array two more times. The outer variant avoids that filter.
    """
    exploded = df.select(
        *keep, posexplode_outer(array_col).alias(position_col, value_col)
    )
    return exploded.filter(isnotnull(position_col))
