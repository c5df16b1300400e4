"""Clean grid cells and find the cells that get special handling during repair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, transform

from gridmill.functions.arrays import count_where
from gridmill.functions.labels import clean_labels
from gridmill.functions.numbers import is_number
from gridmill.functions.reuse import built_once
from gridmill.functions.text import clean_cell, is_blank, normalize_space
from gridmill.functions.titles import has_numbered_title, is_title
from gridmill.operators.fragments import (
    explode_grid_cells,
    explode_grid_rows,
    to_records,
)
from gridmill.schemas import FRAGMENT_KEY


def clean_cells(fragments: DataFrame) -> DataFrame:
    """Remove line breaks and stray underscores from every cell. Must run before all other passes."""
    return fragments.withColumn("cell_rows", _clean_grid())


def clean_tables(fragments: DataFrame) -> DataFrame:
    """Clean the cells and decoder labels and return every grid row as a record, without further repair."""
    return to_records(
        fragments.withColumns(
            {"labels": clean_labels("decoder_labels"), "records": _clean_grid()}
        )
    )


def build_cleaning_report(fragments: DataFrame) -> DataFrame:
    """Return every cleaned row with counts of the cells that changed and the cells that are now blank."""
    cleaned = explode_grid_rows(fragments).withColumns(
        {"before": col("cells"), "cells": transform("cells", clean_cell)}
    )
    n_changed = count_where("cells", lambda cell, i: ~cell.eqNullSafe(get("before", i)))
    return cleaned.withColumns(
        {"n_changed": n_changed, "n_blank": count_where("cells", is_blank)}
    ).drop("before")


def find_numeric_cells(cleaned: DataFrame) -> DataFrame:
    """Return the cells that the repair rules treat as numeric."""
    return explode_grid_cells(cleaned).filter(is_number(col("cell")))


def find_title_cells(cleaned: DataFrame) -> DataFrame:
    """Return the cells that look like section titles, flagging the numbered ones."""
    titles = explode_grid_cells(cleaned).filter(is_title(col("cell")))
    return titles.select(
        *FRAGMENT_KEY,
        "row_idx",
        "col_idx",
        normalize_space(col("cell")).alias("normalized")
    ).withColumn("numbered", has_numbered_title(col("normalized")))


@built_once
def _clean_grid() -> Column:
    return transform("cell_rows", lambda row: transform(row, clean_cell))
