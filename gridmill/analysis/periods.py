"""Unpivot tables with one column per year or day into long format.

A header of years is entirely numeric, so repair misclassifies it as a record. Header detection therefore checks every
row of a fragment: the labels the decoder found outside the grid, the labels chosen by repair, and each record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat,
    expr,
    get,
    inline,
    size,
    transform,
    translate,
    when,
)

from gridmill.functions.arrays import (
    bind,
    count_where,
    items_between,
    deduplicate_consecutive,
    or_empty,
    record,
)
from gridmill.functions.labels import clean_labels
from gridmill.functions.numbers import parse_amount
from gridmill.functions.reuse import built_once
from gridmill.functions.text import non_blank_cells, is_blank, matches
from gridmill.schemas import FRAGMENT_KEY

# A year from 1900 to 2099, or a day of the month prefixed with D.
PERIOD = r"^(?:(?:19|20)[0-9]{2}|[Dd](?:[1-9]|[12][0-9]|3[01]))\z"

# Two label rows precede the record with row number 1.
_FIRST_RECORD_ROW = 2


def unpivot_period_tables(tables: DataFrame) -> DataFrame:
    """Return one row per non-blank cell in a repaired table's period columns, with its ``amount`` if it parses.

    A row is a header if at least two, and over half, of its non-blank cells are periods. A header applies to all
    records up to the next header in the fragment. ``row_keys`` holds the cells left of the first period column.
    """
    header, cell = col("heading"), col("cell")
    label = get(header, "col_idx")
    cells = (
        tables.select(*FRAGMENT_KEY, inline(_sections()))
        .selectExpr("*", "posexplode(lines) AS (position, cells)")
        .filter(f"position > 0 AND first_line + position >= {_FIRST_RECORD_ROW}")
        .selectExpr("*", "posexplode(cells) AS (col_idx, cell)")
        .filter(_is_period(label) & ~is_blank(cell))
    )
    is_day = label.rlike("^[Dd]")
    return cells.select(
        *FRAGMENT_KEY,
        expr(f"first_line + position + {1 - _FIRST_RECORD_ROW} AS row_number"),
        "col_idx",
        F.slice("cells", 1, "n_keys").alias("row_keys"),
        when(is_day, "day").otherwise("year").alias("period_kind"),
        translate(label, "Dd", "").cast("int").alias("period"),
        cell,
        parse_amount(cell).alias("amount"),
    )


def _is_period(cell: Column) -> Column:
    return matches(cell, PERIOD)


def _is_heading(row: Column) -> Column:
    return bind(
        count_where(row, _is_period),
        lambda n: (n >= 2) & (2 * n > size(non_blank_cells(row))),
    )


@built_once
def _sections() -> Column:
    """Split a fragment into sections, each with a ``heading`` and its ``lines``, including the header row."""

    def split_sections(rows: Column) -> Column:
        def build_section(first: Column, last: Column) -> Column:
            header = get(rows, first)
            n_keys = array_position(transform(header, _is_period), True).cast("int") - 1
            section = record(
                heading=header,
                n_keys=n_keys,
                first_line=first,
                lines=items_between(rows, first, last),
            )
            return when(_is_heading(header), section)

        return array_compact(
            deduplicate_consecutive(
                rows, lambda row, _: _is_heading(row), build_section
            )
        )

    return bind(
        concat(array(clean_labels(or_empty("decoder_labels")), "labels"), "records"),
        split_sections,
    )
