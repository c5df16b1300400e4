"""Use the marker header to deduplicate columns that a decoder split in two under the same label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_position,
    forall,
    get,
    inline,
    lit,
    lower,
    size,
    transform,
    when,
)

from gridmill.functions.arrays import bind, first_where, or_empty, record, unpack
from gridmill.functions.labels import lower_labels
from gridmill.functions.reuse import built_once
from gridmill.functions.text import is_blank
from gridmill.operators.fragments import explode_grid_rows
from gridmill.options import GAMING_MARKERS
from gridmill.schemas import FRAGMENT_KEY

Markers = tuple[str, ...]


def drop_duplicate_columns(
    cleaned: DataFrame, markers: Markers = GAMING_MARKERS
) -> DataFrame:
    """Drop the grid columns whose label duplicates an earlier one in the marker header."""
    return cleaned.withColumn("cell_rows", _deduplicate_columns(markers))


def find_marker_header(
    cleaned: DataFrame, markers: Markers = GAMING_MARKERS
) -> DataFrame:
    """Return each fragment's first row containing all ``markers`` as whole cells, and the count of such rows."""

    def match_marker_row(row: Column, i: Column) -> Column:
        return when(_is_marker_row(row, markers), record(row_idx=i, cells=row))

    def take_first_with_count(matches: Column) -> Column:
        return transform(
            F.slice(matches, 1, 1),
            lambda first: first.withField("n_marker_rows", size(matches)),
        )

    marker_rows = array_compact(transform("cell_rows", match_marker_row))
    return cleaned.select(
        *FRAGMENT_KEY, inline(bind(marker_rows, take_first_with_count))
    )


def dropped_values(cleaned: DataFrame, markers: Markers = GAMING_MARKERS) -> DataFrame:
    """Return the non-blank values removed by ``drop_duplicate_columns`` that differ from the retained column."""

    def attach_duplicates(rows: Column) -> Column:
        return record(cell_rows=rows, duplicates=find_duplicate_columns(rows, markers))

    affected = cleaned.select(
        *FRAGMENT_KEY, unpack(bind("cell_rows", attach_duplicates))
    ).filter("size(duplicates) > 0")
    pairs = explode_grid_rows(affected, "duplicates").select(
        *FRAGMENT_KEY, "row_idx", "cells", inline("duplicates")
    )
    dropped_cell = get("cells", "col_idx")
    retained_cell = get("cells", "twin_idx")
    return pairs.filter(
        ~is_blank(dropped_cell) & ~lower(dropped_cell).eqNullSafe(lower(retained_cell))
    ).select(
        *FRAGMENT_KEY,
        "row_idx",
        "col_idx",
        "label",
        dropped_cell.alias("dropped"),
        retained_cell.alias("kept")
    )


def find_duplicate_columns(rows: Column, markers: Markers) -> Column:
    """Return the ``col_idx``, ``label`` and ``twin_idx`` (index of the first occurrence) of each duplicate column."""

    def find_duplicate_labels(labels: Column) -> Column:
        def match_duplicate(label: Column, i: Column) -> Column:
            first_idx = array_position(labels, label).cast("int") - 1
            duplicate = record(col_idx=i, label=label, twin_idx=first_idx)
            return when(~is_blank(label) & (first_idx < i), duplicate)

        return array_compact(transform(labels, match_duplicate))

    header = first_where(rows, lambda row: _is_marker_row(row, markers))
    return bind(lower_labels(or_empty(header)), find_duplicate_labels)


@built_once
def _deduplicate_columns(markers: Markers) -> Column:
    def deduplicate(rows: Column) -> Column:
        def drop_positions(positions: Column) -> Column:
            pruned = transform(
                rows,
                lambda row: F.filter(row, lambda _, i: ~array_contains(positions, i)),
            )
            return when(size(positions) == 0, rows).otherwise(pruned)

        return bind(find_duplicate_columns(rows, markers)["col_idx"], drop_positions)

    return bind("cell_rows", deduplicate)


def _is_marker_row(row: Column, markers: Markers) -> Column:
    return forall(
        lit(list(markers)), lambda marker: array_position(lower_labels(row), marker) > 0
    )
