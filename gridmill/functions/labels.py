"""Expressions for cleaning, comparing and deduplicating a table's column labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    when,
)

from gridmill.functions.arrays import bind, count_where
from gridmill.functions.text import blank_to_null, clean_cell, strip

PROVENANCE_COLUMNS = ("page", "row_number")

# Joins the levels of a multi-row header, top to bottom, into one column label.
PATH_SEPARATOR = " / "


def clean_labels(labels: Column | str) -> Column:
    """Apply ``clean_cell`` to every label."""
    return transform(labels, clean_cell)


def lower_labels(labels: Column | str) -> Column:
    """Lowercase every label."""
    return transform(labels, lower)


def normalize_header(labels: Column | str) -> Column:
    """Strip and lowercase every label for comparison; blank labels become ``''``."""
    return transform(labels, _normalize_label)


def row_matches_header(row: Column, labels: Column) -> Column:
    """Check whether a non-empty row repeats the labels, ignoring case and surrounding whitespace."""
    is_match = (
        (size(row) == size(labels))
        & (size(labels) > 0)
        & (_normalize_label(get(row, 0)) == _normalize_label(get(labels, 0)))
        & (normalize_header(row) == normalize_header(labels))
    )
    return coalesce(is_match, lit(False))


def default_labels(labels: Column | str) -> Column:
    """Replace blank labels with positional names: ``col_1``, ``col_2`` and so on."""
    return transform(
        labels, lambda label, i: coalesce(blank_to_null(label), _position_name(i))
    )


def positional_labels(width: Column) -> Column:
    """Generate the labels ``col_1`` to ``col_<width>``."""
    return transform(array_repeat(lit(0), width), lambda _, i: _position_name(i))


def is_positional(label: Column) -> Column:
    """Check whether a label is a positional placeholder such as ``col_1``."""
    return label.rlike(r"^col_[0-9]+\z")


def unique_labels(labels: Column | str) -> Column:
    """Replace empty labels with ``col`` and append ``_n`` to the n-th duplicate of a label.

    The result can still contain collisions, as for ``a, a, a_1``; ``column_names`` guarantees uniqueness.
    """

    def suffix_duplicates(base_names: Column) -> Column:
        def add_suffix(base_name: Column, i: Column) -> Column:
            prior_count = count_where(
                base_names, lambda other, j: (j < i) & (other == base_name)
            )
            return concat_ws("_", base_name, when(prior_count > 0, prior_count))

        return transform(base_names, add_suffix)

    with_defaults = transform(
        labels, lambda label: when(label != "", label).otherwise("col")
    )
    return bind(with_defaults, suffix_duplicates)


def column_names(
    labels: Column | str, reserved: Sequence[str] = PROVENANCE_COLUMNS
) -> Column:
    """Convert labels to column names that are unique and not in ``reserved``, ignoring case.

    A label that still collides after ``unique_labels`` is suffixed with its position. The separator is
    longer than any run of underscores in the labels, so the new name cannot cause another collision.
    """

    def resolve_collisions(names: Column) -> Column:
        underscores = regexp_extract_all(array_join(names, " "), lit("_+"), 0)
        separator = concat(coalesce(array_max(underscores), lit("")), lit("_"))

        def disambiguate(name: Column, i: Column) -> Column:
            lower_name = lower(name)
            is_duplicate = (
                count_where(names, lambda other: lower(other) == lower_name) > 1
            )
            renamed = concat(name, separator, (i + 1).cast("string"))
            return when(is_duplicate | lower_name.isin(*reserved), renamed).otherwise(
                name
            )

        return transform(names, disambiguate)

    return bind(unique_labels(labels), resolve_collisions)


def _normalize_label(label: Column) -> Column:
    return coalesce(lower(strip(label)), lit(""))


def _position_name(i: Column) -> Column:
    return concat(lit("col_"), (i + 1).cast("string"))
