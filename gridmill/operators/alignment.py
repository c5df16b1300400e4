"""Stitch tables whose later pages have missing or extra columns.

``operators.stitching`` requires equal labels, so a page with a dropped empty column or a split cell starts a new
table, and combining by position puts its values under the wrong labels. This module lets a page differ from the
previous one by a few columns. Its columns are aligned with those of the chain's first fragment, the *head*, by label
and by value pattern (*shape*). Only the head's labels and shape counts are propagated along the chain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    get,
    least,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from gridmill.functions.arrays import count_where, record, runs, total, unpack
from gridmill.functions.geometry import PAGE_MARGIN
from gridmill.functions.labels import is_positional, lower_labels
from gridmill.functions.reuse import built_once
from gridmill.functions.sequences import best_alignment
from gridmill.functions.text import blank_to_null
from gridmill.operators.blocks import (
    add_previous_page_value,
    page_block,
    add_running_totals,
    salted_join,
)
from gridmill.operators.fragments import column_values, to_records
from gridmill.operators.stitching import with_link_metadata
from gridmill.schemas import FRAGMENT_KEY, LOGICAL_TABLE_KEY, RECORD_KEY
from gridmill.workspace import materialize

HEAD_KEY = ["head_page", "head_table_no"]
UNPLACED = "unplaced"

# Larger than any fragment's possible shape overlap, so a single label match outweighs all shape matches.
_LABEL_MATCH_SCORE = 2**32


def align_fragments(
    tables: DataFrame, max_shift: int = 2, margin: float = PAGE_MARGIN
) -> DataFrame:
    """Assign each repaired fragment to a chain and match its columns to those of the chain's head.

    A fragment at the top of its page continues one at the bottom of the previous page if both have columns, their
    widths differ by at most ``max_shift``, and it has no header or shares over half its labels with the other.

    The result has the chain number as ``logical_table``, the ``HEAD_KEY``, the head's ``labels``, the fragment's
    ``own_labels`` and ``records``, and ``source_cols``: each head column's position in the fragment, or null.
    The alignment preserves column order. It maximizes printed label matches first, then value shape matches,
    and breaks ties by choosing the leftmost columns.
    """
    profiled = with_link_metadata(tables, margin).withColumn(
        "profiles", when(col("near_bottom"), _profiles())
    )
    profiled = profiled.select(
        *FRAGMENT_KEY,
        "has_header",
        "labels",
        "records",
        "near_top",
        "near_bottom",
        "profiles",
    )
    linked = add_previous_page_value(
        materialize(profiled), when(col("near_bottom"), lower_labels("labels")), "open"
    )

    width = size("labels")
    previous_width = array_size("open")
    n_shared_labels = count_where(
        lower_labels("labels"), lambda label: array_contains("open", label)
    )
    has_compatible_width = (least(width, previous_width) > 0) & (
        F.abs(width - previous_width) <= max_shift
    )
    is_continuation = (
        col("near_top")
        & has_compatible_width
        & (~col("has_header") | (2 * n_shared_labels > width))
    )
    is_head = col("starts")
    head = struct("page", "table_no", "labels", "profiles")
    chained = add_running_totals(
        linked.withColumn("starts", ~is_continuation.eqNullSafe(True)),
        latest={"head": when(is_head, head)},
        restart=is_head,
    )
    fragment_cols = (
        col("run").cast("int").alias("logical_table"),
        col("labels").alias("own_labels"),
        "records",
    )
    return chained.select(*FRAGMENT_KEY, *fragment_cols, unpack(_build_placement()))


def stitch_shifted_columns(aligned: DataFrame) -> DataFrame:
    """Explode ``align_fragments`` output to records with head-aligned ``cells`` and unmatched ``extra_cells``."""
    return to_records(aligned, *HEAD_KEY, "source_cols").select(
        *RECORD_KEY,
        *HEAD_KEY,
        "labels",
        "source_cols",
        transform("source_cols", lambda position: get("cells", position)).alias(
            "cells"
        ),
        _filter_unmatched("cells").alias("extra_cells"),
    )


def build_aligned_tables(aligned: DataFrame) -> DataFrame:
    """Map the ``records`` of ``align_fragments`` output to the head's columns, ready to be written.

    No values are dropped. If a chain has any unmatched values, the whole chain gets a trailing ``UNPLACED`` column
    that lists them as ``label: value``.
    """

    def format_unmatched(row: Column) -> Column:
        entries = zip_with(
            "own_labels",
            row,
            lambda label, cell: concat(label, lit(": "), blank_to_null(cell)),
        )
        return nullif(array_join(_filter_unmatched(entries), "; "), lit(""))

    def align_row(row: Column) -> Column:
        return array_append(
            transform("source_cols", lambda position: get(row, position)),
            format_unmatched(row),
        )

    mapped = aligned.withColumn("records", transform("records", align_row)).drop(
        "own_labels", "source_cols"
    )
    mapped = materialize(
        mapped.selectExpr(
            "*", "exists(records, row -> element_at(row, -1) IS NOT NULL) AS overflows"
        )
    )
    overflowing = (
        mapped.filter("overflows").select(*LOGICAL_TABLE_KEY, "overflows").distinct()
    )
    chains = salted_join(
        mapped.drop("overflows"), overflowing, LOGICAL_TABLE_KEY, page_block(), "left"
    )
    labels = when(col("overflows"), array_append("labels", UNPLACED)).otherwise(
        col("labels")
    )
    records = transform("records", lambda row: F.slice(row, 1, size("labels")))
    return chains.withColumn("labels", labels).withColumn("records", records)


def find_column_shifts(aligned: DataFrame) -> DataFrame:
    """Return the ``align_fragments`` rows that ``lost`` or ``gained`` labels, with a count of unmatched values."""
    return aligned.select(
        *FRAGMENT_KEY,
        *HEAD_KEY,
        F.filter("labels", lambda _, i: get("source_cols", i).isNull()).alias("lost"),
        _filter_unmatched("own_labels").alias("gained"),
        total(
            _filter_unmatched(_get_indices("own_labels")),
            lambda i: size(column_values("records", i)),
        ).alias("n_unplaced"),
    ).filter("size(lost) + size(gained) > 0")


def _filter_unmatched(items: Column | str) -> Column:
    return F.filter(
        items, lambda _, i: ~array_contains(array_compact("source_cols"), i)
    )


def _get_indices(items: Column | str) -> Column:
    return transform(items, lambda _, i: i)


@built_once
def _profiles() -> Column:
    """Profile each column of a fragment: its printed ``label``, if any, and its value count per shape."""

    def to_shape(value: Column) -> Column:
        return when(value.rlike(r"\p{L}"), "a").otherwise(
            translate(value, "012345678", "9" * 9)
        )

    def profile_column(label: Column, i: Column) -> Column:
        groups = runs(
            sort_array(transform(column_values("records", i), to_shape)),
            lambda a, b: a != b,
        )
        shapes = transform(groups, lambda group: record(shape=group[0], n=size(group)))
        return record(label=when(~is_positional(label), label), shapes=shapes)

    return transform(lower_labels("labels"), profile_column)


def _score_column_match(ours: Column, theirs: Column) -> Column:
    def count_overlap(entry: Column) -> Column:
        matches = F.filter(
            theirs["shapes"], lambda other: other["shape"] == entry["shape"]
        )
        return total(matches, lambda other: least(other["n"], entry["n"]))

    return when(ours["label"] == theirs["label"], _LABEL_MATCH_SCORE).otherwise(
        0
    ) + total(ours["shapes"], count_overlap)


@built_once
def _build_placement() -> Column:
    head = col("head")
    # Most pages repeat the head's full header, in which case the identity alignment is optimal.
    is_identity = col("starts") | (head["profiles"]["label"] == lower_labels("labels"))
    alignment = best_alignment(head["profiles"], _profiles(), _score_column_match)
    return record(
        head_page=coalesce(head["page"], "page"),
        head_table_no=coalesce(head["table_no"], "table_no"),
        labels=coalesce(head["labels"], "labels"),
        source_cols=when(is_identity, _get_indices("labels")).otherwise(alignment),
    )
