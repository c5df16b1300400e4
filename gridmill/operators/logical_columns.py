"""Build the union of a table's columns across pages with different schemas, so that every value maps to a column.

``operators.alignment`` aligns each page with its chain's head, which omits columns missing from the head, such as one
that was empty on the first page. This module merges those pairwise alignments as in a star alignment and adds every
unmatched column to the whole chain, flagged as ``gained``. Unmatched columns on different pages are treated as the
same column if they share a label or, when unlabelled, the same position relative to the head's columns.

Results are in long format (one row per column or value), so rows do not widen as garbled labels accumulate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    format_string,
    get,
    isnull,
    row_number,
    size,
    struct,
    transform,
    when,
)

from gridmill.functions.arrays import bind, count_where, record
from gridmill.functions.labels import is_positional, lower_labels
from gridmill.functions.reuse import built_once
from gridmill.functions.text import non_blank_cells, is_blank
from gridmill.operators.alignment import HEAD_KEY
from gridmill.operators.blocks import page_block, salted_join
from gridmill.operators.fragments import explode_positions
from gridmill.schemas import FRAGMENT_KEY
from gridmill.workspace import materialize

_CHAIN_KEY = ["doc_id", *HEAD_KEY]


def place_columns(aligned: DataFrame) -> DataFrame:
    """Explode ``align_fragments`` output to one row per column, with ``cells`` and chain-level ``col_idx``, ``label``.

    The head's columns keep their positions. Unmatched columns are appended in order of first occurrence and take the
    label of that occurrence or, if unlabelled, a label based on their new position.
    """
    annotated = aligned.withColumns(
        {"columns": _identify_fragment_columns(), "head_width": size("labels")}
    )
    columns = explode_positions(
        annotated, "columns", "position", "own", *FRAGMENT_KEY, *HEAD_KEY, "head_width"
    )
    columns = materialize(columns.select("*", "own.*").drop("own"))
    unmatched = columns.filter("col_idx IS NULL").drop("col_idx")
    join_key = [*_CHAIN_KEY, "identity"]

    earliest = unmatched.groupBy(*join_key, "head_width").agg(
        F.min(struct("page", "position", "label")).alias("first")
    )
    ordinal = col("head_width") + row_number().over(
        Window.partitionBy(_CHAIN_KEY).orderBy("first")
    )
    label = when(isnull("identity.name"), format_string("col_%d", ordinal)).otherwise(
        col("first.label")
    )
    column_mapping = earliest.select(
        *join_key, (ordinal - 1).alias("col_idx"), label.alias("label")
    )

    added_columns = salted_join(
        unmatched.drop("label"), column_mapping, join_key, page_block()
    )
    combined = columns.filter("col_idx IS NOT NULL").unionByName(added_columns)
    return combined.selectExpr(
        *FRAGMENT_KEY,
        *HEAD_KEY,
        "col_idx",
        "label",
        "col_idx >= head_width AS gained",
        "cells"
    )


def summarize_logical_columns(mapped_columns: DataFrame) -> DataFrame:
    """Aggregate ``place_columns`` output into a page range, page count and value count per chain column."""
    return mapped_columns.groupBy(*_CHAIN_KEY, "col_idx", "label", "gained").agg(
        F.min("page").alias("first_page"),
        F.max("page").alias("last_page"),
        count("*").alias("n_pages"),
        F.sum(size(non_blank_cells("cells"))).alias("n_values"),
    )


def explode_aligned_values(mapped_columns: DataFrame) -> DataFrame:
    """Explode ``place_columns`` output to one row per non-blank ``cell``, with its row number and chain column."""
    cells = mapped_columns.selectExpr(
        "*", "posexplode(cells) AS (position, cell)"
    ).filter(~is_blank(col("cell")))
    return cells.selectExpr(
        *FRAGMENT_KEY,
        "position + 1 AS row_number",
        *HEAD_KEY,
        "col_idx",
        "label",
        "cell"
    )


@built_once
def _identify_fragment_columns() -> Column:
    """Build a struct per fragment column, with the head's ``col_idx`` if matched or an ``identity`` key otherwise."""

    def build_key(name: Column, i: Column) -> Column:
        prev_idx = array_max(
            transform("source_cols", lambda source, col_idx: when(source < i, col_idx))
        )
        unnamed = is_positional(name)
        return when(
            find_head_idx(i).isNull(),
            record(name=when(~unnamed, name), after=when(unnamed, prev_idx)),
        )

    def find_head_idx(i: Column) -> Column:
        return array_max(
            transform("source_cols", lambda source, col_idx: when(source == i, col_idx))
        )

    def build_columns(keys: Column) -> Column:
        def build_column(key: Column, i: Column) -> Column:
            occurrence_idx = count_where(
                keys, lambda other_key, k: (k < i) & (other_key == key)
            )
            return record(
                col_idx=find_head_idx(i),
                identity=key.withField("repeat", occurrence_idx),
                label=coalesce(get("labels", find_head_idx(i)), get("own_labels", i)),
                cells=transform("records", lambda row: get(row, i)),
            )

        return transform(keys, build_column)

    return bind(transform(lower_labels("own_labels"), build_key), build_columns)
