"""Forward-fill values that are printed once but apply to many records: section titles and row-spanning cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    expr,
    get,
    last,
    lit,
    size,
    transform,
    try_element_at,
    when,
)

from gridmill.functions.labels import row_matches_header
from gridmill.functions.text import blank_to_null, is_blank
from gridmill.functions.titles import is_total_row, row_title
from gridmill.operators.stitching import (
    chain_tables,
    preceding_rows_window,
    stitched_records,
)
from gridmill.operators.title_dictionary import stand_alone_titles
from gridmill.schemas import LOGICAL_TABLE_KEY
from gridmill.workspace import materialize

_NOISE_PATTERN = r"^[\p{Ll}\p{P}\p{S}]{1,2}\z"


def section_records(tables: DataFrame) -> DataFrame:
    """Return the stitched non-title records, with their ``section`` title forward-filled across pages."""

    def extract_titles(records: Column) -> Column:
        return array_compact(transform(records, row_title))

    chained = chain_tables(
        tables,
        sums={"titles_before": lambda records: size(extract_titles(records))},
        latest={
            "title_before": lambda records: try_element_at(
                extract_titles(records), lit(-1)
            )
        },
    )
    rows = stitched_records(
        chained, "titles_before", "title_before", "block"
    ).withColumn("title", row_title(col("cells")))
    with_sections = rows.withColumns(
        {
            "section_no": col("titles_before")
            + count("title").over(preceding_rows_window()),
            "section": coalesce(
                last("title", ignorenulls=True).over(preceding_rows_window()),
                "title_before",
            ),
        }
    )
    return with_sections.filter("title IS NULL").select(
        *LOGICAL_TABLE_KEY, "logical_row", "section_no", "section", "cells"
    )


def fill_spanned_cells(tables: DataFrame) -> DataFrame:
    """Return all stitched records, forward-filling first-column cells that span multiple rows.

    A blank first cell takes the nearest preceding key, across pages, unless a title or total row lies between.
    ``filled`` flags the affected rows. Repeated headers and noise (up to two lowercase letters or symbols, such
    as ``_`` or ``cr``) are not treated as keys: they are left unchanged and do not end the span.
    """

    def get_span_key(row: Column) -> Column:
        """Return the value to forward-fill: the row's key, ``''`` to end a span, or null to continue it."""
        first_cell = blank_to_null(get(row, 0))
        return (
            when(row_matches_header(row, col("labels")), None)
            .when(row_title(row).isNotNull() | is_total_row(row), "")
            .when(~first_cell.rlike(_NOISE_PATTERN), first_cell)
        )

    def get_last_span_key(records: Column) -> Column:
        return try_element_at(array_compact(transform(records, get_span_key)), lit(-1))

    chained = chain_tables(tables, latest={"span_before": get_last_span_key})
    rows = stitched_records(chained, "span_before", "block").withColumns(
        {"own": get_span_key(col("cells")), "starts_blank": is_blank(get("cells", 0))}
    )
    with_spans = rows.withColumn(
        "span",
        coalesce(
            last("own", ignorenulls=True).over(preceding_rows_window()), "span_before"
        ),
    )
    return with_spans.selectExpr(
        *LOGICAL_TABLE_KEY,
        "logical_row",
        "starts_blank AND own IS NULL AND ifnull(span, '') != '' AS filled",
        "if(filled, array_prepend(slice(cells, 2, size(cells)), span), cells) AS cells",
    )


def frequent_titles(cleaned: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return standalone titles that make up at least ``min_share`` of all occurrences, counted once per fragment.

    Partial aggregation before the shuffle makes exact counts cheap enough.
    """
    occurrences = stand_alone_titles(cleaned).distinct()
    counts = materialize(
        occurrences.groupBy("title").agg(expr("count(*) AS approx_count"))
    )
    return counts.filter(
        col("approx_count") >= counts.agg(F.sum("approx_count")).scalar() * min_share
    )
