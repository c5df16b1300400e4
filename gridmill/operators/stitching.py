"""Stitch the fragments of a multi-page table into one *logical table*."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    size,
    struct,
    transform,
    when,
)

from gridmill.functions.geometry import PAGE_MARGIN, near_bottom, near_top
from gridmill.functions.labels import lower_labels, row_matches_header
from gridmill.functions.reuse import built_once
from gridmill.operators.blocks import (
    BLOCK_KEY,
    add_previous_page_value,
    add_running_totals,
)
from gridmill.operators.fragments import explode_positions, to_records
from gridmill.schemas import FRAGMENT_KEY, LOGICAL_TABLE_KEY, RECORD_KEY
from gridmill.workspace import materialize

Metric = Callable[[Column], Column]

_REMAINING_RECORDS = "if(n_dropped = 0, records, slice(records, 2, size(records)))"


def stitch_pages(tables: DataFrame, margin: float = PAGE_MARGIN) -> DataFrame:
    """Return the records of repaired fragments, numbered sequentially within each logical table."""
    return stitched_records(chain_tables(tables, margin))


def chain_tables(
    tables: DataFrame,
    margin: float = PAGE_MARGIN,
    only_if: Column | None = None,
    sums: Mapping[str, Metric] | None = None,
    latest: Mapping[str, Metric] | None = None,
) -> DataFrame:
    """Materialize the repaired ``tables`` and assign each to a logical table; see ``assign_logical_tables``.

    ``sums`` and ``latest`` are metrics over each fragment's records, carried forward within its logical table.
    """
    sums, latest = sums or {}, latest or {}
    fragments = materialize(
        with_metrics(with_link_metadata(tables, margin), {**sums, **latest})
    )
    metric_columns = (
        {name: metric_value(name) for name in names} for names in (sums, latest)
    )
    return assign_logical_tables(fragments, only_if, *metric_columns)


def chain_unsorted(tables: DataFrame, sums: Mapping[str, Metric]) -> DataFrame:
    """Like ``chain_tables`` for distinct fragments, where the result need not be partitioned by block.

    Only the link metadata is sorted. The records are on the streamed side of a hash join, so no task buffers them.
    """
    fragments = materialize(with_metrics(with_link_metadata(tables), sums))
    assignments = assign_logical_tables(
        fragments.drop("records"), sums={name: metric_value(name) for name in sums}
    )
    chained = fragments.select(*FRAGMENT_KEY, "records").join(
        assignments.hint("shuffle_hash"), FRAGMENT_KEY
    )
    return chained.withColumn("records", expr(_REMAINING_RECORDS))


def with_metrics(fragments: DataFrame, metrics: Mapping[str, Metric]) -> DataFrame:
    """Precompute metrics over each fragment's records before linking, so later steps need not read the records.

    Only linking determines whether a repeated header is dropped, so metrics are computed both with and without it.
    """
    variants = expr(
        "if(repeats_header, array(records, slice(records, 2, size(records))), array(records))"
    )
    return fragments.withColumns(
        {f"own_{name}": transform(variants, metric) for name, metric in metrics.items()}
    )


def metric_value(name: str) -> Column:
    """Return the value of a ``with_metrics`` metric for the records that remain after linking."""
    return get(f"own_{name}", "n_dropped")


def with_link_metadata(tables: DataFrame, margin: float = PAGE_MARGIN) -> DataFrame:
    """Add the columns that linking needs besides the key and labels, so it need not read any records.

    These are ``near_top``, ``near_bottom``, ``n_records`` and whether the first record ``repeats_header``.
    """
    return tables.withColumns(_link_metadata_columns(margin))


def table_link_metadata(tables: DataFrame, margin: float = PAGE_MARGIN) -> DataFrame:
    """Return the deduplicated key, ``has_header``, ``labels`` and link metadata of repaired fragments."""
    columns = [*FRAGMENT_KEY, "has_header", "labels", *_link_metadata_columns(margin)]
    return with_link_metadata(tables, margin).select(columns).distinct()


def link_continuations(
    fragments: DataFrame, only_if: Column | None = None
) -> DataFrame:
    """Add ``continues``: whether a fragment continues the last table on the previous page.

    It does if that table reaches the bottom of its page, this one starts at the top, and their labels
    match case-insensitively. ``only_if`` restricts linking to the fragments that satisfy it.
    """
    labels = lower_labels("labels")
    linked = add_previous_page_value(
        fragments, when(col("near_bottom"), labels), "open_labels"
    )
    continues = col("near_top") & labels.eqNullSafe(col("open_labels"))
    return linked.withColumn(
        "continues", continues if only_if is None else continues & only_if
    ).drop("open_labels")


def drop_repeated_header(linked: DataFrame) -> DataFrame:
    """Drop the first record of a continuation if it repeats the labels, and count it in ``n_dropped``."""
    updates = {"n_records": expr("n_records - n_dropped")}
    if "records" in linked.columns:
        updates["records"] = expr(_REMAINING_RECORDS)
    return linked.withColumn(
        "n_dropped", expr("int(continues AND repeats_header)")
    ).withColumns(updates)


def assign_logical_tables(
    fragments: DataFrame,
    only_if: Column | None = None,
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Assign each fragment to a logical table using its link metadata, and drop repeated headers.

    Adds ``logical_table``, the fragment's row offset ``rows_before``, and the table's ``first_page`` and
    ``first_table_no``; ``labels`` are replaced with those of its first fragment. ``sums`` and ``latest`` carry
    additional values forward within each logical table, as in ``add_running_totals``.
    """
    starts_table = ~col("continues")
    current_fragment = struct("page", "table_no", "labels")
    chained = add_running_totals(
        drop_repeated_header(link_continuations(fragments, only_if)),
        sums={"rows_before": col("n_records"), **(sums or {})},
        latest={"head": when(starts_table, current_fragment), **(latest or {})},
        restart=starts_table,
    )
    first_fragment = coalesce("head", current_fragment)
    table_columns = {
        "logical_table": col("run").cast("int"),
        "first_page": first_fragment["page"],
        "first_table_no": first_fragment["table_no"],
        "labels": first_fragment["labels"],
    }
    return chained.withColumns(table_columns).drop("run", "head")


def stitched_records(chained: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode chained fragments into one row per record, with its ``logical_row`` and source position."""
    base_columns = [
        *FRAGMENT_KEY,
        "logical_table",
        "rows_before",
        "n_dropped",
        "labels",
    ]
    return explode_positions(
        chained, "records", "position", "cells", *base_columns, *extra_columns
    ).selectExpr(
        *LOGICAL_TABLE_KEY,
        "rows_before + position + 1 AS logical_row",
        "page",
        "table_no",
        "n_dropped + position + 1 AS row_number",
        "labels",
        "cells",
        *extra_columns,
    )


def preceding_rows_window() -> WindowSpec:
    """Return a window over a fragment's preceding records, for ``stitched_records`` output that includes ``block``.

    The records are already partitioned by block, so this window needs no shuffle.
    """
    fragment_window = Window.partitionBy(*BLOCK_KEY, "page", "table_no")
    return fragment_window.orderBy("row_number").rowsBetween(
        Window.unboundedPreceding, -1
    )


def logical_tables(chained: DataFrame) -> DataFrame:
    """Return one row per logical table, with its page range, labels and size."""
    stats = chained.groupBy(
        *LOGICAL_TABLE_KEY, "first_page", "first_table_no", "labels"
    ).agg(
        expr("max(page) AS last_page"),
        expr("int(count(*)) AS n_fragments"),
        expr("sum(n_records) AS n_records"),
        expr("int(sum(n_dropped)) AS n_headers_dropped"),
    )
    range_columns = ["first_page", "first_table_no", "last_page"]
    return stats.select(
        *LOGICAL_TABLE_KEY,
        *range_columns,
        "labels",
        "n_fragments",
        "n_records",
        "n_headers_dropped",
    )


def inherit_labels(fragments: DataFrame) -> DataFrame:
    """Return each fragment's key with ``inherited``, ``labels`` and ``header_page`` from ``with_inherited_labels``."""
    return with_inherited_labels(materialize(fragments)).select(
        *FRAGMENT_KEY, "inherited", "labels", "header_page"
    )


def with_inherited_labels(fragments: DataFrame) -> DataFrame:
    """Forward-fill each table's labels to its continuation pages that have no header.

    With no labels to compare, a continuation is detected by its position and column count. ``fragments`` must
    include link metadata and is read twice, so materialize it first.
    """
    linked = add_previous_page_value(
        fragments, expr("if(near_bottom, size(labels), NULL)"), "open_width"
    )
    chained = add_running_totals(
        linked,
        latest={"header": expr("if(has_header, struct(page, labels), NULL)")},
        restart=expr("has_header OR NOT (near_top AND open_width <=> size(labels))"),
    )
    return chained.selectExpr(
        *fragments.drop("labels").columns,
        "header IS NOT NULL AS inherited",
        "ifnull(header.labels, labels) AS labels",
        "if(has_header, page, header.page) AS header_page",
    )


def repeated_header_rows(tables: DataFrame) -> DataFrame:
    """Return the records of repaired fragments that repeat their fragment's labels, at any position."""
    repeated_headers = to_records(tables).filter(
        row_matches_header(col("cells"), col("labels"))
    )
    return repeated_headers.select(*RECORD_KEY, "cells")


@built_once
def _link_metadata_columns(margin: float) -> dict[str, Column]:
    bbox = col("bbox")
    page_height = col("page_height")
    return {
        "near_top": near_top(bbox, page_height, margin),
        "near_bottom": near_bottom(bbox, page_height, margin),
        "n_records": size("records"),
        "repeats_header": row_matches_header(get("records", 0), col("labels")),
    }
