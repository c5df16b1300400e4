"""Build the typed fact table of current gaming results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    isnull,
    last,
    lit,
    lower,
    transform,
    try_element_at,
    when,
)

from gridmill.functions.labels import row_matches_header
from gridmill.functions.numbers import parse_amount
from gridmill.functions.text import normalize_space
from gridmill.functions.titles import is_total_row, row_title
from gridmill.operators.blocks import join_by_document, add_running_totals
from gridmill.operators.combining import align_by_label
from gridmill.operators.repair import repair_tables
from gridmill.operators.stitching import (
    link_continuations,
    with_inherited_labels,
    with_link_metadata,
)
from gridmill.plans.reissues import current_fragments
from gridmill.schemas import FRAGMENT_KEY, RECORD_KEY
from gridmill.sinks.catalog import save_as_table
from gridmill.workspace import materialize

_CONTEXT_COLUMNS = ("reissue_id", "sender_id", "report_month")


def publish_gaming_facts(
    fragments: DataFrame,
    reissues: DataFrame,
    register: DataFrame,
    name: str,
    location: str | None = None,
) -> DataFrame:
    """Overwrite the catalog table ``name`` with the valid ``gaming_records`` and return it; see ``save_as_table``.

    Rejected records overwrite the table ``<name>_quarantine``, with their cells and the rejection reason.
    """
    records = materialize(
        gaming_records(repair_tables(current_fragments(fragments, reissues)), register)
    )
    rejected = records.filter("reason IS NOT NULL").select(
        *RECORD_KEY, "reissue_id", "reason", "labels", "cells"
    )
    save_as_table(
        rejected, f"{name}_quarantine", location=location and f"{location}/quarantine"
    )
    facts = records.filter("reason IS NULL").selectExpr(
        *RECORD_KEY,
        *_CONTEXT_COLUMNS,
        "section",
        "theme",
        "coin_in",
        "coin_out",
        "coin_in - coin_out AS net_win",
    )
    return save_as_table(facts, name, location=location and f"{location}/facts")


def gaming_records(tables: DataFrame, register: DataFrame) -> DataFrame:
    """Extract typed records from gaming tables, including headerless continuation pages.

    Title, total and header rows are dropped. Each record has its document's sender and month, its ``section``
    (forward-filled across pages), its ``theme`` and exact amounts. ``reason`` is set if ``theme``, ``coin_in`` or
    ``coin_out`` is null.
    """
    last_title = try_element_at(array_compact(transform("records", row_title)), lit(-1))
    tables = materialize(
        with_link_metadata(tables).withColumn("last_title", last_title)
    )

    # Resolve labels and sections on table metadata alone, so that the records are shuffled only once.
    labelled = materialize(with_inherited_labels(tables.drop("records")))
    linked = add_running_totals(
        link_continuations(labelled),
        latest={"title_before": col("last_title")},
        restart=~col("continues"),
    )
    enriched = join_by_document(
        linked, register.select("doc_id", "sender_id", "report_month"), pages=labelled
    )
    enriched = enriched.select(
        *FRAGMENT_KEY, *_CONTEXT_COLUMNS, "labels", "title_before"
    )
    enriched = tables.select(*FRAGMENT_KEY, "records").join(enriched, FRAGMENT_KEY)

    cells = col("cells")
    fragment_window = Window.partitionBy(FRAGMENT_KEY).orderBy("row_number")
    typed_columns = {
        "theme": normalize_space(lower("game_theme")),
        "coin_in": parse_amount(col("coin_in")),
        "coin_out": parse_amount(col("coin_out")),
    }
    return (
        align_by_label(
            enriched, keep=(*_CONTEXT_COLUMNS, "title_before", "labels", "cells")
        )
        .withColumn("title", row_title(cells))
        .withColumn(
            "section",
            coalesce(
                last("title", ignorenulls=True).over(fragment_window), "title_before"
            ),
        )
        .filter(
            isnull("title")
            & ~is_total_row(cells)
            & ~row_matches_header(cells, col("labels"))
        )
        .withColumns(typed_columns)
        .withColumn(
            "reason",
            coalesce(
                *(when(isnull(column), f"no_{column}") for column in typed_columns)
            ),
        )
        .drop("game_theme", "title", "title_before")
    )
