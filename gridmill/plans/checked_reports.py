"""Audit every report before publishing any of its records."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, size, when

from gridmill.analysis.amounts import compare_totals, assign_total_spans
from gridmill.analysis.gaming import check_net_win
from gridmill.operators.blocks import join_by_document
from gridmill.operators.cleaning import clean_cells
from gridmill.operators.duplicate_columns import dropped_values
from gridmill.operators.fragments import (
    get_distinct_fragments,
    get_fragments_with_duplicates,
    get_rejected_rows,
)
from gridmill.operators.repair import repair_tables
from gridmill.schemas import LOGICAL_TABLE_KEY
from gridmill.sinks.catalog import save_as_table
from gridmill.workspace import materialize

# Maps each audit count column to the quarantine reason it triggers.
REASONS = {
    "n_failed": "not_decoded",
    "n_lost": "values_lost",
    "n_broken": "sums_disagree",
}

_COUNTS = ("n_failed", "n_lost", "n_checks", "n_broken")
_STITCHED_COLUMNS = [
    *LOGICAL_TABLE_KEY,
    "logical_row",
    "page",
    "table_no",
    "row_number",
    "labels",
    "cells",
]


def publish_checked_reports(
    raw_tables: DataFrame, name: str, location: str | None = None
) -> DataFrame:
    """Publish the stitched records of valid documents, quarantine the rest in full, and return one row per document.

    A document is ``held`` if any part failed to decode (``n_failed``), if dropping duplicate columns loses values
    (``n_lost``), or if any of its ``n_checks`` total and net win checks fail (``n_broken``). Otherwise its ``verdict``
    is ``verified``, or ``unchecked`` if it has nothing to reconcile.

    Overwrites the catalog table ``name`` with the published records and their ``verdict``, ``<name>_quarantine`` with
    the quarantined records and their ``reasons``, and ``<name>_audit`` with each document's verdict and reasons, even
    if it has no records; see ``save_as_table``. ``n_published`` and ``n_held`` are counted from the written tables.
    """
    tables = materialize(repair_tables(get_distinct_fragments(raw_tables)))
    rows = materialize(assign_total_spans(tables))

    def save(df: DataFrame, suffix: str) -> DataFrame:
        return save_as_table(
            df,
            name + suffix,
            location=location and f"{location}/{suffix[1:] or 'published'}",
        )

    audit = save(
        _audit_documents(raw_tables, compare_totals(rows), check_net_win(tables)),
        "_audit",
    )
    audited_rows = join_by_document(
        rows.select(_STITCHED_COLUMNS), audit.select("doc_id", "verdict", "reasons")
    )
    quarantined = save(
        audited_rows.filter("verdict = 'held'").drop("verdict"), "_quarantine"
    )
    published = save(audited_rows.filter("verdict != 'held'").drop("reasons"), "")
    written_counts = _sums_by_document(
        published.selectExpr("doc_id", "1 AS n_published"),
        quarantined.selectExpr("doc_id", "1 AS n_held"),
    )
    return audit.drop("reasons").join(written_counts, "doc_id", "left").fillna(0)


def _audit_documents(raw_tables: DataFrame, *checks: DataFrame) -> DataFrame:
    lost_values = dropped_values(
        clean_cells(get_fragments_with_duplicates(raw_tables))
    ).distinct()
    counts = _sums_by_document(
        raw_tables.select("doc_id"),
        get_rejected_rows(raw_tables).selectExpr("doc_id", "1 AS n_failed"),
        lost_values.selectExpr("doc_id", "1 AS n_lost"),
        *(
            check.selectExpr("doc_id", "1 AS n_checks", "int(NOT agrees) AS n_broken")
            for check in checks
        ),
    )
    reasons = array_compact(
        array(*(when(col(column) > 0, reason) for column, reason in REASONS.items()))
    )
    verdict = (
        when(size(reasons) > 0, "held")
        .when(col("n_checks") > 0, "verified")
        .otherwise("unchecked")
    )
    return counts.select(
        "doc_id", *_COUNTS, verdict.alias("verdict"), reasons.alias("reasons")
    )


def _sums_by_document(*count_dfs: DataFrame) -> DataFrame:
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    ).fillna(0)
    return combined.groupBy("doc_id").agg(
        *(F.sum(column).alias(column) for column in combined.columns[1:])
    )
