"""Header analysis for a corpus: distinct schemas, schema families and month-over-month schema drift.

All three reports take the output of ``table_link_metadata``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
)

from gridmill.analysis.components import connected_components
from gridmill.functions.labels import is_positional, lower_labels
from gridmill.operators.blocks import hash_salt, salted_join
from gridmill.schemas import FRAGMENT_KEY
from gridmill.workspace import materialize

# Label sets smaller than this are too generic to link a larger set to a family.
MIN_FAMILY_LABELS = 3

_SOURCE_KEY = ["sender_id", "series"]


def summarize_schemas(metadata: DataFrame) -> DataFrame:
    """Count the fragments, documents and records for each distinct lowercased printed header."""
    return (
        metadata.filter("has_header")
        .groupBy(lower_labels("labels").alias("labels"))
        .agg(
            expr("count(*) AS n_fragments"),
            expr("count(DISTINCT doc_id) AS n_docs"),
            expr("sum(n_records) AS n_records"),
        )
    )


def schema_drift(metadata: DataFrame, register: DataFrame) -> DataFrame:
    """Return the labels ``added`` or ``removed`` since the previous report month for the same sender and series."""
    report_key = [*_SOURCE_KEY, "report_month"]
    doc_labels = (
        metadata.filter("has_header")
        .select("doc_id", explode(lower_labels("labels")).alias("label"))
        .distinct()
    )
    labels = materialize(
        doc_labels.join(register.dropna(subset=report_key), "doc_id")
        .select(*report_key, "label")
        .distinct()
    )

    by_month = Window.partitionBy(_SOURCE_KEY).orderBy("report_month")
    months = (
        labels.select(report_key)
        .distinct()
        .withColumns(
            {
                "month_before": lag("report_month").over(by_month),
                "month_after": lead("report_month").over(by_month),
            }
        )
    )
    by_label = Window.partitionBy(*_SOURCE_KEY, "label").orderBy("report_month")
    history = labels.withColumns(
        {
            "seen_before": lag("report_month").over(by_label),
            "seen_after": lead("report_month").over(by_label),
        }
    ).join(months, report_key)
    changes_sql = """array(
        if(month_before <=> seen_before, NULL,
           struct(report_month, label, month_before AS previous_month, 'added' AS change)),
        if(month_after <=> seen_after, NULL,
           struct(month_after AS report_month, label, report_month AS previous_month, 'removed' AS change))
    )"""
    return history.selectExpr(*_SOURCE_KEY, f"inline(array_compact({changes_sql}))")


def schema_families(
    metadata: DataFrame, min_labels: int = MIN_FAMILY_LABELS
) -> DataFrame:
    """Group fragments whose label sets are connected by single-column additions or removals.

    A family is identified by its first fragment. To avoid pairwise comparison, each set is joined to
    the sets obtained by dropping one of its labels.
    """
    named_labels = F.filter(lower_labels("labels"), lambda label: ~is_positional(label))
    fragments = materialize(
        metadata.filter("has_header").select(
            *FRAGMENT_KEY, sort_array(array_distinct(named_labels)).alias("label_set")
        )
    ).filter("size(label_set) > 0")
    # The generated IDs are non-deterministic, so materialize them to keep them stable.
    label_sets = materialize(
        fragments.groupBy("label_set")
        .agg(F.min(struct(*FRAGMENT_KEY)).alias("first"))
        .withColumn("node", monotonically_increasing_id())
    )
    subsets = label_sets.filter(size("label_set") > min_labels).select(
        col("node").alias("larger"),
        explode(
            transform("label_set", lambda label: array_remove("label_set", label))
        ).alias("label_set"),
    )
    roots = connected_components(
        subsets.join(label_sets, "label_set").select("larger", "node")
    )
    assignments = label_sets.join(roots, "node", "left").selectExpr(
        "label_set", "first", "ifnull(root, node) AS family"
    )
    families = (
        assignments.groupBy("family")
        .agg(F.min("first").alias("head"), count("*").alias("n_sets"))
        .hint("rebalance")
    )
    return salted_join(
        fragments,
        assignments.join(families, "family"),
        ["label_set"],
        hash_salt(*FRAGMENT_KEY),
    ).selectExpr(
        *FRAGMENT_KEY,
        *(f"head.{name} AS family_{name}" for name in FRAGMENT_KEY),
        "n_sets",
    )
