"""Export CSV files under their own names to a single flat folder for easy browsing."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, isnull, lit, octet_length, when

from gridmill.operators.fragments import get_distinct_fragments, get_rejected_rows
from gridmill.operators.repair import repair_tables
from gridmill.options import RepairOptions
from gridmill.plans.export import ExportRun, new_run_folder
from gridmill.sinks.csv_files import render_records, table_and_combined_files
from gridmill.sinks.files import MAX_FILE_NAME_LENGTH, document_path, write_files
from gridmill.workspace import materialize, write_table

SET_APART_DIR = "set_apart"


def export_flat_folder(
    raw_tables: DataFrame,
    output_folder: str,
    options: RepairOptions = RepairOptions(),
    started_at: datetime | None = None,
) -> ExportRun:
    """Write one CSV per repaired table and one per document directly into a new run folder.

    A file whose name is invalid or collides with another document's is written to its ``document_path`` under
    ``SET_APART_DIR`` instead, with ``at_top`` set to false in the ``manifest``. ``quarantine`` lists the rejected rows.
    """
    folder = new_run_folder(raw_tables.sparkSession, output_folder, started_at)
    rendered = materialize(
        render_records(repair_tables(get_distinct_fragments(raw_tables), options))
    )
    # Include the part in the join key so a long document's combined file stays distributed across tasks.
    parts = table_and_combined_files(rendered).withColumn(
        "slot", expr("ifnull(part, 0)")
    )
    join_keys = ["file_name", "doc_id", "slot"]

    collisions = (
        parts.groupBy("file_name")
        .agg(expr("min(doc_id) != max(doc_id) AS clashes"))
        .filter("clashes")
    )
    colliding_parts = materialize(
        parts.select(join_keys).join(collisions.hint("rebalance"), "file_name")
    )
    is_valid_name = (octet_length("file_name") <= MAX_FILE_NAME_LENGTH) & ~col(
        "file_name"
    ).contains("\0")
    flagged = parts.join(colliding_parts, join_keys, "left").withColumn(
        "at_top", is_valid_name & isnull("clashes")
    )

    path = when(col("at_top"), col("file_name")).otherwise(
        concat(lit(f"{SET_APART_DIR}/"), document_path())
    )
    manifest = write_files(
        flagged.drop("slot", "clashes"), folder, path, drafts_beside=True
    )
    quarantine = write_table(get_rejected_rows(raw_tables), f"{folder}/quarantine")
    return ExportRun(folder, write_table(manifest, f"{folder}/manifest"), quarantine)
