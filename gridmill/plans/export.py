"""Main export job: convert a folder of PDF reports to one CSV per table and one per document."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce

from gridmill.filesystem import Folder
from gridmill.functions.naming import run_folder_name
from gridmill.operators.fragments import as_fragments, is_fragment, get_rejection_reason
from gridmill.operators.repair import repair_bodies, repair_tables
from gridmill.operators.stitching import with_link_metadata
from gridmill.options import DetectionSettings, RepairOptions
from gridmill.plans.extraction import (
    HEADER_PATHS,
    Decoder,
    extraction_outcomes,
    is_table_or_error,
)
from gridmill.sinks import csv_files
from gridmill.sinks.files import write_files
from gridmill.sources.backends import Settings
from gridmill.sources.folder import read_pdfs
from gridmill.workspace import materialize, write_table


@dataclass(frozen=True)
class ExportOptions:
    """Options for decoding (see ``extract_tables``) and repairing documents during CSV export.

    With ``merge_across_pages``, a multi-page table is written to one file instead of one per page.
    ``align_columns`` does the same and also merges pages with a missing or extra column.
    """

    decoder: Decoder = "lines"
    settings: DetectionSettings | Settings | None = None
    pages: str | None = None
    repair: RepairOptions = RepairOptions()
    merge_across_pages: bool = False
    align_columns: bool = False


@dataclass(frozen=True)
class ExportRun:
    """A completed run: its output ``folder``, the ``manifest`` of written files and the ``quarantine`` of bad input."""

    folder: str
    manifest: DataFrame
    quarantine: DataFrame

    @property
    def name(self) -> str:
        """The name of the run folder."""
        return self.folder.rpartition("/")[2]


def export_corpus(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    options: ExportOptions = ExportOptions(),
    inventory: DataFrame | None = None,
) -> ExportRun:
    """Export every PDF in ``input_folder`` and its subfolders; see ``export_documents`` and ``read_pdfs``."""
    started_at = datetime.now(UTC)
    return export_documents(
        read_pdfs(spark, input_folder, inventory), output_folder, options, started_at
    )


def export_documents(
    files: DataFrame,
    output_folder: str,
    options: ExportOptions = ExportOptions(),
    started_at: datetime | None = None,
) -> ExportRun:
    """Export PDFs into a new run folder ``outputs_YYYYMMDD_HHMMSS``, named after the UTC start time.

    The folder contains the CSV files and two Parquet tables: ``quarantine`` lists the unreadable documents with
    the failure reason, and ``manifest``, which is written last, lists every file with its source document.
    """
    folder = new_run_folder(files.sparkSession, output_folder, started_at)
    manifest, unreadable = write_document_csvs(files, folder, options)
    quarantine = write_table(unreadable, f"{folder}/quarantine")
    return ExportRun(folder, write_table(manifest, f"{folder}/manifest"), quarantine)


def new_run_folder(
    spark: SparkSession, output_folder: str, started_at: datetime | None = None
) -> str:
    """Return the ``outputs_YYYYMMDD_HHMMSS`` path in ``output_folder`` for a run starting now or at ``started_at``."""
    folder_name = run_folder_name(started_at or datetime.now(UTC))
    if Folder.at(spark, output_folder).exists(folder_name):
        raise FileExistsError(
            f"another run already uses {folder_name} in {output_folder}"
        )
    return f"{output_folder.rstrip('/')}/{folder_name}"


def write_document_csvs(
    files: DataFrame, folder: str, options: ExportOptions
) -> tuple[DataFrame, DataFrame]:
    """Extract, repair and write the tables of PDFs, and return the manifest and the unreadable files.

    Files that failed to decode or have no tables pass through repair as empty grids, so all outputs come from
    a single scan of the PDFs.
    """
    outcomes = extraction_outcomes(
        files, options.decoder, options.settings, options.pages
    )
    repair = repair_bodies if options.decoder == HEADER_PATHS else repair_tables
    tables = repair(as_fragments(outcomes), options.repair)
    if options.align_columns:
        tables = materialize(tables)
        rendered = csv_files.render_records(tables)
        aligned = csv_files.aligned_files(tables.filter(is_fragment()))
        parts = csv_files.with_combined_files(aligned, rendered.filter(is_fragment()))
    else:
        rendered = materialize(
            csv_files.render_records(
                with_link_metadata(tables) if options.merge_across_pages else tables
            )
        )
        parts = csv_files.table_and_combined_files(
            rendered.filter(is_fragment()), options.merge_across_pages
        )

    without_tables = (
        rendered.groupBy("doc_id")
        .agg(bool_or(is_table_or_error()).alias("found"))
        .filter("NOT found")
    )
    parts = parts.unionByName(csv_files.empty_combined_files(without_tables))
    manifest = write_files(parts, folder, drafts_beside=True)

    reason = coalesce("decode_error", get_rejection_reason()).alias("reason")
    return (
        manifest,
        rendered.filter(is_table_or_error() & ~is_fragment())
        .select("doc_id", reason)
        .distinct(),
    )
