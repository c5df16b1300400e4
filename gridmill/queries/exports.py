"""Queries that export records as CSV files and tables, and load previous exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridmill.operators import catalog, combining
from gridmill.operators.headers import first_row_tables
from gridmill.operators.stitching import assign_logical_tables, with_link_metadata
from gridmill.plans import flat_export
from gridmill.queries.inputs import fragments, output_folder, load_repaired
from gridmill.schemas import FRAGMENT_KEY, LOGICAL_TABLE_KEY
from gridmill.sinks import catalog as catalog_sink
from gridmill.sinks import csv_files
from gridmill.sinks.files import with_file_content, write_files
from gridmill.sources import past_exports
from gridmill.sources.tables import read_table
from gridmill.workspace import materialize, write_table


def output_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every export file name with the number of documents that map to it."""
    return catalog.output_names(read_table(spark, data_dir, "raw_tables"))


def write_table_csvs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each repaired table as a CSV file with its own header, and read the files back."""
    files = csv_files.table_files(
        csv_files.render_records(load_repaired(spark, data_dir))
    )
    return _write_and_read_back(files, output).select(
        *FRAGMENT_KEY, "file_name", "n_records", "csv_text"
    )


def write_combined_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each document's tables as one CSV file aligned by position, and read the files back."""
    files = csv_files.combined_files(
        materialize(csv_files.render_records(load_repaired(spark, data_dir)))
    )
    return _write_and_read_back(files, output).select(
        "doc_id", "file_name", "n_cols", "n_records", "csv_text"
    )


def write_stitched_csvs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each logical table, stitched across pages, as one CSV file, and read the files back."""
    rendered = materialize(
        csv_files.render_records(with_link_metadata(load_repaired(spark, data_dir)))
    )
    files = csv_files.stitched_files(assign_logical_tables(rendered))
    return _write_and_read_back(files, output).select(
        *LOGICAL_TABLE_KEY, "file_name", "n_records", "csv_text"
    )


def write_aligned_csvs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like ``write_stitched_csvs``, but also stitch headerless pages and pages with a missing or extra column."""
    files = csv_files.aligned_files(load_repaired(spark, data_dir))
    return _write_and_read_back(files, output).select(
        *LOGICAL_TABLE_KEY, "file_name", "n_records", "csv_text"
    )


def export_flat_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-table and combined CSV files to a single new run folder, and read the files back."""
    run = flat_export.export_flat_folder(
        read_table(spark, data_dir, "raw_tables"), output_folder(spark, output)
    )
    written = with_file_content(run.manifest, run.folder).withColumn(
        "run_folder", lit(run.name)
    )
    return written.select(
        "doc_id", "file_name", "at_top", "path", "n_records", "csv_text", "run_folder"
    )


def save_as_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    name: str = "extracted_records",
) -> DataFrame:
    """Overwrite the catalog table ``name`` with the raw records of all tables, and read it back."""
    records = first_row_tables(fragments(spark, data_dir))
    return catalog_sink.save_as_table(
        records, name, location=output_folder(spark, output)
    )


def to_named_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Write all tables with the header ``labels`` to ``named_table`` and return it unpivoted.

    ``labels`` defaults to the most common header.
    """
    tables = materialize(
        load_repaired(spark, data_dir)
        .filter("has_header")
        .select(*FRAGMENT_KEY, "has_header", "labels", "records")
    )
    labels = list(
        combining.get_most_common_labels(tables) if labels is None else labels
    )
    stored = write_table(
        combining.to_named_table(tables, labels),
        f"{output_folder(spark, output)}/named_table",
    )
    return combining.unpivot_named_table(stored, labels)


def load_table_csvs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the records of the latest per-table CSV files. Rejected files and records go to ``quarantine``."""
    loaded = past_exports.load_table_csvs(read_table(spark, data_dir, "past_exports"))
    loaded.rejects.write.parquet(f"{output_folder(spark, output)}/quarantine")
    return loaded.records


def load_combined_csvs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the records of the latest combined CSV files.

    A flattened copy is written to ``combined``. Rejects go to ``quarantine``.
    """
    loaded, width = past_exports.load_combined_csvs(
        read_table(spark, data_dir, "past_exports")
    )
    folder = output_folder(spark, output)
    loaded.rejects.write.parquet(f"{folder}/quarantine")
    combining.align_by_position(loaded.records, width).write.parquet(
        f"{folder}/combined"
    )
    return loaded.records


def _write_and_read_back(files: DataFrame, output: str | None) -> DataFrame:
    folder = output_folder(files.sparkSession, output)
    return with_file_content(
        write_table(write_files(files, folder), f"{folder}/manifest"), folder
    )
