"""Queries that validate and decode PDF files."""

from pyspark.sql import DataFrame, SparkSession

from gridmill.plans import extraction
from gridmill.queries.inputs import output_folder
from gridmill.schemas import FRAGMENT_KEY
from gridmill.sources import documents, pdf
from gridmill.sources.tables import read_table
from gridmill.workspace import materialize, write_table


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file with its size, its hash, and whether to decode it or the reason to skip it."""
    return documents.scan_documents(_files(spark, data_dir))


def decode_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the line segments and positioned words of every PDF. Unreadable files go to ``quarantine``."""
    pages = materialize(pdf.unpack_pages(_files(spark, data_dir)))
    extraction.unreadable_files(pages).write.parquet(
        f"{output_folder(spark, output)}/quarantine"
    )
    return pdf.decode_pages(pages)


def extract_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Every ruled table of every PDF, and one row per failed file. ``raw_tables.parquet`` has them with the reasons."""
    extracted = extraction.extract_tables(_files(spark, data_dir))
    stored = write_table(
        extracted, f"{output_folder(spark, output)}/raw_tables.parquet"
    )
    return stored.selectExpr(
        *FRAGMENT_KEY,
        "bbox.*",
        "page_height",
        "cell_rows",
        "decode_error IS NOT NULL AS failed",
    )


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_files")
