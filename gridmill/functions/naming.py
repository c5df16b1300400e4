"""Naming conventions for exported files and run folders."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_string, lit, replace, translate


def document_stem(doc_id: Column | str = "doc_id") -> Column:
    """Remove every ``.pdf`` from a document's path and replace colons and slashes with underscores."""
    return translate(replace(doc_id, lit(".pdf")), ":/\\", "___")


def table_file_name(
    doc_id: Column | str = "doc_id",
    page: Column | str = "page",
    table_no: Column | str = "table_no",
) -> Column:
    """Return a table's file name: ``STEM_page_P_table_T.csv``."""
    return format_string(
        "%s_page_%d_table_%d.csv", document_stem(doc_id), page, table_no
    )


def combined_file_name(doc_id: Column | str = "doc_id") -> Column:
    """``STEM_combined.csv``."""
    return concat(document_stem(doc_id), lit("_combined.csv"))


def run_folder_name(started_at: datetime) -> str:
    """Return the folder name for an export run: ``outputs_YYYYMMDD_HHMMSS``."""
    return f"outputs_{started_at:%Y%m%d_%H%M%S}"
