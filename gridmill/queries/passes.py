"""Queries that run a single repair pass or rule, to inspect its effect on a corpus."""

from pyspark.sql import DataFrame, SparkSession

from gridmill.operators import (
    cleaning,
    combining,
    duplicate_columns,
    headers,
    respelling,
    splitting,
    wrapping,
)
from gridmill.operators import title_dictionary as titles
from gridmill.operators.fragments import explode_grid_rows, to_records
from gridmill.operators.stacked_headers import extract_spanning_headers
from gridmill.options import STACKED_HEADER_ROWS, RepairOptions
from gridmill.queries.inputs import (
    load_cleaned,
    deliveries,
    search_fragments,
    fragments,
)
from gridmill.schemas import FRAGMENT_KEY


def explode_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every grid row unchanged, with its page, table and position in the document."""
    return combining.number_document_rows(deliveries(spark, data_dir))


def clean_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line breaks and stray underscores from every grid row, and report how much changed."""
    return cleaning.build_cleaning_report(fragments(spark, data_dir))


def number_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cleaned cells that the repair rules treat as numeric."""
    return cleaning.find_numeric_cells(load_cleaned(spark, data_dir))


def title_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cleaned cells that look like section titles."""
    return cleaning.find_title_cells(load_cleaned(spark, data_dir))


def blank_run_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consecutive blank first cells above each row, which indicate a row-spanning cell."""
    return splitting.blank_run_length(load_cleaned(spark, data_dir))


def split_titles_after_blank_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split numbered titles off each row that ends a run of blank first cells."""
    return splitting.trace_split_rows(
        load_cleaned(spark, data_dir),
        splitting.blank_run_pieces(RepairOptions.min_blank_run),
    )


def title_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's standalone titles (those in a row of their own), longest first."""
    return search_fragments(spark, data_dir, titles.title_dictionary)


def match_title_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cells that have one of their own table's titles as a suffix."""
    return search_fragments(spark, data_dir, titles.match_title_suffix)


def match_document_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find embedded titles that repair misses because they only appear standalone elsewhere in the document."""
    return titles.match_document_titles(load_cleaned(spark, data_dir))


def split_pattern_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trailing numbered titles into separate rows."""
    return splitting.trace_split_rows(
        load_cleaned(spark, data_dir), splitting.pattern_title_pieces()
    )


def split_embedded_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split known or numbered titles embedded in cells into separate rows."""
    return splitting.trace_split_rows(
        load_cleaned(spark, data_dir), splitting.embedded_title_pieces()
    )


def split_numeric_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trailing text after a number into a separate row."""
    return splitting.trace_split_rows(
        load_cleaned(spark, data_dir), splitting.numeric_suffix_pieces()
    )


def split_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatedly split trailing text off numbers until no cell can be split further."""
    return splitting.split_until_stable(load_cleaned(spark, data_dir))


def find_marker_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the header row of each gaming table by its three marker labels, at any row position."""
    return search_fragments(spark, data_dir, duplicate_columns.find_marker_header)


def drop_duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows after dropping columns with a duplicate label in the marker header."""
    return explode_grid_rows(
        duplicate_columns.drop_duplicate_columns(load_cleaned(spark, data_dir))
    )


def dropped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values lost by dropping duplicate columns, for manual review."""
    return search_fragments(spark, data_dir, duplicate_columns.dropped_values)


def merge_wrapped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sparse continuation rows into the preceding row."""
    return wrapping.trace_wrapped_rows(load_cleaned(spark, data_dir))


def pad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad every cleaned row, including header rows, with nulls to the width of its table."""
    return explode_grid_rows(headers.pad_rows(load_cleaned(spark, data_dir)))


def detect_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether the first row of each table is a header."""
    return search_fragments(spark, data_dir, headers.detect_header)


def spanning_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables with a banner or group headers above their labels, with each column's groups."""

    def find_spanning_headers(grids: DataFrame) -> DataFrame:
        extracted = extract_spanning_headers(grids, STACKED_HEADER_ROWS).filter(
            "n_lifted > 0"
        )
        return extracted.select(*FRAGMENT_KEY, "n_lifted", "banner", "groups")

    return search_fragments(spark, data_dir, find_spanning_headers)


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad each cleaned table to a uniform width, and return numbered records with detected or positional labels."""
    return to_records(headers.promote_header(load_cleaned(spark, data_dir)))


def unique_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive unique column names from the cells of each table's first row."""
    return headers.get_first_row_names(load_cleaned(spark, data_dir))


def respelled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells with a misspelled embedded title or marker label (edit distance up to 2), with the corrected text."""
    return search_fragments(spark, data_dir, respelling.respelled_cells)
