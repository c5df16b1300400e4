"""Reports on the amounts, columns, headers and sections of a corpus."""

from pyspark.sql import DataFrame, SparkSession

from gridmill.analysis import (
    amounts,
    columns,
    gaming,
    headers,
    misread_amounts,
    misread_titles,
    periods,
    sampling,
    sections,
)
from gridmill.operators.cleaning import clean_cells
from gridmill.plans import checked_reports
from gridmill.queries.inputs import (
    load_cleaned,
    deliveries,
    load_link_metadata,
    output_folder,
    register,
    load_repaired,
)
from gridmill.sources.tables import read_table


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each printed amount as an exact decimal, keeping its source and label."""
    return amounts.parse_amounts(load_repaired(spark, data_dir))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each printed total with the sum of the rows above it to validate the extraction."""
    return amounts.reconcile_totals(load_repaired(spark, data_dir))


def locate_misread_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the single cell and value that explain each sum mismatch, or report it as ambiguous or unexplained."""
    return misread_amounts.locate_misread_amounts(load_repaired(spark, data_dir))


def correct_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stitched-table amounts, correcting located errors and flagging unresolved blocks as doubtful."""
    return misread_amounts.correct_amounts(load_repaired(spark, data_dir))


def publish_checked_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    name: str = "checked_records",
) -> DataFrame:
    """Audit and publish all documents, and return the audit result for each.

    Documents that pass overwrite the catalog table ``name``; the rest overwrite ``<name>_quarantine``.
    """
    raw_tables = read_table(spark, data_dir, "raw_tables")
    return checked_reports.publish_checked_reports(
        raw_tables, name, output_folder(spark, output)
    )


def unpivot_period_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot tables with one column per year or day into a single typed series in long format."""
    return periods.unpivot_period_tables(load_repaired(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount quantiles per label, to help detect misread or shifted values."""
    return amounts.approx_amount_quantiles(parse_amounts(spark, data_dir))


def theme_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coin-in, coin-out and win by game theme and month, ranked by win."""
    return gaming.theme_performance(
        load_repaired(spark, data_dir), register(spark, data_dir)
    )


def check_net_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each printed win with coin-in minus coin-out to find individual misread rows."""
    return gaming.check_net_win(load_repaired(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each stitched table."""
    return columns.infer_column_types(load_repaired(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count per label, to distinguish keys from categorical columns."""
    return columns.approx_column_cardinality(load_repaired(spark, data_dir))


def schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct headers in the corpus with the data volume for each."""
    return headers.summarize_schemas(load_link_metadata(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels added to or removed from each sender's reports, month over month."""
    return headers.schema_drift(
        load_link_metadata(spark, data_dir), register(spark, data_dir)
    )


def schema_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables into families whose headers are transitively linked by single-column differences."""
    return headers.schema_families(load_link_metadata(spark, data_dir))


def section_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its section title, forward-filled across page breaks."""
    return sections.section_records(load_repaired(spark, data_dir))


def fill_spanned_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill row-spanning first cells in stitched records, so that every record has its key."""
    return sections.fill_spanned_cells(load_repaired(spark, data_dir))


def frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find section titles that are common across the corpus, to seed a shared dictionary."""
    return sections.frequent_titles(clean_cells(deliveries(spark, data_dir)))


def match_misread_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cell values and suffixes at an edit distance of one or two from a known title or marker label."""
    return misread_titles.match_misread_titles(load_cleaned(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, stratified sample of unreviewed tables."""
    reviews = read_table(spark, data_dir, "row_reviews")
    return sampling.review_sample(
        load_link_metadata(spark, data_dir), register(spark, data_dir), reviews
    )
