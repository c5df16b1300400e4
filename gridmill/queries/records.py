"""Queries that turn decoded grids into records, catalogs and multi-page tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gridmill.operators import (
    alignment,
    catalog,
    cleaning,
    combining,
    headers,
    lineage,
    profiles,
    repair,
    stitching,
    validation,
)
from gridmill.operators import logical_columns as chain_columns
from gridmill.operators.fragments import is_fragment, get_rejected_rows, to_records
from gridmill.options import STACKED_HEADER_ROWS, RepairOptions
from gridmill.queries.inputs import (
    deliveries,
    fragments,
    load_link_metadata,
    output_folder,
    register,
    load_repaired,
)
from gridmill.schemas import FRAGMENT_KEY
from gridmill.sources.tables import read_table
from gridmill.workspace import materialize, write_table

logger = logging.getLogger(__name__)


def repair_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair grids into labelled records. Write rows with decode errors or missing keys to ``quarantine``."""
    raw_tables = read_table(spark, data_dir, "raw_tables")
    get_rejected_rows(raw_tables).write.parquet(
        f"{output_folder(spark, output)}/quarantine"
    )
    return to_records(load_repaired(spark, data_dir))


def first_row_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return raw records, using each table's first row as its header. Write the table count to ``summary``."""
    tables = fragments(spark, data_dir)
    summary = write_table(
        tables.agg(count("*").alias("n_tables")),
        f"{output_folder(spark, output)}/summary",
    )
    logger.info("found %d tables", summary.first()["n_tables"])
    return headers.first_row_tables(tables)


def clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with the decoder's labels, removing only line breaks and stray underscores."""
    return cleaning.clean_tables(fragments(spark, data_dir))


def repair_by_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair and stitch each document using its parse profile. Write unknown header modes to ``profile_problems``."""
    parse_profiles = _load_validated_profiles(spark, data_dir, output, "header_mode")
    return profiles.repair_by_profile(
        fragments(spark, data_dir), register(spark, data_dir), parse_profiles
    )


def select_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Filter tables by the page spec in each document's profile. Write invalid specs to ``profile_problems``."""
    parse_profiles = _load_validated_profiles(spark, data_dir, output, "page_spec")
    sizes = catalog.compute_fragment_sizes(
        read_table(spark, data_dir, "raw_tables")
    ).drop("n_cols")
    return profiles.select_pages(sizes, register(spark, data_dir), parse_profiles)


def validate_fragments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report failed, empty, ragged or misplaced tables. Split the input into ``quarantine`` and ``accepted``."""
    raw_tables = read_table(spark, data_dir, "raw_tables")
    folder = output_folder(spark, output)
    get_rejected_rows(raw_tables).write.parquet(f"{folder}/quarantine")
    raw_tables.filter(is_fragment()).dropDuplicates(FRAGMENT_KEY).write.parquet(
        f"{folder}/accepted"
    )
    return validation.validate_fragments(raw_tables, register(spark, data_dir))


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows added or removed by each repair pass, per document."""
    return repair.build_repair_audit(deliveries(spark, data_dir))


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each repaired record and header to its decoded source rows, so suspect values can be verified."""
    return lineage.build_record_lineage(fragments(spark, data_dir))


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per extracted table, with its source, position, labels and size."""
    return catalog.build_table_catalog(deliveries(spark, data_dir))


def table_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's decoded size with its document's widest row, to gauge the sparsity of a combined export."""
    return catalog.compute_table_widths(read_table(spark, data_dir, "raw_tables"))


def count_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table count, page count and maximum row width per document, including documents without tables."""
    return catalog.count_tables(
        read_table(spark, data_dir, "raw_tables"), register(spark, data_dir)
    )


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each repaired table."""
    return catalog.preview_tables(load_repaired(spark, data_dir))


def repeated_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated header rows that were extracted as records."""
    return stitching.repeated_header_rows(
        repair.repair_tables(deliveries(spark, data_dir))
    ).distinct()


def link_continuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each table continues the last table on the previous page."""
    linked = stitching.link_continuations(load_link_metadata(spark, data_dir))
    return linked.select(*FRAGMENT_KEY, "near_top", "near_bottom", "continues")


def stitch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repaired records with multi-page tables merged and their repeated headers dropped."""
    return stitching.stitch_pages(load_repaired(spark, data_dir))


def stitch_shifted_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align repaired records to their table's first-page labels, even if a page has a missing or extra column."""
    return alignment.stitch_shifted_columns(
        alignment.align_fragments(load_repaired(spark, data_dir))
    )


def column_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuation pages with missing or extra columns, listing the affected labels and unmatched values."""
    return alignment.find_column_shifts(
        alignment.align_fragments(load_repaired(spark, data_dir))
    )


def logical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each multi-page table's columns with their pages and size, including columns found only on later pages."""
    return chain_columns.summarize_logical_columns(_placed_columns(spark, data_dir))


def aligned_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each repaired value to one of the ``logical_columns``, so column shifts leave no value unmatched."""
    return chain_columns.explode_aligned_values(_placed_columns(spark, data_dir))


def logical_table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's tables after stitching, with their page ranges and sizes."""
    return stitching.logical_tables(
        stitching.assign_logical_tables(
            materialize(load_link_metadata(spark, data_dir))
        )
    )


def inherit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's labels. A table without a header inherits them from the table it continues."""
    return stitching.inherit_labels(load_link_metadata(spark, data_dir))


def combine_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union all records by column position. Also write them to ``combined`` with columns ``col_1`` to ``col_N``."""
    tables = materialize(
        load_repaired(spark, data_dir).select(*FRAGMENT_KEY, "labels", "records")
    )
    combining.to_flat_table(tables).write.parquet(
        f"{output_folder(spark, output)}/combined"
    )
    return combining.combine_tables(tables)


def align_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract game theme, coin-in and coin-out from each gaming table, regardless of its layout."""
    return combining.align_by_label(load_repaired(spark, data_dir))


def _load_validated_profiles(
    spark: SparkSession, data_dir: str, output: str | None, option: str
) -> DataFrame:
    parse_profiles = read_table(spark, data_dir, "parse_profiles")
    invalid_options = profiles.profile_problems(parse_profiles).filter(
        col("option") == option
    )
    invalid_options.write.parquet(f"{output_folder(spark, output)}/profile_problems")
    return parse_profiles


def repair_stacked_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fully repaired records with multi-level labels such as ``2025 / Win`` and their table's ``banner``."""
    options = RepairOptions(header_rows=STACKED_HEADER_ROWS)
    return to_records(
        repair.repair_tables(fragments(spark, data_dir), options), "banner"
    )


def repair_misread_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fully repaired records after correcting titles and marker labels within an edit distance of two."""
    return to_records(
        repair.repair_tables(fragments(spark, data_dir), RepairOptions(max_misread=2))
    )


def _placed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain_columns.place_columns(
        alignment.align_fragments(load_repaired(spark, data_dir))
    )
