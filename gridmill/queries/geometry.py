"""Queries that detect tables from the line segments and positioned words of pages."""

from pyspark.sql import DataFrame, SparkSession

from gridmill.layout import blocks, cells, edges, regions, tables, tuning
from gridmill.layout import header_paths as spans
from gridmill.layout.words import words_by_page
from gridmill.operators.fragments import as_raw_tables, explode_grid_rows, to_records
from gridmill.operators.repair import repair_tables
from gridmill.operators.stitching import stitch_pages
from gridmill.options import DetectionSettings
from gridmill.queries.inputs import output_folder, pages
from gridmill.schemas import PAGE_KEY, RECORD_KEY
from gridmill.sources.tables import read_table
from gridmill.workspace import materialize, write_table


def ruling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct horizontal and vertical lines of each page."""
    return edges.ruling_edges(read_table(spark, data_dir, "page_segments"))


def snap_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap nearby edges to shared coordinates, so that misaligned or doubled ruling lines count as one."""
    return edges.list_snapped_edges(edges.snap_edges(_edges(spark, data_dir)))


def join_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ruling lines of each page, merging broken segments and dropping lines that are too short."""
    return edges.list_rules(_rules(spark, data_dir))


def find_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cells enclosed by each page's ruling lines, including spanning cells."""
    return cells.list_cells(cells.find_cells(_rules(spark, data_dir)))


def group_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent cells into tables, and return their bounding boxes and sizes."""
    return cells.list_tables(tables.with_ruled_tables(_edges(spark, data_dir)))


def fill_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each word to its cell, and return the rows of every ruled table."""
    return explode_grid_rows(tables.detect_tables(pages(spark, data_dir)))


def detect_unruled_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one table per page from the gaps between words, and return its rows."""
    page_words = words_by_page(read_table(spark, data_dir, "page_words"))
    return explode_grid_rows(tables.detect_tables(page_words, strategy="text")).drop(
        "table_no"
    )


def extract_page_regions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: DetectionSettings = DetectionSettings(),
) -> DataFrame:
    """Every page cut along its white space into regions with their own grids. Tables go to ``raw_tables.parquet``."""
    detected = materialize(
        regions.page_regions(
            words_by_page(read_table(spark, data_dir, "page_words")), settings
        )
    )
    as_raw_tables(detected.filter("is_table")).write.parquet(
        f"{output_folder(spark, output)}/raw_tables.parquet"
    )
    return detected.select(
        *PAGE_KEY, "region_no", "path", "bbox.*", "n_words", "is_table", "cell_rows"
    )


def page_blocks(
    spark: SparkSession,
    data_dir: str,
    settings: DetectionSettings = DetectionSettings(),
) -> DataFrame:
    """Group each page's words into prose blocks and unruled tables, without splitting at wide gutters or blank rows."""
    detected = blocks.page_blocks(
        words_by_page(read_table(spark, data_dir, "page_words")), settings
    )
    return detected.select(
        *PAGE_KEY, "block_no", "bbox.*", "n_words", "is_table", "cell_rows"
    )


def detect_mixed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all ruled and unruled tables, excluding prose. A page may contain any number of each."""
    return explode_grid_rows(
        tables.detect_tables(pages(spark, data_dir), strategy="mixed"), "strategy"
    )


def stitch_mixed_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """The tables of ``detect_mixed_tables`` repaired and merged across pages. Grids go to ``raw_tables.parquet``."""
    detected = tables.detect_tables(pages(spark, data_dir), strategy="mixed")
    stored = write_table(
        as_raw_tables(detected), f"{output_folder(spark, output)}/raw_tables.parquet"
    )
    return stitch_pages(repair_tables(stored))


def header_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header path of each column of a ruled table, from the banner down to the column's own label."""
    return spans.header_paths(spans.detect_table_headers(pages(spark, data_dir)))


def stitch_by_header_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of ruled tables labelled by full header path, stitched across pages that repeat the header."""
    return stitch_pages(spans.detect_table_headers(pages(spark, data_dir)))


def detect_tables_by_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each page's table with rows from ruling lines and columns from gaps (``h``), and vice versa (``v``)."""
    return explode_grid_rows(
        tables.detect_tables_by_axis(pages(spark, data_dir)), "ruled_axis"
    ).drop("table_no")


def layout_to_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repaired records from a page's rules or else its white space. The grids go to ``raw_tables.parquet``."""
    detected = tables.detect_tables(pages(spark, data_dir), strategy="auto")
    stored = write_table(
        as_raw_tables(detected, "strategy"),
        f"{output_folder(spark, output)}/raw_tables.parquet",
    )
    return to_records(repair_tables(stored), "strategy").select(
        *RECORD_KEY, "strategy", "labels", "cells"
    )


def table_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the caption or external header directly above each ruled table."""
    return tables.table_captions(pages(spark, data_dir))


def compare_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare line-based and whitespace-based detection per page, and count the words not covered by tables."""
    return tuning.compare_strategies(pages(spark, data_dir))


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ruling lines, cells and tables detected per document for six pairs of snap and join tolerances."""
    return tuning.tolerance_sweep(_edges(spark, data_dir))


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges.edges_by_page(read_table(spark, data_dir, "page_segments"))


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges.join_edges(edges.snap_edges(_edges(spark, data_dir)))
