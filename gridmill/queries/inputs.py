"""Input loaders and helpers shared by the queries."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridmill.layout.tables import page_geometry
from gridmill.operators.cleaning import clean_cells
from gridmill.operators.fragments import (
    get_distinct_fragments,
    get_fragments_with_duplicates,
)
from gridmill.operators.repair import repair_tables
from gridmill.operators.stitching import table_link_metadata
from gridmill.sources.tables import read_table
from gridmill.workspace import new_folder

logger = logging.getLogger(__name__)


def fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated table fragments found by the decoder."""
    return get_distinct_fragments(read_table(spark, data_dir, "raw_tables"))


def load_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``fragments`` and clean their cells."""
    return clean_cells(fragments(spark, data_dir))


def load_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``fragments`` and repair them with the default options."""
    return repair_tables(fragments(spark, data_dir))


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fragments with possible duplicates, for queries that deduplicate their small results instead."""
    return get_fragments_with_duplicates(read_table(spark, data_dir, "raw_tables"))


def search_fragments(
    spark: SparkSession, data_dir: str, search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``search`` to the cleaned fragments and deduplicate the result, which is expected to be small."""
    return search(clean_cells(deliveries(spark, data_dir))).distinct()


def load_link_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, size and position of every repaired fragment, without its records."""
    return table_link_metadata(repair_tables(deliveries(spark, data_dir)))


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the register of documents sent to the decoder."""
    return read_table(spark, data_dir, "report_docs")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per page with its edges and words."""
    return page_geometry(
        read_table(spark, data_dir, "page_segments"),
        read_table(spark, data_dir, "page_words"),
    )


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a query's output folder: ``output`` if given, otherwise a new folder."""
    folder = output or new_folder(spark, "output")
    logger.info("writing to %s", folder)
    return folder
