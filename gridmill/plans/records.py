"""Jobs that extract raw or lightly cleaned records from a folder of PDF reports into one table, without repair."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridmill.operators.cleaning import clean_cells
from gridmill.operators.fragments import as_fragments, is_fragment
from gridmill.operators.headers import to_first_row_records, first_row_tables
from gridmill.plans.extraction import extract_tables, unreadable_files
from gridmill.sources.folder import read_pdfs
from gridmill.workspace import materialize_and_count, scratch_scope, write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RecordsRun:
    """The result of a run: the stored ``records`` and ``quarantine``, and ``n_tables`` (including header-only ones)."""

    records: DataFrame
    quarantine: DataFrame
    n_tables: int


def extract_raw_records(
    spark: SparkSession,
    input_folder: str,
    output: str,
    inventory: DataFrame | None = None,
    **decoding,
) -> RecordsRun:
    """Write the raw rows of every table, using its first row as labels. Tables are indexed from 0.

    Two Parquet tables are written to ``output``: ``records``, and ``quarantine``, which lists unreadable files with
    the failure reason. ``inventory`` is passed to ``read_pdfs`` and ``decoding`` to ``extract_tables``.
    """
    return _publish(spark, input_folder, output, inventory, decoding, first_row_tables)


def extract_clean_records(
    spark: SparkSession,
    input_folder: str,
    output: str,
    inventory: DataFrame | None = None,
    **decoding,
) -> RecordsRun:
    """Like ``extract_raw_records``, but remove line breaks and stray underscores, and number tables from 1."""
    return _publish(
        spark,
        input_folder,
        output,
        inventory,
        decoding,
        lambda df: to_first_row_records(clean_cells(df)),
    )


def _publish(
    spark: SparkSession,
    input_folder: str,
    output: str,
    inventory: DataFrame | None,
    decoding: dict,
    to_records: Callable[[DataFrame], DataFrame],
) -> RecordsRun:
    with scratch_scope(spark):
        extracted = extract_tables(
            read_pdfs(spark, input_folder, inventory), **decoding
        )
        extracted, n_tables = materialize_and_count(extracted, is_fragment())
        quarantine = write_table(unreadable_files(extracted), f"{output}/quarantine")
        records = write_table(
            to_records(as_fragments(extracted.filter(is_fragment()))),
            f"{output}/records",
        )
    logger.info("found %d tables", n_tables)
    return RecordsRun(records, quarantine, n_tables)
