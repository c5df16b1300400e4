"""Queries for corrected and withdrawn documents."""

from pyspark.sql import DataFrame, SparkSession

from gridmill.plans import gaming_facts
from gridmill.plans import reissues as plans
from gridmill.queries.inputs import fragments, output_folder, register
from gridmill.sources.reissues import (
    check_reissues,
    reissue_summary,
    reissued_tables,
    rejected_reissues,
)
from gridmill.sources.tables import read_table
from gridmill.workspace import materialize


def load_reissues(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each reissue's status and size. Write its tables to ``accepted``, or the reissue to ``quarantine``."""
    validated = materialize(check_reissues(_read_reissues(spark, data_dir)))
    folder = output_folder(spark, output)
    reissued_tables(validated).write.parquet(f"{folder}/accepted")
    rejected_reissues(validated).write.parquet(f"{folder}/quarantine")
    return reissue_summary(validated)


def upsert_reissues(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all reissues into the table in ``output`` and return its records. A new table gets an initial load first."""
    published = plans.PublishedRecords(spark, output_folder(spark, output))
    if published.records.is_new():
        published.publish(fragments(spark, data_dir))
    published.merge(_read_reissues(spark, data_dir))
    return published.records.read()


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that each corrected report adds, removes or changes relative to the original extraction."""
    return plans.reissue_diff(
        fragments(spark, data_dir), _read_reissues(spark, data_dir)
    )


def publish_gaming_facts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    name: str = "gaming_facts",
) -> DataFrame:
    """Overwrite the catalog table ``name`` with the typed gaming results from each document's current version."""
    inputs = (
        fragments(spark, data_dir),
        _read_reissues(spark, data_dir),
        register(spark, data_dir),
    )
    return gaming_facts.publish_gaming_facts(
        *inputs, name, output_folder(spark, output)
    )


def _read_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_reissues")
