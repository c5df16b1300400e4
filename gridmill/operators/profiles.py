"""Apply per-document parsing options from a profiles table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from gridmill.functions.arrays import record
from gridmill.functions.page_specs import in_page_ranges, page_ranges
from gridmill.operators.blocks import join_by_document
from gridmill.operators.repair import repair_per_fragment
from gridmill.operators.stitching import chain_tables, stitched_records
from gridmill.options import HEADER_MODES

# Defaults used when a document has no profile or its profile leaves an option null.
DEFAULT_PROFILE = {
    "header_mode": "auto",
    "merge_wrapped_rows": True,
    "merge_across_pages": True,
}


def repair_by_profile(
    fragments: DataFrame, registry: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Repair and stitch all documents in a single pass, using each document's profile options."""
    options = _get_document_profiles(
        registry, profiles.select("profile_id", *DEFAULT_PROFILE)
    )
    configured = join_by_document(fragments, options).fillna(DEFAULT_PROFILE)
    tables = repair_per_fragment(
        configured, header=col("header_mode"), merge_wrapped=col("merge_wrapped_rows")
    )
    return stitched_records(chain_tables(tables, only_if=col("merge_across_pages")))


def select_pages(df: DataFrame, registry: DataFrame, profiles: DataFrame) -> DataFrame:
    """Filter rows to the pages selected by their document's profile.

    A document without a profile keeps every page; one with an invalid page spec keeps none.
    """
    ranges = profiles.select(
        "profile_id", record(ranges=page_ranges(col("page_spec"))).alias("selection")
    )
    is_selected = isnull("selection") | in_page_ranges(
        col("page"), col("selection.ranges")
    )
    return (
        join_by_document(df, _get_document_profiles(registry, ranges))
        .filter(is_selected)
        .drop("selection")
    )


def profile_problems(profiles: DataFrame) -> DataFrame:
    """Return options that were probably mistyped: unknown header modes and invalid page specs."""
    unknown_modes = profiles.filter(~col("header_mode").isin(*HEADER_MODES))
    invalid_specs = profiles.filter(page_ranges(col("page_spec")).isNull())
    return unknown_modes.selectExpr(
        "profile_id", "'header_mode' AS option", "header_mode AS value"
    ).unionByName(
        invalid_specs.selectExpr(
            "profile_id", "'page_spec' AS option", "page_spec AS value"
        )
    )


def _get_document_profiles(registry: DataFrame, profiles: DataFrame) -> DataFrame:
    return (
        registry.select("doc_id", "profile_id")
        .join(profiles, "profile_id")
        .drop("profile_id")
    )
