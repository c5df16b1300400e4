"""Validate decoder output before it is repaired."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    forall,
    lit,
    size,
    transform,
    when,
)

from gridmill.functions.arrays import or_empty
from gridmill.functions.geometry import is_finite, is_valid_page_height
from gridmill.functions.text import is_blank
from gridmill.operators.blocks import join_by_document
from gridmill.operators.fragments import as_fragments, is_fragment, get_rejection_reason
from gridmill.schemas import BBOX_FIELDS, FRAGMENT_KEY


def validate_fragments(
    raw_tables: DataFrame, document_registry: DataFrame
) -> DataFrame:
    """Return one row per fragment key and ``problem`` in the decoder output; valid tables produce no rows.

    A row with a decode error or missing key reports only that problem. A table can have ``no_cells``, ``ragged``,
    ``bad_box``, ``bad_height``, ``off_page`` and ``unregistered``.
    """
    problems = when(is_fragment(), _table_problems()).otherwise(
        array(get_rejection_reason())
    )
    violations = as_fragments(raw_tables).select(
        *FRAGMENT_KEY, explode(problems).alias("problem")
    )
    keys = raw_tables.filter(is_fragment()).select(*FRAGMENT_KEY)
    unregistered = join_by_document(
        keys, document_registry.select("doc_id"), "anti"
    ).withColumn("problem", lit("unregistered"))
    return violations.unionByName(unregistered).distinct()


def _table_problems() -> Column:
    x0, y0, x1, y1 = (col(f"bbox.{field}") for field in BBOX_FIELDS)
    height = col("page_height")
    is_valid_bbox = is_finite(x0, y0, x1, y1) & (x0 < x1) & (y0 < y1)
    checks = {
        "no_cells": forall("cell_rows", lambda row: forall(or_empty(row), is_blank)),
        "ragged": size(array_distinct(transform("cell_rows", size))) > 1,
        "bad_box": ~is_valid_bbox,
        "bad_height": ~is_valid_page_height(height),
        "off_page": is_valid_bbox
        & is_valid_page_height(height)
        & ((y0 < 0) | (y1 > height)),
    }
    return array_compact(
        array(*(when(condition, problem) for problem, condition in checks.items()))
    )
