"""Predicates for bounding boxes on a page. Coordinates are in points and y increases downward."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, coalesce, lit, try_divide

from gridmill.functions.arrays import record
from gridmill.schemas import BBOX_FIELDS

# Fraction of the page height within which a table counts as near the top or bottom edge.
PAGE_MARGIN = 0.12


def is_finite(*values: Column | str) -> Column:
    """Check that no value is null, NaN or infinite."""
    all_finite = lit(True)
    for value in values:
        all_finite &= F.abs(value) < float("inf")
    return coalesce(all_finite, lit(False))


def enclosing_box(boxes: Column) -> Column:
    """Return the minimum bounding box of an array of boxes."""
    x0, y0, x1, y1 = (boxes[side] for side in BBOX_FIELDS)
    return record(
        x0=array_min(x0), y0=array_min(y0), x1=array_max(x1), y1=array_max(y1)
    )


def is_valid_page_height(page_height: Column) -> Column:
    """Check whether a page height is finite and positive."""
    return is_finite(page_height) & (page_height > 0)


def near_top(bbox: Column, page_height: Column, margin: float = PAGE_MARGIN) -> Column:
    """Check whether a box starts in the top margin; false if the geometry is missing or invalid."""
    return _in_margin(bbox["y0"], page_height, margin)


def near_bottom(
    bbox: Column, page_height: Column, margin: float = PAGE_MARGIN
) -> Column:
    """Check whether a box ends in the bottom margin; false if the geometry is missing or invalid."""
    return _in_margin(page_height - bbox["y1"], page_height, margin)


def _in_margin(distance: Column, page_height: Column, margin: float) -> Column:
    is_valid = is_finite(distance) & is_valid_page_height(page_height)
    return is_valid & (try_divide(distance, page_height) <= margin)
