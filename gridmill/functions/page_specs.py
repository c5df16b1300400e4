"""Parse user-supplied page selections: ``all`` or a list such as ``1, 3-4``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    exists,
    forall,
    lit,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from gridmill.functions.arrays import bind, record

_ITEM = r"[0-9]{1,9}(?:-[0-9]{1,9})?"
ALL_PAGES = (-(2**31), 2**31 - 1)


def page_ranges(spec: Column) -> Column:
    """Parse a page spec into inclusive ``first``/``last`` ranges, returning null if it is invalid.

    Spaces are ignored. A null spec or ``all`` (case-insensitive) selects every page.
    """

    def make_range(first: Column, last: Column) -> Column:
        return record(first=first.try_cast("int"), last=last.try_cast("int"))

    def parse_range(item: Column) -> Column:
        return make_range(substring_index(item, "-", 1), substring_index(item, "-", -1))

    def null_if_invalid(ranges: Column) -> Column:
        return when(
            forall(ranges, lambda item: item["first"].between(1, item["last"])), ranges
        )

    text = replace(spec, lit(" "))
    parsed_ranges = bind(transform(split(text, ","), parse_range), null_if_invalid)
    all_pages = array(make_range(*map(lit, ALL_PAGES)))
    return when(spec.isNull() | text.rlike(r"^(?i:all)\z"), all_pages).when(
        text.rlike(rf"^{_ITEM}(?:,{_ITEM})*+\z"), parsed_ranges
    )


def in_page_ranges(page: Column, ranges: Column) -> Column:
    """Check whether a page falls within any of the ``page_ranges``; false for an invalid spec."""
    is_selected = exists(ranges, lambda item: page.between(item["first"], item["last"]))
    return coalesce(is_selected, lit(False))
