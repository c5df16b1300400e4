"""Cutting a page into regions along its white space, so that unruled tables come apart from each other and from prose.

This is the recursive XY-cut of Nagy and Seth, *Hierarchical Representation of Optically Scanned Documents* (1984).
Expressions cannot recurse, so the tree is grown level by level in a fold. Every cut parts at least one word from the
rest, which makes one step per word enough for any depth; once nothing is left to cut, a step costs one comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    concat,
    inline_outer,
    size,
    sort_array,
    transform,
    when,
)

from gridmill.functions.arrays import bind, flat_map, record
from gridmill.functions.geometry import enclosing_box
from gridmill.functions.reuse import built_once
from gridmill.layout.words import split_at_gaps, unruled_grid, filter_valid_boxes
from gridmill.options import DetectionSettings
from gridmill.schemas import PAGE_KEY


def page_regions(
    pages: DataFrame, settings: DetectionSettings = DetectionSettings()
) -> DataFrame:
    """One row per region of pages with ``words``; every word with a proper box lies in exactly one.

    A region is cut into bands at gaps of more than ``region_gap_y`` or, if it has none, into columns at gaps of more
    than ``region_gap_x``, and so is every part. ``path`` lists the part taken at each cut, and ``region_no`` counts in
    that order, which is the order of reading. Each region has its ``bbox``, ``n_words`` and its own grid ``cell_rows``.
    It ``is_table`` with at least two rows and two columns, and ``table_no`` counts such regions.
    """
    regions = pages.select(
        *PAGE_KEY, "page_height", inline_outer(numbered_regions(settings))
    )
    return regions.filter("region_no IS NOT NULL")


@built_once
def numbered_regions(settings: DetectionSettings) -> Column:
    """The ``page_regions`` of one page, as an array."""

    def described(leaf: Column, i: Column) -> Column:
        def with_grid(grid: Column) -> Column:
            return record(
                region_no=i + 1,
                path=leaf["path"],
                bbox=enclosing_box(leaf["words"]),
                n_words=size(leaf["words"]),
                is_table=(size(grid) > 1) & (size(grid[0]) > 1),
                cell_rows=grid,
            )

        return bind(unruled_grid(leaf["words"], settings.text_tolerance), with_grid)

    def with_table_numbers(regions: Column) -> Column:
        def among(tables: Column) -> Column:
            def numbered(region: Column) -> Column:
                table_no = array_position(tables, region["region_no"]).cast("int")
                return region.withField("table_no", when(region["is_table"], table_no))

            return transform(regions, numbered)

        return bind(
            F.filter(regions, lambda region: region["is_table"])["region_no"], among
        )

    words = F.filter(filter_valid_boxes("words"), lambda word: word["y0"] <= word["y1"])
    return bind(
        transform(bind(words, lambda own: _leaves(own, settings)), described),
        with_table_numbers,
    )


def _leaves(words: Column, settings: DetectionSettings) -> Column:
    """The ``path`` and ``words`` of the regions that cannot be cut further, in path order."""

    def with_parts(region: Column) -> Column:
        def or_columns(bands: Column) -> Column:
            return when(size(bands) > 1, bands).otherwise(
                split_at_gaps(region["words"], "x", settings.region_gap_x)
            )

        return record(
            region=region,
            parts=bind(
                split_at_gaps(region["words"], "y", settings.region_gap_y), or_columns
            ),
        )

    def children(cut: Column) -> Column:
        path = cut["region"]["path"]
        return transform(
            cut["parts"], lambda part, i: record(path=array_append(path, i), words=part)
        )

    def deepen(tree: Column, _: Column) -> Column:
        def sorted_out(cuts: Column) -> Column:
            return record(
                open=flat_map(
                    F.filter(cuts, lambda cut: size(cut["parts"]) > 1), children
                ),
                final=concat(
                    tree["final"],
                    F.filter(cuts, lambda cut: size(cut["parts"]) == 1)["region"],
                ),
            )

        deeper = bind(transform(tree["open"], with_parts), sorted_out)
        return when(size(tree["open"]) > 0, deeper).otherwise(tree)

    page = array(record(path=array().cast("array<int>"), words=words))
    return sort_array(
        aggregate(words, record(open=page, final=F.slice(page, 1, 0)), deepen)["final"]
    )
