"""Reassembly of unruled tables that were over-segmented by whitespace splitting.

Whitespace alone cannot distinguish a wide gutter or a few blank rows from the end of a table, so ``regions`` splits
such a table and misclassifies its individual columns as prose. This module likewise splits a page into horizontal
bands and each band into vertical strips, then merges the pieces by alignment: horizontally if they share text lines,
and vertically if they share columns. A piece that starts with the same word as its neighbour is treated as a new
table with a repeated header.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    concat,
    element_at,
    get,
    inline_outer,
    least,
    size,
    sort_array,
    transform,
    when,
)

from gridmill.functions.arrays import bind, count_where, flat_map, record
from gridmill.functions.geometry import enclosing_box
from gridmill.functions.reuse import built_once
from gridmill.layout.words import (
    column_starts,
    count_lines,
    split_at_gaps,
    unruled_grid,
    filter_valid_boxes,
)
from gridmill.options import DetectionSettings
from gridmill.schemas import PAGE_KEY


def page_blocks(
    pages: DataFrame, settings: DetectionSettings = DetectionSettings()
) -> DataFrame:
    """Return one row per block of each page's ``words``. Each word with a valid box belongs to exactly one block.

    ``block_no`` numbers the blocks in reading order of their first piece. Each block has a ``bbox``, ``n_words``
    and a ``cell_rows`` grid. ``is_table`` is true if the grid has at least two rows and two columns.
    """
    blocks = pages.select(
        *PAGE_KEY, "page_height", inline_outer(numbered_blocks("words", settings))
    )
    return blocks.filter("block_no IS NOT NULL")


@built_once
def numbered_blocks(words: Column | str, settings: DetectionSettings) -> Column:
    """Group sorted words from one page into an array of blocks, as described in ``page_blocks``."""

    def build_block(block: Column, i: Column) -> Column:
        def build_record(grid: Column) -> Column:
            is_table = (size(grid) > 1) & (size(grid[0]) > 1)
            bbox = enclosing_box(block)
            return record(
                block_no=i + 1,
                bbox=bbox,
                n_words=size(block),
                is_table=is_table,
                cell_rows=grid,
            )

        return bind(unruled_grid(block, settings.text_tolerance), build_record)

    def segment_band(band: Column) -> Column:
        return _merge_pieces(
            split_at_gaps(band, "x", settings.region_gap_x),
            partial(_find_block_beside, settings.text_tolerance),
        )

    valid_words = F.filter(
        filter_valid_boxes(words), lambda word: word["y0"] <= word["y1"]
    )
    pieces = flat_map(
        bind(
            valid_words,
            lambda page_words: split_at_gaps(page_words, "y", settings.region_gap_y),
        ),
        segment_band,
    )
    return transform(
        _merge_pieces(pieces, partial(_find_block_above, settings)), build_block
    )


def _merge_pieces(
    pieces: Column, find_target: Callable[[Column, Column], Column]
) -> Column:
    """Merge each piece into the block at index ``find_target(blocks, piece)``, or start a new block if that is null."""

    def add_piece(blocks: Column, piece: Column) -> Column:
        def merge_or_append(index: Column) -> Column:
            merged = transform(
                blocks,
                lambda block, i: when(
                    i == index, _concat_sorted(block, piece)
                ).otherwise(block),
            )
            return when(index.isNull(), array_append(blocks, piece)).otherwise(merged)

        return bind(when(size(blocks) > 0, find_target(blocks, piece)), merge_or_append)

    return bind(pieces, lambda items: aggregate(items, F.slice(items, 1, 0), add_piece))


def _find_block_beside(tolerance: float, blocks: Column, strip: Column) -> Column:
    """Return the last block's index if it and the strip share at least two thirds of the shorter one's lines."""

    def can_merge(left: Column) -> Column:
        def has_line_overlap(counts: Column) -> Column:
            return 3 * (counts[0] + counts[1] - counts[2]) >= 2 * least(
                counts[0], counts[1]
            )

        line_counts = transform(
            array(left, strip, _concat_sorted(left, strip)),
            lambda words: count_lines(words, tolerance),
        )
        return bind(line_counts, has_line_overlap) & ~_share_first_word(
            left, strip, tolerance
        )

    return when(bind(element_at(blocks, -1), can_merge), size(blocks) - 1)


def _find_block_above(
    settings: DetectionSettings, blocks: Column, piece: Column
) -> Column:
    """Return the index of the nearest block above a piece if it is within ``table_gap_y`` and their columns align."""
    tolerance = settings.text_tolerance

    def find_nearest(bbox: Column) -> Column:
        def build_candidate(block: Column, i: Column) -> Column:
            overlaps = (array_min(block["x0"]) <= bbox["x1"]) & (
                bbox["x0"] <= array_max(block["x1"])
            )
            return when(
                overlaps, record(gap=bbox["y0"] - array_max(block["y1"]), index=i)
            )

        return array_min(transform(blocks, build_candidate))

    def get_merge_index(candidate: Column) -> Column:
        def can_merge(block: Column) -> Column:
            return _share_columns(block, piece, tolerance) & ~_share_first_word(
                block, piece, tolerance
            )

        merge_index = when(
            bind(get(blocks, candidate["index"]), can_merge), candidate["index"]
        )
        return when(candidate["gap"] <= settings.table_gap_y, merge_index)

    return bind(bind(enclosing_box(piece), find_nearest), get_merge_index)


def _share_columns(upper: Column, lower: Column, tolerance: float) -> Column:
    """Check that merging preserves the gutters of the piece with more words, and most columns of one are shared."""

    def compare_columns(starts: Column) -> Column:
        def get_column_indices(words: Column) -> Column:
            return array_distinct(
                transform(
                    words["x0"],
                    lambda x0: count_where(starts, lambda start: start <= x0),
                )
            )

        def are_aligned(indices: Column) -> Column:
            n_shared = size(array_intersect(indices[0], indices[1]))
            n_used = [size(indices[i]) for i in (0, 1)]
            same_count = [
                n == size(column_starts(words, tolerance))
                for n, words in zip(n_used, (upper, lower))
            ]
            gutters_preserved = when(
                size(upper) >= size(lower), same_count[0]
            ).otherwise(same_count[1])
            return (n_shared > 1) & (2 * n_shared > least(*n_used)) & gutters_preserved

        return bind(transform(array(upper, lower), get_column_indices), are_aligned)

    return bind(column_starts(concat(upper, lower), tolerance), compare_columns)


def _share_first_word(left: Column, right: Column, tolerance: float) -> Column:
    """Check whether two pieces have the same top-left word. Matches without any letters are ignored."""

    def get_first_word(words: Column) -> Column:
        top_line = F.filter(
            words, lambda word: word["y0"] - words[0]["y0"] <= tolerance
        )
        return array_min(
            transform(top_line, lambda word: record(x0=word["x0"], word=word["word"]))
        )["word"]

    return bind(
        transform(array(left, right), get_first_word),
        lambda pair: (pair[0] == pair[1]) & pair[0].rlike(r"\p{L}"),
    )


def _concat_sorted(left: Column, right: Column) -> Column:
    return sort_array(concat(left, right))
