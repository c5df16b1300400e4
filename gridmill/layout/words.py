"""Arranging the positioned words of a page into the text of cells.

The expressions here take arrays that belong to one page: its words, sorted from the top as
``words_by_page`` gathers them, and its tables as ``group_cells`` finds them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    collect_set,
    flatten,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from gridmill.functions.arrays import bind, count_where, record, runs
from gridmill.functions.geometry import is_finite
from gridmill.functions.reuse import built_once
from gridmill.schemas import BBOX_FIELDS, PAGE_KEY


def as_word(mark: Column) -> Column:
    """A mark as a word that sorts from the top, then from the left; null without text or a finite box."""
    x0, y0, x1, y1 = (mark[side] for side in BBOX_FIELDS)
    # Adding 0 turns -0.0 into 0.0, which a set would keep apart.
    word = record(y0=y0 + 0, x0=x0 + 0, word=mark["word"], x1=x1 + 0, y1=y1 + 0)
    return when(mark["word"].isNotNull() & is_finite(x0, y0, x1, y1), word)


def words_by_page(words: DataFrame) -> DataFrame:
    """One row per page with its ``page_height`` and its distinct ``words``, sorted."""
    distinct = sort_array(collect_set(_word_of_row()))
    return words.groupBy(PAGE_KEY).agg(
        F.max("page_height").alias("page_height"), distinct.alias("words")
    )


def place_words(words: Column, tables: Column) -> Column:
    """Pair each ``word`` with the ``cell_no`` of the table cell that holds its centre, or with null.

    A cell includes its left and top side; where cells overlap, the later one wins.
    """

    def among(rows: Column) -> Column:
        def owner(centre: Column) -> Column:
            x, y = centre["x"], centre["y"]
            level = flatten(
                F.filter(rows, lambda row: (row["top"] <= y) & (y < row["bottom"]))[
                    "cells"
                ]
            )
            around = F.filter(
                level,
                lambda cell: (cell["x0"] <= x) & (x < cell["x1"]) & (y < cell["y1"]),
            )
            return array_max(around["cell_no"])

        return transform(
            words, lambda word: record(cell_no=bind(_centre(word), owner), word=word)
        )

    return bind(flatten(tables["rows"]), among)


def cell_texts(placed: Column, tolerance: float) -> Column:
    """A map from ``cell_no`` to text, for the cells that hold words."""

    def entry(in_cell: Column) -> Column:
        return struct(get(in_cell, 0)["cell_no"], read_text(in_cell["word"], tolerance))

    ordered = sort_array(F.filter(placed, lambda item: item["cell_no"].isNotNull()))
    by_cell = runs(
        ordered, lambda previous, item: previous["cell_no"] != item["cell_no"]
    )
    return map_from_entries(transform(by_cell, entry))


def ruled_grid(table: Column, texts: Column) -> Column:
    """A table's grid: the text of each cell where it starts, and null where a cell spans on."""

    def text_of(cell_no: Column) -> Column:
        return coalesce(try_element_at(texts, cell_no), lit(""))

    def in_columns(by_left_side: Column) -> Column:
        return transform(table["columns"], lambda x0: try_element_at(by_left_side, x0))

    def grid_row(cells: Column) -> Column:
        return bind(
            map_from_arrays(cells["x0"], transform(cells["cell_no"], text_of)),
            in_columns,
        )

    return transform(table["rows"]["cells"], grid_row)


def words_above(table: Column, words: Column, height: float) -> Column:
    """The words whose centre lies within ``height`` above a table."""

    def is_above(word: Column) -> Column:
        centre, box = _centre(word), table["bbox"]
        return centre["x"].between(box["x0"], box["x1"]) & centre["y"].between(
            box["y0"] - height, box["y0"]
        )

    return F.filter(words, is_above)


def read_text(words: Column, tolerance: float) -> Column:
    """Words as text: spaces within a line, line feeds between lines."""
    lines = transform(
        _lines(words, tolerance), lambda line: array_join(line["word"], " ")
    )
    return when(size(words) == 1, get(words, 0)["word"]).otherwise(
        array_join(lines, "\n")
    )


def filter_valid_boxes(words: Column | str) -> Column:
    """The words whose box is not inverted; only these can form columns."""
    return F.filter(words, lambda word: word["x0"] <= word["x1"])


def unruled_grid(words: Column, tolerance: float) -> Column:
    """The grid that the gaps between ``upright`` words suggest; cells without words are ``''``."""

    def with_columns(lefts: Column) -> Column:
        def grid_row(line: Column) -> Column:
            def cell(left: Column, k: Column) -> Column:
                right = coalesce(get(lefts, k + 1), lit(float("inf")))
                inside = F.filter(
                    line, lambda word: (left <= word["x0"]) & (word["x0"] < right)
                )
                return array_join(inside["word"], " ")

            return transform(lefts, cell)

        return transform(_lines(words, tolerance), grid_row)

    return bind(_starts(words, "x", tolerance), with_columns)


def column_starts(words: Column, tolerance: float) -> Column:
    """The left side of each column of the ``unruled_grid``."""
    return _starts(words, "x", tolerance)


def count_lines(words: Column, tolerance: float) -> Column:
    """The number of rows of the ``unruled_grid``."""
    return count_where(
        words,
        lambda word, i: (i == 0) | (word["y0"] - get(words, i - 1)["y0"] > tolerance),
    )


def split_at_gaps(words: Column, axis: str, gap: float) -> Column:
    """Words cut into parts, from the left or the top, wherever over ``gap`` of white space runs across an axis."""
    return _split_by(words, _starts(words, axis, gap), f"{axis}0")


def between_rules(words: Column, rules: Column, axis: str) -> Column:
    """The words whose centre faces a rule of ``axis`` on both sides.

    Their ``band`` is the position of the nearest such rule before them. A rule through the centre counts as before it.
    """
    along, across = ("x", "y") if axis == "h" else ("y", "x")

    def among(parallel: Column) -> Column:
        def band(centre: Column) -> Column:
            def nearest(facing: Column) -> Column:
                before = F.filter(facing, lambda pos: pos <= centre[across])
                return when(array_max(facing) > centre[across], array_max(before))

            return bind(
                F.filter(
                    parallel, lambda rule: centre[along].between(rule["lo"], rule["hi"])
                )["pos"],
                nearest,
            )

        banded = transform(
            words, lambda word: word.withField("band", bind(_centre(word), band))
        )
        return F.filter(banded, lambda word: word["band"].isNotNull())

    return bind(F.filter(rules, lambda rule: rule["axis"] == axis), among)


def half_ruled_grid(banded: Column, axis: str, tolerance: float) -> Column:
    """The grid of the words ``between_rules``: bands along ``axis``, and gaps in the other direction."""

    def grid(rows: Column, columns: Column, side: str) -> Column:
        def grid_row(words: Column) -> Column:
            return transform(
                _split_by(words, columns, side), lambda cell: read_text(cell, tolerance)
            )

        return transform(rows, grid_row)

    def with_bands(bands: Column) -> Column:
        if axis == "h":
            rows = _split_by(banded, bands, "band")
            return bind(
                _starts(banded, "x", tolerance), lambda lefts: grid(rows, lefts, "x0")
            )
        return grid(_text_rows(banded, tolerance), bands, "band")

    return bind(sort_array(array_distinct(banded["band"])), with_bands)


@built_once
def _word_of_row() -> Column:
    return as_word(struct(*BBOX_FIELDS, "word"))


def _starts(words: Column, axis: str, gap: float) -> Column:
    """Where each column or band starts. The i-th word along the axis opens one if i words end well before it."""

    def after_gaps(ends: Column) -> Column:
        return F.filter(
            sort_array(words[f"{axis}0"]),
            lambda start, i: (i == 0) | (start - get(ends, i - 1) > gap),
        )

    return bind(sort_array(words[f"{axis}1"]), after_gaps)


def _split_by(words: Column, starts: Column, side: str) -> Column:
    def parts(borders: Column) -> Column:
        def within(start: Column, k: Column) -> Column:
            def up_to(end: Column) -> Column:
                return F.filter(
                    words, lambda word: (start <= word[side]) & (word[side] < end)
                )

            return bind(coalesce(get(borders, k + 1), lit(float("inf"))), up_to)

        return transform(borders, within)

    return bind(starts, parts)


def _lines(words: Column, tolerance: float) -> Column:
    """Words cut into lines, each sorted from the left."""

    def from_left(line: Column) -> Column:
        return sort_array(
            transform(line, lambda word: record(x0=word["x0"], word=word["word"]))
        )

    return transform(_text_rows(words, tolerance), from_left)


def _text_rows(words: Column, tolerance: float) -> Column:
    return runs(words, lambda above, word: word["y0"] - above["y0"] > tolerance)


def _centre(word: Column) -> Column:
    return record(x=(word["x0"] + word["x1"]) / 2, y=(word["y0"] + word["y1"]) / 2)
