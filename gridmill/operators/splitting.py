"""Repair passes that split wrongly concatenated cell text into a separate row.

Each pass finds at most one split per row: the column index, the text to keep (``stays``) and the text to
extract (``moves``). A pass returns *pieces*, an array holding the output rows for each input row. Flattening
the pieces gives the new grid, and ``trace_split_rows`` maps each output row to its source row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    transform,
    when,
    zip_with,
)

from gridmill.functions.arrays import bind, first_result, flat_map, record, runs, unpack
from gridmill.functions.numbers import NUMBER_TOKEN
from gridmill.functions.reuse import built_once
from gridmill.functions.text import SPACE, is_blank, normalize_space
from gridmill.functions.titles import (
    NUMERAL,
    is_title_row,
    longest_title_ending,
    shortest_title_ending,
    text_before,
)
from gridmill.operators.title_dictionary import find_title_suffix, known_titles
from gridmill.options import RepairOptions
from gridmill.schemas import FRAGMENT_KEY

_LEADING_NUMBER = rf"({NUMBER_TOKEN}){SPACE}++"
_NUMBER_THEN_TEXT = rf"(?s)^{_LEADING_NUMBER}(\P{{L}}*+\p{{L}}.*)"

# Cheap prefilters that exclude most rows with one regex search. They run on a row's cells joined by line feeds,
# which cleaned cells never contain, and treat any other character outside visible ASCII as whitespace.
_MAY_END_IN_NUMERAL = rf"(?md)[^!-~](?<!\n){NUMERAL}$"
_MAY_START_WITH_NUMBER = r"(?md)^[(-9]*+[^!-~](?<!\n)"


def split_titles_after_blank_run(
    cleaned: DataFrame, min_run: int = RepairOptions.min_blank_run
) -> DataFrame:
    """After a run of blank first cells, split a numbered title from cell 1 into a new row below."""
    return cleaned.withColumn("cell_rows", flatten(blank_run_pieces(min_run)))


def split_embedded_titles(cleaned: DataFrame) -> DataFrame:
    """Split a trailing title into a new row above, trying the table's known titles before numbered titles."""
    return cleaned.withColumn("cell_rows", flatten(embedded_title_pieces()))


def split_pattern_titles(cleaned: DataFrame) -> DataFrame:
    """Split a trailing numbered title into a new row above, without looking up the table's known titles."""
    return cleaned.withColumn("cell_rows", flatten(pattern_title_pieces()))


def split_numeric_suffix(cleaned: DataFrame) -> DataFrame:
    """Split the text that follows a leading number into cell 0 of a new row below."""
    return cleaned.withColumn("cell_rows", flatten(numeric_suffix_pieces()))


def split_until_stable(cleaned: DataFrame) -> DataFrame:
    """Return the rows produced by applying ``split_numeric_suffix`` until it reaches a fixed point.

    The result is computed directly rather than by iterating. The k-th splittable cell of a row is split
    in iteration k, and each later iteration splits one leading number from the extracted text. ``n_rounds``
    is the number of iterations that would have changed the fragment.
    """
    return trace_split_rows(
        cleaned.select(*FRAGMENT_KEY, unpack(_fully_split_rows())),
        col("pieces"),
        "n_rounds",
    )


def trace_split_rows(cleaned: DataFrame, pieces: Column, *extra_cols: str) -> DataFrame:
    """Return each output row of a pass with the ``source_idx`` of its input row."""

    def add_source_idx(split_rows: Column, source_idx: Column) -> Column:
        return transform(
            split_rows, lambda row: record(source_idx=source_idx, cells=row)
        )

    rows = posexplode(flat_map(pieces, add_source_idx)).alias("row_idx", "row")
    return cleaned.select(*FRAGMENT_KEY, *extra_cols, rows).select(
        *FRAGMENT_KEY, "row_idx", "row.source_idx", *extra_cols, "row.cells"
    )


def blank_run_length(cleaned: DataFrame) -> DataFrame:
    """For each row, flag whether its first cell is blank and count the consecutive flagged rows directly above it."""

    def enumerate_run(run: Column) -> Column:
        return transform(
            run, lambda first_blank, i: record(first_blank=first_blank, blank_run=i)
        )

    # A run ends at its first non-blank row, so a row's index in the run equals the number of blanks above it.
    blank_runs = runs(
        transform("cell_rows", _starts_blank), lambda previous_blank, _: ~previous_blank
    )
    rows = posexplode(flat_map(blank_runs, enumerate_run)).alias("row_idx", "row")
    return cleaned.select(*FRAGMENT_KEY, rows).select(*FRAGMENT_KEY, "row_idx", "row.*")


@built_once
def blank_run_pieces(min_run: int) -> Column:
    """Return the output rows of ``split_titles_after_blank_run``, grouped by input row."""

    def split_grid(rows: Column) -> Column:
        def find_split(row: Column, i: Column) -> Column:
            follows_blank_run = i >= min_run
            for offset in range(1, min_run + 1):
                follows_blank_run &= _starts_blank(get(rows, i - offset))
            split = _numbered_title_split(get(row, 1), lit(1), shortest_title_ending)
            return when(follows_blank_run & ~_starts_blank(row), split)

        return zip_with(
            rows,
            transform(rows, find_split),
            lambda row, split: _split_row(row, split, column=1),
        )

    return bind("cell_rows", split_grid)


@built_once
def embedded_title_pieces() -> Column:
    """Return the output rows of ``split_embedded_titles``, grouped by input row."""
    return bind(
        "cell_rows",
        lambda rows: bind(
            known_titles(rows), lambda titles: _split_title_rows(rows, titles)
        ),
    )


@built_once
def pattern_title_pieces() -> Column:
    """Return the output rows of ``split_pattern_titles``, grouped by input row."""
    return bind(
        "cell_rows", lambda rows: _split_title_rows(rows, array().cast("array<string>"))
    )


@built_once
def numeric_suffix_pieces() -> Column:
    """Return the output rows of ``split_numeric_suffix``, grouped by input row."""

    def expand_row(row: Column) -> Column:
        split_rows = bind(
            first_result(row, _numeric_split),
            lambda split: _split_row(row, split, column=0),
        )
        return when(_row_text(row).rlike(_MAY_START_WITH_NUMBER), split_rows).otherwise(
            array(row)
        )

    return transform("cell_rows", expand_row)


def _split_title_rows(rows: Column, titles: Column) -> Column:
    """Split off each row's leftmost embedded title. No title row is added if the row above is already that title."""

    def find_cell_split(cell: Column, column: Column) -> Column:
        known = bind(
            find_title_suffix(cell, titles),
            lambda title: _title_split(cell, column, title),
        )
        numbered = when(
            cell.rlike(_MAY_END_IN_NUMERAL),
            _numbered_title_split(cell, column, longest_title_ending),
        )
        return coalesce(known, numbered)

    def find_row_split(row: Column) -> Column:
        def may_contain_title(text: Column) -> Column:
            return exists(titles, text.contains) | text.rlike(_MAY_END_IN_NUMERAL)

        return when(
            bind(_row_text(row), may_contain_title), first_result(row, find_cell_split)
        )

    def apply_splits(splits: Column) -> Column:
        def insert_title_rows(trimmed_rows: Column) -> Column:
            def expand_row(split: Column, i: Column) -> Column:
                row = get(trimmed_rows, i)
                is_new = split.isNotNull() & ~is_title_row(
                    get(trimmed_rows, i - 1), split["column"], split["moves"]
                )
                return when(
                    is_new,
                    array(_single_value_row(row, split["column"], split["moves"]), row),
                ).otherwise(array(row))

            return transform(splits, expand_row)

        trimmed = zip_with(
            rows,
            splits,
            lambda row, split: when(split.isNull(), row).otherwise(
                _row_after_split(row, split)
            ),
        )
        return bind(trimmed, insert_title_rows)

    return bind(transform(rows, find_row_split), apply_splits)


@built_once
def _fully_split_rows() -> Column:
    def split_leading_numbers(split: Column) -> Column:
        """Split the extracted text into its leading numbers, followed by the remainder."""
        pattern = rf"\G{_LEADING_NUMBER}"
        numbers = regexp_extract_all(split["moves"], lit(pattern), 1)
        return array_append(numbers, regexp_replace(split["moves"], pattern, ""))

    def fully_split_row(row: Column) -> Column:
        def build_result(cell_parts: Column) -> Column:
            trimmed_row = transform(
                row, lambda cell: regexp_replace(cell, _NUMBER_THEN_TEXT, "$1")
            )
            new_rows = transform(
                flatten(reverse(cell_parts)),
                lambda text: _single_value_row(row, lit(0), text),
            )
            n_iterations = array_max(
                transform(cell_parts, lambda parts, k: k + size(parts))
            )
            return record(
                piece=concat(array(trimmed_row), new_rows), repeats=n_iterations
            )

        cell_parts = transform(
            array_compact(transform(row, _numeric_split)), split_leading_numbers
        )
        unchanged = record(piece=array(row), repeats=0)
        return when(
            _row_text(row).rlike(_MAY_START_WITH_NUMBER), bind(cell_parts, build_result)
        ).otherwise(unchanged)

    def combine_results(row_results: Column) -> Column:
        n_iterations = coalesce(array_max(row_results["repeats"]), lit(0))
        return record(pieces=row_results["piece"], n_rounds=n_iterations)

    return bind(transform("cell_rows", fully_split_row), combine_results)


def _numeric_split(cell: Column, column: Column) -> Column:
    number, text = (regexp_extract(cell, _NUMBER_THEN_TEXT, group) for group in (1, 2))
    return when(
        cell.rlike(_NUMBER_THEN_TEXT), record(column=column, stays=number, moves=text)
    )


def _numbered_title_split(
    cell: Column, column: Column, find_suffix: Callable[[Column], Column]
) -> Column:
    return bind(
        normalize_space(cell),
        lambda text: bind(
            find_suffix(text), lambda title: _title_split(text, column, title)
        ),
    )


def _title_split(text: Column, column: Column, title: Column) -> Column:
    return when(
        title != "", record(column=column, stays=text_before(text, title), moves=title)
    )


def _split_row(row: Column, split: Column, column: int) -> Column:
    split_rows = array(
        _row_after_split(row, split),
        _single_value_row(row, lit(column), split["moves"]),
    )
    return when(split.isNull(), array(row)).otherwise(split_rows)


def _row_after_split(row: Column, split: Column) -> Column:
    return transform(
        row, lambda cell, i: when(i == split["column"], split["stays"]).otherwise(cell)
    )


def _single_value_row(template_row: Column, column: Column, text: Column) -> Column:
    """Build a row of the same length as ``template_row``, with ``text`` at ``column`` and nulls elsewhere."""
    return transform(template_row, lambda _, i: when(i == column, text))


def _starts_blank(row: Column) -> Column:
    return is_blank(get(row, 0))


def _row_text(row: Column) -> Column:
    return array_join(row, "\n")
