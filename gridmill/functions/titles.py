"""Detection of section titles, either standalone or as a suffix of other text.

A *numbered title* is a few ASCII words followed by a number or a Roman numeral, like ``Deck 5`` or
``Red Kite Pier IV``. Each regex attempts a sequence of words from only one start position, so
matching takes linear time even on notes with many thousands of characters.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    contains,
    get,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    size,
    substring,
    when,
)

from gridmill.functions.arrays import bind
from gridmill.functions.text import (
    SPACE_CHARACTERS,
    non_blank_cells,
    matches,
    normalize_space,
)

# Lowercase first-cell values that identify a total row.
TOTAL_WORDS = ("total", "subtotal")

NUMERAL = r"(?:\p{Nd}++|[IVX]++)"
_NUMBERED_TITLE = rf"[A-Za-z][A-Za-z ]+ {NUMERAL}"
_WORD_CHARACTER = r"\p{L}\p{N}_"

# Matches the prefix up to the first word boundary in a sequence of ASCII letters and spaces.
_FIRST_BOUNDARY = (
    rf"(?:^|[^{_WORD_CHARACTER} ] ?|[{_WORD_CHARACTER}&&[^A-Za-z]][A-Za-z]*+ )"
)


def has_numbered_title(normalized: Column) -> Column:
    """Check whether whitespace-normalized text contains a numbered title between word boundaries."""
    return matches(
        normalized, rf"{_FIRST_BOUNDARY}{_NUMBERED_TITLE}(?![{_WORD_CHARACTER}])"
    )


def is_title(cell: Column) -> Column:
    """Check whether a cell has at least three characters and contains a numbered title, or letters but no digits."""

    def is_title_text(text: Column) -> Column:
        return (length(text) >= 3) & (~text.rlike(r"\p{Nd}") | has_numbered_title(text))

    return matches(cell, "[A-Za-z]") & bind(normalize_space(cell), is_title_text)


def row_title(row: Column) -> Column:
    """Return the normalized title if it is the row's only non-blank cell, otherwise null."""

    def extract_title(values: Column) -> Column:
        value = get(values, 0)
        return when((size(values) == 1) & is_title(value), normalize_space(value))

    return bind(non_blank_cells(row), extract_title)


def is_total_row(row: Column) -> Column:
    """Check whether a row's first cell is a total or subtotal label."""
    return coalesce(lower(get(row, 0)).isin(*TOTAL_WORDS), lit(False))


def is_title_row(row: Column, position: Column, title: Column) -> Column:
    """Check whether a row has exactly ``title`` at ``position`` and is otherwise blank. False for a null row."""
    return get(row, position).eqNullSafe(title) & (size(non_blank_cells(row)) == 1)


def shortest_title_ending(normalized: Column) -> Column:
    """Return the shortest trailing numbered title preceded by a space, or ``''`` if there is none."""
    return regexp_extract(
        normalized, rf" ((?:[A-Za-z]{{2,}}+|[A-Za-z]++ [A-Za-z]) {NUMERAL})\z", 1
    )


def longest_title_ending(normalized: Column) -> Column:
    """Return the longest trailing numbered title, or ``''`` if there is none or it spans the whole text."""
    return regexp_extract(normalized, rf"[^A-Za-z ] ?({_NUMBERED_TITLE})\z", 1)


def ends_with_title(cell: Column, title: Column) -> Column:
    """Check whether a cleaned cell consists of some text followed by whitespace and exactly ``title``."""
    return cell.endswith(title) & follows_space(cell, length(title))


def follows_space(cell: Column, suffix_length: Column) -> Column:
    """Check whether whitespace immediately precedes the last ``suffix_length`` characters of a cell."""
    prefix_length = length(cell) - suffix_length
    return (prefix_length > 0) & contains(
        lit(SPACE_CHARACTERS), substring(cell, prefix_length, 1)
    )


def text_before(text: Column, suffix: Column) -> Column:
    """Return the trimmed part of ``text`` that precedes ``suffix``."""
    return btrim(left(text, length(text) - length(suffix)), lit(SPACE_CHARACTERS))
