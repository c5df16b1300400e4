"""Column functions for cleaning and comparing cell text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    contains,
    lit,
    regexp_replace,
    replace,
    substring,
    trim,
    when,
)

# Whitespace covers U+0009 to U+000D, U+001C to U+001F, U+0085 and Unicode category Z, whose highest
# code point is U+3000. Spark's built-in ``trim`` and ``\s`` match fewer characters.
SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Underline and line break artifacts that decoders leave in cells, paired with their replacements.
LINE_BREAK_REPLACEMENTS = (("\n_ _", ""), ("\n_", ""), ("\n", " "))

# The non-null values that count as an empty cell.
BLANK_VALUES = ("", " ")


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return when(_is_already_trimmed(text), text).otherwise(_trim(text))


def clean_cell(cell: Column) -> Column:
    """Remove line breaks, underline artifacts and surrounding whitespace. Nulls are preserved."""
    single_line = cell
    for artifact, replacement in LINE_BREAK_REPLACEMENTS:
        single_line = replace(single_line, lit(artifact), lit(replacement))
    return when(cell.contains("\n"), _trim(single_line)).otherwise(strip(cell))


def is_blank(cell: Column) -> Column:
    """Check whether a cell is null, empty or exactly one space."""
    return cell.isNull() | cell.isin(*BLANK_VALUES)


def non_blank_cells(row: Column | str) -> Column:
    """Return the non-blank cells of a row."""
    return F.filter(row, lambda cell: ~cell.isin(*BLANK_VALUES))


def blank_to_null(cell: Column) -> Column:
    """Replace a blank cell with null."""
    return when(~cell.isin(*BLANK_VALUES), cell)


def normalize_space(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, f"{SPACE}+", " "))


def matches(text: Column, pattern: str) -> Column:
    """Like ``rlike``, but return false for null input."""
    return coalesce(text.rlike(pattern), lit(False))


def _trim(text: Column) -> Column:
    return btrim(text, lit(SPACE_CHARACTERS))


def _is_already_trimmed(text: Column) -> Column:
    """Conservatively check that text needs no trimming. This is much cheaper than trimming it."""
    return text.between("!", "~") & ~contains(
        lit(SPACE_CHARACTERS), substring(text, -1, 1)
    )
