"""Column expressions for formatting and parsing CSV text.

Spark's CSV source requires one schema for the whole dataset, but here every file has its own header
and column count. Lines are therefore serialized from, and parsed into, arrays of fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    when,
)

_NEEDS_QUOTES = r'[,"\r\n]'

# Possessive quantifiers keep matching iterative, so long files cannot overflow the stack.
_FIELD = r'(?>"(?:[^"]++|"")*+"|(?:[^",\r\n]++|\r(?!\n))*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_NON_EMPTY_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'


def trailing_fields(fields: Column | str) -> Column:
    """Serialize fields to append to a line, each after a comma. Nulls become empty; quoting is minimal."""

    def quote_if_needed(field: Column) -> Column:
        quote = lit('"')
        quoted = concat(quote, replace(field, quote, lit('""')), quote)
        return when(field.rlike(_NEEDS_QUOTES), quoted).otherwise(field)

    return array_join(array_prepend(transform(fields, quote_if_needed), ""), ",", "")


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (U+FEFF)."""
    return regexp_replace(text, r"^\x{FEFF}", "")


def has_valid_quoting(text: Column) -> Column:
    """Check that every quote in a file opens a field, closes one or is escaped by doubling (RFC 4180)."""
    return text.rlike(rf"^{_RECORD}(?:\r?\n{_RECORD})*+\z")


def csv_records(text: Column) -> Column:
    """Split validly quoted CSV text into non-empty, unparsed records without line terminators."""
    return regexp_extract_all(text, lit(_NON_EMPTY_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first of the ``csv_records``, or ``''`` if there are none."""
    return regexp_extract(text, _NON_EMPTY_RECORD, 0)


def csv_fields(record: Column) -> Column:
    """Parse a record into unquoted, untrimmed fields. Empty fields become null."""

    def parse_field(field: Column) -> Column:
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unquoted)
            .otherwise(field)
        )

    fields = regexp_extract_all(
        concat(record, lit(",")), lit(r'((?:[^",]++|"[^"]*+")*+),'), 1
    )
    return transform(fields, parse_field)
