"""Detect numbers, amounts and dates in cell text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, translate, when

from gridmill.functions.text import SPACE, matches

AMOUNT_TYPE = "decimal(22,4)"

_DIGITS = r"\p{Nd}++(?:_\p{Nd}++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
_NUMBER = rf"^{SPACE}*+[+-]?(?:{_DECIMAL}|(?i:infinity|inf|nan)){SPACE}*+\z"

# A number accepted by ``is_number``, restricted to digits, decimal points, commas, parentheses and hyphens.
NUMBER_TOKEN = r"[,()]*+-?+(?=[,().]*+\p{Nd})[\p{Nd},()]*+\.?+[\p{Nd},()]*+"

_MAGNITUDE = (
    r"(?:[$£€] ?)?(?:[0-9]{1,3}(?:,[0-9]{3}){1,5}|[0-9]{1,18})(?:\.[0-9]{1,4})?"
)
_AMOUNT = rf"^(?:[-−]?{_MAGNITUDE}|\({_MAGNITUDE}\))\z"


def is_number(cell: Column) -> Column:
    """Check whether a cell is a floating-point literal after removing commas and parentheses.

    This is the lenient check used by repair: ``(42)``, ``1.234,56``, ``1_000`` and ``nan`` pass,
    ``$5`` and ``5%`` do not. Use ``parse_amount`` to get values.
    """
    return matches(translate(cell, ",()", ""), _NUMBER)


def is_amount(cell: Column) -> Column:
    """Check whether the entire cell is an unambiguous amount such as ``$1,200.50``, ``-3`` or ``(7.25)``."""
    return matches(cell, _AMOUNT)


def amount_value(amount: Column) -> Column:
    """Cast an already validated amount to an exact decimal. Parentheses or a minus sign make it negative."""
    return translate(amount, "(−),$£€ ", "--").try_cast(AMOUNT_TYPE)


def parse_amount(cell: Column) -> Column:
    """Parse a cell as an exact decimal, returning null if it is not an amount."""
    return when(is_amount(cell), amount_value(cell))


def sum_amounts(amount: Column) -> Column:
    """Sum amounts exactly as ``decimal(38,4)``, which does not overflow at any realistic row count."""
    return F.sum(amount.cast("decimal(38,4)"))


def is_iso_date(cell: Column) -> Column:
    """Check whether a cell is a valid calendar date in YYYY-MM-DD format."""
    has_iso_format = octet_length(cell).eqNullSafe(10) & cell.rlike(
        r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    )
    return has_iso_format & cell.try_cast("date").isNotNull()
