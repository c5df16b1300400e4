"""Reference cell parsing and classification, using exhaustive search."""

import re
from datetime import date
from decimal import Decimal
from string import ascii_letters


def blank(cell):
    return not cell or cell == " "


def values(row):
    return [cell for cell in row if not blank(cell)]


def at(row, position):
    return row[position] if 0 <= position < len(row) else None


def clean(cell):
    if cell is None:
        return None
    for artifact in ("\n_ _", "\n_"):
        cell = "".join(cell.split(artifact))
    return " ".join(cell.split("\n")).strip()


def normalize(cell):
    return " ".join(cell.split())


def normalize_row(row):
    return [(cell or "").strip().lower() for cell in row]


def number(cell):
    try:
        float(re.sub("[,()]", "", cell or "").strip())
    except ValueError:
        return False
    return True


def is_numbered_title(text):
    words, _, numeral = text.rpartition(" ")
    is_numeral = numeral.isdecimal() or (numeral != "" and set(numeral) <= set("IVX"))
    return (
        is_numeral
        and len(words) >= 2
        and words[0] != " "
        and set(words) <= set(ascii_letters + " ")
    )


def contains_numbered_title(text):
    boundaries = [
        i
        for i, character in enumerate(text)
        if not (character.isalnum() or character == "_")
    ]
    starts = [0, *(i + 1 for i in boundaries)]
    ends = [
        i
        for i in [*boundaries, len(text)]
        if text[i - 1 : i].isdecimal() or text[i - 1 : i] in ("I", "V", "X")
    ]
    return any(is_numbered_title(text[start:end]) for end in ends for start in starts)


def title_like(cell):
    text = normalize(cell or "")
    is_text_only = any(c in ascii_letters for c in text) and not any(
        c.isdecimal() for c in text
    )
    return len(text) >= 3 and (is_text_only or contains_numbered_title(text))


def title_suffix_splits(cell):
    """Return every split of a cell into a prefix and a numbered title, longest title first."""
    text = normalize(cell or "")
    return [
        (text[:i], text[i:]) for i in range(len(text)) if is_numbered_title(text[i:])
    ]


def split_known_title(cell, titles):
    """Return ``(prefix, title)`` for the longest of ``titles`` that ends the cell after whitespace, or ``None``."""
    splits = (
        (cell[:i].strip(), cell[i + 1 :])
        for i, character in enumerate(cell or "")
        if character.isspace()
    )
    return next((split for split in splits if split[1] in titles), None)


def number_then_text(cell):
    token, *rest = (cell or " _").split(None, 1)
    has_valid_chars = all(
        character.isdecimal() or character in ".,()-" for character in token
    )
    return (
        (token, rest[0])
        if rest and has_valid_chars and number(token) and any(map(str.isalpha, rest[0]))
        else None
    )


def amount(cell):
    body, sign = cell or "", 1
    if body[:1] == "(" and body[-1:] == ")":
        body, sign = body[1:-1], -1
    elif body[:1] in ("-", "\N{MINUS SIGN}"):
        body, sign = body[1:], -1
    if body[:1] in ("$", "£", "€"):
        body = body[1:].removeprefix(" ")
    integer_part, point, fraction = body.partition(".")
    first, *groups = integer_part.split(",")
    digits = "".join([first, *groups])
    valid_grouping = not groups or (
        1 <= len(first) <= 3 and all(len(group) == 3 for group in groups)
    )
    valid_length = 1 <= len(digits) <= 18 and (not point or 1 <= len(fraction) <= 4)
    if valid_grouping and valid_length and set(digits + fraction) <= set("0123456789"):
        return sign * Decimal(f"{digits}.{fraction}")
    return None


def iso_date(cell):
    try:
        return date.fromisoformat(cell).isoformat() == cell
    except ValueError:
        return False
