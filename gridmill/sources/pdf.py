"""Decode machine-generated PDF reports into line segments and positioned words.

The reports are PDF 1.4 with a plain cross-reference table, a flat page tree, and one content stream
per page that draws lines and shows Courier text, one command per line. Python only splits a file
into pages; Spark then repartitions the pages and parses their commands, so a large
file does not create a straggler task. For other PDFs, see ``gridmill.sources.backends``.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    call_function,
    char,
    col,
    conv,
    lit,
    regexp_extract_all,
    split,
    substring,
    transform,
    translate,
    when,
)

from gridmill.functions.arrays import bind, flat_map, record
from gridmill.functions.page_specs import ALL_PAGES
from gridmill.functions.reuse import built_once
from gridmill.operators.fragments import explode_positions
from gridmill.schemas import PAGE_KEY
from gridmill.sources.documents import decode_files
from gridmill.workspace import repartition_by_keys

# Exceptions raised when reading a corrupt file or page.
FORMAT_ERRORS = (ValueError, OverflowError)

# The width of every Courier character, as a fraction of the font size.
_CHARACTER_WIDTH = 0.6

_NUMBER = r"[-+]?+(?=\.?[0-9])[0-9]*+\.?+[0-9]*+"
_POINT = f"{_NUMBER} {_NUMBER}"
_COMMAND = rf"{_POINT} m {_POINT} l S|BT /\w+ {_NUMBER} Tf {_POINT} Td \(.*\) Tj ET"
_CONTENT = re.compile(rf"(?:(?:{_COMMAND})?\r?\n)*+")
_OBJECT = re.compile(
    r"(?P<number>\d+) \d+ obj(?P<entries>.*?)(?:stream\r?\n|endobj)", re.DOTALL
)

# Maps Latin-1 characters to Windows-1252 over the range where the encodings differ.
_WINDOWS_1252 = {
    chr(code): bytes([code]).decode("cp1252", "ignore") or chr(code)
    for code in range(0x80, 0xA0)
}


def unpack_pages(
    files: DataFrame, ranges: Sequence[tuple[int, int]] = (ALL_PAGES,)
) -> DataFrame:
    """Return one row per page in ``ranges`` with its ``page_height`` and ``content``.

    Other pages are not decompressed, so corruption in them is ignored. See ``decode_files`` for error handling.
    """
    return decode_files(
        files,
        partial(_iter_pages, ranges=ranges),
        "page int, page_height double, content string",
    )


def with_marks(pages: DataFrame) -> DataFrame:
    """Replace each page's ``content`` with ``marks``: its lines (``word`` is null) and words in drawing order."""
    return (
        repartition_by_keys(pages, *PAGE_KEY)
        .withColumn("marks", marks())
        .drop("content")
    )


def decode_pages(pages: DataFrame) -> DataFrame:
    """Decode ``unpack_pages`` output into one row per line or word, numbered per page in drawing order."""
    marks = explode_positions(
        with_marks(pages), "marks", "position", "mark", *PAGE_KEY, "page_height"
    )
    return marks.selectExpr(
        *PAGE_KEY, "position + 1 AS item_no", "page_height", "mark.*"
    )


@built_once
def marks() -> Column:
    """Parse a page's ``content`` into lines and words, using ``page_height`` to flip the y-axis."""

    def parse_command(command: Column) -> Column:
        return bind(
            split(command, " ", 8),
            lambda tokens: when(tokens[0] == "BT", _words(tokens)).otherwise(
                _parse_line(tokens)
            ),
        )

    commands = regexp_extract_all("content", lit(r"[^\r\n][^\n]*(?<!\r)"), 0)
    return flat_map(commands, parse_command)


def _parse_line(tokens: Column) -> Column:
    """Parse an ``x y m x y l S`` command into a line segment."""
    x0, y0, x1, y1 = (tokens[i].cast("double") for i in (0, 1, 3, 4))
    return array(
        record(
            x0=x0, y0=_flip_y(y0), x1=x1, y1=_flip_y(y1), word=lit(None).cast("string")
        )
    )


def _words(tokens: Column) -> Column:
    """Parse a ``BT /F1 size Tf x y Td (string) Tj ET`` command into words with bounding boxes."""

    def position_words(shown: Column) -> Column:
        def build_word_box(word: Column, i: Column) -> Column:
            end = F.length(
                call_function("substring_index", shown["text"], lit(" "), i + 1)
            )
            x0, x1 = (
                shown["x"] + shown["size"] * _CHARACTER_WIDTH * offset
                for offset in (end - F.length(word), end)
            )
            return when(
                word != "",
                record(
                    x0=x0,
                    y0=shown["y"] - shown["size"],
                    x1=x1,
                    y1=shown["y"],
                    word=word,
                ),
            )

        return array_compact(transform(split(shown["text"], " "), build_word_box))

    size, x, y = (tokens[i].cast("double") for i in (2, 4, 5))
    escaped_text = substring(tokens[7], 2, F.length(tokens[7]) - len("() Tj ET"))
    return bind(
        record(size=size, x=x, y=_flip_y(y), text=bind(escaped_text, _unescape_text)),
        position_words,
    )


def _flip_y(y: Column) -> Column:
    return col("page_height") - y


def _unescape_text(shown: Column) -> Column:
    """Resolve backslash escapes in a PDF string and decode it as Windows-1252."""

    def unescape_token(token: Column) -> Column:
        escape = substring(token, 2, 3)
        return (
            when(~token.startswith("\\"), token)
            .when(escape.rlike("^[0-7]"), char(conv(escape, 8, 10).cast("int")))
            .otherwise(translate(escape, "nrtbf", "\n\r\t\b\f"))
        )

    tokens = regexp_extract_all(shown, lit(r"(?s)\\[0-7]{1,3}|\\.|[^\\]+"), 0)
    latin_1 = array_join(transform(tokens, unescape_token), "")
    transcoded = translate(
        latin_1, "".join(_WINDOWS_1252), "".join(_WINDOWS_1252.values())
    )
    return when(shown.rlike(r"[\\\x80-\x9f]"), transcoded).otherwise(shown)


def _iter_pages(data: bytes, ranges: Sequence[tuple[int, int]]) -> Iterator[dict]:
    for location in locate_pages(data):
        if any(first <= location["page"] <= last for first, last in ranges):
            try:
                if "decode_error" in location:
                    raise ValueError(location["decode_error"])
                body = data[location["start"] : location["start"] + location["length"]]
                yield location | {"content": page_content(body, location["deflated"])}
            except FORMAT_ERRORS as exc:
                raise ValueError(f"page {location['page']} has {exc}") from None


def page_content(body: bytes, deflated: bool) -> str:
    """Return the commands in a page's content stream. Raise ``ValueError`` if it is corrupt or unsupported."""
    try:
        content = (zlib.decompress(body) if deflated else body).decode("latin-1")
    except zlib.error as exc:
        raise ValueError(f"a garbled stream ({exc})") from None
    if not _CONTENT.fullmatch(content + "\n"):
        raise ValueError("an unknown command")
    return content


def locate_pages(data: bytes) -> list[dict]:
    """Return each ``page`` of a file with its height and content byte range, or with a ``decode_error``.

    Raises if the page tree cannot be read.
    """
    text = data.decode("latin-1")
    xref_offset = int(
        _search_or_raise(
            r"startxref\s+(\d+)",
            text[text.rfind("startxref") :],
            "cross-reference table",
        )
    )
    xref_table, _, trailer = text[xref_offset:].partition("trailer")
    offsets = {
        int(first) + i: int(offset)
        for first, entries in re.findall(
            r"(?m)^(\d+) \d+\s+((?:\d{10} \d{5} [nf]\s+)+)", xref_table
        )
        for i, offset in enumerate(entries.split()[::3])
    }

    def get_object(number: str) -> re.Match:
        match = _OBJECT.match(text, offsets.get(int(number), len(text)))
        if not match or match["number"] != number:
            raise ValueError(f"no object {number}")
        return match

    def resolve_reference(entries: str, key: str) -> re.Match:
        return get_object(_search_or_raise(rf"/{key}\s+(\d+) \d+ R", entries, key))

    def locate_page(page_ref: str) -> dict:
        try:
            page = get_object(page_ref)["entries"]
            _, bottom, _, top = map(
                float,
                _search_or_raise(r"/MediaBox\s*\[([^]]*)]", page, "MediaBox").split(),
            )
            stream = resolve_reference(page, "Contents")
            length = min(
                int(_search_or_raise(r"/Length\s+(\d+)", stream["entries"], "Length")),
                len(data) - stream.end(),
            )
        except FORMAT_ERRORS as exc:
            return {"decode_error": str(exc)}
        deflated = "/FlateDecode" in stream["entries"]
        return {
            "page_height": top - bottom,
            "start": stream.end(),
            "length": length,
            "deflated": deflated,
        }

    page_tree = resolve_reference(
        resolve_reference(trailer, "Root")["entries"], "Pages"
    )["entries"]
    page_refs = re.findall(
        r"(\d+) \d+ R", _search_or_raise(r"/Kids\s*\[([^]]*)]", page_tree, "page list")
    )
    return [
        {"page": number, "n_pages": len(page_refs), **locate_page(ref)}
        for number, ref in enumerate(page_refs, 1)
    ]


def _search_or_raise(pattern: str, text: str, description: str) -> str:
    match = re.search(pattern, text)
    if not match:
        raise ValueError(f"no {description}")
    return match[1]
