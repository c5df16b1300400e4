"""Third-party table decoders, for PDFs that the built-in decoder cannot read.

A backend is any function ``(file_bytes, settings, wanted) -> tables``: ``settings`` are passed through to
the library, the ``wanted(page)`` predicate selects the pages to read, and tables are returned in page order.
The libraries are optional dependencies and must be installed on the executors.
"""

import io
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from gridmill.schemas import BBOX_FIELDS, RAW_TABLE_COLUMNS
from gridmill.sources.documents import decode_files

Settings = Mapping[str, Any]
PageFilter = Callable[[int], bool]


class DecodedTable(NamedTuple):
    """A table extracted by a backend. ``bbox`` is x0, y0, x1, y1 with y increasing downward."""

    page: int | None
    rows: Sequence[Sequence[str | None]]
    bbox: Sequence[float] | None = None
    page_height: float | None = None
    labels: Sequence[str | None] | None = None


Backend = Callable[[bytes, Settings, PageFilter], Iterable[DecodedTable]]


def pymupdf_tables(
    file_bytes: bytes, settings: Settings, wanted: PageFilter
) -> Iterator[DecodedTable]:
    """Extract tables with PyMuPDF's ``find_tables``, including the header labels it detects."""
    import pymupdf

    with pymupdf.open(stream=file_bytes, filetype="pdf") as document:
        for page_number, page in enumerate(document, 1):
            for table in (
                page.find_tables(**settings).tables if wanted(page_number) else ()
            ):
                yield DecodedTable(
                    page_number,
                    table.extract(),
                    table.bbox,
                    page.rect.height,
                    table.header.names,
                )


def pdfplumber_tables(
    file_bytes: bytes, settings: Settings, wanted: PageFilter
) -> Iterator[DecodedTable]:
    """Extract tables with pdfplumber's ``find_tables``."""
    import pdfplumber

    with pdfplumber.open(io.BytesIO(file_bytes)) as document:
        for page in document.pages:
            for table in (
                page.find_tables(dict(settings)) if wanted(page.page_number) else ()
            ):
                yield DecodedTable(
                    page.page_number, table.extract(), table.bbox, page.height
                )


def tabula_tables(
    file_bytes: bytes, settings: Settings, wanted: PageFilter
) -> Iterator[DecodedTable]:
    """Extract tables with tabula-py. It does not report page height, and some versions omit the page number."""
    import tabula

    for table in tabula.read_pdf(
        io.BytesIO(file_bytes), output_format="json", **{"pages": "all", **settings}
    ):
        page = table.get("page_number")
        if page is None or wanted(page):
            bbox = (
                table["left"],
                table["top"],
                table["left"] + table["width"],
                table["top"] + table["height"],
            )
            yield DecodedTable(
                page, [[cell["text"] for cell in row] for row in table["data"]], bbox
            )


BACKENDS: dict[str, Backend] = {
    "pymupdf": pymupdf_tables,
    "pdfplumber": pdfplumber_tables,
    "tabula": tabula_tables,
}


def run_backend(
    files: DataFrame,
    backend: Backend,
    settings: Settings,
    page_ranges: Sequence[tuple[int, int]],
) -> DataFrame:
    """Return one row per extracted table, numbered from 1 per page. See ``decode_files`` for files that yield none."""

    def is_page_selected(page: int) -> bool:
        return any(first <= page <= last for first, last in page_ranges)

    def decode(file_bytes: bytes) -> Iterator[dict]:
        tables_per_page = Counter()
        for table in backend(file_bytes, settings, is_page_selected):
            tables_per_page[table.page] += 1
            yield {
                "page": table.page,
                "table_no": tables_per_page[table.page],
                "bbox": dict(zip(BBOX_FIELDS, table.bbox)) if table.bbox else None,
                "page_height": table.page_height,
                "decoder_labels": table.labels,
                "cell_rows": table.rows,
            }

    column_names = (
        "page",
        "table_no",
        "bbox",
        "page_height",
        "decoder_labels",
        "cell_rows",
    )
    return decode_files(
        files,
        decode,
        ", ".join(f"{name} {RAW_TABLE_COLUMNS[name]}" for name in column_names),
    )
