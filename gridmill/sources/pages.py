"""Read a folder of PDFs as a table of pages, decoding only the pages a query needs.

The table is a lazy two-step plan. The first step opens each file and indexes the byte range of each page's content
without decompressing it. The index is repartitioned into short page ranges, and the second step reads and decodes
only those bytes. Both steps are deterministic expressions, so Catalyst pushes filters on ``doc_id`` below the first
and filters on ``page`` or ``n_pages`` below the second, including disjunctions and arithmetic. Listing and planning
stay on the executors, and a large file is decoded by many tasks without shuffling its bytes.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, inline, isnull, struct, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gridmill.filesystem import Folder
from gridmill.functions.arrays import unpack
from gridmill.sources.documents import document_status, is_pdf_name
from gridmill.sources.folder import file_listing, file_reader
from gridmill.sources.pdf import FORMAT_ERRORS, locate_pages, marks, page_content
from gridmill.workspace import repartition_by_keys

PAGES_PER_RANGE = 16

_PAGE_LOCATIONS_TYPE = (
    "array<struct<page: int, n_pages: int, page_height: double, start: bigint, length: bigint, deflated: boolean, "
    "decode_error: string>>"
)


def read_pages(
    spark: SparkSession, location: str, inventory: DataFrame | None = None
) -> DataFrame:
    """Return one row per page of a folder's PDFs: ``doc_id``, ``page``, ``n_pages``, ``page_height``, ``marks``.

    ``marks`` are the lines and words in drawing order. Pages are decoded independently: a page that fails has a
    ``decode_error`` instead of a height and marks. An unreadable file produces one such row with a null
    ``page``. See ``file_listing`` for ``inventory``. Files must not change while they are being read.
    """
    return load_pages(page_index(spark, location, inventory), location)


def page_index(
    spark: SparkSession, location: str, inventory: DataFrame | None = None
) -> DataFrame:
    """Index the byte range of each page in a folder's PDFs. Store the index to avoid rereading whole files."""
    locations_type = to_arrow_type(DataType.fromDDL(_PAGE_LOCATIONS_TYPE))

    def index_file(status: str, content: bytes) -> list[dict]:
        try:
            return (
                locate_pages(content) if status == "ok" else [{"decode_error": status}]
            )
        except FORMAT_ERRORS as exc:
            return [{"decode_error": f"undecodable: {exc}"}]

    @arrow_udf(_PAGE_LOCATIONS_TYPE)
    def locate(statuses: pa.Array, contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                index_file(status.as_py(), data.as_py())
                for status, data in zip(statuses, contents)
            ],
            locations_type,
        )

    listing = repartition_by_keys(
        file_listing(spark, location, inventory).where(is_pdf_name()), "doc_id"
    )
    files = listing.select(
        "doc_id", unpack(file_reader(Folder.at(spark, location))("doc_id"))
    )
    return files.select("doc_id", inline(locate(document_status(files), "file_bytes")))


def load_pages(index: DataFrame, location: str) -> DataFrame:
    """Decode the given ``page_index`` rows into the ``read_pages`` schema."""
    folder = Folder.at(index.sparkSession, location)
    result_type = pa.struct([("content", pa.string()), ("decode_error", pa.string())])

    def read_page(source: pa.NativeFile, entry: dict) -> tuple[str | None, str | None]:
        if entry["decode_error"] is not None:
            return None, entry["decode_error"]
        try:
            return (
                page_content(
                    source.read_at(entry["length"], entry["start"]), entry["deflated"]
                ),
                None,
            )
        except FORMAT_ERRORS as exc:
            return None, f"undecodable: {exc}"

    def read_page_range(doc_id: str, entries: list[dict]) -> list[tuple]:
        try:
            with folder.open_seekable(doc_id) as source:
                return [read_page(source, entry) for entry in entries]
        except OSError as exc:
            return [
                (None, entry["decode_error"] or f"unreadable: {exc}")
                for entry in entries
            ]

    @arrow_udf("content string, decode_error string")
    def load(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for (doc_id, _), entries in groupby(
                batch.to_pylist(), itemgetter("doc_id", "page_range")
            ):
                yield pa.array(read_page_range(doc_id, list(entries)), result_type)

    ranges = repartition_by_keys(
        index.withColumn("page_range", expr(f"page DIV {PAGES_PER_RANGE}")),
        "doc_id",
        "page_range",
    )
    index_entry = struct(
        "doc_id", "page_range", "start", "length", "deflated", "decode_error"
    )
    loaded = ranges.select(
        "doc_id", "page", "n_pages", "page_height", unpack(load(index_entry))
    )
    height = when(isnull("decode_error"), col("page_height")).alias("page_height")
    return loaded.select(
        "doc_id", "page", "n_pages", height, marks().alias("marks"), "decode_error"
    )
