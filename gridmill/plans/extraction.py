"""Extract raw tables from PDF files with a configurable decoder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from gridmill.functions.page_specs import ALL_PAGES, page_ranges
from gridmill.layout.header_paths import detect_table_headers_outer
from gridmill.layout.tables import STRATEGIES, detect_tables_outer, geometry_from_marks
from gridmill.operators.fragments import as_raw_tables
from gridmill.options import DetectionSettings
from gridmill.sources.backends import BACKENDS, Backend, Settings, run_backend
from gridmill.sources.pdf import unpack_pages, with_marks

Decoder = str | Backend

HEADER_PATHS = "header_paths"
DECODERS = (*STRATEGIES, HEADER_PATHS, *BACKENDS)


def extract_tables(
    files: DataFrame,
    decoder: Decoder = "lines",
    settings: DetectionSettings | Settings | None = None,
    pages: str | None = None,
) -> DataFrame:
    """Extract each PDF's tables in the ``raw_tables`` schema; an unreadable file produces one ``decode_error`` row.

    Args:
        files: DataFrame with ``doc_id`` and ``file_bytes``. Files without a PDF file name are ignored.
        decoder: one of the built-in ``STRATEGIES``, the name of one of the third-party ``BACKENDS``, or a backend
            function. ``header_paths`` is like ``lines``, but converts the rows of each header to ``decoder_labels``.
        settings: ``DetectionSettings``, or keyword arguments passed to the decoder unchanged.
        pages: a page spec such as ``1, 3-4``; all pages by default.
    """
    return extraction_outcomes(files, decoder, settings, pages).filter(
        is_table_or_error()
    )


def extraction_outcomes(
    files: DataFrame,
    decoder: Decoder,
    settings: DetectionSettings | Settings | None,
    pages: str | None,
) -> DataFrame:
    """Return the ``extract_tables`` rows plus empty placeholders where no table was found, so every PDF has a row."""
    decoder_kwargs = (
        settings.as_keywords()
        if isinstance(settings, DetectionSettings)
        else dict(settings or {})
    )
    ranges = parse_page_ranges(files.sparkSession, pages)
    if callable(decoder) or decoder in BACKENDS:
        return as_raw_tables(
            run_backend(files, BACKENDS.get(decoder, decoder), decoder_kwargs, ranges)
        )
    if decoder not in DECODERS:
        raise ValueError(
            f"decoder must be one of {DECODERS} or a function, not {decoder!r}"
        )

    geometry = geometry_from_marks(with_marks(unpack_pages(files, ranges)))
    if decoder == HEADER_PATHS:
        labeled_tables = detect_table_headers_outer(
            geometry, DetectionSettings(**decoder_kwargs)
        )
        return as_raw_tables(
            labeled_tables.withColumnsRenamed(
                {"labels": "decoder_labels", "records": "cell_rows"}
            )
        )
    return as_raw_tables(
        detect_tables_outer(geometry, DetectionSettings(**decoder_kwargs), decoder)
    )


def is_table_or_error() -> Column:
    """Check whether an ``extraction_outcomes`` row has a table or a decode error."""
    return expr("table_no IS NOT NULL OR decode_error IS NOT NULL")


def unreadable_files(decoded: DataFrame) -> DataFrame:
    """Return the files that could not be decoded, with the ``reason``."""
    return decoded.filter("decode_error IS NOT NULL").selectExpr(
        "doc_id", "decode_error AS reason"
    )


def parse_page_ranges(spark: SparkSession, pages: str | None) -> list[tuple[int, int]]:
    """Parse a page spec into inclusive ranges. Raises ``ValueError`` if it is invalid."""
    if pages is None:
        return [ALL_PAGES]
    ranges = spark.sql("VALUES (0)").select(page_ranges(lit(pages))).first()[0]
    if ranges is None:
        raise ValueError(f"{pages!r} is not a page spec such as 'all' or '1, 3-4'")
    return [tuple(page_range) for page_range in ranges]
