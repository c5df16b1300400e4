"""Validate PDF files and decode them with per-file error handling."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    contains,
    length,
    lit,
    sha2,
    startswith,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def is_pdf_name() -> Column:
    """Return whether ``doc_id`` ends in ``.pdf`` (case-insensitive)."""
    return col("doc_id").rlike(r"(?i)\.pdf\z")


def document_status(files: DataFrame) -> Column:
    """Return ``ok`` or the first failed check: ignored, a ``read_error``, empty, not_pdf, truncated, encrypted."""
    content = col("file_bytes")
    read_error = col("read_error") if "read_error" in files.columns else lit(None)
    return (
        when(~is_pdf_name(), "ignored")
        .when(read_error.isNotNull(), read_error)
        .when(content.isNull() | (length(content) == 0), "empty")
        .when(~startswith(content, lit(b"%PDF-")), "not_pdf")
        .when(~contains(substring(content, -1024, 1024), lit(b"%%EOF")), "truncated")
        .when(contains(content, lit(b"/Encrypt")), "encrypted")
        .otherwise("ok")
    )


def scan_documents(files: DataFrame) -> DataFrame:
    """Return the size, SHA-256 and status of each file from a table or ``read_folder``."""
    return files.select(
        "doc_id",
        length("file_bytes").cast("bigint").alias("size_bytes"),
        sha2("file_bytes", 256).alias("sha256"),
        document_status(files).alias("status"),
    )


def decode_files(
    files: DataFrame, decode: Callable[[bytes], Iterable[dict]], columns_ddl: str
) -> DataFrame:
    """Run ``decode`` on the executors for every file with a ``.pdf`` extension.

    ``decode`` yields rows matching ``columns_ddl``. The result adds ``doc_id`` and ``decode_error``.
    A file that fails validation, or for which ``decode`` raises at any point, produces one row with only these two
    columns set. If ``decode`` yields nothing, the file produces one row with only ``doc_id`` set.
    """
    schema = StructType.fromDDL(f"doc_id string, {columns_ddl}, decode_error string")
    arrow_schema = to_arrow_schema(schema)

    def decode_file(
        doc_id: str, file_bytes: bytes | None, error: str | None
    ) -> pa.RecordBatch:
        if error is None:
            try:
                rows = list(decode(file_bytes)) or [{}]
                return pa.RecordBatch.from_pylist(
                    [{"doc_id": doc_id, **row} for row in rows], arrow_schema
                )
            except (ImportError, MemoryError):
                # These indicate a problem with the executor, not the file.
                raise
            except Exception as exc:
                error = f"undecodable: {exc}"
        return pa.RecordBatch.from_pylist(
            [{"doc_id": doc_id, "decode_error": error}], arrow_schema
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (decode_file(**file) for file in batch.to_pylist())

    return _prevalidate_pdfs(files).mapInArrow(decode_batches, schema)


def _prevalidate_pdfs(files: DataFrame) -> DataFrame:
    """Return the files with a ``.pdf`` extension, each with its validation ``error``, if any."""
    validated = files.where(is_pdf_name()).select(
        "doc_id", "file_bytes", document_status(files).alias("status")
    )
    return validated.selectExpr(
        "doc_id",
        "if(status = 'ok', file_bytes, NULL) AS file_bytes",
        "nullif(status, 'ok') AS error",
    )
