"""Write web pages as byte-for-byte deterministic WARC 1.1 archives (ISO 28500), and read them back.

Pages are range-partitioned and sorted into shards. Each task writes its shard as one gzip member per record and
rolls over to a new file whenever the compressed size would exceed the limit. Files are written under temporary names
and then moved, and writing the manifest commits the archive. Task retries are idempotent, and readers open only the
files listed in the manifest.
"""

import io
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from hashlib import sha1, sha256
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridmill.filesystem import Folder
from gridmill.llm.ordering import range_sort, compute_shard_bounds
from gridmill.llm.skew import compute_group_stats, join_skewed_groups
from gridmill.llm.words import CHUNK_BYTES
from gridmill.workspace import materialize, repartition_by_keys, write_table

MANIFEST_SCHEMA = "file string, n_records long, size_bytes long, sha256 string, first_page_id long, last_page_id long"
RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary, file string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "urn:gridmill:no-url"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_HEADER_BYTES = 512
_GZIP_WBITS = 31
# Pages compress by 2-4x, so a shard of this many times the maximum file size fills a few files.
_FULL_SHARD = 16


def write_warc(
    pages: DataFrame,
    location: str,
    *,
    captured_at: datetime = datetime.fromtimestamp(0, UTC),
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 1_000_000_000,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in id order and return the manifest (``MANIFEST_SCHEMA``).

    The payload is the UTF-8 encoded html. Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest
    ``page_id`` gets a response record and the others get revisit records that refer to it. A file exceeds
    ``max_file_bytes`` only if a single record does. Each task writes ``shard_bytes`` of a small input, or enough of a
    large input to fill a few files. ``location`` must not already contain an archive.

    Null html is treated as empty. Invalid URL characters are percent-encoded, and a null URL is read back as null.
    Duplicate rows each get their own record, rows with a null ``page_id`` are dropped, and an empty input produces an
    empty manifest.
    """
    folder = Folder.at(pages.sparkSession, location)
    if folder.exists("manifest"):
        raise FileExistsError(f"{location} already holds an archive")
    rows = pages.where(col("page_id").isNotNull()).select(
        col("page_id").cast("long"),
        coalesce(make_valid_utf8("url"), lit(_NO_URL)).alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    index = materialize(
        rows.selectExpr(
            "page_id",
            "url",
            "length(payload) AS size",
            "unhex(sha1(payload)) AS digest",
        )
    )

    # Union in each revisit reference as a row that sorts just before its page, so payloads are shuffled only once.
    revisit_refs = _find_duplicate_payloads(
        index.where(col("size") >= min_revisit_bytes)
    )
    sizes = index.select("page_id", col("size") + _HEADER_BYTES)
    bounds = compute_shard_bounds(
        sizes, shard_bytes, grow_to=_FULL_SHARD * max_file_bytes
    )
    sorted_rows = range_sort(
        rows.unionByName(revisit_refs, allowMissingColumns=True),
        bounds,
        "page_id",
        "url",
        "payload",
    )

    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    with folder.drafts() as staging:

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            writer = _RollingFiles(
                _iter_page_records(batches, date, min_revisit_bytes),
                date,
                max_file_bytes,
            )
            while writer.waiting:
                yield pa.RecordBatch.from_pylist([writer.write_next(folder, staging)])

        return write_table(
            sorted_rows.mapInArrow(write_shard, MANIFEST_SCHEMA), f"{location}/manifest"
        )


def read_warc(
    spark: SparkSession, location: str, *, with_payloads: bool = True
) -> DataFrame:
    """Read the page records (``RECORDS_SCHEMA``) of a ``write_warc`` archive. Revisits have a null ``payload``.

    Files are streamed. The job fails on a digest mismatch or if a file's record count differs from the manifest.
    """
    folder = Folder.at(spark, location)
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_file(file: str, n_records: int) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        with folder.open(file, "gzip") as source:
            for page in _parse_page_records(io.BufferedReader(source), file):
                buffer.append(page if with_payloads else page | {"payload": None})
                buffered_bytes, n_records = (
                    buffered_bytes + page["payload_bytes"] + _HEADER_BYTES,
                    n_records - 1,
                )
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        if n_records:
            raise ValueError(
                f"{file} does not hold the number of records that the manifest lists"
            )
        yield pa.RecordBatch.from_pylist(buffer, schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            chunk
            for batch in batches
            for entry in batch.to_pylist()
            for chunk in read_file(**entry)
        )

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{location}/manifest")
    return repartition_by_keys(manifest.select("file", "n_records"), "file").mapInArrow(
        read_files, RECORDS_SCHEMA
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Reconstruct ``page_id``, ``url`` and ``html`` from ``read_warc`` records, resolving revisits."""
    records = materialize(records)
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "url", "payload_digest"
    )
    responses = records.where("record_type = 'response'")
    payloads = responses.select("payload_digest", "payload")
    payloads = compute_group_stats(revisits, "payload_digest").join(
        payloads, "payload_digest"
    )
    columns = ("page_id", "url", "string(payload) AS html")
    resolved = join_skewed_groups(revisits, payloads, "payload_digest", "page_id")
    return responses.selectExpr(*columns).union(resolved.selectExpr(*columns))


def _find_duplicate_payloads(index: DataFrame) -> DataFrame:
    """Map each duplicate page to its ``original``: the id and URL of the lowest-id page with the same payload."""
    groups = compute_group_stats(
        index, "digest", F.min(struct("page_id", "url")).alias("original")
    )
    duplicates = join_skewed_groups(
        index.select("page_id", "digest"), groups, "digest", "page_id", min_size=2
    )
    return duplicates.where("page_id != original.page_id").select(
        "page_id", "digest", "original"
    )


class _Record(NamedTuple):
    shard: int
    page_id: int
    member: bytes


def _iter_page_records(
    batches: Iterator[pa.RecordBatch], date: str, min_revisit_bytes: int
) -> Iterator[_Record]:
    page_id, originals = None, {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["page_id"] != page_id:
            page_id, originals = row["page_id"], {}
        if row["original"]:
            originals[row["digest"]] = row["original"]
            continue

        payload = row["payload"]
        digest = sha1(row["payload"]).digest()
        original = originals.get(digest)
        headers = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": _make_record_id(
                page_id, digest.hex(), *([row["url"]] if original else [])
            ),
            "WARC-Date": date,
            "WARC-Target-URI": quote(row["url"], _URL_PUNCTUATION),
            "WARC-Payload-Digest": _format_digest(digest),
            "Page-ID": page_id,
            "Content-Type": "application/http;msgtype=response",
        }
        if original:
            headers |= {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _make_record_id(original["page_id"], digest.hex()),
                "WARC-Refers-To-Target-URI": quote(original["url"], _URL_PUNCTUATION),
                "WARC-Refers-To-Date": date,
                "Refers-To-Page-ID": original["page_id"],
            }
        elif len(payload) >= min_revisit_bytes:
            originals[digest] = {"page_id": page_id, "url": row["url"]}
        http_headers = (
            b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
            % len(payload)
        )
        yield _Record(
            row["shard"],
            page_id,
            _build_gzip_member(
                headers, http_headers if original else http_headers + payload
            ),
        )


class _RollingFiles:
    """Rolling writer that splits a shard's records across numbered files; ``waiting`` is the next record, if any."""

    def __init__(self, records: Iterator[_Record], date: str, max_bytes: int):
        self._records = records
        self._date = date
        self._max_bytes = max_bytes
        self._files = 0
        self.waiting = next(records, None)

    def write_next(self, folder: Folder, staging: Folder) -> dict:
        """Write the next file and return its manifest entry."""
        name = f"pages-{self.waiting.shard:05d}-{self._files:05d}.warc.gz"
        first_id = last_id = self.waiting.page_id
        checksum, n_records = sha256(), 0

        def iter_members() -> Iterator[bytes]:
            nonlocal last_id, n_records
            headers = {
                "WARC-Type": "warcinfo",
                "WARC-Record-ID": _make_record_id(name, first_id),
                "WARC-Date": self._date,
            }
            headers |= {
                "WARC-Filename": name,
                "Content-Type": "application/warc-fields",
            }
            member, size = (
                _build_gzip_member(
                    headers, b"software: gridmill\r\nformat: WARC File Format 1.1\r\n"
                ),
                0,
            )
            while True:
                yield member
                checksum.update(member)
                size += len(member)
                if (
                    not self.waiting
                    or n_records
                    and size + len(self.waiting.member) > self._max_bytes
                ):
                    return
                (_, last_id, member), self.waiting = self.waiting, next(
                    self._records, None
                )
                n_records += 1

        size_bytes = folder.write(name, iter_members(), staging)
        self._files += 1
        return {
            "file": name,
            "n_records": n_records,
            "size_bytes": size_bytes,
            "sha256": checksum.hexdigest(),
            "first_page_id": first_id,
            "last_page_id": last_id,
        }


def _make_record_id(*identity) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, '/'.join(map(str, identity)))}>"


def _format_digest(digest: bytes) -> str:
    return f"sha1:{b32encode(digest).decode()}"


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a single gzip member with no timestamp."""
    headers = {
        **headers,
        "WARC-Block-Digest": _format_digest(sha1(block).digest()),
        "Content-Length": len(block),
    }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block),
        wbits=_GZIP_WBITS,
    )


def _parse_page_records(source: BinaryIO, file: str) -> Iterator[dict]:
    while version := source.readline():
        headers = {}
        while line := source.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = source.read(int(headers.get("Content-Length", 0)))
        has_valid_framing = (
            version.startswith(b"WARC/") and source.read(4) == b"\r\n\r\n"
        )
        if not has_valid_framing or headers.get("WARC-Block-Digest") != _format_digest(
            sha1(block).digest()
        ):
            raise ValueError(f"{file} holds a damaged record")
        if headers["WARC-Type"] == "warcinfo":
            continue

        http_headers, _, payload = block.partition(b"\r\n\r\n")
        is_response = headers["WARC-Type"] == "response"
        if is_response and headers["WARC-Payload-Digest"] != _format_digest(
            sha1(payload).digest()
        ):
            raise ValueError(f"{file} holds a payload that does not match its digest")
        yield {
            "page_id": int(headers["Page-ID"]),
            "url": (
                None
                if headers["WARC-Target-URI"] == _NO_URL
                else headers["WARC-Target-URI"]
            ),
            "record_type": headers["WARC-Type"],
            "refers_to": None if is_response else int(headers["Refers-To-Page-ID"]),
            "payload_bytes": (
                len(payload)
                if is_response
                else int(http_headers.rpartition(b"Content-Length: ")[2])
            ),
            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": payload if is_response else None,
            "file": file,
        }
