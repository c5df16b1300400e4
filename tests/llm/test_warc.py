"""Tests for WARC archives: round trips, on-disk format and corruption detection."""

import gzip
import random
import re
import zlib
from base64 import b32encode
from hashlib import sha1, sha256
from pathlib import Path

import pytest

from gridmill.llm import queries, sql, warc
from gridmill.llm.warc import read_warc, restore_pages, write_warc
from tests.compare import assert_rows, collect_rows
from tests.llm.inputs import (
    EDGE_CASE_TEXTS,
    make_arrow_table,
    make_dataframe,
    generate_text,
    read_rows,
    run_sql,
    write_tables,
)

SIZE_LIMITS = {"max_file_bytes": 8000, "shard_bytes": 60_000}


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(6)
    # The last synthetic page mimics a WARC record boundary.
    htmls = [
        *(generate_text(rng, 150) for _ in range(90)),
        *["<p>same</p>"] * 50,
        *EDGE_CASE_TEXTS,
    ]
    htmls += [generate_text(rng, 9000), "\r\n\r\nWARC/1.1\r\n"]
    rng.shuffle(htmls)
    return [
        (3 * i - 30, f"https://example.org/{i}?q=%C3%A9#top", html)
        for i, html in enumerate(htmls)
    ]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    return archive_dir, sorted(
        collect_rows(
            write_warc(
                make_dataframe(spark, "pages", pages), str(archive_dir), **SIZE_LIMITS
            )
        )
    )


def read_warc_records(path):
    """Yield the headers and content block of each gzip member in a WARC file."""
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        yield dict(
            line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
        ), block[:-4]
        remaining = decompressor.unused_data


def test_round_trip_preserves_pages(spark, pages, archive):
    assert_rows(
        restore_pages(read_warc(spark, str(archive[0]))),
        [(i, url, html or "") for i, url, html in pages],
    )


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(pages, archive):
    archive_dir, manifest = archive
    assert sorted(path.name for path in archive_dir.iterdir()) == [
        "manifest",
        *(row[0] for row in manifest),
    ]
    assert len(manifest) > len({name.split("-")[1] for name, *_ in manifest}) > 2

    page_ids = []
    for name, n_records, size, checksum, first_id, last_id in manifest:
        content, (warcinfo, *records) = (
            archive_dir / name
        ).read_bytes(), read_warc_records(archive_dir / name)
        file_page_ids = [int(headers["Page-ID"]) for headers, _ in records]
        assert warcinfo[0]["WARC-Filename"] == name and (
            size <= SIZE_LIMITS["max_file_bytes"] or n_records == 1
        )
        assert (n_records, first_id, last_id) == (
            len(file_page_ids),
            file_page_ids[0],
            file_page_ids[-1],
        )
        assert (size, checksum) == (len(content), sha256(content).hexdigest())
        page_ids += file_page_ids
    assert page_ids == [page[0] for page in pages]


def test_records_have_valid_lengths_digests_and_references(archive):
    records = [
        record for path in archive[0].glob("*.gz") for record in read_warc_records(path)
    ]
    headers_by_id = {headers["WARC-Record-ID"]: headers for headers, _ in records}

    assert len(headers_by_id) == len(records)
    for headers, block in records:
        assert int(headers["Content-Length"]) == len(block)
        assert (
            headers["WARC-Block-Digest"]
            == f"sha1:{b32encode(sha1(block).digest()).decode()}"
        )
        if headers["WARC-Type"] == "revisit":
            original = headers_by_id[headers["WARC-Refers-To"]]
            assert original["WARC-Type"] == "response" and block.endswith(b"\r\n\r\n")
            assert original["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]
            assert original["WARC-Target-URI"] == headers["WARC-Refers-To-Target-URI"]


def test_failed_job_commits_nothing_and_retry_is_byte_identical(
    spark, pages, archive, tmp_path, monkeypatch
):
    def fail_before_commit(manifest_df, path):
        manifest_df.collect()
        raise RuntimeError("stopped")

    pages_df = make_dataframe(spark, "pages", pages[::-1], partitions=7)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(warc, "write_table", fail_before_commit)
        write_warc(pages_df, str(tmp_path), **SIZE_LIMITS)
    assert not (tmp_path / "manifest").exists()

    assert (
        sorted(collect_rows(write_warc(pages_df, str(tmp_path), **SIZE_LIMITS)))
        == archive[1]
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_handles_malformed_urls_duplicate_rows_and_small_payloads(spark, tmp_path):
    rows = [
        (1, None, "long"),
        (1, None, "long"),
        (1, "a", "else"),
        (2, "x\r\ny é", "long"),
    ]
    rows += [(3, "", "s"), (4, "b", "s"), (None, "c", "no id")]
    write_warc(make_dataframe(spark, "pages", rows), str(tmp_path), min_revisit_bytes=2)

    actual_df = read_warc(spark, str(tmp_path)).select(
        "page_id", "url", "refers_to", "payload_bytes"
    )

    responses = [
        (1, None, None, 4),
        (1, "a", None, 4),
        (3, "", None, 1),
        (4, "b", None, 1),
    ]
    assert_rows(
        actual_df, [*responses, (1, None, 1, 4), (2, "x%0D%0Ay%20%C3%A9", 1, 4)]
    )


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        ((rb"first", b"First"), "damaged record"),
        ((rb"(?s)(?<=first\r\n\r\n).*", b""), "number of"),
    ],
)
def test_reader_raises_on_corrupt_file(spark, tmp_path, damage, complaint):
    write_warc(
        make_dataframe(spark, "pages", [(1, "a", "first"), (2, "b", "second")]),
        str(tmp_path),
    )
    # Deliberately corrupt the synthetic archive.
    (path,) = Path(tmp_path).glob("*.gz")
    path.write_bytes(gzip.compress(re.sub(*damage, gzip.decompress(path.read_bytes()))))
    with pytest.raises(Exception, match=complaint):
        read_warc(spark, str(tmp_path)).collect()


def test_sample_with_duplicates_matches_reference_sql(spark, sample, tmp_path):
    rows = read_rows(sample.folder, "pages")
    rows += [(-1 - i, url, html) for i, url, html in rows[:20]] + [
        (1000, None, None),
        (1001, "u", ""),
    ]
    expected = run_sql(sql.ARCHIVED_RECORDS_SQL, pages=make_arrow_table("pages", rows))
    assert_rows(
        queries.archive_pages(spark, write_tables(tmp_path, pages=rows)), expected
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_warc(make_dataframe(spark, "pages", []), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()
