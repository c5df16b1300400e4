"""Tests for reading drop folders and decoding PDFs with built-in and third-party decoders."""

import json
import sys
from contextlib import nullcontext
from types import SimpleNamespace

import pytest

from gridmill.plans.extraction import extract_tables, unreadable_files
from gridmill.sources import backends, folder
from gridmill.sources.backends import DecodedTable
from gridmill.sources.documents import scan_documents
from gridmill.sources.folder import read_files, read_folder
from gridmill.sources.pdf import unpack_pages
from gridmill.sources.tables import read_table
from tests.builders import pdf
from tests.builders.tables import make_df, write_files
from tests.compare import assert_rows, collect_rows

ROWS = [["Item", "Qty"], ["bolt", "3"]]


def make_report_files_df(spark, contents):
    return make_df(
        spark,
        "report_files",
        [{"doc_id": name, "file_bytes": data} for name, data in contents.items()],
    )


def test_folder_scan_includes_every_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folder, "LISTING_BATCH", 2)
    valid_pdf = pdf.make_pdf([[]])
    contents = {
        "a.pdf": valid_pdf,
        "_b.PDF": valid_pdf,
        "x/.y/re: 100% #2?.pdf": valid_pdf,
        "x/empty.pdf": b"",
        "x/n.txt.gz": b"?",
    }
    write_files(tmp_path / "drop 50%", contents)
    (tmp_path / "drop 50%" / "vacant").mkdir()

    scanned_df = scan_documents(read_folder(spark, f"{tmp_path}/drop 50%/")).select(
        "doc_id", "size_bytes", "status"
    )

    statuses = ["ok", "ok", "ok", "empty", "ignored"]
    assert_rows(scanned_df, zip(contents, map(len, contents.values()), statuses))


def test_missing_and_unreadable_files_have_distinct_failure_reasons(spark, tmp_path):
    (tmp_path / "folder.pdf").mkdir()
    files_df = read_files(
        make_report_files_df(spark, {"gone.pdf": None, "folder.pdf": None}).select(
            "doc_id"
        ),
        str(tmp_path),
    )

    for reasons_df in (
        scan_documents(files_df).select("doc_id", "status"),
        unreadable_files(unpack_pages(files_df)),
    ):
        actual = {
            doc_id: reason.partition(":")[0]
            for doc_id, reason in collect_rows(reasons_df)
        }
        assert actual == {"gone.pdf": "vanished", "folder.pdf": "unreadable"}


def test_reports_failure_reason_for_each_unreadable_file(spark, awkward):
    unreadable_df = unreadable_files(
        unpack_pages(read_table(spark, awkward.folder, "report_files"))
    )
    assert {
        doc_id: reason.partition(":")[0]
        for doc_id, reason in collect_rows(unreadable_df)
    } == {
        "null.pdf": "empty",
        "empty.pdf": "empty",
        "web.pdf": "not_pdf",
        "cut.pdf": "truncated",
        "padded.pdf": "truncated",
        "locked.pdf": "encrypted",
        "garbled.pdf": "undecodable",
        "strange.pdf": "undecodable",
    }


def test_corruption_at_any_byte_offset_does_not_fail_job(spark):
    # Deliberately corrupted copies of a synthetic PDF, one per byte offset.
    valid_pdf = pdf.make_pdf([pdf.ruled_table(ROWS)], compress=False)
    corrupt_pdfs = {
        f"{i}.pdf": valid_pdf[:i] + b"\xff" + valid_pdf[i + 1 :]
        for i in range(len(valid_pdf))
    }
    outcomes = collect_rows(
        extract_tables(make_report_files_df(spark, corrupt_pdfs)).select(
            "cell_rows", "decode_error"
        )
    )
    assert {(rows is None, error is None) for rows, error in outcomes} == {
        (True, False),
        (False, True),
    }


def test_page_filter_preserves_page_numbers_and_decode_errors(spark):
    files_df = make_report_files_df(
        spark, {"a.pdf": pdf.make_pdf([pdf.ruled_table(ROWS)] * 4), "b.pdf": b""}
    )
    actual_df = extract_tables(files_df, pages="1, 3-9").select(
        "page", "cell_rows", "decode_error"
    )
    assert_rows(
        actual_df,
        [(1, ROWS, None), (3, ROWS, None), (4, ROWS, None), (None, None, "empty")],
    )


@pytest.mark.parametrize("arguments", [{"pages": "5-2"}, {"decoder": "unknown"}])
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        extract_tables(make_report_files_df(spark, {}), **arguments)


def test_custom_backend_receives_settings_and_page_filter_and_errors_are_captured(
    spark,
):
    def decode_json(file_bytes, settings, page_filter):
        for page, rows in json.loads(file_bytes[5:-5]):
            if page_filter(page):
                yield DecodedTable(page, rows, (1, 2, 3, 4), 800, [settings["label"]])

    # Synthetic files with JSON between the PDF header and the EOF marker.
    bodies = {
        "a.pdf": json.dumps([(1, ROWS), (2, ROWS), (2, [[None]])]),
        "cut.pdf": "[[",
        "odd.pdf": "[[2, [[7]]]]",
    }
    files_df = make_report_files_df(
        spark, {name: f"%PDF-{body}%%EOF".encode() for name, body in bodies.items()}
    )

    actual_df = extract_tables(files_df, decode_json, {"label": "L"}, "2")

    assert_rows(
        actual_df.selectExpr(
            "doc_id",
            "page",
            "table_no",
            "bbox",
            "decoder_labels",
            "cell_rows",
            "decode_error IS NULL",
        ),
        [
            ("a.pdf", 2, 1, (1, 2, 3, 4), ["L"], ROWS, True),
            ("a.pdf", 2, 2, (1, 2, 3, 4), ["L"], [[None]], True),
            ("cut.pdf", *[None] * 5, False),
            ("odd.pdf", *[None] * 5, False),
        ],
    )


def test_missing_dependency_fails_job_instead_of_each_file(spark):
    def raise_missing_dependency(file_bytes, settings, page_filter):
        raise ModuleNotFoundError("No module named 'absent'")

    with pytest.raises(Exception, match="absent"):
        extract_tables(
            make_report_files_df(spark, {"a.pdf": pdf.make_pdf([])}),
            raise_missing_dependency,
        ).collect()


def test_adapters_convert_library_output_to_decoded_tables(monkeypatch):
    # Stub the optional libraries with only the attributes that the adapters use.
    calls = []
    table = SimpleNamespace(
        extract=lambda: ROWS, bbox=(1, 2, 4, 6), header=SimpleNamespace(names=ROWS[0])
    )
    table_json = {
        "left": 1,
        "top": 2,
        "width": 3,
        "height": 4,
        "data": [[{"text": cell} for cell in row] for row in ROWS],
    }

    class FakeDocument(list):
        pages = property(list)

    def make_library_stub(find_tables):
        page_size = {"height": 800, "rect": SimpleNamespace(height=800)}
        pages = [
            SimpleNamespace(page_number=number, find_tables=find_tables, **page_size)
            for number in (1, 2)
        ]
        return SimpleNamespace(
            open=lambda *args, **kwargs: nullcontext(FakeDocument(pages))
        )

    def record_call(settings, result):
        calls.append(settings["x"])
        return result

    def read_pdf(file, **settings):
        return record_call(
            settings, [table_json | {"page_number": number} for number in (1, 2)]
        )

    monkeypatch.setitem(
        sys.modules,
        "pymupdf",
        make_library_stub(
            lambda **settings: record_call(settings, SimpleNamespace(tables=[table]))
        ),
    )
    monkeypatch.setitem(
        sys.modules,
        "pdfplumber",
        make_library_stub(lambda settings: record_call(settings, [table])),
    )
    monkeypatch.setitem(sys.modules, "tabula", SimpleNamespace(read_pdf=read_pdf))

    actual = {
        name: list(backend(b"", {"x": name}, lambda page: page == 2))
        for name, backend in backends.BACKENDS.items()
    }

    assert calls == list(backends.BACKENDS)
    assert actual == {
        "pymupdf": [DecodedTable(2, ROWS, (1, 2, 4, 6), 800, ROWS[0])],
        "pdfplumber": [DecodedTable(2, ROWS, (1, 2, 4, 6), 800)],
        "tabula": [DecodedTable(2, ROWS, (1, 2, 4, 6))],
    }


def test_vertical_and_horizontal_strategies_are_independent(spark):
    words = [
        pdf.text(55, 65, "Item"),
        pdf.text(205, 65, "Qty"),
        pdf.text(55, 85, "hex"),
        pdf.text(55, 97, "bolt"),
    ]
    words += [pdf.text(205, 85, "3"), pdf.text(55, 700, "foot")]
    horizontal_lines = [pdf.line(50, y, 350, y) for y in (50, 70, 110)]
    vertical_lines = [pdf.line(x, 50, x, 110) for x in (50, 200, 350)]
    files_df = make_report_files_df(
        spark,
        {"a.pdf": pdf.make_pdf([horizontal_lines + words, vertical_lines + words])},
    )

    def extract(**settings):
        return extract_tables(files_df, settings=settings).select("page", "cell_rows")

    assert_rows(extract(), [])
    assert_rows(
        extract(vertical_strategy="text"), [(1, [["Item", "Qty"], ["hex\nbolt", "3"]])]
    )
    text_line_rows = [["Item", "Qty"], ["hex", "3"], ["bolt", ""]]
    assert_rows(
        extract(vertical_strategy="lines", horizontal_strategy="text"),
        [(2, text_line_rows)],
    )
