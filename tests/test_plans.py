"""Tests for multi-step jobs: exporting a folder, resuming an export, and upserting reissues."""

import re
from collections import Counter
from contextlib import nullcontext
from pathlib import Path
from uuid import uuid4

import pytest

from gridmill import RepairOptions
from gridmill.filesystem import Folder
from gridmill.plans.export import ExportOptions, export_corpus, export_documents
from gridmill.plans.records import extract_clean_records, extract_raw_records
from gridmill.plans.reissues import PublishedRecords
from gridmill.plans.resume import ResumableExport
from gridmill.queries import exports, reissues
from gridmill.queries.inputs import fragments
from gridmill.sinks import files
from gridmill.sinks.files import with_file_content
from gridmill.sinks.parquet_folders import BatchFolders
from tests.builders import pdf
from tests.builders.tables import (
    NOON,
    make_fragment,
    make_df,
    write_corpus,
    write_files,
)
from tests.compare import assert_rows, assert_same_rows, collect_rows
from tests.expected.exports import build_export_rows
from tests.expected.reissues import upsert_reissues

FILE_COLUMNS = ["doc_id", "file_name", "kind", "n_records", "csv_text"]


def snapshot_files(folder, pattern="*"):
    """Return each file's inode and modification time by relative path, so tests can detect rewrites."""
    stats = {
        str(path.relative_to(folder)): path.stat()
        for path in Path(folder).rglob(pattern)
        if path.is_file()
    }
    return {path: (stat.st_ino, stat.st_mtime_ns) for path, stat in stats.items()}


def fail(*args, **kwargs):
    raise RuntimeError("stopped")


def test_export_corpus_writes_csv_files_to_run_folder(spark, corpus, tmp_path):
    input_dir = write_files(
        tmp_path / "drop",
        {row["doc_id"]: row["file_bytes"] for row in corpus.table("report_files")},
    )

    run = export_corpus(spark, input_dir, f"{tmp_path}/out")

    assert re.fullmatch(r"outputs_\d{8}_\d{6}", Path(run.folder).name)
    assert_rows(
        with_file_content(run.manifest, run.folder).select(FILE_COLUMNS),
        build_export_rows(corpus.extracted),
    )
    assert_rows(run.manifest.select("path"), zip(snapshot_files(run.folder, "*.csv")))
    assert_rows(
        run.quarantine.select("doc_id"), zip(set(corpus.pdfs) - set(corpus.extracted))
    )


def test_export_options_apply_to_decoding_repair_and_stitching(spark, tmp_path):
    def make_page(page_no):
        return [pdf.text(50, 50, "1    2"), pdf.text(50, 780, f"p    {page_no}")]

    files_df = make_df(
        spark,
        "report_files",
        [
            {
                "doc_id": "a.pdf",
                "file_bytes": pdf.make_pdf([make_page(n) for n in (1, 2, 3)]),
            }
        ],
    )
    repair_options = RepairOptions(header="first", merge_wrapped_rows=False)
    options = ExportOptions(
        decoder="text", pages="2-3", repair=repair_options, merge_across_pages=True
    )

    run = export_documents(files_df, str(tmp_path), options, NOON)

    assert run.folder == f"{tmp_path}/outputs_20250301_120000"
    assert dict(
        collect_rows(
            with_file_content(run.manifest, run.folder).select("file_name", "csv_text")
        )
    ) == {
        "a_page_2_table_1.csv": "page,row_number,1,2\n2,1,p,2\n3,1,p,3\n",
        "a_combined.csv": "table,page,row_number,col_1,col_2\n1,2,1,p,2\n1,3,1,p,3\n",
    }
    with pytest.raises(FileExistsError):
        export_documents(files_df, str(tmp_path), options, NOON)


def test_export_parses_two_row_headers_and_aligns_columns_across_pages(spark, tmp_path):
    def make_page(top, labels, row):
        right = 50 + 150 * len(labels)
        header_borders = [
            pdf.line(50, top, right, top),
            *(pdf.line(x, top, x, top + 20) for x in (50, right)),
        ]
        return [
            *header_borders,
            pdf.text(55, top + 15, "Fees"),
            *pdf.ruled_table([labels, row], top + 20),
        ]

    first_page = make_page(720, ["Item", "2024", "2025"], ["Fan", "1", "2"])
    second_page = make_page(20, ["Item", "2025", "Note"], ["Cog", "4", "x"])
    contents = {
        "a.pdf": pdf.make_pdf([first_page, second_page]),
        "blank.pdf": pdf.make_pdf([[]]),
        "broken.pdf": b"%PDF-",
    }
    files_df = make_df(
        spark,
        "report_files",
        [{"doc_id": name, "file_bytes": data} for name, data in contents.items()],
    )

    run = export_documents(
        files_df,
        str(tmp_path),
        ExportOptions(decoder="header_paths", align_columns=True),
        NOON,
    )

    assert dict(
        collect_rows(
            with_file_content(run.manifest, run.folder).select("file_name", "csv_text")
        )
    ) == {
        "a_page_1_table_1.csv": (
            "page,row_number,Fees / Item,Fees / 2024,Fees / 2025,unplaced\n1,1,Fan,1,2,\n2,1,Cog,,4,Fees / Note: x\n"
        ),
        "a_combined.csv": "table,page,row_number,col_1,col_2,col_3\n1,1,1,Fan,1,2\n1,2,1,Cog,4,x\n",
        "blank_combined.csv": "\n",
    }
    assert_rows(run.quarantine.select("doc_id"), [("broken.pdf",)])


def test_resumed_export_matches_uninterrupted_export(
    spark, awkward, tmp_path, monkeypatch
):
    def run_export(**limits):
        export = ResumableExport(spark, str(tmp_path))
        export.run(fragments(spark, awkward.folder), **limits)
        return export.finished_files()

    run_export(waves=2, stop_after=1)
    partial_snapshot = snapshot_files(tmp_path, "*.csv")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(BatchFolders, "append", fail)
        run_export(waves=2)
    finished_df = run_export(waves=1)
    final_snapshot = snapshot_files(tmp_path)
    run_export()

    assert_rows(
        with_file_content(finished_df, str(tmp_path)).select(FILE_COLUMNS),
        build_export_rows(awkward.documents),
    )
    expected_attempts = [
        (path, 1 if path in partial_snapshot else 2)
        for path in snapshot_files(tmp_path, "*.csv")
    ]
    assert_rows(finished_df.select("path", "attempt"), expected_attempts)
    assert 0 < len(partial_snapshot) < len(expected_attempts)
    assert partial_snapshot.items() <= final_snapshot.items()
    assert snapshot_files(tmp_path) == final_snapshot


def test_killed_export_leaves_no_partial_files_in_run_folder(
    spark, awkward, tmp_path, monkeypatch
):
    export = ResumableExport(spark, f"{tmp_path}/run")
    # Simulate a killed process: this run writes the part files for large outputs but never cleans them up.
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(
            Folder,
            "temporary_subfolder",
            lambda _: nullcontext(f"_scratch-{uuid4().hex}"),
        )
        patch.setattr(files, "_assemble", fail)
        export.run(fragments(spark, awkward.folder), waves=1)
    orphaned_files = {
        path: stat
        for path, stat in snapshot_files(tmp_path).items()
        if path.startswith("_scratch-")
    }

    export.run(fragments(spark, awkward.folder), waves=1)

    paths_on_disk = [
        path
        for path in snapshot_files(tmp_path / "run")
        if not path.startswith("finished/")
    ]
    assert_rows(export.finished_files().select("path"), zip(paths_on_disk))
    output_df = with_file_content(export.finished_files(), f"{tmp_path}/run")
    assert_rows(output_df.select(FILE_COLUMNS), build_export_rows(awkward.documents))
    assert orphaned_files and orphaned_files.items() <= snapshot_files(tmp_path).items()


def test_flat_export_uses_subfolders_only_for_colliding_or_overlong_names(
    spark, corpus, tmp_path
):
    rows = collect_rows(exports.export_flat_folder(spark, corpus.folder, str(tmp_path)))

    expected = list(build_export_rows(corpus.documents))
    name_counts = Counter(name for _, name, *_ in expected)
    top_level_by_name = {
        name: count == 1 and len(name.encode()) <= 255
        for name, count in name_counts.items()
    }
    assert max(name_counts.values()) > 1 and max(map(len, name_counts)) > 255
    assert_same_rows(
        [(*row[:3], *row[4:6]) for row in rows],
        [(*row[:2], top_level_by_name[row[1]], *row[3:]) for row in expected],
    )
    (run_folder,) = tmp_path.iterdir()
    assert {row[6] for row in rows} == {run_folder.name} and re.fullmatch(
        r"outputs_\d{8}_\d{6}", run_folder.name
    )
    paths_on_disk = [
        path
        for path in snapshot_files(run_folder)
        if not path.startswith(("manifest/", "quarantine/"))
    ]
    assert sorted(row[3] for row in rows) == sorted(paths_on_disk)
    assert all(
        (path == name) == is_top_level and path.replace("/", "").endswith(name)
        for _, name, is_top_level, path, *_ in rows
    )


def test_raw_and_clean_jobs_each_extract_folder_to_one_table(spark, tmp_path):
    wrapped_header_table = [
        *pdf.ruled_table([["Net", ""], ["7 _", "x"]]),
        pdf.text(55, 69, "Win", size=4),
    ]
    pages = [wrapped_header_table + pdf.ruled_table([["Header", "only"]], top=300)]
    input_dir = write_files(
        tmp_path / "drop",
        {"x/a.pdf": pdf.make_pdf(pages), "bad.pdf": b"?", "note.txt": b"?"},
    )

    raw_result = extract_raw_records(spark, input_dir, f"{tmp_path}/raw")
    clean_result = extract_clean_records(
        spark, input_dir, f"{tmp_path}/light", inventory=raw_result.records
    )

    assert_rows(
        raw_result.records, [("x/a.pdf", 1, 0, 1, ["Net\nWin", ""], ["7 _", "x"])]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/light/records"),
        [("x/a.pdf", 1, 1, 1, ["Net Win", ""], ["7 _", "x"])],
    )
    assert_rows(raw_result.quarantine, [("bad.pdf", "not_pdf")])
    assert raw_result.n_tables == 2 and clean_result.quarantine.isEmpty()


def test_gaming_facts_span_headerless_pages_and_overwrite_previous_run(spark, tmp_path):
    header = ["Game Theme", "Coin-In", "Coin-Out"]
    first_page = [header, ["Keno", "10", "4"], ["Aft Salon", None, None]]
    second_page = [
        ["7", "1", "1"],
        ["Big  WHEEL", "$1,000.50", "(2)"],
        header,
        ["Bingo", "n/a", "1"],
        ["Total", "9", "9"],
    ]

    for run_idx, tables in enumerate(
        [
            [make_fragment(first_page, doc_id="old.pdf")],
            [make_fragment(first_page), make_fragment(second_page, 2)],
        ]
    ):
        data_dir = write_corpus(tmp_path / str(run_idx), raw_tables=tables)
        reissues.publish_gaming_facts(spark, data_dir, str(tmp_path), "facts")

    facts_df = spark.table("facts").select("page", "section", "theme", "net_win")
    assert_rows(
        facts_df,
        [
            (1, None, "keno", 6),
            (2, "Aft Salon", "7", 0),
            (2, "Aft Salon", "big wheel", 1002.5),
        ],
    )
    assert_rows(
        spark.table("facts_quarantine").select("reason", "cells"),
        [("no_coin_in", second_page[3])],
    )


def test_reissue_upsert_is_idempotent_order_independent_and_crash_safe(
    spark, awkward, tmp_path, monkeypatch
):
    newest_first = sorted(
        awkward.table("report_reissues"), key=lambda row: row["issued_at"], reverse=True
    )
    newer_df, older_df = (
        make_df(spark, "report_reissues", rows)
        for rows in (newest_first[:45], newest_first[35:])
    )
    published = PublishedRecords(spark, str(tmp_path))
    published.publish(fragments(spark, awkward.folder))

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(published.versions, "replace", fail)
        published.merge(newer_df)
    for batch_df in (older_df, newer_df, older_df):
        published.merge(batch_df)

    assert_rows(published.records.read(), upsert_reissues(awkward))
    rejected = [
        (row["reissue_id"], row["payload"], status)
        for row, status, _ in awkward.reissues
        if status != "ok"
    ]
    assert_rows(
        published.quarantine.read().select("reissue_id", "payload", "status"), rejected
    )
    with pytest.raises(ValueError):
        published.publish(fragments(spark, awkward.folder))
