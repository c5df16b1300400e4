"""Tests for streaming jobs with out-of-order input, restarts between batches and batch replay."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq

from gridmill.operators.blocks import PAGES_PER_BLOCK
from gridmill.session import STATE_STORE_SETTINGS
from gridmill.sinks.files import with_file_content
from gridmill.sources.tables import stream_table
from gridmill.streaming.documents import ExportStream, ReissueStream
from gridmill.streaming.job import await_all
from gridmill.streaming.monitoring import DailyIntakeStream, OverdueStream
from gridmill.streaming.stitching import StitchStream
from gridmill.streaming.tables import RepairStream
from tests.builders import pdf
from tests.builders.tables import make_arrow_table, make_fragment, write_files
from tests.compare import assert_rows
from tests.expected import streams as expected


def delete_last_commit(job_dir):
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    for commits_dir in Path(job_dir).glob("checkpoints/*/commits"):
        for last_commit in sorted(commits_dir.glob("[0-9]"))[-1:]:
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def deliver_and_run(spark, job_class, base_dir, **rows_by_table):
    """Add a file to each table's input directory, then start a new job to process the available data."""
    for name, rows in rows_by_table.items():
        input_dir = base_dir / name
        input_dir.mkdir(exist_ok=True)
        path = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(name, rows), path)
        if path.stem != "0":
            os.utime(path, (0, 86_400))
    job = job_class(spark, f"{base_dir}/job")
    await_all(
        job.start(
            *(stream_table(spark, f"{base_dir}/{name}", name) for name in rows_by_table)
        )
    )
    return job


def run_with_crash(spark, job_class, corpus, base_dir, *table_names):
    """Process half of each table, simulate a crash, then process the rest from files with decades-old mtimes."""
    deliver_and_run(
        spark,
        job_class,
        base_dir,
        **{name: corpus.table(name)[::2] for name in table_names},
    )
    delete_last_commit(base_dir / "job")
    return deliver_and_run(
        spark,
        job_class,
        base_dir,
        **{name: corpus.table(name)[1::2] for name in table_names},
    )


def test_records_are_appended_exactly_once(spark, awkward, tmp_path):
    job = run_with_crash(spark, RepairStream, awkward, tmp_path, "raw_tables")
    assert_rows(job.records(), expected.stream_repair_tables(awkward))
    assert job.quarantine().count() == len(awkward.deliveries) - len(awkward.fragments)


def test_logical_tables_match_batch_results(spark, awkward, tmp_path):
    job = run_with_crash(spark, StitchStream, awkward, tmp_path, "raw_tables")
    assert_rows(job.logical_tables(), expected.stream_stitch_pages(awkward))


def test_late_fragments_merge_and_split_tables_within_and_across_page_blocks(
    spark, tmp_path
):
    # Run the same scenario at three page offsets so the merge and the split each fall on a block boundary once.
    offsets = {
        "inside": 0,
        "joined on border": PAGES_PER_BLOCK - 2,
        "parted on border": PAGES_PER_BLOCK - 4,
    }

    def run_and_check(new_fragments, expected_tables):
        rows = [
            make_fragment(grid, offset + page, table_no, doc_id)
            for doc_id, offset in offsets.items()
            for grid, page, table_no in new_fragments
        ]
        result_df = deliver_and_run(
            spark, StitchStream, tmp_path, raw_tables=rows
        ).logical_tables()
        expected_rows = [
            (doc_id, offset + first, table_no, offset + last)
            for doc_id, offset in offsets.items()
            for first, table_no, last in expected_tables
        ]
        assert_rows(
            result_df.select("doc_id", "first_page", "first_table_no", "last_page"),
            expected_rows,
        )

    grid = [["1", "2", "3"]]
    run_and_check([(grid, 1, 1), (grid, 3, 1), (grid, 4, 1)], [(1, 1, 1), (3, 1, 4)])
    run_and_check([(grid, 2, 1), ([], 3, 2)], [(1, 1, 3), (3, 2, 3), (4, 1, 4)])


def test_daily_intake_counts_late_rows_by_event_date_and_ignores_duplicates(
    spark, awkward, tmp_path
):
    job = run_with_crash(spark, DailyIntakeStream, awkward, tmp_path, "raw_tables")
    assert_rows(job.figures(), expected.stream_daily_intake(awkward))


def test_registrations_and_results_match_regardless_of_arrival_order(
    spark, awkward, tmp_path
):
    job = run_with_crash(
        spark, OverdueStream, awkward, tmp_path, "report_docs", "raw_tables"
    )
    assert_rows(job.documents(), expected.stream_overdue_documents(awkward))


def test_latest_reissue_is_published_regardless_of_arrival_order(
    spark, awkward, tmp_path
):
    published = run_with_crash(
        spark, ReissueStream, awkward, tmp_path, "report_reissues"
    ).published()
    expected_versions = list(expected.stream_apply_reissues(awkward))
    assert_rows(published.versions.read(), expected_versions)
    assert published.records.read().count() == sum(
        version[-1] for version in expected_versions
    )


def test_folder_watcher_exports_each_document_exactly_once(spark, awkward, tmp_path):
    files = [
        (row["doc_id"], row["file_bytes"]) for row in awkward.table("report_files")
    ]
    for new_files in (files[::2], files[1::2]):
        delete_last_commit(tmp_path / "job")
        job = ExportStream(spark, f"{tmp_path}/job")
        await_all(
            job.watch(
                write_files(tmp_path / "drop", dict(new_files)), files_per_batch=4
            )
        )

    assert len(list(tmp_path.glob("job/checkpoints/batches/commits/[0-9]"))) > 2
    written_df = with_file_content(job.manifest.read(), job.csv_folder).drop(
        "path", "size_bytes"
    )
    assert_rows(written_df, expected.stream_export_corpus(awkward))
    assert_rows(
        job.quarantine.read().select("doc_id"),
        zip(set(awkward.pdfs) - set(awkward.extracted)),
    )


def test_folder_watcher_detects_files_added_after_start(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    job = ExportStream(spark, f"{tmp_path}/job", interval="2 seconds")
    queries = job.watch(f"{tmp_path}/drop")
    try:
        Path(
            write_files(tmp_path, {"late.pdf": pdf.make_pdf([[]])}), "late.pdf"
        ).rename(tmp_path / "drop" / "late.pdf")
        deadline = time.monotonic() + 180
        while job.manifest.read().isEmpty() and time.monotonic() < deadline:
            time.sleep(1)
    finally:
        for query in queries:
            query.stop()
    assert_rows(job.manifest.read().select("file_name"), [("late_combined.csv",)])


def test_state_store_defaults_to_rocksdb_when_unset_in_session(spark, tmp_path):
    for setting in STATE_STORE_SETTINGS:
        spark.conf.unset(setting)
    try:
        deliver_and_run(
            spark, RepairStream, tmp_path, raw_tables=[make_fragment([["1"]])]
        )
        assert not any(
            spark.conf.get(setting, None) for setting in STATE_STORE_SETTINGS
        )
    finally:
        for setting, value in STATE_STORE_SETTINGS.items():
            spark.conf.set(setting, value)
    assert "RocksDB" in (tmp_path / "job/checkpoints/records/offsets/0").read_text()
