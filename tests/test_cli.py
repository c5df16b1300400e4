"""End-to-end tests for the CLI commands, from arguments to output files."""

import shutil

import pytest

from gridmill.cli import main
from gridmill.streaming.tables import RepairStream
from tests.builders import pdf
from tests.builders.tables import make_fragment, write_corpus, write_files
from tests.compare import assert_rows

ROWS = [["Item", "Qty"], ["bolt", "3"]]
SKIP_ROW_MERGE_ARGS = ["--skip", "merge_wrapped_rows"]
EXPECTED_FILES = {
    "a_page_1_table_1.csv": "page,row_number,Item,Qty\n1,1,bolt,3\n",
    "a_combined.csv": "table,page,row_number,col_1,col_2\n1,1,1,bolt,3\n",
}


@pytest.fixture
def drop(spark, tmp_path):
    return write_files(
        tmp_path / "drop",
        {"a.pdf": pdf.make_pdf([pdf.ruled_table(ROWS)]), "b.pdf": b""},
    )


@pytest.fixture
def data(spark, tmp_path):
    return write_corpus(tmp_path / "data", raw_tables=[make_fragment(ROWS)])


def read_csv_files(folder):
    return {path.name: path.read_text() for path in folder.rglob("*.csv")}


def test_export(drop, tmp_path, capsys):
    main(
        [
            "export",
            drop,
            f"{tmp_path}/out",
            "--snap-tolerance",
            "2",
            *SKIP_ROW_MERGE_ARGS,
        ]
    )
    assert read_csv_files(tmp_path) == EXPECTED_FILES
    assert "2 files written, 1 documents quarantined" in capsys.readouterr().out


def test_scan(spark, drop, tmp_path):
    main(["scan", drop, f"{tmp_path}/out"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id", "status"),
        [("a.pdf", "ok"), ("b.pdf", "empty")],
    )


def test_resume(data, tmp_path):
    main(["resume", data, f"{tmp_path}/out", *SKIP_ROW_MERGE_ARGS])
    assert read_csv_files(tmp_path) == EXPECTED_FILES


def test_query(spark, data, tmp_path):
    main(["query", "first_row_tables", data, f"{tmp_path}/out"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/result"), [("a.pdf", 1, 0, 1, *ROWS)]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out/summary"), [(1,)])


def test_stream(spark, tmp_path):
    data_dir = write_corpus(tmp_path / "data", raw_tables=[make_fragment([["1", "2"]])])
    (tmp_path / "raw_tables").mkdir()
    shutil.copy(f"{data_dir}/raw_tables.parquet", tmp_path / "raw_tables")
    main(["stream", "repair", str(tmp_path), f"{tmp_path}/out"])
    assert_rows(
        RepairStream(spark, f"{tmp_path}/out").records().select("cells"),
        [(["1", "2"],)],
    )


def test_stream_accepts_repair_options(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path / "data",
        raw_tables=[make_fragment([[None, "Aft Salon"], ["1", "Keno Aft  Salon"]])],
    )
    (tmp_path / "raw_tables").mkdir()
    shutil.copy(f"{data_dir}/raw_tables.parquet", tmp_path / "raw_tables")
    main(
        [
            "stream",
            "repair",
            str(tmp_path),
            f"{tmp_path}/out",
            "--max-misread",
            "1",
            "--header",
            "none",
            *SKIP_ROW_MERGE_ARGS,
        ]
    )
    actual_df = RepairStream(spark, f"{tmp_path}/out").records().select("cells")
    assert_rows(actual_df, [([None, "Aft Salon"],), (["1", "Keno"],)])


def test_extract(spark, drop, tmp_path, capsys):
    main(["extract", "raw", drop, f"{tmp_path}/out", "--vertical-strategy", "text"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/records"), [("a.pdf", 1, 0, 1, *ROWS)]
    )
    assert "1 tables, 1 records, 1 documents quarantined" in capsys.readouterr().out
