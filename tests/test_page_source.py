"""Tests for reading a folder as a table of pages, checked against the whole-file decoder. Corrupt files are synthetic."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from gridmill.cli import main
from gridmill.plans.extraction import extract_tables
from gridmill.plans.selected_pages import read_selected_pages
from gridmill.sources import folder, pages
from gridmill.sources.documents import scan_documents
from gridmill.sources.pdf import page_content
from gridmill.sources.tables import read_table
from tests.builders import pdf
from tests.builders.tables import make_df, write_files
from tests.compare import assert_rows
from tests.expected import documents

UNKNOWN_COMMAND = ["q 1 0 0 1 cm"]


@pytest.fixture(scope="module")
def unpacked(corpus, tmp_path_factory):
    files = {row["doc_id"]: row["file_bytes"] for row in corpus.table("report_files")}
    return write_files(tmp_path_factory.mktemp("drop"), files)


@pytest.fixture
def volumes(tmp_path):
    files = {
        f"{name}.pdf": pdf.make_pdf(
            [[pdf.text(50, 50, f"{name}{i}")] for i in range(1, 201)]
        )
        for name in "ab"
    }
    return write_files(tmp_path / "volumes", files)


@pytest.fixture
def decoded(tmp_path, monkeypatch):
    """Return a function that lists the word on each ``volumes`` page decoded by any task."""
    log_path = tmp_path / "decoded.txt"

    def decode_and_log(body, deflated):
        content = page_content(body, deflated)
        with open(log_path, "a") as log_file:
            log_file.write(content[content.index("(") + 1 : content.index(")")] + "\n")
        return content

    monkeypatch.setattr(pages, "page_content", decode_and_log)
    return lambda: sorted(log_path.read_text().split())


def test_read_pages_matches_whole_file_decoder(spark, corpus, unpacked):
    readable_doc_ids = [
        doc_id for doc_id, parsed_pdf in corpus.pdfs.items() if parsed_pdf
    ]
    readable_df = pages.read_pages(spark, unpacked).filter(
        col("doc_id").isin(readable_doc_ids)
    )
    marks_df = readable_df.selectExpr("*", "posexplode(marks) AS (i, mark)")
    marks_df = marks_df.selectExpr("doc_id", "page", "i + 1", "page_height", "mark.*")
    assert_rows(marks_df, documents.decode_pages(corpus))


def test_selects_pages_per_profile_and_quarantines_unreadable_input(
    spark, corpus, unpacked, tmp_path
):
    result_df = read_selected_pages(
        spark,
        unpacked,
        read_table(spark, corpus.folder, "parse_profiles"),
        str(tmp_path),
    )

    assert_rows(result_df, documents.read_selected_pages(corpus))
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_rows(
        quarantine_df.select("doc_id").distinct(),
        [(doc_id,) for doc_id, parsed_pdf in corpus.pdfs.items() if parsed_pdf is None],
    )
    expected_reasons = [
        ("strange.pdf", 2, "undecodable: an unknown command"),
        ("locked.pdf", None, "encrypted"),
    ]
    assert_rows(
        quarantine_df.filter("doc_id IN ('strange.pdf', 'locked.pdf')"),
        expected_reasons,
    )


def test_document_and_page_filters_are_applied_before_decoding(spark, volumes, decoded):
    predicate = "decode_error IS NULL AND (doc_id LIKE 'a%' AND page % 90 = 0 OR page = n_pages)"
    words_df = (
        pages.read_pages(spark, volumes).filter(predicate).selectExpr("marks[0].word")
    )
    assert_rows(words_df, zip(["a90", "a180", "a200", "b200"]))
    assert decoded() == ["a180", "a200", "a90", "b200"]


def test_document_filter_is_pushed_down_to_file_scan(spark, volumes, capsys):
    pages.read_pages(spark, volumes).filter("doc_id = 'b.pdf'").explain("formatted")
    assert "EqualTo(path,b.pdf)" in capsys.readouterr().out


def test_page_selected_by_multiple_profiles_is_decoded_once(
    spark, volumes, decoded, tmp_path
):
    profiles = [
        {"profile_id": i, "page_spec": spec}
        for i, spec in enumerate(["2,2-3", "3,200-999999999", "9-1"])
    ]
    assert (
        read_selected_pages(
            spark,
            volumes,
            make_df(spark, "parse_profiles", profiles),
            f"{tmp_path}/out",
        ).count()
        == 8
    )
    assert decoded() == [f"{name}{page}" for name in "ab" for page in (2, 200, 3)]


def test_large_file_is_decoded_across_partitions(spark, volumes):
    partition_ids_df = (
        pages.read_pages(spark, volumes)
        .filter("doc_id = 'a.pdf'")
        .select(spark_partition_id())
    )
    assert partition_ids_df.distinct().count() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_corrupt_page_does_not_affect_other_pages(spark, tmp_path):
    table = pdf.ruled_table([["a", "b"]])
    content = pdf.make_pdf([UNKNOWN_COMMAND, table, table]).replace(
        b"/MediaBox", b"/Mediabox", 1
    )
    input_dir = write_files(
        tmp_path / "drop",
        {"a.pdf": content, "treeless.pdf": content.replace(b"/Kids", b"/Kidz")},
    )

    main(["pages", input_dir, f"{tmp_path}/out", "--pages", "2-9"])

    output_df = spark.read.parquet(f"{tmp_path}/out/pages").select(
        "page", "failed", "words"
    )
    assert_rows(output_df, [(2, False, ["a", "b"]), (3, True, None)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").drop("reason"),
        [("a.pdf", 3), ("treeless.pdf", None)],
    )
    tables_df = extract_tables(
        folder.read_folder(spark, input_dir).filter("doc_id = 'a.pdf'"), pages="2"
    )
    assert_rows(tables_df.select("page", "cell_rows"), [(2, [["a", "b"]])])


def test_skips_file_listing_when_inventory_is_provided(
    spark, volumes, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        folder, "list_files", lambda *_: pytest.fail("the folder was listed")
    )
    inventory_df = spark.sql(
        "VALUES ('a.pdf'), ('a.pdf'), ('gone.pdf'), (NULL) AS files(doc_id)"
    )
    inventory_df.write.parquet(f"{tmp_path}/inventory")

    main(["scan", volumes, f"{tmp_path}/scan", "--inventory", f"{tmp_path}/inventory"])

    for scan_df in (
        scan_documents(folder.read_folder(spark, volumes, inventory_df)),
        spark.read.parquet(f"{tmp_path}/scan"),
    ):
        assert_rows(
            scan_df.select("doc_id", "status"),
            [("a.pdf", "ok"), ("gone.pdf", "vanished")],
        )
    assert pages.read_pages(spark, volumes, inventory_df).count() == 201
