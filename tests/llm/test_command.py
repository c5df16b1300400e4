"""Test the command-line interface on synthetic tables."""

from gridmill.llm.__main__ import main
from gridmill.llm.warc import read_warc
from tests.compare import assert_rows
from tests.llm.inputs import write_tables


def test_pack_documents_writes_token_ids(spark, tmp_path):
    main(
        [
            "pack_documents",
            write_tables(tmp_path, documents=[(1, "a b"), (2, None)]),
            f"{tmp_path}/packed",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/packed").selectExpr("doc_id", "length(ids)"),
        [(1, 12), (2, 4)],
    )


def test_archive_is_readable_after_intermediate_table_cleanup(spark, tmp_path):
    pages = [(i, f"http://example.org/{i}", "<p>same</p>") for i in (1, 2)]

    main(["archive_pages", write_tables(tmp_path, pages=pages), f"{tmp_path}/archive"])

    for records_df in (
        read_warc(spark, f"{tmp_path}/archive"),
        spark.read.parquet(f"{tmp_path}/archive/records"),
    ):
        assert_rows(records_df.select("page_id", "refers_to"), [(1, None), (2, 1)])
