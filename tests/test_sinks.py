"""Tests for file sinks, catalog tables, incrementally updated tables and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, raise_error

from gridmill.filesystem import Folder
from gridmill.queries import exports, records
from gridmill.sinks.catalog import save_as_table
from gridmill.sinks.files import with_file_content, write_files
from gridmill.sinks.parquet_folders import BatchFolders, VersionedPartitions
from gridmill.sources.past_exports import load_table_csvs
from gridmill.workspace import materialize, scratch_scope, shared_root, write_table
from tests.builders.tables import make_fragment, make_df, write_corpus
from tests.compare import assert_rows, collect_rows
from tests.expected.corpus import group_by

KEY_VALUE_SCHEMA = "key string, value int"


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), KEY_VALUE_SCHEMA)


def test_write_files_concatenates_parts_in_order_per_document(spark, tmp_path):
    parts = [
        ("a", "f.csv", 10, 1, "3"),
        ("a", "f.csv", -1, 1, "é"),
        ("a", "f.csv", 9, 2, "2"),
        ("b", "f.csv", None, 0, ""),
    ]
    schema = (
        "doc_id string, file_name string, part bigint, n_records bigint, text string"
    )

    manifest_df = write_files(spark.createDataFrame(parts, schema), f"{tmp_path}/new")

    written_df = with_file_content(manifest_df, f"{tmp_path}/new").select(
        "doc_id", "n_records", "size_bytes", "csv_text"
    )
    assert_rows(written_df, [("a", 4, 4, "é23"), ("b", 0, 0, "")])
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "f.csv",
        "f.csv",
    ]


def test_overlong_file_name_is_split_into_path_segments(spark, tmp_path):
    names = [
        "n" * 251 + ".csv",
        "folder09_" * 33 + ".csv",
        ".." + "😀" * 108 + ".csv",
        "é" * 164 + ".csv",
    ]
    schema = (
        "doc_id string, file_name string, part bigint, n_records bigint, text string"
    )

    write_files(
        spark.createDataFrame([("a", name, None, 0, name) for name in names], schema),
        str(tmp_path),
    )

    paths_by_name = {
        path.read_text(): path for path in tmp_path.rglob("*") if path.is_file()
    }
    assert set(paths_by_name) == set(names) and paths_by_name[names[0]].name == names[0]
    assert all(
        "".join(path.parts).endswith(name) for name, path in paths_by_name.items()
    )


def test_failed_write_leaves_no_partial_output_file(spark, tmp_path):
    def generate_failing_chunks():
        yield b"half"
        raise OSError("executor lost")

    folder = Folder.at(spark, str(tmp_path))
    with pytest.raises(OSError):
        folder.write("out/f.csv", generate_failing_chunks(), folder.subfolder("drafts"))
    with pytest.raises(ValueError):
        folder.write("../f.csv", [b""], folder.subfolder("drafts"))
    assert not folder.exists("out/f.csv")


def test_records_round_trip_through_csv_export(spark, awkward):
    files_df = exports.write_table_csvs(spark, awkward.folder).selectExpr(
        "format_string('outputs_20250101_000000/%s%s', md5(doc_id), file_name) AS file_path",
        "csv_text",
    )
    loaded = load_table_csvs(materialize(files_df))

    source_records = [
        record
        for fragment in awkward.fragments
        if 0 <= fragment.page < 10**9
        for record in fragment.records()
    ]
    expected = [
        (*position, labels, [cell or None for cell in cells])
        for _, *position, labels, cells in source_records
    ]
    assert_rows(
        loaded.records.select("page", "table_no", "row_number", "labels", "cells"),
        expected,
    )
    assert loaded.rejects.isEmpty()


def test_rejected_csv_files_and_records_include_a_reason(spark):
    # Synthetic, deliberately malformed files.
    csv_texts = {
        "null": None,
        "open": 'page,row_number\n1,"',
        "other": "a,b\n",
        "mixed": "page,row_number\n1\nx,1\n1,1",
    }
    files = [
        {"file_path": f"outputs_20250101_000000/{k}_page_1_table_1.csv", "csv_text": v}
        for k, v in csv_texts.items()
    ]

    rejects_df = load_table_csvs(make_df(spark, "past_exports", files)).rejects.drop(
        "file_path"
    )

    file_rejects = [
        (None, reason, None) for reason in ("no_text", "broken_quoting", "bad_header")
    ]
    assert_rows(
        rejects_df,
        [*file_rejects, (1, "field_count", "1"), (2, "not_an_integer", "x,1")],
    )


@pytest.mark.parametrize("managed", [True, False])
def test_save_as_table_overwrites_existing_rows(spark, tmp_path, managed):
    name = f"replaced_{managed}"
    location = None if managed else str(tmp_path)
    save_as_table(make_key_value_df(spark, ("old", 1)), name, location=location)
    save_as_table(
        make_key_value_df(spark, ("new", 2), (None, None)), name, location=location
    )
    assert_rows(spark.table(name), [("new", 2), (None, None)])


def test_named_table_uses_header_with_most_records(spark, corpus):
    header_groups = group_by(
        corpus.headed, lambda fragment: tuple(fragment.table.labels)
    ).values()
    largest_group = max(
        header_groups,
        key=lambda group: sum(len(fragment.table.records) for fragment in group),
    )
    rows = [record for fragment in largest_group for record in fragment.records()]
    expected = [
        (*key, i, labels[i], cell)
        for *key, labels, cells in rows
        for i, cell in enumerate(cells)
    ]
    assert_rows(
        exports.to_named_table(spark, corpus.folder).drop("column_name"), expected
    )


def test_flat_tables_expand_cells_into_top_level_columns(spark, tmp_path):
    labels = ["a.b `c`", "DOC_ID", "x", "X"]
    cells = ["1", "2", None, "4"]
    data_dir = write_corpus(
        tmp_path,
        raw_tables=[
            make_fragment([labels, cells]),
            make_fragment([["7"], ["Note"]], 2, 3),
        ],
    )

    exports.to_named_table(spark, data_dir, str(tmp_path), labels)
    records.combine_tables(spark, data_dir, str(tmp_path))

    named_df, combined_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("named_table", "combined")
    )
    assert named_df.columns == [
        "doc_id",
        "page",
        "table_no",
        "row_number",
        "a.b `c`",
        "DOC_ID__2",
        "x__3",
        "X__4",
    ]
    assert combined_df.columns == [
        "doc_id",
        "table",
        "page",
        "row_number",
        "col_1",
        "col_2",
        "col_3",
        "col_4",
    ]
    assert collect_rows(named_df) == [("a.pdf", 1, 1, 1, *cells)]
    padded_rows = [
        ("a.pdf", 3, 2, row_number, cell, None, None, None)
        for row_number, cell in ((1, "7"), (2, "Note"))
    ]
    assert_rows(combined_df, [("a.pdf", 1, 1, 1, *cells), *padded_rows])


def test_replace_by_key_preserves_earlier_read_snapshot(spark, tmp_path):
    table = VersionedPartitions(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert table.is_new() and table.read().isEmpty()

    table.replace(make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    snapshot_df = table.read()
    table.replace(
        make_key_value_df(spark, ("a", 5), ("a", 6)),
        keys=make_key_value_df(spark, ("a", 0), ("b", 0)),
    )
    table.replace(make_key_value_df(spark, ("c", 7), ("d", 8)))

    reopened_table = VersionedPartitions(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]
    )
    assert_rows(reopened_table.read(), [("a", 5), ("a", 6), ("c", 7), ("d", 8)])
    assert snapshot_df.count() == 4


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    for values in (range(2), range(2, 5)):
        table = VersionedPartitions(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], kept_versions=1
        )
        for value in values:
            table.replace(make_key_value_df(spark, ("a", value)))
    assert_rows(table.read(), [("a", 4)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rows").select("version", "value"),
        [(0, 0), (1, 1), (4, 4)],
    )


def test_replace_rewrites_only_affected_partitions_even_when_emptied(spark, tmp_path):
    initial_rows = [(key, value) for key in "abcdefgh" for value in (1, 2)]
    VersionedPartitions(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], partitions=4
    ).replace(make_key_value_df(spark, *initial_rows))
    table = VersionedPartitions(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], salt=col("value") % 2
    )
    affected_df = table.read(around=make_key_value_df(spark, ("a", 0)))
    unaffected_files = set(table.read().inputFiles()) - set(affected_df.inputFiles())

    table.replace(make_key_value_df(spark), keys=affected_df)

    assert_rows(table.read(), set(initial_rows) - set(collect_rows(affected_df)))
    assert unaffected_files and unaffected_files == set(table.read().inputFiles())


def test_append_and_replace_are_atomic_and_idempotent(spark, tmp_path):
    batch_table = BatchFolders(spark, f"{tmp_path}/batches", KEY_VALUE_SCHEMA)
    keyed_table = VersionedPartitions(
        spark, f"{tmp_path}/keyed", KEY_VALUE_SCHEMA, ["key"]
    )
    assert batch_table.read().isEmpty()
    for _ in range(2):
        batch_table.append(make_key_value_df(spark, ("a", 1)), 0)
        keyed_table.replace(make_key_value_df(spark, ("a", 1)))

    failing_df = make_key_value_df(spark, ("a", 2)).withColumn(
        "value", raise_error("executor lost").cast("int")
    )
    for write in (
        lambda: batch_table.append(failing_df, 1),
        lambda: keyed_table.replace(failing_df),
    ):
        with pytest.raises(Exception, match="executor lost"):
            write()

    for df in (
        batch_table.read(),
        spark.read.parquet(f"{tmp_path}/batches").drop("batch"),
        keyed_table.read(),
    ):
        assert_rows(df, [("a", 1)])
    assert batch_table.has_batch(0) and not batch_table.has_batch(1)


def test_write_table_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("kept")
    with pytest.raises(AnalysisException):
        write_table(make_key_value_df(spark), str(tmp_path))
    assert (tmp_path / "keep.txt").exists()


def test_scratch_scope_removes_only_its_own_tables(spark):
    def materialize_file():
        return Path(
            materialize(spark.range(1, numPartitions=1))
            .inputFiles()[0]
            .removeprefix("file://")
        )

    unscoped_file = materialize_file()
    with scratch_scope(spark):
        scoped_file = materialize_file()
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def test_explicit_session_settings_override_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "Pacific/Auckland"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith(
        "RocksDBStateStoreProvider"
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "s3a://b/c/"}
    )
    assert shared_root(configured_session) == "s3a://b/c"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
