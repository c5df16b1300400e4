"""Load CSV files from previous export runs, each with its own header, into one dataset."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    expr,
    forall,
    isnull,
    lit,
    max_by,
    posexplode_outer,
    regexp_extract,
    size,
    struct,
    when,
)

from gridmill.functions.arrays import bind, record, unpack
from gridmill.functions.csv_text import (
    csv_fields,
    csv_records,
    first_record,
    has_valid_quoting,
    strip_byte_order_mark,
)
from gridmill.functions.text import matches
from gridmill.operators.blocks import join_by_document
from gridmill.workspace import materialize, repartition_by_keys

_INTEGER = "[0-9]{1,9}"
_RUN_AND_STEM = r"(?s)^(outputs_[0-9]{8}_[0-9]{6})/([^/]*)"
_TABLE_FILE = rf"{_RUN_AND_STEM}_page_({_INTEGER})_table_({_INTEGER})\.csv\z"
_COMBINED_FILE = rf"{_RUN_AND_STEM}_combined\.csv\z"


@dataclass(frozen=True)
class LoadedCsvs:
    """The valid ``records`` of a CSV load, and its ``rejects``: invalid files and records, each with a reason."""

    records: DataFrame
    rejects: DataFrame


def load_table_csvs(exports: DataFrame) -> LoadedCsvs:
    """Load the per-table files from each document's latest run, preserving each file's column labels."""
    files = _filter_by_path(exports, _TABLE_FILE).withColumn(
        "page", regexp_extract("file_path", _TABLE_FILE, 3).try_cast("int")
    )
    latest_files = join_by_document(
        files, _latest_runs(files), "inner", key="stem"
    ).filter("run = newest_run")
    lines = _validate_lines(latest_files, ("page", "row_number"))
    records = _accepted_lines(lines).select(
        "file_path",
        "record_no",
        "stem",
        expr("try_cast(numbers[0] AS int) AS page"),
        regexp_extract("file_path", _TABLE_FILE, 4).cast("int").alias("table_no"),
        expr("try_cast(numbers[1] AS int) AS row_number"),
        "labels",
        "cells",
    )
    return LoadedCsvs(records, _rejected_lines(lines))


def load_combined_csvs(exports: DataFrame) -> tuple[LoadedCsvs, int]:
    """Load each document's latest combined file. Also return the width to which all records are padded."""
    files = _filter_by_path(exports, _COMBINED_FILE)
    latest_files = files.groupBy("stem").agg(
        max_by(struct("file_path", "csv_text"), "run").alias("file")
    )
    lines = _validate_lines(
        latest_files.select("stem", "file.*"), ("table", "page", "row_number")
    )
    width = lines.agg(F.max(array_size("labels"))).first()[0] or 0
    records = _accepted_lines(lines).selectExpr(
        "file_path",
        "record_no",
        "stem",
        "try_cast(numbers[1] AS int) AS page",
        "try_cast(numbers[0] AS int) AS table_no",
        "try_cast(numbers[2] AS int) AS row_number",
        f"concat(cells, array_repeat(NULL, {width} - size(cells))) AS cells",
    )
    return LoadedCsvs(records, _rejected_lines(lines)), width


def _filter_by_path(exports: DataFrame, pattern: str) -> DataFrame:
    return exports.filter(col("file_path").rlike(pattern)).withColumns(
        {
            "run": regexp_extract("file_path", pattern, 1),
            "stem": regexp_extract("file_path", pattern, 2),
        }
    )


def _latest_runs(files: DataFrame) -> DataFrame:
    return files.groupBy("stem").agg(F.max("run").alias("newest_run"))


def _validate_lines(files: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row per record of each valid file (the header is record 0) and one row per rejected file.

    A header must start with ``key_columns``. A record must have as many fields as its header, with
    integers in those columns. Rows that fail validation have a ``reason``.
    """
    n_keys = len(key_columns)
    lines = _file_records(files, key_columns)
    # A combined file contains a whole document, so repartition its records before parsing them.
    parsed = repartition_by_keys(
        lines.selectExpr("*", "record_no DIV 4096 AS chunk"), "file_path", "chunk"
    ).withColumn("fields", csv_fields(col("record")))
    has_int_keys = forall(
        F.slice("fields", 1, n_keys), lambda field: matches(field, rf"^{_INTEGER}\z")
    )
    record_reason = when(size("fields") != size("labels") + n_keys, "field_count").when(
        ~has_int_keys, "not_an_integer"
    )
    validated = parsed.withColumn(
        "reason",
        when(col("record_no") > 0, record_reason).otherwise(col("file_reason")),
    )
    return materialize(
        validated.selectExpr(
            "file_path",
            "stem",
            "record_no",
            "labels",
            f"slice(fields, 1, {n_keys}) AS numbers",
            f"slice(fields, {n_keys + 1}, size(fields)) AS cells",
            "reason",
            "if(reason IS NULL, NULL, record) AS record",
        )
    )


def _file_records(files: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the unparsed records and ``labels`` of valid files, and one ``file_reason`` row per invalid file."""

    def validate_file(text: Column) -> Column:
        def build_result(header: Column) -> Column:
            reason = (
                when(text.isNull(), "no_text")
                .when(~has_valid_quoting(text), "broken_quoting")
                .when(
                    ~F.slice(header, 1, len(key_columns)).eqNullSafe(
                        lit(list(key_columns))
                    ),
                    "bad_header",
                )
            )
            labels = F.slice(header, len(key_columns) + 1, size(header))
            return record(file_reason=reason, labels=labels, text=text)

        return bind(csv_fields(first_record(text)), build_result)

    validated = files.select(
        "file_path",
        "stem",
        unpack(bind(strip_byte_order_mark(col("csv_text")), validate_file)),
    )
    is_valid = isnull("file_reason")
    return validated.select(
        "file_path",
        "stem",
        "file_reason",
        when(is_valid, col("labels")).alias("labels"),
        posexplode_outer(when(is_valid, csv_records(col("text")))).alias(
            "record_no", "record"
        ),
    )


def _accepted_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("record_no > 0 AND reason IS NULL")


def _rejected_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("reason IS NOT NULL").select(
        "file_path", "record_no", "reason", "record"
    )
