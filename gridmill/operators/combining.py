"""Combine rows from tables with different schemas into one dataset."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    col,
    desc,
    expr,
    lit,
    lower,
    posexplode,
    size,
    struct,
    transform,
)

from gridmill.functions.arrays import resized
from gridmill.functions.labels import column_names
from gridmill.functions.text import blank_to_null
from gridmill.operators.blocks import add_row_offsets
from gridmill.operators.fragments import explode_grid_rows, to_records
from gridmill.schemas import FRAGMENT_KEY, RECORD_KEY

# Columns common to all gaming tables, as a mapping of output name to accepted source labels.
GAMING_COLUMNS = {
    "game_theme": ["game theme"],
    "coin_in": ["coin-in"],
    "coin_out": ["coin-out"],
}


def number_document_rows(fragments: DataFrame) -> DataFrame:
    """Deduplicate and explode fragments, with ``seq`` numbering each document's grid rows by page, table and row."""
    with_offsets = add_row_offsets(
        fragments.select(*FRAGMENT_KEY, "cell_rows"), size("cell_rows")
    )
    return explode_grid_rows(with_offsets, "rows_before").selectExpr(
        *FRAGMENT_KEY, "row_idx", "rows_before + row_idx + 1 AS seq", "cells"
    )


def compute_document_widths(tables: DataFrame) -> DataFrame:
    """Return each document's page range and ``n_cols``, the width of its widest repaired table."""
    return tables.groupBy("doc_id").agg(
        expr("max(size(labels)) AS n_cols"),
        expr("min(page) AS first_page"),
        expr("max(page) AS last_page"),
    )


def combine_tables(tables: DataFrame) -> DataFrame:
    """Union the records of repaired tables by column position, padded to their document's width.

    ``tables`` is read twice, so materialize it first.
    """
    with_offsets = add_row_offsets(
        tables, size("records"), maxima={"n_cols": size("labels")}
    )
    return to_records(with_offsets, "rows_before", "n_cols").select(
        *RECORD_KEY,
        expr("rows_before + row_number AS seq"),
        "n_cols",
        resized(col("cells"), col("n_cols")).alias("cells"),
    )


def align_by_position(records: DataFrame, width: int) -> DataFrame:
    """Expand ``cells`` into columns ``col_1`` to ``col_<width>``, padding shorter rows with nulls."""
    return records.selectExpr(
        "* EXCEPT (cells)", *(f"get(cells, {i}) AS col_{i + 1}" for i in range(width))
    )


def to_flat_table(tables: DataFrame) -> DataFrame:
    """Flatten the records of repaired tables into columns ``col_1`` to ``col_N``, where N is the maximum width."""
    width = tables.agg(F.max(size("labels"))).first()[0] or 0
    records = to_records(tables).selectExpr(
        "doc_id", "table_no AS table", "page", "row_number", "cells"
    )
    return align_by_position(records, width)


def align_by_label(
    tables: DataFrame,
    columns: Mapping[str, Sequence[str]] = GAMING_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the records of every table that has all the requested columns, in any position.

    ``columns`` maps each output name to its accepted lowercase labels. If a table has several of
    them, the leftmost is used. Blank cells become null. ``keep`` lists additional table or record
    columns to pass through.
    """
    matched = tables.withColumn("found", find_label_positions(columns)).filter(
        "array_min(found) > 0"
    )
    values = (
        blank_to_null(expr(f"element_at(cells, found[{i}])")).alias(name)
        for i, name in enumerate(columns)
    )
    records = to_records(
        matched, "found", *(name for name in keep if name not in ("labels", "cells"))
    )
    return records.select(*RECORD_KEY, *values, *keep)


def find_label_positions(columns: Mapping[str, Sequence[str]]) -> Column:
    """Return the 1-based position in ``labels`` of each of ``columns`` (see ``align_by_label``), or 0 if missing."""

    def find_position(aliases: Sequence[str]) -> Column:
        return array_position(
            transform("labels", lambda label: lower(label).isin(*aliases)), True
        )

    return array(*map(find_position, columns.values())).cast("array<int>")


def get_most_common_labels(tables: DataFrame) -> list[str]:
    """Return the printed header with the most records (the earliest on a tie), or an empty list if there is none."""
    headers = (
        tables.filter("has_header")
        .groupBy("labels")
        .agg(
            expr("sum(size(records)) AS n_records"),
            F.min(struct(*FRAGMENT_KEY)).alias("first_seen"),
        )
    )
    top_header = headers.orderBy(desc("n_records"), "first_seen").first()
    return top_header["labels"] if top_header else []


def labels_to_column_names(spark: SparkSession, labels: Sequence[str]) -> list[str]:
    """Convert ``labels`` to the column names used by ``to_named_table``."""
    names = column_names(lit(list(labels)).cast("array<string>"), reserved=RECORD_KEY)
    return spark.sql("VALUES (0)").select(names).first()[0]


def to_named_table(tables: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the records of all tables whose printed header equals ``labels``, with one named column per label."""
    matches_header = col("has_header") & (
        col("labels") == lit(list(labels)).cast("array<string>")
    )
    records = to_records(tables.filter(matches_header)).drop("labels")
    return align_by_position(records, len(labels)).toDF(
        *RECORD_KEY, *labels_to_column_names(tables.sparkSession, labels)
    )


def unpivot_named_table(named_table: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Unpivot ``to_named_table`` output to one row per record and column, with its ``label`` and ``column_name``."""
    names = named_table.columns[len(RECORD_KEY) :]
    positions = [f"col_{i}" for i in range(len(names))]
    fields = {
        "label": lit(list(labels)),
        "column_name": lit(names),
        "cell": array(*positions),
    }
    zipped = arrays_zip(
        *(values.cast("array<string>").alias(name) for name, values in fields.items())
    )
    cells = named_table.toDF(*RECORD_KEY, *positions).select(
        *RECORD_KEY, posexplode(zipped).alias("col_idx", "entry")
    )
    return cells.select(*RECORD_KEY, "col_idx", "entry.*")
