"""Detection of multi-row headers from cells that span multiple columns.

Header cells are hierarchical: a top-level label spans group labels, which span individual column labels. The cells
covering a column, read top to bottom, form its *label path*, such as ``Results / 2025 / Win``. The end of the
header is determined by geometry alone, so numeric labels are supported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    exists,
    flatten,
    greatest,
    inline_outer,
    lit,
    size,
    transform,
    transform_values,
    try_element_at,
)

from gridmill.functions.arrays import bind, count_where, record
from gridmill.functions.labels import PATH_SEPARATOR, default_labels
from gridmill.functions.reuse import built_once
from gridmill.functions.text import clean_cell, non_blank_cells
from gridmill.layout.tables import placed_words, with_ruled_tables
from gridmill.layout.words import cell_texts, ruled_grid
from gridmill.options import DetectionSettings
from gridmill.schemas import FRAGMENT_KEY


def detect_table_headers(
    pages: DataFrame, settings: DetectionSettings = DetectionSettings()
) -> DataFrame:
    """Return one row per ruled table, with its ``n_header_rows`` and one ``label_paths`` entry per column.

    The header extends through the first row in which no multi-column cell starts, or is just the top row if there is
    no such row. The output is structured like repaired tables, with the joined paths as ``labels`` and the cleaned
    rows below the header as ``records``, so it can be stitched, combined and exported in the same way.
    """
    return detect_table_headers_outer(pages, settings).filter("table_no IS NOT NULL")


def detect_table_headers_outer(
    pages: DataFrame, settings: DetectionSettings
) -> DataFrame:
    """Like ``detect_table_headers``, but keep one row with a null ``table_no`` for each page without tables."""
    exploded_tables = inline_outer(_tables_with_headers(settings.text_tolerance))
    return with_ruled_tables(pages, settings).select(
        *pages.drop("edges", "words").columns, exploded_tables
    )


def header_paths(tables: DataFrame) -> DataFrame:
    """Return one row per table column from ``detect_table_headers``, with its ``label_path`` and ``label``."""
    return tables.selectExpr(
        "*", "posexplode(label_paths) AS (col_idx, label_path)"
    ).selectExpr(
        *FRAGMENT_KEY,
        "col_idx",
        "n_header_rows",
        "label_path",
        "labels[col_idx] AS label"
    )


@built_once
def _tables_with_headers(tolerance: float) -> Column:
    cleaned_texts = transform_values(
        cell_texts(placed_words(), tolerance), lambda _, text: clean_cell(text)
    )
    return bind(
        cleaned_texts,
        lambda texts: transform(
            "tables", lambda table: _table_with_header(table, texts)
        ),
    )


def _table_with_header(table: Column, texts: Column) -> Column:
    rows = table["rows"]["cells"]
    columns = table["columns"]

    def covers_column(cell: Column, column_x: Column) -> Column:
        return (cell["x0"] <= column_x) & (column_x < cell["x1"])

    def has_colspan(cells: Column) -> Column:
        return exists(
            cells,
            lambda cell: count_where(
                columns, lambda column_x: covers_column(cell, column_x)
            )
            > 1,
        )

    def extract_header(n_header_rows: Column) -> Column:
        def build_label_path(column_x: Column) -> Column:
            header_cells = F.filter(
                flatten(F.slice(rows, 1, n_header_rows)),
                lambda cell: covers_column(cell, column_x),
            )
            return non_blank_cells(
                transform(
                    header_cells, lambda cell: try_element_at(texts, cell["cell_no"])
                )
            )

        def build_table(paths: Column) -> Column:
            return record(
                table_no=table["table_no"],
                bbox=table["bbox"],
                has_header=True,
                n_header_rows=n_header_rows,
                label_paths=paths,
                labels=default_labels(
                    transform(paths, lambda path: array_join(path, PATH_SEPARATOR))
                ),
                records=F.slice(
                    ruled_grid(table, texts), n_header_rows + 1, size(rows)
                ),
            )

        return bind(transform(columns, build_label_path), build_table)

    first_row_without_colspan = array_position(
        transform(rows, has_colspan), False
    ).cast("int")
    return bind(greatest(first_row_without_colspan, lit(1)), extract_header)
