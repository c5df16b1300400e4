"""Render repaired tables as CSV content for ``write_files``.

Files are UTF-8 with a line feed after every line. A file that can span a whole document is rendered
in parts, one per page block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gridmill.functions.csv_text import trailing_fields
from gridmill.functions.labels import positional_labels
from gridmill.functions.naming import combined_file_name, table_file_name
from gridmill.functions.reuse import built_once
from gridmill.operators.alignment import align_fragments, build_aligned_tables
from gridmill.operators.blocks import BLOCK_KEY, page_block, replicate_per_block
from gridmill.operators.combining import compute_document_widths
from gridmill.operators.stitching import assign_logical_tables
from gridmill.schemas import FRAGMENT_KEY

# Schema of the manifest produced by writing the output of ``table_and_combined_files``.
MANIFEST_SCHEMA = "doc_id string, file_name string, kind string, n_records bigint, path string, size_bytes bigint"


def render_records(tables: DataFrame) -> DataFrame:
    """Replace the ``records`` of repaired tables with the ``rendered`` CSV fields used to build every file."""
    return tables.withColumn("rendered", _rendered_records()).drop("records")


def table_and_combined_files(
    rendered: DataFrame, merge_across_pages: bool = False
) -> DataFrame:
    """Render one file per table and one per document. Merging across pages requires ``with_link_metadata`` output."""
    per_table_files = (
        stitched_files(assign_logical_tables(rendered))
        if merge_across_pages
        else table_files(rendered)
    )
    return with_combined_files(per_table_files, rendered)


def with_combined_files(per_table_files: DataFrame, rendered: DataFrame) -> DataFrame:
    """Union ``per_table_files`` with the ``combined_files`` of the ``rendered`` fragments."""
    common_columns = ["doc_id", "file_name", "kind", "part", "n_records", "text"]
    return per_table_files.select(common_columns).union(
        combined_files(rendered).select(common_columns)
    )


def table_files(rendered: DataFrame) -> DataFrame:
    """Render one file per fragment with ``page``, ``row_number`` and the cells, using its labels as the header."""
    return rendered.select(
        *FRAGMENT_KEY,
        table_file_name().alias("file_name"),
        lit("table").alias("kind"),
        expr("bigint(NULL) AS part"),
        expr("bigint(size(rendered)) AS n_records"),
        concat(_labelled_header(), _csv_lines("page")).alias("text"),
    )


def combined_files(rendered: DataFrame) -> DataFrame:
    """Render one file per document, with all records aligned by position and padded to the document's width.

    ``rendered`` is read several times, so materialize it first.
    """
    blocks = rendered.withColumn("block", page_block()).join(
        replicate_per_block(compute_document_widths(rendered), rendered), BLOCK_KEY
    )
    lines = _csv_lines("table_no", "page", padding="repeat(',', n_cols - size(labels))")
    parts = _concat_block_lines(blocks, lines, "n_cols", "first_page", "last_page")
    header = concat(
        lit("table,page,row_number"),
        trailing_fields(positional_labels(col("n_cols"))),
        lit("\n"),
    )
    return parts.select(
        "doc_id",
        combined_file_name().alias("file_name"),
        lit("combined").alias("kind"),
        "n_cols",
        *_file_part_columns(header, col("block") == page_block("last_page")),
    )


def empty_combined_files(documents: DataFrame) -> DataFrame:
    """Render a combined file containing a single line feed, for documents without tables."""
    return documents.select(
        "doc_id",
        combined_file_name().alias("file_name"),
        lit("combined").alias("kind"),
        expr("bigint(NULL) AS part"),
        expr("0L AS n_records"),
        lit("\n").alias("text"),
    )


def stitched_files(linked_fragments: DataFrame) -> DataFrame:
    """Build one file per logical table from rendered, linked fragments, named after the table's first fragment."""
    lines = _csv_lines("page", skipped="n_dropped")
    trimmed = linked_fragments.withColumn(
        "rendered", expr("slice(rendered, n_dropped + 1, n_records)")
    )
    parts = _concat_block_lines(
        trimmed, lines, "logical_table", "first_page", "first_table_no", "labels"
    )
    # A table that reaches the last page of a block may continue in the next block.
    is_last = col("block") == page_block("piece_end + 1L")
    return parts.select(
        "doc_id",
        "logical_table",
        table_file_name("doc_id", "first_page", "first_table_no").alias("file_name"),
        lit("table").alias("kind"),
        *_file_part_columns(_labelled_header(), is_last),
    )


def aligned_files(tables: DataFrame) -> DataFrame:
    """Build ``stitched_files`` from repaired fragments, aligning later pages that have a missing or extra column."""
    aligned = render_records(build_aligned_tables(align_fragments(tables))).withColumns(
        {"block": page_block(), "n_dropped": lit(0), "n_records": size("rendered")}
    )
    return stitched_files(
        aligned.withColumnsRenamed(
            {"head_page": "first_page", "head_table_no": "first_table_no"}
        )
    )


def _concat_block_lines(
    fragments: DataFrame, lines: Column, *file_columns: str
) -> DataFrame:
    """Concatenate the CSV lines for each page block and file, in page and table order."""
    sorted_lines = sort_array(collect_list(struct("page", "table_no", "lines")))[
        "lines"
    ]
    return (
        fragments.withColumn("lines", lines)
        .groupBy(*BLOCK_KEY, *file_columns)
        .agg(
            array_join(sorted_lines, "").alias("lines"),
            expr("sum(size(rendered)) AS n_records"),
            expr("max(page) AS piece_end"),
        )
    )


def _file_part_columns(header: Column, is_last: Column) -> list[Column]:
    is_first = col("block") == page_block("first_page")
    return [
        when(~(is_first & is_last), col("block")).alias("part"),
        col("n_records"),
        concat_ws("", when(is_first, header), "lines").alias("text"),
    ]


def _csv_lines(
    *leading_columns: str, skipped: str = "0", padding: str = "''"
) -> Column:
    """Render a fragment's CSV lines from ``leading_columns``, the row number, the cells and ``padding``."""
    prefix_exprs = ", ".join([*leading_columns, f"{skipped} + i + 1"])
    line_expr = f"concat(concat_ws(',', {prefix_exprs}), cells, {padding}, char(10))"
    return expr(f"array_join(transform(rendered, (cells, i) -> {line_expr}), '')")


def _labelled_header() -> Column:
    return concat(lit("page,row_number"), trailing_fields("labels"), lit("\n"))


@built_once
def _rendered_records() -> Column:
    return transform("records", trailing_fields)
