"""Catalogs and summary statistics for the tables in a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, inline, isnotnull, size

from gridmill.functions.arrays import or_empty, record
from gridmill.functions.naming import combined_file_name, table_file_name
from gridmill.operators.blocks import join_by_document
from gridmill.operators.fragments import grid_width, is_fragment, to_records
from gridmill.operators.repair import repair_tables
from gridmill.options import RepairOptions
from gridmill.schemas import FRAGMENT_KEY
from gridmill.workspace import materialize


def build_table_catalog(
    fragments: DataFrame, options: RepairOptions = RepairOptions()
) -> DataFrame:
    """Return one row per distinct fragment with its location, raw size and shape after repair."""
    tables = repair_tables(
        fragments.withColumn("n_raw_rows", size("cell_rows")), options
    )
    return tables.selectExpr(
        *FRAGMENT_KEY,
        "bbox.*",
        "page_height",
        "n_raw_rows",
        "has_header",
        "labels",
        "size(labels) AS n_cols",
        "bigint(size(records)) AS n_records",
    ).dropDuplicates(FRAGMENT_KEY)


def compute_fragment_sizes(raw_tables: DataFrame) -> DataFrame:
    """Return each fragment's raw ``n_rows`` and ``n_cols``. Only the sizes are shuffled, not the grids."""
    height = size(or_empty("cell_rows"))
    return (
        raw_tables.filter(is_fragment())
        .select(*FRAGMENT_KEY, height.alias("n_rows"), grid_width().alias("n_cols"))
        .distinct()
    )


def compute_table_widths(raw_tables: DataFrame) -> DataFrame:
    """Extend ``compute_fragment_sizes`` with ``document_cols``, the maximum fragment width in each document."""
    sizes = materialize(compute_fragment_sizes(raw_tables))
    return join_by_document(
        sizes, sizes.groupBy("doc_id").agg(F.max("n_cols").alias("document_cols"))
    )


def output_names(raw_tables: DataFrame) -> DataFrame:
    """List every file name an export would write, with the number of documents that map to it."""
    files = array(
        record(file_name=table_file_name(), kind="table"),
        record(file_name=combined_file_name(), kind="combined"),
    )
    names = raw_tables.filter(is_fragment()).select("doc_id", inline(files)).distinct()
    collisions = (
        names.groupBy("file_name")
        .agg(count("*").alias("n_docs"))
        .filter("n_docs > 1")
        .hint("rebalance")
    )
    return names.join(collisions, "file_name", "left").selectExpr(
        "doc_id", "file_name", "kind", "ifnull(n_docs, 1) AS n_docs"
    )


def count_tables(raw_tables: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the table count, page count and maximum row width of every registered or decoded document."""
    # Reduce the grids to their widths before the deduplication shuffle.
    summaries = raw_tables.select(
        *FRAGMENT_KEY,
        is_fragment().alias("sound"),
        isnotnull("decode_error").alias("failed"),
        grid_width().alias("width"),
    ).distinct()
    decoded = summaries.groupBy("doc_id").agg(
        expr("count_if(sound) AS n_tables"),
        expr("count(DISTINCT if(sound, page, NULL)) AS n_pages"),
        expr("max(if(sound, width, 0)) AS max_width"),
        expr("bool_or(failed) AS failed"),
    )
    registered = registry.selectExpr("doc_id", "true AS registered")
    return decoded.join(registered, "doc_id", "full").fillna(0).fillna(False)


def preview_tables(tables: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` records of every repaired table, with its total record count."""
    truncated = tables.withColumns(
        {
            "n_records": size("records").cast("bigint"),
            "records": F.slice("records", 1, n_rows),
        }
    )
    return to_records(truncated, "n_records")
