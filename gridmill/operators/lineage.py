"""Track row-level lineage from repaired records back to their decoded source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    col,
    flatten,
    get,
    inline,
    size,
    transform,
    when,
    zip_with,
)

from gridmill.functions.arrays import bind, items_between, record, unpack
from gridmill.operators import splitting
from gridmill.operators.cleaning import clean_cells
from gridmill.operators.duplicate_columns import drop_duplicate_columns
from gridmill.operators.headers import promote_header
from gridmill.operators.wrapping import anchors
from gridmill.options import RepairOptions
from gridmill.schemas import FRAGMENT_KEY


def build_record_lineage(fragments: DataFrame) -> DataFrame:
    """Return every record of the default repair with its lineage, including headers as ``row_number`` 0.

    ``source_rows`` holds the ascending indices of the decoded rows that a record was split or merged from, and
    ``raw_rows`` holds those rows verbatim. The indices are propagated through the same expressions that repair the
    grid, so no join or shuffle is needed.
    """
    row_indices = transform("cell_rows", lambda _, i: i)
    grids = clean_cells(
        fragments.withColumns({"raw": col("cell_rows"), "sources": row_indices})
    )
    for pieces in (
        splitting.blank_run_pieces(RepairOptions.min_blank_run),
        splitting.embedded_title_pieces(),
        splitting.numeric_suffix_pieces(),
    ):
        grids = grids.select(
            *FRAGMENT_KEY, "raw", unpack(bind(pieces, _track_split_lineage))
        )
    merged = bind(anchors(RepairOptions.max_wrapped_cells), _track_merge_lineage)
    tables = promote_header(
        drop_duplicate_columns(grids).select(*FRAGMENT_KEY, "raw", unpack(merged))
    )

    def build_lineage_entry(sources: Column, i: Column) -> Column:
        row_number = i + 1 - col("has_header").cast("int")
        return record(
            row_number=row_number,
            cells=when(row_number == 0, col("labels")).otherwise(
                get("records", row_number - 1)
            ),
            source_rows=sources,
            raw_rows=transform(sources, lambda source: get("raw", source)),
        )

    return tables.select(
        *FRAGMENT_KEY, inline(transform("sources", build_lineage_entry))
    )


def _track_split_lineage(pieces: Column) -> Column:
    sources = zip_with(
        pieces,
        "sources",
        lambda split_rows, source: array_repeat(source, size(split_rows)),
    )
    return record(cell_rows=flatten(pieces), sources=flatten(sources))


def _track_merge_lineage(remaining: Column) -> Column:
    def collect_sources(anchor: Column) -> Column:
        start_idx = anchor["source_idx"]
        return array_distinct(
            items_between(col("sources"), start_idx, start_idx + anchor["n_absorbed"])
        )

    return record(
        cell_rows=remaining["cells"], sources=transform(remaining, collect_sources)
    )
