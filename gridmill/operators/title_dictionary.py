"""Collect standalone titles and find the cells that contain one as a suffix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_set,
    element_at,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    max_by,
    negative,
    right,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gridmill.functions.arrays import bind, first_where, record, runs, unpack
from gridmill.functions.reuse import built_once
from gridmill.functions.text import SPACE, non_blank_cells, is_blank
from gridmill.functions.titles import ends_with_title, follows_space, text_before
from gridmill.operators.blocks import join_by_document, page_block, salted_join
from gridmill.operators.fragments import explode_grid_rows
from gridmill.schemas import FRAGMENT_KEY
from gridmill.workspace import materialize

_CELL_KEY = [*FRAGMENT_KEY, "row_idx", "col_idx"]


def known_titles(rows: Column) -> Column:
    """Return the distinct standalone titles in a cleaned grid, longest first."""
    return transform(
        _sort_longest_first(array_distinct(_standalone_values(rows))),
        lambda entry: entry["title"],
    )


def find_title_suffix(cell: Column, titles: Column) -> Column:
    """Return the longest of the ``known_titles`` that is a suffix of the cell, or null."""
    return first_where(titles, lambda title: ends_with_title(cell, title))


def title_dictionary(cleaned: DataFrame) -> DataFrame:
    """Return each fragment's standalone titles with their occurrence count and rank by length."""
    return cleaned.select(*FRAGMENT_KEY, inline(_dictionary_entries()))


def stand_alone_titles(cleaned: DataFrame) -> DataFrame:
    """Return one row per fragment and distinct standalone ``title``."""
    titles = array_distinct(_standalone_values(col("cell_rows")))
    return cleaned.select(*FRAGMENT_KEY, explode(titles).alias("title"))


def match_title_suffix(cleaned: DataFrame) -> DataFrame:
    """Return the cells that end in a title from the same fragment, split into ``prefix`` and ``title``."""
    matched = _cells_with_titles(cleaned).filter(isnotnull("title"))
    return matched.select(
        *_CELL_KEY, text_before(col("cell"), col("title")).alias("prefix"), "title"
    )


def match_document_titles(cleaned: DataFrame) -> DataFrame:
    """Return the cells that end in a standalone title found only in other fragments of the same document.

    A long document has too many titles and cells to cross join. Instead, each cell emits only the
    suffixes whose length matches one of the document's titles, and an equi-join looks them up.
    The set of lengths stays small regardless of the number of titles.
    """
    titles = materialize(
        stand_alone_titles(cleaned)
        .groupBy("doc_id", "title")
        .agg(F.min("page").alias("title_page"))
    )
    lengths = titles.groupBy("doc_id").agg(
        collect_set(F.length("title")).alias("lengths")
    )

    cell = col("cell")
    unmatched = (
        _cells_with_titles(cleaned)
        .filter(isnull("title") & cell.rlike(SPACE))
        .drop("title")
    )
    suffix_lengths = F.filter("lengths", lambda length: follows_space(cell, length))
    suffixes = join_by_document(unmatched, lengths, "inner", pages=cleaned).select(
        *_CELL_KEY,
        "cell",
        explode(transform(suffix_lengths, lambda length: right(cell, length))).alias(
            "title"
        )
    )
    match = struct(
        text_before(cell, col("title")).alias("prefix"), "title", "title_page"
    )
    return (
        salted_join(materialize(suffixes), titles, ["doc_id", "title"], page_block())
        .groupBy(_CELL_KEY)
        .agg(max_by(match, F.length("title")).alias("longest"))
        .select(*_CELL_KEY, "longest.*")
    )


def _cells_with_titles(cleaned: DataFrame) -> DataFrame:
    """Return one row per cell, with the ``title`` from the same fragment that it ends in, if any."""
    rows = explode_grid_rows(
        cleaned.select(*FRAGMENT_KEY, unpack(_grid_with_titles())), "titles"
    )
    return rows.select(*FRAGMENT_KEY, "row_idx", inline(_matched_cells()))


@built_once
def _grid_with_titles() -> Column:
    return bind(
        "cell_rows", lambda rows: record(cell_rows=rows, titles=known_titles(rows))
    )


@built_once
def _matched_cells() -> Column:
    def match_cell(cell: Column, i: Column) -> Column:
        return record(
            col_idx=i, cell=cell, title=find_title_suffix(cell, col("titles"))
        )

    return transform("cells", match_cell)


@built_once
def _dictionary_entries() -> Column:
    def build_entry(occurrences: Column, i: Column) -> Column:
        title = get(occurrences, 0)["title"]
        return record(title=title, n_rows=size(occurrences), title_rank=i + 1)

    sorted_titles = _sort_longest_first(_standalone_values(col("cell_rows")))
    return transform(
        runs(
            sorted_titles,
            lambda previous, current: previous["title"] != current["title"],
        ),
        build_entry,
    )


def _standalone_values(rows: Column) -> Column:
    """Return the value of each single-value row, if it has at least three characters or is in the second column."""

    def get_standalone_value(row: Column) -> Column:
        value = element_at(non_blank_cells(row), 1)
        is_candidate = (F.length(value) > 2) | ~is_blank(get(row, 1))
        return when(size(non_blank_cells(row)) == 1, when(is_candidate, value))

    return array_compact(transform(rows, get_standalone_value))


def _sort_longest_first(titles: Column) -> Column:
    def with_sort_key(title: Column) -> Column:
        return record(shortness=negative(F.length(title)), title=title)

    return sort_array(transform(titles, with_sort_key))
