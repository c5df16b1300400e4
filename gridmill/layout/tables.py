"""End-to-end table detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    inline,
    inline_outer,
    size,
    sort_array,
    transform,
    when,
)

from gridmill.functions.arrays import bind, or_empty, record, sorted_set
from gridmill.functions.geometry import enclosing_box
from gridmill.functions.reuse import built_once
from gridmill.layout import words as text
from gridmill.layout.blocks import numbered_blocks
from gridmill.layout.cells import find_cells, group_cells
from gridmill.layout.edges import as_edge, edges_by_page, join_edges, snap_edges
from gridmill.layout.regions import numbered_regions
from gridmill.options import DetectionSettings
from gridmill.schemas import PAGE_KEY

# ``lines`` uses drawn rules, ``text`` uses gaps between words, and ``auto`` falls back to ``text`` on
# pages where ``lines`` finds nothing. ``regions`` first splits the page at wide gaps and excludes prose.
# ``mixed`` detects ruled tables, then reassembles unruled tables from the remaining words.
STRATEGIES = ("lines", "text", "auto", "regions", "mixed")

# The ``strategy`` value for fragments detected with rules along only one axis.
_HALF_RULED_STRATEGIES = {"h": "ruled_rows", "v": "ruled_columns"}

# Height of the caption search area above a table, in points.
CAPTION_HEIGHT = 20.0


def page_geometry(segments: DataFrame, words: DataFrame) -> DataFrame:
    """Return one row per page present in either input, with its ``page_height``, ``edges`` and ``words``."""
    page_edges = edges_by_page(segments).withColumnRenamed(
        "page_height", "drawn_height"
    )
    return page_edges.join(text.words_by_page(words), PAGE_KEY, "full").select(
        *PAGE_KEY,
        greatest("page_height", "drawn_height").alias("page_height"),
        or_empty("edges").alias("edges"),
        or_empty("words").alias("words"),
    )


def geometry_from_marks(pages: DataFrame) -> DataFrame:
    """Like ``page_geometry``, but for pages whose lines and words are already in a single ``marks`` array."""
    return pages.withColumns(_sorted_marks()).drop("marks")


def with_ruled_tables(
    pages: DataFrame, settings: DetectionSettings = DetectionSettings()
) -> DataFrame:
    """Add ``tables`` to pages with ``edges`` by running every step of ruled table detection."""
    return group_cells(
        find_cells(_with_rules(pages, settings), settings.intersection_tolerance)
    )


def detect_tables(
    pages: DataFrame,
    settings: DetectionSettings = DetectionSettings(),
    strategy: str = "lines",
) -> DataFrame:
    """Return one fragment per detected table, with its ``table_no``, ``strategy``, ``bbox`` and ``cell_rows``."""
    return detect_tables_outer(pages, settings, strategy).filter("table_no IS NOT NULL")


def detect_tables_outer(
    pages: DataFrame, settings: DetectionSettings, strategy: str
) -> DataFrame:
    """Like ``detect_tables``, but keep one row with a null ``table_no`` for each page without tables."""
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, not {strategy!r}")
    passthrough_cols = pages.drop("edges", "words").columns
    tolerance = settings.text_tolerance
    if strategy == "regions":
        return pages.select(
            *passthrough_cols, inline_outer(_region_fragments(settings))
        )
    if strategy == "mixed":
        return with_ruled_tables(pages, settings).select(
            *passthrough_cols, inline_outer(_mixed_fragments(settings))
        )
    axis_overrides = {
        "h": settings.horizontal_strategy,
        "v": settings.vertical_strategy,
    }
    ruled_axes = [
        axis
        for axis, override in axis_overrides.items()
        if (override or strategy) != "text"
    ]
    if not ruled_axes:
        return pages.select(
            *passthrough_cols, inline_outer(_unruled_fragments(tolerance))
        )
    if len(ruled_axes) == 1:
        pages = _with_rules(pages, settings)
        fragments = _half_ruled_fragments(*ruled_axes, tolerance)
    else:
        pages = with_ruled_tables(pages, settings)
        fragments = when(size("tables") > 0, _ruled_fragments(tolerance))
    if strategy == "auto":
        fragments = coalesce(fragments, _unruled_fragments(tolerance))
    return pages.select(*passthrough_cols, inline_outer(fragments))


def detect_tables_by_axis(
    pages: DataFrame, settings: DetectionSettings = DetectionSettings()
) -> DataFrame:
    """Detect tables using rules on one ``ruled_axis`` and word gaps on the other, trying both axes in one pass."""
    axis_fragments = (
        or_empty(_half_ruled_fragments(axis, settings.text_tolerance))
        for axis in _HALF_RULED_STRATEGIES
    )
    fragments = _with_rules(pages, settings).select(
        *PAGE_KEY, inline(concat(*axis_fragments))
    )
    return fragments.withColumn(
        "ruled_axis",
        when(col("strategy") == _HALF_RULED_STRATEGIES["h"], "h").otherwise("v"),
    )


def table_captions(
    pages: DataFrame,
    settings: DetectionSettings = DetectionSettings(),
    height: float = CAPTION_HEIGHT,
) -> DataFrame:
    """Extract the text directly above each ruled table, excluding words inside any cell."""

    def extract_captions(unassigned_words: Column) -> Column:
        def extract_caption(table: Column) -> Column:
            def build_record(words: Column) -> Column:
                caption = when(
                    size(words) > 0, text.read_text(words, settings.text_tolerance)
                )
                return record(
                    table_no=table["table_no"], caption=caption, n_words=size(words)
                )

            return bind(text.words_above(table, unassigned_words, height), build_record)

        return transform("tables", extract_caption)

    unassigned = F.filter(placed_words(), lambda item: item["cell_no"].isNull())["word"]
    return with_ruled_tables(pages, settings).select(
        *PAGE_KEY, inline(bind(unassigned, extract_captions))
    )


@built_once
def placed_words() -> Column:
    """Pair each of a page's ``words`` with the cell in ``tables`` that contains it, if any."""
    return text.place_words(col("words"), col("tables"))


def _with_rules(pages: DataFrame, settings: DetectionSettings) -> DataFrame:
    return join_edges(
        snap_edges(pages, settings.snap_tolerance),
        settings.join_tolerance,
        settings.edge_min_length,
    )


@built_once
def _sorted_marks() -> dict[str, Column]:
    return {
        "edges": sorted_set(transform("marks", as_edge)),
        "words": sorted_set(transform("marks", text.as_word)),
    }


@built_once
def _ruled_fragments(tolerance: float) -> Column:
    return _populate_tables(placed_words(), tolerance)


def _populate_tables(word_assignments: Column, tolerance: float) -> Column:
    def build_fragments(texts: Column) -> Column:
        def build_fragment(table: Column) -> Column:
            return record(
                table_no=table["table_no"],
                strategy="lines",
                bbox=table["bbox"],
                cell_rows=text.ruled_grid(table, texts),
            )

        return transform("tables", build_fragment)

    return bind(text.cell_texts(word_assignments, tolerance), build_fragments)


@built_once
def _unruled_fragments(tolerance: float) -> Column:
    def build_fragments(words: Column) -> Column:
        page_fragment = record(
            table_no=1,
            strategy="text",
            bbox=enclosing_box(words),
            cell_rows=text.unruled_grid(words, tolerance),
        )
        return when(size(words) > 0, array(page_fragment))

    return bind(text.filter_valid_boxes("words"), build_fragments)


@built_once
def _region_fragments(settings: DetectionSettings) -> Column:
    def build_fragment(table: Column) -> Column:
        return record(
            table_no=table["table_no"],
            strategy="regions",
            bbox=table["bbox"],
            cell_rows=table["cell_rows"],
        )

    return transform(
        F.filter(numbered_regions(settings), lambda region: region["is_table"]),
        build_fragment,
    )


@built_once
def _mixed_fragments(settings: DetectionSettings) -> Column:
    """Return a page's ruled and unruled tables, numbered together top to bottom, then left to right."""

    def build_fragment(block: Column) -> Column:
        return record(
            table_no=block["block_no"],
            strategy="text",
            bbox=block["bbox"],
            cell_rows=block["cell_rows"],
        )

    def build_all_fragments(word_assignments: Column) -> Column:
        unassigned = F.filter(word_assignments, lambda item: item["cell_no"].isNull())[
            "word"
        ]
        unruled = F.filter(
            numbered_blocks(unassigned, settings), lambda block: block["is_table"]
        )
        return concat(
            _populate_tables(word_assignments, settings.text_tolerance),
            transform(unruled, build_fragment),
        )

    def add_sort_key(table: Column) -> Column:
        return record(top=table["bbox"]["y0"], left=table["bbox"]["x0"], table=table)

    sorted_tables = sort_array(
        transform(bind(placed_words(), build_all_fragments), add_sort_key)
    )["table"]
    return transform(sorted_tables, lambda table, i: table.withField("table_no", i + 1))


@built_once
def _half_ruled_fragments(axis: str, tolerance: float) -> Column:
    def build_fragments(banded_words: Column) -> Column:
        grid = text.half_ruled_grid(banded_words, axis, tolerance)
        table = record(
            table_no=1,
            strategy=_HALF_RULED_STRATEGIES[axis],
            bbox=enclosing_box(banded_words),
            cell_rows=grid,
        )
        return when(size(banded_words) > 0, array(table))

    return bind(
        text.between_rules(text.filter_valid_boxes("words"), col("rules"), axis),
        build_fragments,
    )
