"""Read only the pages selected by parsing profiles from a folder of PDFs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    concat,
    inline,
    when,
)

from gridmill.functions.arrays import bind, count_where, record, unpack
from gridmill.functions.page_specs import page_ranges
from gridmill.schemas import PAGE_KEY
from gridmill.sources.pages import load_pages, page_index
from gridmill.workspace import materialize


def read_selected_pages(
    spark: SparkSession,
    location: str,
    profiles: DataFrame,
    output: str,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Return one row per profile and page that its ``page_spec`` selects from the PDFs in ``location``.

    Each page has ``n_lines``, ``words`` in drawing order and the bounding box of both, or is marked ``failed``.
    Only selected pages are decoded, each once regardless of how many profiles select it. Unreadable files and
    unreadable selected pages are written to ``quarantine`` in ``output``, with the ``reason``.
    """
    index = materialize(page_index(spark, location, inventory))
    selected = materialize(
        _selected_page_numbers(profiles, index.agg(F.max("page")).first()[0] or 0)
    )
    loaded = load_pages(index.join(selected, "page", "semi"), location)
    pages = materialize(
        loaded.select(
            *PAGE_KEY,
            "n_pages",
            "decode_error",
            "page_height",
            unpack(_page_contents()),
        )
    )

    error_columns = [*PAGE_KEY, col("decode_error").alias("reason")]
    unreadable = (
        index.filter("page IS NULL")
        .select(error_columns)
        .union(pages.select(error_columns).filter("reason IS NOT NULL"))
    )
    unreadable.write.parquet(f"{output}/quarantine")
    return pages.join(selected, "page").selectExpr(
        "profile_id",
        *PAGE_KEY,
        "n_pages",
        "decode_error IS NOT NULL AS failed",
        *pages.columns[4:],
    )


def _selected_page_numbers(profiles: DataFrame, max_page: int) -> DataFrame:
    """Explode each profile's ranges into page numbers up to ``max_page``, so that selection is an equi-join."""
    ranges = profiles.select("profile_id", inline(page_ranges(col("page_spec"))))
    clipped = ranges.selectExpr(
        "profile_id", "greatest(first, 1) AS first", f"least(last, {max_page}) AS last"
    )
    return (
        clipped.filter("first <= last")
        .selectExpr("profile_id", "explode(sequence(first, last)) AS page")
        .distinct()
    )


def _page_contents() -> Column:
    def summarize_marks(marks: Column) -> Column:
        xs, ys = (concat(marks[f"{axis}0"], marks[f"{axis}1"]) for axis in "xy")
        return record(
            n_lines=when(
                marks.isNotNull(),
                count_where(marks, lambda mark: mark["word"].isNull()),
            ),
            words=array_compact(marks["word"]),
            x0=array_min(xs),
            y0=array_min(ys),
            x1=array_max(xs),
            y1=array_max(ys),
        )

    return bind("marks", summarize_marks)
