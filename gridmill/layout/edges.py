"""Conversion of drawn segments into clean horizontal and vertical rules.

An edge has an ``axis`` (``h`` or ``v``), a position ``pos`` perpendicular to that axis and an extent from
``lo`` to ``hi`` along it. A rule also has the index of the ``line`` it was snapped to. Tolerances
can be passed as columns, so a single job can evaluate several values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_set,
    count,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gridmill.functions.arrays import (
    bind,
    flat_map,
    deduplicate_consecutive,
    record,
    runs,
)
from gridmill.functions.geometry import is_finite
from gridmill.functions.reuse import built_once
from gridmill.options import DetectionSettings
from gridmill.schemas import BBOX_FIELDS, PAGE_KEY


def as_edge(segment: Column) -> Column:
    """Convert a segment to an edge, or return null if it is diagonal, zero-length or not finite."""
    x0, y0, x1, y1 = (segment[field] for field in BBOX_FIELDS)

    def build_edge(axis: str, pos: Column, *endpoints: Column) -> Column:
        # Adding 0 normalizes -0.0 to 0.0; a set would otherwise treat them as distinct.
        return record(
            axis=axis,
            pos=pos + 0,
            lo=least(*endpoints) + 0,
            hi=greatest(*endpoints) + 0,
        )

    is_horizontal, is_vertical = y0 == y1, x0 == x1
    edge = when(is_horizontal, build_edge("h", y0, x0, x1)).otherwise(
        build_edge("v", x0, y0, y1)
    )
    return when((is_horizontal != is_vertical) & is_finite(x0, y0, x1, y1), edge)


def ruling_edges(segments: DataFrame) -> DataFrame:
    """Return one row per distinct edge on each page, with its number of source segments."""
    edges = (
        segments.select(*PAGE_KEY, _edge_of_row().alias("edge"))
        .filter("edge IS NOT NULL")
        .select(*PAGE_KEY, "edge.*")
    )
    return edges.groupBy(edges.columns).agg(count("*").alias("n_segments"))


def edges_by_page(segments: DataFrame) -> DataFrame:
    """Return one row per page with its ``page_height`` and its sorted, deduplicated ``edges``."""
    edges = sort_array(collect_set(_edge_of_row()))
    return segments.groupBy(PAGE_KEY).agg(
        F.max("page_height").alias("page_height"), edges.alias("edges")
    )


def snap_edges(
    pages: DataFrame, tolerance: Column | float = DetectionSettings.snap_tolerance
) -> DataFrame:
    """Add ``clusters``: runs of parallel ``edges``, each within ``tolerance`` of the next, with their mean ``pos``."""
    return pages.withColumn("clusters", _cluster_edges(tolerance))


def join_edges(
    pages: DataFrame,
    tolerance: Column | float = DetectionSettings.join_tolerance,
    min_length: float = DetectionSettings.edge_min_length,
) -> DataFrame:
    """Add ``rules`` by merging each cluster's edges across gaps up to ``tolerance``; drop any under ``min_length``."""
    return pages.withColumn("rules", _merge_edges_into_rules(tolerance, min_length))


def list_snapped_edges(pages: DataFrame) -> DataFrame:
    """Return one row per edge from ``snap_edges``, with its ``raw_pos`` and its cluster's number and ``pos``."""
    edges = _explode_by_axis(pages, "clusters").selectExpr(
        "*", "explode(item.edges) AS edge"
    )
    return edges.selectExpr(
        *PAGE_KEY,
        "axis",
        "edge.pos AS raw_pos",
        "edge.lo",
        "edge.hi",
        "number AS cluster_no",
        "item.pos",
    )


def list_rules(pages: DataFrame) -> DataFrame:
    """Return one row per rule from ``join_edges``, numbered by position within each page and axis."""
    rules = _explode_by_axis(pages, "rules")
    return rules.selectExpr(
        *PAGE_KEY,
        "axis",
        "number AS edge_no",
        "item.pos",
        "item.lo",
        "item.hi",
        "item.n_pieces",
    )


def _explode_by_axis(pages: DataFrame, array_col: str) -> DataFrame:
    """Explode an array column into one row per ``item``, with its ``axis`` and 1-based ``number`` within that axis."""
    return (
        pages.selectExpr(*PAGE_KEY, array_col, "explode(array('h', 'v')) AS axis")
        .selectExpr(
            "*",
            f"posexplode(filter({array_col}, each -> each.axis = axis)) AS (position, item)",
        )
        .selectExpr(*PAGE_KEY, "axis", "position + 1 AS number", "item")
    )


@built_once
def _edge_of_row() -> Column:
    return as_edge(struct(*BBOX_FIELDS))


@built_once
def _cluster_edges(tolerance: Column | float) -> Column:
    def starts_new_cluster(previous: Column, edge: Column) -> Column:
        return (edge["pos"] - previous["pos"] > tolerance) | (
            edge["axis"] != previous["axis"]
        )

    def build_cluster(edges: Column) -> Column:
        mean_pos = aggregate(edges["pos"], lit(0.0), lambda acc, pos: acc + pos) / size(
            edges
        )
        return record(axis=get(edges, 0)["axis"], pos=mean_pos, edges=edges)

    return transform(runs("edges", starts_new_cluster), build_cluster)


@built_once
def _merge_edges_into_rules(tolerance: Column | float, min_length: float) -> Column:
    """Merge intervals: sort starts and ends independently, then split where ``starts[i] - ends[i - 1] > tolerance``."""

    def merge_cluster(cluster: Column, line: Column) -> Column:
        def merge_intervals(sorted_bounds: Column) -> Column:
            starts = sorted_bounds["lo"]
            ends = sorted_bounds["hi"]

            def build_rule(first: Column, last: Column) -> Column:
                extent = {"lo": get(starts, first), "hi": get(ends, last)}
                return record(
                    axis=cluster["axis"],
                    line=line,
                    pos=cluster["pos"],
                    **extent,
                    n_pieces=last - first + 1,
                )

            return deduplicate_consecutive(
                starts, lambda lo, i: lo - get(ends, i - 1) > tolerance, build_rule
            )

        edges = cluster["edges"]
        return bind(
            record(lo=sort_array(edges["lo"]), hi=sort_array(edges["hi"])),
            merge_intervals,
        )

    return F.filter(
        flat_map("clusters", merge_cluster),
        lambda rule: rule["hi"] - rule["lo"] >= min_length,
    )
