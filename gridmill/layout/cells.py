"""Detection of the cells enclosed by a page's rules, and grouping of connected cells into tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    arrays_overlap,
    flatten,
    forall,
    get,
    inline_outer,
    shiftleft,
    size,
    sort_array,
    transform,
    when,
)

from gridmill.functions.arrays import (
    bind,
    first_of_runs,
    first_where,
    flat_map,
    items_between,
    deduplicate_consecutive,
    record,
    runs,
)
from gridmill.functions.geometry import enclosing_box
from gridmill.functions.reuse import built_once
from gridmill.options import DetectionSettings
from gridmill.schemas import BBOX_FIELDS, PAGE_KEY

# Number of horizontal rules processed per band. Each band pre-filters the rules that overlap it,
# which avoids comparing distant rules on dense pages.
_RULES_PER_BAND = 32


def find_cells(
    pages: DataFrame, slack: float = DetectionSettings.intersection_tolerance
) -> DataFrame:
    """Add ``cells``: the smallest closed rectangle at each intersection of ``rules``.

    ``slack`` is the intersection tolerance. A missing inner rule produces one merged cell. Cells are
    sorted top to bottom, then left to right. Each has a ``cell_no``, a bounding box and four ``corners``,
    encoded as integer IDs that sort in the same order.
    """
    return pages.withColumn("cells", _cells(slack))


def group_cells(pages: DataFrame) -> DataFrame:
    """Add ``tables``: the connected components of two or more ``cells`` linked by shared corners.

    A table has a ``table_no``, a ``bbox``, ``n_cells``, the left x coordinate of each of its ``columns``,
    and its ``rows``, each with its ``top``, its maximum ``bottom`` and its ``cells``.
    """
    return pages.withColumn("tables", _tables())


def list_cells(pages: DataFrame) -> DataFrame:
    """Explode the output of ``find_cells`` into one row per cell."""
    return (
        pages.select(*PAGE_KEY, inline_outer("cells"))
        .filter("cell_no IS NOT NULL")
        .drop("corners")
    )


def list_tables(pages: DataFrame) -> DataFrame:
    """Explode the output of ``group_cells`` into one row per table, with its bounding box and dimensions."""
    tables = pages.select(*PAGE_KEY, inline_outer("tables")).filter(
        "table_no IS NOT NULL"
    )
    return tables.selectExpr(
        *PAGE_KEY,
        "table_no",
        "bbox.*",
        "n_cells",
        "size(rows) AS n_rows",
        "size(columns) AS n_cols"
    )


@built_once
def _cells(slack: float) -> Column:
    def extend_rule(rule: Column) -> Column:
        return record(
            line=rule["line"].cast("bigint"),
            pos=rule["pos"],
            lo=rule["lo"] - slack,
            hi=rule["hi"] + slack,
        )

    def get_axis_rules(rules: Column, axis: str) -> Column:
        return transform(
            F.filter(rules, lambda rule: rule["axis"] == axis), extend_rule
        )

    def build_cell(rectangle: Column, i: Column) -> Column:
        return record(
            cell_no=i + 1,
            **{name: rectangle[name] for name in (*BBOX_FIELDS, "corners")}
        )

    by_axis = bind(
        "rules",
        lambda rules: record(
            h=get_axis_rules(rules, "h"), v=get_axis_rules(rules, "v")
        ),
    )
    candidates = sort_array(
        bind(by_axis, lambda rules: _rectangles(rules["h"], rules["v"]))
    )
    return transform(
        first_of_runs(candidates, lambda rectangle: rectangle["corner"]), build_cell
    )


def _rectangles(horizontals: Column, verticals: Column) -> Column:
    """Find candidates for the smallest closed rectangle at each corner, one band at a time."""

    def search_band(first: Column, last: Column) -> Column:
        tops = items_between(horizontals, first, last)
        min_y = get(horizontals, first)["pos"]
        max_y = get(horizontals, last)["pos"]

        def filter_horizontals(y_limit: Column) -> Column:
            return F.filter(
                horizontals, lambda rule: rule["pos"].between(min_y, y_limit)
            )

        def find_rectangles(sides: Column) -> Column:
            nearby_rules = bind(array_max(sides["hi"]), filter_horizontals)
            return bind(
                nearby_rules,
                lambda bottoms: flat_map(
                    tops, lambda top: _rectangles_under(top, sides, bottoms)
                ),
            )

        return bind(
            F.filter(
                verticals, lambda rule: (rule["lo"] <= max_y) & (rule["hi"] >= min_y)
            ),
            find_rectangles,
        )

    return flatten(
        deduplicate_consecutive(
            horizontals, lambda _, i: i % _RULES_PER_BAND == 0, search_band
        )
    )


def _rectangles_under(top: Column, verticals: Column, horizontals: Column) -> Column:
    """Find the candidate rectangles whose upper side is the rule ``top``."""

    def is_below_top(rule: Column) -> Column:
        return (
            (rule["pos"] > top["pos"])
            & (rule["lo"] <= top["hi"])
            & (rule["hi"] >= top["lo"])
        )

    def find_rectangles(sides: Column) -> Column:
        bottoms = bind(
            F.filter(horizontals, is_below_top),
            lambda lower_rules: _take_until_closed(lower_rules, sides),
        )
        rectangles = flat_map(
            bottoms, lambda bottom: _rectangles_between(top, bottom, sides)
        )
        return when(size(sides) > 1, rectangles).otherwise(array())

    return bind(
        F.filter(verticals, lambda side: _intersects(top, side)), find_rectangles
    )


def _take_until_closed(lower_rules: Column, sides: Column) -> Column:
    """Return ``lower_rules`` up to and including the first that intersects all ``sides`` extending downward.

    Later rules can only produce larger rectangles. In a complete grid, the first rule already qualifies.
    """

    def closes_all_sides(bottom: Column) -> Column:
        return forall(
            sides,
            lambda side: _intersects(bottom, side)
            | (side["hi"] < get(lower_rules, 0)["pos"]),
        )

    def take_through(last_rule: Column) -> Column:
        return F.filter(
            lower_rules,
            lambda rule: last_rule.isNull() | (rule["pos"] <= last_rule["pos"]),
        )

    nearest = F.slice(lower_rules, 1, 1)
    return when(forall(nearest, closes_all_sides), nearest).otherwise(
        bind(first_where(lower_rules, closes_all_sides), take_through)
    )


def _rectangles_between(top: Column, bottom: Column, sides: Column) -> Column:
    """Build rectangles between adjacent ``sides`` that intersect ``bottom``. The structs sort by corner, then area."""

    def pair_adjacent_sides(closed_sides: Column) -> Column:
        def build_rectangle(left: Column, i: Column) -> Column:
            right = get(closed_sides, i + 1)
            x0 = left["pos"]
            y0 = top["pos"]
            x1 = right["pos"]
            y1 = bottom["pos"]
            corners = [
                shiftleft(h["line"], 32) + v["line"]
                for h in (top, bottom)
                for v in (left, right)
            ]
            size_fields = {"area": (x1 - x0) * (y1 - y0), "y1": y1, "x1": x1}
            return when(
                x0 < x1,
                record(
                    corner=corners[0],
                    **size_fields,
                    x0=x0,
                    y0=y0,
                    corners=array(*corners)
                ),
            )

        return array_compact(transform(closed_sides, build_rectangle))

    return bind(
        F.filter(sides, lambda side: _intersects(bottom, side)), pair_adjacent_sides
    )


def _intersects(h: Column, v: Column) -> Column:
    return v["pos"].between(h["lo"], h["hi"]) & h["pos"].between(v["lo"], v["hi"])


@built_once
def _tables() -> Column:
    def build_tables(strips: Column) -> Column:
        def collect_cells(strip_indices: Column) -> Column:
            return flat_map(sort_array(strip_indices), lambda i: get(strips, i))

        def add_sort_key(cells: Column) -> Column:
            return record(
                y0=array_min(cells["y0"]), x0=array_min(cells["x0"]), cells=cells
            )

        components = F.filter(
            transform(_connected_strips(strips), collect_cells),
            lambda cells: size(cells) > 1,
        )
        return transform(
            sort_array(transform(components, add_sort_key)), _numbered_table
        )

    # Adjacent cells in a row are always connected, so search for components over whole runs of them (strips).
    return bind(
        runs(
            "cells",
            lambda left, cell: (left["x1"] != cell["x0"]) | (left["y0"] != cell["y0"]),
        ),
        build_tables,
    )


def _connected_strips(strips: Column) -> Column:
    """Return the strip indices of each connected component, using a single top-to-bottom sweep.

    Each strip merges the components that share a corner with it. Corners that the sweep has already
    passed are pruned from the merged component.
    """

    def add_strip(components: Column, strip: Column) -> Column:
        def shares_corner(component: Column) -> Column:
            return arrays_overlap(component["corners"], strip["corners"])

        def merge_components(connected: Column) -> Column:
            active_corners = F.filter(
                flatten(connected["corners"]),
                lambda corner: corner > get(strip["corners"], 0),
            )
            return record(members=flatten(connected["members"]), corners=active_corners)

        connected = array_append(F.filter(components, shares_corner), strip)
        return array_append(
            F.filter(components, lambda component: ~shares_corner(component)),
            bind(connected, merge_components),
        )

    singletons = transform(
        strips,
        lambda cells, i: record(members=array(i), corners=flatten(cells["corners"])),
    )
    initial_components = array().cast(
        "array<struct<members: array<int>, corners: array<bigint>>>"
    )
    return aggregate(singletons, initial_components, add_strip)["members"]


def _numbered_table(table: Column, i: Column) -> Column:
    def build_row(cells: Column) -> Column:
        return record(
            top=get(cells, 0)["y0"], bottom=array_max(cells["y1"]), cells=cells
        )

    cells = table["cells"]
    return record(
        table_no=i + 1,
        bbox=enclosing_box(cells),
        n_cells=size(cells),
        columns=sort_array(array_distinct(cells["x0"])),
        rows=transform(
            runs(cells, lambda left, cell: left["y0"] != cell["y0"]), build_row
        ),
    )
