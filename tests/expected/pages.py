"""Reference table detection for a single page, using pairwise comparison of ruling lines."""

from collections import Counter, namedtuple
from math import isfinite

Word = namedtuple("Word", "x0 y0 x1 y1 text")
Rule = namedtuple("Rule", "axis pos lo hi n_pieces")
Cell = namedtuple("Cell", "cell_no x0 y0 x1 y1")


def chains(items, start, end, gap):
    """Group items whose intervals overlap or are at most ``gap`` apart, ordered by ``start``."""
    groups = []
    for item in sorted(items, key=start):
        if not groups or start(item) - max(map(end, groups[-1])) > gap:
            groups.append([])
        groups[-1].append(item)
    return groups


def count_edges(segments):
    counts = Counter()
    for x0, y0, x1, y1 in (
        segment for segment in segments if all(map(isfinite, segment))
    ):
        if y0 == y1 and x0 != x1:
            counts["h", y0, min(x0, x1), max(x0, x1)] += 1
        elif x0 == x1 and y0 != y1:
            counts["v", x0, min(y0, y1), max(y0, y1)] += 1
    return counts


def clusters(segments, snap_tolerance=3):
    for axis in "hv":
        axis_edges = [edge for edge in count_edges(segments) if edge[0] == axis]
        for number, members in enumerate(
            chains(
                axis_edges, lambda edge: edge[1], lambda edge: edge[1], snap_tolerance
            ),
            1,
        ):
            yield axis, number, sum(edge[1] for edge in members) / len(members), members


def rules(segments, snap_tolerance=3, join_tolerance=3):
    merged_rules = [
        Rule(
            axis,
            pos,
            min(edge[2] for edge in edges),
            max(edge[3] for edge in edges),
            len(edges),
        )
        for axis, _, pos, members in clusters(segments, snap_tolerance)
        for edges in chains(
            members, lambda edge: edge[2], lambda edge: edge[3], join_tolerance
        )
    ]
    return [rule for rule in merged_rules if rule.hi - rule.lo >= 3]


def cells(page_rules):
    intersections = {
        h: {
            v
            for v in page_rules
            if v.axis == "v"
            and h.lo - 3 <= v.pos <= h.hi + 3
            and v.lo - 3 <= h.pos <= v.hi + 3
        }
        for h in page_rules
        if h.axis == "h"
    }
    candidates_by_corner = {}
    for top in intersections:
        for bottom in (h for h in intersections if h.pos > top.pos):
            sides = sorted({v.pos for v in intersections[top] & intersections[bottom]})
            for x0, x1 in zip(sides, sides[1:]):
                candidates_by_corner.setdefault((top.pos, x0), []).append(
                    ((x1 - x0) * (bottom.pos - top.pos), bottom.pos, x1)
                )
    smallest = sorted(
        (*corner, *min(candidates))
        for corner, candidates in candidates_by_corner.items()
    )
    return [
        Cell(number, x0, y0, x1, y1)
        for number, (y0, x0, _, y1, x1) in enumerate(smallest, 1)
    ]


def box(items):
    return tuple(
        agg(getattr(item, side) for item in items)
        for agg, side in ((min, "x0"), (min, "y0"), (max, "x1"), (max, "y1"))
    )


def tables(page_cells):
    def get_corners(cell):
        return {(x, y) for x in (cell.x0, cell.x1) for y in (cell.y0, cell.y1)}

    unvisited, components = set(page_cells), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier_corners = set().union(*map(get_corners, frontier))
            frontier = {
                cell for cell in unvisited if get_corners(cell) & frontier_corners
            }
            unvisited -= frontier
        components.append(sorted(component))
    return sorted(
        (component for component in components if len(component) > 1),
        key=lambda c: (box(c)[1], box(c)[0], c[0]),
    )


def get_centre(word):
    return (word.x0 + word.x1) / 2, (word.y0 + word.y1) / 2


def group_into_lines(words):
    return [
        sorted(line, key=lambda w: (w.x0, w.text))
        for line in chains(words, lambda w: w.y0, lambda w: w.y0, 3)
    ]


def text(words):
    return "\n".join(
        " ".join(word.text for word in line) for line in group_into_lines(words)
    )


def unruled(words):
    columns = [
        set(column) for column in chains(words, lambda w: w.x0, lambda w: w.x1, 3)
    ]
    return [
        [" ".join(word.text for word in line if word in column) for column in columns]
        for line in group_into_lines(words)
    ]


def regions(words, gap_y=20, gap_x=30, path=()):
    """Split words by recursive XY-cut and return ``(path, words)`` for each leaf region, in order."""
    parts = chains(words, lambda w: w.y0, lambda w: w.y1, gap_y)
    parts = (
        parts
        if len(parts) > 1
        else chains(words, lambda w: w.x0, lambda w: w.x1, gap_x)
    )
    if len(parts) == 1:
        return [(path, words)]
    return [
        leaf
        for i, part in enumerate(parts)
        for leaf in regions(part, gap_y, gap_x, (*path, i))
    ]


def have_same_first_cell(words_a, words_b):
    def get_first_word(words):
        return min((w.x0, w.text) for w in words if w.y0 - box(words)[1] <= 3)[1]

    return get_first_word(words_a) == get_first_word(words_b) and any(
        map(str.isalpha, get_first_word(words_a))
    )


def have_aligned_lines(words_a, words_b):
    n_lines_a = len(group_into_lines(words_a))
    n_lines_b = len(group_into_lines(words_b))
    return 3 * (
        n_lines_a + n_lines_b - len(group_into_lines(words_a + words_b))
    ) >= 2 * min(n_lines_a, n_lines_b)


def have_aligned_columns(upper, lower):
    def group_into_columns(words):
        return [
            set(column) for column in chains(words, lambda w: w.x0, lambda w: w.x1, 3)
        ]

    def get_column_indices(words):
        return {
            i
            for i, column in enumerate(group_into_columns(upper + lower))
            if column.intersection(words)
        }

    larger = max(upper, lower, key=len)
    n_shared = len(get_column_indices(upper) & get_column_indices(lower))
    return len(get_column_indices(larger)) == len(
        group_into_columns(larger)
    ) and n_shared > max(
        min(len(get_column_indices(upper)), len(get_column_indices(lower))) / 2, 1
    )


def split_into_blocks(words, gap_y=20, gap_x=30, table_gap=60):
    """Group words into layout blocks and return each block's words, in order."""
    blocks = []
    valid_words = [w for w in words if w.x0 <= w.x1 and w.y0 <= w.y1]
    for band in chains(valid_words, lambda w: w.y0, lambda w: w.y1, gap_y):
        groups = []
        for strip in chains(band, lambda w: w.x0, lambda w: w.x1, gap_x):
            if (
                not groups
                or not have_aligned_lines(groups[-1], strip)
                or have_same_first_cell(groups[-1], strip)
            ):
                groups.append([])
            groups[-1] += strip
        for group in groups:
            x0, y0, x1, _ = box(group)
            candidates = [
                b
                for b in blocks
                if box(b)[0] <= x1 and x0 <= box(b)[2] and y0 - box(b)[3] <= table_gap
            ]
            block_above = min(
                candidates, key=lambda block: y0 - box(block)[3], default=None
            )
            if (
                block_above
                and have_aligned_columns(block_above, group)
                and not have_same_first_cell(block_above, group)
            ):
                block_above += group
            else:
                blocks.append(group)
    return blocks


def is_table(grid):
    return min(len(grid), len(grid[0])) > 1


class Page:
    def __init__(self, segments, words):
        self.segments = segments
        self.words = {
            Word(*word)
            for word in words
            if word[4] is not None and all(map(isfinite, word[:4]))
        }
        self.rules = rules(segments)
        self.cells = cells(self.rules)
        self.tables = tables(self.cells)
        self.words_in = {}
        for word in self.words:
            x, y = get_centre(word)
            containing_cells = [
                cell
                for table in self.tables
                for cell in table
                if cell.x0 <= x < cell.x1 and cell.y0 <= y < cell.y1
            ]
            self.words_in.setdefault(max(containing_cells, default=None), []).append(
                word
            )

    def grid(self, table):
        texts = {
            (cell.y0, cell.x0): text(self.words_in.get(cell, [])) for cell in table
        }
        return [
            [texts.get((y, x)) for x in sorted({cell.x0 for cell in table})]
            for y in sorted({cell.y0 for cell in table})
        ]

    def unruled(self):
        return unruled([word for word in self.words if word.x0 <= word.x1])

    def header(self, table):
        """Return the number of header rows and the header cell texts for each column."""
        xs = sorted({cell.x0 for cell in table})
        ys = sorted({cell.y0 for cell in table})
        spanning_ys = {
            cell.y0 for cell in table if sum(cell.x0 <= x < cell.x1 for x in xs) > 1
        }
        last_header_y = next((y for y in ys if y not in spanning_ys), ys[0])
        header_cells = sorted(
            (cell for cell in table if cell.y0 <= last_header_y),
            key=lambda cell: (cell.y0, cell.x0),
        )
        return ys.index(last_header_y) + 1, [
            [text(self.words_in.get(c, [])) for c in header_cells if c.x0 <= x < c.x1]
            for x in xs
        ]

    def half_ruled(self, axis):
        bands = {}
        for word in (word for word in self.words if word.x0 <= word.x1):
            along, across = get_centre(word) if axis == "h" else get_centre(word)[::-1]
            rule_positions = [
                rule.pos
                for rule in self.rules
                if rule.axis == axis and rule.lo <= along <= rule.hi
            ]
            if rule_positions and min(rule_positions) <= across < max(rule_positions):
                bands.setdefault(
                    max(pos for pos in rule_positions if pos <= across), set()
                ).add(word)
        sorted_bands = [bands[pos] for pos in sorted(bands)]
        table_words = set().union(*bands.values())
        rows = sorted_bands if axis == "h" else group_into_lines(table_words)
        columns = (
            sorted_bands
            if axis == "v"
            else chains(table_words, lambda w: w.x0, lambda w: w.x1, 3)
        )
        return [[text(set(row) & set(column)) for column in columns] for row in rows]

    def caption_words(self, table):
        x0, y0, x1, _ = box(table)
        return [
            word
            for word in self.words_in.get(None, [])
            if x0 <= get_centre(word)[0] <= x1 and y0 - 20 <= get_centre(word)[1] <= y0
        ]
