"""Reference repair passes for a single grid. Splitting passes yield ``(source_idx, cells)`` per output row."""

from collections import Counter
from dataclasses import dataclass, field

from tests.expected.cells import (
    at,
    blank,
    clean,
    split_known_title,
    number,
    number_then_text,
    title_suffix_splits,
    title_like,
    values,
)

HEADER_MARKERS = ("game theme", "coin-in", "coin-out")


def clean_grid(grid):
    return [list(map(clean, row)) for row in grid]


def strip_lineage(lineage_rows):
    return [entry[-1] for entry in lineage_rows]


def width(grid):
    return max(map(len, grid), default=0)


def pad_grid(grid, target_width=None):
    return [
        [
            at(row, i)
            for i in range(width(grid) if target_width is None else target_width)
        ]
        for row in grid
    ]


def replace_cell(row, position, text):
    return [*row[:position], text, *row[position + 1 :]]


def make_single_cell_row(row, position, text):
    return replace_cell([None] * len(row), position, text)


def find_first_match(row, matcher):
    return next(
        ((i, *match) for i, match in enumerate(map(matcher, row)) if match), None
    )


def after_blank_run(grid):
    for i, row in enumerate(grid):
        ends_run = i >= 2 and [
            blank(at(other, 0)) for other in grid[i - 2 : i + 1]
        ] == [True, True, False]
        splits = [
            (prefix, title)
            for prefix, title in title_suffix_splits(at(row, 1))
            if prefix.endswith(" ")
        ]
        if ends_run and splits:
            prefix, title = splits[-1]
            yield from [
                (i, replace_cell(row, 1, prefix.strip())),
                (i, make_single_cell_row(row, 1, title)),
            ]
        else:
            yield i, row


def count_titles(grid):
    single_value_rows = [(values(row)[0], row) for row in grid if len(values(row)) == 1]
    return Counter(
        value
        for value, row in single_value_rows
        if len(value) > 2 or at(row, 1) == value
    )


def embedded_titles(grid, known_titles):
    def split_title(cell):
        prefix, title = next(iter(title_suffix_splits(cell)), ("", ""))
        return split_known_title(cell, known_titles) or (
            prefix and (prefix.strip(), title)
        )

    previous = []
    for i, row in enumerate(grid):
        if match := find_first_match(row, split_title):
            position, prefix, title = match
            if (at(previous, position), len(values(previous))) != (title, 1):
                yield i, make_single_cell_row(row, position, title)
            row = replace_cell(row, position, prefix)
        yield i, row
        previous = row


def numeric_suffix(grid):
    for i, row in enumerate(grid):
        if match := find_first_match(row, number_then_text):
            position, token, text = match
            yield from [
                (i, replace_cell(row, position, token)),
                (i, make_single_cell_row(row, 0, text)),
            ]
        else:
            yield i, row


def split_titles_until_stable(grid):
    lineage_rows, n_iterations = list(enumerate(grid)), 0
    while len(split_rows := list(numeric_suffix(strip_lineage(lineage_rows)))) > len(
        lineage_rows
    ):
        lineage_rows, n_iterations = [
            (lineage_rows[i][0], row) for i, row in split_rows
        ], n_iterations + 1
    return lineage_rows, n_iterations


def find_marker_rows(grid):
    return [
        (i, row)
        for i, row in enumerate(grid)
        if {cell.lower() for cell in values(row)} >= set(HEADER_MARKERS)
    ]


def find_duplicate_columns(grid):
    """Map each duplicate column's position to the first position with the same label, and that label."""
    labels = [
        (cell or "").lower() for _, row in find_marker_rows(grid)[:1] for cell in row
    ]
    return {
        i: (labels.index(label), label)
        for i, label in enumerate(labels)
        if label and labels.index(label) < i
    }


def without_twins(grid):
    unique_positions = sorted(
        set(range(width(grid))) - set(find_duplicate_columns(grid))
    )
    return [[row[i] for i in unique_positions if i < len(row)] for row in grid]


def unwrapped(grid):
    """Merge wrapped rows column by column, returning ``(source_idx, n_absorbed, cells)`` per anchor row."""
    groups = []
    for i, row in enumerate(grid):
        row_values = values(row)
        is_anchor = len(row_values) >= 3 or (
            len(row_values) == 1 and title_like(row_values[0])
        )
        if not groups or is_anchor or values(row[len(grid[groups[-1][0]]) :]):
            groups.append((i, []))
        groups[-1][1].append(row)
    return [
        (
            i,
            len(rows) - 1,
            [
                " ".join(values([at(row, k) for row in rows])) or cell
                for k, cell in enumerate(rows[0])
            ],
        )
        for i, rows in groups
    ]


def count_first_row_text_cells(grid):
    return sum(not number(cell) for row in grid[:1] for cell in values(row))


def has_header(grid):
    has_numbers_below = any(number(cell) for row in grid[1:4] for cell in row)
    return count_first_row_text_cells(grid) > 0 and (
        len(grid) == 1
        or (count_first_row_text_cells(grid) >= width(grid) // 2 and has_numbers_below)
    )


@dataclass
class Table:
    has_header: bool
    labels: list
    records: list
    audit: list = field(default_factory=list)


def promoted(grid, mode="auto"):
    use_header = {"auto": has_header(grid), "first": bool(grid)}.get(mode, False)
    header_row = grid[0] if use_header else []
    labels = [
        f"col_{i + 1}" if blank(at(header_row, i)) else header_row[i]
        for i in range(width(grid))
    ]
    return Table(use_header, labels, pad_grid(grid, len(labels))[use_header:])


def repaired(raw, mode="auto", merge=True):
    first_pass = strip_lineage(after_blank_run(clean_grid(raw)))
    second_pass = strip_lineage(embedded_titles(first_pass, count_titles(first_pass)))
    third_pass = strip_lineage(numeric_suffix(second_pass))
    merged = (
        strip_lineage(unwrapped(without_twins(third_pass)))
        if merge
        else without_twins(third_pass)
    )
    table = promoted(merged, mode)
    added_row_counts = [
        len(first_pass) - len(raw),
        len(second_pass) - len(first_pass),
        len(third_pass) - len(second_pass),
    ]
    table.audit = [
        len(raw),
        *added_row_counts,
        len(find_duplicate_columns(third_pass)),
        len(third_pass) - len(merged),
        int(table.has_header),
        len(table.records),
    ]
    return table
