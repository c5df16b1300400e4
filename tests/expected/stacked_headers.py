"""Expected output rows for the queries on stacked (multi-row) headers."""

import re

from tests.expected import cells, grids


def _looks_numeric(value):
    return next((c.isdecimal() for c in value if c.isalpha() or c.isdecimal()), False)


def _count_upper_header_rows(grid):
    for i in range(1, min(len(grid), 4)):
        upper_rows, labels = list(map(cells.values, grid[:i])), cells.values(grid[i])
        non_year_values = [
            value
            for row in upper_rows
            for value in row
            if not re.fullmatch("(19|20)[0-9][0-9]", value)
        ]
        has_most_values = len(labels) > max(1, *map(len, upper_rows))
        if (
            has_most_values
            and not any(map(_looks_numeric, labels + non_year_values))
            and grids.has_header(grid[i:])
        ):
            return i
    return 0


def _build_header_paths(rows, columns):
    """Return each column's header path by recursively splitting the column range at each row's labels."""
    if not rows:
        return [[] for _ in columns]
    starts = [i for i in columns if i == columns[0] or cells.at(rows[0], i)]
    spans = map(range, starts, [*starts[1:], columns.stop])
    return [
        cells.values([cells.at(rows[0], span[0])]) + path
        for span in spans
        for path in _build_header_paths(rows[1:], span)
    ]


def _parse_stacked_header(grid):
    upper_rows = grid[: _count_upper_header_rows(grid)]
    banner = " / ".join(
        cells.values(
            [cells.at(row, 0) for row in upper_rows if not cells.values(row[1:])]
        )
    )
    return (
        len(upper_rows),
        banner or None,
        _build_header_paths(
            [row for row in upper_rows if cells.values(row[1:])],
            range(grids.width(grid)),
        ),
    )


def spanning_labels(corpus):
    return [
        (*f.key, *_parse_stacked_header(f.grid))
        for f in corpus.fragments
        if _count_upper_header_rows(f.grid)
    ]


def repair_stacked_headers(corpus):
    for fragment in corpus.fragments:
        n_upper_rows, banner, paths = _parse_stacked_header(fragment.grid)
        table, duplicate_cols = grids.repaired(
            fragment.grid[n_upper_rows:]
        ), grids.find_duplicate_columns(fragment.grid)
        deduped_paths = [
            path for i, path in enumerate(paths) if i not in duplicate_cols
        ]
        leaf_labels = [
            [label] * (not re.fullmatch("col_[0-9]+", label)) for label in table.labels
        ]
        labels = [
            " / ".join(path + leaf) or f"col_{i}"
            for i, (path, leaf) in enumerate(zip(deduped_paths, leaf_labels), 1)
        ]
        for row_number, row in enumerate(table.records, 1):
            yield *fragment.key, row_number, (
                labels if n_upper_rows else table.labels
            ), row, banner
