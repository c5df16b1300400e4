"""Expected rows for the single-pass queries."""

from itertools import takewhile

from tests.expected import cells, grids


def _enumerate_rows(corpus):
    return [
        ((*fragment.key, i), row, fragment)
        for fragment in corpus.fragments
        for i, row in enumerate(fragment.grid)
    ]


def _enumerate_cells(fragments):
    return [
        ((*f.key, i, k), cell)
        for f in fragments
        for i, row in enumerate(f.grid)
        for k, cell in enumerate(row)
    ]


def _apply_repair_pass(corpus, repair_pass):
    return [
        (*f.key, i, *entry)
        for f in corpus.fragments
        for i, entry in enumerate(repair_pass(f.grid))
    ]


def explode_tables(corpus):
    for fragments in corpus.documents.values():
        rows = [
            ((*fragment.key, i), row)
            for fragment in fragments
            for i, row in enumerate(fragment.raw)
        ]
        yield from ((*key, seq, row) for seq, (key, row) in enumerate(rows, 1))


def clean_cells(corpus):
    for key, row, fragment in _enumerate_rows(corpus):
        yield *key, row, sum(a != b for a, b in zip(row, fragment.raw[key[-1]])), sum(
            map(cells.blank, row)
        )


def number_cells(corpus):
    return [
        (*key, cell)
        for key, cell in _enumerate_cells(corpus.fragments)
        if cells.number(cell)
    ]


def title_cells(corpus):
    titles = [
        (key, cells.normalize(cell))
        for key, cell in _enumerate_cells(corpus.fragments)
        if cells.title_like(cell)
    ]
    return [
        (*key, title, cells.contains_numbered_title(title)) for key, title in titles
    ]


def blank_run_length(corpus):
    def is_first_cell_blank(row):
        return cells.blank(cells.at(row, 0))

    return [
        (
            *key,
            is_first_cell_blank(row),
            len(list(takewhile(is_first_cell_blank, reversed(f.grid[: key[-1]])))),
        )
        for key, row, f in _enumerate_rows(corpus)
    ]


def split_titles_after_blank_run(corpus):
    return _apply_repair_pass(corpus, grids.after_blank_run)


def title_dictionary(corpus):
    for fragment in corpus.fragments:
        ranked = sorted(
            grids.count_titles(fragment.grid).items(),
            key=lambda entry: (-len(entry[0]), entry[0]),
        )
        yield from (
            (*fragment.key, *entry, rank) for rank, entry in enumerate(ranked, 1)
        )


def match_title_suffix(corpus):
    for fragment in corpus.fragments:
        titles = grids.count_titles(fragment.grid)
        yield from (
            (*key, *match)
            for key, cell in _enumerate_cells([fragment])
            if (match := cells.split_known_title(cell, titles))
        )


def match_document_titles(corpus):
    matched_keys = {row[:5] for row in match_title_suffix(corpus)}
    for fragments in corpus.documents.values():
        first_page_by_title = {
            title: fragment.page
            for fragment in reversed(fragments)
            for title in grids.count_titles(fragment.grid)
        }
        for key, cell in _enumerate_cells(fragments):
            if key not in matched_keys and (
                match := cells.split_known_title(cell, first_page_by_title)
            ):
                yield *key, *match, first_page_by_title[match[1]]


def split_pattern_titles(corpus):
    return _apply_repair_pass(corpus, lambda grid: grids.embedded_titles(grid, {}))


def split_embedded_titles(corpus):
    return _apply_repair_pass(
        corpus, lambda grid: grids.embedded_titles(grid, grids.count_titles(grid))
    )


def split_numeric_suffix(corpus):
    return _apply_repair_pass(corpus, grids.numeric_suffix)


def split_until_stable(corpus):
    def split_grid(grid):
        lineage_rows, n_iterations = grids.split_titles_until_stable(grid)
        return [(source_idx, n_iterations, row) for source_idx, row in lineage_rows]

    return _apply_repair_pass(corpus, split_grid)


def find_marker_header(corpus):
    return [
        (*f.key, *marker_rows[0], len(marker_rows))
        for f in corpus.fragments
        if (marker_rows := grids.find_marker_rows(f.grid))
    ]


def drop_duplicate_columns(corpus):
    return _apply_repair_pass(corpus, lambda grid: zip(grids.without_twins(grid)))


def dropped_values(corpus):
    for fragment in corpus.fragments:
        for position, (first_position, label) in grids.find_duplicate_columns(
            fragment.grid
        ).items():
            for i, row in enumerate(fragment.grid):
                dropped_value = cells.at(row, position)
                retained_value = cells.at(row, first_position)
                if (
                    dropped_value
                    and dropped_value.lower() != (retained_value or "").lower()
                ):
                    yield *fragment.key, i, position, label, dropped_value, retained_value


def merge_wrapped_rows(corpus):
    return _apply_repair_pass(corpus, grids.unwrapped)


def pad_rows(corpus):
    return _apply_repair_pass(corpus, lambda grid: zip(grids.pad_grid(grid)))


def detect_header(corpus):
    return [
        (
            *f.key,
            grids.width(f.grid),
            grids.count_first_row_text_cells(f.grid),
            grids.has_header(f.grid),
        )
        for f in corpus.fragments
    ]


def promote_header(corpus):
    return [
        record
        for fragment in corpus.fragments
        for record in fragment.records(grids.promoted(fragment.grid))
    ]
