"""Expected rows for the table detection queries."""

from itertools import product

from tests.expected import cells, grids, pages
from tests.expected.corpus import BBOX_FIELDS, Fragment, chains, group_by


def _list_ruled_tables(corpus):
    return [
        ((*key, number), table, page)
        for key, page in corpus.pages.items()
        for number, table in enumerate(page.tables, 1)
    ]


def ruling_edges(corpus):
    return [
        (*key, *edge, count)
        for key, page in corpus.pages.items()
        for edge, count in pages.count_edges(page.segments).items()
    ]


def snap_edges(corpus):
    for key, page in corpus.pages.items():
        yield from (
            (*key, *edge, number, pos)
            for _, number, pos, members in pages.clusters(page.segments)
            for edge in members
        )


def join_edges(corpus):
    for (key, page), axis in product(corpus.pages.items(), "hv"):
        axis_rules = sorted(rule for rule in page.rules if rule.axis == axis)
        yield from (
            (*key, axis, number, *rule[1:]) for number, rule in enumerate(axis_rules, 1)
        )


def find_cells(corpus):
    return [(*key, *cell) for key, page in corpus.pages.items() for cell in page.cells]


def group_cells(corpus):
    return [
        (
            *key,
            *pages.box(table),
            len(table),
            len({c.y0 for c in table}),
            len({c.x0 for c in table}),
        )
        for key, table, _ in _list_ruled_tables(corpus)
    ]


def fill_cells(corpus):
    return [
        (*key, i, row)
        for key, table, page in _list_ruled_tables(corpus)
        for i, row in enumerate(page.grid(table))
    ]


def detect_unruled_tables(corpus):
    return [
        (*key, i, row)
        for key, page in corpus.pages.items()
        for i, row in enumerate(page.unruled())
    ]


def extract_page_regions(corpus, **gaps):
    for key, page in corpus.pages.items():
        valid_words = [
            word for word in page.words if word.x0 <= word.x1 and word.y0 <= word.y1
        ]
        for number, (path, words) in enumerate(pages.regions(valid_words, **gaps), 1):
            grid = pages.unruled(words)
            yield *key, number, path, *pages.box(words), len(words), min(
                len(grid), len(grid[0])
            ) > 1, grid


def page_blocks(corpus, **gaps):
    for key, page in corpus.pages.items():
        for number, words in enumerate(pages.split_into_blocks(page.words, **gaps), 1):
            grid = pages.unruled(words)
            yield *key, number, *pages.box(words), len(words), pages.is_table(
                grid
            ), grid


def _iter_mixed_tables(corpus):
    for key, page in sorted(corpus.pages.items()):
        tables = [
            (pages.box(table), "lines", page.grid(table)) for table in page.tables
        ]
        text_blocks = [
            (pages.box(words), "text", pages.unruled(words))
            for words in pages.split_into_blocks(page.words_in.get(None, []))
        ]
        tables += [block for block in text_blocks if pages.is_table(block[2])]
        for number, table in enumerate(
            sorted(tables, key=lambda table: (table[0][1], table[0][0])), 1
        ):
            yield (*key, number), *table


def detect_mixed_tables(corpus):
    return [
        (*key, strategy, *row)
        for key, _, strategy, grid in _iter_mixed_tables(corpus)
        for row in enumerate(grid)
    ]


def stitch_mixed_tables(corpus):
    heights = _get_page_heights(corpus)
    return _stitch_fragments(
        _make_fragment(key, box, heights, cell_rows=grid)
        for key, box, _, grid in _iter_mixed_tables(corpus)
    )


def _get_page_heights(corpus):
    marks = sorted(
        corpus.table("page_segments") + corpus.table("page_words"),
        key=lambda row: row["page_height"],
    )
    return {(row["doc_id"], row["page"]): row["page_height"] for row in marks}


def _make_fragment(key, box, heights, **other):
    metadata = dict(
        zip(("doc_id", "page", "table_no"), key),
        page_height=heights[key[:2]],
        bbox=dict(zip(BBOX_FIELDS, box)),
    )
    return Fragment(metadata | other)


def _stitch_fragments(fragments):
    documents = group_by(fragments, lambda fragment: fragment.doc_id).values()
    return [
        row
        for doc_fragments in documents
        for chain in chains(doc_fragments)
        for row in chain.records()
    ]


def header_paths(corpus):
    for key, table, page in _list_ruled_tables(corpus):
        n_rows, column_headers = page.header(table)
        for i, path in enumerate(map(cells.values, grids.clean_grid(column_headers))):
            yield *key, i, n_rows, path, " / ".join(path) or f"col_{i + 1}"


def stitch_by_header_paths(corpus):
    columns = group_by(header_paths(corpus), lambda row: row[:3])
    heights = _get_page_heights(corpus)
    fragments = []
    for key, table, page in sorted(
        _list_ruled_tables(corpus), key=lambda entry: entry[0]
    ):
        fragments.append(_make_fragment(key, pages.box(table), heights))
        records = grids.clean_grid(page.grid(table))[columns[key][0][4] :]
        fragments[-1].table = grids.Table(
            True, [column[-1] for column in columns[key]], records
        )
    return _stitch_fragments(fragments)


def detect_tables_by_axis(corpus):
    for key, page in corpus.pages.items():
        yield from (
            (*key, axis, i, row)
            for axis in "hv"
            for i, row in enumerate(page.half_ruled(axis))
        )


def layout_to_records(corpus):
    for key, page in corpus.pages.items():
        strategy = "lines" if page.tables else "text"
        for table_no, table in enumerate(
            map(grids.repaired, list(map(page.grid, page.tables)) or [page.unruled()]),
            1,
        ):
            yield from (
                (*key, table_no, number, strategy, table.labels, row)
                for number, row in enumerate(table.records, 1)
            )


def table_captions(corpus):
    captions = [
        (key, page.caption_words(table))
        for key, table, page in _list_ruled_tables(corpus)
    ]
    return [
        (*key, pages.text(words) if words else None, len(words))
        for key, words in captions
    ]


def compare_strategies(corpus):
    for key, page in corpus.pages.items():
        ruled = list(map(page.grid, page.tables))
        unruled = page.unruled()
        n_words_in_cells = len(page.words) - len(page.words_in.get(None, []))
        ruled_shape = sum(map(len, ruled)), max(map(grids.width, ruled), default=0)
        yield *key, len(page.words), n_words_in_cells, len(ruled), *ruled_shape, len(
            unruled
        ), grids.width(unruled)


def tolerance_sweep(corpus):
    pages_by_doc = group_by(
        (item for item in corpus.pages.items() if item[1].segments),
        lambda item: item[0][0],
    )
    for (doc_id, doc_pages), snap_tolerance, join_tolerance in product(
        pages_by_doc.items(), (0, 3), (0, 3, 9)
    ):
        rules = [
            pages.rules(page.segments, snap_tolerance, join_tolerance)
            for _, page in doc_pages
        ]
        cells = list(map(pages.cells, rules))
        yield doc_id, snap_tolerance, join_tolerance, *(
            sum(map(len, results))
            for results in (rules, cells, map(pages.tables, cells))
        )
