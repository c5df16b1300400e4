"""Expected output rows for the repair, catalog and stitching queries."""

import re

from tests.expected import cells, grids
from tests.expected.corpus import Fragment, chains, all_finite


def repair_tables(corpus):
    return [record for fragment in corpus.fragments for record in fragment.records()]


def first_row_tables(corpus):
    for fragment in corpus.fragments:
        rows = grids.pad_grid(fragment.raw)
        yield from (
            (fragment.doc_id, fragment.page, fragment.table_no - 1, i, rows[0], rows[i])
            for i in range(1, len(rows))
        )


def clean_tables(corpus):
    for fragment in corpus.fragments:
        labels = fragment.row["decoder_labels"] and list(
            map(cells.clean, fragment.row["decoder_labels"])
        )
        yield from (
            (*fragment.key, row_number, labels, row)
            for row_number, row in enumerate(fragment.grid, 1)
        )


def repair_by_profile(corpus):
    for doc_id, originals in corpus.documents.items():
        fragments = [Fragment(original.row) for original in originals]
        for fragment in fragments:
            fragment.table = grids.repaired(
                fragment.raw,
                corpus.option(doc_id, "header_mode", "auto"),
                corpus.option(doc_id, "merge_wrapped_rows", True),
            )
        for chain in chains(
            fragments, corpus.option(doc_id, "merge_across_pages", True)
        ):
            yield from chain.records()


def matches_page_spec(spec, page):
    spec = "all" if spec is None else spec.replace(" ", "")
    matches = [
        re.fullmatch("([0-9]{1,9})(?:-([0-9]{1,9}))?", part) for part in spec.split(",")
    ]
    page_ranges = [
        (int(match[1]), int(match[2] or match[1])) for match in matches if match
    ]
    is_valid = all(matches) and all(1 <= first <= last for first, last in page_ranges)
    return spec.lower() == "all" or (
        is_valid and any(first <= page <= last for first, last in page_ranges)
    )


def select_pages(corpus):
    return [
        (*f.key, len(f.raw))
        for f in corpus.fragments
        if matches_page_spec(corpus.option(f.doc_id, "page_spec", None), f.page)
    ]


def validate_fragments(corpus):
    for fragment in map(Fragment, corpus.deliveries):
        x0, y0, x1, y1 = fragment.box
        has_valid_box = all_finite(*fragment.box) and x0 < x1 and y0 < y1
        has_valid_height = all_finite(fragment.height) and fragment.height > 0
        problems = {
            "no_cells": not any(map(cells.values, fragment.raw)),
            "ragged": len(set(map(len, fragment.raw))) > 1,
            "bad_box": not has_valid_box,
            "bad_height": not has_valid_height,
            "off_page": has_valid_box
            and has_valid_height
            and (y0 < 0 or y1 > fragment.height),
            "unregistered": fragment.doc_id not in corpus.register,
        }
        if fragment.row["decode_error"] is not None:
            problems = {"decode_error": True}
        elif None in fragment.key:
            problems = {"no_key": True}
        yield from (
            (*fragment.key, problem) for problem, applies in problems.items() if applies
        )


def repair_audit(corpus):
    return [
        (doc_id, *map(sum, zip(*(f.table.audit for f in fragments))))
        for doc_id, fragments in corpus.documents.items()
    ]


def table_catalog(corpus):
    return [
        (
            *f.key,
            *f.box,
            f.height,
            len(f.raw),
            f.table.has_header,
            f.table.labels,
            len(f.table.labels),
            len(f.table.records),
        )
        for f in corpus.fragments
    ]


def table_widths(corpus):
    for fragments in corpus.documents.values():
        max_width = max(grids.width(fragment.raw) for fragment in fragments)
        yield from (
            (*fragment.key, len(fragment.raw), grids.width(fragment.raw), max_width)
            for fragment in fragments
        )


def count_tables(corpus):
    failed_doc_ids = {
        row["doc_id"] for row in corpus.deliveries if row["decode_error"] is not None
    }
    for doc_id in {*corpus.register, *(row["doc_id"] for row in corpus.deliveries)}:
        fragments = corpus.documents.get(doc_id, [])
        max_width = max(
            (grids.width(fragment.raw) for fragment in fragments), default=0
        )
        yield doc_id, len(fragments), len(
            {fragment.page for fragment in fragments}
        ), max_width, doc_id in failed_doc_ids, doc_id in corpus.register


def preview_tables(corpus):
    return [
        (*record, len(fragment.table.records))
        for fragment in corpus.fragments
        for record in fragment.records()[:5]
    ]


def repeated_header_rows(corpus):
    return [
        (*key, row)
        for *key, labels, row in repair_tables(corpus)
        if row and cells.normalize_row(row) == cells.normalize_row(labels)
    ]


def link_continuations(corpus):
    return [
        (*f.key, f.near_top, f.near_bottom, f is not chain.head)
        for chain in corpus.chains
        for f in chain.fragments
    ]


def stitch_pages(corpus):
    return [record for chain in corpus.chains for record in chain.records()]


def logical_table_catalog(corpus):
    for chain in corpus.chains:
        n_dropped = sum(
            len(fragment.table.records) for fragment in chain.fragments
        ) - len(chain.rows)
        yield *chain.key, *chain.head.key[1:], chain.fragments[
            -1
        ].page, chain.labels, len(chain.fragments), len(chain.rows), n_dropped


def inherit_labels(corpus):
    source = None
    for previous, fragment in zip([None, *corpus.fragments], corpus.fragments):
        can_inherit = fragment.follows(previous) and len(previous.table.labels) == len(
            fragment.table.labels
        )
        source = (
            fragment if fragment.table.has_header else source if can_inherit else None
        )
        yield *fragment.key, source not in (None, fragment), (
            source or fragment
        ).table.labels, source and source.page


def combine_tables(corpus):
    for fragments in corpus.documents.values():
        width = max(len(fragment.table.labels) for fragment in fragments)
        records = [record for fragment in fragments for record in fragment.records()]
        yield from (
            (*key, seq, width, *grids.pad_grid([row], width))
            for seq, (*key, _, row) in enumerate(records, 1)
        )


def align_by_label(corpus):
    for *key, labels, row in repair_tables(corpus):
        lowercase_labels = [label.lower() for label in labels]
        if set(lowercase_labels) >= set(grids.HEADER_MARKERS):
            yield *key, *(
                row[lowercase_labels.index(marker)] or None
                for marker in grids.HEADER_MARKERS
            )


def record_lineage(corpus):
    split_steps = (
        grids.after_blank_run,
        lambda grid: grids.embedded_titles(grid, grids.count_titles(grid)),
        grids.numeric_suffix,
    )
    for fragment in corpus.fragments:
        lineage_rows, table = list(enumerate(fragment.grid)), fragment.table
        for split in split_steps:
            lineage_rows = [
                (lineage_rows[i][0], row)
                for i, row in split(grids.strip_lineage(lineage_rows))
            ]
        merged_rows = grids.unwrapped(
            grids.without_twins(grids.strip_lineage(lineage_rows))
        )
        for row_number, (start, n_merged, _) in enumerate(
            merged_rows, 1 - table.has_header
        ):
            source_indices = sorted(
                {
                    source_index
                    for source_index, _ in lineage_rows[start : start + n_merged + 1]
                }
            )
            row = [table.labels, *table.records][row_number]
            yield *fragment.key, row_number, row, source_indices, [
                fragment.raw[i] for i in source_indices
            ]
