"""Expected rows for the export and load queries."""

import re
from collections import Counter

from tests.expected import formats, grids
from tests.expected.corpus import group_by
from tests.expected.records import first_row_tables


def _table_file(head, rows):
    name = f"{formats.stem(head.doc_id)}_page_{head.page}_table_{head.table_no}.csv"
    lines = [[fragment.page, number, *cells] for fragment, number, cells in rows]
    return (
        name,
        len(lines),
        formats.csv_text([["page", "row_number", *head.table.labels], *lines]),
    )


def _render_fragment_csv(fragment):
    return _table_file(
        fragment, [(fragment, *entry) for entry in enumerate(fragment.table.records, 1)]
    )


def _render_combined_csv(doc_id, fragments):
    width = max((len(fragment.table.labels) for fragment in fragments), default=0)
    header = ["table", "page", "row_number", *(f"col_{i + 1}" for i in range(width))]
    lines = [
        [f.table_no, f.page, number, *cells]
        for f in fragments
        for number, cells in enumerate(grids.pad_grid(f.table.records, width), 1)
    ]
    return (
        f"{formats.stem(doc_id)}_combined.csv",
        width,
        len(lines),
        formats.csv_text([header, *lines]) if fragments else "\n",
    )


def _load_accepted_files(corpus, suffix_pattern, key_columns):
    """Yield ``(path match, header, numbered records)`` for each accepted file."""
    path_matches = [
        (
            re.fullmatch(
                rf"(outputs_\d{{8}}_\d{{6}})/([^/]*){suffix_pattern}\.csv",
                row["file_path"],
                re.ASCII,
            ),
            row,
        )
        for row in corpus.table("past_exports")
    ]
    for files in group_by(
        (entry for entry in path_matches if entry[0]), lambda entry: entry[0][2]
    ).values():
        for match, row in files:
            header, *records = formats.parse_csv_records(row["csv_text"] or "") or [[]]
            if (
                match[1] == max(other[1] for other, _ in files)
                and header[: len(key_columns)] == key_columns
            ):
                yield match, header, [
                    (number, record)
                    for number, record in enumerate(records, 1)
                    if len(record) == len(header)
                    and all(
                        re.fullmatch("[0-9]{1,9}", field or "")
                        for field in record[: len(key_columns)]
                    )
                ]


def output_names(corpus):
    names = [(f.doc_id, _render_fragment_csv(f)[0], "table") for f in corpus.fragments]
    names += [
        (doc_id, _render_combined_csv(doc_id, [])[0], "combined")
        for doc_id in corpus.documents
    ]
    name_counts = Counter(name for _, name, _ in names)
    return [(*entry, name_counts[entry[1]]) for entry in names]


def write_table_csvs(corpus):
    return [
        (*fragment.key, *_render_fragment_csv(fragment))
        for fragment in corpus.fragments
    ]


def write_combined_csv(corpus):
    return [
        (doc_id, *_render_combined_csv(doc_id, fragments))
        for doc_id, fragments in corpus.documents.items()
    ]


def write_stitched_csvs(corpus):
    return [
        (*chain.key, *_table_file(chain.head, chain.rows)) for chain in corpus.chains
    ]


def build_export_rows(documents):
    """Yield ``(doc_id, file_name, kind, n_records, csv_text)`` per table and combined CSV, given fragments by document."""
    for doc_id, fragments in documents.items():
        yield from (
            (doc_id, name, "table", n_records, text)
            for name, n_records, text in map(_render_fragment_csv, fragments)
        )
        name, _, n_records, text = _render_combined_csv(doc_id, fragments)
        yield doc_id, name, "combined", n_records, text


def save_as_table(corpus):
    return first_row_tables(corpus)


def load_table_csvs(corpus):
    for match, header, records in _load_accepted_files(
        corpus, r"_page_\d{1,9}_table_(\d{1,9})", ["page", "row_number"]
    ):
        for number, (page, row_number, *cells) in records:
            yield match[0], number, match[2], int(page), int(match[3]), int(
                row_number
            ), header[2:], cells


def load_combined_csvs(corpus):
    files = list(
        _load_accepted_files(corpus, "_combined", ["table", "page", "row_number"])
    )
    width = max((len(header) - 3 for _, header, _ in files), default=0)
    for match, _, records in files:
        for number, (table_no, page, row_number, *cells) in records:
            yield match[0], number, match[2], int(page), int(table_no), int(
                row_number
            ), *grids.pad_grid([cells], width)
