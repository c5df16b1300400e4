"""In-memory input tables from a data folder, and the intermediate results derived from them."""

from collections import defaultdict
from dataclasses import dataclass
from functools import cache, cached_property
from math import isfinite

import pyarrow.parquet as pq

from tests.expected import formats, grids, pages
from tests.expected.cells import normalize_row

BBOX_FIELDS = ("x0", "y0", "x1", "y1")


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def all_finite(*numbers):
    return all(number is not None and isfinite(number) for number in numbers)


class Fragment:
    def __init__(self, row):
        self.row = row
        self.key = self.doc_id, self.page, self.table_no = (
            row["doc_id"],
            row["page"],
            row["table_no"],
        )
        self.raw = [cells or [] for cells in row.get("cell_rows") or []]
        self.box = tuple((row.get("bbox") or {}).get(side) for side in BBOX_FIELDS)
        self.height = height = row.get("page_height")
        self.near_top = (
            all_finite(self.box[1], height)
            and height > 0
            and self.box[1] / height <= 0.12
        )
        self.near_bottom = (
            all_finite(self.box[3], height)
            and height > 0
            and (height - self.box[3]) / height <= 0.12
        )

    @cached_property
    def grid(self):
        return grids.clean_grid(self.raw)

    @cached_property
    def table(self):
        return grids.repaired(self.raw)

    def records(self, table=None):
        table = table or self.table
        return [
            (*self.key, number, table.labels, cells)
            for number, cells in enumerate(table.records, 1)
        ]

    def follows(self, other):
        return (
            bool(other)
            and (other.doc_id, other.page + 1) == self.key[:2]
            and other.near_bottom
            and self.near_top
        )


@dataclass
class LogicalTable:
    """A table stitched from fragments; ``rows`` holds its records as ``(fragment, row_number, cells)``."""

    number: int
    fragments: list

    def __post_init__(self):
        self.head = self.fragments[0]
        self.key = (self.head.doc_id, self.number)
        self.labels = self.head.table.labels
        self.rows = [
            (fragment, number, cells)
            for fragment in self.fragments
            for number, cells in enumerate(fragment.table.records, 1)
            if fragment is self.head
            or number > 1
            or not cells
            or normalize_row(cells) != normalize_row(fragment.table.labels)
        ]

    def records(self):
        return [
            (*self.key, i, *fragment.key[1:], number, self.labels, cells)
            for i, (fragment, number, cells) in enumerate(self.rows, 1)
        ]


def chains(fragments, stitch=True):
    """Group one document's fragments into logical tables. The fragments must already be sorted."""
    groups = []
    for previous, fragment in zip([None, *fragments], fragments):
        if not (
            stitch
            and fragment.follows(previous)
            and normalize_row(fragment.table.labels)
            == normalize_row(previous.table.labels)
        ):
            groups.append([])
        groups[-1].append(fragment)
    return [LogicalTable(number, group) for number, group in enumerate(groups, 1)]


class Corpus:
    def __init__(self, folder):
        self.folder = str(folder)
        self.table = cache(
            lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        )

    @cached_property
    def deliveries(self):
        return list(
            {
                (row["doc_id"], row["page"], row["table_no"]): row
                for row in self.table("raw_tables")
            }.values()
        )

    @cached_property
    def fragments(self):
        valid_rows = [
            row
            for row in self.deliveries
            if None not in (row["page"], row["table_no"])
            and row["decode_error"] is None
        ]
        return sorted(map(Fragment, valid_rows), key=lambda fragment: fragment.key)

    @cached_property
    def headed(self):
        return [fragment for fragment in self.fragments if fragment.table.has_header]

    @cached_property
    def documents(self):
        return dict(group_by(self.fragments, lambda fragment: fragment.doc_id))

    @cached_property
    def chains(self):
        return [
            chain
            for fragments in self.documents.values()
            for chain in chains(fragments)
        ]

    @cached_property
    def register(self):
        return {row["doc_id"]: row for row in self.table("report_docs")}

    def registered(self, doc_id, column):
        return self.register.get(doc_id, {}).get(column)

    def option(self, doc_id, name, default):
        profile_id = self.registered(doc_id, "profile_id")
        return next(
            (
                row[name]
                for row in self.table("parse_profiles")
                if row["profile_id"] == profile_id and row[name] is not None
            ),
            default,
        )

    @cached_property
    def reissues(self):
        distinct_rows = {
            row["reissue_id"]: row for row in self.table("report_reissues")
        }.values()
        return [
            (row, *formats.validate_reissue(row["change_kind"], row["payload"]))
            for row in distinct_rows
        ]

    @cached_property
    def winners(self):
        """Map each reissued document to its latest valid reissue and that reissue's fragments."""
        accepted = [
            (row, items) for row, status, items in self.reissues if status == "ok"
        ]
        accepted.sort(key=lambda entry: (entry[0]["issued_at"], entry[0]["reissue_id"]))
        return {
            row["doc_id"]: (
                row,
                [Fragment(item | {"doc_id": row["doc_id"]}) for item in items or []],
            )
            for row, items in accepted
        }

    @cached_property
    def pages(self):
        segments, words = (
            group_by(self.table(name), lambda row: (row["doc_id"], row["page"]))
            for name in ("page_segments", "page_words")
        )
        return {
            key: pages.Page(
                [tuple(map(row.get, BBOX_FIELDS)) for row in segments[key]],
                [tuple(map(row.get, (*BBOX_FIELDS, "word"))) for row in words[key]],
            )
            for key in {*segments, *words}
        }

    @cached_property
    def pdfs(self):
        """Map each file with a PDF extension to its pages, or to ``None`` if any part is unreadable."""
        return {
            doc_id: None if None in (doc_pages or []) else doc_pages
            for doc_id, doc_pages in self.single_pages.items()
        }

    @cached_property
    def single_pages(self):
        file_statuses = [
            (row, formats.get_file_status(row["doc_id"], row["file_bytes"]))
            for row in self.table("report_files")
        ]
        return {
            row["doc_id"]: (
                formats.parse_pdf_pages(row["file_bytes"]) if status == "ok" else None
            )
            for row, status in file_statuses
            if status != "ignored"
        }

    @cached_property
    def extracted(self):
        """Map each readable PDF to its extracted fragments."""
        fragments_by_doc = {
            doc_id: [] for doc_id, pdf in self.pdfs.items() if pdf is not None
        }
        for doc_id, fragments in fragments_by_doc.items():
            for number, (height, marks) in enumerate(self.pdfs[doc_id], 1):
                page = pages.Page(
                    [mark[:4] for mark in marks if mark[4] is None], marks
                )
                for table_no, table in enumerate(page.tables, 1):
                    metadata = {
                        "doc_id": doc_id,
                        "page": number,
                        "table_no": table_no,
                        "page_height": height,
                    }
                    fragments.append(
                        Fragment(
                            metadata
                            | {
                                "bbox": dict(zip(BBOX_FIELDS, pages.box(table))),
                                "cell_rows": page.grid(table),
                            }
                        )
                    )
        return fragments_by_doc
