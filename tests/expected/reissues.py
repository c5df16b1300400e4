"""Expected output rows for the queries on reissued (corrected) documents."""

from tests.expected import cells
from tests.expected.grids import HEADER_MARKERS
from tests.expected.records import repair_tables


def load_reissues(corpus):
    for row, status, items in corpus.reissues:
        counts = (
            (None, None)
            if items is None
            else (len(items), sum(len(item.get("cell_rows") or []) for item in items))
        )
        yield row["reissue_id"], row["doc_id"], status, *counts


def upsert_reissues(corpus):
    yield from (
        (*record, None)
        for record in repair_tables(corpus)
        if record[0] not in corpus.winners
    )
    for row, fragments in corpus.winners.values():
        yield from (
            (*record, row["reissue_id"])
            for fragment in fragments
            for record in fragment.records()
        )


def reissue_diff(corpus):
    old, new = (
        {record[:4]: record[5] for record in records}
        for records in (repair_tables(corpus), upsert_reissues(corpus))
    )
    for key in {*old, *new}:
        if old.get(key) != new.get(key):
            yield *key, (
                "added"
                if key not in old
                else "removed" if key not in new else "changed"
            ), old.get(key), new.get(key)


def publish_gaming_facts(corpus):
    latest_versions = {
        doc_id: (None, fragments) for doc_id, fragments in corpus.documents.items()
    }
    latest_versions |= {
        doc_id: (row["reissue_id"], fragments)
        for doc_id, (row, fragments) in corpus.winners.items()
    }
    for doc_id, (reissue_id, fragments) in latest_versions.items():
        metadata = (
            reissue_id,
            corpus.registered(doc_id, "sender_id"),
            corpus.registered(doc_id, "report_month"),
        )
        previous = header = labels = section = None
        for fragment in sorted(fragments, key=lambda f: f.key):
            follows_previous = fragment.follows(previous)
            table = fragment.table
            can_inherit = follows_previous and len(labels) == len(table.labels)
            header = (
                table.labels if table.has_header else header if can_inherit else None
            )
            section = (
                section
                if follows_previous
                and labels == cells.normalize_row(header or table.labels)
                else None
            )
            previous, labels = fragment, cells.normalize_row(header or table.labels)
            for row_number, row in enumerate(table.records, 1):
                values = cells.values(row)
                if len(values) == 1 and cells.title_like(values[0]):
                    section = cells.normalize(values[0])
                elif set(labels) >= set(HEADER_MARKERS) and (
                    row[0] or ""
                ).lower() not in ("total", "subtotal"):
                    theme, *raw_amounts = (
                        row[labels.index(marker)] for marker in HEADER_MARKERS
                    )
                    coin_in, coin_out = map(cells.amount, raw_amounts)
                    if theme and None not in (coin_in, coin_out):
                        theme = cells.normalize(theme.lower())
                        yield *fragment.key, row_number, *metadata, section, theme, coin_in, coin_out, coin_in - coin_out
