"""Expected output rows for the streaming jobs after all input has been processed."""

from datetime import timedelta

from tests.expected import grids
from tests.expected.corpus import group_by
from tests.expected.exports import build_export_rows
from tests.expected.records import logical_table_catalog, repair_tables


def stream_repair_tables(corpus):
    return repair_tables(corpus)


def stream_stitch_pages(corpus):
    return [(row[0], *row[2:-1]) for row in logical_table_catalog(corpus)]


def stream_export_corpus(corpus):
    return build_export_rows(corpus.extracted)


def stream_apply_reissues(corpus):
    for doc_id, (row, fragments) in corpus.winners.items():
        n_records = sum(len(fragment.table.records) for fragment in fragments)
        yield doc_id, row["reissue_id"], row["issued_at"], row[
            "change_kind"
        ] == "withdraw", len(fragments), n_records


def stream_daily_intake(corpus):
    fragments_by_day = group_by(
        corpus.fragments, lambda fragment: fragment.row["extracted_at"].date()
    )
    for day, rows in group_by(
        corpus.deliveries, lambda row: row["extracted_at"].date()
    ).items():
        day_grids = [fragment.grid for fragment in fragments_by_day[day]]
        n_errors = sum(row["decode_error"] is not None for row in rows)
        yield day, len({row["doc_id"] for row in rows}), n_errors, len(day_grids), sum(
            map(len, day_grids)
        ), len(day_grids) - sum(map(grids.has_header, day_grids))


def stream_overdue_documents(corpus):
    failed_doc_ids = {
        row["doc_id"] for row in corpus.deliveries if row["decode_error"] is not None
    }
    for doc_id, entry in corpus.register.items():
        late_flags = [
            f.row["extracted_at"] > entry["registered_at"] + timedelta(hours=24)
            for f in corpus.documents.get(doc_id, [])
        ]
        status = (
            "failed"
            if doc_id in failed_doc_ids
            else (
                "nothing"
                if not late_flags
                else "late" if any(late_flags) else "on_time"
            )
        )
        yield doc_id, late_flags.count(False), late_flags.count(True), status
