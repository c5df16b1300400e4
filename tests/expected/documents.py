"""Expected rows for the PDF file queries."""

from hashlib import sha256

from tests.expected.formats import get_file_status
from tests.expected.records import matches_page_spec


def scan_documents(corpus):
    for row in corpus.table("report_files"):
        content = row["file_bytes"]
        size_and_hash = (
            (None, None)
            if content is None
            else (len(content), sha256(content).hexdigest())
        )
        yield row["doc_id"], *size_and_hash, get_file_status(row["doc_id"], content)


def decode_pages(corpus):
    for doc_id, pdf in corpus.pdfs.items():
        for page, (height, marks) in enumerate(pdf or [], 1):
            yield from (
                (doc_id, page, number, height, *mark)
                for number, mark in enumerate(marks, 1)
            )


def extract_tables(corpus):
    tables = [
        (*f.key, *f.box, f.height, f.raw, False)
        for fragments in corpus.extracted.values()
        for f in fragments
    ]
    return tables + [
        (doc_id, *[None] * 8, True)
        for doc_id, pdf in corpus.pdfs.items()
        if pdf is None
    ]


def read_selected_pages(corpus):
    def summarize_page(height, marks):
        words = [mark[4] for mark in marks if mark[4] is not None]
        axes = [[value for mark in marks for value in mark[i:4:2]] for i in (0, 1)]
        bbox = [agg(values, default=None) for agg in (min, max) for values in axes]
        return False, height, len(marks) - len(words), words, *bbox

    for doc_id, pdf in corpus.single_pages.items():
        for number, page in enumerate(pdf or [], 1):
            summary = summarize_page(*page) if page else (True, *[None] * 7)
            for profile in corpus.table("parse_profiles"):
                if matches_page_spec(profile["page_spec"], number):
                    yield profile["profile_id"], doc_id, number, len(pdf), *summary
