"""Key columns and explicit schemas of the input tables.

A corpus contains thousands of different table layouts while a DataFrame has one schema, so a table's
layout is stored as data: a *fragment* (one table on one page) is a single row whose grid is an
array of rows, each an array of cells.
"""

PAGE_KEY = ["doc_id", "page"]
FRAGMENT_KEY = ["doc_id", "page", "table_no"]
RECORD_KEY = [*FRAGMENT_KEY, "row_number"]
LOGICAL_TABLE_KEY = ["doc_id", "logical_table"]
BBOX_FIELDS = ["x0", "y0", "x1", "y1"]

BBOX_TYPE = "struct<x0: double, y0: double, x1: double, y1: double>"
ROW_TYPE = "array<string>"
GRID_TYPE = "array<array<string>>"

# Decoder output schema. Each row is either a fragment or has ``decode_error`` set.
RAW_TABLE_COLUMNS = {
    "doc_id": "string",
    "page": "int",
    "table_no": "int",
    "bbox": BBOX_TYPE,
    "page_height": "double",
    "decoder_labels": ROW_TYPE,
    "cell_rows": GRID_TYPE,
    "decode_error": "string",
    "extracted_at": "timestamp",
}

RECORDS_SCHEMA = f"doc_id string, page int, table_no int, row_number int, labels {ROW_TYPE}, cells {ROW_TYPE}"

_PAGE_BBOX_SCHEMA = "doc_id string, page int, page_height double, x0 double, y0 double, x1 double, y1 double"

INPUT_SCHEMAS = {
    "raw_tables": ", ".join(
        f"{name} {data_type}" for name, data_type in RAW_TABLE_COLUMNS.items()
    ),
    "report_docs": (
        "doc_id string, sender_id bigint, series string, report_month date, profile_id bigint, "
        "registered_at timestamp"
    ),
    "parse_profiles": (
        "profile_id bigint, header_mode string, merge_wrapped_rows boolean, "
        "merge_across_pages boolean, page_spec string"
    ),
    "report_reissues": (
        "reissue_id bigint, doc_id string, change_kind string, issued_at timestamp, payload string"
    ),
    "row_reviews": (
        "review_id bigint, doc_id string, page int, table_no int, row_idx int, row_role string, "
        "reviewed_at timestamp"
    ),
    "label_reviews": (
        "review_id bigint, series string, label_a string, label_b string, same_meaning boolean, "
        "reviewed_at timestamp"
    ),
    "report_files": "doc_id string, modified_at timestamp, file_bytes binary",
    "page_words": f"{_PAGE_BBOX_SCHEMA}, word string",
    "page_segments": _PAGE_BBOX_SCHEMA,
    "past_exports": "file_path string, csv_text string",
}
