"""Reference file format readers and writers built on the Python standard library."""

import codecs
import csv
import io
import json
import re
import zlib


def stem(doc_id):
    return re.sub(r"[:/\\]", "_", "".join(doc_id.split(".pdf")))


def csv_text(rows):
    def render_row(row):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n") + "\n"

    return "".join(map(render_row, rows))


def parse_csv_records(text):
    """Parse CSV text character by character; return the non-empty records, or ``None`` if quoting is malformed."""
    records = []
    record = []
    field = ""
    state = "start"
    for token in re.findall(
        r"\r\n|.", text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"), re.DOTALL
    ) + ["\n"]:
        if state == "quoted":
            field, state = (field, "closed") if token == '"' else (field + token, state)
        elif token == '"':
            if state == "plain":
                return None
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif token == ",":
            record = [*record, field or None]
            field = ""
            state = "start"
        elif token in ("\n", "\r\n"):
            if record or state != "start":
                records.append([*record, field or None])
            record, field, state = [], "", "start"
        elif state == "closed":
            return None
        else:
            field, state = field + token, "plain"
    return None if state == "quoted" else records


def get_file_status(doc_id, content):
    checks = {
        "ignored": not doc_id.lower().endswith(".pdf"),
        "empty": not content,
        "not_pdf": not (content := content or b"").startswith(b"%PDF-"),
        "truncated": b"%%EOF" not in content[-1024:],
        "encrypted": b"/Encrypt" in content,
    }
    return next((status for status, failed in checks.items() if failed), "ok")


def parse_pdf_pages(content):
    """Scan the PDF objects and return ``(height, marks)`` per page, with ``None`` for corrupt pages."""

    def find_object(object_number):
        return content[content.index(b"\n" + object_number + b" 0 obj") :]

    pages = []
    for page_ref in re.search(rb"/Kids \[(.*?)\]", content)[1].split()[::3]:
        height = float(
            re.search(rb"/MediaBox \[0 0 \S+ (\S+)\]", find_object(page_ref))[1]
        )
        entries, _, rest = find_object(
            re.search(rb"/Contents (\d+)", find_object(page_ref))[1]
        ).partition(b"stream\n")
        stream = rest[: int(re.search(rb"/Length (\d+)", entries)[1])]
        try:
            commands = (
                zlib.decompress(stream) if b"Flate" in entries else stream
            ).split(b"\n")
            pages.append(
                (
                    height,
                    [
                        mark
                        for command in commands
                        if command
                        for mark in _parse_marks(command, height)
                    ],
                )
            )
        except (zlib.error, ValueError):
            pages.append(None)
    return pages


def _parse_marks(command, height):
    if not command.startswith(b"BT"):
        x0, y0, _, x1, y1, _, _ = command.split()
        return [(float(x0), height - float(y0), float(x1), height - float(y1), None)]
    operands, _, escaped_text = command.removesuffix(b") Tj ET").partition(b" Td (")
    size, x, y = (float(operands.split()[i]) for i in (2, 4, 5))
    words = re.finditer(
        "[^ ]+",
        codecs.escape_decode(
            re.sub(rb"\\([()\\])", lambda m: b"\\%03o" % m[1][0], escaped_text)
        )[0].decode("cp1252"),
    )
    return [
        (
            x + 0.6 * size * w.start(),
            height - y - size,
            x + 0.6 * size * w.end(),
            height - y,
            w[0],
        )
        for w in words
    ]


def validate_reissue(kind, payload):
    """Return a reissue's ``(status, fragments)``; fragments is ``None`` unless it is a valid replacement."""
    if kind != "replace":
        return ("ok" if kind == "withdraw" else "bad_kind"), None
    try:
        fragments = json.loads(payload or "", parse_constant=lambda name: int(name))
    except ValueError:
        return "bad_payload", None
    if type(fragments) is not list or not all(
        type(item) is dict and _matches_schema(item, _FRAGMENT_SCHEMA)
        for item in fragments
    ):
        return "bad_payload", None
    keys = {(item.get("page"), item.get("table_no")) for item in fragments}
    return (
        ("bad_key", None)
        if len(keys) < len(fragments) or any(None in key for key in keys)
        else ("ok", fragments)
    )


_FRAGMENT_SCHEMA = {
    "page": int,
    "table_no": int,
    "bbox": dict.fromkeys(["x0", "y0", "x1", "y1"], float),
    "page_height": float,
    "cell_rows": [[str]],
}


def _matches_schema(value, schema):
    if value is None:
        return True
    if isinstance(schema, dict):
        return type(value) is dict and all(
            _matches_schema(value.get(name), field_schema)
            for name, field_schema in schema.items()
        )
    if isinstance(schema, list):
        return type(value) is list and all(
            _matches_schema(item, schema[0]) for item in value
        )
    if schema is int:
        return type(value) is int and -(2**31) <= value < 2**31
    return type(value) is schema or (schema is float and type(value) is int)
