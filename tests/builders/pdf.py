"""Build minimal PDF files in the format that the built-in decoder supports."""

import zlib

PAGE_HEIGHT = 800


def line(x0, y0, x1, y1):
    """Return the PDF command that draws a line. Input y coordinates increase downward."""
    return f"{x0} {PAGE_HEIGHT - y0} m {x1} {PAGE_HEIGHT - y1} l S"


def text(x, baseline, content, size=10):
    """Return the PDF command that draws a string, escaping parentheses, backslashes and non-ASCII characters."""
    escaped = "".join(
        (
            f"\\{chr(code)}"
            if code in b"()\\"
            else chr(code) if 32 <= code < 127 else f"\\{code:03o}"
        )
        for code in content.encode("cp1252")
    )
    return f"BT /F1 {size} Tf {x} {PAGE_HEIGHT - baseline} Td ({escaped}) Tj ET"


def ruled_table(rows, top=50, ruled=True):
    """Return the PDF commands that draw a table with cells of 150 by 20 points."""
    right = 50 + 150 * len(rows[0])
    bottom = top + 20 * len(rows)
    line_commands = [line(50, y, right, y) for y in range(top, bottom + 1, 20)] + [
        line(x, top, x, bottom) for x in range(50, right + 1, 150)
    ]
    text_commands = [
        text(55 + 150 * k, top + 20 * i + 15, cell)
        for i, row in enumerate(rows)
        for k, cell in enumerate(row)
        if cell
    ]
    return line_commands + text_commands if ruled else text_commands


def make_pdf(pages, compress=True):
    """Build a PDF with one page per list of commands. Objects are written in reverse order."""
    page_refs = " ".join(f"{3 + 2 * i} 0 R" for i in range(len(pages)))
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        f"<< /Type /Pages /Kids [{page_refs}] /Count {len(pages)} >>".encode(),
    ]
    for commands in pages:
        content = "\n".join(commands).encode("latin-1")
        stream, filter_entry = (
            (zlib.compress(content), b" /Filter /FlateDecode")
            if compress
            else (content, b"")
        )
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /MediaBox [0 0 600 %d] /Contents %d 0 R >>"
            % (PAGE_HEIGHT, len(objects) + 2)
        )
        objects.append(
            b"<< /Length %d%s >>\nstream\n%s\nendstream"
            % (len(stream), filter_entry, stream)
        )

    data, offsets = b"%PDF-1.4\n", {}
    for object_id, body in reversed(list(enumerate(objects, 1))):
        offsets[object_id] = len(data)
        data += b"%d 0 obj\n%s\nendobj\n" % (object_id, body)
    xref_entries = b"".join(
        b"%010d 00000 n \n" % offsets[object_id] for object_id in sorted(offsets)
    )
    size = len(objects) + 1
    xref_table = b"xref\n0 %d\n0000000000 65535 f \n%s" % (size, xref_entries)
    trailer = b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n" % (
        size,
        len(data),
    )
    return data + xref_table + trailer + b"%%EOF\n"
