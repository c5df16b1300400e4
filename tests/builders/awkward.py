"""A small synthetic corpus in which nearly every value is an edge case for some rule."""

import json
import random
from datetime import date, timedelta
from itertools import pairwise, product

from gridmill.operators.blocks import PAGES_PER_BLOCK
from gridmill.schemas import BBOX_FIELDS
from tests.builders import pdf
from tests.builders.tables import FULL_PAGE, NOON, make_fragment, write_corpus

NAN, INFINITY = float("nan"), float("inf")
BOLD_A = "\N{MATHEMATICAL BOLD CAPITAL A}"
BOLD_1 = "\N{MATHEMATICAL BOLD DIGIT ONE}"

NUMBERS = "1 42 007 1,200.50 (7.25) -3 -0 5. .5 1e3 1_000 1__0 nan -Inf 1.234,56 12,34".split()
NUMBERS += "$5 £1,000 (€2.5) −17 5% () - 1-2 1.2.3 )5( ٣٤".split()
NUMBERS += "$-5 1.23456 999999999999999999.9999 1234567890123456789 2024-02-29 2023-02-29 0000-01-01".split()
NUMBERS += ["€ 9", BOLD_1]
WORDS = "Deck Pier Ocean Star Total A b UK IV X XL T-9 é Réf. ΟΔΟΣ İ N/A _ ² ½ a.* col_2 page 😀".split()
WORDS += [BOLD_A, 'say "hi"', "x,y"]
SEPARATORS = [
    "",
    "",
    "  ",
    "\t",
    "\r",
    "\n",
    "\n_",
    "\n_ _",
    "\n\n_ __",
    "\x1f",
    "\x85",
    "\xa0",
    "\N{LINE SEPARATOR}",
]
SEPARATORS += [" "] * 14
BLANKS = [None, None, "", " ", "  ", "\n"]
TITLES = ["Ocean Star", "Star", "UK", "Deck 5", "Red  Kite Pier IV", "a.*"]
HEADERS = [
    ["Game Theme", "Coin-In", "Coin-Out"],
    ["GAME\nTHEME", "COIN-IN ", "coin-out"],
    ["Asset", "Game Theme", "Coin-In", "COIN-IN", "Coin-Out", "", None, "asset"],
    ["Asset", "Game Theme", "Coin-In", "Coin-Out", "Win"],
    ["page", "Row_Number", "a", "A", "a", "a_1", None],
    ["Item", "Qty"],
]
BOXES = [FULL_PAGE] * 14 + [(50, 96, 550, 704), (50, 97, 550, 703)]
BOXES += [
    None,
    (9, None, 9, NAN),
    (1, -INFINITY, 2, INFINITY),
    (5, -1, 9, 801),
    (9, 9, 1, 1),
]
DOCUMENTS = [
    "a/b.pdf",
    "a_b.pdf",
    "a:b.pdf.pdf",
    "R:\\x 100% #2?.PDF",
    "_é.p.pdfdf",
    ".pdf",
    "x" * 300 + ".pdf",
]
DOCUMENTS += [f"r{i}.pdf" for i in range(20)]
LEDGER = "ledger.pdf"

# IDs start here to avoid collisions when these rows are added to a real corpus.
FIRST_ID = 10**12


def write_edge_case_corpus(folder, seed=0):
    """Write all input tables to a folder."""
    rng = random.Random(seed)
    raw_tables = _random_raw_tables(rng)
    segments, words = _random_geometry(rng)
    return write_corpus(
        folder,
        raw_tables=raw_tables,
        report_docs=_random_register(rng),
        parse_profiles=_profiles(),
        report_reissues=_random_reissues(rng),
        row_reviews=_random_reviews(rng, raw_tables),
        report_files=_files(),
        page_segments=segments,
        page_words=words,
        past_exports=_random_past_exports(rng),
    )


def _random_cell(rng):
    draw = rng.random()
    if draw < 0.35:
        return rng.choice(NUMBERS)
    tokens = rng.choices(NUMBERS + WORDS * 2, k=rng.randint(1, 4)) + rng.sample(
        TITLES, draw < 0.5
    )
    return "".join(token + rng.choice(SEPARATORS) for token in tokens).removesuffix(" ")


def _random_row(rng, header):
    width = max(0, len(header) + rng.choice([0] * 10 + [-2, -1, 1, 2]))
    row = [rng.choice(BLANKS) for _ in range(width)]
    kind = rng.choice(
        ["amounts"] * 5
        + ["mixed"] * 3
        + ["sparse"] * 3
        + ["title"] * 2
        + ["total", "header", "blank", "null"]
    )
    if kind in ("amounts", "total"):
        first_cell = rng.choice(
            ["Total", "SUBTOTAL"]
            if kind == "total"
            else ["Keno", "keno", "Big  Keno", None, ""]
        )
        return [first_cell, *rng.choices(NUMBERS[:7] * 5 + NUMBERS, k=width)][:width]
    n_values = {"mixed": width, "sparse": rng.randint(1, 2), "title": 1}.get(kind, 0)
    for col_idx in rng.sample(range(width), min(width, n_values)):
        row[col_idx] = rng.choice(TITLES) if kind == "title" else _random_cell(rng)
    return {"header": header, "null": None}.get(kind, row)


def _random_grid(rng, header):
    if rng.random() < 0.08:
        return rng.choice([None, [], [None], [[]], [[], []], [header], [[None]]])
    rows = [_random_row(rng, header) for _ in range(rng.randint(1, 12))]
    if rng.random() < 0.3:
        rows += [[None, "x", "1", "2"]] * rng.randint(1, 3) + [
            ["7", f"{_random_cell(rng)} {rng.choice(TITLES)}", "3"]
        ]
    return [header] * rng.choice([0, 1, 1, 1, 1, 2]) + rows


def _ledger(rng):
    """Yield a table spanning three page blocks, a headerless one spanning a fourth, then extreme page numbers."""
    header = HEADERS[0]
    for page in range(PAGES_PER_BLOCK - 3, 4 * PAGES_PER_BLOCK + 3):
        amounts = [str(page), str(rng.randint(1, 99)), "1.50"]
        extras = {
            PAGES_PER_BLOCK - 2: [["Ocean Star", None, None]],
            3 * PAGES_PER_BLOCK + 1: [["Total", "12", "3"]],
        }
        header_rows = (
            [header] * rng.choice([1, 2]) if page < 3 * PAGES_PER_BLOCK + 2 else []
        )
        yield make_fragment(
            [*header_rows, amounts, *extras.get(page, [])], page, doc_id=LEDGER
        )
    for page in (-(2**31), -1, 0, 1, 2**31 - 2, 2**31 - 1):
        yield make_fragment(
            [header, ["Keno Ocean Star", "2", "1"]], page, doc_id=LEDGER
        )


def _random_fragment_metadata(rng):
    """Generate all fragment fields except the key and the grid."""
    delay = timedelta(
        hours=rng.choice([-13, 11, 12, 24, 25, 900]),
        microseconds=rng.choice([-1, 0, 1]),
    )
    return {
        "box": rng.choice(BOXES),
        "page_height": rng.choice([800.0] * 20 + [None, 0.0, -1.0, NAN, INFINITY]),
        "decoder_labels": rng.choice([None, [], [_random_cell(rng), None, " "]]),
        "decode_error": rng.choice([None] * 30 + ["", "timed out"]),
        "extracted_at": NOON + delay,
    }


def _random_raw_tables(rng):
    rows = list(_ledger(rng))
    for doc_id in DOCUMENTS:
        header = rng.choice(HEADERS)
        first_page = rng.choice([1, 1, PAGES_PER_BLOCK - 2])
        for page in rng.sample(range(first_page, first_page + 8), 7):
            for table_no in rng.choice([[1]] * 4 + [[1, 2], [3, 7]]):
                grid = _random_grid(rng, rng.choice([header] * 9 + HEADERS[:4]))
                rows.append(
                    make_fragment(
                        grid, page, table_no, doc_id, **_random_fragment_metadata(rng)
                    )
                )
    rows += [
        make_fragment(None, None, None, "failed.pdf", decode_error="not a PDF"),
        make_fragment([["x"]], None, 1, "r0.pdf"),
        make_fragment([["x"]], 1, None, "keyless.pdf"),
    ]
    rows += rng.sample(rows, 30) + rows[-3:]
    return rng.sample(rows, len(rows))


def _random_register(rng):
    months = [date(2025, month, 1) for month in (1, 2, 2, 5, 9)] + [None]
    return [
        {
            "doc_id": doc_id,
            "sender_id": rng.choice([1, 1, 2, 2, None]),
            "series": rng.choice(["slots"] * 4 + ["fees", None]),
            "report_month": rng.choice(months),
            "profile_id": rng.choice([None, *range(FIRST_ID, FIRST_ID + 12)]),
            "registered_at": NOON + timedelta(days=rng.choice([0, 0, 50])),
        }
        for doc_id in [*DOCUMENTS[:-3], "failed.pdf", "keyless.pdf", "silent.pdf"]
    ]


def _profiles():
    page_specs = [
        "all",
        " A ll",
        None,
        "1, 3-4,4-255",
        "2,257",
        "0-3",
        "5-2",
        "",
        "1,",
        "1\n",
        "1234567890",
    ]
    header_modes = ["auto", "first", "Auto", None, "none"]
    flags = [True, False, None]
    return [
        {
            "profile_id": FIRST_ID + i,
            "header_mode": header_modes[i % 5],
            "merge_wrapped_rows": flags[i % 3],
            "merge_across_pages": flags[i // 2 % 3],
            "page_spec": page_spec,
        }
        for i, page_spec in enumerate(page_specs)
    ]


def _random_reissues(rng):
    def make_payload(fields):
        return f'[{{"page": 1, "table_no": 1, {fields}}}]'

    def make_random_payload():
        return json.dumps(
            [
                {
                    "page": page,
                    "table_no": 1,
                    "cell_rows": _random_grid(rng, HEADERS[0]),
                }
                for page in range(1, rng.randint(2, 5))
            ]
        )

    # Deliberately malformed and unusual payloads.
    key = '{"page": 1, "table_no": 1}'
    pages = ['"1"', '""', "1.5", "true", "2147483648", "-5", "null", "01"]
    grids = [
        "[[1]]",
        '[["a", true]]',
        '["a"]',
        '"a"',
        "{}",
        '[[["a"]]]',
        "[[{}]]",
        "[null, [], [null]]",
        "null",
        "[]",
    ]
    payloads = [
        None,
        "",
        " ",
        "null",
        "[]",
        " [ ] ",
        "[]x",
        "[],[]",
        '[]],"x":[[]',
        "[{}",
        "{}",
        "[null]",
        "[1]",
        "[[]]",
    ]
    payloads += [
        "[{}]",
        '[""]',
        key,
        f"[{key},]",
        f"[{key}, {key}]",
        f"[{key}]".replace('"', "'"),
        make_payload('"PAGE": "x"'),
    ]
    payloads += [f'[{{"page": {page}, "table_no": 1}}]' for page in pages]
    payloads += [make_payload(f'"cell_rows": {grid}') for grid in grids]
    payloads += [
        make_payload(f'"bbox": {box}')
        for box in ("[1]", '""', '{"x0": "1"}', '{"x0": 1, "z": []}')
    ]
    payloads += [
        make_payload(f'"page_height": {height}') for height in ('"NaN"', "NaN")
    ]
    changes = [
        ("replace", payload, f"new{i}.pdf") for i, payload in enumerate(payloads)
    ]
    changes += [
        (
            rng.choice(["replace"] * 4 + ["withdraw", "Replace", None]),
            make_random_payload(),
            rng.choice([*DOCUMENTS[:9], "unknown.pdf"]),
        )
        for _ in range(30)
    ]
    rows = [
        {
            "reissue_id": FIRST_ID + i,
            "doc_id": doc_id,
            "change_kind": kind,
            "issued_at": NOON + timedelta(days=rng.randint(0, 2)),
            "payload": payload,
        }
        for i, (kind, payload, doc_id) in enumerate(
            [*changes, ("withdraw", "{", DOCUMENTS[10])]
        )
    ]
    return rng.sample(rows + rows[::5], len(rows + rows[::5]))


def _random_reviews(rng, raw_tables):
    keyed_rows = [
        row for row in raw_tables if None not in (row["page"], row["table_no"])
    ]
    roles = ["header", "title", "data", "data", "wrap", "total", "blank", "Data", None]
    reviews = [
        {name: row[name] for name in ("doc_id", "page", "table_no")}
        | {
            "row_idx": rng.choice([0, 0, 1, 99]),
            "row_role": rng.choice(roles),
            "reviewed_at": NOON + timedelta(days=rng.randint(0, 1)),
        }
        for row in rng.sample(keyed_rows, 60) * 3
    ]
    rows = [review | {"review_id": FIRST_ID + i} for i, review in enumerate(reviews)]
    return rows + rows[::7]


def _files():
    rows = [
        ["Game Theme", "Coin-In", "Coin-Out"],
        ["Café (new) a\\b", "€1,200.50", '5 "Aft"  Salon'],
        ["", "T-900", ""],
        ["x\ty\\051", " 2 ", "—"],
    ]
    table = pdf.ruled_table(rows)
    letter = [
        pdf.text(50, 50, "Dear sender"),
        pdf.text(50, 70, ""),
        pdf.text(50, 90, "  "),
    ]
    valid_pdf = pdf.make_pdf([table + pdf.ruled_table(rows[:1], top=400), [], letter])
    # A mix of valid and deliberately corrupt files.
    files = {
        "in/a.pdf": valid_pdf,
        "in_a.pdf": pdf.make_pdf([table], compress=False),
        "in/deep/_b: 100% #2.PDF": pdf.make_pdf(
            [[]] * (PAGES_PER_BLOCK - 2) + [table, table]
        ),
        "in/copy.pdf.pdf": valid_pdf,
        "letter.pdf": pdf.make_pdf([letter]),
        "no pages.pdf": pdf.make_pdf([]),
        "notes.txt": valid_pdf,
        "null.pdf": None,
        "empty.pdf": b"",
        "web.pdf": b"<html>%PDF- %%EOF</html>",
        "cut.pdf": valid_pdf[:-20],
        "padded.pdf": valid_pdf + b" " * 1024,
        "locked.pdf": valid_pdf.replace(b"/Root", b"/Encrypt 9 0 R /Root"),
        "garbled.pdf": valid_pdf.replace(b"stream\nx", b"stream\n\0", 1),
        "strange.pdf": pdf.make_pdf([table, ["q 1 0 0 1 cm"]]),
    }
    return [
        {
            "doc_id": doc_id,
            "modified_at": NOON - timedelta(days=40 * i),
            "file_bytes": content,
        }
        for i, (doc_id, content) in enumerate(files.items())
    ]


def _random_ruled_page(rng):
    """Yield a grid of missing, jittered, broken and overshooting ruling lines, with gaps close to the tolerances."""
    xs, ys = (sorted(rng.sample(range(-20, 600, 4), rng.randint(2, 9))) for _ in "xy")
    keep_probability = rng.choice([0.5, 0.75, 0.9, 1])
    for positions, intersections, is_vertical in ((ys, xs, False), (xs, ys, True)):
        for pos, (lo, hi) in product(positions, pairwise(intersections)):
            pos += rng.choice([0] * 6 + [0.25, -1, 3])
            lo += rng.choice([0] * 6 + [1.5, 2, 3, 3.25, -5])
            hi -= rng.choice([0] * 6 + [1.5, 2, 3, 6])
            start, end = rng.sample([lo, hi], 2)
            if rng.random() < keep_probability:
                yield (pos, start, pos, end) if is_vertical else (start, pos, end, pos)
    noise = [(1, 1, 9, 9), (5, 5, 5, 5), (700, 9, 702, 9), (700, 19, 703, 19)]
    extremes = [
        (NAN, 1, NAN, 9),
        (0, 1, INFINITY, 1),
        (-1e300, 900, 1e300, 900),
        (-0.0, 7, 0.0, 99),
    ]
    yield from rng.sample(noise + extremes, 3)


def _random_geometry(rng):
    segments, words = [], []
    for doc_id, page in product(DOCUMENTS[:6], range(1, 11)):
        page_fields = {"doc_id": doc_id, "page": page, "page_height": 800.0}
        lines = list(_random_ruled_page(rng)) if page > 1 else []
        segments += [
            page_fields | dict(zip(BBOX_FIELDS, segment))
            for segment in lines + lines[::6]
        ]
        anchors = [segment[:2] for segment in lines[:-3]] or [
            (50, 50),
            (200, 50),
            (50, 90),
        ]
        for x, y in rng.choices(anchors, k=25) * rng.choice([0, 1, 3, 3]):
            x0 = x + rng.choice([-4, -4, 0, 1, 7, 12])
            y0 = y + rng.choice([-24, -25, -4, -4, 0, 3, 6, 6.25])
            box = (x0, y0, x0 + rng.choice([8] * 12 + [0, -2, NAN]), y0 + 8)
            word = (
                page_fields
                | dict(zip(BBOX_FIELDS, box))
                | {"word": rng.choice([*WORDS, *NUMBERS, None, ""])}
            )
            words += [word] * rng.choice([1, 1, 2])
    segments.append(
        {"doc_id": "diagonal.pdf", "page": 1, "page_height": 800.0}
        | dict(zip(BBOX_FIELDS, (0, 0, 9, 9)))
    )
    return rng.sample(segments, len(segments)), rng.sample(words, len(words))


def _random_past_exports(rng):
    # A mix of valid and deliberately malformed CSV.
    fields = [
        "",
        "x",
        " y ",
        '""',
        '"a,b"',
        '"say ""hi"""',
        '"two\r\nlines\n\n"',
        "é\r!",
        '","',
    ] * 12 + ['"open', 'in"side', '"shut"x']
    numbers = ["1", "2", "007", '"3"'] * 6 + [
        "",
        "-1",
        "1.0",
        " 1",
        "1234567890",
        "page",
    ]

    def make_csv(key_cols):
        width = rng.randint(0, 3)
        line_end = rng.choice(["\n", "\r\n"])
        header = ",".join(
            [
                *rng.choice([key_cols] * 9 + [key_cols[::-1], key_cols[:1]]),
                *rng.choices(fields, k=width),
            ]
        )
        records = [
            ",".join(
                [
                    *rng.choices(numbers, k=len(key_cols)),
                    *rng.choices(fields, k=rng.choice([width] * 6 + [0, 4])),
                ]
            )
            for _ in range(4)
        ]
        body = line_end.join(
            [header, *rng.sample([*records, "", '""', " ", header], 7)]
        )
        return rng.choice(
            [
                rng.choice(["", "", "\N{ZERO WIDTH NO-BREAK SPACE}", "\n"])
                + body
                + rng.choice(["", line_end])
            ]
            * 12
            + [None, "", "\n", header]
        )

    files = {}
    for stem in (
        "a",
        "a_page_1_table_1",
        "b_combined",
        "",
        "é 100%",
        *(f"s{i}" for i in range(15)),
    ):
        for run in rng.sample(
            [
                "outputs_20240101_000000",
                "outputs_20240101_000001",
                "outputs_20251231_235959",
            ],
            2,
        ):
            files[f"{run}/{stem}_combined.csv"] = make_csv(
                ["table", "page", "row_number"]
            )
            files |= {
                f"{run}/{stem}_page_{page}_table_0{page % 3}.csv": make_csv(
                    ["page", "row_number"]
                )
                for page in rng.sample([1, 2, 300, 900], 2)
            }
    for nonmatching_path in (
        "outputs_20990101_000000/a_combined.csv.bak",
        "outputs_2099_0/a_combined.csv",
        "a_page_1_table_1.csv",
        "outputs_20990101_000000/a_page_x_table_1.csv",
    ):
        files[nonmatching_path] = "page,row_number\n1,1\n"
    return [{"file_path": path, "csv_text": text} for path, text in files.items()]
