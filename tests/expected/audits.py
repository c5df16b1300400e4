"""Reference implementations for detecting misread text and amounts, and for the downstream jobs."""

import re
from collections import Counter
from decimal import Decimal
from itertools import product

from tests.expected import cells, grids
from tests.expected.corpus import group_by
from tests.expected.passes import dropped_values
from tests.expected.reports import check_net_win, reconcile_totals


def distance(a, b, limit=2):
    """Return the Levenshtein distance, capped at ``limit + 1``, by trying every edit at the first mismatch."""
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b or not limit or abs(len(a) - len(b)) > limit:
        return min(max(len(a), len(b)), limit + 1)
    return 1 + min(
        distance(*suffixes, limit - 1)
        for suffixes in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def match_misread_titles(corpus):
    def normalize(text):
        return cells.normalize(text.lower())

    titles = Counter(
        title
        for fragment in corpus.fragments
        for title in set(map(normalize, grids.count_titles(fragment.grid)))
    )
    terms = {
        *grids.HEADER_MARKERS,
        *(
            title
            for title in titles
            if len(title) >= 7 and any(map(str.isalpha, title))
        ),
    }
    tokenized = (
        normalize(cell).split(" ")
        for fragment in corpus.fragments
        for row in fragment.grid
        for cell in cells.values(row)
    )
    term_chars = [(term, set(term)) for term in terms]
    for suffix, count in Counter(
        " ".join(words[i:]) for words in tokenized for i in range(len(words))
    ).items():
        suffix_chars = set(suffix)
        candidates = (
            (distance(suffix, term), term)
            for term, chars in term_chars
            if len(chars - suffix_chars) <= 2
        )
        matches = sorted(
            (d, term not in grids.HEADER_MARKERS, -titles[term], term)
            for d, term in candidates
            if d in (1, 2)
        )
        if matches:
            yield suffix, count, suffix in terms, len(matches), matches[0][3], matches[
                0
            ][0]


def _correct_marker_spelling(grid):
    def is_similar(text, term):
        return distance(text, term) <= min(2, len(term) // 4)

    def extract_numerals(text):
        return [word for word in text.split(" ") if re.fullmatch(r"\d+|[IVX]+", word)]

    def match_marker(cell):
        text = cells.normalize((cell or "").lower())
        return min(
            (
                (distance(text, term), term)
                for term in grids.HEADER_MARKERS
                if is_similar(text, term)
            ),
            default=[None],
        )[-1]

    def correct_title_suffix(cell):
        if not cell or any(
            cell.endswith(title) and cell.removesuffix(title)[-1:].isspace()
            for title in titles
        ):
            return cell
        words = cells.normalize(cell).split(" ")
        candidates = [
            (
                distance(suffix, term),
                -len(title),
                title,
                len(suffix),
                " ".join([*words[:i], title]),
            )
            for title in titles
            for i in range(1, len(words))
            for suffix, term in [(" ".join(words[i:]), cells.normalize(title))]
            if is_similar(suffix, term)
            and extract_numerals(suffix) == extract_numerals(term)
        ]
        return min(candidates, default=[cell])[-1]

    titles = [
        title
        for title in grids.count_titles(grid)
        if len(title) >= 7 and any(map(str.isalpha, title))
    ]
    for row in grid:
        if set(markers := list(map(match_marker, row))) >= set(grids.HEADER_MARKERS):
            yield [
                marker if marker and marker != cell.lower() else cell
                for cell, marker in zip(row, markers)
            ]
        else:
            yield (
                list(map(correct_title_suffix, row))
                if len(cells.values(row)) > 1
                else row
            )


def respelled_cells(corpus):
    for fragment in corpus.fragments:
        for row_idx, rows in enumerate(
            zip(fragment.grid, _correct_marker_spelling(fragment.grid))
        ):
            yield from (
                (*fragment.key, row_idx, i, old, new)
                for i, (old, new) in enumerate(zip(*rows))
                if old != new
            )


def repair_misread_tables(corpus):
    return [
        row
        for fragment in corpus.fragments
        for row in fragment.records(
            grids.repaired(list(_correct_marker_spelling(fragment.grid)))
        )
    ]


def _blocks(chain):
    """Yield each block's rows, keyed by row number, and whether the block ends with a total row."""
    rows = {}
    for row_no, (_, _, row) in enumerate(chain.rows, 1):
        rows[row_no] = row
        if (cells.at(row, 0) or "").lower() in ("total", "subtotal"):
            yield rows, True
            rows = {}
    yield from (({row_no: row}, False) for row_no, row in rows.items())


def locate_misread_amounts(corpus):
    for chain in corpus.chains:
        labels = [
            "win" if label == "net win" else label
            for label in map(str.lower, chain.labels)
        ]
        is_gaming = set(labels) >= {"game theme", "coin-in", "coin-out", "win"}
        signs = {
            labels.index(n): s
            for n, s in (("coin-in", 1), ("coin-out", -1), ("win", -1))
            if is_gaming
        }
        for rows, has_total in _blocks(chain):
            amounts, last_row = {
                (r, c): cells.amount(rows[r][c])
                for r, c in product(rows, range(len(labels)))
            }, max(rows)
            total_cols = [
                c
                for c in range(len(labels))
                if has_total and amounts[last_row, c] is not None
            ]
            checks = [
                {(r, c): -1 if r == last_row else 1 for r in rows} for c in total_cols
            ]
            checkable_rows = [
                r for r in rows if sum(amounts[r, c] is not None for c in signs) > 1
            ]
            checks += [{(r, c): signs[c] for c in signs} for r in checkable_rows]

            def compute_residual(check, overrides=()):
                return sum(
                    sign * (dict(overrides).get(pos, amounts[pos]) or 0)
                    for pos, sign in check.items()
                )

            if failed_checks := [check for check in checks if compute_residual(check)]:
                residual = compute_residual(failed_checks[0])
                candidates = [
                    (pos, (amounts[pos] or Decimal()) - sign * residual)
                    for pos, sign in failed_checks[0].items()
                ]
                fixes = [
                    fix
                    for fix in candidates
                    if not any(compute_residual(check, [fix]) for check in checks)
                ]
                fix_details = [
                    (r, c, rows[r][c], value)
                    for (r, c), value in fixes
                    if len(fixes) == 1
                ] or [[None] * 4]
                status = {0: "unexplained", 1: "located"}.get(len(fixes), "ambiguous")
                yield *chain.key, last_row, len(failed_checks), len(
                    fixes
                ), status, *fix_details[0]


def correct_amounts(corpus):
    findings = {row[:3]: row[5:] for row in locate_misread_amounts(corpus)}
    for chain in corpus.chains:
        for rows, _ in _blocks(chain):
            status, *pos, _, corrected = findings.get(
                (*chain.key, max(rows)), ["located", None, None]
            )
            for r, (c, label) in product(rows, enumerate(chain.labels)):
                if [r, c] == pos:
                    yield *chain.key, r, c, label, rows[r][c], corrected, "corrected"
                elif (amount := cells.amount(rows[r][c])) is not None:
                    amount_status = "as_printed" if status == "located" else "doubtful"
                    yield *chain.key, r, c, label, rows[r][c], amount, amount_status


def publish_checked_reports(corpus):
    rejected_counts = Counter(row["doc_id"] for row in corpus.deliveries)
    rejected_counts.subtract(fragment.doc_id for fragment in corpus.fragments)
    dropped_counts = Counter(row[0] for row in dropped_values(corpus))
    checks = group_by(
        [*reconcile_totals(corpus), *check_net_win(corpus)], lambda row: row[0]
    )
    row_counts = Counter(row[0] for chain in corpus.chains for row in chain.records())
    for doc_id, n_rejected in rejected_counts.items():
        n_checks = len(checks[doc_id])
        n_failed = sum(not row[-1] for row in checks[doc_id])
        status = (
            "held"
            if n_rejected or dropped_counts[doc_id] or n_failed
            else "verified" if n_checks else "unchecked"
        )
        output_counts = (
            (0, row_counts[doc_id]) if status == "held" else (row_counts[doc_id], 0)
        )
        yield doc_id, n_rejected, dropped_counts[
            doc_id
        ], n_checks, n_failed, status, *output_counts


def _parse_period(cell):
    if match := re.fullmatch("([Dd]?)([1-9][0-9]{0,3})", cell or ""):
        kind, valid_range = (
            ("day", range(1, 32)) if match[1] else ("year", range(1900, 2100))
        )
        return (kind, int(match[2])) if int(match[2]) in valid_range else None


def unpivot_period_tables(corpus):
    for fragment in corpus.fragments:
        decoder_labels, period_cols = (
            list(map(cells.clean, fragment.row["decoder_labels"] or [])),
            {},
        )
        for row_no, row in enumerate(
            [decoder_labels, fragment.table.labels, *fragment.table.records], -1
        ):
            periods = {
                i: _parse_period(cell)
                for i, cell in enumerate(row)
                if _parse_period(cell)
            }
            if len(periods) >= 2 and 2 * len(periods) > len(cells.values(row)):
                period_cols = periods
            elif row_no > 0:
                for i in (i for i in period_cols if cells.at(row, i)):
                    yield *fragment.key, row_no, i, row[
                        : min(period_cols)
                    ], *period_cols[i], row[i], cells.amount(row[i])
