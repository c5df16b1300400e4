"""Expected output rows for the exact (non-approximate) reports."""

import re
import unicodedata
from collections import defaultdict
from decimal import Decimal

from tests.expected import cells
from tests.expected.corpus import group_by
from tests.expected.records import align_by_label, repair_tables


def _lowercase_labels(fragment):
    return tuple(label.lower() for label in fragment.table.labels)


def parse_amounts(corpus):
    for *key, labels, row in repair_tables(corpus):
        yield from (
            (*key, i, labels[i], value)
            for i, value in enumerate(map(cells.amount, row))
            if value is not None
        )


def reconcile_totals(corpus):
    for chain in corpus.chains:
        detail_rows = []
        for logical_row, (_, _, row) in enumerate(chain.rows, 1):
            amounts = list(map(cells.amount, row))
            if (cells.at(row, 0) or "").lower() not in ("total", "subtotal"):
                detail_rows.append(amounts)
                continue
            for i, reported in enumerate(amounts):
                column = [
                    detail_row[i]
                    for detail_row in detail_rows
                    if detail_row[i] is not None
                ]
                if reported is not None:
                    yield *chain.key, logical_row, i, reported, sum(
                        column, Decimal()
                    ), len(column), reported == sum(column)
            detail_rows = []


def theme_performance(corpus):
    themes_by_month = defaultdict(lambda: defaultdict(list))
    for doc_id, *_, theme, coin_in, coin_out in align_by_label(corpus):
        entry = (doc_id, cells.amount(coin_in), cells.amount(coin_out))
        if theme and None not in entry:
            themes_by_month[corpus.registered(doc_id, "report_month")][
                cells.normalize(theme.lower())
            ].append(entry)
    for month, themes in themes_by_month.items():
        net_wins = {
            theme: sum(coin_in - coin_out for _, coin_in, coin_out in rows)
            for theme, rows in themes.items()
        }
        for theme, rows in themes.items():
            doc_ids, coin_in, coin_out = zip(*rows)
            hold = (
                float(net_wins[theme]) / float(sum(coin_in)) if sum(coin_in) else None
            )
            rank = 1 + sum(other > net_wins[theme] for other in net_wins.values())
            yield month, theme, len(rows), len(set(doc_ids)), sum(coin_in), sum(
                coin_out
            ), net_wins[theme], hold, rank


def infer_column_types(corpus):
    for chain in corpus.chains:
        rows = [row for _, _, row in chain.rows if len(cells.values(row)) >= 2]
        for i, label in enumerate(chain.labels):
            values = cells.values([row[i] for row in rows])
            amounts = [value for value in values if cells.amount(value) is not None]
            type_counts = {
                "integer": sum("." not in value for value in amounts),
                "decimal": len(amounts),
                "date": sum(map(cells.iso_date, values)),
            }
            inferred_type = next(
                (
                    name
                    for name, count in type_counts.items()
                    if 10 * count >= 9 * len(values)
                ),
                "text",
            )
            yield *chain.key, i, label, len(values), *type_counts.values(), (
                inferred_type if values else "empty"
            )


def schema_census(corpus):
    for labels, fragments in group_by(corpus.headed, _lowercase_labels).items():
        yield labels, len(fragments), len({f.doc_id for f in fragments}), sum(
            len(f.table.records) for f in fragments
        )


def schema_drift(corpus):
    labels_by_report = defaultdict(set)
    for fragment in corpus.headed:
        report = tuple(
            corpus.registered(fragment.doc_id, column)
            for column in ("sender_id", "series", "report_month")
        )
        if None not in report:
            labels_by_report[report].update(_lowercase_labels(fragment))
    reports = sorted(labels_by_report)
    for previous, report in zip(reports, reports[1:]):
        if previous[:2] == report[:2]:
            yield from (
                (
                    *report,
                    label,
                    previous[2],
                    "added" if label in labels_by_report[report] else "removed",
                )
                for label in labels_by_report[previous] ^ labels_by_report[report]
            )


def schema_families(corpus):
    fragments_by_labels = group_by(
        corpus.headed,
        lambda f: frozenset(
            label
            for label in _lowercase_labels(f)
            if not re.fullmatch("col_[0-9]+", label)
        ),
    )
    unvisited = set(fragments_by_labels) - {frozenset()}
    while unvisited:
        family, frontier = set(), {unvisited.pop()}
        while frontier:
            family |= frontier
            frontier = {
                b
                for b in unvisited
                for a in frontier
                if len(a ^ b) == 1 and len(a & b) >= 3
            }
            unvisited -= frontier
        keys = [
            fragment.key
            for label_set in family
            for fragment in fragments_by_labels[label_set]
        ]
        yield from ((*key, *min(keys), len(family)) for key in keys)


def section_records(corpus):
    for chain in corpus.chains:
        titles = []
        for logical_row, (_, _, row) in enumerate(chain.rows, 1):
            values = cells.values(row)
            if len(values) == 1 and cells.title_like(values[0]):
                titles.append(cells.normalize(values[0]))
            else:
                yield *chain.key, logical_row, len(titles), (
                    titles[-1] if titles else None
                ), row


def check_net_win(corpus):
    for *key, labels, row in repair_tables(corpus):
        names = [
            "win" if label == "net win" else label for label in map(str.lower, labels)
        ]
        if set(names) >= {"game theme", "coin-in", "coin-out", "win"}:
            coin_in, coin_out, win = (
                cells.amount(row[names.index(name)])
                for name in ("coin-in", "coin-out", "win")
            )
            if None not in (coin_in, coin_out, win):
                yield *key, win, coin_in - coin_out, win == coin_in - coin_out


def fill_spanned_cells(corpus):
    for chain in corpus.chains:
        fill_value = None
        for logical_row, (_, _, row) in enumerate(chain.rows, 1):
            first, values = cells.at(row, 0) or "", cells.values(row)
            ends_span = first.lower() in ("total", "subtotal") or (
                len(values) == 1 and cells.title_like(values[0])
            )
            is_blank_or_noise = len(first) <= 2 and all(
                re.match("Ll|P|S", unicodedata.category(c)) for c in first
            )
            if cells.normalize_row(row) != cells.normalize_row(chain.labels):
                fill_value = (
                    None if ends_span else fill_value if is_blank_or_noise else first
                )
            is_filled = bool(fill_value and not first)
            yield *chain.key, logical_row, is_filled, (
                [fill_value, *row[1:]] if is_filled else row
            )
