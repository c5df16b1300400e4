"""Reference implementations for stitching fragments with shifted columns."""

import re
from collections import Counter
from functools import cache
from itertools import combinations
from math import inf

from tests.expected import cells, formats
from tests.expected.corpus import group_by


def _column_profiles(table):
    for i, label in enumerate(table.labels):
        values = cells.values([row[i] for row in table.records])
        patterns = Counter(
            any(map(str.isalpha, value)) or re.sub("[0-9]", "9", value)
            for value in values
        )
        yield (
            None if re.fullmatch("col_[0-9]+", label.lower()) else label.lower()
        ), patterns


def _pairings(n_head, n_source):
    for size in range(min(n_head, n_source) + 1):
        for head_indices in combinations(range(n_head), size):
            for source_indices in combinations(range(n_source), size):
                yield tuple(
                    dict(zip(head_indices, source_indices)).get(i, inf)
                    for i in range(n_head)
                )


def source_columns(head, table):
    """Map each ``head`` column to a ``table`` column index, or None, using the best-scoring pairing.

    Tables too wide to enumerate every pairing are searched recursively.
    """
    scores = {
        (i, j): (
            head_label is not None and head_label == source_label,
            (head_patterns & source_patterns).total(),
        )
        for i, (head_label, head_patterns) in enumerate(_column_profiles(head))
        for j, (source_label, source_patterns) in enumerate(_column_profiles(table))
    }
    n_head = len(head.labels)
    n_source = len(table.labels)

    def sort_key(pairing):
        pair_scores = [
            scores[pair]
            for pair in enumerate(pairing, n_head - len(pairing))
            if pair in scores
        ]
        return (
            -sum(score[0] for score in pair_scores),
            -sum(score[1] for score in pair_scores),
            pairing,
        )

    @cache
    def find_best_pairing(i, j):
        if i == n_head:
            return ()
        candidates = ((k, *find_best_pairing(i + 1, k + 1)) for k in range(j, n_source))
        return min([(inf, *find_best_pairing(i + 1, j)), *candidates], key=sort_key)

    best = (
        min(_pairings(n_head, n_source), key=sort_key)
        if n_head + n_source <= 13
        else find_best_pairing(0, 0)
    )
    return [None if col_idx == inf else col_idx for col_idx in best]


def _is_continuation(fragment, previous):
    if not fragment.follows(previous):
        return False
    labels = cells.normalize_row(fragment.table.labels)
    prev_labels = cells.normalize_row(previous.table.labels)
    is_compatible = not fragment.table.has_header or 2 * sum(
        label in prev_labels for label in labels
    ) > len(labels)
    return (
        bool(labels and prev_labels)
        and abs(len(labels) - len(prev_labels)) <= 2
        and is_compatible
    )


def _align_fragments(corpus):
    for previous, fragment in zip([None, *corpus.fragments], corpus.fragments):
        col_indices = range(len(fragment.table.labels))
        if not _is_continuation(fragment, previous):
            head = fragment
        mapping = (
            list(col_indices)
            if head is fragment
            else source_columns(head.table, fragment.table)
        )
        yield fragment, head, mapping, [i for i in col_indices if i not in mapping]


def stitch_shifted_columns(corpus):
    for fragment, head, mapping, extra in _align_fragments(corpus):
        for row_no, row in enumerate(fragment.table.records, 1):
            aligned_row = [None if i is None else row[i] for i in mapping]
            yield *fragment.key, row_no, *head.key[
                1:
            ], head.table.labels, mapping, aligned_row, [row[i] for i in extra]


def column_shifts(corpus):
    for fragment, head, mapping, extra in _align_fragments(corpus):
        missing = [label for label, i in zip(head.table.labels, mapping) if i is None]
        extra_values = cells.values(
            [row[i] for row in fragment.table.records for i in extra]
        )
        if missing or extra:
            yield *fragment.key, *head.key[1:], missing, [
                fragment.table.labels[i] for i in extra
            ], len(extra_values)


def _placed_columns(corpus):
    for head, alignments in group_by(
        _align_fragments(corpus), lambda alignment: alignment[1]
    ).items():
        labels = list(head.table.labels)
        added_columns = {}
        for fragment, _, mapping, _ in alignments:
            key_counts, last_matched_idx = Counter(), None
            for i, label in enumerate(fragment.table.labels):
                if i in mapping:
                    col_idx = last_matched_idx = mapping.index(i)
                else:
                    is_unnamed = re.fullmatch("col_[0-9]+", label.lower())
                    col_key = last_matched_idx if is_unnamed else label.lower()
                    key_counts[col_key] += 1
                    col_idx = added_columns.setdefault(
                        (col_key, key_counts[col_key]), len(labels)
                    )
                    labels += [f"col_{col_idx + 1}" if is_unnamed else label] * (
                        col_idx == len(labels)
                    )
                yield head, col_idx, labels[col_idx], fragment, [
                    row[i] for row in fragment.table.records
                ]


def logical_columns(corpus):
    for (head, col_idx, label), group in group_by(
        _placed_columns(corpus), lambda column: column[:3]
    ).items():
        pages = [column[3].page for column in group]
        n_values = sum(len(cells.values(column[4])) for column in group)
        yield *head.key, col_idx, label, col_idx >= len(head.table.labels), min(
            pages
        ), max(pages), len(pages), n_values


def aligned_values(corpus):
    for head, col_idx, label, fragment, values in _placed_columns(corpus):
        yield from (
            (*fragment.key, i, *head.key[1:], col_idx, label, cell)
            for i, cell in enumerate(values, 1)
            if cell
        )


def write_aligned_csvs(corpus):
    table_counts = Counter()
    for head, alignments in group_by(
        _align_fragments(corpus), lambda alignment: alignment[1]
    ).items():
        lines = [
            [
                fragment.page,
                row_no,
                *(None if i is None else row[i] for i in mapping),
                "; ".join(extra_values) or None,
            ]
            for fragment, _, mapping, extra in alignments
            for row_no, row in enumerate(fragment.table.records, 1)
            for extra_values in [
                [
                    f"{fragment.table.labels[i]}: {row[i]}"
                    for i in extra
                    if cells.values([row[i]])
                ]
            ]
        ]
        header = [
            "page",
            "row_number",
            *head.table.labels,
            *["unplaced"] * any(line[-1] for line in lines),
        ]
        file_name = (
            f"{formats.stem(head.doc_id)}_page_{head.page}_table_{head.table_no}.csv"
        )
        table_counts[head.doc_id] += 1
        csv_text = formats.csv_text([header, *(line[: len(header)] for line in lines)])
        yield head.doc_id, table_counts[head.doc_id], file_name, len(lines), csv_text
