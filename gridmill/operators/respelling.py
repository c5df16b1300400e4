"""Correct misread titles and marker labels by fuzzy matching, so that the exact-match repair passes recognise them.

An embedded title with a double space or an extra underscore is not split from its cell, and a single wrong character,
as in ``Coin-ln``, prevents a duplicate column from being dropped. ``analysis.misread_titles`` reports such errors
across a corpus. This pass only uses evidence from the same grid, so it needs no shuffle and supports streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    call_function,
    coalesce,
    col,
    concat_ws,
    exists,
    floor,
    forall,
    greatest,
    inline_outer,
    length,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    when,
)

from gridmill.functions.arrays import bind, flat_map, record
from gridmill.functions.reuse import built_once
from gridmill.functions.text import SPACE, non_blank_cells, normalize_space
from gridmill.functions.titles import NUMERAL, text_before
from gridmill.operators.title_dictionary import find_title_suffix, known_titles
from gridmill.options import GAMING_MARKERS
from gridmill.schemas import FRAGMENT_KEY

Markers = tuple[str, ...]

# Allow one edit per this many characters of the target term.
_CHARACTERS_PER_EDIT = 4
_MIN_TITLE_LENGTH = 7


def correct_grid_spelling(
    cleaned: DataFrame, max_edits: int = 2, markers: Markers = GAMING_MARKERS
) -> DataFrame:
    """Correct text in ``cell_rows`` that is within ``max_edits`` edits of a known term after whitespace normalisation.

    In a row that fuzzy-matches all ``markers``, ignoring case, each matching cell is replaced with its marker. In any
    other row with multiple values, a cell suffix that fuzzy-matches one of the grid's titles is replaced with that
    title, unless the cell already ends in an exact match. Numerals must be equal, since ``Deck 6`` is not a misspelling
    of ``Deck 5``. Candidates are ranked by edit distance, then longest title, then first title, then shortest suffix.
    """
    return cleaned.withColumn("cell_rows", _build_corrected_grid(max_edits, markers))


def respelled_cells(
    cleaned: DataFrame, max_edits: int = 2, markers: Markers = GAMING_MARKERS
) -> DataFrame:
    """Return every ``cell`` that ``correct_grid_spelling`` changes, with its position and ``respelled`` text."""

    def diff_row(row: Column, row_idx: Column) -> Column:
        def diff_cell(corrected: Column, col_idx: Column) -> Column:
            cell = col("cell_rows")[row_idx][col_idx]
            return when(
                cell != corrected,
                record(
                    row_idx=row_idx, col_idx=col_idx, cell=cell, respelled=corrected
                ),
            )

        return array_compact(transform(row, diff_cell))

    corrections = inline_outer(
        flat_map(_build_corrected_grid(max_edits, markers), diff_row)
    )
    return cleaned.select(*FRAGMENT_KEY, corrections).filter("cell IS NOT NULL")


@built_once
def _build_corrected_grid(max_edits: int, markers: Markers) -> Column:
    def correct_row(row: Column, titles: Column) -> Column:
        def has_marker(marker: Column) -> Column:
            return exists(
                row,
                lambda cell: _marker_edit_distance(cell, marker, max_edits).isNotNull(),
            )

        may_have_embedded_title = (size(titles) > 0) & (size(non_blank_cells(row)) > 1)
        return (
            when(
                forall(marker_array, has_marker),
                transform(
                    row, lambda cell: _correct_marker(cell, marker_array, max_edits)
                ),
            )
            .when(
                may_have_embedded_title,
                transform(row, lambda cell: _correct_title(cell, titles, max_edits)),
            )
            .otherwise(row)
        )

    def correct_grid(rows: Column) -> Column:
        return bind(
            _distinctive_titles(rows),
            lambda titles: transform(rows, lambda row: correct_row(row, titles)),
        )

    marker_array = lit(list(markers))
    return bind("cell_rows", correct_grid)


def _bounded_edit_distance(text: Column, term: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance, or null if it exceeds ``max_edits`` or the term's length-based threshold."""
    threshold = floor(length(term) / _CHARACTERS_PER_EDIT)
    return bind(
        levenshtein(text, term, max_edits),
        lambda edits: when(edits.between(0, threshold), edits),
    )


def _marker_edit_distance(cell: Column, marker: Column, max_edits: int) -> Column:
    return when(
        cell.rlike(r"\p{L}"),
        _bounded_edit_distance(normalize_space(lower(cell)), marker, max_edits),
    )


def _correct_marker(cell: Column, markers: Column, max_edits: int) -> Column:
    candidates = transform(
        markers,
        lambda marker: record(
            edits=_marker_edit_distance(cell, marker, max_edits), text=marker
        ),
    )
    return bind(
        _closest_match(candidates),
        lambda marker: when(marker != lower(cell), marker).otherwise(cell),
    )


def _correct_title(cell: Column, titles: Column, max_edits: int) -> Column:
    def find_best_correction(text: Column) -> Column:
        return _closest_match(
            flat_map(
                titles, lambda title: _correction_candidates(text, title, max_edits)
            )
        )

    needs_fuzzy_match = (
        cell.rlike(SPACE) & find_title_suffix(cell, titles["printed"]).isNull()
    )
    return coalesce(
        when(needs_fuzzy_match, bind(normalize_space(cell), find_best_correction)), cell
    )


def _correction_candidates(text: Column, title: Column, max_edits: int) -> Column:
    """Build one candidate per suffix of ``text`` that fuzzy-matches ``title``, replacing the suffix with the title."""

    def build_candidate(suffix: Column) -> Column:
        is_eligible = (suffix != text) & (
            _extract_numerals(suffix) == _extract_numerals(term)
        )
        return record(
            edits=when(is_eligible, _bounded_edit_distance(suffix, term, max_edits)),
            rank=array(title["rank"], length(suffix)),
            text=concat_ws(" ", text_before(text, suffix), title["printed"]),
        )

    # Each edit adds or removes at most one word.
    term = title["normalized"]
    n_words = title["n_words"]
    word_counts = sequence(greatest(n_words - max_edits, lit(1)), n_words + max_edits)
    suffixes = transform(
        word_counts,
        lambda count: call_function("substring_index", text, lit(" "), -count),
    )
    return transform(
        F.filter(suffixes, lambda suffix: levenshtein(suffix, term, max_edits) >= 0),
        build_candidate,
    )


def _distinctive_titles(rows: Column) -> Column:
    """Return the grid's titles that contain a letter and are long enough to avoid false matches, longest first."""

    def build_title_info(title: Column, rank: Column) -> Column:
        normalized = normalize_space(title)
        return record(
            printed=title,
            rank=rank,
            normalized=normalized,
            n_words=size(split(normalized, " ")),
        )

    titles = F.filter(
        known_titles(rows),
        lambda title: (length(title) >= _MIN_TITLE_LENGTH) & title.rlike(r"\p{L}"),
    )
    return transform(titles, build_title_info)


def _extract_numerals(normalized: Column) -> Column:
    return regexp_extract_all(normalized, lit(rf"(?<![^ ]){NUMERAL}(?![^ ])"), 0)


def _closest_match(candidates: Column) -> Column:
    return array_min(
        F.filter(candidates, lambda candidate: candidate["edits"].isNotNull())
    )["text"]
