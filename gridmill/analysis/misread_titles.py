"""Fuzzy matching of titles and marker labels with typos or decoding errors that the exact repair rules miss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    expr,
    flatten,
    inline,
    length,
    lit,
    lower,
    transform,
)

from gridmill.analysis.edit_join import edit_distance_join, prefilter_by_length
from gridmill.functions.arrays import bind, record
from gridmill.functions.reuse import built_once
from gridmill.functions.text import non_blank_cells, normalize_space
from gridmill.operators.blocks import hash_salt, salted_join
from gridmill.operators.title_dictionary import known_titles
from gridmill.options import GAMING_MARKERS
from gridmill.workspace import materialize


def match_misread_titles(
    cleaned: DataFrame,
    markers: Sequence[str] = GAMING_MARKERS,
    max_distance: int = 2,
    min_length: int = 7,
) -> DataFrame:
    """Return one row per distinct cell suffix (``ending``) that is 1 to ``max_distance`` edits from a known term.

    A cell's suffixes are its full text and the text after each space, lowercased and with whitespace normalized.
    Known terms are the ``markers`` plus all corpus titles with a letter and at least ``min_length`` characters.

    ``n_cells`` counts the cells with the suffix, ``is_term`` flags a suffix that is itself a term, and ``n_terms``
    counts its fuzzy matches. ``term`` is the closest match, at ``distance``. Ties are broken by preferring markers,
    then titles that occur in more fragments, then by code point order.
    """
    texts = materialize(
        cleaned.select(inline(_normalized_texts()))
        .groupBy("text")
        .agg(
            expr("count_if(NOT is_title) AS n_cells"),
            expr("count_if(is_title) AS n_fragments"),
        )
    )
    terms = _build_known_terms(texts, markers, min_length)
    suffixes = texts.selectExpr(
        "*", "explode(sequence(1, regexp_count(text, ' ') + 1)) AS n_words"
    ).selectExpr("substring_index(text, ' ', -n_words) AS ending", "n_cells")
    suffixes = prefilter_by_length(
        suffixes, "ending", terms.select("term"), max_distance
    )
    suffixes = materialize(
        suffixes.groupBy("ending").agg(F.sum("n_cells").alias("n_cells"))
    )

    pairs = materialize(
        edit_distance_join(
            suffixes.select("ending"), terms.select("term"), max_distance
        )
    )
    matches = (
        salted_join(pairs, terms, ["term"], hash_salt("text"))
        .groupBy(col("text").alias("ending"))
        .agg(
            expr("bool_or(distance = 0) AS is_term"),
            expr("count_if(distance > 0) AS n_terms"),
            expr(
                "min(if(distance > 0, struct(distance, NOT is_marker, -n_fragments, term), NULL)) AS nearest"
            ),
        )
    )
    fuzzy_matches = suffixes.join(matches.filter("n_terms > 0"), "ending")
    return fuzzy_matches.select(
        "ending", "n_cells", "is_term", "n_terms", "nearest.term", "nearest.distance"
    )


@built_once
def _normalized_texts() -> Column:
    """Return the normalized text of each non-blank cell in a grid, plus an extra entry for each distinct title."""

    def normalize(values: Column) -> Column:
        return transform(values, lambda value: normalize_space(lower(value)))

    def extract_texts(rows: Column) -> Column:
        texts_by_flag = {
            False: normalize(non_blank_cells(flatten(rows))),
            True: array_distinct(normalize(known_titles(rows))),
        }
        tagged = (
            transform(texts, lambda text: record(text=text, is_title=is_title))
            for is_title, texts in texts_by_flag.items()
        )
        return concat(*tagged)

    return bind("cell_rows", extract_texts)


def _build_known_terms(
    texts: DataFrame, markers: Sequence[str], min_length: int
) -> DataFrame:
    text = col("text")
    titles = texts.filter(
        (col("n_fragments") > 0) & (length(text) >= min_length) & text.rlike(r"\p{L}")
    )
    marker_term = explode(lit(list(markers)).cast("array<string>"))
    return materialize(
        titles.selectExpr("text AS term", "n_fragments", "false AS is_marker")
        .union(
            texts.sparkSession.sql("VALUES (0)").select(marker_term, lit(0), lit(True))
        )
        .groupBy("term")
        .agg(
            F.max("n_fragments").alias("n_fragments"),
            F.max("is_marker").alias("is_marker"),
        )
    )
