"""Filter low-quality text with interpretable rules: two fixed rules, then a decision list learned from labels."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    broadcast,
    col,
    greatest,
    lit,
    struct,
    xxhash64,
)

from gridmill.llm.decision_list import Rule, Threshold, first_matching_rule, learn_rules
from gridmill.llm.words import (
    SENTENCE_END_PATTERN,
    TokenizedTexts,
    as_numpy,
    rebatch_by_bytes,
    dictionary_encode_tokens,
    factorize_rows,
    ranges,
    sum_runs,
    split_words,
    text_or_empty,
)

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_top_word",
    "n_letter_words",
    "n_upper_words",
    "n_digit_words",
    "n_sentence_ends",
)

# Texts that are too short or too repetitive are rejected regardless of the labels.
BASE_RULES = (
    Rule((Threshold("n_words", False, 20),)),
    Rule((Threshold("repeat_word_share", True, 0.3),)),
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 8


def compute_text_counts(texts: Column) -> Column:
    """Compute a struct of ``COUNT_FIELDS`` over the full length of each text. Texts must not be null.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``. Blank lines
    are ignored, and ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words`` counts words covered
    by an 8-gram that occurs more than once in the text. ``n_top_word`` is the frequency of the most common word.
    """

    @arrow_udf(", ".join(f"{name} long" for name in COUNT_FIELDS))
    def count_texts(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_batch_counts(chunk["text"])
                for chunk in rebatch_by_bytes(
                    [pa.record_batch({"text": batch})], "text"
                )
            ]
        )

    # Mark the UDF as nondeterministic, or Spark may inline it into a filter on the counts and evaluate it twice.
    return count_texts.asNondeterministic()(texts)


def compute_text_statistics(counts: Column) -> dict[str, Column]:
    """Derive the rule features from a ``compute_text_counts`` struct. Ratios with a zero denominator are 0."""

    def ratio(numerator: str, denominator: str = "n_words") -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "n_words": counts["n_words"],
        "mean_word_length": ratio("word_chars"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeat_word_share": ratio("n_repeat_words"),
        "distinct_word_share": ratio("n_distinct_words"),
        "top_word_share": ratio("n_top_word"),
        "letter_word_share": ratio("n_letter_words"),
        "upper_word_share": ratio("n_upper_words"),
        "digit_word_share": ratio("n_digit_words"),
        "sentence_end_share": ratio("n_sentence_ends"),
    }


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rules that reject the ``docs`` (``doc_id``, ``text``) rated 0 in ``labels`` (``doc_id``, ``quality``).

    Up to ``max_examples`` labeled documents are sampled by id hash, and those that pass ``BASE_RULES`` are collected
    to the driver as training examples. Null labels and labels for unknown documents are ignored. Each document is used
    once and is low quality only if all its labels are 0. No rules are returned unless both classes are present.
    """
    doc_labels = labels.select(
        "doc_id", (col("quality").cast("int") == 0).alias("poor")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(bool_and("poor").alias("poor"))
    sample_order = [xxhash64("doc_id"), "doc_id"]
    sample = (
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(sample_order)
        .limit(max_examples)
    )

    labeled_docs = docs.select("doc_id", text_or_empty()).join(
        broadcast(sample), "doc_id"
    )
    labeled_docs = labeled_docs.withColumn("counts", compute_text_counts(col("text")))
    labeled_docs = labeled_docs.groupBy("doc_id", "poor").agg(
        F.max("counts").alias("counts")
    )
    statistics = compute_text_statistics(col("counts"))
    feature_columns = [value.alias(name) for name, value in statistics.items()]
    training_docs = labeled_docs.filter(
        first_matching_rule(BASE_RULES, statistics).isNull()
    )
    examples = (
        training_docs.select(sample_order[0].alias("draw"), "poor", *feature_columns)
        .toArrow()
        .sort_by("draw")
    )
    return learn_rules(
        {name: examples[name].to_numpy() for name in statistics},
        examples["poor"].to_numpy(),
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_FIELDS``, ``base_failed``, ``kept`` and ``rejected_by`` for each row of ``docs``.

    A null or empty text has no words and fails ``BASE_RULES``. Texts are never truncated, and a statistic equal to
    a threshold passes. Duplicate rows and rows with a null ``doc_id`` are evaluated like any other, and empty input
    produces an empty result. No shuffle is required.
    """
    statistics = compute_text_statistics(col("counts"))
    rejected_by = first_matching_rule([*BASE_RULES, *rules], statistics)
    return docs.select(
        "doc_id", compute_text_counts(text_or_empty()).alias("counts")
    ).select(
        "doc_id",
        "counts.*",
        first_matching_rule(BASE_RULES, statistics).isNotNull().alias("base_failed"),
        rejected_by.isNull().alias("kept"),
        rejected_by.alias("rejected_by"),
    )


def drop_low_quality_documents(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_quality`` marks as ``kept``, unchanged."""
    docs_with_counts = docs.select(
        struct("*").alias("document"),
        compute_text_counts(text_or_empty()).alias("counts"),
    )
    rejected_by = first_matching_rule(
        [*BASE_RULES, *rules], compute_text_statistics(col("counts"))
    )
    return docs_with_counts.filter(rejected_by.isNull()).select("document.*")


def _compute_batch_counts(texts: pa.Array) -> pa.StructArray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = dictionary_encode_tokens(line_lists)
    line_words = split_words(line_lists.flatten())
    words = line_words._replace(offsets=line_words.offsets[lines.offsets])
    nonblank_indices = np.flatnonzero(line_words.lengths)
    lines = TokenizedTexts(
        lines.vocabulary,
        lines.ids[nonblank_indices],
        np.searchsorted(nonblank_indices, lines.offsets),
    )

    def sum_per_text(kernel, *options) -> np.ndarray:
        return words.totals(as_numpy(kernel(words.vocabulary, *options)))

    n_distinct_words, n_top_word = _count_distinct_and_top_words(words)
    counts = {
        "n_words": words.lengths,
        "word_chars": sum_per_text(pc.utf8_length),
        "n_symbols": sum_per_text(pc.count_substring_regex, _SYMBOL_PATTERN),
        "n_dup_lines": lines.lengths - _count_distinct_and_top_words(lines)[0],
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": lines.lengths,
        "n_distinct_words": n_distinct_words,
        "n_top_word": n_top_word,
        "n_letter_words": sum_per_text(pc.match_substring_regex, r"\pL"),
        "n_upper_words": sum_per_text(pc.utf8_is_upper),
        "n_digit_words": sum_per_text(pc.match_substring_regex, r"\pN"),
        "n_sentence_ends": sum_per_text(pc.match_substring_regex, SENTENCE_END_PATTERN),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _count_distinct_and_top_words(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word count and the frequency of its most common word."""
    key_offsets = np.arange(len(words.offsets)) * len(words.vocabulary)
    text_word_keys, counts = np.unique(
        np.repeat(key_offsets[:-1], words.lengths) + words.ids, return_counts=True
    )
    distinct_counts = np.diff(np.searchsorted(text_word_keys, key_offsets))
    max_counts = np.zeros_like(distinct_counts)
    np.maximum.at(
        max_counts, np.repeat(np.arange(len(distinct_counts)), distinct_counts), counts
    )
    return distinct_counts, max_counts


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    ngrams, counts = words.windows(_REPEAT_WINDOW)
    ngram_ids = factorize_rows(
        np.column_stack(
            [np.repeat(np.arange(len(counts), dtype=np.int32), counts), ngrams]
        )
    )
    repeat_starts = ranges(words.offsets[:-1], counts)[
        np.bincount(ngram_ids)[ngram_ids] > 1
    ]
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return sum_runs(is_repeated, words.offsets)
