"""Match text passages to license templates by cosine similarity of sparse TF-IDF vectors, in the JVM.

Each text is normalized once and split into *statements*: its paragraphs, its sentences and, for a license file, the
full text. A newline may either wrap or end a sentence, so the full sentence and each of its lines are all match
*candidates*. Two exact bounds prune candidates that cannot match, so only a small fraction of the corpus is
shuffled. Terms are words; numbers have no weight, but a template's version must match exactly.
"""

import json
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from enum import IntEnum
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    from_json,
    inline,
    length,
    lit,
    ln,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from gridmill.functions.arrays import bind, flat_map, record
from gridmill.llm.license_templates import DISCRIMINATIVE_WORDS
from gridmill.workspace import materialize

# Minimum cosine similarity for a whole file to be treated as the text of a license.
DEFAULT_MIN_SIMILARITY = 0.9

_PARAGRAPH_BREAK = r"\n[ \t\r\f#*/;-]*\n"
_SENTENCE_BREAK = r"(?<=[.!?])\s++(?!\d)|:(?:[ \t\r]*\n|\s++(?=[-*•] |\d\. ))"
_TERM_PATTERN = r"\p{L}+"
_NUMBER_PATTERN = r"\d+(?:\.\d+)?"
_VERSION_PATTERN = rf"version[\s#*/]*({_NUMBER_PATTERN})"

_TEMPLATE_SCHEMA = "license string, wording string, text string, n_clauses int, notice boolean, files_only boolean"
# Cap the total template size because the term weights are broadcast.
_MAX_TEMPLATE_CHARS = 10_000_000
_FLOAT_TOLERANCE = 1e-9


class PassageScope(IntEnum):
    """How much of a file a candidate passage covers."""

    FILE = 0
    PASSAGE = 1
    LINE = 2


class Template(NamedTuple):
    """One of the ``n_clauses`` clauses of a ``wording``, or a text that only a whole license file can match.

    ``notice`` marks templates short enough for a single word to change their meaning.
    """

    license: str
    wording: str
    text: str
    n_clauses: int = 1
    notice: bool = False
    files_only: bool = False


def build_templates(wordings: Mapping[str, Sequence[str]]) -> Iterator[Template]:
    """Yield a template per clause and SPDX tag, and a whole-file template per license name and multi-clause wording."""
    for name, texts in wordings.items():
        yield Template(name, "name", name, notice=True, files_only=True)
        for wording_id, text in enumerate([*texts, f"SPDX-License-Identifier: {name}"]):
            clauses = [
                clause
                for clause in re.split(_PARAGRAPH_BREAK, text)
                if any(map(str.isalnum, clause))
            ]
            for clause in clauses:
                yield Template(
                    name,
                    f"clauses {wording_id}",
                    clause,
                    len(clauses),
                    notice=len(clauses) == 1,
                )
            if len(clauses) > 1:
                yield Template(name, f"text {wording_id}", text, files_only=True)


class TemplateIndex:
    """Inverted index of L2-normalized template vectors, for finding matches of at least ``min_similarity``.

    A term's IDF is based on the number of licenses that use it. Computing it from the scanned files instead would
    down-weight the names of the most common licenses.
    """

    def __init__(
        self,
        spark: SparkSession,
        wordings: Mapping[str, Sequence[str]],
        min_similarity: float,
    ):
        self._n_licenses = len(wordings)
        self._min_similarity = min_similarity
        self._templates = _build_template_table(spark, wordings)
        license_freq = size(collect_set("license").over(Window.partitionBy("term")))
        terms = _compute_term_frequencies(
            self._templates, "template", "license", "name"
        ).withColumn("idf", self._idf(license_freq))
        unit_vectors = materialize(
            terms.withColumn("unit", _l2_normalize(col("tf") * col("idf"), "template"))
        )
        posting = struct(
            "template", "unit", array_contains("name", col("term")).alias("in_name")
        )
        self._postings = unit_vectors.groupBy("term", "idf").agg(
            collect_list(posting).alias("postings")
        )
        self._bounds = _CosineBounds(unit_vectors, min_similarity)

    def statements(self, text: Column, is_license_file: Column) -> Column:
        """Extract the statements that could match, each as an array of candidates with ``extent`` and ``text``."""

        def filter_by_cue(passages: Column) -> Column:
            return F.filter(passages, self._bounds.has_cue)

        def build_candidate(scope: PassageScope, passage: Column) -> Column:
            return record(extent=int(scope), text=passage)

        def split_sentence(sentence: Column) -> Column:
            lines = when(
                sentence.contains("\n"), filter_by_cue(split(sentence, "\n"))
            ).otherwise(array())
            lines = transform(
                lines, lambda line: build_candidate(PassageScope.LINE, line)
            )
            return array_prepend(lines, build_candidate(PassageScope.PASSAGE, sentence))

        def split_paragraph(paragraph: Column) -> Column:
            sentences = transform(
                filter_by_cue(split(paragraph, _SENTENCE_BREAK)), split_sentence
            )
            return array_append(
                sentences, array(build_candidate(PassageScope.PASSAGE, paragraph))
            )

        def split_text(full_text: Column) -> Column:
            files = filter_by_cue(array(when(is_license_file, full_text)))
            passages = flat_map(
                filter_by_cue(split(full_text, _PARAGRAPH_BREAK)), split_paragraph
            )
            return concat(
                transform(
                    files, lambda file: array(build_candidate(PassageScope.FILE, file))
                ),
                passages,
            )

        def filter_by_density(candidates: Column) -> Column:
            return F.filter(
                candidates, lambda candidate: self._bounds.is_dense(candidate["text"])
            )

        return F.filter(
            transform(bind(_normalize_text(text), split_text), filter_by_density),
            lambda candidates: size(candidates) > 0,
        )

    def nearest_templates(self, files: DataFrame) -> DataFrame:
        """Return the best-matching ``Template``, including ties, for each of the ``statements`` in each ``row``.

        Adds the candidate's ``extent`` and ``similarity``, and an ``agrees`` flag that is true if it has the template's
        version and, for a notice, the same ``DISCRIMINATIVE_WORDS``. Matches are ranked by ``agrees`` first, then by
        ``similarity``. The result is partitioned by ``row``, after a single shuffle.
        """
        candidates = (
            files.select(
                "row",
                "is_license_file",
                posexplode("statements").alias("statement", "readings"),
            )
            .select("*", posexplode("readings").alias("reading", "read"))
            .select("row", "is_license_file", "statement", "reading", "read.*")
            .withColumns(
                {
                    "stated": _extract_versions(col("text")),
                    "said": _extract_discriminative_words(col("text")),
                }
            )
            .repartition("row")
        )
        candidate_cols = [name for name in candidates.columns if name != "text"]
        tf_idf = col("tf") * coalesce("idf", self._idf(lit(1)))
        is_consistent = "size(array_except(versions, stated)) = 0 AND (decisive IS NULL OR decisive = said)"
        # On its own, a one-word or partial license name may be ordinary prose: "mit" is German for "with".
        is_unambiguous = "if(n_shared > n_in_name, agrees OR n_shared > 1, n_in_name = size(name) AND n_in_name > 1)"
        match_score = struct("agrees", "similarity")
        return (
            _compute_term_frequencies(candidates, *candidate_cols)
            .join(broadcast(self._postings), "term", "left")
            .withColumn("share", _l2_normalize(tf_idf, "row", "statement", "reading"))
            .select(*candidate_cols, "share", inline("postings"))
            .groupBy(*candidate_cols, "template")
            .agg(
                expr("round(sum(share * unit), 9) AS similarity"),
                count("*").alias("n_shared"),
                count_if("in_name").alias("n_in_name"),
            )
            .filter(col("similarity") >= self._min_similarity)
            .join(broadcast(self._templates.drop("text")), "template")
            .withColumn("agrees", expr(is_consistent))
            .filter(
                f"if(extent = {PassageScope.FILE}, similarity >= {DEFAULT_MIN_SIMILARITY}, NOT files_only AND {is_unambiguous})"
            )
            .withColumn(
                "best", F.max(match_score).over(Window.partitionBy("row", "statement"))
            )
            .filter(match_score == col("best"))
        )

    def _idf(self, license_freq: Column) -> Column:
        return ln((self._n_licenses + 1) / (license_freq + 0.5))


class _CosineBounds:
    """Two upper bounds on cosine similarity, which prune only passages that cannot reach ``min_similarity``."""

    def __init__(self, unit_vectors: DataFrame, min_similarity: float):
        self._floor = max(min_similarity - _FLOAT_TOLERANCE, 0)
        weight_window = Window.partitionBy("template").orderBy(
            col("unit") * length("term"), "term"
        )
        is_cue = F.sum(col("unit") * col("unit")).over(weight_window) >= self._floor**2
        terms = unit_vectors.select("term", is_cue).distinct().collect()
        self._vocabulary = sorted({term for term, _ in terms})
        self._cue = rf"(?<![a-z]){_build_alternation_pattern(sorted(term for term, cue in terms if cue))}(?!\p{{L}})"

    def has_cue(self, passage: Column) -> Column:
        """Check whether the passage contains a cue term, which it needs for all or any part of it to match.

        This is prefix filtering: cosine similarity is at most the norm of the template's unit vector restricted to
        the shared terms. Each template contributes cue terms until the norm of the rest is below the threshold.
        Long, high-weight terms are chosen first because they are rare in ordinary prose.
        """
        return passage.rlike(self._cue)

    def is_dense(self, passage: Column) -> Column:
        """Check whether terms in the template vocabulary can account for enough of the passage's vector to match.

        Out-of-vocabulary (OOV) terms have the highest IDF, and a term that occurs n times has a squared ``tf`` of at
        most 4n / e.
        """

        def check_density(terms: Column) -> Column:
            def meets_threshold(oov_terms: Column) -> Column:
                vocab_bound = (size(terms) - size(oov_terms)) * (4 / math.e)
                return (
                    vocab_bound
                    >= (vocab_bound + size(array_distinct(oov_terms))) * self._floor**2
                )

            return bind(
                F.filter(terms, lambda term: ~term.isin(self._vocabulary)),
                meets_threshold,
            )

        return bind(_extract_terms(passage), check_density)


def _build_alternation_pattern(words: Sequence[str]) -> str:
    """Build a regex from sorted words, grouped by first letter to avoid trying every word at every position."""
    groups = (
        f"{initial}(?:{'|'.join(word[1:] for word in group)})"
        for initial, group in groupby(words, lambda w: w[0])
    )
    return f"(?:{'|'.join(groups)})"


def _build_template_table(
    spark: SparkSession, wordings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build one row per ``template`` id, with its ``versions``, discriminative words and license ``name`` terms."""
    templates = list(build_templates(wordings))
    if not 0 < sum(len(template.text) for template in templates) <= _MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"there must be templates, of at most {_MAX_TEMPLATE_CHARS} characters together"
        )
    # Build the table from a literal to avoid using Python workers.
    templates_json = lit(json.dumps([template._asdict() for template in templates]))
    template_array = from_json(templates_json, f"array<struct<{_TEMPLATE_SCHEMA}>>")
    table = spark.range(1, numPartitions=1).select(
        posexplode(template_array).alias("template", "fields")
    )
    table = table.select("template", "fields.*").withColumn(
        "text", _normalize_text(col("text"))
    )
    name = _normalize_text(col("license"))
    text = col("text")
    derived_cols = {
        "versions": array_intersect(_extract_versions(name), _extract_versions(text)),
        "decisive": when(col("notice"), _extract_discriminative_words(text)),
        "name": array_intersect(_extract_terms(name), _extract_terms(text)),
    }
    return materialize(table.withColumns(derived_cols))


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and normalize spelling variants. The patterns start with a literal for faster matching."""
    text = regexp_replace(lower(text), r"licen(?<=\blicen)[cs]ed?\b", "license")
    text = regexp_replace(text, r"v(?=\.? ?\d)(?<=\bv|gplv)\.? ?", " version ")
    return regexp_replace(text, r"\.0(?<=\d\.0)\b", "")


def _extract_terms(passage: Column) -> Column:
    return regexp_extract_all(passage, lit(_TERM_PATTERN), 0)


def _extract_versions(passage: Column) -> Column:
    """Extract the first explicit version number in a passage, falling back to all of its distinct numbers."""
    explicit_version = F.slice(regexp_extract_all(passage, lit(_VERSION_PATTERN)), 1, 1)
    numbers = array_distinct(regexp_extract_all(passage, lit(_NUMBER_PATTERN), 0))
    return when(size(explicit_version) > 0, explicit_version).otherwise(numbers)


def _extract_discriminative_words(passage: Column) -> Column:
    return array_intersect(lit(list(DISCRIMINATIVE_WORDS)), _extract_terms(passage))


def _compute_term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear (log-scaled) frequency ``tf`` of each ``term`` in each ``text``."""
    terms = passages.select(*keys, explode(_extract_terms(col("text"))).alias("term"))
    return terms.groupBy(*keys, "term").agg((1 + ln(count("*"))).alias("tf"))


def _l2_normalize(weight: Column, *partition_cols: str) -> Column:
    return weight / sqrt(
        F.sum(weight * weight).over(Window.partitionBy(*partition_cols))
    )
