"""Profile the columns under each label by their values, neighbouring columns and table context."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    exists,
    expr,
    lit,
    lower,
    map_from_entries,
    map_values,
    map_zip_with,
    pmod,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from gridmill.functions.labels import is_positional
from gridmill.functions.numbers import is_amount
from gridmill.functions.text import normalize_space
from gridmill.learning.value_counts import count_values
from gridmill.operators.blocks import hash_salt, join_by_document, salted_join
from gridmill.operators.fragments import column_values
from gridmill.schemas import PAGE_KEY
from gridmill.workspace import materialize

LABEL_KEY = ["series", "label"]
PAIR_KEY = [*LABEL_KEY, "other"]
UNKNOWN_SERIES = "unknown"

# Number of feature hashing buckets per aspect. Bounds a profile's size regardless of how much data its label has.
_NUM_FEATURES = 4096

# SQL expressions that extract a column's context strings from its table's outline, given its position.
_CONTEXT_EXPRESSIONS = {
    "beside": "array_remove(labels, label)",
    "topic": "words",
    "left": "array(if(position = 0, 'edge', get(shapes, position - 1)))",
    "right": "array(if(position = size(shapes) - 1, 'edge', get(shapes, position + 1)))",
}

# Feature groups for comparing labels, covering their values and context. Each is a distribution over strings.
_ASPECTS = ("shapes", "tokens", *_CONTEXT_EXPRESSIONS)


@dataclass(frozen=True)
class LabelProfiles:
    """Usage statistics and feature distributions for the text labels of each report series.

    Attributes:
        labels: each label's ``n_senders``, ``n_tables`` and ``usage``, which sorts the most used first.
        shares: the relative frequency (``share``) of each ``feature`` per label and ``aspect``. Omits labels that
            have no values or appear only in headers containing an amount, which are most likely data rows.
        side_by_side: each label paired with every ``other`` label that co-occurs with it in a header.
    """

    labels: DataFrame
    shares: DataFrame
    side_by_side: DataFrame

    @classmethod
    def of(
        cls, tables: DataFrame, register: DataFrame, pages: DataFrame | None = None
    ) -> "LabelProfiles":
        """Profile the repaired ``tables`` that have a header. A missing series defaults to ``unknown``.

        Values are materialized first unless ``pages`` is given. It should be cheap to compute and cover every table.
        """
        outlines, counts = count_values(_tables_with_headers(tables, register, pages))
        columns = outlines.selectExpr(
            "*", "posexplode(labels) AS (position, label)"
        ).filter("label IS NOT NULL")
        valid_columns = columns.filter("trusted AND get(shapes, position) IS NOT NULL")
        cooccurrences = (
            _context_counts(valid_columns, "beside")
            .selectExpr(*LABEL_KEY, "text AS other")
            .distinct()
        )
        return cls(
            _label_usage(columns),
            _relative_frequencies(valid_columns, counts),
            materialize(cooccurrences),
        )

    def vectors(self) -> DataFrame:
        """Return each profiled label's total ``n_features`` and per-aspect ``vectors``, weighted by ``sqrt(share)``."""
        entry = struct(
            col("feature").cast("int").alias("feature"), sqrt("share").alias("weight")
        )
        vectors = (
            collect_list(when(col("aspect") == aspect, entry)).alias(aspect)
            for aspect in _ASPECTS
        )
        return self.shares.groupBy(LABEL_KEY).agg(
            struct(*vectors).alias("vectors"), count("*").alias("n_features")
        )

    def agreements(self, pairs: DataFrame) -> DataFrame:
        """Add one Bhattacharyya coefficient column per aspect to materialized ``pairs`` of profiled labels."""

        def collect_weights(aspect: str) -> Column:
            entry = when(col("aspect") == aspect, struct("feature", sqrt("share")))
            return map_from_entries(collect_list(entry)).alias(aspect)

        def compute_coefficient(aspect: str) -> Column:
            products = map_zip_with(
                f"own.{aspect}", f"theirs.{aspect}", lambda _, x, y: zeroifnull(x * y)
            )
            return aggregate(
                map_values(products), lit(0.0), lambda acc, product: acc + product
            ).alias(aspect)

        weights = self.shares.groupBy(LABEL_KEY).agg(
            struct(*map(collect_weights, _ASPECTS)).alias("own")
        )
        with_weights = salted_join(pairs, weights, LABEL_KEY, hash_salt("other"))
        joined = salted_join(
            with_weights,
            weights.toDF("series", "other", "theirs"),
            ["series", "other"],
            hash_salt("label"),
        )
        return joined.select(*pairs.columns, *map(compute_coefficient, _ASPECTS))


def label_words(label_col: str) -> Column:
    """Tokenize a label column into words, preserving their order."""
    return regexp_extract_all(label_col, lit(r"[\p{L}\p{N}%]+"), 0)


def _tables_with_headers(
    tables: DataFrame, register: DataFrame, pages: DataFrame | None
) -> DataFrame:
    """Return the tables that have a header, with their source, normalized text ``labels`` and column ``values``."""

    def normalize_label(label: Column) -> Column:
        return when(
            label.rlike(r"\p{L}") & ~is_positional(lower(label)),
            normalize_space(lower(label)),
        )

    with_headers = tables.filter("has_header").select(
        *PAGE_KEY,
        transform("labels", normalize_label).alias("labels"),
        transform("labels", lambda _, i: column_values("records", i)).alias("values"),
        (~exists("labels", is_amount)).alias("trusted"),
    )
    sources = register.select("doc_id", "series", "sender_id")
    joined = join_by_document(
        materialize(with_headers) if pages is None else with_headers,
        sources,
        pages=pages,
    )
    return joined.fillna({"series": UNKNOWN_SERIES})


def _context_counts(columns: DataFrame, aspect: str) -> DataFrame:
    """Explode ``_CONTEXT_EXPRESSIONS[aspect]`` into one row per column and ``text``, each with a ``count`` of 1."""
    text_expr = f"explode({_CONTEXT_EXPRESSIONS[aspect]}) AS text"
    return columns.selectExpr(
        *LABEL_KEY, f"'{aspect}' AS aspect", text_expr, "1L AS count"
    ).filter("text IS NOT NULL")


def _label_usage(columns: DataFrame) -> DataFrame:
    """Count label usage. ``usage`` is a unique key that sorts the most used first and holds the sole sender, if any."""
    by_sender = columns.groupBy(*LABEL_KEY, "sender_id").count()
    counts = by_sender.groupBy(LABEL_KEY).agg(
        expr("count(sender_id) AS n_senders"),
        expr("sum(count) AS n_tables"),
        expr("min(sender_id) AS sender"),
    )
    usage = "struct(-n_senders AS senders, -n_tables AS tables, series, label, if(n_senders = 1, sender, NULL) AS sole)"
    return materialize(counts.withColumn("usage", expr(usage)))


def _relative_frequencies(columns: DataFrame, value_counts: DataFrame) -> DataFrame:
    texts = reduce(
        DataFrame.unionByName,
        (_context_counts(columns, aspect) for aspect in _CONTEXT_EXPRESSIONS),
        value_counts,
    )
    feature = pmod(xxhash64("text"), lit(_NUM_FEATURES)).alias("feature")
    counts = texts.groupBy(*LABEL_KEY, "aspect", feature).agg(
        F.sum("count").alias("count")
    )
    frequency = col("count") / F.sum("count").over(
        Window.partitionBy(*LABEL_KEY, "aspect")
    )
    return materialize(counts.withColumn("share", frequency).drop("count"))
