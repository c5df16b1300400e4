"""Train a gaming column classifier on tables with headers to label the columns of headerless tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    get,
    length,
    lit,
    log1p,
    lower,
    size,
    transform,
    try_divide,
    when,
)

from gridmill.functions.arrays import bind, count_where, record, total
from gridmill.functions.numbers import parse_amount
from gridmill.functions.reuse import built_once
from gridmill.learning.classifier import Classifier
from gridmill.operators.fragments import column_values, explode_positions
from gridmill.options import GAMING_MARKERS
from gridmill.schemas import FRAGMENT_KEY
from gridmill.workspace import materialize

COLUMN_LABELS = ("other", *GAMING_MARKERS)

_OWN_MEASURES = (
    "amounts",
    "decimals",
    "letters",
    "capitalised",
    "codes",
    "length",
    "scale",
)
_NEIGHBOUR_MEASURES = ("amounts", "letters")
_NEIGHBOURS = (-2, -1, 1, 2)


def column_examples(tables: DataFrame) -> DataFrame:
    """Return one row per column of every non-empty table, with its ``known`` label and cell-based ``features``."""
    featurized = tables.filter("size(records) > 0").withColumn(
        "described", _column_features()
    )
    columns = explode_positions(
        featurized,
        "described",
        "col_idx",
        "features",
        *FRAGMENT_KEY,
        "has_header",
        "labels",
    )
    label = lower(get("labels", "col_idx"))
    known_label = when(
        col("has_header"), when(label.isin(*GAMING_MARKERS), label).otherwise("other")
    )
    return columns.select(
        *FRAGMENT_KEY, "col_idx", known_label.alias("known"), "features"
    )


def learn_column_labels(tables: DataFrame, folder: str) -> DataFrame:
    """Predict one of ``COLUMN_LABELS`` for every column, saving the model and its holdout metrics in ``folder``."""
    examples = materialize(column_examples(tables))
    scored = Classifier(COLUMN_LABELS, folder, balanced=True).learn(examples)
    if scored is None:
        scored = examples.withColumns(
            {"predicted": lit("other"), "confidence": lit(0.0)}
        )
    return scored.selectExpr(
        *FRAGMENT_KEY,
        "col_idx",
        "known AS known_label",
        "predicted AS predicted_label",
        "confidence",
    )


@built_once
def _column_features() -> Column:
    """Build each column's features from its profile and how it differs from its neighbours.

    Coin-in and coin-out have similar profiles and are distinguished by a small difference in magnitude.
    """

    def featurize_columns(profiles: Column) -> Column:
        def build_features(profile: Column, i: Column) -> Column:
            neighbours = [get(profiles, i + offset) for offset in _NEIGHBOURS]
            values = array(
                i,
                size(profiles) - i,
                count_where(profiles["scale"], lambda scale: scale > profile["scale"]),
                array_max(profiles["scale"]) - profile["scale"],
                array_max(profiles["capitalised"]),
                *(profile[name] for name in _OWN_MEASURES),
                *(
                    neighbour[name]
                    for neighbour in neighbours
                    for name in _NEIGHBOUR_MEASURES
                ),
                *(profile["scale"] - neighbour["scale"] for neighbour in neighbours),
            )
            return transform(
                values, lambda value: coalesce(value, lit(-99)).cast("float")
            )

        return transform(profiles, build_features)

    profiles = transform(
        "labels", lambda _, i: bind(column_values("records", i), _column_profile)
    )
    return bind(profiles, featurize_columns)


def _column_profile(values: Column) -> Column:
    def divide_by_size(count: Column) -> Column:
        return try_divide(count, size(values))

    def match_rate(pattern: str) -> Column:
        return divide_by_size(count_where(values, lambda value: value.rlike(pattern)))

    def build_profile(amounts: Column) -> Column:
        log_sum = aggregate(
            amounts, lit(0.0), lambda acc, amount: acc + log1p(F.abs(amount))
        )
        return record(
            amounts=divide_by_size(size(amounts)),
            decimals=divide_by_size(
                count_where(values, lambda value: value.contains("."))
            ),
            letters=match_rate(r"^\p{L}"),
            capitalised=match_rate(r"^\p{L}++ \p{Lu}"),
            codes=match_rate(r"^\p{Lu}++-\p{Nd}"),
            length=divide_by_size(total(values, length)),
            scale=try_divide(log_sum, size(amounts)),
        )

    return bind(array_compact(transform(values, parse_amount)), build_profile)
