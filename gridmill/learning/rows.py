"""Train classifiers on manual reviews to predict the role of each raw grid row."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    max_by,
    regexp_count,
    size,
    struct,
    transform,
)

from gridmill.functions.arrays import bind, or_empty, record, unpack
from gridmill.functions.geometry import near_top
from gridmill.functions.reuse import built_once
from gridmill.functions.text import non_blank_cells
from gridmill.functions.titles import TOTAL_WORDS
from gridmill.learning.classifier import Classifier
from gridmill.operators.fragments import explode_positions, grid_width
from gridmill.operators.headers import starts_with_header
from gridmill.operators.row_roles import ROLES
from gridmill.schemas import FRAGMENT_KEY
from gridmill.workspace import materialize

logger = logging.getLogger(__name__)

_ROW_KEY = [*FRAGMENT_KEY, "row_idx"]

# SQL expression for each predictor's header probability. Ties in agreement with the reviews go to the first listed.
_HEADER_PREDICTORS = {
    "model": "probabilities[0]",
    "rule": "double(rule_header)",
    "always": "1D",
    "never": "0D",
}

# Regex count features, matched against a row's newline-joined values.
_ROW_PATTERNS = {
    "words without digits": r"(?md)^[^\p{Nd}\n]++$",
    "numbers": r"(?md)^[^\p{L}\p{Nd}\n]*+\p{Nd}[^\p{L}\n]*+$",
    "decimals": r"\p{Nd}[.,]\p{Nd}",
    "years": r"(?md)^(?:19|20)[0-9]{2}$",
    "codes": r"\p{Lu}-\p{Nd}",
    "capitalised words": r"(?:^|[ \n])\p{Lu}",
    "lower-case words": r"(?:^|[ \n])\p{Ll}",
    "total": rf"(?imd)\A(?:{'|'.join(TOTAL_WORDS)})$",
}


def reviewed_roles(reviews: DataFrame) -> DataFrame:
    """Return the role from the latest valid review of each row, in the ``known`` column."""
    latest_role = max_by("row_role", struct("reviewed_at", "review_id"))
    return (
        reviews.filter(col("row_role").isin(*ROLES))
        .groupBy(_ROW_KEY)
        .agg(latest_role.alias("known"))
    )


def row_examples(cleaned: DataFrame) -> DataFrame:
    """Build one example per grid row, with ``features`` of the row, its two adjacent rows and its position."""
    featurized = cleaned.select(*FRAGMENT_KEY, _row_features().alias("described"))
    return explode_positions(
        featurized, "described", "row_idx", "features", *FRAGMENT_KEY
    )


def learn_row_roles(
    cleaned: DataFrame, reviews: DataFrame, model_dir: str
) -> DataFrame:
    """Classify every grid row as one of ``ROLES``, saving the model and its held-out metrics to ``model_dir``."""
    examples = materialize(
        row_examples(cleaned).join(reviewed_roles(reviews), _ROW_KEY, "left")
    )
    scored = Classifier(ROLES, model_dir).learn(examples)
    if scored is None:
        scored = examples.withColumns(
            {"predicted": lit("data"), "confidence": lit(0.0)}
        )
    return scored.selectExpr(
        *_ROW_KEY, "known AS reviewed_role", "predicted AS predicted_role", "confidence"
    )


def header_examples(cleaned: DataFrame) -> DataFrame:
    """Build one example per non-empty fragment, with the ``rule_header`` baseline and ``features`` of its top rows."""
    return (
        cleaned.select(*FRAGMENT_KEY, unpack(_header_features()))
        .filter("has_rows")
        .drop("has_rows")
    )


def learn_header_rows(
    cleaned: DataFrame, reviews: DataFrame, model_dir: str
) -> DataFrame:
    """Predict whether each fragment's first row is a header, and include the rule-based prediction for comparison.

    The model is used only if its accuracy on all reviews is at least that of the rule-based and constant baselines;
    otherwise the best baseline is used. Writes to ``model_dir`` the ``model``, the candidate predictors
    (``contenders``, with a ``chosen`` flag) and the selected predictor's ``quality`` on held-out documents. Those
    documents are excluded from training but do influence predictor selection.
    """
    first_rows = reviewed_roles(reviews.filter("row_idx = 0")).selectExpr(
        *FRAGMENT_KEY, "if(known = 'header', known, 'other') AS known"
    )
    examples = materialize(
        header_examples(cleaned).join(first_rows, FRAGMENT_KEY, "left")
    )
    classifier = _header_classifier(model_dir)
    is_trained, agreement = classifier.train(examples), {"rule": 0}
    if is_trained:
        counts = (
            f"count_if(({p} >= 0.5) = (known = 'header')) AS {name}"
            for name, p in _HEADER_PREDICTORS.items()
        )
        agreement = classifier.apply(examples).selectExpr(*counts).first().asDict()
    selected = max(agreement, key=agreement.get)
    logger.info(
        "headers are decided by the contender %r; agreement with the reviews: %s",
        selected,
        agreement,
    )
    candidates = (
        record(name=name, n_agreeing=count, chosen=name == selected)
        for name, count in agreement.items()
    )
    candidates_df = cleaned.sparkSession.range(1, numPartitions=1).select(
        inline(array(*candidates))
    )
    candidates_df.write.parquet(f"{model_dir}/contenders")

    predictions = predict_headers(examples, model_dir)
    if is_trained:
        classifier.report(
            predictions.withColumn(
                "predicted", expr("if(predicted_header, 'header', 'other')")
            )
        )
    return predictions.selectExpr(
        *FRAGMENT_KEY,
        "known = 'header' AS reviewed_header",
        "rule_header",
        "probability",
        "predicted_header",
    )


def predict_headers(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add ``probability`` and ``predicted_header`` to the output of ``header_examples``.

    Uses the predictor selected and saved by ``learn_header_rows``.
    """
    selected = (
        examples.sparkSession.read.parquet(f"{model_dir}/contenders")
        .filter("chosen")
        .first()["name"]
    )
    scored = (
        _header_classifier(model_dir).apply(examples)
        if selected == "model"
        else examples
    )
    probability = f"{_HEADER_PREDICTORS[selected]} AS probability"
    return scored.selectExpr(
        *examples.columns, probability, "probability >= 0.5 AS predicted_header"
    )


def _header_classifier(model_dir: str) -> Classifier:
    return Classifier(("header", "other"), model_dir, max_depth=6)


def _row_profile(row: Column) -> Column:
    """Compute the count features of one cleaned row."""

    def profile_values(values: Column) -> Column:
        def compute_counts(text: Column) -> Column:
            return array(
                size(values),
                size(row) - size(values),
                coalesce(array_position(row, get(values, 0)).cast("int"), lit(0)),
                length(text),
                *(
                    regexp_count(text, lit(pattern))
                    for pattern in _ROW_PATTERNS.values()
                ),
            )

        return bind(array_join(values, "\n"), compute_counts)

    return bind(non_blank_cells(row), profile_values)


@built_once
def _row_features() -> Column:
    def featurize_grid(rows: Column) -> Column:
        def count_non_blank(i: Column) -> Column:
            return coalesce(array_size(non_blank_cells(get(rows, i))), lit(-1))

        def featurize_row(row: Column, i: Column) -> Column:
            width_diff = size(row) - size(coalesce(get(rows, i - 1), row))
            context_features = array(
                i,
                size(rows) - i,
                count_non_blank(i - 1),
                count_non_blank(i + 1),
                width_diff,
            )
            return concat(_row_profile(row), context_features)

        return transform(rows, featurize_row)

    return bind("cell_rows", featurize_grid)


@built_once
def _header_features() -> Column:
    def featurize_grid(rows: Column) -> Column:
        def build_example(rule_header: Column) -> Column:
            top_row_profiles = transform(
                lit([0, 1]), lambda i: bind(or_empty(get(rows, i)), _row_profile)
            )
            is_near_top = near_top(col("bbox"), col("page_height"))
            grid_features = array(
                rule_header.cast("int"),
                is_near_top.cast("int"),
                size(rows),
                grid_width(rows),
            )
            features = concat(grid_features, flatten(top_row_profiles))
            return record(
                has_rows=size(rows) > 0, rule_header=rule_header, features=features
            )

        return bind(starts_with_header(rows), build_example)

    return bind("cell_rows", featurize_grid)
