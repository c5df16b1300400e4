"""Merge wrapped rows using row roles predicted by a hidden Markov model.

The heuristic in ``operators.wrapping`` counts values, so it wrongly merges two-column tables and sparse records and
mistakes wrapped words for titles. This module extracts a few categorical features per row and uses emission and
transition probabilities to decode the most likely role sequence. The model's few hundred parameters are inlined as
literals, so inference needs no shuffle, join or Python UDF and supports streaming.
The model is trained by ``learning.role_sequences``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    exp,
    expr,
    get,
    greatest,
    least,
    lit,
    size,
    transform,
    when,
    zip_with,
)

from gridmill.functions.arrays import (
    bind,
    count_where,
    items_between,
    deduplicate_consecutive,
    record,
    resized,
)
from gridmill.functions.reuse import built_once
from gridmill.functions.sequences import cheapest_path, cheapest_through
from gridmill.functions.text import blank_to_null, non_blank_cells, is_blank
from gridmill.functions.titles import NUMERAL, TOTAL_WORDS
from gridmill.operators.fragments import column_values, explode_positions, grid_width
from gridmill.schemas import FRAGMENT_KEY

ROLES = ("data", "header", "title", "wrap", "total", "blank")
MERGED_ROLES = ("wrap", "blank")

# Order matters: a value takes the type of the first pattern that it fully matches, if any.
_VALUE_TYPE_PATTERNS = {
    "total": f"(?i:{'|'.join(TOTAL_WORDS)})",
    "decimal": r"(?=.*\p{Nd}[.,]\p{Nd})\P{L}++",
    "integer": r"(?=.*\p{Nd})\P{L}++",
    "signs": r"\P{L}++",
    "code": r"(?=.*\p{Nd})\S++",
    "lower-case text": r"\p{Ll}.*+",
    "one word": r"\S++",
    "words": r"\P{Nd}++",
    "numbered words": rf"\P{{Nd}}+ {NUMERAL}",
}
_N_VALUE_TYPES = len(_VALUE_TYPE_PATTERNS) + 2
_COUNT_CAP = 3

# Number of levels of each categorical row feature. Correlated features are combined into one, because the
# model assumes that features are independent given the role.
FEATURE_CARDINALITIES = {
    "values and their first two kinds": (_COUNT_CAP + 1) * _N_VALUE_TYPES**2,
    "values and gaps": (_COUNT_CAP + 1) * 2,
    "first filled column": _COUNT_CAP + 1,
    "share of words": 3,
    "cut short": 2,
}

Costs = tuple[int, ...]
COSTS_PER_NAT = 1000


@dataclass(frozen=True)
class RoleModel:
    """HMM parameters stored as integer-scaled negative log probabilities, with one entry per role in each ``Costs``.

    Attributes:
        start: Cost of each role for a grid's first row.
        transitions: For each role, the cost of each role for the next row.
        emissions: For each level of each feature in ``FEATURE_CARDINALITIES``, the cost of that level given the role.
    """

    start: Costs
    transitions: tuple[Costs, ...]
    emissions: tuple[tuple[Costs, ...], ...]

    @classmethod
    def uninformed(cls) -> "RoleModel":
        """Return a uniform model in which all role sequences are equally likely."""
        zeros = (0,) * len(ROLES)
        return cls(
            zeros,
            (zeros,) * len(ROLES),
            tuple((zeros,) * n_levels for n_levels in FEATURE_CARDINALITIES.values()),
        )


def merge_rows_by_role(cleaned: DataFrame, model: RoleModel) -> DataFrame:
    """Merge each wrapped or blank row, except a grid's first, into the row above, widening that row as needed."""
    return cleaned.withColumn("cell_rows", anchors(model)["cells"])


def trace_rows_by_role(cleaned: DataFrame, model: RoleModel) -> DataFrame:
    """Return each output row of ``merge_rows_by_role`` with its source index, role and count of rows merged into it."""
    with_anchors = cleaned.withColumn("anchors", anchors(model))
    anchor_rows = explode_positions(
        with_anchors, "anchors", "row_idx", "anchor", *FRAGMENT_KEY
    )
    return anchor_rows.select(*FRAGMENT_KEY, "row_idx", "anchor.*")


def score_merge_confidence(
    cleaned: DataFrame, model: RoleModel, *extra_cols: str
) -> DataFrame:
    """Score the confidence of the ``merge_rows_by_role`` decision to merge or keep each row after a grid's first.

    ``role`` comes from the most likely role sequence, and ``rival_role`` from the best sequence that makes the opposite
    decision for the row. ``odds`` is the likelihood ratio of the two. ``cells_above`` holds the previous row.
    """
    scored = cleaned.withColumn("weighed", _scored_rows(model))
    rows = explode_positions(
        scored, "weighed", "row_idx", "verdict", *FRAGMENT_KEY, *extra_cols
    )
    return rows.filter("row_idx > 0").select(
        *FRAGMENT_KEY, "row_idx", "verdict.*", *extra_cols
    )


@built_once
def anchors(model: RoleModel) -> Column:
    """Return the merged ``cell_rows`` as structs of ``source_idx``, ``n_absorbed``, ``role`` and ``cells``."""

    def build_anchors(rows: Column) -> Column:
        def merge_by_role(roles: Column) -> Column:
            def build_anchor(first: Column, last: Column) -> Column:
                merged = bind(items_between(rows, first, last), _merge_rows)
                cells = when(first == last, get(rows, first)).otherwise(merged)
                return record(
                    source_idx=first,
                    n_absorbed=last - first,
                    role=get(roles, first),
                    cells=cells,
                )

            return deduplicate_consecutive(
                roles, lambda role, _: ~role.isin(*MERGED_ROLES), build_anchor
            )

        return bind(predict_roles(rows, model), merge_by_role)

    return bind("cell_rows", build_anchors)


def predict_roles(rows: Column, model: RoleModel) -> Column:
    """Return the most likely sequence of ``ROLES`` for the rows of a cleaned grid."""
    return transform(
        cheapest_path(role_costs(rows, model), model.start, model.transitions),
        _role_name,
    )


def role_costs(rows: Column, model: RoleModel) -> Column:
    """Compute the emission cost of each row of a cleaned grid under each of the ``ROLES``."""

    def compute_row_costs(features: Column) -> Column:
        def sum_costs(emissions: Column) -> Column:
            return array(
                *(
                    sum(emissions[i][role] for i in range(len(FEATURE_CARDINALITIES)))
                    for role in range(len(ROLES))
                )
            )

        return bind(
            array(
                *(
                    get(_matrix_literal(costs), features[i])
                    for i, costs in enumerate(model.emissions)
                )
            ),
            sum_costs,
        )

    return transform(row_traits(rows), compute_row_costs)


def row_traits(rows: Column) -> Column:
    """Encode each row of a cleaned grid as a feature vector, in the order of ``FEATURE_CARDINALITIES``."""

    def extract_features(row: Column, width: Column) -> Column:
        def encode_features(values: Column) -> Column:
            n_values = least(size(values), lit(_COUNT_CAP))
            first_type, second_type = (
                bind(get(values, i), _classify_value) for i in (0, 1)
            )
            first_position = coalesce(
                array_position(row, get(values, 0)).cast("int"), lit(0)
            )
            n_text = count_where(values, lambda value: value.rlike(r"\p{L}"))
            return array(
                (n_values * _N_VALUE_TYPES + first_type) * _N_VALUE_TYPES
                + when(n_values < _COUNT_CAP, second_type).otherwise(0),
                n_values * 2 + (size(values) * 2 <= size(row)).cast("int"),
                least(first_position, lit(_COUNT_CAP)),
                (2 * n_text / greatest(size(values), lit(1))).cast("int"),
                (size(row) * 2 <= width).cast("int"),
            )

        return bind(non_blank_cells(row), encode_features)

    return bind(
        grid_width(rows),
        lambda width: transform(rows, lambda row: extract_features(row, width)),
    )


@built_once
def _scored_rows(model: RoleModel) -> Column:
    merge_states = [ROLES.index(role) for role in MERGED_ROLES]

    def score_row(state: Column, path_costs: Column) -> Column:
        def build_alternative(cost: Column, alt_state: Column) -> Column:
            return when(
                alt_state.isin(merge_states) != state.isin(merge_states),
                record(price=cost, state=alt_state),
            )

        def build_score(best_alternative: Column) -> Column:
            odds = exp(
                (best_alternative["price"] - get(path_costs, state)) / COSTS_PER_NAT
            )
            return record(
                role=_role_name(state),
                rival_role=_role_name(best_alternative["state"]),
                odds=odds,
            )

        return bind(array_min(transform(path_costs, build_alternative)), build_score)

    def decode_and_score(costs: Column) -> Column:
        hmm_params = model.start, model.transitions
        return zip_with(
            cheapest_path(costs, *hmm_params),
            cheapest_through(costs, *hmm_params),
            score_row,
        )

    def score_grid(rows: Column) -> Column:
        def add_cells(score: Column, i: Column) -> Column:
            return score.withField("cells_above", get(rows, i - 1)).withField(
                "cells", get(rows, i)
            )

        return transform(bind(role_costs(rows, model), decode_and_score), add_cells)

    return bind("cell_rows", score_grid)


def _role_name(state: Column) -> Column:
    return get(lit(list(ROLES)), state)


def _classify_value(value: Column) -> Column:
    value_type = when(value.isNull(), 0)
    for type_id, pattern in enumerate(_VALUE_TYPE_PATTERNS.values(), 1):
        value_type = value_type.when(value.rlike(rf"(?s)^{pattern}\z"), type_id)
    return value_type.otherwise(_N_VALUE_TYPES - 1)


def _matrix_literal(rows: tuple[Costs, ...]) -> Column:
    """Build a matrix as a single SQL literal; ``lit`` would make one JVM call per element."""
    return expr(f"array({', '.join(f'array{row}' for row in rows)})")


def _merge_rows(lines: Column) -> Column:
    """Merge rows into the first by concatenating their values per column, leaving unaffected cells unchanged."""

    def get_populated_width(row: Column) -> Column:
        return array_max(transform(row, lambda cell, i: when(~is_blank(cell), i + 1)))

    def concat_column(cell: Column, i: Column) -> Column:
        return coalesce(
            bind(array_join(column_values(lines, i), " "), blank_to_null), cell
        )

    return transform(
        resized(
            lines[0],
            greatest(size(lines[0]), array_max(transform(lines, get_populated_width))),
        ),
        concat_column,
    )
