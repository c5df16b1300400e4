"""Train a hidden Markov model (HMM) of row roles from reviewed rows.

Reviews provide the hidden states, so emissions and transitions are estimated in a single counting pass. The size of
the count table is bounded regardless of the number of reviewed rows, and only the counts are collected to the driver.
"""

import logging
import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_position,
    col,
    collect_list,
    count_if,
    explode,
    get,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    size,
    struct,
    try_element_at,
    when,
)

from gridmill.functions.arrays import bind, record, unpack
from gridmill.learning.classifier import is_held_out
from gridmill.learning.rows import reviewed_roles
from gridmill.operators import row_roles, wrapping
from gridmill.operators.row_roles import (
    MERGED_ROLES,
    COSTS_PER_NAT,
    ROLES,
    FEATURE_CARDINALITIES,
    Costs,
    RoleModel,
)
from gridmill.options import RepairOptions
from gridmill.schemas import FRAGMENT_KEY
from gridmill.workspace import materialize, write_table

logger = logging.getLogger(__name__)

# The previous row's role is counted like a feature. Its values are the indices of ``ROLES``, plus a start state.
_ROLE_ABOVE = "role above"
_FIRST_ROW = len(ROLES)

# Additive smoothing, so that combinations missing from the reviews do not get zero probability.
_PRIOR_COUNT = 0.1


def merge_rows_by_role(
    cleaned: DataFrame, reviews: DataFrame, model_dir: str
) -> DataFrame:
    """Train a role model, save it to ``model_dir`` and use it to merge rows in all grids; see ``trace_rows_by_role``.

    If there are no reviewed rows, fall back to rule-based merging and set every role to ``data``.
    """
    if model := learn_role_model(cleaned, reviews, model_dir):
        return row_roles.trace_rows_by_role(cleaned, model)
    return wrapping.trace_wrapped_rows(cleaned).selectExpr(
        "* EXCEPT (cells)", "'data' AS role", "cells"
    )


def flag_merges_for_review(
    cleaned: DataFrame, reviews: DataFrame, model_dir: str, max_odds: float
) -> DataFrame:
    """Return the rows of ``score_merge_confidence`` that need manual review, with ``reviewed_role`` and ``reason``.

    A row is ``unsure`` if it is unreviewed and its odds are at most ``max_odds``. It is ``disputed`` if its odds are
    higher but its review implies the opposite merge decision, which suggests that the review is wrong. The model is
    trained and saved to ``model_dir``. If there are no reviewed rows, all odds are even.
    """
    model = learn_role_model(cleaned, reviews, model_dir) or RoleModel.uninformed()
    scored = row_roles.score_merge_confidence(
        cleaned.join(_reviewed_roles_by_fragment(reviews), FRAGMENT_KEY, "left"),
        model,
        "verdicts",
    )
    rows = scored.withColumn(
        "reviewed_role", try_element_at("verdicts", "row_idx")
    ).drop("verdicts")
    is_mismatch = col("reviewed_role").isin(*MERGED_ROLES) != col("role").isin(
        *MERGED_ROLES
    )
    is_confident = col("odds") > max_odds
    reason = when(is_confident & is_mismatch, "disputed").when(
        ~is_confident & isnull("reviewed_role"), "unsure"
    )
    return rows.withColumn("reason", reason).filter("reason IS NOT NULL")


def learn_role_model(
    cleaned: DataFrame, reviews: DataFrame, model_dir: str
) -> RoleModel | None:
    """Train on all reviews, write ``model`` and ``quality`` to ``model_dir``, and return ``load_role_model``'s result.

    Quality is measured with a separate model trained without the held-out documents. For each reviewed role, it counts
    the held-out rows (excluding first rows) that this model and the rule-based baseline incorrectly merge or keep.
    """
    grids = _reviewed_grids(cleaned, reviews)
    counts = materialize(
        _observations(grids).groupBy("held_out", "trait", "level", "role").count()
    )
    counts.groupBy("trait", "level", "role").agg(
        F.sum("count").alias("count")
    ).write.parquet(f"{model_dir}/model")
    eval_model = _model_from_counts(counts.filter("NOT held_out"))
    for row in write_table(
        _evaluate_model(grids.filter("held_out"), eval_model), f"{model_dir}/quality"
    ).collect():
        logger.info(
            "held out, reviewed as %r: %d rows, %d mishandled by the model and %d by the rule",
            *row,
        )
    return load_role_model(cleaned.sparkSession, model_dir)


def load_role_model(spark: SparkSession, model_dir: str) -> RoleModel | None:
    """Load the model saved by ``learn_role_model``, or return ``None`` if there were no reviewed rows to train on."""
    return _model_from_counts(spark.read.parquet(f"{model_dir}/model"))


def _reviewed_roles_by_fragment(reviews: DataFrame) -> DataFrame:
    """Return one row per reviewed fragment, with ``verdicts`` as a map from row index to reviewed role."""
    role_map = map_from_entries(collect_list(struct("row_idx", "known"))).alias(
        "verdicts"
    )
    return reviewed_roles(reviews).groupBy(FRAGMENT_KEY).agg(role_map)


def _reviewed_grids(cleaned: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the grids that have reviews, dropping ``verdicts`` entries whose row index is out of range."""
    reviewed = cleaned.join(_reviewed_roles_by_fragment(reviews), FRAGMENT_KEY)
    valid_roles = map_filter(
        "verdicts", lambda row_idx, _: row_idx.between(0, size("cell_rows") - 1)
    )
    return materialize(
        reviewed.select(
            "cell_rows", valid_roles.alias("verdicts"), is_held_out().alias("held_out")
        )
    )


def _observations(grids: DataFrame) -> DataFrame:
    """Return one row per reviewed row and feature. Transitions between rows count only if both were reviewed."""
    features = record(traits=bind("cell_rows", row_roles.row_traits))
    rows = grids.select("held_out", "verdicts", unpack(features)).selectExpr(
        "*", "explode(verdicts) AS (row_idx, role)"
    )
    row_idx = col("row_idx")
    prev_role_idx = (
        array_position(lit(list(ROLES)), try_element_at("verdicts", row_idx - 1)).cast(
            "int"
        )
        - 1
    )
    levels = array_append(
        get("traits", row_idx), when(row_idx == 0, _FIRST_ROW).otherwise(prev_role_idx)
    )
    observed = explode(
        map_from_arrays(lit([*FEATURE_CARDINALITIES, _ROLE_ABOVE]), levels)
    ).alias("trait", "level")
    return rows.select("held_out", "role", observed).filter("level IS NOT NULL")


def _model_from_counts(counts_df: DataFrame) -> RoleModel | None:
    counts = Counter(
        {
            (row["trait"], row["level"], row["role"]): row["count"]
            for row in counts_df.collect()
        }
    )
    if not counts:
        return None
    seen = {role for _, _, role in counts}

    def transition_costs(level: int) -> Costs:
        # A role that never occurs in the reviews has no emission data, so keep it from being predicted by default.
        return _costs(
            [
                counts[_ROLE_ABOVE, level, role]
                + (_PRIOR_COUNT if role in seen else 1e-99)
                for role in ROLES
            ]
        )

    def emission_costs(feature: str, role: str) -> Costs:
        return _costs(
            [
                counts[feature, level, role] + _PRIOR_COUNT
                for level in range(FEATURE_CARDINALITIES[feature])
            ]
        )

    return RoleModel(
        start=transition_costs(_FIRST_ROW),
        transitions=tuple(map(transition_costs, range(len(ROLES)))),
        emissions=tuple(
            tuple(zip(*(emission_costs(feature, role) for role in ROLES)))
            for feature in FEATURE_CARDINALITIES
        ),
    )


def _costs(counts: Sequence[float]) -> Costs:
    total = sum(counts)
    return tuple(round(COSTS_PER_NAT * math.log(total / count)) for count in counts)


def _evaluate_model(grids: DataFrame, model: RoleModel | None) -> DataFrame:
    baseline = wrapping.anchors(RepairOptions.max_wrapped_cells)
    anchors = record(
        model=(row_roles.anchors(model) if model else baseline)["source_idx"],
        rule=baseline["source_idx"],
    )
    rows = grids.select("verdicts", unpack(anchors)).selectExpr(
        "model", "rule", "explode(verdicts) AS (row_idx, known)"
    )

    def count_errors(predictor: str) -> Column:
        is_anchor = array_contains(predictor, col("row_idx"))
        return count_if(is_anchor == col("known").isin(*MERGED_ROLES)).alias(
            f"mishandled_by_{predictor}"
        )

    by_role = rows.filter("row_idx > 0").groupBy("known")
    return by_role.agg(
        F.count("*").alias("n_rows"), count_errors("model"), count_errors("rule")
    )
