"""Decision lists of threshold rules, learned by sequential covering and applied as one Spark ``CASE WHEN``.

Each rule is grown on two thirds of the examples using FOIL information gain and pruned on the remaining third;
the examples it covers are then removed. See Cohen, *Fast Effective Rule Induction* (1995).
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


class Threshold(NamedTuple):
    """A condition that a feature is strictly above or strictly below a value."""

    statistic: str
    above: bool
    value: float

    def holds[T: (Column, np.ndarray)](self, features: Mapping[str, T]) -> T:
        """Evaluate the condition on Spark columns or NumPy arrays."""
        values = features[self.statistic]
        return values > self.value if self.above else values < self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<'} {self.value:.6g}"


class Rule(NamedTuple):
    """A conjunction of threshold conditions."""

    tests: tuple[Threshold, ...]

    def covers[T: (Column, np.ndarray)](self, features: Mapping[str, T]) -> T:
        """Return whether each row satisfies all conditions."""
        return reduce(and_, (condition.holds(features) for condition in self.tests))

    def __str__(self) -> str:
        return " AND ".join(map(str, self.tests))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE WHEN`` that returns the text of the first rule matching a row, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def learn_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    *,
    min_support: int = 3,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rules that cover the positive examples in the boolean ``labels``. Examples must be in random order.

    Learning stops at the first rule that covers fewer than ``min_support`` positive examples, or whose precision
    on the pruning set or on all remaining examples is below ``min_precision``. Returns no rules if all examples
    belong to one class.
    """
    rules, remaining = [], np.ones(len(labels), bool)
    while True:
        prune_mask = np.zeros(len(labels), bool)
        for class_mask in (labels, ~labels):
            prune_mask[np.flatnonzero(remaining & class_mask)[2::3]] = True
        conditions = _grow_rule(features, labels, remaining & ~prune_mask)
        if not conditions:
            return rules
        rule = _prune_rule(conditions, features, labels, prune_mask)
        covered = remaining & rule.covers(features)
        meets_precision = all(
            labels[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & prune_mask)
        )
        if (
            labels[covered].sum() < min_support
            or not (covered & prune_mask).any()
            or not meets_precision
        ):
            return rules
        rules.append(rule)
        remaining &= ~covered


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray, grow_mask: np.ndarray
) -> list[Threshold]:
    """Greedily add the highest-gain condition until only positive examples are covered or no gain is positive."""
    conditions = []
    while labels[grow_mask].any() and not labels[grow_mask].all():
        candidates = [
            _best_threshold(name, above, values[grow_mask], labels[grow_mask])
            for name, values in features.items()
            for above in (True, False)
        ]
        gain, _, condition = max(candidates)
        if gain <= 0:
            break
        conditions.append(condition)
        grow_mask = grow_mask & condition.holds(features)
    return conditions


def _best_threshold(
    name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Threshold]:
    """Return the gain, relative gap width (a tie-breaker) and threshold of the best split on one feature."""
    order = np.argsort(-values if above else values)
    values = values[order]
    true_positives = np.cumsum(labels[order])[:-1]
    gaps = np.abs(np.diff(values))
    precision = np.maximum(true_positives, 1) / np.arange(1, len(values))
    gains = np.where(gaps > 0, true_positives * np.log2(precision / labels.mean()), 0)
    best_idx = int(gains.argmax())
    midpoint = float(values[best_idx] + values[best_idx + 1]) / 2
    return (
        round(float(gains[best_idx]), 9),
        float(gaps[best_idx] / (np.ptp(values) or 1)),
        Threshold(name, above, midpoint),
    )


def _prune_rule(
    conditions: list[Threshold],
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Keep the shortest prefix of ``conditions`` that maximizes Laplace-smoothed precision on the pruning set."""

    def smoothed_precision(rule: Rule) -> float:
        covered = prune_mask & rule.covers(features)
        return (labels[covered].sum() + 1) / (covered.sum() + 2)

    best_rule = max(
        (Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)),
        key=smoothed_precision,
    )
    # Deduplicate conditions by feature and direction, keeping the last one because it is the strictest.
    return Rule(
        tuple(
            {
                (condition.statistic, condition.above): condition
                for condition in best_rule.tests
            }.values()
        )
    )
