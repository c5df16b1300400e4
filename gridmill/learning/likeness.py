"""How alike the columns under two labels must be for them to mean the same, as learned from people's votes."""

import math
from collections.abc import Callable
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

_ROUNDING_DIGITS = 6

# The share of votes that is taken to be wrong.
_LABEL_NOISE_RATE = 0.02
# The prior: how fast the log odds of "same" rise with the log of the similarity, and each coefficient's variance.
_STEEPNESS = 20
_PRIOR_VARIANCE = 9
_MIN_COEFFICIENT = 0.1
_MIN_FACTOR = 1e-9
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Likeness:
    """The weights of a geometric mean, in which no agreement makes up for a complete mismatch, and its threshold."""

    shapes: float = 0.35
    tokens: float = 0.15
    company: float = 0.35
    neighbours: float = 0.15
    min_similarity: float = 0.7

    def similarity(self) -> Column:
        """The mean for a row of ``LabelProfiles.agreements``."""
        return F.round(
            self._mean(_similarity_factors(col, F.greatest)), _ROUNDING_DIGITS
        )

    def similarities(self, coefficients: Callable[[str], np.ndarray]) -> np.ndarray:
        """The same mean for many pairs, from their ``coefficients`` in each aspect."""
        return np.round(
            self._mean(_similarity_factors(coefficients, np.maximum)), _ROUNDING_DIGITS
        )

    def fitted(self, examples: DataFrame) -> "Likeness":
        """Move from these settings to those that best explain a bounded set of agreements with their votes.

        A threshold on a geometric mean is a logistic regression on the logarithms of its factors. It is fitted by
        expectation maximisation with each vote wrong now and then, so a lone slip on a hopeless pair moves nothing.
        """
        columns = examples.select(
            *_similarity_factors(col, F.greatest).values(), expr("n_same - n_different")
        )
        rows = np.array(sorted(columns.collect()), float).reshape(
            -1, len(columns.columns)
        )
        inputs = np.column_stack(
            [np.log(np.maximum(rows[:, :-1], _MIN_FACTOR)), np.ones(len(rows))]
        )
        evidence = rows[:, -1] * math.log((1 - _LABEL_NOISE_RATE) / _LABEL_NOISE_RATE)

        prior = coefficients = _STEEPNESS * np.array(
            [*astuple(self)[:-1], -math.log(self.min_similarity)]
        )
        for _ in range(_MAX_ITERATIONS):
            predicted, believed = (
                _logistic(inputs @ coefficients + shift) for shift in (0, evidence)
            )
            slope = (
                inputs.T @ (believed - predicted)
                - (coefficients - prior) / _PRIOR_VARIANCE
            )
            curvature = (
                inputs.T * (predicted * (1 - predicted)) @ inputs
                + np.eye(len(prior)) / _PRIOR_VARIANCE
            )
            coefficients = np.maximum(
                coefficients + np.linalg.solve(curvature, slope) / 2, _MIN_COEFFICIENT
            )
        *weights, offset = (coefficients / coefficients[:-1].sum()).tolist()
        return Likeness(*weights, math.exp(-offset))

    def _mean(self, factors: dict) -> Column | np.ndarray:
        return math.prod(
            factor ** getattr(self, name) for name, factor in factors.items()
        )


def _similarity_factors(coefficient: Callable, greatest: Callable) -> dict:
    """The factors of a similarity from the ``coefficient`` of each aspect, as columns or as arrays.

    Headers that are worded differently throughout can still be known for the same kind of table by its commonest
    words. Other words, or another place in the table, weigh against a match but do not rule it out.
    """
    topic = coefficient("topic")
    return {
        "shapes": coefficient("shapes"),
        "tokens": 0.05 + 0.95 * coefficient("tokens"),
        "company": greatest(coefficient("beside"), topic * topic),
        "neighbours": 0.05 + 0.95 * (coefficient("left") + coefficient("right")) / 2,
    }


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
