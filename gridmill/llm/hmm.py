"""A hidden Markov model over integer symbols, with exact likelihoods and Baum-Welch expected counts.

Uses the scaled forward-backward recursions from Rabiner, *A Tutorial on Hidden Markov Models* (1989). Each task
processes sequences in batches, so each time step is one matrix product.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from gridmill.llm.words import lengths_to_offsets, ranges, sum_runs

_TOKENS_PER_BATCH = 1 << 18
_TOKENS_IN_CACHE = 1 << 13
# Forward values may shrink by this many orders of magnitude between rescalings; a double allows three times that.
_SAFE_DIGITS = 100


class HiddenMarkovModel(NamedTuple):
    """Probabilities ``start[state]``, ``transition[state, next state]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood over all state paths of each sequence ``symbols[offsets[i]:offsets[i + 1]]``."""
        trellis = _Trellis(self, offsets)
        result = sum_runs(np.log10(trellis.peaks)[symbols], offsets)
        for seq_indices, packed_symbols, step_offsets in _batch_by_length(
            symbols, offsets
        ):
            result[seq_indices] += trellis.run_forward(packed_symbols, step_offsets)
        return result

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray, count_unit: float | None = None
    ) -> np.ndarray:
        """Return the expected start, transition and emission counts, stacked in that order.

        If ``count_unit`` is set, each token's contribution to an emission count is rounded to a multiple of it.
        """
        start, transition, emission = (np.zeros(table.shape) for table in self)
        trellis = _Trellis(self, offsets)
        states = np.arange(len(start))
        for _, packed_symbols, step_offsets in _batch_by_length(symbols, offsets):
            trellis.run_forward(packed_symbols, step_offsets)
            batch_transitions, posteriors = trellis.run_backward(step_offsets)
            transition += batch_transitions
            start += posteriors[: step_offsets[1]].sum(axis=0)
            for chunk_start in range(0, len(packed_symbols), _TOKENS_IN_CACHE):
                chunk = slice(chunk_start, chunk_start + _TOKENS_IN_CACHE)
                flat_indices = packed_symbols[chunk, None] * len(states) + states
                counts = (
                    np.rint(posteriors[chunk] / count_unit) * count_unit
                    if count_unit
                    else posteriors[chunk]
                )
                np.add.at(emission.ravel(), flat_indices.ravel(), counts.ravel())
        return np.vstack([start, transition, emission])


class _Trellis:
    """Forward-backward recursions that reuse the same buffers for every batch from ``_batch_by_length``.

    Emissions are divided by each symbol's maximum (``peaks``). The minimum transition probability then bounds how
    much one step can shrink the forward values, which determines the rescaling interval.
    """

    def __init__(self, model: HiddenMarkovModel, offsets: np.ndarray):
        self._model = model
        self.peaks = model.emission.max(axis=1)
        self._relative = model.emission / self.peaks[:, None]
        min_prob = max(
            min(model.start.min(), model.transition.min(), 0.1), 10.0**-_SAFE_DIGITS
        )
        self._interval = max(int(_SAFE_DIGITS / -np.log10(min_prob)), 1)
        capacity = min(offsets[-1], _TOKENS_PER_BATCH + np.diff(offsets).max(initial=0))
        self._emitted, self._forward = np.empty((2, capacity, len(model.start)))
        self._final_sums = np.empty(0)

    def run_forward(
        self, packed_symbols: np.ndarray, step_offsets: list[int]
    ) -> np.ndarray:
        """Run the forward pass and return each sequence's log10 likelihood, excluding the ``peaks`` factors."""
        emissions = self._emitted
        forward = self._forward
        transition = self._model.transition
        np.take(
            self._relative,
            packed_symbols,
            axis=0,
            out=emissions[: len(packed_symbols)],
            mode="clip",
        )
        log_scales = np.zeros(step_offsets[1])
        current = forward[: step_offsets[1]]
        np.multiply(self._model.start, emissions[: step_offsets[1]], out=current)
        for step, (start, end) in enumerate(pairwise(step_offsets[1:]), 1):
            current = current[: end - start].dot(transition, forward[start:end])
            if step % self._interval == 0:
                # Applying the scale to the emissions also keeps the backward values in range.
                scale = current.sum(axis=1)
                emissions[start:end] /= scale[:, None]
                log_scales[: end - start] += np.log10(scale)
            current *= emissions[start:end]

        seq_indices = np.arange(step_offsets[1])
        lengths = np.searchsorted(-np.diff(step_offsets), -seq_indices)
        self._final_sums = forward[
            np.array(step_offsets)[lengths - 1] + seq_indices
        ].sum(axis=1)
        return log_scales + np.log10(self._final_sums)

    def run_backward(self, step_offsets: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected transition counts and per-token state posteriors. Call ``run_forward`` first."""
        emissions = self._emitted
        forward = self._forward
        transition = self._model.transition
        backward = np.repeat(1 / self._final_sums[:, None], len(transition), axis=1)
        transition_t = np.ascontiguousarray(transition.T)
        pair_sums = np.zeros(transition.shape)
        for prev_start, start, end in zip(
            step_offsets[-3::-1], step_offsets[-2::-1], step_offsets[::-1]
        ):
            current = backward[: end - start]
            weighted_emissions = emissions[start:end]
            weighted_emissions *= current
            forward[start:end] *= current
            pair_sums += forward[prev_start : prev_start + end - start].T.dot(
                weighted_emissions
            )
            weighted_emissions.dot(transition_t, current)
        forward[: step_offsets[1]] *= backward
        return transition * pair_sums, forward[: step_offsets[-1]]


def _batch_by_length(
    symbols: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
    """Yield batches of similar-length sequences as (sequence indices, packed symbols, time step offsets).

    Symbols are packed in time-major order, with the longest sequences first within each time step.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    batch_ids = lengths_to_offsets(lengths[order])[:-1] // _TOKENS_PER_BATCH
    for batch_id in np.unique(batch_ids):
        seq_indices = order[batch_ids == batch_id]
        steps = np.arange(lengths[seq_indices[0]])
        step_sizes = np.searchsorted(-lengths[seq_indices], -steps)
        positions = offsets[seq_indices][
            ranges(np.zeros_like(step_sizes), step_sizes)
        ] + np.repeat(steps, step_sizes)
        yield seq_indices, symbols[positions].astype(np.intp), lengths_to_offsets(
            step_sizes
        ).tolist()
