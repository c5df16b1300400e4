"""Dynamic programming as array expressions: minimum-cost state paths and sequence alignment with gaps."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_position,
    array_prepend,
    array_repeat,
    coalesce,
    element_at,
    get,
    least,
    lit,
    reverse,
    size,
    transform,
    when,
    zip_with,
)

from gridmill.functions.arrays import bind, record

# Sentinel for an unmatched element. It sorts after every real position when alignments are compared.
_UNPAIRED = 2**31 - 1


def cheapest_path(
    costs: Column, start: Sequence[int], transitions: Sequence[Sequence[int]]
) -> Column:
    """Return the minimum-cost state sequence (Viterbi decoding), given the ``costs`` of each state at each step.

    ``start[b]`` is the cost of starting in state ``b``, and ``transitions[a][b]`` the cost from ``a`` to ``b``.
    Costs are non-negative integers. Ties go to the path with lower state indices, comparing from the last step.
    """
    n_states = len(start)

    def min_incoming_cost(acc: Column, state: int) -> Column:
        """Return the minimum cost of entering a state, encoded as ``cost * n_states + previous_state``."""
        candidates = (
            acc["costs"][prev] + (row[state] * n_states + prev)
            for prev, row in enumerate(transitions)
        )
        return coalesce(least(*candidates), lit(start[state] * n_states))

    def step(acc: Column, step_costs: Column) -> Column:
        def extend_paths(incoming: Column) -> Column:
            def extend_path(encoded: Column, state: Column) -> Column:
                return array_append(
                    get(acc["paths"], (encoded % n_states).cast("int")), state
                )

            path_costs = zip_with(
                incoming,
                step_costs,
                lambda encoded, cost: encoded - encoded % n_states + cost * n_states,
            )
            return record(costs=path_costs, paths=transform(incoming, extend_path))

        return bind(
            array(*(min_incoming_cost(acc, state) for state in range(n_states))),
            extend_paths,
        )

    def select_best_path(acc: Column) -> Column:
        best_position = array_position(acc["costs"], array_min(acc["costs"])).cast(
            "int"
        )
        return element_at(acc["paths"], coalesce(best_position, lit(1)))

    empty_paths = array_repeat(array().cast("array<int>"), n_states)
    return aggregate(
        costs,
        record(costs=lit(None).cast("array<bigint>"), paths=empty_paths),
        step,
        select_best_path,
    )


def cheapest_through(
    costs: Column, start: Sequence[int], transitions: Sequence[Sequence[int]]
) -> Column:
    """Return the min-marginals: for each step and state, the minimum cost of a full path through that state.

    This is the min-sum variant of the forward-backward algorithm. Arguments are the same as for ``cheapest_path``.
    """

    def run_pass(
        steps: Column, initial_costs: Sequence[int], incoming: Sequence[Sequence[int]]
    ) -> Column:
        """Return the minimum cost of reaching each state per step; ``incoming[b][a]`` is the ``a`` to ``b`` cost."""

        def apply_transitions(totals: Column) -> Column:
            return array(
                *(
                    least(*(totals[prev] + cost for prev, cost in enumerate(row)))
                    for row in incoming
                )
            )

        def step(acc: Column, step_costs: Column) -> Column:
            totals = zip_with(
                element_at(acc, -1),
                step_costs,
                lambda path_cost, cost: path_cost + cost,
            )
            return array_append(acc, bind(totals, apply_transitions))

        return aggregate(
            steps, array(lit(list(initial_costs)).cast("array<bigint>")), step
        )

    def compute_min_marginals(steps: Column) -> Column:
        def combine_passes(passes: Column) -> Column:
            def sum_costs(step_costs: Column, i: Column) -> Column:
                prefix = get(passes["forward"], i)
                suffix = get(passes["backward"], size(steps) - 1 - i)
                return transform(
                    step_costs,
                    lambda cost, state: get(prefix, state) + cost + get(suffix, state),
                )

            return transform(steps, sum_costs)

        forward = run_pass(steps, start, list(zip(*transitions)))
        return bind(
            record(
                forward=forward,
                backward=run_pass(reverse(steps), [0] * len(start), transitions),
            ),
            combine_passes,
        )

    return bind(costs, compute_min_marginals)


def best_alignment(
    left: Column, right: Column, score: Callable[[Column, Column], Column]
) -> Column:
    """Align two arrays, returning the matching position in ``right``, or null, for each element of ``left``.

    Matches preserve order and maximize the total integer ``score``, with no gap penalty. Ties go to the
    lexicographically smallest alignment, with nulls last. The Needleman-Wunsch matrix is filled from the ends of
    both arrays, one row per element of ``left``, and each cell stores the best alignment of the two suffixes.
    """

    def prepend(
        suffix: Column, position: Column | int, match_score: Column | int
    ) -> Column:
        return record(
            loss=suffix["loss"] - match_score,
            positions=array_prepend(suffix["positions"], position),
        )

    def align(items: Column) -> Column:
        def compute_row(next_row: Column, item: Column) -> Column:
            def compute_cells(matches: Column) -> Column:
                def compute_cell(suffix: Column, j: Column) -> Column:
                    return least(
                        array_min(F.slice(matches, j + 1, size(matches))),
                        prepend(suffix, _UNPAIRED, 0),
                    )

                return transform(next_row, compute_cell)

            return bind(
                transform(
                    items,
                    lambda other, j: prepend(
                        get(next_row, j + 1), j, score(item, other)
                    ),
                ),
                compute_cells,
            )

        base_case = record(
            loss=lit(0).cast("bigint"), positions=array().cast("array<int>")
        )
        return aggregate(
            reverse(left), array_repeat(base_case, size(items) + 1), compute_row
        )[0]["positions"]

    return transform(
        bind(right, align), lambda position: when(position != _UNPAIRED, position)
    )
