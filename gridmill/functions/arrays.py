"""Helpers for building array expressions."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    coalesce,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

PairFunction = Callable[[Column, Column], Column]


def bind(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    An expression used inside a lambda is otherwise re-evaluated for every array element. Aggregating
    an empty array passes the initial value straight to the finish function, without copying it.
    """
    return aggregate(array(), value, lambda acc, _: acc, body)


def record(**fields: Column | str | int | bool) -> Column:
    """Build a struct with the given fields, in order. Plain Python values become literals."""
    return F.struct(*(lit(value).alias(name) for name, value in fields.items()))


def unpack(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    Catalyst inlines a plain projection into every filter it pushes down, but never pushes a
    filter below the generator that produces the filtered column.
    """
    return inline(array(struct))


def or_empty(items: Column | str) -> Column:
    """Replace a null array with an empty one."""
    return coalesce(items, array())


def flat_map(items: Column | str, func: Callable[..., Column]) -> Column:
    """Map each element to an array with ``func`` and flatten the results."""
    return flatten(transform(items, func))


def count_where(items: Column | str, predicate: Callable[..., Column]) -> Column:
    """Count the elements that match ``predicate``."""
    return size(F.filter(items, predicate))


def first_where(items: Column | str, predicate: Callable[..., Column]) -> Column:
    """Return the first element that matches ``predicate``, or null."""
    return try_element_at(F.filter(items, predicate), lit(1))


def first_result(items: Column | str, func: Callable[..., Column]) -> Column:
    """Apply ``func`` to each element and return the first non-null result, or null."""
    return first_where(transform(items, func), isnotnull)


def total(items: Column | str, func: Callable[[Column], Column]) -> Column:
    """Sum ``func`` over the elements as a bigint, returning 0 for an empty array."""
    return aggregate(items, lit(0).cast("bigint"), lambda acc, item: acc + func(item))


def resized(items: Column, length: Column) -> Column:
    """Truncate the array, or right-pad it with nulls, to ``length`` elements."""
    return when(size(items) == length, items).otherwise(
        transform(array_repeat(lit(0), length), lambda _, i: get(items, i))
    )


def items_between(items: Column, first: Column, last: Column) -> Column:
    """Return elements ``first`` to ``last``, inclusive. Unlike ``slice``, this does not read the whole array."""
    return transform(sequence(first, last), lambda i: get(items, i))


def deduplicate_consecutive(
    items: Column, is_run_start: PairFunction, func: PairFunction
) -> Column:
    """Split an array into consecutive runs and call ``func`` with each run's first and last index.

    A run starts at index 0 and wherever ``is_run_start(item, index)`` is true. ``items`` must be cheap
    to evaluate, such as a value from ``bind``.
    """

    def map_runs(start_indices: Column) -> Column:
        def apply_to_run(first: Column, run_idx: Column) -> Column:
            return func(
                first, coalesce(get(start_indices, run_idx + 1), size(items)) - 1
            )

        return transform(start_indices, apply_to_run)

    start_indices = transform(
        items, lambda item, i: when((i == 0) | is_run_start(item, i), i)
    )
    return bind(array_compact(start_indices), map_runs)


def runs(items: Column | str, is_boundary: PairFunction) -> Column:
    """Split an array into consecutive runs, starting a new one wherever ``is_boundary(previous, current)`` is true."""

    def split_runs(values: Column) -> Column:
        return deduplicate_consecutive(
            values,
            lambda value, i: is_boundary(get(values, i - 1), value),
            partial(items_between, values),
        )

    return bind(items, split_runs)


def first_of_runs(items: Column | str, key: Callable[[Column], Column]) -> Column:
    """Deduplicate consecutive elements by ``key``, keeping the first of each run."""

    def drop_repeats(values: Column) -> Column:
        return F.filter(
            values, lambda value, i: ~key(value).eqNullSafe(key(get(values, i - 1)))
        )

    return bind(items, drop_repeats)


def sorted_set(items: Column) -> Column:
    """Sort and deduplicate the non-null elements. Avoids ``array_distinct``, which is quadratic for structs."""
    return first_of_runs(sort_array(array_compact(items)), lambda item: item)
