"""Memoization for large column expressions."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column


def built_once[T](build: Callable[..., T]) -> Callable[..., T]:
    """Memoize an expression builder, since building a large expression takes thousands of JVM calls.

    Columns cannot be used as cache keys, so calls with a Column argument bypass the cache.
    """
    cached_build = cache(build)

    @wraps(build)
    def wrapper(*args: object) -> T:
        return (
            build if any(isinstance(arg, Column) for arg in args) else cached_build
        )(*args)

    return wrapper
