"""Order-insensitive comparison of query results with expected rows."""

from collections import Counter
from math import isnan


def plain(value):
    """Normalize a value to a hashable form in which floats are rounded and NaNs compare equal."""
    if isinstance(value, dict):
        return plain(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    if isinstance(value, float):
        return "NaN" if isnan(value) else float(f"{value:.11g}")
    return value


def collect_rows(df):
    """Collect the rows of a DataFrame as tuples, with timestamps in UTC."""
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that two collections contain the same rows, including duplicates."""
    actual, expected = Counter(map(plain, actual)), Counter(map(plain, expected))
    unexpected, missing = (
        sorted(rows, key=repr) for rows in (actual - expected, expected - actual)
    )
    assert (
        actual == expected
    ), f"{len(unexpected)} unexpected: {unexpected[:2]}; {len(missing)} missing: {missing[:2]}"


def assert_rows(df, expected):
    """Assert that a DataFrame has exactly the expected rows."""
    assert_same_rows(collect_rows(df), expected)
