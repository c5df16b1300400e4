"""DataFrame operators that repair, link and combine decoded tables.

Each fragment is a single row containing its whole grid, so every repair pass is an array expression
over ``cell_rows``. Passes chain with ``DataFrame.transform``, need no shuffle, and run unchanged on
streaming DataFrames.
"""
