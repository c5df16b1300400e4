"""Prepare text for training language models: extract, filter, deduplicate, score, mix, pack and archive it.

Nothing else in gridmill depends on this package. Each operator reads only the columns listed in its
docstring, so other input columns can have any name.
"""
