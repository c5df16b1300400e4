"""Count value shapes and tokens per label without exploding to one row per cell.

A shape is a format pattern, such as ``a a`` for two words or ``9999.99`` for money. A token is a word or a number's
digit count. Neither depends on the actual digits, and masking them greatly reduces cardinality. Each task therefore
profiles every distinct masked value in a batch once, and pre-aggregates counts by label before they are materialized.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gridmill.workspace import materialize

_PASSTHROUGH_COLUMNS = ["series", "sender_id", "trusted", "labels"]
_ADDED_COLUMNS_SCHEMA = "shapes array<string>, words array<string>, label string, aspect string, text string, count long"

_DIGIT_MASK = bytes.maketrans(b"012345678", b"9" * 9)

# Applied after words and digits are masked, to strip signs and currency symbols and normalize number formats.
_SHAPE_SUBSTITUTIONS = (
    (re.compile(r"^[-−(]?[$£€]? ?|\)$|(?<=9)[,.](?=999(?!9))"), ""),
    (re.compile(r"9{4,}"), "9999"),
    (re.compile(r"(?<=9),(?=9)"), "."),
)


def count_values(tables: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute summaries and value counts in one pass over tables with non-blank ``values`` for each of ``labels``.

    A summary has a table's ``series``, ``sender_id``, ``trusted`` and ``labels``, plus its columns' most frequent
    ``shapes`` and ``words``. The counts are partial aggregates over trusted tables: sum them to get the frequency of
    each ``text`` per ``series``, ``label`` and ``aspect`` (``shapes`` or ``tokens``).
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _profile_tables(batch).to_batches()

    schema = StructType(
        [
            *tables.select(_PASSTHROUGH_COLUMNS).schema,
            *StructType.fromDDL(_ADDED_COLUMNS_SCHEMA),
        ]
    )
    profiled = materialize(
        tables.select(*_PASSTHROUGH_COLUMNS, "values").mapInArrow(
            profile_batches, schema
        )
    )
    summaries = profiled.filter("aspect IS NULL").select(
        *_PASSTHROUGH_COLUMNS, "shapes", "words"
    )
    return summaries, profiled.filter("aspect IS NOT NULL").select(
        "series", "label", "aspect", "text", "count"
    )


def _profile_tables(tables: pa.RecordBatch) -> pa.Table:
    """Return the summary rows for a batch of tables, followed by its partial counts."""
    columns = pa.table(
        tables.select(["series", "trusted"]).take(
            pc.list_parent_indices(tables["labels"])
        )
    )
    columns = columns.append_column("label", tables["labels"].flatten())
    column_values = tables["values"].flatten()
    values = _mask_digits(column_values.flatten()).dictionary_encode()
    cells = pa.table(
        {
            "column": pc.list_parent_indices(column_values),
            "value": values.indices.cast(pa.int64()),
        }
    )
    cells = _sum_counts(
        cells.append_column("count", pa.repeat(1, len(cells))), "column", "value"
    )
    shapes, words, numbers = (
        _sum_counts(
            cells.join(features, "value", join_type="inner", use_threads=False),
            "column",
            "text",
        )
        for features in _extract_text_features(
            [value.decode(errors="replace") for value in values.dictionary.to_pylist()]
        )
    )

    def get_modes(counts: pa.Table) -> pa.Array:
        ranked = counts.sort_by(
            [("column", "ascending"), ("count", "descending"), ("text", "descending")]
        )
        modes = (
            ranked["text"]
            .take(pc.index_in(np.arange(len(columns)), ranked["column"]))
            .combine_chunks()
        )
        offsets = tables["labels"].offsets
        return pa.ListArray.from_arrays(pc.subtract(offsets, offsets[0]), modes)

    def sum_by_label(aspect: str, counts: pa.Table) -> pa.Table:
        rows = columns.take(counts["column"]).append_column(
            "aspect", pa.repeat(aspect, len(counts))
        )
        rows = rows.append_column("text", counts["text"]).append_column(
            "count", counts["count"]
        )
        trusted_rows = rows.filter(pc.and_(rows["trusted"], rows["label"].is_valid()))
        return _sum_counts(trusted_rows, "series", "label", "aspect", "text")

    summaries = (
        tables.select(_PASSTHROUGH_COLUMNS)
        .append_column("shapes", get_modes(shapes))
        .append_column("words", get_modes(words))
    )
    parts = (
        pa.table(summaries),
        sum_by_label("shapes", shapes),
        sum_by_label("tokens", pa.concat_tables([words, numbers])),
    )
    return pa.concat_tables(parts, promote_options="default")


def _mask_digits(values: pa.Array) -> pa.Array:
    """Cast strings to binary and replace every ASCII digit with 9."""
    values = values.cast(pa.large_binary())
    validity, offsets, data = values.buffers()
    buffers = [
        validity,
        offsets,
        pa.py_buffer(bytes(data or b"").translate(_DIGIT_MASK)),
    ]
    return pa.Array.from_buffers(
        values.type, len(values), buffers, offset=values.offset
    )


def _extract_text_features(masked: list[str]) -> tuple[pa.Table, pa.Table, pa.Table]:
    """Return tables of shapes, words and, for values without words, digit counts.

    In each table, ``value`` is the index into ``masked`` and ``text`` is the extracted feature.
    """
    values = pa.array(masked, pa.string())
    indices = np.arange(len(masked))
    symbols = pc.replace_substring_regex(
        pc.replace_substring_regex(values, r"\p{L}+", "a"), r"[^\P{Nd}9]", "9"
    )
    symbols = symbols.dictionary_encode()
    shapes = pa.array(map(_shape, symbols.dictionary.to_pylist()), pa.string()).take(
        symbols.indices
    )

    # Lowercase in Python: Arrow works per character, so unlike Spark and Python it mishandles the Greek final sigma.
    tokens = pc.split_pattern_regex(
        pa.array(map(str.lower, masked), pa.string()), r"\P{L}+"
    )
    words = pa.table(
        {"value": pc.list_parent_indices(tokens), "text": tokens.flatten()}
    )

    digits = pc.struct_field(pc.extract_regex(values, "(?P<digits>9[9,]*)"), "digits")
    numbers = pa.table(
        {
            "value": indices,
            "text": pc.count_substring(digits, "9").fill_null(0).cast(pa.string()),
        }
    )
    return (
        pa.table({"value": indices, "text": shapes}),
        words.filter(pc.greater(pc.utf8_length(words["text"]), 1)),
        numbers.filter(pc.invert(pc.match_substring_regex(values, r"\p{L}{2}"))),
    )


def _shape(symbols: str) -> str:
    for pattern, replacement in _SHAPE_SUBSTITUTIONS:
        symbols = pattern.sub(replacement, symbols)
    return symbols


def _sum_counts(table: pa.Table, *group_cols: str) -> pa.Table:
    sums = table.group_by(group_cols, use_threads=False).aggregate([("count", "sum")])
    return sums.rename_columns({"count_sum": "count"}).select([*group_cols, "count"])
