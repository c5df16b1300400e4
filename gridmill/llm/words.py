"""Dictionary-encode the words in a batch of texts, so that tasks process each distinct word only once."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SENTENCE_END_PATTERN = r"""[.!?…。！？]["')\]»”’]*$"""

# Bytes of text that a task processes at a time. A single longer text is not split.
CHUNK_BYTES = 4 << 20
_ROW_BYTES = 32

_MEMO_BYTES = 64 << 20


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, flushing once ``column`` reaches ``max_bytes``, regardless of the input batch boundaries."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(
                        offsets, offsets[start] + max_bytes - buffered_bytes
                    )
                ),
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            buffered_bytes += offsets[stop] - offsets[start]
            start = stop
            if buffered_bytes >= max_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run ``values[offsets[i]:offsets[i + 1]]``; empty runs sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Assign each matrix row a zero-based code, so that two rows share a code if and only if they are equal."""
    matrix = np.ascontiguousarray(matrix)
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.reshape(-1))]
    )
    return rows.dictionary_encode().indices.to_numpy()


def as_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array of any type, including booleans and strings, to a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: text ``i`` is ``ids[offsets[i]:offsets[i + 1]]``, which index into ``vocabulary``."""

    vocabulary: pa.Array | np.ndarray
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one per vocabulary entry, over the words of each text."""
        return sum_runs(values[self.ids], self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all sliding windows (n-grams) of ``width`` words as rows of ids, and the window count per text.

        A text with fewer words has one window, padded with -1, and a text without words has none.
        """
        lengths = self.lengths
        starts = lengths_to_offsets(np.maximum(lengths, width))
        padded = np.full(starts[-1] + width, -1, np.int32)
        padded[ranges(starts[:-1], lengths)] = self.ids
        counts = np.maximum(lengths - width + 1, lengths > 0)
        return (
            np.lib.stride_tricks.sliding_window_view(padded, width)[
                ranges(starts[:-1], counts)
            ],
            counts,
        )


def dictionary_encode_tokens(pieces: pa.ListArray) -> TokenizedTexts:
    """Dictionary-encode pre-tokenized texts as ``TokenizedTexts``."""
    encoded = pieces.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(pieces.value_lengths().to_numpy()),
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into the matches of ``WORD_PATTERN``. Texts must not be null."""
    vocabulary, ids, offsets = dictionary_encode_tokens(
        pc.ascii_split_whitespace(texts)
    )
    # Arrow emits an empty token for leading or trailing whitespace.
    empty_id = pc.index(vocabulary, "").as_py()
    if empty_id < 0:
        return TokenizedTexts(vocabulary, ids, offsets)
    empty_positions = np.flatnonzero(ids == empty_id)
    ids = np.delete(ids, empty_positions)
    vocabulary = pa.concat_arrays([vocabulary[:empty_id], vocabulary[empty_id + 1 :]])
    return TokenizedTexts(
        vocabulary,
        ids - (ids > empty_id),
        offsets - np.searchsorted(empty_positions, offsets),
    )


class WordCache:
    """Size-bounded cache for an expensive function that maps distinct words to one value each."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = compute([])

    def __call__(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.string())
        input_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            as_numpy(input_indices.is_valid())
        )

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._values = pa.concat_arrays(
            [self._values, self._compute(as_numpy(new_words).tolist())]
        )
        self._words = pa.concat_arrays([self._words, new_words])

        values = self._values.take(cache_indices)
        if self._words.nbytes + self._values.nbytes > _MEMO_BYTES:
            self._words, self._values = words, values
        return values


def cache_per_worker[T](
    spark: SparkSession, build: Callable[..., T], *arguments
) -> Callable[[], T]:
    """Return a getter that calls ``build(*arguments)`` once per Python worker and caches the result across tasks."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build():
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = build(*state["arguments"])
        return state["built"]

    return get_or_build
