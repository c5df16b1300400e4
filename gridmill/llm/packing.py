"""Pack documents into training sequences in order, choosing split points by dynamic programming.

The tokens of consecutive documents form one stream. Ending a sequence after a document is free, ending it
after a sentence or line incurs a penalty, and ending it inside a very long sentence incurs a larger one.
The splits that minimise padding plus penalties are found in linear time with a monotonic queue.

Documents are range-sorted into shards unless they are already stored in order, and each task packs them in batches
of a few megabytes of text. Splits are optimal within a batch, and ending one adds less than a sequence of padding.
"""

import re
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from gridmill.llm.ordering import (
    select_with_stored_position,
    range_sort,
    compute_shard_bounds,
)
from gridmill.llm.words import (
    CHUNK_BYTES,
    SENTENCE_END_PATTERN,
    WordCache,
    as_numpy,
    rebatch_by_bytes,
    lengths_to_offsets,
    cache_per_worker,
    ranges,
    split_words,
    text_or_empty,
)
from gridmill.workspace import materialize

PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

_WORDS_PER_CALL = 512
_SEQUENCES_PER_SHARD = 1 << 32
_SEQUENCES_PER_ROW = 1 << 24
_TOKENIZER_PROBE_TEXT = " It's  one\tline,\r\nand\x0b2\x0cmore.\n\n"
_BREAK_PATTERN = re.compile(rf"{SENTENCE_END_PATTERN.removesuffix('$')}(?= )|\n+")


@dataclass(frozen=True)
class SplitCosts:
    """Penalties for splitting a document, expressed as the number of padding tokens accepted to avoid the split.

    A sentence longer than ``long_sentence`` tokens may also be split every ``long_sentence`` tokens.
    """

    after_sentence: int = 32
    inside_sentence: int = 192
    long_sentence: int = 128


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    *,
    length: int = 4096,
    order: Column | str | None = "doc_id",
    costs: SplitCosts = SplitCosts(),
    run_bytes: int = 2 * CHUNK_BYTES,
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``), sorted by the integer ``order``, into sequences of at most ``length`` ids.

    Each document is encoded as its token ids followed by ``eos_id``. The result has one row per document piece in a
    sequence: ``doc_id``, ``start`` in the document, ``length``, the ``ids`` as little-endian unsigned 32-bit
    integers, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Sequence ids increase monotonically
    but have gaps. The result depends only on the rows and the arguments. If ``order`` is None, a Parquet table is
    packed in write order without a shuffle, and batches also end at file and input split boundaries.

    ``tokenizer_path`` points to a ``tokenizers`` file, which is read on the machine that submits the job. A
    tokenizer that drops whitespace is several times faster, since each distinct word is encoded only once.

    A null or empty text encodes to just ``eos_id``, and a long text spans as many sequences as needed. Every row is
    packed, including duplicates. Null ``order`` values sort first, and ties are broken by ``doc_id`` and text. A null
    ``doc_id`` is passed through. Empty input returns no rows.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    get_encoder = cache_per_worker(
        docs.sparkSession,
        _build_encoder,
        Path(tokenizer_path).read_text(encoding="utf-8"),
    )

    def pack(
        batches: Iterator[pa.RecordBatch], base_col: str, id_stride: int
    ) -> Iterator[pa.RecordBatch]:
        """Pack consecutive rows into sequences with ids starting at the first row's ``base_col`` times ``id_stride``."""
        sequence_id = None
        for batch in rebatch_by_bytes(batches, "text", run_bytes):
            sequence_id = (
                batch[base_col][0].as_py() * id_stride
                if sequence_id is None
                else sequence_id
            )
            tokens, doc_offsets, sentence_ends = _append_end_tokens(
                get_encoder()(batch["text"]), eos_id
            )
            positions, penalties = find_split_candidates(
                doc_offsets, sentence_ends, length, costs
            )
            splits = np.array(
                find_optimal_splits(positions.tolist(), penalties.tolist(), length)
            )
            yield _build_pieces_batch(
                batch["doc_id"], tokens, doc_offsets, splits, sequence_id
            )
            sequence_id += len(splits) - 1
            if sequence_id > (batch[base_col][-1].as_py() + 1) * id_stride:
                raise ValueError("too many sequences to number: use a greater length")

    def pack_in_stored_order(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for contiguous_run in _split_contiguous_runs(batches):
            yield from pack(contiguous_run, "position", _SEQUENCES_PER_ROW)

    columns = col("doc_id").cast("long"), text_or_empty()
    if order is None:
        return (
            select_with_stored_position(docs, "doc_id", "text")
            .select("position", *columns)
            .mapInArrow(pack_in_stored_order, PIECES_SCHEMA)
        )

    rows = docs.select(
        (col(order) if isinstance(order, str) else order).cast("long").alias("key"),
        *columns,
    )
    bounds = compute_shard_bounds(
        materialize(rows.select("key", (octet_length("text") + 1).alias("size"))),
        2 * run_bytes,
    )
    pack_shard = partial(pack, base_col="shard", id_stride=_SEQUENCES_PER_SHARD)
    return range_sort(rows, bounds, "key", "doc_id", "text").mapInArrow(
        pack_shard, PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 4096) -> DataFrame:
    """Group ``pack_documents`` output by ``sequence_id`` into ``ids`` padded to ``length`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    concatenated = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(concatenated, 4 * length, lit(pad_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        padded.alias("ids"), sorted_pieces["offset"].alias("offsets")
    )


def find_split_candidates(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, length: int, costs: SplitCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate split positions in a token stream, at most ``length`` apart, and their penalties."""
    penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = costs.after_sentence
    # Keep the EOS token with its document's last sentence.
    penalties[doc_offsets[1:] - 1] = -1
    penalties[doc_offsets] = 0

    boundaries = np.flatnonzero(penalties >= 0)
    step = min(costs.long_sentence, length)
    n_inner = (np.diff(boundaries) - 1) // step
    penalties[
        np.repeat(boundaries[:-1], n_inner)
        + step * ranges(np.ones_like(n_inner), n_inner)
    ] = costs.inside_sentence
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return the split ``positions``, including the first and last, that minimise padding plus penalties.

    Total padding is ``length`` per sequence minus the stream's fixed token count. The cost of a split is therefore
    ``length`` plus its penalty plus the minimum cost of any split in the previous ``length`` tokens, which is
    kept at the front of a monotonic queue. Ties are broken in favour of the latest split.
    """
    queue = deque([(0, positions[0], 0)])
    predecessors = [0] * len(positions)
    for index in range(1, len(positions)):
        position = positions[index]
        while position - queue[0][1] > length:
            queue.popleft()
        min_cost, _, predecessors[index] = queue[0]
        cost = min_cost + length + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))

    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def _split_contiguous_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Split a partition into runs of rows with consecutive ``position`` values."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        n_rows = 0
        for batch in batches:
            run_keys = batch["position"].to_numpy() - np.arange(
                n_rows, n_rows + len(batch)
            )
            n_rows += len(batch)
            for start, stop in pairwise(
                [0, *(np.flatnonzero(np.diff(run_keys)) + 1), len(batch)]
            ):
                yield run_keys[start], batch[start:stop]

    return (
        (batch_slice for _, batch_slice in group)
        for _, group in groupby(iter_keyed_slices(), lambda item: item[0])
    )


class _TokenStream(NamedTuple):
    """Concatenated token ids, with the offset of each text and the positions of sentence and line ends."""

    tokens: np.ndarray
    offsets: np.ndarray
    breaks: np.ndarray


def _build_encoder(definition: str) -> Callable[[pa.Array], _TokenStream]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    word_encoding = tokenizer.encode(
        _TOKENIZER_PROBE_TEXT.split(), is_pretokenized=True, add_special_tokens=False
    )
    if (
        word_encoding.ids
        == tokenizer.encode(_TOKENIZER_PROBE_TEXT, add_special_tokens=False).ids
    ):
        return partial(_encode_by_word, WordCache(partial(_encode_words, tokenizer)))
    return partial(_encode_whole, tokenizer)


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> _TokenStream:
    tokens, offsets, breaks = [], [0], []
    for text in texts.to_pylist():
        encoding = tokenizer.encode(text, add_special_tokens=False)
        starts = [start for start, _ in encoding.offsets]
        breaks.append(
            offsets[-1]
            + np.searchsorted(
                starts, [match.end() for match in _BREAK_PATTERN.finditer(text)]
            )
        )
        tokens.append(np.array(encoding.ids, np.uint32))
        offsets.append(offsets[-1] + len(starts))
    return _TokenStream(
        np.concatenate(tokens), np.array(offsets), np.concatenate(breaks)
    )


def _encode_by_word(encode: WordCache, texts: pa.Array) -> _TokenStream:
    lines = pc.split_pattern(texts, "\n")
    words = split_words(lines.flatten())
    encoded = encode(words.vocabulary)
    lengths = encoded.value_lengths().to_numpy()[words.ids]
    tokens = encoded.values.to_numpy()[
        ranges(encoded.offsets.to_numpy()[words.ids], lengths)
    ]

    word_offsets = lengths_to_offsets(lengths)
    line_offsets = word_offsets[words.offsets]
    is_sentence_end = as_numpy(
        pc.match_substring_regex(words.vocabulary, SENTENCE_END_PATTERN)
    )[words.ids]
    text_offsets = line_offsets[lengths_to_offsets(lines.value_lengths().to_numpy())]
    return _TokenStream(
        tokens,
        text_offsets,
        np.concatenate([word_offsets[1:][is_sentence_end], line_offsets]),
    )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    ids, counts = [], np.zeros(len(words), np.int64)
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        counts[start : start + len(batch)] = np.bincount(
            np.array(encoding.word_ids, int), minlength=len(batch)
        )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts), np.array(ids, np.uint32)
    )


def _append_end_tokens(stream: _TokenStream, eos_id: int) -> _TokenStream:
    tokens, offsets, breaks = stream
    doc_ends = offsets[1:]
    shifted_breaks = breaks + np.searchsorted(doc_ends, breaks)
    return _TokenStream(
        np.insert(tokens, doc_ends, eos_id),
        offsets + np.arange(len(offsets)),
        shifted_breaks,
    )


def _build_pieces_batch(
    doc_ids: pa.Array,
    tokens: np.ndarray,
    doc_offsets: np.ndarray,
    splits: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    boundaries = np.union1d(doc_offsets, splits)
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    sequence_indices = np.searchsorted(splits, starts, side="right") - 1
    buffers = [
        None,
        pa.py_buffer(boundaries * 4),
        pa.py_buffer(tokens.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(boundaries),
            "ids": pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
                pa.binary()
            ),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - splits[sequence_indices],
        }
    )
