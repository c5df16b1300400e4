"""Join texts with a per-word lookup table that is too large to broadcast.

Texts are stored in *blocks*, each with its own dictionary encoding, and the vocabulary is hash-partitioned into
*shards*. Each block exchanges one packed message with each shard, like the factor blocks in alternating least
squares (ALS). A word is therefore shuffled once per block regardless of its frequency, which avoids hot keys, and a
task holds only one block or one shard of the table.
"""

import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    crc32,
    inline,
    isnotnull,
    octet_length,
    split,
)

from gridmill.llm.words import (
    TokenizedTexts,
    as_numpy,
    rebatch_by_bytes,
    lengths_to_offsets,
)
from gridmill.workspace import materialize

PARTIAL_SUMS_SCHEMA = "shard int, keys binary, values binary"

_ID = np.dtype("<u4")
_KEY = np.dtype("<i8")
_VALUE = np.dtype("<f4")
# With more shards, each message would contain only a few words.
_SOFT_MAX_SHARDS = 8192
_MESSAGE_BYTES = 8 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class WordBlocks:
    """Materialized blocks, keyed by source partition (``origin``) and block index within that partition.

    ``texts`` has each text's ``doc_id`` and compressed word ``ids``. ``words`` has one row per block and ``shard``,
    with the space-delimited ``words`` in id order and their occurrence counts in ``uses``.
    """

    texts: DataFrame
    words: DataFrame
    n_origins: int
    n_shards: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        tokenize: Callable[[pa.Array], TokenizedTexts],
        block_bytes: int,
    ) -> "WordBlocks":
        """Store ``docs`` (``doc_id``, ``text``) in blocks of about ``block_bytes``. Tokens must not contain spaces."""
        n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        n_shards = max(
            min(n_bytes // block_bytes, _SOFT_MAX_SHARDS),
            docs.sparkSession.sparkContext.defaultParallelism,
        )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_index, chunk in enumerate(
                rebatch_by_bytes(batches, "text", block_bytes)
            ):
                rows = _encode_block(chunk["doc_id"], tokenize(chunk["text"]), n_shards)
                for name, value in {
                    "origin": TaskContext.get().partitionId(),
                    "block": block_index,
                }.items():
                    rows = rows.append_column(
                        name, pa.array(np.full(len(rows), value, np.int32))
                    )
                yield from rows.to_batches()

        schema = "doc_id long, ids binary, shard int, words string, uses array<int>, origin int, block int"
        encoded = materialize(docs.mapInArrow(encode_partition, schema))
        return cls(
            encoded.filter("shard IS NULL").select("origin", "block", "doc_id", "ids"),
            encoded.filter("shard IS NOT NULL").select(
                "origin", "block", "shard", "words", "uses"
            ),
            (encoded.agg(F.max("origin")).first()[0] or 0) + 1,
            n_shards,
        )

    def counts(self) -> DataFrame:
        """Return the total ``count`` of each ``word``."""
        entries = self.words.select(
            inline(arrays_zip(split("words", " ").alias("word"), "uses"))
        )
        return entries.groupBy("word").agg(F.sum("uses").alias("count"))

    def map_with(
        self,
        lookup_df: DataFrame,
        lookup_fn: Callable[[pa.Array, pa.Table], np.ndarray],
        record_dtype: np.dtype,
        map_fn: Callable[[pa.ChunkedArray, TokenizedTexts], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``map_fn`` to each block's ``doc_id`` and texts, with each vocabulary word replaced by its record.

        ``lookup_fn`` takes an array of words and all rows of ``lookup_df`` whose ``word`` is in the same shard, and
        returns one ``record_dtype`` record per word.
        """
        lookup_columns = lookup_df.columns

        def look_up_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup_batches = []

            def iter_requests() -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    n_lookup_rows = batch["words"].null_count
                    if n_lookup_rows or not lookup_batches:
                        lookup_batches.append(
                            batch.select(lookup_columns)[:n_lookup_rows]
                        )
                    yield batch.drop_columns(lookup_columns)[n_lookup_rows:]

            for requests in rebatch_by_bytes(iter_requests(), "words", _MESSAGE_BYTES):
                words = pc.split_pattern(requests["words"], " ")
                records = lookup_fn(
                    words.flatten(), pa.Table.from_batches(lookup_batches)
                )
                compressed = _compress_runs(
                    records, lengths_to_offsets(words.value_lengths().to_numpy())
                )
                yield requests.drop_columns("words").append_column(
                    "records", compressed
                )

        def map_block(texts: pa.Table, responses: pa.Table) -> pa.Table:
            records, _ = _decompress_runs(
                responses.sort_by("shard")["records"], record_dtype
            )
            return map_fn(
                texts["doc_id"],
                TokenizedTexts(records, *_decompress_runs(texts["ids"], _ID)),
            )

        # Sort lookup rows first, so each task buffers its shard of the table and then streams the blocks' requests.
        sharded = lookup_df.withColumn(
            "shard", (crc32(col("word").cast("binary")) % self.n_shards).cast("int")
        )
        combined = self.words.drop("uses").unionByName(
            sharded, allowMissingColumns=True
        )
        sorted_rows = combined.repartitionById(
            self.n_shards, "shard"
        ).sortWithinPartitions(isnotnull("words"))
        responses = sorted_rows.mapInArrow(
            look_up_words, "origin int, block int, shard int, records binary"
        )
        return (
            self._by_block(self.texts)
            .cogroup(self._by_block(responses))
            .applyInArrow(map_block, schema)
        )

    def sum_by_key(self, partial_sums: DataFrame, width: int) -> DataFrame:
        """Aggregate the output of ``encode_partial_sums`` into a ``sums`` array of length ``width`` per ``key``."""

        def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys = np.empty(0, _KEY)
            sums = np.empty((0, width))
            for batch in rebatch_by_bytes(batches, "values", _MESSAGE_BYTES):
                encoded_keys = pa.array(
                    np.append(keys, _decompress_runs(batch["keys"], _KEY)[0])
                ).dictionary_encode()
                values = np.vstack(
                    [
                        sums,
                        _decompress_runs(batch["values"], np.dtype((_VALUE, (width,))))[
                            0
                        ],
                    ]
                )
                keys, key_indices = (
                    encoded_keys.dictionary.to_numpy(),
                    encoded_keys.indices.to_numpy(),
                )
                sums = np.column_stack(
                    [np.bincount(key_indices, column) for column in values.T]
                )
            sum_arrays = pa.ListArray.from_arrays(
                np.arange(len(sums) + 1) * width, sums.astype(_VALUE).ravel()
            )
            yield pa.record_batch({"key": keys, "sums": sum_arrays})

        return partial_sums.repartitionById(self.n_shards, "shard").mapInArrow(
            merge_sums, "key long, sums array<float>"
        )

    def _by_block(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self.n_origins, "origin").groupBy("origin", "block")


def encode_partial_sums(keys: np.ndarray, sums: np.ndarray, n_shards: int) -> pa.Table:
    """Encode a block's ``sums``, one row per integer key, as a ``PARTIAL_SUMS_SCHEMA`` table for ``sum_by_key``."""
    order, shards, offsets = _group_by_shard(keys % n_shards)
    packed_keys = _compress_runs(keys[order].astype(_KEY), offsets)
    values = _compress_runs(sums.astype(_VALUE)[order], offsets)
    return pa.table({"shard": shards, "keys": packed_keys, "values": values})


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, for passes that materialize their results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _encode_block(doc_ids: pa.Array, tokens: TokenizedTexts, n_shards: int) -> pa.Table:
    hashes = np.fromiter(
        map(zlib.crc32, as_numpy(tokens.vocabulary.cast(pa.binary()))), np.int64
    )
    order, shards, offsets = _group_by_shard(hashes % n_shards)
    id_mapping = np.empty(len(order), _ID)
    id_mapping[order] = np.arange(len(order))
    texts = {
        "doc_id": doc_ids,
        "ids": _compress_runs(id_mapping[tokens.ids], tokens.offsets),
    }
    words = {
        "shard": shards,
        "words": pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.vocabulary.take(order)), " "
        ),
        "uses": pa.ListArray.from_arrays(
            offsets, np.bincount(tokens.ids).astype(np.int32)[order]
        ),
    }
    return pa.concat_tables(
        [pa.table(texts), pa.table(words)], promote_options="default"
    )


def _group_by_shard(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort items by shard, the non-empty shards, and their offsets in the sorted order."""
    order = np.argsort(shards, kind="stable")
    starts = np.flatnonzero(np.diff(shards[order], prepend=-1))
    return order, shards[order[starts]].astype(np.int32), np.append(starts, len(shards))


def _compress_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each run of rows as a row count followed by its zstd-compressed byte planes (byte stream split)."""
    rows = values.reshape(len(values), -1).view(np.uint8)
    codec = pa.Codec("zstd", 1)
    runs = (rows[start:stop] for start, stop in pairwise(offsets.tolist()))
    return pa.array(
        [
            len(run).to_bytes(4) + codec.compress(run.T.tobytes(), asbytes=True)
            for run in runs
        ],
        pa.binary(),
    )


def _decompress_runs(
    column: pa.Array | pa.ChunkedArray, row_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``_compress_runs`` into the concatenated rows and the run offsets."""
    runs, codec = column.to_pylist(), pa.Codec("zstd")
    offsets = lengths_to_offsets([int.from_bytes(run[:4]) for run in runs])
    rows = np.empty((offsets[-1], row_dtype.itemsize), np.uint8)
    for run, (start, stop) in zip(runs, pairwise(offsets.tolist())):
        byte_planes = codec.decompress(
            run[4:], (stop - start) * row_dtype.itemsize, asbytes=True
        )
        rows[start:stop] = (
            np.frombuffer(byte_planes, np.uint8).reshape(row_dtype.itemsize, -1).T
        )
    return np.frombuffer(rows, row_dtype), offsets
