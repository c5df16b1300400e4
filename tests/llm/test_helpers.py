"""Test the helpers for array-based word tokenization, salted joins and global ordering."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from gridmill.llm import words
from gridmill.llm.ordering import (
    select_with_stored_position,
    range_sort,
    add_running_totals,
    compute_shard_bounds,
)
from gridmill.llm.skew import compute_group_stats, join_skewed_groups
from gridmill.workspace import materialize
from tests.compare import assert_rows, collect_rows
from tests.llm.inputs import split_words

TEXTS = st.lists(
    st.text("ab é \x1c\t\n\x0b\x0c\r", max_size=12), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    tokenized = words.split_words(pa.array(["skipped", *texts])[1:])
    vocabulary = [*tokenized.vocabulary.to_pylist(), None]
    windows, counts = tokenized.windows(3)

    expected = [split_words(text) for text in texts]
    assert [
        [vocabulary[i] for i in ids]
        for ids in np.split(tokenized.ids, tokenized.offsets[1:-1])
    ] == expected
    trigrams = [
        [
            (tokens + [None] * 2)[i : i + 3]
            for i in range(max(len(tokens) - 2, bool(tokens)))
        ]
        for tokens in expected
    ]
    assert [[vocabulary[i] for i in window] for window in windows] == sum(trigrams, [])
    assert counts.tolist() == list(map(len, trigrams))


@given(TEXTS, st.integers(1, 6))
@settings(deadline=None, database=None)
def test_rebatching_is_independent_of_input_batch_size(texts, batch_rows):
    table = pa.table({"text": texts})
    single_batch_chunks, multi_batch_chunks = (
        [
            chunk["text"].to_pylist()
            for chunk in words.rebatch_by_bytes(table.to_batches(size), "text", 70)
        ]
        for size in (None, batch_rows)
    )
    assert (
        single_batch_chunks == multi_batch_chunks
        and sum(single_batch_chunks, []) == texts
    )


def test_word_cache_reuses_results_and_stays_correct_after_eviction(monkeypatch):
    cache_misses = []

    def compute_lengths(uncached_words):
        cache_misses.extend(uncached_words)
        return pa.array(map(len, uncached_words), pa.int64())

    cache = words.WordCache(compute_lengths)
    assert cache(pa.array(["a", "bbb"])).to_pylist() == [1, 3]
    monkeypatch.setattr(words, "_MEMO_BYTES", 0)
    assert cache(pa.array(["cc", "bbb"])).to_pylist() == [2, 3]
    assert cache(pa.array(["bbb", "a", "cc"])).to_pylist() == [3, 1, 2]
    assert cache_misses == ["a", "bbb", "cc", "a"]


def test_salted_join_distributes_hot_key_across_all_partitions(
    spark, without_broadcasts
):
    join_key = when(col("id") < 2400, 0).when(col("id") < 2900, col("id"))
    df = spark.range(3000).withColumn("key", join_key)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        joined_df = join_skewed_groups(
            df, compute_group_stats(df, "key"), "key", "id", "left"
        )
        actual = collect_rows(
            joined_df.select("id", "group_size", spark_partition_id())
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    assert sorted(row[:2] for row in actual) == [
        (i, 2400 if i < 2400 else 1 if i < 2900 else None) for i in range(3000)
    ]
    assert len({partition for _, size, partition in actual if size == 2400}) == 3


def test_running_totals_accumulate_across_ranges_within_each_group(spark):
    values = [random.Random(i).randint(0, 9) for i in range(200)]
    df = spark.createDataFrame(
        [(i % 2, i, value) for i, value in enumerate(values)], "g int, i int, value int"
    )

    result_df = add_running_totals(
        df, ["g"], floor(col("i") / 30), ["i"], {"total": col("value")}
    )

    expected = [
        row for g in (0, 1) for row in zip(range(g, 200, 2), accumulate(values[g::2]))
    ]
    assert_rows(result_df.select("i", "total"), expected)


def test_shards_are_balanced_sorted_and_independent_of_partitioning(spark):
    sizes_df = spark.range(20_000).select(
        (col("id") ** 3).cast("long").alias("key"), lit(10).alias("size")
    )
    bounds = compute_shard_bounds(sizes_df, 20_000)

    actual = collect_rows(
        range_sort(sizes_df, bounds, "key").select("key", "shard", spark_partition_id())
    )

    assert np.array_equal(bounds, compute_shard_bounds(sizes_df.repartition(7), 20_000))
    assert actual == sorted(actual) and all(
        shard == partition for _, shard, partition in actual
    )
    rows_per_shard = np.bincount([shard for _, shard, _ in actual])
    assert (
        len(rows_per_shard) == 10
        and 1000 < rows_per_shard.min()
        and rows_per_shard.max() < 3200
    )


@pytest.mark.parametrize(
    "store", [materialize, lambda df: df], ids=["stored", "not stored"]
)
def test_stored_position_matches_sort_order(spark, store):
    df = spark.range(900, 0, -1, numPartitions=12).withColumns(
        {"_metadata": lit(1), "file": lit("extra")}
    )
    assert_rows(
        select_with_stored_position(store(df), "id"), [(900 - i, i) for i in range(900)]
    )


@pytest.mark.parametrize(("row_bytes", "n_shards"), [(1, 100), (10, 256), (100, 500)])
def test_shard_count_is_capped_until_shards_reach_max_size(spark, row_bytes, n_shards):
    sizes_df = spark.range(100_000).selectExpr("id", str(row_bytes))
    assert len(compute_shard_bounds(sizes_df, 1000, grow_to=20_000)) + 1 == n_shards
