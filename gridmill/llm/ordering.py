"""Global ordering without a single-partition sort: range-based running totals and deterministic range sharding."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    length,
    lit,
    md5,
    shiftrightunsigned,
    unhex,
    xxhash64,
)

from gridmill.workspace import materialize

SOFT_MAX_SHARDS = 256
MAX_SHARDS = 50_000
_SAMPLES_PER_SHARD = 32
_MIN_KEY = -(2**63)


def uniform(*columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the given values."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    key_range: Column,
    order_cols: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add running ``totals``, including the current row, grouped by ``group_cols`` and ordered by ``order_cols``.

    ``key_range`` splits the sort order into a bounded number of ranges and must be non-decreasing in that order.
    Each range is sorted independently, and only one subtotal row per range is sorted across a whole group.
    """
    ranged_df = df.withColumn("key_range", key_range)
    keys = [*group_cols, "key_range"]
    preceding_ranges = (
        Window.partitionBy(*group_cols)
        .orderBy("key_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ranged_df.groupBy(*keys)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .withColumns(
            {
                name: coalesce(F.sum(name).over(preceding_ranges), lit(0))
                for name in totals
            }
        )
    )
    range_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col(name) + F.sum(value).over(range_window)
        for name, value in totals.items()
    }
    return ranged_df.join(offsets, keys).withColumns(running_totals).drop("key_range")


def select_with_stored_position(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and each row's 0-based ``position`` in the order the table was written.

    A scan does not preserve the file order of a sorted table, so positions are derived from file names and row
    indices. The rows are not shuffled. Two numbers per file are broadcast, which is smaller than the file listing
    the driver already holds. Input that is not read from Parquet is materialized first.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        rows = df.select(
            *columns,
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("place"),
        )
    except AnalysisException:
        rows = materialize(df.select(*columns))
        rows = rows.selectExpr(
            "*", "_metadata.file_path AS file", "_metadata.row_index AS place"
        )
    first_position = F.sum("count").over(Window.orderBy(length("file"), "file")) - col(
        "count"
    )
    digest = unhex(md5("file"))
    file_offsets = (
        rows.groupBy("file")
        .count()
        .select(digest.alias("file_digest"), first_position.alias("first"))
    )
    with_offsets = rows.join(broadcast(file_offsets), digest == col("file_digest"))
    return with_offsets.select(*columns, expr("first + place AS position"))


def compute_shard_bounds(
    sizes: DataFrame, shard_bytes: int, grow_to: int | None = None
) -> np.ndarray:
    """Split (integer key, size) rows into shards of about ``shard_bytes`` and return all upper bounds but the last.

    At ``SOFT_MAX_SHARDS``, shards grow up to ``grow_to`` bytes before more are added. At ``MAX_SHARDS`` they grow
    without limit, which also bounds the key sample collected on the driver. Keys are sampled by hash, so unlike
    those of ``repartitionByRange`` the bounds depend only on the rows.
    """
    sizes = sizes.toDF("key", "size")
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    n_shards = min(
        -(-total_bytes // shard_bytes),
        max(-(-total_bytes // (grow_to or shard_bytes)), SOFT_MAX_SHARDS),
        MAX_SHARDS,
    )
    if n_shards <= 1:
        return np.empty(0, np.int64)
    sample_rate = col("size") * (_SAMPLES_PER_SHARD * n_shards / total_bytes)
    weight = F.sum(greatest(sample_rate, lit(1))).alias("weight")
    sample = (
        sizes.filter(uniform("key") < sample_rate)
        .groupBy("key")
        .agg(weight)
        .dropna()
        .toArrow()
        .sort_by("key")
    )
    if not len(sample):
        return np.empty(0, np.int64)
    cum_weights = np.cumsum(sample["weight"].to_numpy())
    return np.unique(
        sample["key"].to_numpy()[
            np.searchsorted(
                cum_weights, np.arange(1, n_shards) * cum_weights[-1] / n_shards
            )
        ]
    )


def range_sort(
    df: DataFrame, bounds: np.ndarray, key: str, *tiebreakers: Column | str
) -> DataFrame:
    """Sort by an integer ``key``, nulls first, into one partition per ``shard`` from ``compute_shard_bounds``."""
    broadcast_bounds = df.sparkSession.sparkContext.broadcast(bounds)

    @arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                broadcast_bounds.value, keys.fill_null(_MIN_KEY).to_numpy()
            ),
            pa.int32(),
        )

    sharded_df = df.withColumn("shard", assign_shard(col(key).cast("long")))
    return sharded_df.repartitionById(len(bounds) + 1, "shard").sortWithinPartitions(
        key, *tiebreakers
    )
