"""Join rows with per-group statistics, salting hot keys to keep partitions balanced under data skew."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gridmill.hot_keys import MIN_SLICE_SIZE, slice_count
from gridmill.workspace import materialize


def compute_group_stats(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute ``group_size`` and any extra ``aggregates`` per ``key``, with partial aggregation before the shuffle."""
    return df.groupBy(key).agg(count("*").alias("group_size"), *aggregates)


def join_skewed_groups(
    df: DataFrame,
    group_stats: DataFrame,
    key: str,
    row_id: str,
    how: str = "inner",
    min_size: int = 1,
) -> DataFrame:
    """Join ``df`` with ``group_stats``, which has one row per ``key`` and the ``group_size`` from ``compute_group_stats``.

    A group larger than one slice of the rows is salted by ``row_id``, with one salt value per slice it spans.
    Only these hot keys are broadcast, and there are at most ``slice_count`` of them. Groups with fewer than
    ``min_size`` rows are treated as unmatched.
    """
    observation = Observation()
    group_stats = group_stats.observe(observation, F.sum("group_size").alias("rows"))
    group_stats = materialize(group_stats.filter(col("group_size") >= min_size))
    rows_per_slice = max(
        (observation.get["rows"] or 0) / slice_count(df), MIN_SLICE_SIZE
    )
    salts_per_group = ceil(col("group_size") / rows_per_slice)

    hot_keys = group_stats.filter(salts_per_group > 1).select(
        key, salts_per_group.alias("salts")
    )
    # Null join keys never match, so those rows can be spread across partitions.
    n_salts = coalesce("salts", when(col(key).isNull(), slice_count(df)), lit(1))
    salted_df = df.join(broadcast(hot_keys), key, "left").withColumn(
        "salt", pmod(xxhash64(row_id), n_salts)
    )
    replicated_stats = group_stats.withColumn(
        "salt", explode(sequence(lit(0), salts_per_group - 1))
    )
    return (
        salted_df.drop("salts").join(replicated_stats, [key, "salt"], how).drop("salt")
    )
