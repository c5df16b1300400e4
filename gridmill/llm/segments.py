"""Split conversations into segments of consecutive messages, each small enough for a single task.

Bucketing by turn number usually achieves this without a sort. It fails when many messages share a few turn numbers or
have a null turn, for example when a logger reuses one id for all sessions. Such skewed conversations are
range-partitioned, sorted and split by row position.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql.functions import coalesce, col, count, expr, lit, xxhash64

from gridmill.hot_keys import slice_count
from gridmill.llm.ranking import MAX_SCORE
from gridmill.workspace import materialize

SEGMENT_KEY = ["conv_id", "segment"]
MESSAGE_ORDER = ["turn", "role", "text"]

# Tolerate messages logged twice, so that they do not trigger a sort of their conversation.
_EXPECTED_COPIES = 2


class Segments(NamedTuple):
    """The ``messages`` with a ``segment`` column. ``cut`` holds the segment keys of split conversations, if any."""

    messages: DataFrame
    cut: DataFrame | None


def split_into_segments(messages: DataFrame, size: int) -> Segments:
    """Assign messages (``conv_id``, ``turn``, ``role``, ``text``) segment numbers that increase in ``MESSAGE_ORDER``.

    A segment spans ``size`` turn numbers. If its message count would exceed both ``2 * size`` and one slice of the
    table, its conversation is instead split by position into segments of at most ``size`` messages.
    """
    by_turn = messages.withColumn(
        "segment", coalesce(expr(f"turn DIV {size}"), lit(-MAX_SCORE - 1))
    )
    sizes = (
        by_turn.groupBy(SEGMENT_KEY)
        .count()
        .withColumn("is_cut", count("*").over(Window.partitionBy("conv_id")) > 1)
    )
    observation = Observation()
    metrics = (
        "ifnull(sum(count), 0) AS messages",
        "ifnull(max(count), 0) AS largest",
        "count_if(is_cut) AS cut",
    )
    split_or_oversized = materialize(
        sizes.observe(observation, *map(expr, metrics)).filter(
            f"is_cut OR count > {size}"
        )
    )
    split_keys = split_or_oversized.filter("is_cut").select(SEGMENT_KEY)
    skew_threshold = max(
        observation.get["messages"] / slice_count(messages), _EXPECTED_COPIES * size
    )
    if observation.get["largest"] <= skew_threshold:
        return Segments(by_turn, split_keys if observation.get["cut"] else None)

    # Safe to collect: each skewed segment exceeds one slice of the table, so there are fewer of them than slices.
    skewed_hashes = (
        split_or_oversized.filter(col("count") > skew_threshold)
        .select(xxhash64("conv_id"))
        .collect()
    )
    is_skewed = xxhash64("conv_id").isin({conv_hash for (conv_hash,) in skewed_hashes})
    by_position = _segment_by_position(messages.filter(is_skewed), size)
    return Segments(
        by_turn.filter(~is_skewed).unionByName(by_position),
        split_keys.filter(~is_skewed).union(by_position.select(SEGMENT_KEY).distinct()),
    )


def _segment_by_position(messages: DataFrame, size: int) -> DataFrame:
    """Sort messages globally and start a new segment at each partition and after every ``size`` rows within it.

    Range partitioning cannot split identical rows, so they are counted and shuffled as numbered batches of at most
    ``size`` copies, then expanded again.
    """
    message_counts = materialize(messages.groupBy("conv_id", *MESSAGE_ORDER).count())
    batches = message_counts.selectExpr(
        "*", f"explode(sequence(0, count - 1, {size})) AS copies_before"
    )
    sort_keys = ["conv_id", *MESSAGE_ORDER, "copies_before"]
    sorted_batches = batches.repartitionByRange(
        slice_count(messages), *sort_keys
    ).sortWithinPartitions(sort_keys)
    expanded = sorted_batches.selectExpr(
        "*", f"explode(sequence(1, least(count - copies_before, {size}))) AS copy"
    )
    segment_expr = f"monotonically_increasing_id() DIV {size} AS segment"
    return materialize(expanded.selectExpr("conv_id", *MESSAGE_ORDER, segment_expr))
