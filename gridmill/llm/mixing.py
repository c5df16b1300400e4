"""Mix sources to target weights using weighted fair queueing.

Each source queues its documents in shuffled order and reshuffles them for every epoch. The virtual finish
time of a queued copy is its source's cumulative word count divided by the source's target. Sorting all
copies by that time interleaves the sources so that every contiguous range of the mix has the target
proportions. The budget runs out at virtual time 1, where each source's current copy is truncated.
See Demers, Keshav and Shenker, *Analysis and Simulation of a Fair Queueing Algorithm* (1989).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    format_string,
    get,
    lag,
    least,
    length,
    lit,
    map_from_arrays,
    regexp_count,
    regexp_substr,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from gridmill.hot_keys import slice_count
from gridmill.llm.ordering import add_running_totals, uniform
from gridmill.llm.skew import compute_group_stats, join_skewed_groups
from gridmill.llm.words import WORD_PATTERN, text_or_empty
from gridmill.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """The document sizes and sampling schedule of a mix.

    ``sizes`` has one row per document: ``doc_id``, ``source``, ``size``, ``source_size`` and source ``target``.
    ``schedule`` has one row per sampled copy: ``position`` (1-based), ``doc_id``, ``source``, ``epoch``
    (0-based), ``size``, the number of words ``taken`` and ``finish_time``.
    """

    sizes: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return every document with its total words ``taken`` and its number of ``copies``, which may be 0."""
        counts = self.schedule.groupBy("doc_id").agg(
            F.sum("taken").alias("taken"), count("*").alias("copies")
        )
        report = self.sizes.join(counts, "doc_id", "left").fillna(
            0, ["taken", "copies"]
        )
        return report.select(
            "doc_id", "size", "source_size", "target", "taken", "copies", "source"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of the sampled documents, once per copy and range-sorted in mix order.

        The ``text`` of a source's last copy is truncated to the words taken, and ``n_chars`` is updated if present.
        """
        # The schedule grows with the corpus, so it is never broadcast. The range sort reads its input twice, but
        # reuses this join's shuffle output instead of scanning again.
        positions = self.schedule.select("doc_id", "position", "size", "taken").hint(
            "shuffle_hash"
        )
        rows = docs.select("doc_id", struct("*").alias("document"))
        full_copies = rows.join(positions.filter("taken = size"), "doc_id")
        truncated_copies = _truncate_copies(
            rows.join(positions.filter("taken < size"), "doc_id")
        )
        return (
            full_copies.unionByName(truncated_copies)
            .orderBy("position")
            .select("document.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the total word count of ``docs`` (``doc_id``, ``source``, ``text``).

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a list of weights assigned
    round-robin to the sources in code point order. Each target is capped at ``max_repeats`` times the source's size,
    and the excess is redistributed to the other sources by weight. Every source meets its target to within one word,
    regardless of text length, because its last copy is truncated; all other copies are complete. The mix depends
    only on the rows and the ``seed``.

    Null is a separate source that sorts last. A null or blank text has size 0 and is never sampled. Rows that
    share a ``doc_id`` count as one document with their total size and minimum source; rows with a null ``doc_id``
    are dropped. Ties in finish time are broken by source order. Empty input produces an empty mix.
    """
    if budget_share < 0 or max_repeats < 1:
        raise ValueError(
            "budget_share must not be negative, and max_repeats must be at least 1"
        )
    word_counts = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id",
        col("source").cast("string"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).alias("size"),
    )
    sizes = word_counts.groupBy("doc_id").agg(
        F.min("source").alias("source"), F.sum("size").alias("size")
    )
    # Add a non-null join key that preserves source order, with nulls last.
    sizes = materialize(sizes).withColumn(
        "queue", coalesce(concat(lit("0"), "source"), lit("1"))
    )

    source_stats = compute_group_stats(
        sizes, "queue", F.sum("size").alias("source_size")
    )
    targets = _allocate_source_targets(
        source_stats.withColumn("weight", _get_source_weight(weights)),
        budget_share,
        max_repeats,
    )
    sizes = materialize(join_skewed_groups(sizes, targets, "queue", "doc_id"))
    schedule = _schedule_copies(materialize(_queue_copies(sizes, max_repeats, seed)))
    return MixPlan(
        sizes.select("doc_id", "source", "size", "source_size", "target"), schedule
    )


def _get_source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    weight_array = lit([float(value) for value in values])
    if isinstance(weights, Mapping):
        queue_keys = lit(
            ["1" if source is None else f"0{source}" for source in weights]
        )
        return coalesce(
            try_element_at(map_from_arrays(queue_keys, weight_array), "queue"), lit(0.0)
        )
    return get(
        weight_array, (row_number().over(Window.orderBy("queue")) - 1) % len(values)
    )


def _allocate_source_targets(
    source_stats: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets the same words per unit of weight, up to its limit.

    Sources saturate in order of limit per weight. Assuming that any prefix of them is saturated gives a lower bound
    on the fill level, so the true level is the maximum of these bounds. There is one row per source.
    """
    limit = col("source_size") * max_repeats
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide(limit, "weight").asc_nulls_last(), "queue"
    )
    saturated_words = coalesce(
        F.sum(limit).over(saturation_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    reverse_window = Window.orderBy(
        try_divide(limit, "weight").desc_nulls_first(), desc("queue")
    )
    remaining_weight = F.sum("weight").over(
        reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    budget = floor(F.sum("source_size").over(global_window) * float(budget_share))
    levels = source_stats.withColumn("budget", budget).withColumn(
        "level",
        coalesce(
            try_divide(col("budget") - saturated_words, remaining_weight), lit(0.0)
        ),
    )
    target = least(
        limit.cast("double"), F.max("level").over(global_window) * col("weight")
    )
    targets = levels.select(
        "queue", "group_size", "source_size", "budget", target.alias("target")
    )
    # Round the running sum so that the quotas are integers and still add up to the budget.
    queue_window = Window.orderBy("queue")
    rounded = targets.withColumn(
        "so_far", F.round(F.sum("target").over(queue_window)).cast("long")
    )
    return rounded.withColumn(
        "quota", col("so_far") - lag("so_far", default=0).over(queue_window)
    ).drop("so_far")


def _queue_copies(sizes: DataFrame, max_repeats: int, seed: int) -> DataFrame:
    """Sample document copies from each source until it reaches its target, and compute their ``finish_time``."""
    n_epochs = least(ceil(col("target") / col("source_size")), lit(max_repeats))
    copies = (
        sizes.filter("size > 0 AND target > 0")
        .withColumn("epoch", explode(sequence(lit(0), n_epochs - 1)))
        .withColumn("turn", col("epoch") + uniform(lit(seed), "doc_id", "epoch"))
    )
    key_range = floor(col("turn") * slice_count(sizes))
    queued = add_running_totals(
        copies,
        ["queue"],
        key_range,
        ["turn", "doc_id", "epoch"],
        {"served": col("size")},
    )
    return queued.filter("served - size < quota").selectExpr(
        *("doc_id", "source", "queue", "epoch", "size", "budget"),
        "least(size, quota - served + size) AS taken",
        "least(served, quota) / quota AS finish_time",
    )


def _schedule_copies(copies: DataFrame) -> DataFrame:
    """Order all copies by finish time and keep those within the budget."""
    # Words are served at a constant rate in virtual time, so equal time intervals give balanced ranges.
    key_range = floor(col("finish_time") * slice_count(copies))
    totals = {"position": lit(1), "spent": col("taken")}
    schedule = add_running_totals(
        copies, [], key_range, ["finish_time", "queue", "doc_id", "epoch"], totals
    )
    schedule = schedule.filter("spent <= budget")
    return schedule.select(
        "position", "doc_id", "source", "epoch", "size", "taken", "finish_time"
    )


def _truncate_copies(copies: DataFrame) -> DataFrame:
    """Truncate each copy's ``document`` to ``taken`` words. Multi-row documents are consumed in text order."""
    rows = copies.withColumn("text", col("document.text")).withColumn(
        "text", text_or_empty()
    )
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_words = regexp_count("text", lit(WORD_PATTERN))
    rows = rows.withColumn(
        "wanted",
        least(col("taken") - zeroifnull(F.sum(n_words).over(preceding_rows)), n_words),
    )
    text = regexp_substr(
        "text", format_string(rf"^(?:\s*+{WORD_PATTERN}+){{%d}}+", "wanted")
    )
    document = col("document").withField("text", text)
    if "n_chars" in (doc_schema := copies.schema["document"].dataType).names:
        document = document.withField(
            "n_chars", length(text).try_cast(doc_schema["n_chars"].dataType)
        )
    return (
        rows.filter("wanted > 0")
        .withColumn("document", document)
        .select(copies.columns)
    )
