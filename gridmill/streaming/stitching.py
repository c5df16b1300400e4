"""Incrementally maintain the list of logical tables as pages arrive late and out of order.

A late fragment can extend a table, merge two, or split a previously linked one. The streaming state holds
the fragment metadata of each page block, and a micro-batch relinks only the affected blocks into *spans*
of linked fragments. A span inside its block is a complete entry. Spans on a block's borders (at most two)
are stored separately and merged with those of the document's other blocks. The cost of linking therefore
scales with the size of the batch, not with the size of the documents it updates.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    element_at,
    explode,
    expr,
    lag,
    lit,
    size,
    sort_array,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from gridmill.functions.arrays import bind, record, runs, total
from gridmill.functions.labels import lower_labels
from gridmill.operators.blocks import BLOCK_KEY, PAGES_PER_BLOCK, page_block
from gridmill.operators.fragments import as_fragments, is_fragment
from gridmill.operators.repair import repair_tables
from gridmill.operators.stitching import with_link_metadata
from gridmill.options import RepairOptions
from gridmill.sinks.parquet_folders import VersionedPartitions
from gridmill.streaming.job import StreamJob

_ENTRY_SCHEMA = "first_page int, first_table_no int, last_page int, labels array<string>, n_fragments int, n_records bigint"
_SPAN_TYPE = f"struct<{_ENTRY_SCHEMA}, near_top boolean, near_bottom boolean, n_repeated int, on_border boolean>"

# Entries are replaced by document and ``scope``, which is the block number, or this value for border spans.
_BORDERS = "borders"


class StitchStream(StreamJob):
    """Maintains the logical tables of all fragments received so far, updating them after every micro-batch."""

    def start(
        self, raw_tables: DataFrame, options: RepairOptions = RepairOptions()
    ) -> list[StreamingQuery]:
        """Start the query on a ``raw_tables`` stream. Redelivered fragments are deduplicated by their metadata."""
        metadata_df = with_link_metadata(
            repair_tables(as_fragments(raw_tables.filter(is_fragment())), options)
        )
        fragment_span = expr(
            "struct(page AS first_page, table_no AS first_table_no, page AS last_page, labels, "
            "n_records, near_top, near_bottom, int(repeats_header) AS n_repeated)"
        )
        blocks = metadata_df.groupBy("doc_id", page_block().alias("block")).agg(
            collect_set(fragment_span).alias("seen")
        )
        return self._for_each_batch(
            blocks.select(*BLOCK_KEY, _block_spans().alias("spans")),
            self._update,
            "update",
        )

    def logical_tables(self) -> DataFrame:
        """Return one row per logical table, keyed by its first fragment."""
        return self._entries.read().drop("scope")

    def _update(self, batch_df: DataFrame, _: int) -> None:
        blocks = self._settled(batch_df)
        scoped_blocks = blocks.selectExpr("doc_id", "string(block) AS scope", "spans")
        entries = scoped_blocks.selectExpr("doc_id", "scope", "inline(spans)").filter(
            "NOT on_border"
        )
        stale_keys = scoped_blocks.drop("spans")

        borders = blocks.withColumn(
            "spans", expr("filter(spans, span -> span.on_border)")
        ).filter("size(spans) > 0")
        if not borders.isEmpty():
            self._borders.replace(borders)
            doc_keys = borders.select("doc_id", lit(_BORDERS).alias("scope")).distinct()
            merged = _join_across_blocks(
                self._borders.read(around=borders).join(doc_keys, "doc_id")
            )
            entries = entries.unionByName(merged, allowMissingColumns=True)
            stale_keys = stale_keys.union(doc_keys)
        self._entries.replace(entries, stale_keys)

    @cached_property
    def _entries(self) -> VersionedPartitions:
        schema = f"doc_id string, {_ENTRY_SCHEMA}, scope string"
        location = f"{self.location}/logical_tables"
        return VersionedPartitions(
            self.spark, location, schema, ["doc_id", "scope"], self.partitions
        )

    @cached_property
    def _borders(self) -> VersionedPartitions:
        schema = f"doc_id string, block bigint, spans array<{_SPAN_TYPE}>"
        return VersionedPartitions(
            self.spark, f"{self.location}/borders", schema, BLOCK_KEY, self.partitions
        )


def _is_continuation(previous: Column, span: Column) -> Column:
    """Check whether a span continues the previous one, using the same rule as ``link_continuations``."""
    is_adjacent = previous["last_page"].cast("bigint") + 1 == span["first_page"]
    labels_match = lower_labels(previous["labels"]) == lower_labels(span["labels"])
    return is_adjacent & previous["near_bottom"] & span["near_top"] & labels_match


def _block_spans() -> Column:
    """Group the fragments in a block's ``seen`` column into spans."""
    first_page = col("block") * PAGES_PER_BLOCK

    def build_spans(chains: Column) -> Column:
        def build_span(chain: Column, i: Column) -> Column:
            first = element_at(chain, 1)
            last = element_at(chain, -1)
            at_block_start = (i == 0) & (first["first_page"] == first_page)
            at_block_end = (i == size(chains) - 1) & (
                last["last_page"] == first_page + PAGES_PER_BLOCK - 1
            )
            return record(
                first_page=first["first_page"],
                first_table_no=first["first_table_no"],
                last_page=last["last_page"],
                labels=first["labels"],
                n_fragments=size(chain),
                n_records=total(
                    chain, lambda span: span["n_records"] - span["n_repeated"]
                )
                + first["n_repeated"],
                near_top=first["near_top"],
                near_bottom=last["near_bottom"],
                n_repeated=first["n_repeated"],
                on_border=at_block_start | at_block_end,
            )

        return transform(chains, build_span)

    return bind(
        runs(
            sort_array("seen"), lambda previous, span: ~_is_continuation(previous, span)
        ),
        build_spans,
    )


def _join_across_blocks(borders: DataFrame) -> DataFrame:
    """Merge each document's border spans into logical table entries. There are at most two spans per block."""
    doc_window = Window.partitionBy("doc_id").orderBy(
        "span.first_page", "span.first_table_no"
    )
    is_new_block = lag("block").over(doc_window) < col("block")
    linked_spans = borders.select("*", explode("spans").alias("span")).withColumn(
        "continues",
        (
            is_new_block & _is_continuation(lag("span").over(doc_window), col("span"))
        ).eqNullSafe(True),
    )
    return (
        linked_spans.withColumn("number", count_if(~col("continues")).over(doc_window))
        .groupBy("doc_id", "scope", "number")
        .agg(
            expr(
                "min(struct(span.first_page, span.first_table_no, span.labels)) AS head"
            ),
            expr("max(span.last_page) AS last_page"),
            expr("int(sum(span.n_fragments)) AS n_fragments"),
            expr(
                "sum(span.n_records - if(continues, span.n_repeated, 0)) AS n_records"
            ),
        )
        .select("doc_id", "scope", "head.*", "last_page", "n_fragments", "n_records")
    )
