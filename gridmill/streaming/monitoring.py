"""Streaming jobs that monitor decoder output and missed deadlines."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, size, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from gridmill.functions.arrays import bind
from gridmill.operators.blocks import BLOCK_KEY, page_block, replicate_per_block
from gridmill.operators.cleaning import clean_cells
from gridmill.operators.fragments import as_fragments, is_fragment
from gridmill.operators.headers import starts_with_header
from gridmill.schemas import FRAGMENT_KEY
from gridmill.sinks.parquet_folders import BatchFolders, VersionedPartitions
from gridmill.streaming.job import StreamJob

_MICROSECOND = timedelta(microseconds=1)
_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(extracted_at) / 86400)))"
_DAILY_COUNTS = ("n_docs", "n_errors", "n_fragments", "n_rows", "n_headerless")


class DailyIntakeStream(StreamJob):
    """Counts the documents, failures, tables and rows in the decoder output per UTC day."""

    def start(self, raw_tables: DataFrame) -> list[StreamingQuery]:
        """Start aggregating a stream of ``raw_tables`` rows. Late rows count toward their extraction date."""
        dated_tables = raw_tables.withColumn("intake_day", expr(_UTC_DAY))
        is_valid = is_fragment()
        fragment_counts = clean_cells(as_fragments(dated_tables)).select(
            *FRAGMENT_KEY,
            "intake_day",
            when(isnotnull("decode_error"), 1).alias("n_errors"),
            when(is_valid, 1).alias("n_fragments"),
            when(is_valid, size("cell_rows")).alias("n_rows"),
            when(is_valid & ~bind("cell_rows", starts_with_header), 1).alias(
                "n_headerless"
            ),
        )
        # Deduplicate by page block first to avoid shuffling all rows of a large document to one task.
        blocks = dated_tables.select(
            "doc_id", "intake_day", page_block().alias("block")
        ).dropDuplicates()
        documents = blocks.drop("block").dropDuplicates().withColumn("n_docs", lit(1))
        daily_counts = (
            fragment_counts.dropDuplicates(FRAGMENT_KEY)
            .unionByName(documents, allowMissingColumns=True)
            .groupBy("intake_day")
            .agg(*(expr(f"sum(ifnull({name}, 0)) AS {name}") for name in _DAILY_COUNTS))
        )
        return self._for_each_batch(
            daily_counts,
            lambda batch, _: self._figures.replace(self._settled(batch)),
            "update",
        )

    def figures(self) -> DataFrame:
        """Return the daily counts, with one row for each day that has data."""
        return self._figures.read()

    @cached_property
    def _figures(self) -> VersionedPartitions:
        schema = ", ".join(
            ["intake_day date", *(f"{name} bigint" for name in _DAILY_COUNTS)]
        )
        return VersionedPartitions(
            self.spark, f"{self.location}/figures", schema, ["intake_day"]
        )


class OverdueStream(StreamJob):
    """Joins registered documents with decoder results, in either arrival order, and checks them against a deadline."""

    def start(
        self,
        registrations: DataFrame,
        raw_tables: DataFrame,
        sla: timedelta = timedelta(hours=24),
    ) -> list[StreamingQuery]:
        """Start joining streams of ``report_docs`` and ``raw_tables`` rows.

        Results are joined by page block so that a very large document does not overload one state store. Each
        registration is replicated only to the blocks present in its document.
        """
        doc_deadlines = registrations.select(
            "doc_id",
            (unix_micros("registered_at") + sla // _MICROSECOND).alias("deadline"),
        )
        deadlines = replicate_per_block(doc_deadlines, raw_tables)
        results = raw_tables.select(
            *FRAGMENT_KEY,
            page_block().alias("block"),
            when(is_fragment(), unix_micros("extracted_at")).alias("decoded_at"),
            isnotnull("decode_error").alias("failed"),
        ).dropDuplicates(FRAGMENT_KEY)
        matched = results.join(deadlines, BLOCK_KEY).selectExpr(
            "doc_id", "decoded_at <= deadline AS on_time", "failed"
        )
        registered = registrations.selectExpr(
            "doc_id", "boolean(NULL) AS on_time", "false AS failed"
        )
        return self._for_each_batch(matched.unionByName(registered), self._tally)

    def documents(self) -> DataFrame:
        """Return each registered document with its on-time and late table counts and current ``status``."""
        totals = (
            self._tallies.read()
            .groupBy("doc_id")
            .agg(
                expr("sum(n_on_time) AS n_on_time"),
                expr("sum(n_late) AS n_late"),
                expr("bool_or(failed) AS failed"),
            )
        )
        status = (
            when(col("failed"), "failed")
            .when(col("n_late") > 0, "late")
            .when(col("n_on_time") > 0, "on_time")
            .otherwise("nothing")
        )
        return totals.withColumn("status", status).drop("failed")

    def _tally(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("doc_id").agg(
            expr("count_if(on_time) AS n_on_time"),
            expr("count_if(NOT on_time) AS n_late"),
            expr("bool_or(failed) AS failed"),
        )
        self._tallies.append(self._settled(counts), batch_id)

    @cached_property
    def _tallies(self) -> BatchFolders:
        return BatchFolders(
            self.spark,
            f"{self.location}/tallies",
            "doc_id string, n_on_time bigint, n_late bigint, failed boolean",
        )
