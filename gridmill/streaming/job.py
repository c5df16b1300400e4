"""Base class and shared helpers for streaming jobs."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridmill.session import STATE_STORE_SETTINGS
from gridmill.workspace import new_folder, scratch_scope


class StreamJob:
    """A streaming job that stores its checkpoints and results under ``location``.

    With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped; otherwise it processes the
    available data and terminates. Decoded pages can arrive days late and must not be dropped, so no job sets a
    watermark. State holds keys, counts and labels, never grids.

    Results replaced per document are split into ``partitions`` partitions; a batch rewrites only those it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        interval: str | None = None,
        partitions: int = 8,
    ):
        self.spark = spark
        self.location = location
        self.interval = interval
        self.partitions = partitions

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start one of the job's queries, using the RocksDB state store unless the session configures another."""
        writer = writer.option(
            "checkpointLocation", f"{self.location}/checkpoints/{name}"
        )
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        missing_settings = [
            setting
            for setting in STATE_STORE_SETTINGS
            if self.spark.conf.get(setting, None) is None
        ]
        for setting in missing_settings:
            self.spark.conf.set(setting, STATE_STORE_SETTINGS[setting])
        try:
            return writer.start()
        finally:
            for setting in missing_settings:
                self.spark.conf.unset(setting)

    def _for_each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        name: str = "batches",
    ) -> list[StreamingQuery]:
        def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(batch, batch_id)

        return [
            self._start(
                stream.writeStream.outputMode(output_mode).foreachBatch(
                    process_with_cleanup
                ),
                name,
            )
        ]

    def _settled(self, batch: DataFrame) -> DataFrame:
        """Materialize a micro-batch and read it back in the job's own session.

        A stateful batch must be fully consumed even when its result is already stored, and the
        micro-batch session has adaptive query execution, and therefore skew handling, disabled.
        """
        path = new_folder(self.spark, "batch")
        batch.write.parquet(path)
        return self.spark.read.schema(batch.schema).parquet(path)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all of a job's queries to terminate. If one fails, stop the others."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
