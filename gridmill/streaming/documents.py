"""Streaming jobs that export PDFs and apply reissues as they arrive."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridmill.options import RepairOptions
from gridmill.plans.export import ExportOptions, write_document_csvs
from gridmill.plans.reissues import PublishedRecords
from gridmill.sinks.csv_files import MANIFEST_SCHEMA
from gridmill.sinks.parquet_folders import BatchFolders
from gridmill.sources.documents import is_pdf_name
from gridmill.sources.folder import FILES_PER_BATCH, FileArrivalTracker, read_files
from gridmill.streaming.job import StreamJob


class ExportStream(StreamJob):
    """Exports the tables of each incoming PDF as CSV files, exactly once.

    A batch replayed after a crash writes the same bytes to the same paths and is recorded in the
    manifest only once.
    """

    @property
    def csv_folder(self) -> str:
        """The CSV output folder. Manifest paths are relative to it."""
        return f"{self.location}/csv"

    @cached_property
    def manifest(self) -> BatchFolders:
        """The table of files written so far."""
        return BatchFolders(self.spark, f"{self.location}/manifest", MANIFEST_SCHEMA)

    @cached_property
    def quarantine(self) -> BatchFolders:
        """The table of unreadable documents and their failure reasons."""
        return BatchFolders(
            self.spark, f"{self.location}/quarantine", "doc_id string, reason string"
        )

    def watch(
        self,
        drop_folder: str,
        options: ExportOptions = ExportOptions(),
        files_per_batch: int = FILES_PER_BATCH,
        inventory: Callable[[], DataFrame] | None = None,
    ) -> list[StreamingQuery]:
        """Start exporting the PDFs in a folder and its subfolders, polling for new files if ``interval`` is set.

        See ``FileArrivalTracker`` for ``inventory``.
        """
        tracker = FileArrivalTracker(
            self.spark,
            drop_folder,
            f"{self.location}/arrivals",
            files_per_batch,
            inventory,
        )
        tracker.look()
        queries = self.start(
            read_files(tracker.stream().filter(is_pdf_name()), drop_folder), options
        )
        if self.interval:
            rate_stream = self.spark.readStream.format("rate").load()
            queries += self._for_each_batch(
                rate_stream, lambda *_: tracker.look(), name="looks"
            )
        return queries

    def start(
        self, files: DataFrame, options: ExportOptions = ExportOptions()
    ) -> list[StreamingQuery]:
        """Start exporting from any stream that delivers each ``doc_id`` once, with its ``file_bytes``."""

        def export_batch(batch: DataFrame, batch_id: int) -> None:
            if not self.manifest.has_batch(batch_id):
                written_files, unreadable_docs = write_document_csvs(
                    batch, self.csv_folder, options
                )
                self.quarantine.append(unreadable_docs, batch_id)
                self.manifest.append(written_files, batch_id)

        return self._for_each_batch(files, export_batch)


class ReissueStream(StreamJob):
    """Maintains the latest version of each reissued document, even when reissues arrive out of order."""

    def start(
        self, reissues: DataFrame, options: RepairOptions = RepairOptions()
    ) -> list[StreamingQuery]:
        """Start merging a stream of ``report_reissues`` rows. The merge is idempotent, so replays are safe."""
        published = PublishedRecords(
            self.spark, self.location, options, self.partitions
        )
        return self._for_each_batch(reissues, lambda batch, _: published.merge(batch))

    def published(self) -> PublishedRecords:
        """Return the current records, versions and rejected reissues."""
        return PublishedRecords(self.spark, self.location)
