"""An export of decoded tables that can be interrupted at any point and resumed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, width_bucket

from gridmill.operators.blocks import join_by_document
from gridmill.operators.repair import repair_tables
from gridmill.options import RepairOptions
from gridmill.schemas import FRAGMENT_KEY
from gridmill.sinks.csv_files import (
    MANIFEST_SCHEMA,
    render_records,
    table_and_combined_files,
)
from gridmill.sinks.files import write_files
from gridmill.sinks.parquet_folders import BatchFolders
from gridmill.workspace import materialize, scratch_scope


class ResumableExport:
    """Writes per-table and combined CSV files to one run folder, in batches of whole documents.

    A batch is added to the commit log atomically once all its files are written. A restart skips committed
    documents and reprocesses the rest, so an interruption loses at most one batch. Partial files never
    appear in the run folder: a killed run leaves them in a sibling ``_scratch-`` folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        run_folder: str,
        options: RepairOptions = RepairOptions(),
    ):
        self._spark = spark
        self._run_folder = run_folder
        self._options = options
        self._ledger = BatchFolders(
            spark, f"{run_folder}/finished", f"{MANIFEST_SCHEMA}, attempt int"
        )

    def finished_files(self) -> DataFrame:
        """Return the manifest of all committed documents; ``attempt`` counts only runs that committed at least one."""
        return self._ledger.read()

    def run(
        self, fragments: DataFrame, waves: int = 8, stop_after: int | None = None
    ) -> None:
        """Export the pending documents in up to ``waves`` batches, stopping after ``stop_after`` batches if set."""
        pending = fragments.select(*FRAGMENT_KEY, "cell_rows")
        committed = self.finished_files().filter("kind = 'combined'")
        attempt = (committed.agg(F.max("attempt")).first()[0] or 0) + 1
        if attempt > 1:
            pending = join_by_document(pending, committed.select("doc_id"), "anti")
        with scratch_scope(self._spark):
            for batch_index, batch in enumerate(
                _split_into_batches(pending, waves)[:stop_after]
            ):
                rendered = materialize(
                    render_records(repair_tables(batch, self._options))
                )
                manifest = write_files(
                    table_and_combined_files(rendered),
                    self._run_folder,
                    drafts_beside=True,
                )
                self._ledger.append(
                    manifest.withColumn("attempt", lit(attempt)),
                    f"{attempt}-{batch_index}",
                )


def _split_into_batches(fragments: DataFrame, waves: int) -> list[DataFrame]:
    """Batch whole documents by equal-width ranges of their ``doc_id`` hash, omitting empty batches."""
    doc_hash = crc32(col("doc_id").cast("binary"))
    min_hash, max_hash = fragments.agg(F.min(doc_hash), F.max(doc_hash)).first()
    if min_hash is None:
        return []
    if waves == 1:
        return [fragments]
    bucket = width_bucket(doc_hash, lit(min_hash), lit(max_hash + 1), waves)
    staged = materialize(fragments.withColumn("wave", bucket), "wave")
    bucket_ids = sorted(
        row["wave"] for row in staged.select("wave").distinct().collect()
    )
    return [staged.filter(col("wave") == bucket_id) for bucket_id in bucket_ids]
