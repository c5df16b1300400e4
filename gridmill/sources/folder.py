"""Read a drop folder as a table or stream of ``doc_id`` (the relative path) and ``file_bytes``.

Unlike Spark's ``binaryFile`` source, these readers include every file, even empty files and those
whose name starts with ``_`` or contains a colon.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from gridmill.filesystem import Folder
from gridmill.sources.documents import is_pdf_name
from gridmill.workspace import materialize_and_count, scratch_scope, repartition_by_keys

FILES_PER_BATCH = 100_000
LISTING_BATCH = 10_000
_READ_ATTEMPTS = 3


def read_folder(
    spark: SparkSession, location: str, inventory: DataFrame | None = None
) -> DataFrame:
    """Read every file in a ``file_listing``. Files are opened only if their bytes are used."""
    return read_files(file_listing(spark, location, inventory), location)


def read_pdfs(
    spark: SparkSession, location: str, inventory: DataFrame | None = None
) -> DataFrame:
    """Read the files in a ``file_listing`` that have a ``.pdf`` extension."""
    return read_files(
        file_listing(spark, location, inventory).filter(is_pdf_name()), location
    )


def file_listing(
    spark: SparkSession, location: str, inventory: DataFrame | None = None
) -> DataFrame:
    """Return the ``doc_id`` of every file in a folder and its subfolders.

    Pass an ``inventory`` of these values, such as an object store inventory report, to skip the folder listing,
    in which each directory is listed by a single task.
    """
    return (
        list_files(spark, location)
        if inventory is None
        else inventory.select("doc_id").dropna().distinct()
    )


def read_files(listing: DataFrame, location: str) -> DataFrame:
    """Add ``file_bytes`` and ``read_error`` for each ``doc_id``, a path relative to ``location``."""
    content = read_file(Folder.at(listing.sparkSession, location), "doc_id")
    return (
        repartition_by_keys(listing, "doc_id")
        .withColumn("read", content)
        .select(*listing.columns, "read.*")
    )


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List the ``doc_id`` of every file breadth-first, in bounded batches, with one job per directory level."""
    folder = Folder.at(spark, location)
    entry_type = pa.struct([("path", pa.string()), ("is_folder", pa.bool_())])

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for path in batch["path"].to_pylist()
            for entry in folder.entries(path)
        )
        for chunk in batched(entries, LISTING_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, entry_type))

    levels = []
    pending = spark.sql("SELECT '' AS path")
    n_pending = 1
    while n_pending:
        children = pending.mapInArrow(list_entries, "path string, is_folder boolean")
        level, n_pending = materialize_and_count(children, col("is_folder"))
        levels.append(level)
        pending = repartition_by_keys(level.filter("is_folder").select("path"), "path")
    return (
        reduce(lambda acc, df: acc.union(df), levels)
        .filter("NOT is_folder")
        .selectExpr("path AS doc_id")
    )


def read_file(folder: Folder, path: Column | str) -> Column:
    """Return the ``file_bytes`` at a relative path, or a ``read_error`` of ``vanished`` or ``unreadable``."""
    return file_reader(folder).asNondeterministic()(path)


def file_reader(folder: Folder) -> Callable[[Column | str], Column]:
    """Build a deterministic ``read_file`` UDF. It allows filter pushdown, but Catalyst may call it more than once."""
    result_type = pa.struct([("file_bytes", pa.binary()), ("read_error", pa.string())])

    def read_with_retries(path: str) -> tuple[bytes | None, str | None]:
        for _ in range(_READ_ATTEMPTS):
            try:
                return folder.read(path), None
            except FileNotFoundError:
                return None, "vanished"
            except OSError as exc:
                error = f"unreadable: {exc}"
        return None, error

    # Yield one file at a time to bound memory usage regardless of batch size.
    @arrow_udf("file_bytes binary, read_error string")
    def read_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            yield from (
                pa.array([read_with_retries(path)], result_type)
                for path in paths.to_pylist()
            )

    return read_batches


class FileArrivalTracker:
    """Records each file that arrives in a drop folder once, regardless of its modification time.

    Paths are stored as a Parquet table in ``state``, a persistent folder outside ``location``, with
    ``files_per_batch`` paths per Parquet file. Files must be moved into the drop folder atomically.

    If given, ``inventory`` is called on every poll to get the current ``doc_id`` values without listing the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        state: str,
        files_per_batch: int = FILES_PER_BATCH,
        inventory: Callable[[], DataFrame] | None = None,
    ):
        self._spark = spark
        self._location = location
        self._state = state
        self._files_per_batch = files_per_batch
        self._inventory = inventory

    def look(self) -> None:
        """List the folder on the executors, or read its inventory, and append new paths to the state table."""
        is_first_poll = not Folder.at(self._spark, self._state).exists()
        with scratch_scope(self._spark):
            new_files = file_listing(
                self._spark,
                self._location,
                self._inventory() if self._inventory else None,
            )
            if not is_first_poll:
                seen_files = self._spark.read.schema(new_files.schema).parquet(
                    self._state, recursiveFileLookup=True
                )
                new_files = new_files.join(seen_files, "doc_id", "anti")
            new_files, n_new = materialize_and_count(new_files, lit(True))
            if n_new or is_first_poll:
                n_batches = max(-(-n_new // self._files_per_batch), 1)
                new_files.repartition(n_batches).write.parquet(
                    f"{self._state}/{uuid4().hex}"
                )

    def stream(self) -> DataFrame:
        """Stream the ``doc_id`` of each recorded file, processing any backlog in batches. Call ``look`` first."""
        reader = self._spark.readStream.schema("doc_id string").options(
            maxFilesPerTrigger=1, maxFileAge="36500d"
        )
        return reader.parquet(self._state, recursiveFileLookup=True)
