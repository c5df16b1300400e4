"""Incrementally updated tables stored as plain Parquet folders.

Spark writes to a hidden staging folder, which is renamed on completion, so a crash never exposes partial output
to readers. Like Spark's streaming checkpoints, this requires a file system with atomic renames and a single writer
at a time.
"""

import posixpath
from collections import defaultdict, deque
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from gridmill.filesystem import Folder
from gridmill.operators.blocks import salted_join


class BatchFolders:
    """An append-only table with one ``batch=<name>`` folder per batch. Any Parquet reader can read ``location``."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self._spark = spark
        self._location = location
        self._folder = Folder.at(spark, location)
        self._schema = StructType.fromDDL(schema)

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        paths = [self._location] if self._folder.exists() else []
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def has_batch(self, batch_id: int | str) -> bool:
        """Return whether the batch has been committed."""
        return self._folder.exists(f"batch={batch_id}")

    def append(self, df: DataFrame, batch_id: int | str) -> None:
        """Append a batch idempotently, skipping it if it is already committed."""
        if not self.has_batch(batch_id):
            with self._folder.temporary_subfolder() as staging:
                df.select(self._schema.names).write.parquet(
                    f"{self._location}/{staging}/rows"
                )
                self._folder.move(f"{staging}/rows", f"batch={batch_id}")


class VersionedPartitions:
    """A table that supports upserts by ``key``, stored in ``rows/part=<p>/version=<v>`` folders.

    Rows are hash-partitioned on the first key column; the number of ``partitions`` is fixed at table creation.
    The latest version of each partition is a full snapshot. An update writes a new version of each affected
    partition using an anti-join and a union, so updates are atomic per key and idempotent.
    ``salt`` spreads the rows of a skewed key in that join.

    Of the versions written by this instance, the last ``kept_versions`` are retained for in-flight readers.
    Versions from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        partitions: int = 1,
        salt: Column | None = None,
        kept_versions: int = 4,
    ):
        if min(partitions, kept_versions) < 1:
            raise ValueError("partitions and kept_versions must be at least 1")
        self._spark = spark
        self._location = location
        self._folder = Folder.at(spark, location)
        self._schema = StructType.fromDDL(schema)
        self._key = list(key)
        self._partitions = partitions
        self._salt = salt
        self._kept_versions = kept_versions
        self._own_versions = defaultdict(deque)

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return not self._folder.exists("rows")

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally pruning to the partitions that the keys in ``around`` hash to."""
        return self._scan(self._latest_versions(around))

    def replace(self, df: DataFrame, keys: DataFrame | None = None) -> None:
        """Delete the rows matching ``keys``, which defaults to the keys in ``df``, and insert ``df``.

        The keys are evaluated more than once, except on the initial write.
        """
        keys = (df if keys is None else keys).select(self._key)
        df = df.select(self._schema.names)
        if self.is_new():
            with self._folder.temporary_subfolder() as staging:
                self._write(df, staging, range(self._partitions), 0)
                self._folder.move(f"{staging}/rows", "rows")
        elif latest_versions := self._latest_versions(keys):
            if self._salt is None:
                unchanged = self._scan(latest_versions).join(keys, self._key, "anti")
            else:
                unchanged = salted_join(
                    self._scan(latest_versions), keys, self._key, self._salt, "anti"
                )
            version = max(latest_versions.values()) + 1
            with self._folder.temporary_subfolder() as staging:
                self._write(
                    unchanged.unionByName(df), staging, latest_versions, version
                )
                for part in latest_versions:
                    self._folder.move(
                        f"{staging}/{_partition_path(part, version)}",
                        _partition_path(part, version),
                    )
                    self._expire(part, version)

    def _write(
        self, df: DataFrame, staging: str, partition_ids: Iterable[int], version: int
    ) -> None:
        partitioned = df.withColumns(
            {"part": self._part(), "version": lit(version)}
        ).hint("rebalance", "part")
        partitioned.write.parquet(
            f"{self._location}/{staging}/rows", partitionBy=["part", "version"]
        )
        # Spark does not create folders for empty partitions.
        for part in partition_ids:
            self._folder.create(f"{staging}/{_partition_path(part, version)}")

    def _expire(self, part: int, version: int) -> None:
        written_versions = self._own_versions[part]
        written_versions.append(version)
        if len(written_versions) > self._kept_versions:
            self._folder.remove(_partition_path(part, written_versions.popleft()))

    def _n_partitions(self) -> int:
        return self._partitions if self.is_new() else len(self._numbers("rows"))

    def _part(self) -> Column:
        key_field = self._schema[self._key[0]]
        return pmod(
            xxhash64(col(key_field.name).cast(key_field.dataType)),
            lit(self._n_partitions()),
        )

    def _latest_versions(self, keys: DataFrame | None) -> dict[int, int]:
        if self.is_new():
            return {}
        if keys is None:
            partition_ids = range(self._n_partitions())
        else:
            partition_ids = [
                part for (part,) in keys.select(self._part()).distinct().collect()
            ]
        return {part: max(self._numbers(f"rows/part={part}")) for part in partition_ids}

    def _numbers(self, path: str) -> list[int]:
        names = (posixpath.basename(entry) for entry, _ in self._folder.entries(path))
        return [int(name.partition("=")[2]) for name in names if "=" in name]

    def _scan(self, versions: dict[int, int]) -> DataFrame:
        paths = (
            f"{self._location}/{_partition_path(*part_version)}"
            for part_version in versions.items()
        )
        return self._spark.read.schema(self._schema).parquet(*paths)


def _partition_path(part: int, version: int) -> str:
    return f"rows/part={part}/version={version}"
