"""Scratch folders and intermediate tables on shared storage that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from gridmill.filesystem import Folder

_SCRATCH: ContextVar[str] = ContextVar("scratch_folder")


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridmill-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path under the shared root, grouped by application to simplify cleanup."""
    parent = (
        _SCRATCH.get(None)
        or f"{shared_root(spark)}/gridmill-{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Results must be written out before then."""
    root = shared_root(spark)
    with Folder.at(spark, root).temporary_subfolder() as name:
        token = _SCRATCH.set(f"{root}/{name}")
        try:
            yield
        finally:
            _SCRATCH.reset(token)


def write_table(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as Parquet so that it is computed once for multiple consumers.

    Unlike a cache, the result survives executor loss, and column pruning lets consumers that need
    only a few small columns skip the grids.
    """
    return write_table(frame, new_folder(frame.sparkSession, "stage"), *partition_by)


def materialize_and_count(frame: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows that match ``condition`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(observation, count_if(condition).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


def repartition_by_keys(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions, for work that is compute-heavy for its input size."""
    return frame.repartition(
        int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
