"""Salted lookup joins that mitigate data skew caused by hot keys.

Keys are counted by hash bucket. This keeps partial aggregation effective regardless of key cardinality,
and limits the broadcast to a bounded list of numbers regardless of key length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

MIN_SLICE_SIZE = 32
_SLICES_PER_PARTITION = 4
# Keys that share a bucket with a hot key are also replicated, which grows the lookup by at most about an eighth.
_BUCKETS_PER_SLICE = 16


def slice_count(df: DataFrame) -> int:
    """Return the number of slices needed for hashing to distribute a table evenly across shuffle partitions."""
    return _SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


@dataclass(frozen=True)
class HotKeys:
    """Hash buckets with more than one slice of rows (``hot_bucket``) and the salt count for each (``salts``)."""

    buckets: DataFrame
    n_buckets: int

    @classmethod
    def among(cls, df: DataFrame, key: str, n_rows: int) -> "HotKeys":
        """Detect hot ``key`` buckets in a DataFrame of at most ``n_rows`` rows. At most ``slice_count`` can be hot."""
        n_slices = slice_count(df)
        n_buckets = _BUCKETS_PER_SLICE * n_slices
        n_salts = ceil(count("*") / max(n_rows / n_slices, MIN_SLICE_SIZE)).alias(
            "salts"
        )
        return cls(
            df.groupBy(_bucket(key, n_buckets).alias("hot_bucket"))
            .agg(n_salts)
            .filter("salts > 1"),
            n_buckets,
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        key: str,
        row_id: str,
        how: str = "inner",
    ) -> DataFrame:
        """Inner or left join to ``lookup_df``, which must be unique on ``key``, salting hot keys by ``row_id``.

        The lookup is assumed to grow with the data, so this uses a shuffle hash join and never broadcasts it.
        """
        n_salts = coalesce("salts", lit(1))
        salted_df = self._with_salt(df, key, pmod(xxhash64(row_id), n_salts))
        replicated_df = self._with_salt(
            lookup_df, key, explode(sequence(lit(0), n_salts - 1))
        )
        return salted_df.join(
            replicated_df.hint("shuffle_hash"), [key, "salt"], how
        ).drop("salt")

    def _with_salt(self, df: DataFrame, key: str, salt: Column) -> DataFrame:
        joined_df = df.join(
            broadcast(self.buckets),
            _bucket(key, self.n_buckets) == col("hot_bucket"),
            "left",
        )
        return joined_df.withColumn("salt", salt).drop("hot_bucket", "salts")


def _bucket(key: str, n_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(n_buckets))
