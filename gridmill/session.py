"""Spark session builder with this library's recommended settings. Any other session works too."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can only be set before a session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every operator makes large expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Repair and detection are CPU-intensive per byte, so even small files and shuffles benefit from more partitions.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}

# The streams accept arbitrarily late data, so their state must not be limited by the heap size.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "gridmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster configuration override the recommended defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()

    sc = spark.sparkContext
    defaults = RECOMMENDED_SETTINGS | STATE_STORE_SETTINGS
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    configured_keys = {*dict(sc.getConf().getAll()), *(settings or {})}
    for key in defaults.keys() - configured_keys:
        spark.conf.set(key, defaults[key])
    return spark
