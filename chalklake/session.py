"""Optional helpers for creating a tuned SparkSession. The library works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Store streaming state on disk rather than on the heap, because deduplication state is never evicted.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a lookup before every insert.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # At the default of 128 groups, nearly every sketch or list aggregate falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates over 100 classes. These settings let later micro-batches reuse them without recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    **STATE_STORE_SETTINGS,
}

_LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # Favour GC throughput over short pauses for batch workloads.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=256m",
    # Every sort and aggregate in a task zeroes a full memory page up front, by default up to 64 MB.
    "spark.buffer.pageSize": "2m",
    # Facts and sheets compress about 20x, so even a 2 MB file or shuffle benefits from multiple tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # On local disk, listing province partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}


def create_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, using `cores` local cores if given and the spark-submit master otherwise."""
    options = dict(_SETTINGS)
    if cores is not None:
        options |= {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            **_LOCAL_SETTINGS,
        }
    return (
        SparkSession.builder.appName("chalklake")
        .config(map=options | dict(settings or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
