"""Start streaming queries. Every job in this package returns a writer with its checkpoint location already set."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chalklake.session import STATE_STORE_SETTINGS, default_settings, is_local


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with on-disk state stores (one per core in local mode), unless the session overrides this."""
    defaults = dict(STATE_STORE_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, defaults):
        return writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()
