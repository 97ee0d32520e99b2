"""Read input tables stored at `<data_dir>/<name>.parquet`, each a single file or a directory of files."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the table as a file stream that includes both existing and newly arriving files."""
    schema = read_table(spark, data_dir, name).schema
    # The file stream source rejects a path to a single file, but accepts a glob that matches only that file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )
