"""CSV and Parquet datasets. Paths are Hadoop URIs; writers overwrite the dataset and return its row count."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StringType, StructField, StructType

from chalklake.functions.text import quoted
from chalklake.schema import PROVINCE
from chalklake.session import default_settings
from chalklake.sources.files import is_committed, publish_files, require_unicode_names

# RFC 4180 quoting, which preserves surrounding whitespace, quotes, backslashes and line breaks.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
LINE_END = "\n"
# Spark reads empty strings as null unless given another `nullValue`. Unicode noncharacters should not occur in data.
_SENTINEL_TEXT = "\ufdd0\ufdef"

# Multiline CSV files are not splittable, so each is kept to about 128 MB uncompressed.
_CSV_ROWS_PER_FILE = 1_000_000
# Long-format rows repeat their locations, schools and indicators, so even the fastest level compresses well.
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

FILE_NO = "_file_no"

# Concurrent writers let a task keep one file open per output partition instead of sorting all its rows first.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an observation whose `rows` metric is its row count after the next action."""
    observation = Observation()
    return df.observe(observation, count("*").alias("rows")), observation


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> int:
    """Overwrite a directory of CSV files with headers, gzipped if `compressed`. `read_csv` reads either form."""
    rows, observation = observe_row_count(df)
    options = _CSV_DIALECT | (_FAST_GZIP_OPTIONS if compressed else {})
    rows.write.options(
        **options, lineSep=LINE_END, maxRecordsPerFile=_CSV_ROWS_PER_FILE
    ).csv(path, "overwrite")
    return observation.get["rows"]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    infer_types: bool = False,
    line_end: str | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Read CSV files with the same header. Empty fields are null; a missing path raises an error.

    Columns are strings unless `schema` or `infer_types` is set. Schema inference needs a second
    pass and drops leading zeros. By default, line endings are auto-detected and normalized, even
    inside quoted values; set `line_end` to preserve those values exactly. With `keep_empty`, a quoted
    empty field is read as an empty string, matching how `write_csv` distinguishes it from null.
    """
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=True, enforceSchema=False, inferSchema=infer_types
    )
    return reader.csv(
        path,
        schema=schema,
        lineSep=line_end,
        nullValue=_SENTINEL_TEXT if keep_empty else None,
    )


def write_parquet(df: DataFrame, path: str) -> int:
    """Overwrite an unpartitioned Parquet dataset."""
    rows, observation = observe_row_count(df)
    rows.write.parquet(path, "overwrite")
    return observation.get["rows"]


def write_partitioned(
    df: DataFrame, path: str, by: str = PROVINCE, clustered: bool = False
) -> int:
    """Overwrite a Parquet dataset partitioned on `by`, removing all existing partitions.

    Set `clustered` to skip the shuffle when each task already holds long runs of the same partition value.
    """
    row_count = _write_partitions(
        df, path, by, clustered, partitionOverwriteMode="static"
    )
    if row_count == 0:
        # An empty DataFrame creates no partitions, so write an empty file to keep the schema readable.
        df.limit(0).write.parquet(path, "overwrite")
    return row_count


def replace_partitions(
    df: DataFrame,
    path: str,
    by: str = PROVINCE,
    max_file_rows: int = 0,
    clustered: bool = False,
) -> int:
    """Overwrite only the partitions present in `df`. See `write_partitioned` for `clustered`.

    If `df` has a `FILE_NO` column, rows with the same value go to the same file in their partition, and
    files are split at `max_file_rows`. Spark replaces the partitions one at a time after all tasks finish.
    """
    return _write_partitions(
        df,
        path,
        by,
        clustered,
        partitionOverwriteMode="dynamic",
        maxRecordsPerFile=max_file_rows,
    )


def append_partitioned(
    df: DataFrame, path: str, staging_path: str, by: str = PROVINCE
) -> None:
    """Append rows to a dataset exactly once, even if interrupted or retried with the same `staging_path`."""
    spark = df.sparkSession
    require_unicode_names(spark, path)
    if not is_committed(spark, staging_path):
        df.write.option("partitionOverwriteMode", "static").parquet(
            staging_path, "overwrite", partitionBy=by
        )
    publish_files(spark, staging_path, path)


def _write_partitions(
    df: DataFrame, path: str, by: str, clustered: bool, **options: object
) -> int:
    require_unicode_names(df.sparkSession, path)
    if FILE_NO in df.columns:
        df = df.repartition(by, FILE_NO).drop(FILE_NO)
    elif not clustered:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        df = df.hint("rebalance", by)
    rows, observation = observe_row_count(df)
    with default_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        rows.write.options(**options).parquet(path, "overwrite", partitionBy=by)
    return observation.get["rows"]


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType | None = None, by: str = PROVINCE
) -> DataFrame:
    """Read a dataset with partition column `by` as a string, so that the value '01' is not inferred as 1.

    Passing `schema` avoids opening every file and restores the original column position of `by`.
    """
    require_unicode_names(spark, path)
    if schema is None:
        merged_schema = spark.read.parquet(path, mergeSchema=True).schema
        schema = StructType(
            [
                StructField(by, StringType()) if field.name == by else field
                for field in merged_schema
            ]
        )
    return spark.read.schema(schema).parquet(path).select(*map(quoted, schema.names))
