"""Raw CSV ingestion: land files unmodified, validate them, and load them into Silver.

The input is a DataFrame with one row per file: `drop_id`, `file_name`, `received_at` and `csv_text`.
"""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    nullif,
    octet_length,
    posexplode_outer,
    sha2,
    size,
    substring_index,
    unhex,
    when,
    xxhash64,
)

from chalklake.errors import NothingToLoadError
from chalklake.execution import materialize, scratch_scope
from chalklake.functions.text import empty_to_null
from chalklake.layers.bronze import quarantine, store_bronze
from chalklake.layers.lake import Lake
from chalklake.layers.reconciliation import SOURCE, store_silver_with_lineage
from chalklake.layers.silver import build_silver, store_silver
from chalklake.operators.alignment import ColumnSet
from chalklake.schema import (
    DISTRICT,
    FACT_COLUMNS,
    INDICATOR,
    INDICATOR_CODE,
    LABEL,
    PROVINCE,
    SCHOOL_TYPE,
)
from chalklake.sources import files
from chalklake.sources.csv_text import align_records, explode_records, with_header
from chalklake.sources.keyed_table import KeyedTable
from chalklake.sources.storage import write_parquet

logger = logging.getLogger(__name__)

# The columns that the marts group by.
REQUIRED_COLUMNS = (PROVINCE, DISTRICT, SCHOOL_TYPE, INDICATOR, INDICATOR_CODE, LABEL)
# Optional columns added by some senders: student count, file number, download date, verified flag.
SENDER_COLUMNS = ("jumlah_murid", "nomor_berkas", "tanggal_unduh", "terverifikasi")


def landing_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the landing table, which packs raw files into Parquet to avoid the small files problem."""
    schema = (
        "file_name string, received_at timestamp_ntz, drop_id bigint, content binary"
    )
    return KeyedTable(
        spark,
        lake.landing,
        schema,
        keys=["file_name"],
        version=["received_at", "drop_id"],
    )


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder into one row per file. `csv_text` preserves the raw bytes, even if they are not valid UTF-8."""
    non_empty_df = spark.read.load(path, "binaryFile").withColumn(
        "file_name", substring_index("path", "/", -1)
    )
    empty_file_mtimes = files.list_empty_files(spark, path)
    columns = [
        pa.array(empty_file_mtimes, pa.string()),
        pa.array(empty_file_mtimes.values(), pa.timestamp("ms", "UTC")),
    ]
    empty_files_df = spark.createDataFrame(
        pa.table(columns, ["file_name", "modificationTime"])
    )
    return non_empty_df.unionByName(empty_files_df, allowMissingColumns=True).select(
        xxhash64("file_name").alias("drop_id"),
        "file_name",
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        coalesce(col("content").cast("string"), lit("")).alias("csv_text"),
    )


def land_files(files_df: DataFrame, lake: Lake) -> None:
    """Upsert each file's raw bytes into the landing table, keeping the latest version per file name.

    Only the latest versions are written, and existing file contents are neither read nor moved.
    """
    incoming_df = files_df.filter(col("csv_text").isNotNull()).withColumn(
        "content", col("csv_text").cast("binary")
    )
    table = landing_table(files_df.sparkSession, lake)
    with scratch_scope(files_df.sparkSession):
        table.upsert(table.winners(incoming_df))


def landed_files(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the size and SHA-256 digest of every landed file."""
    return (
        landing_table(spark, lake)
        .read(*_size_and_digest(col("content")))
        .drop("received_at")
    )


def _size_and_digest(content: Column) -> list[Column]:
    return [
        octet_length(content).cast("bigint").alias("byte_count"),
        sha2(content, 256).alias("content_sha256"),
    ]


def union_by_name(
    files_df: DataFrame, columns: Sequence[str] = (*FACT_COLUMNS, *SENDER_COLUMNS)
) -> DataFrame:
    """Union the records of all files, aligned by name to `columns`, with their `drop_id` and `record_no`."""
    return align_records(
        files_df.select("drop_id", "csv_text"), ColumnSet(tuple(columns))
    )


def _has_province_column() -> Column:
    return array_contains("header", PROVINCE)


def validate_files(
    files_df: DataFrame, required_cols: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Report each file's record count, ragged record count, missing required columns and any earlier duplicate.

    A file is `accepted` if it has the province column. Duplicates are detected by SHA-256 digest to
    avoid shuffling file contents.
    """
    annotated_df = with_header(files_df).select(
        "drop_id",
        "csv_text",
        size("header").alias("width"),
        array_join(array_except(lit(list(required_cols)), "header"), ",").alias(
            "missing_columns"
        ),
        _has_province_column().alias("accepted"),
        unhex(sha2("csv_text", 256)).alias("digest"),
    )
    file_stats_df = materialize(
        explode_records(annotated_df)
        .groupBy("drop_id", "missing_columns", "accepted", "digest")
        .agg(
            count_if(col("record_no") > 0).alias("record_count"),
            count_if(array_size("fields") != col("width")).alias("ragged_records"),
        )
    )
    digest_counts_df = file_stats_df.groupBy("digest").agg(
        F.min("drop_id").alias("original"), F.count("*").alias("copies")
    )
    return file_stats_df.join(
        materialize(digest_counts_df.filter(col("copies") > 1)), "digest", "left"
    ).select(
        "drop_id",
        "record_count",
        "ragged_records",
        "missing_columns",
        "accepted",
        nullif("original", "drop_id").alias("copy_of"),
    )


def _type_tests(value: Column) -> dict[str, Column]:
    """Return a predicate per candidate type that checks whether `value` parses as that type, narrowest first."""
    is_integer = value.rlike(r"\A[+-]?[0-9]+\z")
    return {
        "int": is_integer & value.try_cast("int").isNotNull(),
        "bigint": is_integer & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(
            r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
        ),
        "date": value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        & value.try_cast("date").isNotNull(),
        "boolean": value.rlike(r"(?i)\A(?:true|false)\z"),
    }


def infer_types(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and column. Empty columns default to 'string'."""
    records_df = explode_records(
        with_header(files_df).select(
            "drop_id", "csv_text", size("header").alias("width")
        )
    )
    is_header = col("record_no") == 0
    fields_df = (
        records_df.select(
            "drop_id",
            "record_no",
            "width",
            posexplode_outer("fields").alias("col_idx", "field"),
        )
        .filter(col("col_idx") < col("width"))
        .withColumn("value", when(~is_header, empty_to_null("field")))
    )
    type_checks = _type_tests(col("value"))
    # Put the header in the grouping key so the large aggregation over values needs only fixed-width buffers.
    type_counts_df = fields_df.groupBy(
        "drop_id", "col_idx", when(is_header, col("field")).alias("heading")
    ).agg(
        F.count("value").alias("filled"),
        *(count_if(check).alias(name) for name, check in type_checks.items()),
    )
    non_null_count = F.sum("filled")
    matching_types = [
        when((non_null_count > 0) & (F.sum(name) == non_null_count), name)
        for name in type_checks
    ]
    return type_counts_df.groupBy("drop_id", "col_idx").agg(
        F.max("heading").alias("column_name"),
        non_null_count.alias("filled_count"),
        coalesce(*matching_types, lit("string")).alias("inferred_type"),
    )


def load_silver(files_df: DataFrame, lake: Lake) -> int:
    """Overwrite Silver with the records of all files that have the province column, and return its row count.

    All columns of those files are kept and used for deduplication. The other files are
    quarantined. If no file is accepted, raises without writing anything.
    """
    with scratch_scope(files_df.sparkSession):
        return store_silver(
            build_silver(materialize(_accepted_records(files_df, lake))),
            lake,
            clustered=True,
        )


def _accepted_records(files_df: DataFrame, lake: Lake, *keep_cols: str) -> DataFrame:
    reason = when(size("header") == 0, "empty_file").when(
        ~_has_province_column(), "no_province_column"
    )
    validated_df = with_header(files_df).withColumn("reason", reason)
    file_status_df = materialize(
        validated_df.select("drop_id", "file_name", "header", "reason")
    )
    is_accepted = col("reason").isNull()
    if file_status_df.filter(is_accepted).isEmpty():
        raise NothingToLoadError(f"no delivered file has a column named {PROVINCE}")
    quarantine(
        file_status_df.filter(~is_accepted), lake.quarantine("csv_files"), "CSV files"
    )

    headers_df = file_status_df.filter(is_accepted).select(
        explode(array_distinct("header"))
    )
    accepted_df = validated_df.filter(is_accepted).select(*keep_cols, "csv_text")
    return align_records(
        accepted_df, ColumnSet.discover(headers_df, FACT_COLUMNS)
    ).drop("record_no")


def land_bronze(spark: SparkSession, source_path: str, lake: Lake) -> int:
    """Land CSV files unmodified, overwrite Bronze with their records, and return the row count."""
    landed_df = _land_folder(spark, source_path, lake)
    discovered_cols = ColumnSet.discover(
        with_header(landed_df).select(explode("header"))
    ).headings
    if not discovered_cols:
        raise NothingToLoadError(f"no file at {source_path} has a header")
    columns = ColumnSet.of(
        [name for name in FACT_COLUMNS if name in discovered_cols], discovered_cols
    )
    return store_bronze(
        align_records(landed_df.select("csv_text"), columns).drop("record_no"), lake
    )


def load_folder(spark: SparkSession, source_path: str, lake: Lake) -> DataFrame:
    """Land CSV files unmodified, overwrite Silver from the landed copies as in `load_silver`, and return a load report.

    The report lists each file's size, digest, `accepted` flag, record count, ragged record count and
    `silver_rows`. Duplicate records are attributed to the file whose name sorts first.
    """
    landed_df = _land_folder(spark, source_path, lake)
    lineage_df = store_silver_with_lineage(
        _accepted_records(landed_df.withColumn(SOURCE, col("file_name")), lake, SOURCE),
        lake,
    )
    validation_df = validate_files(landed_df).select(
        "drop_id", "accepted", "record_count", "ragged_records"
    )
    return (
        landed_df.select(
            "file_name", "drop_id", *_size_and_digest(col("csv_text").cast("binary"))
        )
        .join(validation_df, "drop_id")
        .join(
            lineage_df.select(col(SOURCE).alias("file_name"), "silver_rows"),
            "file_name",
            "left",
        )
        .drop("drop_id")
        .fillna(0)
    )


def _land_folder(spark: SparkSession, source_path: str, lake: Lake) -> DataFrame:
    """Land the files at `source_path`, report their ragged records, and return the landed copies, one row per file."""
    files_df = read_csv_files(spark, source_path)
    land_files(files_df, lake)
    stored_df = landing_table(spark, lake).read(
        col("content").cast("string").alias("csv_text"), among=files_df
    )
    landed_df = materialize(stored_df)

    with_width_df = with_header(landed_df).select(
        "file_name", "csv_text", size("header").alias("width")
    )
    ragged_df = explode_records(with_width_df).filter(
        array_size("fields") != col("width")
    )
    if count := write_parquet(
        ragged_df.hint("rebalance"), lake.report("ragged_records")
    ):
        logger.warning(
            "%d records were padded or cut to their header; see %s",
            count,
            lake.report("ragged_records"),
        )
    return landed_df
