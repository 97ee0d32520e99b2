"""Silver layer: deduplicated Bronze data with standardised keys and labels, partitioned by province."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, lit, when
from pyspark.sql.types import StructType

from chalklake.execution import materialize
from chalklake.functions.numbers import (
    parse_change,
    parse_direction,
    has_score,
    score,
    to_number,
)
from chalklake.functions.text import clean, fold
from chalklake.layers.lake import Lake
from chalklake.operators.cleaning import (
    dedupe_rows,
    drop_unknown_keys,
    fill_missing,
    require_columns,
    standardize_text,
)
from chalklake.schema import (
    FACT_KEY,
    INDICATOR_CODE,
    PROVINCE,
    SCHOOL_CODE,
    SCHOOL_NAME,
    SCORE,
    UNKNOWN,
)
from chalklake.session import default_settings
from chalklake.sources import files
from chalklake.sources.storage import (
    observe_row_count,
    read_partitioned,
    write_partitioned,
)

logger = logging.getLogger(__name__)

# Spark sizes input partitions by bytes on disk. The default 128 MB of compressed Bronze causes shuffle spill.
_BRONZE_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


def has_province() -> Column:
    """Return whether a raw row has a province. Rows without one are excluded from Silver."""
    return clean(PROVINCE) != UNKNOWN


def clean_rows(bronze: DataFrame) -> DataFrame:
    """Standardise keys and labels, and drop rows without a province. Requires no shuffle.

    The result is Silver without deduplication, which is sufficient for any computation
    that is unaffected by duplicate rows.
    """
    return (
        require_columns(bronze)
        .transform(standardize_text)
        .transform(drop_unknown_keys)
        .transform(fill_missing)
    )


def silver_order(bronze: DataFrame) -> list[Column]:
    """Return the sort keys that cluster raw rows by province, then by school."""
    secondary_keys = [
        col(name)
        for name in (SCHOOL_CODE, SCHOOL_NAME, INDICATOR_CODE)
        if name in bronze.columns
    ]
    return [fold(PROVINCE), *secondary_keys]


def build_silver(bronze: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Drop exact duplicates, then clean. Rows that become identical only after cleaning are all kept.

    Deduplication compares all columns, which prevents column pruning. Pass the `columns` needed
    besides the province to get the same rows with a much smaller shuffle. Without `columns`, the
    output is clustered by province and ready to write.
    """
    output_cols = list(dict.fromkeys([PROVINCE, *columns])) if columns else None
    return clean_rows(
        dedupe_rows(require_columns(bronze), output_cols, silver_order(bronze))
    )


def store_silver(silver: DataFrame, lake: Lake, clustered: bool = False) -> int:
    """Overwrite the entire Silver table and return its row count. Provinces absent from `silver` are removed.

    Set `clustered` to skip the shuffle for rows already clustered by province, like full-width `build_silver` output.
    """
    row_count = write_partitioned(
        require_columns(silver), lake.silver, clustered=clustered
    )
    save_schema(silver, lake)
    logger.info("Silver holds %d rows", row_count)
    return row_count


def rebuild_silver(bronze: DataFrame, lake: Lake) -> int:
    """Rebuild and overwrite Silver from `bronze`, and return its row count. Bronze is counted in the same pass."""
    observed_bronze, observation = observe_row_count(bronze)
    with default_settings(bronze.sparkSession, _BRONZE_SCAN_SETTINGS):
        row_count = store_silver(build_silver(observed_bronze), lake, clustered=True)
    if row_count:
        logger.info("Silver was built from %d Bronze rows", observation.get["rows"])
    else:
        # Spark discards the stages of an empty result, so their observed metrics are unavailable.
        logger.warning("No Bronze row reached Silver")
    return row_count


def read_silver(
    spark: SparkSession, lake: Lake, schema: StructType | None = None
) -> DataFrame:
    """Read Silver, with the province column last unless `schema` is given. Raises if it is missing or unreadable."""
    schema = schema or _read_saved_schema(spark, lake)
    # Spark writes empty strings to the null partition. Silver has no null provinces, so restore the empty string.
    return read_partitioned(spark, lake.silver, schema).withColumn(
        PROVINCE, coalesce(PROVINCE, lit(""))
    )


def save_schema(silver: DataFrame, lake: Lake) -> None:
    """Save the schema of `silver` as the table schema, since individual data files may lack some columns."""
    fields = sorted(silver.schema.fields, key=lambda field: field.name == PROVINCE)
    files.write_text(
        silver.sparkSession, lake.silver_state("schema.json"), StructType(fields).json()
    )


def _read_saved_schema(spark: SparkSession, lake: Lake) -> StructType | None:
    schema_json = files.read_json(spark, lake.silver_state("schema.json"))
    return schema_json and StructType.fromJson(schema_json)


def replace_silver(silver: DataFrame, lake: Lake, clustered: bool = False) -> DataFrame:
    """Overwrite Silver and return each province's row counts before and after.

    A province's `outcome` is 'removed', 'added' or 'replaced'. See `store_silver` for `clustered`.
    """
    spark = silver.sparkSession
    before = materialize(
        read_silver(spark, lake).groupBy(PROVINCE).agg(count("*").alias("rows_before"))
    )
    store_silver(silver, lake, clustered)
    after = (
        read_silver(spark, lake, silver.schema)
        .groupBy(PROVINCE)
        .agg(count("*").alias("rows_after"))
    )
    outcome = (
        when(col("rows_after") == 0, "removed")
        .when(col("rows_before") == 0, "added")
        .otherwise("replaced")
    )
    return before.join(after, PROVINCE, "full").fillna(0).withColumn("outcome", outcome)


def with_typed_values(silver: DataFrame) -> DataFrame:
    """Add the parsed score (`nilai`), change (`perubahan`) and direction (`arah`). Unparseable values become null."""
    return silver.withColumns(
        {"nilai": score(), "perubahan": parse_change(), "arah": parse_direction()}
    )


def coded_rows(silver: DataFrame) -> DataFrame:
    """Return the rows with non-null school and indicator codes."""
    return silver.filter(col(FACT_KEY[0]).isNotNull() & col(FACT_KEY[1]).isNotNull())


def scored_rows(silver: DataFrame) -> DataFrame:
    """Return the rows with an indicator code and a score, adding the parsed score as `nilai`."""
    return silver.filter(col(INDICATOR_CODE).isNotNull() & has_score()).withColumn(
        "nilai", to_number(SCORE)
    )


def mean_scores(silver: DataFrame) -> DataFrame:
    """Return the mean score (`nilai`) of each fact that has at least one score."""
    return (
        scored_rows(coded_rows(silver))
        .groupBy(*FACT_KEY)
        .agg(avg("nilai").alias("nilai"))
    )
