"""Incremental updates to the Silver table. An interrupted update can be retried without losing or duplicating rows.

Streaming writes, merges, reloads and compaction all use this module, so they can run in any order.
Concurrent writers are not supported.
"""

import json
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, struct, when

from chalklake.execution import materialize, scratch_scope
from chalklake.layers.lake import Lake
from chalklake.layers.silver import save_schema, read_silver
from chalklake.operators.masks import DATA_FILE, ROW_NO, with_row_location
from chalklake.schema import PROVINCE
from chalklake.session import default_settings
from chalklake.sources import files
from chalklake.sources.storage import FILE_NO, append_partitioned, replace_partitions

TARGET_FILE_ROWS = 250_000

# Rows are rewritten by the task that reads them. Spark's default file open cost of 4 MB exceeds the size of
# most Silver files, so it would balance tasks by file count and assign all the large files to one task.
_BALANCED_SCAN_SETTINGS = {
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def read_silver_with_row_positions(spark: SparkSession, lake: Lake) -> DataFrame:
    """Complete any pending replacement, then read Silver with each row's `DATA_FILE` and `ROW_NO`."""
    _complete_pending_replacement(spark, lake)
    return with_row_location(read_silver(spark, lake))


def append_silver(rows: DataFrame, lake: Lake, batch_id: str) -> None:
    """Append cleaned rows and add any new columns to the schema. Idempotent for a given `batch_id`."""
    _complete_pending_replacement(rows.sparkSession, lake)
    _evolve_schema(rows, lake)
    append_partitioned(rows, lake.silver, lake.silver_state(f"appends/{batch_id}"))


def replace_provinces(
    rows: DataFrame, lake: Lake, emptied: Sequence[str] = (), max_file_rows: int = 0
) -> None:
    """Overwrite the province partitions present in `rows`, which may be read from Silver itself.

    `emptied` lists one data file from each province that no longer has rows. Other partitions are untouched.
    Replacing directories is not atomic, so the new rows are staged first and the next writer completes any
    interrupted replacement. Rows without a `FILE_NO` are not shuffled; cluster them by province to minimize
    the number of output files.
    """
    spark = rows.sparkSession
    _complete_pending_replacement(spark, lake)
    _evolve_schema(rows.drop(FILE_NO), lake)
    with files.staging_folder(spark, lake.silver_state("staged")) as staging_dir:
        with default_settings(spark, _BALANCED_SCAN_SETTINGS):
            rows.write.parquet(f"{staging_dir}/rows", compression="zstd")
        emptied_dirs = [unquote(file).rpartition("/")[0] for file in emptied]
        manifest = {
            "rows": f"{staging_dir}/rows",
            "emptied": emptied_dirs,
            "max_file_rows": max_file_rows,
        }
        files.write_text(
            spark, lake.silver_state("replacement.json"), json.dumps(manifest)
        )
        _complete_pending_replacement(spark, lake)


def compact_silver(
    spark: SparkSession, lake: Lake, target_rows: int = TARGET_FILE_ROWS
) -> list[str]:
    """Compact province partitions with too many or oversized files and return their names. The data is unchanged.

    Afterwards a province of n rows has at most ceil(n / target_rows) files, none above twice the target.
    """
    silver_df = read_silver_with_row_positions(spark, lake)
    file_rows = col("count")
    by_province = Window.partitionBy(PROVINCE)
    target_files = ceil(F.sum(file_rows).over(by_province) / target_rows)
    is_compact = (count("*").over(by_province) <= target_files) & (
        F.max(file_rows).over(by_province) <= 2 * target_rows
    )
    row_offset = F.sum(file_rows).over(by_province.orderBy(DATA_FILE)) - file_rows
    with scratch_scope(spark):
        row_counts_df = silver_df.groupBy(PROVINCE, DATA_FILE).count()
        file_layout = when(
            ~is_compact, struct(row_offset.alias("before"), target_files.alias("files"))
        )
        rewrite_plan_df = materialize(
            row_counts_df.select(
                PROVINCE, DATA_FILE, file_layout.alias(FILE_NO)
            ).dropna()
        )
        provinces = sorted(
            row[PROVINCE]
            for row in rewrite_plan_df.select(PROVINCE).distinct().collect()
        )
        if provinces:
            round_robin_file_no = (col(FILE_NO).before + col(ROW_NO)) % col(
                FILE_NO
            ).files
            rewrite_df = silver_df.filter(col(PROVINCE).isin(provinces)).join(
                rewrite_plan_df.drop(PROVINCE), DATA_FILE
            )
            assigned_df = rewrite_df.withColumn(FILE_NO, round_robin_file_no).drop(
                DATA_FILE, ROW_NO
            )
            replace_provinces(assigned_df, lake, max_file_rows=2 * target_rows)
    return provinces


def _evolve_schema(rows: DataFrame, lake: Lake) -> None:
    if files.exists(rows.sparkSession, lake.silver):
        rows = read_silver(rows.sparkSession, lake).unionByName(
            rows, allowMissingColumns=True
        )
    save_schema(rows, lake)


def _complete_pending_replacement(spark: SparkSession, lake: Lake) -> None:
    manifest_path = lake.silver_state("replacement.json")
    if manifest := files.read_json(spark, manifest_path):
        staged_df = spark.read.parquet(manifest["rows"])
        with default_settings(spark, _BALANCED_SCAN_SETTINGS):
            replace_partitions(
                staged_df,
                lake.silver,
                max_file_rows=manifest["max_file_rows"],
                clustered=True,
            )
        for partition_dir in manifest["emptied"]:
            staged_df.drop(PROVINCE, FILE_NO).limit(0).write.parquet(
                partition_dir, "overwrite"
            )
        files.write_text(spark, manifest_path, "{}")
