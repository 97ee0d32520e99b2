"""Streaming jobs that process all available input and return the table they maintain.

When rerun with the same `root`, each job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from chalklake.layers.bronze import ORIGIN, read_streamed_bronze
from chalklake.layers.gold import REGION_PERFORMANCE, read_gold, read_mart, union_marts
from chalklake.layers.incremental import arrival_months
from chalklake.layers.lake import Lake
from chalklake.layers.silver import read_silver
from chalklake.plans import inputs
from chalklake.schema import BRONZE_COLUMNS
from chalklake.sources.database import Database
from chalklake.sources.tables import read_table, stream_table
from chalklake.streaming import layers, revisions
from chalklake.streaming.live import LiveLake
from chalklake.streaming.runner import run_available_now


def stream_workbooks_to_bronze(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest each incoming workbook into Bronze exactly once."""
    lake = Lake.at(spark, root)
    run_available_now(
        spark, layers.bronze_writer(stream_table(spark, data_dir, "workbooks"), lake)
    )
    return read_streamed_bronze(spark, lake).select(*ORIGIN, *BRONZE_COLUMNS)


def stream_bronze_to_silver(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean incoming Bronze rows and write them to Silver, dropping exact duplicates across micro-batches."""
    lake = Lake.at(spark, root)
    bronze_stream = stream_table(spark, data_dir, "bronze_capaian")
    run_available_now(spark, layers.silver_writer(bronze_stream, lake))
    return read_silver(spark, lake, bronze_stream.schema)


def live_lake_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load Silver, stream workbooks and merge revisions month by month, and return the union of the updated marts."""
    live_lake = LiveLake(spark, Lake.at(spark, root), Database.from_session(spark))
    live_lake.open(inputs.silver(spark, data_dir), clustered=True)
    workbook_stream = stream_table(spark, data_dir, "workbooks")
    revisions_df = inputs.revisions(spark, data_dir)
    for month, month_filter in arrival_months(
        read_table(spark, data_dir, "workbooks"), revisions_df
    ).items():
        live_lake.advance(
            workbook_stream.filter(month_filter),
            revisions_df.filter(month_filter),
            feed=month,
        )
    return union_marts(read_gold(spark, live_lake.lake))


def stream_region_performance(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally update the region performance mart from incoming Silver rows."""
    lake = Lake.at(spark, root)
    run_available_now(
        spark,
        layers.mart_writer(
            stream_table(spark, data_dir, "silver_prior"), REGION_PERFORMANCE, lake
        ),
    )
    return read_mart(spark, REGION_PERFORMANCE, lake)


def stream_current_labels(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain the current label of each revised fact, handling late and duplicate revisions."""
    lake = Lake.at(spark, root)
    run_available_now(
        spark,
        revisions.current_labels_writer(
            stream_table(spark, data_dir, "capaian_revisions"), lake
        ),
    )
    return revisions.read_current_labels(spark, lake)


def stream_daily_revisions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count incoming revisions per province and day, including red, withdrawn and late counts."""
    lake = Lake.at(spark, root)
    run_available_now(
        spark,
        revisions.daily_revisions_writer(
            stream_table(spark, data_dir, "capaian_revisions"), lake
        ),
    )
    return revisions.read_daily_revisions(spark, lake)


def stream_downgrade_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Emit an alert whenever a revision downgrades a fact's published label from good to red."""
    lake = Lake.at(spark, root)
    revision_stream = stream_table(spark, data_dir, "capaian_revisions")
    run_available_now(
        spark,
        revisions.downgrade_alerts_writer(
            revision_stream, inputs.silver_with_duplicates(spark, data_dir), lake
        ),
    )
    return revisions.read_downgrade_alerts(spark, lake)
