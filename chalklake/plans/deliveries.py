"""Jobs that ingest and validate delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from chalklake.layers import deliveries
from chalklake.layers.lake import Lake
from chalklake.layers.silver import read_silver
from chalklake.schema import FACT_COLUMNS
from chalklake.sources.tables import read_table


def raw_csv_landing(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the files unchanged to the landing zone, and return each stored file's size and checksum."""
    lake = Lake.at(spark, root)
    deliveries.land_files(read_table(spark, data_dir, "csv_drops"), lake)
    return deliveries.landed_files(spark, lake)


def csv_drops_to_silver(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load files with differing schemas into the Silver table, rejecting those without the province column."""
    lake = Lake.at(spark, root)
    deliveries.load_silver(read_table(spark, data_dir, "csv_drops"), lake)
    return read_silver(spark, lake).select(*FACT_COLUMNS)


def csv_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records of all files by column name."""
    return deliveries.union_by_name(read_table(spark, data_dir, "csv_drops"))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each file to reveal schema drift between deliveries."""
    return deliveries.infer_types(read_table(spark, data_dir, "csv_drops"))


def csv_drop_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file for required columns, inconsistent field counts and duplicate delivery."""
    return deliveries.validate_files(read_table(spark, data_dir, "csv_drops"))
