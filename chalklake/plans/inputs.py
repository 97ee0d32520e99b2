"""Readers for the release data and reference tables used by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from chalklake.layers.silver import build_silver, clean_rows
from chalklake.sources.tables import read_table


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the new release's raw data in long format."""
    return read_table(spark, data_dir, "bronze_capaian")


def silver(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Build Silver for the new release with the province and `columns`, or all columns if none are given."""
    return build_silver(bronze(spark, data_dir), columns)


def silver_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new release cleaned but not deduplicated, for jobs that are unaffected by duplicates.

    This avoids the only full-row shuffle and allows column pruning in the scan.
    """
    return clean_rows(bronze(spark, data_dir))


def prior_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the previous release's Silver table as is."""
    return read_table(spark, data_dir, "silver_prior")


def revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corrections to the new release."""
    return read_table(spark, data_dir, "capaian_revisions")


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the official district register."""
    return read_table(spark, data_dir, "district_register")


def district_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the adjacency table of official districts."""
    return read_table(spark, data_dir, "district_borders")


def indicator_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the official indicator catalog for the new release."""
    return read_table(spark, data_dir, "indicator_catalog")
