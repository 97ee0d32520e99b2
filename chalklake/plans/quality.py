"""Data quality jobs for the new release."""

from pyspark.sql import DataFrame, SparkSession

from chalklake.analysis import matching, quality, scores
from chalklake.layers.bronze import quarantine
from chalklake.layers.lake import Lake
from chalklake.plans import inputs
from chalklake.schema import DISTRICT, FACT_KEY, INDICATOR, INDICATOR_CODE, SCORE


def validity_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of distinct Bronze rows that pass validation for Silver."""
    return quality.validity_rate(inputs.bronze(spark, data_dir))


def bronze_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine and return every Bronze row excluded from Silver, with its rejection reason."""
    rejected = quality.dropped_rows(inputs.bronze(spark, data_dir))
    path = Lake.at(spark, root).quarantine("bronze_rows")
    quarantine(rejected, path, "sets of repeated or placeless Bronze rows")
    return spark.read.schema(rejected.schema).parquet(path)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, cardinality and value lengths of every Bronze column before cleaning."""
    return quality.column_profile(inputs.bronze(spark, data_dir))


def duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates that differ only in case or padding distort each district's result."""
    return quality.duplicate_inflation(inputs.bronze(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schools that report conflicting labels for the same indicator."""
    return quality.label_conflicts(inputs.bronze(spark, data_dir))


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels that reach Silver, and those the marts miss because of extra whitespace."""
    return quality.label_vocabulary(inputs.bronze(spark, data_dir))


def indicator_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the required indicators that are missing or unlabelled for each school."""
    return quality.coverage_gaps(
        inputs.silver_with_duplicates(spark, data_dir),
        inputs.indicator_catalog(spark, data_dir),
    )


def district_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reported district names, including misspellings, to the official register."""
    return matching.match_district_names(
        inputs.silver(spark, data_dir, DISTRICT), inputs.register(spark, data_dir)
    )


def province_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each reported location to its official province, even if its rows give a title, a code or no province."""
    return matching.match_province_names(
        inputs.bronze(spark, data_dir), inputs.register(spark, data_dir)
    )


def indicator_code_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reported indicator codes and headings, including malformed and reworded ones, to the catalog."""
    silver = inputs.silver(spark, data_dir, INDICATOR_CODE, INDICATOR)
    return matching.match_indicators(silver, inputs.indicator_catalog(spark, data_dir))


def score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scores that are outliers in their indicator's national distribution."""
    return scores.score_outliers(
        inputs.silver(spark, data_dir, DISTRICT, *FACT_KEY, SCORE)
    )
