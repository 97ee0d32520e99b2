"""Jobs that rank, sample and model schools in the current release."""

from pyspark.sql import DataFrame, SparkSession

from chalklake.analysis import indicators, schools
from chalklake.models import adjustment, imputation, profiles
from chalklake.plans import inputs
from chalklake.schema import DISTRICT, FACT_KEY, LABEL, SCHOOL_NAME, SCORE


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.school_profiles(inputs.silver(spark, data_dir, *FACT_KEY, SCORE))


def school_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank schools by good-label share within their district and nationwide."""
    return schools.school_scorecard(
        inputs.silver(spark, data_dir, DISTRICT, SCHOOL_NAME, LABEL)
    )


def approx_affected_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of schools rated red on each indicator at district, province and national level."""
    return schools.affected_schools(
        inputs.silver(spark, data_dir, DISTRICT, *FACT_KEY, LABEL)
    )


def school_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible weighted sample of schools for field audits, stratified by province and type."""
    return schools.audit_sample(inputs.silver_with_duplicates(spark, data_dir))


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between indicator scores across schools."""
    return indicators.indicator_correlations(
        inputs.silver(spark, data_dir, *FACT_KEY, SCORE)
    )


def frequent_red_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of indicators rated red in the same school."""
    return indicators.frequent_red_sets(inputs.silver_with_duplicates(spark, data_dir))


def adjusted_school_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust school scores for the difficulty of each school's indicators."""
    return adjustment.adjusted_scores(inputs.silver(spark, data_dir, *FACT_KEY, SCORE))


def similar_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each school's five nearest neighbours by score profile, for benchmarking."""
    return profiles.similar_schools(_load_profiles(spark, data_dir))


def school_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster schools into six segments by their strengths and weaknesses, to target support."""
    return profiles.school_segments(_load_profiles(spark, data_dir))


def composite_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a composite quality index per school, learned from the five dimension scores."""
    return profiles.quality_index(_load_profiles(spark, data_dir))


def missing_score_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing scores from each school's observed scores and those of other schools."""
    return imputation.impute_scores(inputs.silver(spark, data_dir, *FACT_KEY, SCORE))


def missing_label_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing labels from each indicator's score-to-label mapping."""
    return imputation.infer_labels(
        inputs.silver(spark, data_dir, *FACT_KEY, SCORE, LABEL)
    )
