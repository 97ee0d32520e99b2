"""Jobs that compare provinces and districts in the current release."""

from pyspark.sql import DataFrame, SparkSession

from chalklake.analysis import districts, intervals, matching, regions, scores
from chalklake.layers import gold
from chalklake.layers.lake import Lake
from chalklake.layers.silver import read_silver, store_silver
from chalklake.plans import inputs
from chalklake.schema import (
    CHANGE,
    DISTRICT,
    INDICATOR,
    INDICATOR_CODE,
    LABEL,
    SCHOOL_CODE,
    SCHOOL_STATUS,
    SCHOOL_TYPE,
    SCORE,
)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels per province and school type."""
    return gold.label_distribution(inputs.silver(spark, data_dir, SCHOOL_TYPE, LABEL))


def critical_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count red labels per district and indicator."""
    return gold.critical_issues(
        inputs.silver(spark, data_dir, DISTRICT, INDICATOR_CODE, INDICATOR, LABEL)
    )


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of indicators rated good in each district."""
    return gold.region_performance(inputs.silver(spark, data_dir, DISTRICT, LABEL))


def official_region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the good-label share per official district, including rows with a misspelled or missing region."""
    return matching.official_performance(
        inputs.bronze(spark, data_dir), inputs.register(spark, data_dir)
    )


def top_bottom_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten districts by good-label share."""
    return regions.top_bottom_regions(region_performance(spark, data_dir))


def red_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by their concentration of red labels, an early sign of inequality."""
    return regions.red_concentration(inputs.silver(spark, data_dir, LABEL))


def province_drilldown(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write Silver, then drill down into the province with the most red labels using only its partition."""
    lake = Lake.at(spark, root)
    silver_df = inputs.silver(spark, data_dir)
    store_silver(silver_df, lake, clustered=True)
    return regions.reddest_province_breakdown(
        read_silver(spark, lake, silver_df.schema)
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute label shares by region level and school type for dashboard filters."""
    return regions.dashboard_cube(
        inputs.silver(spark, data_dir, DISTRICT, SCHOOL_TYPE, LABEL)
    )


def priority_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's three most critical indicators with their national baselines."""
    return regions.priority_indicators(
        inputs.silver(spark, data_dir, DISTRICT, INDICATOR_CODE, LABEL)
    )


def public_private_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the red-label share of public and private schools per province and indicator."""
    return regions.public_private_gap(
        inputs.silver(spark, data_dir, SCHOOL_STATUS, INDICATOR_CODE, LABEL)
    )


def indicator_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up label counts from sub-indicators to dimensions for each province."""
    return regions.indicator_tree_rollup(
        inputs.silver(spark, data_dir, INDICATOR_CODE, LABEL)
    )


def early_warning_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find districts whose rate of red, declining indicators exceeds the national rate."""
    return regions.early_warning_districts(
        inputs.silver(spark, data_dir, DISTRICT, LABEL, CHANGE)
    )


def district_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between the best and worst official districts in each province."""
    return districts.district_performance_spread(
        region_performance(spark, data_dir), inputs.register(spark, data_dir)
    )


def red_district_belts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of adjacent districts whose red-label share exceeds the national share."""
    register_df = inputs.register(spark, data_dir)
    borders_df = inputs.district_borders(spark, data_dir)
    return districts.red_district_clusters(
        region_performance(spark, data_dir), register_df, borders_df
    )


def red_share_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spatial autocorrelation of district red-label shares for each indicator."""
    silver_df = inputs.silver(spark, data_dir, DISTRICT, INDICATOR_CODE, LABEL)
    return districts.red_share_autocorrelation(
        silver_df,
        inputs.register(spark, data_dir),
        inputs.district_borders(spark, data_dir),
    )


def performance_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for each province's good-label share by resampling schools."""
    return intervals.performance_intervals(
        inputs.silver(spark, data_dir, SCHOOL_CODE, LABEL)
    )


def score_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient of each indicator's scores, per province and nationwide."""
    return scores.score_gini(inputs.silver(spark, data_dir, INDICATOR_CODE, SCORE))


def inequality_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each indicator's score variance into between-province, between-district and within-district terms."""
    return scores.variance_decomposition(
        inputs.silver(spark, data_dir, DISTRICT, INDICATOR_CODE, SCORE)
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles for each indicator, per province and nationwide."""
    return scores.score_quantiles(inputs.silver(spark, data_dir, INDICATOR_CODE, SCORE))
