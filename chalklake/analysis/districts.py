"""Inequality and spatial clustering across official districts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    median,
    min_by,
    struct,
    var_pop,
    when,
)

from chalklake.analysis.regions import above_national_share
from chalklake.execution import materialize
from chalklake.functions.labels import GOOD_PCT, RED, TOTAL, is_red
from chalklake.functions.numbers import percentage
from chalklake.operators.cleaning import standardize_text
from chalklake.operators.graph import normalize_edges, with_components
from chalklake.schema import DISTRICT, INDICATOR_CODE, PROVINCE, REGION_KEY


def district_performance_spread(
    performance: DataFrame, register: DataFrame
) -> DataFrame:
    """Return each province's best and worst official district by good share, their gap, and the median share."""
    good_pct = col(GOOD_PCT)
    official_districts = performance.join(
        standardize_text(register), list(REGION_KEY), "left_semi"
    )
    return official_districts.groupBy(PROVINCE).agg(
        count("*").alias("district_count"),
        min_by(DISTRICT, struct(-good_pct, DISTRICT)).alias("best_district"),
        F.max(good_pct).alias("best_pct"),
        min_by(DISTRICT, struct(good_pct, DISTRICT)).alias("worst_district"),
        F.min(good_pct).alias("worst_pct"),
        (F.max(good_pct) - F.min(good_pct)).alias("gap_points"),
        median(good_pct).alias("median_pct"),
    )


def red_district_clusters(
    performance: DataFrame, register: DataFrame, borders: DataFrame
) -> DataFrame:
    """Cluster adjacent official districts whose red share exceeds the national share.

    Each cluster is a connected component, which may span provinces or contain a single district.
    Its `belt_id` is its smallest `district_id`.
    """
    red_districts = (
        above_national_share(materialize(performance), RED)
        .join(standardize_text(register), list(REGION_KEY))
        .select("district_id", percentage(RED, TOTAL).alias("red_pct"))
    )
    red_borders = borders
    for id_col in ("district_id", "neighbor_id"):
        red_borders = red_borders.join(
            red_districts.select(col("district_id").alias(id_col)), id_col, "left_semi"
        )
    edges = red_borders.select("district_id", "neighbor_id")
    return with_components(red_districts, "district_id", edges, "belt_id", "belt_size")


def red_share_autocorrelation(
    silver: DataFrame, register: DataFrame, borders: DataFrame
) -> DataFrame:
    """Compute Moran's I of official districts' red shares per indicator, using shared borders for adjacency.

    A value near 1 means low-performing districts are clustered, which calls for regional intervention; near 0,
    they are scattered. The result is null if no reporting districts are adjacent, or if all have the same share.
    """
    shares = materialize(
        silver.filter(isnotnull(INDICATOR_CODE))
        .groupBy(*REGION_KEY, INDICATOR_CODE)
        .agg((count_if(is_red()) / count("*")).alias("share"))
        .join(standardize_text(register), list(REGION_KEY))
        .select(INDICATOR_CODE, "district_id", "share")
    )
    indicator_stats = shares.groupBy(INDICATOR_CODE).agg(
        count("*").alias("district_count"),
        avg("share").alias("mean"),
        when(F.max("share") > F.min("share"), var_pop("share")).alias("variance"),
    )
    adjacent_pairs = (
        normalize_edges(borders.select("district_id", "neighbor_id"))
        .join(shares.toDF(INDICATOR_CODE, "source", "here"), "source")
        .join(
            shares.toDF(INDICATOR_CODE, "target", "there"), [INDICATOR_CODE, "target"]
        )
    )
    moran_term = (
        (col("here") - col("mean")) * (col("there") - col("mean")) / col("variance")
    )
    return (
        indicator_stats.join(adjacent_pairs, INDICATOR_CODE, "left")
        .groupBy(INDICATOR_CODE, "district_count")
        .agg(count("here").alias("border_count"), avg(moran_term).alias("morans_i"))
    )
