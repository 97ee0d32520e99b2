"""Ranking, counting and sampling schools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sha2,
    xxhash64,
)

from chalklake.analysis.regions import REGION_LEVELS, region_level
from chalklake.execution import materialize
from chalklake.functions.labels import GOOD_PCT
from chalklake.layers.gold import region_performance
from chalklake.layers.silver import coded_rows
from chalklake.operators.cleaning import filter_labels
from chalklake.operators.joins import join_null_safe
from chalklake.operators.ranking import rank_by_percentage, top_k_per_group
from chalklake.schema import (
    INDICATOR_CODE,
    PROVINCE,
    REGION_KEY,
    SCHOOL_CODE,
    SCHOOL_NAME,
    SCHOOL_TYPE,
    UNKNOWN,
)


def school_scorecard(silver_df: DataFrame) -> DataFrame:
    """Rank named schools by percentage of good labels, within their district and nationally. Ties share a rank."""
    named_schools_df = silver_df.filter(col(SCHOOL_NAME) != UNKNOWN)
    schools_df = materialize(
        region_performance(named_schools_df, by=(*REGION_KEY, SCHOOL_NAME))
    )
    ranked_df = rank_by_percentage(
        schools_df, GOOD_PCT, district_rank=REGION_KEY, national_rank=()
    )
    return ranked_df.select(*schools_df.columns, "district_rank", "national_rank")


def affected_schools(silver_df: DataFrame, precision: int = 14) -> DataFrame:
    """Count red rows and estimate their distinct schools per indicator, at district, province and national level.

    District-level HyperLogLog sketches with 2 ** `precision` registers are merged to roll up
    without double-counting schools. The default precision gives a standard error under 1%.
    """
    # Hash the school code first, because HLL sketches ignore empty strings.
    sketches_df = (
        filter_labels(coded_rows(silver_df))
        .groupBy(*REGION_KEY, INDICATOR_CODE)
        .agg(
            count("*").alias("red_rows"),
            hll_sketch_agg(xxhash64(SCHOOL_CODE), precision).alias("schools"),
        )
    )
    grouped = sketches_df.groupingSets(
        [[*region, INDICATOR_CODE] for region in REGION_LEVELS],
        *REGION_KEY,
        INDICATOR_CODE,
    )
    estimates_df = grouped.agg(
        region_level(),
        F.sum("red_rows").alias("red_rows"),
        hll_sketch_estimate(hll_union_agg("schools")).alias("school_estimate"),
    )
    return estimates_df.select(
        "region_level", *REGION_KEY, INDICATOR_CODE, "red_rows", "school_estimate"
    )


def audit_sample(
    silver_df: DataFrame, sample_size: int = 5, seed: str = "audit"
) -> DataFrame:
    """Return a stratified sample of up to `sample_size` schools per province and school type.

    `weight` is the number of schools each sampled school represents. Schools are selected by the
    SHA-256 hash of `seed` and the school code, so the sample is reproducible.
    """
    strata_cols = [PROVINCE, SCHOOL_TYPE]
    schools_df = (
        silver_df.filter(col(SCHOOL_CODE).isNotNull())
        .select(*strata_cols, SCHOOL_CODE)
        .distinct()
    )
    sample_df = top_k_per_group(
        schools_df,
        strata_cols,
        [sha2(concat(lit(f"{seed}|"), SCHOOL_CODE), 256)],
        sample_size,
        "draw",
    )
    sizes_df = schools_df.groupBy(*strata_cols).agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(sample_size))
    return join_null_safe(sample_df, sizes_df, strata_cols).select(
        *strata_cols, SCHOOL_CODE, "stratum_size", weight.alias("weight")
    )
