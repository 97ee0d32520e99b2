"""Compare label shares across provinces and districts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    lit,
    rank,
    regexp_count,
    sequence,
    split,
    struct,
    when,
)

from chalklake.execution import materialize
from chalklake.functions.labels import (
    GOOD_PCT,
    RED,
    TOTAL,
    is_red,
    label_counts,
    summed_label_counts,
)
from chalklake.functions.numbers import (
    FALLING,
    parse_direction,
    percentage,
    share_exceeds,
)
from chalklake.functions.text import fold
from chalklake.layers.gold import ISSUE_COUNT, region_performance, with_good_share
from chalklake.operators.columns import add_percentage
from chalklake.operators.ranking import top_k_per_group
from chalklake.schema import (
    DISTRICT,
    INDICATOR_CODE,
    PROVINCE,
    REGION_KEY,
    SCHOOL_STATUS,
    SCHOOL_TYPE,
)

# Status values for public and private schools.
PUBLIC, PRIVATE = "negeri", "swasta"

# Grouping columns for the district, province and national levels.
REGION_LEVELS = (REGION_KEY, (PROVINCE,), ())


def region_level() -> Column:
    """Return the row's region level name, for use in an aggregation over `REGION_LEVELS`."""
    level = when(grouping(PROVINCE) == 1, "nation").when(
        grouping(DISTRICT) == 1, "province"
    )
    return level.otherwise("district").alias("region_level")


def above_national_share(regions: DataFrame, count_col: str) -> DataFrame:
    """Keep regions whose `count_col` share of rows is strictly above the national share, added as `national_pct`."""
    national_totals = regions.agg(
        struct(F.sum(count_col).alias("part"), F.sum(TOTAL).alias("total"))
    ).scalar()
    national_cols = (col("nation.part"), col("nation.total"))
    return (
        regions.withColumn("nation", national_totals)
        .filter(share_exceeds(col(count_col), col(TOTAL), *national_cols))
        .withColumn("national_pct", percentage(*national_cols))
        .drop("nation")
    )


def top_bottom_regions(performance: DataFrame, k: int = 10) -> DataFrame:
    """Return the top and bottom `k` regions in the performance mart. Ties are broken by name, ascending."""
    sides = performance.withColumn("side", explode(lit(["top", "bottom"])))
    sort_key = when(col("side") == "top", -col(GOOD_PCT)).otherwise(col(GOOD_PCT))
    return top_k_per_group(sides, ["side"], [sort_key, *REGION_KEY], k, "place").select(
        "side", "place", *REGION_KEY, TOTAL, GOOD_PCT
    )


def red_concentration(silver: DataFrame) -> DataFrame:
    """Rank provinces by their share of red rows. Equal shares get the same rank."""
    counts = silver.groupBy(PROVINCE).agg(
        count("*").alias(TOTAL), count_if(is_red()).alias(RED)
    )
    shares = add_percentage(counts, RED, TOTAL, "persentase_buruk")
    return shares.withColumn(
        "red_rank", rank().over(Window.orderBy(desc("persentase_buruk")))
    )


def reddest_province_breakdown(silver: DataFrame) -> DataFrame:
    """Return performance by district and school type for the province with the most red rows.

    The province is collected first and applied as a literal filter, so partition pruning limits the
    breakdown to that province when Silver is read from storage.
    """
    red_counts = silver.groupBy(PROVINCE).agg(count_if(is_red()).alias(RED))
    top_province = [
        row[PROVINCE] for row in red_counts.orderBy(desc(RED), PROVINCE).take(1)
    ]
    return region_performance(
        silver.filter(col(PROVINCE).isin(top_province)), by=(*REGION_KEY, SCHOOL_TYPE)
    )


def dashboard_cube(silver: DataFrame) -> DataFrame:
    """Aggregate performance at national, province and district level, per school type and across all types."""
    # Pre-aggregate Silver to the finest grain, because the grouping sets expand every input row into six.
    base_counts = silver.groupBy(*REGION_KEY, SCHOOL_TYPE).agg(*label_counts())
    grouping_sets = [
        [*region_cols, *type_cols]
        for region_cols in REGION_LEVELS
        for type_cols in ([], [SCHOOL_TYPE])
    ]
    cube = base_counts.groupingSets(grouping_sets, *REGION_KEY, SCHOOL_TYPE).agg(
        region_level(),
        (grouping(SCHOOL_TYPE) == 1).alias("all_types"),
        *summed_label_counts(),
    )
    return with_good_share(
        cube.select("region_level", "all_types", *base_counts.columns)
    )


def indicator_tree_rollup(silver: DataFrame) -> DataFrame:
    """Roll up performance per province through the indicator hierarchy: 'A.2.1' also counts under 'A.2' and 'A'."""
    well_formed = silver.filter(col(INDICATOR_CODE).rlike(r"\A[A-Z](?:\.[0-9]++)*+\z"))
    return (
        well_formed.groupBy(PROVINCE, INDICATOR_CODE)
        .agg(*label_counts())
        .withColumn(
            "node_depth",
            explode(sequence(lit(0), regexp_count(INDICATOR_CODE, lit(r"\.")))),
        )
        .withColumn(
            "node",
            array_join(
                F.slice(split(INDICATOR_CODE, r"\."), 1, col("node_depth") + 1), "."
            ),
        )
        .groupBy(PROVINCE, "node", "node_depth")
        .agg(*summed_label_counts())
        .transform(with_good_share)
    )


def priority_indicators(silver: DataFrame, k: int = 3) -> DataFrame:
    """Return each district's top `k` indicators by red row count, with their district and national red shares."""
    counts = materialize(
        silver.filter(col(INDICATOR_CODE).isNotNull())
        .groupBy(*REGION_KEY, INDICATOR_CODE)
        .agg(count("*").alias(TOTAL), count_if(is_red()).alias(ISSUE_COUNT))
    )
    national_share = percentage(F.sum(ISSUE_COUNT), F.sum(TOTAL))
    national_stats = counts.groupBy(INDICATOR_CODE).agg(
        national_share.alias("national_red_pct")
    )
    top_issues = top_k_per_group(
        counts.filter(col(ISSUE_COUNT) > 0),
        REGION_KEY,
        [desc(ISSUE_COUNT), INDICATOR_CODE],
        k,
        "priority",
    )
    return top_issues.join(national_stats, INDICATOR_CODE).select(
        *REGION_KEY,
        "priority",
        INDICATOR_CODE,
        ISSUE_COUNT,
        percentage(ISSUE_COUNT, TOTAL).alias("district_red_pct"),
        "national_red_pct",
    )


def public_private_gap(silver: DataFrame) -> DataFrame:
    """Return the red shares of public and private schools, and their gap, per province and indicator."""
    is_public = fold(SCHOOL_STATUS) == PUBLIC
    return (
        silver.filter(
            col(INDICATOR_CODE).isNotNull() & fold(SCHOOL_STATUS).isin(PUBLIC, PRIVATE)
        )
        .groupBy(PROVINCE, INDICATOR_CODE)
        .agg(
            count_if(is_public).alias("public_rows"),
            count_if(~is_public).alias("private_rows"),
            percentage(count_if(is_public & is_red()), count_if(is_public)).alias(
                "public_red_pct"
            ),
            percentage(count_if(~is_public & is_red()), count_if(~is_public)).alias(
                "private_red_pct"
            ),
        )
        .withColumn("gap_points", col("public_red_pct") - col("private_red_pct"))
    )


def early_warning_districts(silver: DataFrame) -> DataFrame:
    """Find districts whose share of rows that are both red and falling exceeds the national share."""
    counts = silver.groupBy(*REGION_KEY).agg(
        count("*").alias(TOTAL),
        count_if(is_red() & (parse_direction() == FALLING)).alias("warning_rows"),
    )
    shares = materialize(add_percentage(counts, "warning_rows", TOTAL, "warning_pct"))
    return above_national_share(shares, "warning_rows")
