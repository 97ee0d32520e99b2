"""Score distribution and inequality statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    percentile_approx,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from chalklake.execution import materialize
from chalklake.functions.numbers import SCORE_DECIMAL_TYPE, score, snap_to_zero
from chalklake.layers.silver import scored_rows
from chalklake.operators.ranking import cumulative_counts
from chalklake.schema import FACT_KEY, INDICATOR_CODE, PROVINCE, REGION_KEY, SCORE

_PROVINCE_AND_NATION = [[INDICATOR_CODE, PROVINCE], [INDICATOR_CODE]]


def score_outliers(silver_df: DataFrame) -> DataFrame:
    """Return rows whose score is more than 1.5 * IQR below Q1 or above Q3 for their indicator.

    Quartiles are exact, and the bounds are checked in decimal arithmetic. Both steps operate on
    distinct raw score strings, and only the outliers are joined back to the rows.
    """
    scores_df = materialize(
        scored_rows(silver_df).select(*REGION_KEY, *FACT_KEY, SCORE)
    )
    counts_df = materialize(
        scores_df.groupBy(INDICATOR_CODE, SCORE)
        .count()
        .withColumn("value", score(data_type=SCORE_DECIMAL_TYPE))
    )
    histogram_df = counts_df.groupBy(INDICATOR_CODE, "value").agg(
        F.sum("count").alias("frequency")
    )
    q1 = col("q1")
    q3 = col("q3")
    value = col("value")

    def quartile(n: int) -> Column:
        return F.min(
            when(4 * (col("below") + col("frequency")) >= n * col("population"), value)
        )

    quartiles_df = (
        cumulative_counts(histogram_df, [INDICATOR_CODE], "value")
        .groupBy(INDICATOR_CODE)
        .agg(quartile(1).alias("q1"), quartile(3).alias("q3"))
    )
    outliers_df = (
        counts_df.join(quartiles_df, INDICATOR_CODE)
        .filter(2 * greatest(q1 - value, value - q3) > 3 * (q3 - q1))
        .select(
            INDICATOR_CODE,
            SCORE,
            score().alias("nilai"),
            q1.cast("double"),
            q3.cast("double"),
            when(value < q1, "low").otherwise("high").alias("side"),
        )
    )
    return scores_df.join(materialize(outliers_df), [INDICATOR_CODE, SCORE]).select(
        *REGION_KEY, *FACT_KEY, "nilai", "q1", "q3", "side"
    )


def _merge_sorted_groups(
    groups_df: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Merge the partial aggregates (`size`, `total`, `gaps`) of groups with non-overlapping score ranges.

    `gaps` is the sum of absolute differences over all unordered pairs. Across groups, each score is
    added once per lower score and subtracted once per higher score.
    """
    running_window = Window.partitionBy(*group_cols).orderBy(order_col)
    size = col("size")
    below_minus_above = (
        2 * F.sum(size).over(running_window)
        - size
        - F.sum(size).over(Window.partitionBy(*group_cols))
    )
    return (
        groups_df.withColumn("gaps", col("gaps") + col("total") * below_minus_above)
        .groupBy(*group_cols)
        .agg(*(F.sum(name).alias(name) for name in ("size", "total", "gaps")))
    )


def score_gini(silver_df: DataFrame) -> DataFrame:
    """Compute the Gini coefficient of each indicator's scores, per province and nationally (null province).

    The result is exact but needs no self-join or full sort of a group: scores are counted by value,
    merged into integer buckets, and then each group's 101 buckets are merged.
    """
    group_cols = [INDICATOR_CODE, PROVINCE]
    size = col("size")
    total = col("total")
    histogram_df = (
        scored_rows(silver_df)
        .groupingSets(
            [[*level, "nilai"] for level in _PROVINCE_AND_NATION], *group_cols, "nilai"
        )
        .agg(count("*").alias("size"))
        .withColumns(
            {"total": col("nilai") * size, "gaps": lit(0.0), "band": floor("nilai")}
        )
    )
    buckets_df = _merge_sorted_groups(histogram_df, [*group_cols, "band"], "nilai")
    return _merge_sorted_groups(buckets_df, group_cols, "band").select(
        *group_cols,
        size.alias("score_count"),
        (total / size).alias("mean_score"),
        zeroifnull(try_divide("gaps", size * total)).alias("gini"),
    )


def _pool_variance(
    groups_df: DataFrame, group_cols: list[str], between_col: str, *sum_cols: str
) -> DataFrame:
    """Pool each group's `size` and `mean`, adding the between-group sum of squares as `between_col`."""
    size, mean = col("size"), col("mean")
    pooled_mean = F.sum(size * mean) / F.sum(size)
    return groups_df.groupBy(*group_cols).agg(
        F.sum(size).alias("size"),
        pooled_mean.alias("mean"),
        (F.sum(size * mean * mean) - F.sum(size * mean) * pooled_mean).alias(
            between_col
        ),
        *(F.sum(name).alias(name) for name in sum_cols),
    )


def variance_decomposition(silver_df: DataFrame) -> DataFrame:
    """Decompose each indicator's score variance into between-province, between-district and within-district components.

    Sums of squares are rolled up level by level, which avoids joining means back to the rows.
    """
    components = ("between_provinces", "between_districts", "within_districts")
    # Centre scores on the scale midpoint to keep the squares small and limit cancellation error.
    centred_score = col("nilai") - 50
    districts_df = (
        scored_rows(silver_df)
        .groupBy(INDICATOR_CODE, *REGION_KEY)
        .agg(
            count("*").alias("size"),
            avg(centred_score).alias("mean"),
            (var_pop(centred_score) * count("*")).alias("within_districts"),
        )
    )
    provinces_df = _pool_variance(
        districts_df, [INDICATOR_CODE, PROVINCE], *components[1:]
    )
    return _pool_variance(provinces_df, [INDICATOR_CODE], *components).select(
        INDICATOR_CODE,
        col("size").alias("score_count"),
        snap_to_zero(sum(map(col, components)) / col("size")).alias("total_variance"),
        *(
            snap_to_zero(col(component) / col("size")).alias(component)
            for component in components
        ),
    )


def score_quantiles(silver_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate p10, p50 and p90 scores for each indicator, per province and nationally (null province).

    Uses mergeable sketches. Each result is an observed score with a relative rank error of at most 1 / `accuracy`.
    """
    quantiles = percentile_approx("nilai", [0.1, 0.5, 0.9], accuracy)
    return (
        scored_rows(silver_df)
        .groupingSets(_PROVINCE_AND_NATION, INDICATOR_CODE, PROVINCE)
        .agg(
            count("*").alias("score_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p10", "p50", "p90"])
            ),
        )
    )
