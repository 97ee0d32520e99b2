"""Ranking, cumulative counts and top-k selection that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    explode,
    floor,
    lit,
    row_number,
    when,
    zeroifnull,
)

from chalklake.execution import materialize
from chalklake.operators.joins import join_null_safe


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    into: str,
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in column `into`.

    For `k` up to 1,000, Spark keeps only `k` rows per group in each task before it shuffles.
    """
    ranked = df.withColumn(
        into, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(col(into) <= k)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by `version_cols`. Null versions count as the oldest."""
    return top_k_per_group(
        df, keys, [desc_nulls_last(name) for name in version_cols], 1, "recency"
    ).drop("recency")


def cumulative_counts(
    histogram: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add `below` and `population` to a histogram of scores or percentages.

    The histogram has a `frequency` per group and distinct `value_col` value from 0 to 100. `below` sums
    the frequencies of the group's smaller values, and `population` is the group total. Values are bucketed
    by integer part and summed per bucket, so only a group's 101 bucket totals are combined in one task.
    """

    def sum_preceding(order_by: str, *partition_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum("frequency").over(window))

    bucketed = histogram.withColumn("band", floor(value_col).cast("int"))
    bucket_totals = (
        bucketed.groupBy(*group_by, "band")
        .agg(F.sum("frequency").alias("frequency"))
        .select(
            *group_by,
            "band",
            sum_preceding("band", *group_by).alias("below"),
            F.sum("frequency").over(Window.partitionBy(*group_by)).alias("population"),
        )
    )
    return (
        join_null_safe(bucketed, bucket_totals, [*group_by, "band"])
        .withColumn("below", col("below") + sum_preceding(value_col, *group_by, "band"))
        .drop("band")
    )


def rank_by_percentage(
    df: DataFrame, value_col: str, **rankings: Sequence[str]
) -> DataFrame:
    """Rank rows by a percentage column, descending. Ties share a rank and leave gaps, as in SQL `RANK`.

    Each keyword argument maps an output rank column to its grouping columns. Ranks are computed
    per distinct value and joined back, so neither a large group nor a large tie overloads one task.
    `df` is scanned twice, so materialize it first.
    """
    keys = list(
        dict.fromkeys(name for group_by in rankings.values() for name in group_by)
    )
    exploded = df.select(
        value_col, *keys, explode(lit(list(rankings))).alias("ranking")
    )
    for key in keys:
        rankings_with_key = [
            ranking for ranking, group_by in rankings.items() if key in group_by
        ]
        exploded = exploded.withColumn(
            key, when(col("ranking").isin(rankings_with_key), col(key))
        )

    histogram = exploded.groupBy("ranking", *keys, value_col).agg(
        count("*").alias("frequency")
    )
    counts = cumulative_counts(histogram, ["ranking", *keys], value_col)
    ranks = materialize(
        counts.withColumn(
            "rank", col("population") - col("below") - col("frequency") + 1
        )
    )

    for ranking, group_by in rankings.items():
        lookup = ranks.filter(col("ranking") == ranking).select(
            *group_by, value_col, col("rank").alias(ranking)
        )
        df = join_null_safe(df, lookup, [*group_by, value_col])
    return df
