"""Indicator correlations and frequent itemsets across schools."""

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, nullifzero, size, sqrt, when

from chalklake.execution import materialize, register_pickle_by_value
from chalklake.functions.labels import is_red
from chalklake.functions.numbers import (
    ZERO_VARIANCE_TOLERANCE,
    clamp,
    percentage,
    snap_to_zero,
)
from chalklake.functions.text import join_sorted
from chalklake.layers.silver import mean_scores
from chalklake.operators.itemsets import mine_frequent_itemsets
from chalklake.operators.matrices import Cooccurrences, partial_item_statistics
from chalklake.schema import FACT_KEY, INDICATOR_CODE, SCHOOL_CODE

register_pickle_by_value(__name__)

_MOMENTS = ("schools", "mean_a", "mean_b", "squares_a", "squares_b", "products")


def _pairwise_moments(meetings: Cooccurrences) -> dict[str, np.ndarray]:
    """Compute means and centred sums for each indicator pair, over the schools that report both."""
    counts = meetings.total(np.ones(len(meetings.pair)))
    mean_a = meetings.total(meetings.value_a) / counts
    mean_b = meetings.total(meetings.value_b) / counts
    x = meetings.value_a - mean_a[meetings.pair]
    y = meetings.value_b - mean_b[meetings.pair]
    return dict(
        zip(
            _MOMENTS,
            [counts, mean_a, mean_b, *map(meetings.total, (x * x, y * y, x * y))],
        )
    )


def indicator_correlations(silver: DataFrame, min_schools: int = 3) -> DataFrame:
    """Compute the Pearson correlation of school mean scores for indicator pairs with at least `min_schools` schools.

    The correlation is null if either indicator is constant. Pairwise moments are computed per batch of
    schools, then merged using the parallel algorithm of Chan, Golub and LeVeque.
    """
    scores = materialize(mean_scores(silver))
    # Filter out indicators with too few schools early: they cannot appear in the result and would only add pairs.
    eligible_indicators = materialize(
        scores.groupBy(INDICATOR_CODE).count().filter(col("count") >= min_schools)
    )
    entries = scores.join(eligible_indicators, INDICATOR_CODE, "left_semi").select(
        *scores.columns
    )
    moments = partial_item_statistics(entries, _pairwise_moments, _MOMENTS).filter(
        col("item_a") != col("item_b")
    )

    pair_window = Window.partitionBy("item_a", "item_b")
    count = col("schools")

    def mean_delta(mean_col: str) -> Column:
        return col(mean_col) - F.sum(count * col(mean_col)).over(pair_window) / F.sum(
            count
        ).over(pair_window)

    def covariance(
        centred_sum_col: str, left_delta_col: str, right_delta_col: str
    ) -> Column:
        return F.sum(
            col(centred_sum_col) + count * col(left_delta_col) * col(right_delta_col)
        ) / F.sum(count)

    var_a = covariance("squares_a", "shift_a", "shift_a")
    var_b = covariance("squares_b", "shift_b", "shift_b")
    has_variance = least(var_a, var_b) > ZERO_VARIANCE_TOLERANCE
    correlation = clamp(
        covariance("products", "shift_a", "shift_b") / sqrt(nullifzero(var_a * var_b)),
        -1,
        1,
    )
    return (
        moments.withColumns(
            {"shift_a": mean_delta("mean_a"), "shift_b": mean_delta("mean_b")}
        )
        .groupBy(col("item_a").alias("kode_a"), col("item_b").alias("kode_b"))
        .agg(
            F.sum(count).cast("bigint").alias("school_count"),
            when(has_variance, snap_to_zero(correlation)).alias("correlation"),
        )
        .filter(col("school_count") >= min_schools)
    )


def frequent_red_sets(
    silver: DataFrame, min_support: Fraction = Fraction(5, 100)
) -> DataFrame:
    """Find sets of two or more indicators that are all red in at least `min_support` of all schools."""
    facts = materialize(
        silver.filter(col(SCHOOL_CODE).isNotNull())
        .withColumn(INDICATOR_CODE, when(is_red(), col(INDICATOR_CODE)))
        .select(*FACT_KEY)
        .distinct()
    )
    school_count = facts.select(SCHOOL_CODE).distinct().count()
    itemsets = mine_frequent_itemsets(facts, math.ceil(school_count * min_support))
    return itemsets.filter(size("items") > 1).select(
        join_sorted("items").alias("kode_list"),
        size("items").alias("set_size"),
        col("freq").alias("school_count"),
        percentage("freq", lit(school_count)).alias("support_pct"),
    )
