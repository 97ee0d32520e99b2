"""Confidence intervals for each province's good share, using a school-level cluster bootstrap."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from chalklake.execution import materialize, register_pickle_by_value
from chalklake.functions.labels import GOOD_PCT, is_good
from chalklake.functions.numbers import clamp, percentage
from chalklake.schema import PROVINCE, SCHOOL_CODE

register_pickle_by_value(__name__)

# Critical z-score for a two-sided 95% confidence interval.
_NORMAL_LIMIT = 1.96


def performance_intervals(
    silver: DataFrame, replicates: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute a deterministic 95% confidence interval for each province's good share.

    Uses a Poisson bootstrap over schools. Schools with the same total and good row counts are
    interchangeable, so each such group needs one draw per replicate, and the cost of resampling does
    not grow with the number of schools.

    The resampled value is each school's residual: its good rows minus those expected at the province's
    share. The row total stays fixed. The bounds are the share plus or minus 1.96 bootstrap standard
    errors, so they are not sensitive to whether a single very large school is sampled.
    """
    schools = col("schools").cast("double")
    good = col("good").cast("double")
    rows = col("rows").cast("double")
    school_groups = materialize(
        silver.where(col(SCHOOL_CODE).isNotNull())
        .groupBy(PROVINCE, SCHOOL_CODE)
        .agg(count_if(is_good()).alias("good"), count("*").alias("rows"))
        .groupBy(PROVINCE, "good", "rows")
        .agg(count("*").alias("schools"))
    )

    resampled = (
        school_groups.withColumn(
            "seed", shiftrightunsigned(xxhash64(lit(seed), PROVINCE, "good", "rows"), 1)
        )
        .mapInPandas(
            lambda batches: _resample(batches, replicates),
            f"{PROVINCE} string, replicate long, good long, rows long",
        )
        .groupBy(PROVINCE, "replicate")
        .agg(F.sum("good").alias("good"), F.sum("rows").alias("rows"))
    )
    totals = school_groups.groupBy(PROVINCE).agg(
        F.sum("schools").alias("school_count"),
        percentage(F.sum(schools * good), F.sum(schools * rows)).alias(GOOD_PCT),
        F.sum(schools * rows).alias("row_total"),
    )
    share = col(GOOD_PCT)
    deviation = (100 * good - share * rows) / col("row_total")

    def mean(value: Column) -> Column:
        # Sum as decimals so the result does not depend on summation order.
        return F.sum(value.cast("decimal(38,20)")).cast("double") / replicates

    margin = _NORMAL_LIMIT * sqrt(
        greatest(mean(deviation**2) - mean(deviation) ** 2, lit(0.0))
    )
    return (
        resampled.join(totals, PROVINCE)
        .groupBy(PROVINCE, "school_count", GOOD_PCT)
        .agg(
            clamp(share - margin, 0.0, 100.0).alias("ci_low"),
            clamp(share + margin, 0.0, 100.0).alias("ci_high"),
        )
    )


def _resample(
    batches: Iterable[pd.DataFrame], replicates: int
) -> Iterator[pd.DataFrame]:
    """Yield partial good and total row counts per province and replicate. Each school group uses its own seed."""
    for batch in batches:
        for province, groups in batch.groupby(PROVINCE):
            draws = [
                np.random.default_rng(seed).poisson(n, replicates)
                for seed, n in zip(groups.seed, groups.schools)
            ]
            good, rows = groups[["good", "rows"]].to_numpy().T @ np.array(draws)
            yield pd.DataFrame(
                {
                    PROVINCE: province,
                    "replicate": np.arange(replicates),
                    "good": good,
                    "rows": rows,
                }
            )
