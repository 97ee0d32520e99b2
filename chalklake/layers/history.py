"""Snapshots of the region performance mart for each day on which revisions were received."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from chalklake.functions.labels import GOOD, RED, TOTAL, is_good, is_red
from chalklake.layers.gold import with_good_share
from chalklake.layers.revisions import VERSION, clean_revisions, is_withdrawn
from chalklake.operators.ranking import get_latest_rows
from chalklake.schema import FACT_KEY, LABEL, REGION_KEY

HISTORY_FOLDER = "performa_wilayah_harian"


def daily_performance(silver: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return a mart snapshot per arrival date (`as_of`), from Silver merged with the revisions received by then.

    All snapshots are computed together. Each row adds to its region's counts when its validity period
    starts and subtracts from them when it ends, so a running sum of these deltas gives every day's totals.
    """
    arrival = col("received_at").cast("date")
    periods = _revision_validity_periods(
        clean_revisions(revisions).withColumn("since", arrival).dropna(subset="since")
    )
    first_revised = periods.groupBy(*FACT_KEY).agg(F.min("since").alias("until"))
    baseline = (
        silver.groupBy(*FACT_KEY, *REGION_KEY, LABEL)
        .count()
        .join(first_revised, list(FACT_KEY), "left")
    )
    upserts = periods.filter(~is_withdrawn()).select(
        *REGION_KEY, LABEL, "since", "until", lit(1).alias("count")
    )

    # A null day represents the baseline, before any revision.
    start_delta = struct(col("since").alias("day"), col("count").alias("change"))
    end_delta = when(
        isnotnull("until"),
        struct(col("until").alias("day"), (-col("count")).alias("change")),
    )
    conditions = {TOTAL: lit(True), GOOD: is_good(), RED: is_red()}
    daily_deltas = (
        baseline.unionByName(upserts, allowMissingColumns=True)
        .select(
            *REGION_KEY, LABEL, inline(array_compact(array(start_delta, end_delta)))
        )
        .groupBy(*REGION_KEY, "day")
        .agg(
            *(
                F.sum(when(cond, col("change")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )

    region_window = Window.partitionBy(*REGION_KEY).orderBy("day")
    totals = daily_deltas.withColumns(
        {name: F.sum(name).over(region_window) for name in conditions}
    )
    days = (
        revisions.select(arrival.alias("day"))
        .distinct()
        .agg(collect_list("day"))
        .scalar()
    )
    totals = totals.withColumns(
        {"next_day": lead("day").over(region_window), "days": days}
    ).filter(col(TOTAL) > 0)
    as_of_dates = F.filter(
        "days",
        lambda day: ~((day < col("day")) | (day >= col("next_day"))).eqNullSafe(True),
    )
    return with_good_share(
        totals.select(explode(as_of_dates).alias("as_of"), *REGION_KEY, *conditions)
    )


def _revision_validity_periods(revisions: DataFrame) -> DataFrame:
    """Return the revisions that were current on their arrival date (`since`), with the date superseded (`until`).

    Deduplicating by day first limits each fact's window to one row per day, however often it is revised.
    """
    window = Window.partitionBy(*FACT_KEY).orderBy("since")
    version = struct(*VERSION)
    latest = get_latest_rows(revisions, [*FACT_KEY, "since"], VERSION)
    effective = latest.withColumn(
        "best_before",
        F.max(version).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    effective = effective.filter(isnull("best_before") | (version > col("best_before")))
    return effective.withColumn("until", lead("since").over(window))
