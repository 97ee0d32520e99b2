"""Compare two releases, and measure the impact of revisions on a single release."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, get, lit, when

from chalklake.execution import materialize
from chalklake.functions.labels import GOOD_PCT, is_good, is_red
from chalklake.functions.numbers import (
    FALLING,
    RISING,
    STEADY,
    parse_change,
    percentage,
)
from chalklake.functions.text import fold
from chalklake.layers.gold import region_performance
from chalklake.layers.revisions import is_withdrawn, latest_revisions
from chalklake.layers.silver import coded_rows, scored_rows
from chalklake.operators.columns import add_percentage
from chalklake.operators.ranking import rank_by_percentage
from chalklake.operators.sets import collect_distinct_strings
from chalklake.schema import (
    CHANGE,
    FACT_KEY,
    INDICATOR_CODE,
    LABEL,
    PROVINCE,
    REGION_KEY,
    SCHOOL_CODE,
    KNOWN_LABELS,
)

IS_NEW = "is_new"


def union_releases(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union two releases, tagging each row with `is_new`.

    Aggregating the result replaces a full outer join. It needs one shuffle rather than two, and
    partial aggregation reduces hot keys in each task before the shuffle.
    """
    tagged = [
        release.withColumn(IS_NEW, lit(is_new))
        for release, is_new in ((old, False), (new, True))
    ]
    return tagged[0].unionByName(tagged[1], allowMissingColumns=True)


def in_old(value: Column) -> Column:
    return when(~col(IS_NEW), value)


def in_new(value: Column) -> Column:
    return when(col(IS_NEW), value)


def release_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the facts that were 'added' or 'removed', or whose set of labels 'changed'."""
    facts = collect_distinct_strings(
        coded_rows(union_releases(old, new)),
        FACT_KEY,
        KNOWN_LABELS,
        old_labels=in_old(col(LABEL)),
        new_labels=in_new(col(LABEL)),
    )
    before = col("old_labels")
    after = col("new_labels")
    outcome = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return facts.filter(~before.eqNullSafe(after)).select(
        *FACT_KEY, outcome.alias("outcome"), before, after
    )


def label_transitions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count transitions between 'red', 'good' and 'other' per indicator, for facts present in both releases.

    Conflicting labels for a fact are resolved by precedence: red, then good, then other.
    """
    precedence = when(is_red(), 0).when(is_good(), 1).otherwise(2)
    states = lit(["red", "good", "other"])
    old_state_window = Window.partitionBy(INDICATOR_CODE, "old_state")
    return (
        coded_rows(union_releases(old, new))
        .groupBy(*FACT_KEY)
        .agg(
            get(states, F.min(in_old(precedence))).alias("old_state"),
            get(states, F.min(in_new(precedence))).alias("new_state"),
        )
        .dropna()
        .groupBy(INDICATOR_CODE, "old_state", "new_state")
        .agg(count("*").alias("school_count"))
        .withColumn(
            "transition_pct",
            percentage("school_count", F.sum("school_count").over(old_state_window)),
        )
    )


def district_rank_shift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each district's good share and national rank in both releases, with nulls where it is absent."""
    shares = materialize(
        union_releases(region_performance(old), region_performance(new))
    )
    share = col(GOOD_PCT)
    rank = col("national_rank").cast("int")
    return (
        rank_by_percentage(shares, GOOD_PCT, national_rank=[IS_NEW])
        .groupBy(*REGION_KEY)
        .agg(
            F.max(in_old(share)).alias("old_pct"),
            F.max(in_new(share)).alias("new_pct"),
            F.max(in_old(rank)).alias("old_rank"),
            F.max(in_new(rank)).alias("new_rank"),
        )
        .withColumn("places_gained", col("old_rank") - col("new_rank"))
    )


def change_contradictions(
    old: DataFrame,
    new: DataFrame,
    tolerance: float = 0.25,
    steady_threshold: float = 0.5,
) -> DataFrame:
    """Find schools whose reported year-over-year changes contradict their scores in the two releases.

    A row is checked if it has a score, reports a numeric change or 'up', 'down' or 'same', and its fact
    had exactly one distinct score in the old release. 'Same' means an absolute change of at most
    `steady_threshold`. A reported change is wrong if it is off by more than `tolerance`. If nearly all
    of a school's rows are wrong, it has most likely been compared with a different school.
    """
    old_scores = (
        scored_rows(coded_rows(old))
        .groupBy(*FACT_KEY)
        .agg(when(F.min("nilai") == F.max("nilai"), F.min("nilai")).alias("old_score"))
        .dropna()
    )
    delta = col("nilai") - col("old_score")
    trend = fold(CHANGE)
    trend_error = when(trend == RISING, -delta).when(trend == FALLING, delta)
    error = coalesce(
        F.abs(parse_change() - delta),
        trend_error.when(trend == STEADY, F.abs(delta) - steady_threshold),
    )
    checked_rows, wrong_rows = (
        F.sum(when(cond, col("count")))
        for cond in (error.isNotNull(), error > tolerance)
    )
    # Pre-aggregate identical reported changes so a fact with many rows does not become a hot key in the join.
    school_counts = (
        scored_rows(coded_rows(new))
        .groupBy(*FACT_KEY, "nilai", CHANGE)
        .count()
        .join(materialize(old_scores), list(FACT_KEY))
        .groupBy(SCHOOL_CODE)
        .agg(checked_rows.alias("checked_rows"), wrong_rows.alias("wrong_rows"))
    )
    return add_percentage(
        school_counts.filter(col("wrong_rows") > 0),
        "wrong_rows",
        "checked_rows",
        "wrong_pct",
    )


def revision_outcomes(silver: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count the facts withdrawn, added, raised and lowered by the latest revisions, per province.

    Labels are ordered red < other < good, and a fact with conflicting rows takes the lowest. Genuine
    errors occur in both directions, so a high `net_raised_pct` warrants an audit.
    """
    level = when(is_red(), 0).when(is_good(), 2).otherwise(1)
    old_level = col("before")
    published = coded_rows(silver).groupBy(*FACT_KEY).agg(F.min(level).alias("before"))
    raised, lowered = (
        count_if(~is_withdrawn() & cond)
        for cond in (level > old_level, level < old_level)
    )
    return (
        latest_revisions(revisions)
        .join(published, list(FACT_KEY), "left")
        .groupBy(PROVINCE)
        .agg(
            count("*").alias("revised_facts"),
            count_if(is_withdrawn()).alias("withdrawn_facts"),
            count_if(~is_withdrawn() & old_level.isNull()).alias("added_facts"),
            raised.alias("raised_facts"),
            lowered.alias("lowered_facts"),
            percentage(raised - lowered, count("*")).alias("net_raised_pct"),
        )
    )
