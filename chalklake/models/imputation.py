"""Imputation of missing scores and labels, evaluated on held-out rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from chalklake.execution import materialize
from chalklake.functions.numbers import clamp, score
from chalklake.functions.text import dimension
from chalklake.layers.silver import coded_rows, scored_rows
from chalklake.models.holdout import is_held_out_fact, is_held_out_school
from chalklake.schema import (
    FACT_KEY,
    INDICATOR_CODE,
    LABEL,
    LEVEL_SCALE,
    QUALITY_SCALE,
    SCHOOL_CODE,
    UNKNOWN,
)

SCALE_MIDPOINT = 50.0


def impute_scores(
    silver: DataFrame, school_prior: float = 3.0, dimension_prior: float = 1.0
) -> DataFrame:
    """Return an `estimate` for every fact that has no score or is `held_out`, fitted on the remaining facts.

    The estimate is the indicator mean plus the school's effect (its mean residual from indicator means)
    in the same dimension. That effect is shrunk towards the school's overall effect, which is in turn
    shrunk towards 0. The priors are pseudo-counts that weight each shrinkage target.
    """
    known_score = col("known_score")
    facts = materialize(
        coded_rows(silver)
        .groupBy(*FACT_KEY)
        .agg(avg(score()).alias("known_score"))
        .withColumn("held_out", known_score.isNotNull() & is_held_out_fact())
    )
    training_score = when(~col("held_out"), known_score)
    indicator_stats = materialize(
        facts.groupBy(INDICATOR_CODE).agg(
            F.sum(training_score).alias("score_sum"),
            count(training_score).alias("score_count"),
        )
    )
    overall_mean = indicator_stats.agg(
        try_divide(F.sum("score_sum"), F.sum("score_count"))
    ).scalar()
    baseline = coalesce(
        try_divide("score_sum", "score_count"), overall_mean, lit(SCALE_MIDPOINT)
    )
    baselines = indicator_stats.select(
        INDICATOR_CODE, dimension().alias("dimension"), baseline.alias("baseline")
    )
    with_baselines = facts.join(baselines, INDICATOR_CODE)

    school_window = Window.partitionBy(SCHOOL_CODE)
    school_effect = F.sum("lead_sum").over(school_window) / (
        F.sum("lead_count").over(school_window) + school_prior
    )
    dimension_effect = (col("lead_sum") + dimension_prior * school_effect) / (
        col("lead_count") + dimension_prior
    )
    effects = (
        with_baselines.groupBy(SCHOOL_CODE, "dimension")
        .agg(
            zeroifnull(F.sum(training_score - col("baseline"))).alias("lead_sum"),
            count(training_score).alias("lead_count"),
        )
        .select(SCHOOL_CODE, "dimension", dimension_effect.alias("lead"))
    )
    return (
        with_baselines.filter(training_score.isNull())
        .join(effects, [SCHOOL_CODE, "dimension"])
        .select(
            *FACT_KEY,
            "held_out",
            known_score,
            clamp(col("baseline") + col("lead"), 0.0, 100.0).alias("estimate")
        )
    )


def _score_in_tenths() -> Column:
    return floor(col("nilai") * 10)


def fit_label_rules(examples: DataFrame) -> DataFrame:
    """Fit a score-to-label `rule` for each indicator, plus a global rule under a null indicator code.

    A rule holds the label scale and two thresholds, in tenths of a point: the inclusive upper bounds
    of the lowest and middle labels. Each threshold minimises misclassifications, and is found with
    a cumulative sum over at most 1,001 score bins.
    """
    label = col(LABEL)
    is_lowest, is_highest = (
        label.isin(QUALITY_SCALE[tier], LEVEL_SCALE[tier]) for tier in (0, 2)
    )

    def count_net_votes(condition: Column) -> Column:
        return F.sum(when(condition, 1).otherwise(-1))

    def select_threshold(gain_col: str) -> Column:
        return when(
            F.max(gain_col) > 0, max_by("tenths", struct(gain_col, "tenths"))
        ).otherwise(-1)

    cumulative_window = Window.partitionBy(INDICATOR_CODE).orderBy("tenths")
    scale = when(F.sum("level_votes") > 0, lit(list(LEVEL_SCALE))).otherwise(
        lit(list(QUALITY_SCALE))
    )
    return (
        examples.withColumn("tenths", _score_in_tenths())
        .groupingSets(
            [[INDICATOR_CODE, "tenths"], ["tenths"]], INDICATOR_CODE, "tenths"
        )
        .agg(
            count_net_votes(is_lowest).alias("low_gain"),
            count_net_votes(~is_highest).alias("middle_gain"),
            (
                count_if(label.isin(*LEVEL_SCALE))
                - count_if(label.isin(*QUALITY_SCALE))
            ).alias("level_votes"),
        )
        .withColumns(
            {
                gain_col: F.sum(gain_col).over(cumulative_window)
                for gain_col in ("low_gain", "middle_gain")
            }
        )
        .groupBy(INDICATOR_CODE)
        .agg(
            struct(
                scale.alias("scale"),
                select_threshold("low_gain").alias("low_end"),
                select_threshold("middle_gain").alias("middle_end"),
            ).alias("rule")
        )
    )


def infer_labels(silver: DataFrame) -> DataFrame:
    """Return a `predicted_label` for every scored row that is unlabelled or is a `held_out` example.

    Indicators with no training examples fall back to the global rule fitted on all indicators.
    """
    is_labelled = col(LABEL).isin(*QUALITY_SCALE, *LEVEL_SCALE)
    scored = materialize(
        scored_rows(coded_rows(silver))
        .filter(is_labelled | (col(LABEL) == UNKNOWN))
        .select(
            *FACT_KEY,
            "nilai",
            LABEL,
            (is_labelled & is_held_out_school()).alias("held_out")
        )
    )
    is_training = is_labelled & ~col("held_out")
    rules = materialize(fit_label_rules(scored.filter(is_training)))

    global_rule = rules.filter(col(INDICATOR_CODE).isNull()).select("rule").scalar()
    tier = (
        when(_score_in_tenths() <= col("rule.low_end"), 0)
        .when(_score_in_tenths() <= col("rule.middle_end"), 1)
        .otherwise(2)
    )
    return (
        scored.filter(~is_training)
        .join(rules, INDICATOR_CODE, "left")
        .withColumn("rule", coalesce("rule", global_rule))
        .select(
            *scored.columns,
            coalesce(get("rule.scale", tier), lit(QUALITY_SCALE[1])).alias(
                "predicted_label"
            )
        )
    )
