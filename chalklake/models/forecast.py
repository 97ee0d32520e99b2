"""Predict which facts will be labelled red in the new release, using the previous release."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    exp,
    lit,
    rint,
    stddev_pop,
    when,
    zeroifnull,
)

from chalklake.analysis.releases import union_releases, in_new, in_old
from chalklake.execution import materialize
from chalklake.functions.labels import is_good, is_red
from chalklake.functions.numbers import score
from chalklake.functions.text import dimension
from chalklake.layers.silver import coded_rows
from chalklake.models.holdout import is_held_out_school
from chalklake.schema import FACT_KEY, INDICATOR_CODE, SCHOOL_CODE


def _steps(value: Column, bin_width: float) -> Column:
    """Discretise `value` to the nearest whole number of `bin_width` steps. Nulls become 0."""
    return zeroifnull(rint(value / bin_width))


def _feature_columns() -> dict[str, Column]:
    """Return features derived from the old release. All have low cardinality, so many facts share a feature vector."""
    is_unscored = col("old_score").isNull()
    return {
        "margin": _steps(col("old_score") - col("red_line"), 2.0),
        "expected_margin": _steps(
            col("indicator_mean") + col("school_lead") - col("red_line"), 3.0
        ),
        "indicator_red_share": _steps(col("red_share"), 0.1),
        "red": col("was_red"),
        "good": col("was_good"),
        "unscored": is_unscored,
        "unscored_red": is_unscored & col("was_red"),
        "unscored_good": is_unscored & col("was_good"),
    }


def _add_context_features(facts: DataFrame) -> DataFrame:
    """Add each indicator's old mean, red share and red threshold, and the school's mean residual in that dimension."""
    red_score = when(col("was_red"), col("old_score"))
    indicator_stats = facts.groupBy(INDICATOR_CODE).agg(
        avg("old_score").alias("indicator_mean"),
        avg(col("was_red").cast("int")).alias("red_share"),
        # Red scores are the lower tail of a normal distribution, cut off about this far above their mean.
        (avg(red_score) + 1.2 * stddev_pop(red_score)).alias("red_line"),
    )
    enriched = facts.join(materialize(indicator_stats), INDICATOR_CODE).withColumn(
        "dimension", dimension()
    )
    mean_residual = avg(col("old_score") - col("indicator_mean")).alias("school_lead")
    return enriched.join(
        materialize(enriched.groupBy(SCHOOL_CODE, "dimension").agg(mean_residual)),
        [SCHOOL_CODE, "dimension"],
    )


def _fit_risk_model(training_data: DataFrame, features: list[str]) -> Column:
    """Fit a logistic regression, and return it as an expression over the feature columns.

    Identical examples are aggregated into one row weighted by count, so the optimiser iterates over a
    table whose size does not depend on the number of schools.
    """
    example_counts = materialize(training_data.groupBy(*features, "is_red").count())
    classes = [
        row.is_red for row in example_counts.select("is_red").distinct().collect()
    ]
    if len(classes) < 2:
        return lit(float(classes[0]) if classes else 0.5)

    examples = example_counts.select(
        array_to_vector(array(*features)).alias("features"),
        col("is_red").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(examples)
    log_odds = sum(
        (
            col(name) * float(weight)
            for name, weight in zip(features, model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (1 + exp(-log_odds))


def red_label_forecast(old: DataFrame, new: DataFrame) -> DataFrame:
    """For each fact in both releases, return the `risk` of a red label in the new one and the outcome, `is_red`.

    All features come from the old release, and the outcomes of `held_out` schools are excluded from
    training, so their rows can be used to evaluate the forecast without leakage.
    """
    facts = materialize(
        coded_rows(union_releases(old, new))
        .groupBy(*FACT_KEY)
        .agg(
            avg(in_old(score())).alias("old_score"),
            bool_or(in_old(is_red())).alias("was_red"),
            bool_or(in_old(is_good())).alias("was_good"),
            bool_or(in_new(is_red())).alias("is_red"),
        )
        .filter(col("was_red").isNotNull())
    )
    features = _feature_columns()
    examples = materialize(
        _add_context_features(facts)
        .filter(col("is_red").isNotNull())
        .select(
            *FACT_KEY,
            "is_red",
            *(value.cast("double").alias(name) for name, value in features.items())
        )
    ).withColumn("held_out", is_held_out_school())
    risk = _fit_risk_model(examples.filter(~col("held_out")), list(features))
    return examples.select(*FACT_KEY, "is_red", "held_out", risk.alias("risk"))
