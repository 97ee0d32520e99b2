"""Adjust scores for indicator difficulty, so that schools reporting different indicators are comparable.

Each score is modelled as a school effect plus an indicator offset. The fit is the limit of alternately
averaging school effects and offsets, starting from zero offsets. That can converge arbitrarily slowly
when indicators share few schools, so the limit is solved for instead. Eliminating the school effects
leaves one linear equation per indicator. The limit is the solution in which the offsets of each
connected component of indicators, weighted by school count, sum to 0.
"""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    lit,
    when,
)

from chalklake.errors import ChalklakeError
from chalklake.execution import materialize, register_pickle_by_value
from chalklake.layers.silver import mean_scores
from chalklake.operators.matrices import Cooccurrences, partial_item_statistics
from chalklake.schema import INDICATOR_CODE, SCHOOL_CODE

register_pickle_by_value(__name__)

# The conjugate gradient solver stops once another averaging iteration would change no offset by more than this.
_TOLERANCE = 1e-11


def adjusted_scores(silver: DataFrame, max_turns: int = 2000) -> DataFrame:
    """Return the indicator count, raw mean score and offset-adjusted score of each school with scores.

    Raises `ChalklakeError` if the offsets do not converge within `max_turns` solver iterations.
    """
    scores = materialize(mean_scores(silver))
    offsets = _solve_offsets(_build_equations(scores), max_turns)
    return (
        scores.join(offsets, INDICATOR_CODE)
        .groupBy(SCHOOL_CODE)
        .agg(
            count("*").alias("indicator_count"),
            avg("nilai").alias("mean_score"),
            avg(col("nilai") - col("offset")).alias("adjusted_score"),
        )
    )


def _compute_equation_terms(meetings: Cooccurrences) -> dict[str, np.ndarray]:
    deviations = meetings.value_a - meetings.owner_mean
    return {
        "overlap": meetings.total(1 / meetings.owner_size),
        "excess": meetings.total(deviations),
    }


def _build_equations(scores: DataFrame) -> DataFrame:
    """Compute the `overlap` coefficient for every pair of indicators that share a school, in both directions.

    Diagonal rows also hold the right-hand side, `excess`: the sum of the indicator's deviations from school means.
    """
    a, b = col("item_a"), col("item_b")
    return materialize(
        partial_item_statistics(scores, _compute_equation_terms, ["overlap", "excess"])
        .groupBy(a, b)
        .agg(
            F.sum("overlap").alias("overlap"),
            when(a == b, F.sum("excess")).alias("excess"),
        )
        .withColumn(INDICATOR_CODE, explode(array_distinct(array(a, b))))
        .select(
            INDICATOR_CODE,
            when(col(INDICATOR_CODE) == a, b).otherwise(a).alias("other"),
            "overlap",
            "excess",
        )
    )


def _solve_offsets(equations: DataFrame, max_turns: int) -> DataFrame:
    """Solve for each indicator's `offset` with the Chronopoulos-Gear conjugate gradient method.

    Each iteration scans the equations once and never reads the scores. Only three aggregates reach the driver.
    """
    school_count, residual, direction, direction_matvec = map(
        col, ("schools", "residual", "direction", "effect")
    )
    correction = residual / school_count
    correction_matvec = residual - col("pull")
    state = equations.groupBy(INDICATOR_CODE).agg(
        F.sum("overlap").alias("schools"), F.sum("excess").alias("residual")
    )
    state = state.withColumns(
        dict.fromkeys(("offset", "direction", "effect"), lit(0.0))
    )
    previous_norm, alpha = float("inf"), 1.0
    for _ in range(max_turns):
        corrections = state.select(
            col(INDICATOR_CODE).alias("other"), correction.alias("correction")
        )
        weighted_sum = F.sum(col("overlap") * col("correction")).alias("pull")
        joined = state.join(
            equations.join(corrections, "other")
            .groupBy(INDICATOR_CODE)
            .agg(weighted_sum),
            INDICATOR_CODE,
        )
        metrics = [
            F.max(F.abs(correction)),
            F.sum(correction * residual),
            F.sum(correction * correction_matvec),
        ]
        state = materialize(joined.observe(observation := Observation(), *metrics))
        max_correction, norm, curvature = observation.get.values()
        if (max_correction or 0) <= _TOLERANCE:
            return state.select(INDICATOR_CODE, "offset")

        beta = norm / previous_norm
        previous_norm = norm
        alpha = norm / (curvature - beta * norm / alpha)
        state = state.withColumns(
            {
                "direction": correction + beta * direction,
                "effect": correction_matvec + beta * direction_matvec,
            }
        )
        state = state.withColumns(
            {
                "offset": col("offset") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
        )
        state = state.drop("pull")
    raise ChalklakeError(f"the indicators' offsets did not settle in {max_turns} turns")
