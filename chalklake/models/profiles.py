"""Models built on school profiles. A profile is a school's five mean scores, one per dimension."""

from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    covar_pop,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from chalklake.execution import materialize, run_concurrently
from chalklake.functions.numbers import ZERO_VARIANCE_TOLERANCE
from chalklake.layers.silver import coded_rows, scored_rows
from chalklake.operators.neighbours import nearest_neighbours
from chalklake.schema import DIMENSIONS, INDICATOR_CODE, SCHOOL_CODE


def school_profiles(silver: DataFrame) -> DataFrame:
    """Return one row per school that has scores in all five dimensions, with a mean score column for each."""
    means = [
        avg(when(col(INDICATOR_CODE).startswith(name), col("nilai"))).alias(name)
        for name in DIMENSIONS
    ]
    return scored_rows(coded_rows(silver)).groupBy(SCHOOL_CODE).agg(*means).dropna()


def similar_schools(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find each school's exact `k` nearest neighbours by profile, nationwide."""
    points = materialize(
        profiles.select(col(SCHOOL_CODE).alias("id"), array(*DIMENSIONS).alias("point"))
    )
    return nearest_neighbours(points, k, len(DIMENSIONS)).toDF(
        SCHOOL_CODE, "peer_no", "peer_code", "distance"
    )


def school_segments(profiles: DataFrame, k: int = 6, restarts: int = 3) -> DataFrame:
    """Return each school's k-means `segment` and its `distance` from the segment's centroid.

    K-means can converge to a poor local optimum, so the best of several seeded runs is kept.
    """
    schools = materialize(profiles).withColumn(
        "features", array_to_vector(array(*DIMENSIONS))
    )
    if schools.isEmpty():
        return schools.select(
            SCHOOL_CODE, lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    # A run converges when no centroid moves by more than 0.1 score points.
    estimators = [
        KMeans(k=k, seed=seed, tol=0.1, maxIter=50, predictionCol="segment")
        for seed in range(restarts)
    ]
    models = run_concurrently(
        schools.sparkSession,
        *(partial(estimator.fit, schools) for estimator in estimators),
    )
    segmented = min(models, key=lambda model: model.summary.trainingCost).transform(
        schools
    )
    centroids = segmented.groupBy("segment").agg(
        *(avg(name).alias(f"mean_{name}") for name in DIMENSIONS)
    )
    distance = sqrt(sum((col(name) - col(f"mean_{name}")) ** 2 for name in DIMENSIONS))
    # There are at most k centroids, so they are safe to broadcast.
    return segmented.join(broadcast(centroids), "segment").select(
        SCHOOL_CODE, "segment", distance.alias("distance")
    )


def quality_index(profiles: DataFrame) -> DataFrame:
    """Project each school onto the first principal component of the standardised profiles.

    The index has mean 100 and standard deviation 10, and increases with the scores. Only the means and
    the 5 x 5 covariance matrix are collected to the driver.
    """
    schools = materialize(profiles)
    pairs = list(combinations_with_replacement(DIMENSIONS, 2))
    means, upper_triangle = schools.agg(
        array(*(zeroifnull(avg(name)) for name in DIMENSIONS)),
        array(*(zeroifnull(covar_pop(*pair)) for pair in pairs)),
    ).first()
    covariance = np.zeros((len(DIMENSIONS),) * 2)
    covariance[np.triu_indices(len(DIMENSIONS))] = upper_triangle

    weights = _first_principal_component(covariance)
    projection = sum(
        (col(name) - mean) * float(weight)
        for name, mean, weight in zip(DIMENSIONS, means, weights)
    )
    return schools.select(SCHOOL_CODE, (100 + 10 * projection).alias("quality_index"))


def _first_principal_component(covariance: np.ndarray) -> np.ndarray:
    """Return weights that map centred dimensions to their first standardised component, with unit variance."""
    variances = covariance.diagonal()
    has_variance = variances > ZERO_VARIANCE_TOLERANCE
    if not has_variance.any():
        return np.zeros(len(variances))
    scales = np.where(has_variance, variances, np.inf) ** -0.5
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance * np.outer(scales, scales), UPLO="U"
    )
    component = eigenvectors[:, -1]
    return (
        np.copysign(1.0, component.sum())
        * component
        * scales
        / np.sqrt(eigenvalues[-1])
    )
