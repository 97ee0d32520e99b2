"""Validate models against NumPy reference implementations or held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from chalklake.errors import ChalklakeError
from chalklake.layers.silver import build_silver
from chalklake.models import adjustment, forecast, imputation, profiles
from chalklake.models.holdout import is_held_out_fact, is_held_out_school
from chalklake.plans import inputs, releases, schools
from chalklake.plans.statements import load_statement
from chalklake.schema import DIMENSIONS, FACT_KEY
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.tables import make_facts


def reference_school_profiles(data_dir) -> pd.DataFrame:
    return (
        run_sql(load_statement("school_profiles"), data_dir)
        .to_pandas()
        .set_index("kode_sekolah")
        .sort_index()
    )


def make_silver_df(spark, *rows):
    return build_silver(spark.createDataFrame(make_facts(*rows)))


def reference_adjusted_scores(score_rows) -> list[tuple]:
    """Compute adjusted scores by alternately averaging school levels and indicator offsets until convergence."""
    pivoted = pd.DataFrame(score_rows).pivot(index=0, columns=1, values=2)
    scores = pivoted.to_numpy()
    offsets = np.zeros(pivoted.shape[1])
    while True:
        levels = np.nanmean(scores - offsets, axis=1)
        offsets, prev_offsets = np.nanmean(scores - levels[:, None], axis=0), offsets
        if np.abs(offsets - prev_offsets).max() < 1e-13:
            return list(
                zip(
                    pivoted.index,
                    pivoted.count(axis=1).tolist(),
                    pivoted.mean(axis=1).tolist(),
                    levels.tolist(),
                )
            )


def test_adjusted_scores_match_alternating_averages_reference(spark, data_dir):
    score_rows = collect_sorted_rows(run_sql(load_statement("mean_scores"), data_dir))
    assert_same_rows(
        schools.adjusted_school_scores(spark, data_dir),
        reference_adjusted_scores(score_rows),
    )


def test_solver_handles_chained_and_disconnected_indicators_or_raises_on_non_convergence(
    spark,
):
    chained_rows = [
        ("1", "A", 10.0),
        ("1", "B", 30.0),
        ("2", "B", 50.0),
        ("2", "C", 95.0),
        ("3", "C", 20.0),
    ]
    score_rows = [*chained_rows, ("4", "X", 40.0), ("4", "Y", 44.0), ("5", "Z", 7.0)]
    silver_df = make_silver_df(
        spark,
        *(dict(zip([*FACT_KEY, "nilai_capaian"], map(str, row))) for row in score_rows),
    )
    assert_same_rows(
        adjustment.adjusted_scores(silver_df), reference_adjusted_scores(score_rows)
    )
    with pytest.raises(ChalklakeError, match="did not settle"):
        adjustment.adjusted_scores(silver_df, max_turns=1)


def test_similar_schools_match_exact_nearest_neighbors(spark, data_dir):
    profiles_pdf = reference_school_profiles(data_dir)
    expected = []
    for code, profile in profiles_pdf.iterrows():
        candidates = profiles_pdf.drop(code)
        nearest = sorted(
            zip(np.linalg.norm(candidates - profile, axis=1).tolist(), candidates.index)
        )[:5]
        expected += [
            (code, rank, peer, distance)
            for rank, (distance, peer) in enumerate(nearest, 1)
        ]
    assert_same_rows(schools.similar_schools(spark, data_dir), expected)


def test_quality_index_matches_first_principal_component(spark, data_dir):
    profiles_pdf = reference_school_profiles(data_dir)
    standardized = (
        (profiles_pdf - profiles_pdf.mean()) / profiles_pdf.std(ddof=0)
    ).to_numpy()
    weights = np.linalg.svd(standardized)[2][0]
    projection = standardized @ weights * np.sign(weights.sum())
    expected = zip(
        profiles_pdf.index, (100 + 10 * projection / projection.std()).tolist()
    )
    assert_same_rows(schools.composite_quality_index(spark, data_dir), expected)


def test_identical_profiles_get_mean_index_and_single_segment(spark):
    identical_df = spark.createDataFrame(
        [(str(code), *[0.1] * 5) for code in range(7)], ["kode_sekolah", *DIMENSIONS]
    )
    assert_same_rows(
        profiles.quality_index(identical_df).select("quality_index"), [(100.0,)] * 7
    )
    assert_same_rows(
        profiles.school_segments(identical_df).select("segment", "distance"),
        [(0, 0.0)] * 7,
    )


def reference_kmeans_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 6, replace=False)
    for _ in range(200):
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = np.array(
            [
                points[sq_distances.argmin(axis=1) == segment].mean(axis=0)
                for segment in range(6)
            ]
        )
    return sq_distances.min(axis=1).sum()


def test_segmentation_cost_is_close_to_best_of_ten_kmeans_runs(spark, medium_dir):
    profiles_pdf = reference_school_profiles(medium_dir)
    actual = (
        schools.school_segments(spark, medium_dir)
        .toPandas()
        .set_index("kode_sekolah")
        .sort_index()
    )
    assert list(actual.index) == list(profiles_pdf.index)
    assert set(actual.segment) == set(range(6))

    points = profiles_pdf.to_numpy()
    distances = np.linalg.norm(
        points[:, None] - profiles_pdf.groupby(actual.segment).mean().to_numpy(), axis=2
    )
    assert actual.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), actual.segment]
    )
    assert np.mean(distances.argmin(axis=1) == actual.segment) >= 0.95
    assert (actual.distance**2).sum() <= 1.1 * min(
        reference_kmeans_cost(points, seed) for seed in range(10)
    )


def test_forecast_covers_facts_present_in_both_releases(spark, awkward_dir):
    expected_sql = f"""
        SELECT kode_sekolah, kode_indikator, bool_or(label_capaian IN ('kurang', 'rendah')) AS is_red,
            right(kode_sekolah, 1) IN ('0', '1') AS held_out
        FROM ({load_statement("silver")}) SEMI JOIN silver_prior USING (kode_sekolah, kode_indikator)
        GROUP BY ALL"""
    actual = releases.red_label_forecast(spark, awkward_dir).toArrow()
    assert_same_rows(actual.drop("risk"), run_sql(expected_sql, awkward_dir))
    assert all(0 <= risk <= 1 for risk in actual["risk"].to_pylist())


def test_forecast_beats_base_rate_on_held_out_schools(spark, medium_dir):
    actual = releases.red_label_forecast(spark, medium_dir).toPandas()
    holdout = actual[actual.held_out]
    base_rate = actual[~actual.held_out].is_red.mean()
    assert len(holdout) >= 1000
    assert np.mean((holdout.risk - holdout.is_red) ** 2) <= 0.75 * np.mean(
        (base_rate - holdout.is_red) ** 2
    )


def test_imputation_covers_unscored_and_held_out_facts(spark, awkward_dir):
    expected_sql = f"""
        SELECT kode_sekolah, kode_indikator,
            count(nilai) > 0 AND sha256(kode_sekolah || '|' || kode_indikator) LIKE '0%' AS held_out,
            avg(nilai) AS known_score
        FROM ({load_statement("scored_silver")}) WHERE kode_sekolah IS NOT NULL AND kode_indikator IS NOT NULL
        GROUP BY kode_sekolah, kode_indikator HAVING held_out OR known_score IS NULL"""
    actual = schools.missing_score_imputation(spark, awkward_dir).toArrow()
    assert_same_rows(actual.drop("estimate"), run_sql(expected_sql, awkward_dir))
    assert all(0 <= estimate <= 100 for estimate in actual["estimate"].to_pylist())


def test_imputation_beats_indicator_mean_on_held_out_facts(spark, medium_dir):
    training_means_sql = f"""
        SELECT kode_indikator, avg(nilai) FROM ({load_statement("mean_scores")})
        WHERE sha256(kode_sekolah || '|' || kode_indikator) NOT LIKE '0%' GROUP BY ALL"""
    holdout = (
        schools.missing_score_imputation(spark, medium_dir).where("held_out").toPandas()
    )
    baseline = holdout.kode_indikator.map(
        dict(collect_sorted_rows(run_sql(training_means_sql, medium_dir)))
    )
    assert len(holdout) >= 1000
    assert np.mean(
        (holdout.estimate - holdout.known_score) ** 2
    ) <= 0.85**2 * np.mean((baseline - holdout.known_score) ** 2)


def test_label_inference_covers_unlabelled_and_held_out_rows(spark, awkward_dir):
    labels = ("baik", "sedang", "kurang", "tinggi", "rendah")
    expected_sql = f"""
        SELECT kode_sekolah, kode_indikator, nilai, label_capaian,
            label_capaian IN {labels} AND right(kode_sekolah, 1) IN ('0', '1') AS held_out
        FROM ({load_statement("scored_silver")})
        WHERE kode_sekolah || kode_indikator || nilai IS NOT NULL AND (held_out OR label_capaian = 'tidak diketahui')"""
    actual = schools.missing_label_inference(spark, awkward_dir).toArrow()
    assert_same_rows(actual.drop("predicted_label"), run_sql(expected_sql, awkward_dir))
    assert set(actual["predicted_label"].to_pylist()) <= set(labels)


def test_label_inference_meets_accuracy_threshold_on_held_out_schools(
    spark, medium_dir
):
    holdout = (
        schools.missing_label_inference(spark, medium_dir).where("held_out").toPandas()
    )
    assert len(holdout) >= 1000
    assert np.mean(holdout.predicted_label == holdout.label_capaian) >= 0.85
    assert (
        holdout.groupby(["kode_indikator", "nilai"]).predicted_label.nunique().max()
        == 1
    )


def test_held_out_rows_do_not_leak_into_training(spark, small_dir):
    prior_df, current_df = inputs.prior_silver(spark, small_dir), inputs.silver(
        spark, small_dir
    )
    current_df = current_df.where(
        "label_capaian IN ('baik', 'sedang', 'kurang') AND try_cast(nilai_capaian AS DOUBLE) < 99"
    )
    current_df = current_df.where(col("nilai_capaian").rlike(r"^\d+\.\d+$"))

    def overwrite_held_out(column, is_held_out, value):
        return current_df.withColumn(
            column, when(is_held_out, value).otherwise(col(column))
        )

    relabelled_df = overwrite_held_out("label_capaian", is_held_out_school(), "kurang")
    cases = [
        (
            lambda silver_df: forecast.red_label_forecast(prior_df, silver_df),
            relabelled_df,
            "risk",
        ),
        (imputation.infer_labels, relabelled_df, "predicted_label"),
        (
            imputation.impute_scores,
            overwrite_held_out("nilai_capaian", is_held_out_fact(), "0"),
            "estimate",
        ),
    ]
    for model, altered_df, output_col in cases:
        assert_same_rows(
            model(altered_df).select(*FACT_KEY, output_col),
            model(current_df).select(*FACT_KEY, output_col),
        )


def test_models_fall_back_to_defaults_without_training_data(spark):
    silver_df = make_silver_df(spark, {"kode_sekolah": "010", "nilai_capaian": "70"})
    assert collect_sorted_rows(
        forecast.red_label_forecast(silver_df, silver_df).select("risk")
    ) == [(0.5,)]
    assert collect_sorted_rows(
        imputation.infer_labels(silver_df).select("predicted_label")
    ) == [("sedang",)]
    assert collect_sorted_rows(
        imputation.impute_scores(make_silver_df(spark, {})).select("estimate")
    ) == [(50.0,)]
