"""Tests that approximate results match exact results within their stated error bounds."""

import math

import numpy as np
import pytest

from chalklake.analysis.intervals import performance_intervals
from chalklake.analysis.schools import affected_schools
from chalklake.plans import inputs, regions, schools
from chalklake.plans.statements import load_statement
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_school_counts_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT ['district', 'province', 'nation'][1 + grouping(provinsi) + grouping(kabupaten_kota)],
            provinsi, kabupaten_kota, kode_indikator, count(*), count(DISTINCT kode_sekolah)
        FROM ({load_statement("silver")})
        WHERE label_capaian IN ('kurang', 'rendah') AND kode_sekolah IS NOT NULL AND kode_indikator IS NOT NULL
        GROUP BY kode_indikator, ROLLUP (provinsi, kabupaten_kota)"""
    estimates = collect_sorted_rows(schools.approx_affected_schools(spark, data_dir))
    for (*group, estimate), (*exact_group, count) in zip(
        estimates, collect_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert group == exact_group
        assert abs(estimate - count) <= max(1, 0.05 * count)


def test_schools_in_two_districts_count_once_in_high_cardinality_sketches(spark):
    silver_df = spark.range(200_000).selectExpr(
        "'utara' AS provinsi",
        "CAST(id % 2 AS STRING) AS kabupaten_kota",
        "CAST(id DIV 2 AS STRING) AS kode_sekolah",
        "'A.1' AS kode_indikator",
        "'kurang' AS label_capaian",
    )
    assert [
        row[-1] for row in collect_sorted_rows(affected_schools(silver_df))
    ] == pytest.approx([100_000] * 4, rel=0.02)


def test_approx_quantiles_are_observed_scores_within_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT kode_indikator, provinsi, list(nilai) FROM ({load_statement("scored_silver")})
        WHERE nilai IS NOT NULL AND kode_indikator IS NOT NULL
        GROUP BY kode_indikator, ROLLUP (provinsi)"""
    scores_by_group = {
        (code, province): np.array(scores)
        for code, province, scores in collect_sorted_rows(run_sql(exact_sql, data_dir))
    }
    for code, province, count, *estimates in collect_sorted_rows(
        regions.approx_score_quantiles(spark, data_dir)
    ):
        scores = scores_by_group.pop((code, province))
        assert count == len(scores)
        assert estimates == sorted(estimates)
        for probability, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            assert estimate in scores
            assert (
                np.mean(scores < estimate) - 0.01
                <= probability
                <= np.mean(scores <= estimate) + 0.01
            )
    assert not scores_by_group


def test_intervals_match_cluster_robust_standard_error(spark, data_dir):
    per_school_sql = f"""
        SELECT provinsi, count(*) FILTER (label_capaian = 'baik') AS good, count(*) AS total
        FROM ({load_statement("silver")}) WHERE kode_sekolah IS NOT NULL GROUP BY provinsi, kode_sekolah"""
    counts_by_province = dict(
        list(run_sql(per_school_sql, data_dir).to_pandas().groupby("provinsi"))
    )
    for province, count, good_pct, low, high in collect_sorted_rows(
        regions.performance_intervals(spark, data_dir)
    ):
        province_pdf = counts_by_province.pop(province)
        assert (count, good_pct) == (
            len(province_pdf),
            pytest.approx(province_pdf.good.sum() / province_pdf.total.sum() * 100),
        )
        assert 0 <= low <= high <= 100
        if count >= 100:
            std_error = (
                100
                * math.hypot(*(province_pdf.good - good_pct / 100 * province_pdf.total))
                / province_pdf.total.sum()
            )
            assert (low, high) == pytest.approx(
                (good_pct - 1.96 * std_error, good_pct + 1.96 * std_error),
                abs=0.6 * std_error,
            )
    assert not counts_by_province


def test_small_province_interval_matches_standard_bootstrap(spark):
    rng = np.random.default_rng(0)
    totals = rng.integers(5, 30, 60)
    good_counts = rng.binomial(totals, rng.random(60))
    labels = [
        ["baik"] * good + ["sedang"] * (total - good)
        for good, total in zip(good_counts, totals, strict=True)
    ]
    rows = [
        ("utara", str(school), label)
        for school in range(60)
        for label in labels[school]
    ]
    resample_indices = rng.integers(0, 60, (20_000, 60))
    bootstrap_pcts = (
        good_counts[resample_indices].sum(axis=1)
        / totals[resample_indices].sum(axis=1)
        * 100
    )
    interval = performance_intervals(
        spark.createDataFrame(rows, ["provinsi", "kode_sekolah", "label_capaian"])
    ).first()
    assert [interval.ci_low, interval.ci_high] == pytest.approx(
        np.quantile(bootstrap_pcts, [0.025, 0.975]), abs=0.3 * bootstrap_pcts.std()
    )


@pytest.mark.parametrize(("replicates", "is_close"), [(1000, True), (1, False)])
def test_interval_accuracy_depends_on_replicates_when_one_school_dominates(
    spark, replicates, is_close
):
    totals = np.array([3000] + [20] * 150)
    good_counts = np.array([2700] + [4, 5, 9] * 50)
    rows = [
        ("utara", str(idx), "baik" if n < good_counts[idx] else "sedang")
        for idx in range(151)
        for n in range(totals[idx])
    ]
    silver_df = spark.createDataFrame(
        rows, ["provinsi", "kode_sekolah", "label_capaian"]
    )
    _, _, good_pct, low, high = performance_intervals(silver_df, replicates).first()
    std_error = (
        100 * math.hypot(*(good_counts - good_pct / 100 * totals)) / totals.sum()
    )
    assert (
        (low, high)
        == pytest.approx(
            (good_pct - 1.96 * std_error, good_pct + 1.96 * std_error),
            abs=0.3 * std_error,
        )
    ) == is_close


def test_intervals_are_deterministic(spark, small_dir):
    silver_df = inputs.silver(spark, small_dir)
    assert_same_rows(
        performance_intervals(silver_df.repartition(7)),
        performance_intervals(silver_df),
    )
