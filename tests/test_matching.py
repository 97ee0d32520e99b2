"""Tests for matching regions and indicators to official reference data, and for cross-release consistency checks."""

import pytest

from chalklake.analysis import matching
from chalklake.analysis.districts import red_share_autocorrelation
from chalklake.analysis.identity import find_reassigned_codes
from chalklake.analysis.releases import change_contradictions
from chalklake.layers.silver import clean_rows
from chalklake.schema import REGION_KEY
from tests.support.compare import assert_same_rows
from tests.support.tables import make_facts

REGISTER = [
    (1, "Utara", "Kota Alfa"),
    (2, "Utara", "Kab. Kembar"),
    (3, "Timur", "Kab. Kembar"),
    (4, "Timur", "Ujung"),
]
PLACES = [
    ("utara", "kota alfa", "utara", "official"),
    ("utara", "kota alpha", "utara", "official"),
    ("prov. timur", "kab. kembar", "timur", "by_name"),
    ("01", "kota alfa", "utara", "by_district"),
    ("tidak diketahui", "kota alfa", "utara", "by_district"),
    ("tidak diketahui", "kab. kembar", None, None),
]


@pytest.fixture
def register(spark):
    return spark.createDataFrame(REGISTER, ["district_id", *REGION_KEY])


def release(spark, columns, *rows):
    return spark.createDataFrame(
        make_facts(*(dict(zip(columns.split(), row)) for row in rows))
    )


def test_province_is_matched_by_name_or_unique_district(spark, register):
    bronze_df = release(spark, "provinsi kabupaten_kota", *PLACES)
    assert_same_rows(
        matching.match_province_names(bronze_df, register).drop("row_count"), PLACES
    )


def test_official_performance_counts_every_distinct_row(spark, register):
    bronze_df = release(
        spark,
        "label_capaian provinsi kabupaten_kota",
        *(("Baik\t", *place) for place in PLACES * 2)
    )
    expected = [
        (*REGISTER[0], 3, 4, 4),
        (*REGISTER[2], 1, 1, 1),
        (None, None, None, 0, 1, 1),
    ]
    assert_same_rows(
        matching.official_performance(bronze_df, register),
        [(*row, 0, 100.0) for row in expected],
    )


def test_indicators_are_matched_by_leading_code(spark):
    cases = [
        ("A.1", "A.1 Literasi", "A.1", "official"),
        ("A.1", "A.1 Membaca", "A.1", "reworded"),
        ("a.1\nLiterasi", None, "A.1", "malformed_code"),
        (None, "A.1 Literasi", "A.1", "malformed_code"),
        ("A.10", "A.1 Literasi", None, "not_in_catalog"),
        ("A.1.2b", None, None, "not_in_catalog"),
    ]
    silver_df, catalog_df = (
        release(spark, "kode_indikator indikator", *rows) for rows in (cases, cases[:1])
    )
    assert_same_rows(
        matching.match_indicators(silver_df, catalog_df).drop(
            "row_count", "official_heading"
        ),
        cases,
    )


def test_autocorrelation_is_one_for_similar_neighbours_and_minus_one_for_dissimilar(
    spark, register
):
    red_districts = {"like": {1, 2}, "unlike": {1, 3}, "even": set()}
    rows = [
        (*region, code, "Kurang" if district_id in red_ids else "Baik")
        for code, red_ids in red_districts.items()
        for district_id, *region in REGISTER
    ]
    silver_df = clean_rows(
        release(spark, "provinsi kabupaten_kota kode_indikator label_capaian", *rows)
    )
    borders_df = spark.createDataFrame(
        [(1, 2), (2, 1), (4, 3), (4, 4), (4, 9)], ["district_id", "neighbor_id"]
    )
    expected = [("like", 4, 2, 1.0), ("unlike", 4, 2, -1.0), ("even", 4, 2, None)]
    assert_same_rows(
        red_share_autocorrelation(silver_df, register, borders_df), expected
    )


def test_reported_changes_are_validated_against_old_and_new_scores(spark):
    old_df = release(
        spark,
        "kode_sekolah nilai_capaian",
        ("1", "50"),
        ("1", "50,0"),
        ("2", "10"),
        ("2", "90"),
    )
    consistent = ["5,1", " NAIK"]
    contradictory = ["-5", "Turun", "Tetap"]
    unchecked = ["Tidak Tersedia", None]
    reported_rows = [
        (school, "55", change)
        for school in "12"
        for change in consistent + contradictory + unchecked
    ]
    new_df = release(
        spark,
        "kode_sekolah nilai_capaian perubahan_capaian",
        *reported_rows,
        ("1", "49,6", "tetap")
    )
    assert_same_rows(change_contradictions(old_df, new_df), [("1", 6, 3, 50.0)])


def test_reassigned_codes_form_a_chain_excluding_recoded_schools_and_outlier_rows(
    spark,
):
    columns = "nama_satuan_pendidikan kode_sekolah"
    old_df = release(spark, columns, *["a2", "b3", "c3", "d8", "e5"] * 2, "e1")
    new_df = release(spark, columns, *["a1", "b2", "c3", "d4", "e5"] * 2, "c5")
    expected = [("1", "a", "2", "1", 3), ("2", "b", "3", "1", 3)]
    assert_same_rows(find_reassigned_codes(old_df, new_df).drop(*REGION_KEY), expected)
