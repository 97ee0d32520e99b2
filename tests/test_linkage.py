"""Tests for record linkage across releases for schools with no school code."""

import pytest
from pyspark.sql.functions import col, mode, when

from chalklake.analysis.identity import IDENTITY
from chalklake.analysis.linkage import link_uncoded_schools
from chalklake.layers.silver import clean_rows
from chalklake.plans import inputs
from tests.support.tables import make_facts

MISSPELLED = {"name": "SD Negeri 1 Bukut Raya"}
# Each case is (uncoded school, coded schools in the old release, expected status, expected rule).
CASES = {
    "abbreviated": ({"name": "SDN 1 Bukit-Raya"}, [{}], "linked", "same_name"),
    "word added": (
        {"name": "SD Negeri 1 Bukit Raya Baru"},
        [{}],
        "linked",
        "word_added_or_dropped",
    ),
    "misspelled": (MISSPELLED, [{}], "linked", "one_typo"),
    "better of two": ({}, [{}, MISSPELLED], "linked", "same_name"),
    "far namesakes": (
        {},
        [MISSPELLED, {"kabupaten_kota": "Hulu"}, {"kabupaten_kota": "Hilir"}],
        "linked",
        "one_typo",
    ),
    "twin district": ({}, [{}, {"provinsi": "Lain"}], "linked", "same_name"),
    "province split": ({"provinsi": "Baru"}, [{}], "linked", "same_name"),
    "district unknown": ({}, [{"kabupaten_kota": None}], "linked", "same_name"),
    "type unknown": ({"jenis_satuan_pendidikan": None}, [{}], "linked", "same_name"),
    "two alike": (
        {"name": "SD Negeri 1 Bukat Raya"},
        [{}, MISSPELLED],
        "ambiguous",
        "one_typo",
    ),
    "other number": ({"name": "SD Negeri 2 Bukit Raya"}, [{}], "unmatched", None),
    "other word": ({"name": "SD Negeri 1 Bukit Hijau"}, [{}], "unmatched", None),
    "other type": ({"jenis_satuan_pendidikan": "SMP"}, [{}], "unmatched", None),
    "other district": ({}, [{"kabupaten_kota": "Far Away"}], "unmatched", None),
}


@pytest.fixture(scope="module")
def links(spark):
    def make_school(case, code, name="SD Negeri 1 Bukit Raya", **overrides):
        region = {"provinsi": case, "kabupaten_kota": case}
        return {
            **region,
            "kode_sekolah": code,
            "nama_satuan_pendidikan": name,
            **overrides,
        }

    new_rows = [
        make_school(case, None, **uncoded) for case, (uncoded, *_) in CASES.items()
    ]
    old_rows = [
        make_school(case, f"{case} {idx}", **coded)
        for case in CASES
        for idx, coded in enumerate(CASES[case][1])
    ]
    links_df = link_uncoded_schools(
        *(
            clean_rows(spark.createDataFrame(make_facts(*rows * 2)))
            for rows in (old_rows, new_rows)
        )
    )
    return links_df.collect()


@pytest.mark.parametrize("case", CASES)
def test_link_has_expected_status_rule_and_code(links, case):
    (link,) = (row for row in links if row.kabupaten_kota == case)
    assert (link.status, link.rule) == CASES[case][2:]
    assert link.linked_kode_sekolah == (
        f"{case} 0" if link.status == "linked" else None
    )


def test_linkage_recovers_masked_codes(spark, medium_dir):
    old_df = inputs.prior_silver(spark, medium_dir)
    new_df = inputs.silver_with_duplicates(spark, medium_dir)
    is_masked = col("kode_sekolah").endswith("7")
    ground_truth_df = (
        new_df.where(is_masked)
        .groupBy(*IDENTITY)
        .agg(mode("kode_sekolah").alias("kode_sekolah"))
    )
    ground_truth_df = ground_truth_df.join(old_df, "kode_sekolah", "left_semi")
    links_df = link_uncoded_schools(
        old_df, new_df.withColumn("kode_sekolah", when(~is_masked, col("kode_sekolah")))
    )
    evaluation_pdf = (
        links_df.where("release = 'new'")
        .join(ground_truth_df, list(IDENTITY))
        .toPandas()
    )
    is_correct = evaluation_pdf.linked_kode_sekolah == evaluation_pdf.kode_sekolah
    assert len(evaluation_pdf) >= 100
    assert is_correct.mean() >= 0.9
    assert is_correct[evaluation_pdf.status == "linked"].mean() >= 0.95


def test_every_uncoded_school_is_listed_once(spark, awkward_dir):
    old_df = inputs.prior_silver(spark, awkward_dir)
    new_df = inputs.silver_with_duplicates(spark, awkward_dir)
    expected = [
        (release, *school)
        for release, df in (("old", old_df), ("new", new_df))
        for school, codes in df.toPandas().groupby(list(IDENTITY)).kode_sekolah
        if codes.isna().all() and school[-1] != "tidak diketahui"
    ]
    assert sorted(
        link_uncoded_schools(old_df, new_df).select("release", *IDENTITY).collect()
    ) == sorted(expected)
