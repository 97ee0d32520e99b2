"""Tests for cleaning Bronze into Silver and aggregating Silver into the Gold marts."""

from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chalklake.errors import SchemaError
from chalklake.layers import gold
from chalklake.layers.silver import (
    build_silver,
    read_silver,
    rebuild_silver,
    replace_silver,
    store_silver,
    with_typed_values,
)
from chalklake.sources.database import Database
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import list_province_partitions
from tests.support.tables import make_facts

SCHEMA = (
    "provinsi string, kabupaten_kota string, jenis_satuan_pendidikan string, "
    "indikator string, kode_indikator string, label_capaian string"
)
READING = ("A.1 Literasi", "A.1")
COUNTING = ("A.2 Numerasi", "A.2")
DIRTY_BRONZE = [
    ("Utara", "Kota A", "SD", *READING, "Baik"),
    ("Utara", "Kota A", "SD", *READING, "Baik"),
    (" UTARA ", "kota a", "SD", *READING, "BAIK "),
    ("Utara", "Kota A", "sd", *COUNTING, "Kurang"),
    ("Utara", "Kota A", None, *COUNTING, "Rendah"),
    ("Utara", "Kota A", "SD", *COUNTING, "Tinggi"),
    ("Utara", "Kota A", "SD", *COUNTING, None),
    ("Timur", "  ", "SMP", *READING, "Kurang"),
    ("Timur", "Kota B", "SMP", *READING, "Baik\t"),
    (None, "Kota X", "SD", *READING, "Baik"),
    ("Tidak Diketahui", "Kota X", "SD", *READING, "Baik"),
]


@pytest.fixture
def silver(spark):
    return build_silver(spark.createDataFrame(DIRTY_BRONZE, SCHEMA))


def test_label_distribution_keeps_near_duplicates_raw_school_types_and_tabs(silver):
    expected = [
        ("utara", "SD", "baik", 2),
        ("utara", "SD", "tinggi", 1),
        ("utara", "SD", "tidak diketahui", 1),
        ("utara", "sd", "kurang", 1),
        ("utara", None, "rendah", 1),
        ("timur", "SMP", "kurang", 1),
        ("timur", "SMP", "baik\t", 1),
    ]
    assert_same_rows(gold.label_distribution(silver), expected)


def test_critical_issues_keep_unknown_districts(silver):
    expected = [
        ("utara", "kota a", "A.2", "A.2 Numerasi", 2),
        ("timur", "tidak diketahui", "A.1", "A.1 Literasi", 1),
    ]
    assert_same_rows(gold.critical_issues(silver), expected)


def test_region_performance_divides_before_multiplying(silver):
    assert collect_sorted_rows(gold.region_performance(silver)) == [
        ("timur", "kota b", 1, 0, 0, 0.0),
        ("timur", "tidak diketahui", 1, 0, 1, 0.0),
        ("utara", "kota a", 6, 2, 2, 33.33333333333333),
    ]


def test_good_and_red_labels_are_configurable(silver):
    performance_df = gold.region_performance(
        silver, by=["provinsi"], good=["baik", "tinggi"], red=["rendah"]
    )
    assert collect_sorted_rows(performance_df) == [
        ("timur", 2, 0, 0, 0.0),
        ("utara", 6, 3, 1, 50.0),
    ]


def test_missing_province_column_raises_before_any_write(spark, lake):
    with pytest.raises(SchemaError):
        store_silver(
            build_silver(
                spark.createDataFrame([("Utara", "x")], ["Provinsi", "catatan"])
            ),
            lake,
        )
    assert not Path(lake.root).exists()


@pytest.mark.parametrize(
    ("rows", "stored", "report"),
    [
        (DIRTY_BRONZE, 8, "built from 11 Bronze rows"),
        (DIRTY_BRONZE[-2:], 0, "No Bronze row reached Silver"),
    ],
)
def test_rebuild_silver_logs_input_summary(spark, lake, caplog, rows, stored, report):
    with caplog.at_level("INFO", "chalklake"):
        assert rebuild_silver(spark.createDataFrame(rows, SCHEMA), lake) == stored
    assert report in caplog.text


def test_replace_silver_drops_provinces_missing_from_new_release(spark, lake):
    old_df, new_df = (
        spark.createDataFrame(make_facts(*({"provinsi": name} for name in names)))
        for names in ("aab", "bbc")
    )
    store_silver(old_df, lake)
    assert collect_sorted_rows(replace_silver(new_df, lake)) == [
        ("a", 2, 0, "removed"),
        ("b", 1, 2, "replaced"),
        ("c", 0, 1, "added"),
    ]
    assert list_province_partitions(lake.silver) == {"b", "c"}
    assert_same_rows(read_silver(spark, lake).select(*new_df.columns), new_df)


def test_store_silver_preserves_blank_provinces(spark, lake):
    input_df = spark.createDataFrame(make_facts({"provinsi": ""}, {"provinsi": " "}))
    store_silver(input_df, lake)
    assert_same_rows(read_silver(spark, lake, input_df.schema), input_df)


def test_publishing_is_idempotent_in_lake_and_database(spark, silver, lake):
    database = Database.embedded(spark)
    expected = gold.union_marts(gold.build_gold(silver)).toArrow()
    for _ in range(2):
        gold.publish_gold(silver, lake, database)
    assert_same_rows(gold.union_marts(gold.read_gold(spark, lake)), expected)
    assert_same_rows(gold.union_marts(gold.read_gold_tables(spark, database)), expected)


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_published_marts_match_build_gold_for_null_empty_and_duplicate_keys(
    spark, lake, caplog, copies
):
    key_overrides = [{name: value} for name in gold.MART_KEYS for value in (None, "")]
    rows = [
        {"label_capaian": label, **override}
        for label in ("baik", "sedang", "kurang", "rendah")
        for override in key_overrides
    ]
    input_df = spark.createDataFrame(make_facts(*rows * copies))
    with caplog.at_level("INFO", "chalklake"):
        gold.publish_gold(input_df, lake)
    assert collect_sorted_rows(
        gold.union_marts(gold.read_gold(spark, lake))
    ) == collect_sorted_rows(gold.union_marts(gold.build_gold(input_df)))
    assert f"built from {len(rows) * copies} Silver rows" in caplog.text


def test_scores_and_changes_are_parsed_strictly(spark):
    cases = [
        ("007", 7.0, 7.0, "naik"),
        (" 1,5 ", 1.5, 1.5, "naik"),
        ("100.00000000000000000001", None, 100.0, "naik"),
        ("-2.5", None, -2.5, "turun"),
        ("-0", None, 0.0, "tetap"),
        (" TURUN", None, None, "turun"),
        *(
            (text, None, None, None)
            for text in ("4e1", "61.5%", "+2", "5.", "5\n", "NaN", "", None)
        ),
    ]
    df = spark.createDataFrame(
        make_facts(
            *({"nilai_capaian": text, "perubahan_capaian": text} for text, *_ in cases)
        )
    )
    assert_same_rows(
        with_typed_values(df).select("nilai_capaian", "nilai", "perubahan", "arah"),
        cases,
    )


_KEY_STRATEGY = st.sampled_from(["a", " A", "É", "", None, "Tidak Diketahui"])
_LABEL_STRATEGY = st.sampled_from(
    ["Baik", "baik ", "Kurang", "RENDAH", "kurang\t", None]
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            _KEY_STRATEGY,
            _KEY_STRATEGY,
            _KEY_STRATEGY,
            st.just("A.1 x"),
            st.just("A.1"),
            _LABEL_STRATEGY,
        ),
        max_size=40,
    )
)
def test_mart_totals_reconcile_with_silver_row_counts(spark, rows):
    marts_pdf = gold.union_marts(
        gold.build_gold(build_silver(spark.createDataFrame(rows * 2, SCHEMA)))
    ).toPandas()
    label_counts = Counter(
        (row[-1] or "").strip(" ").lower()
        for row in set(rows)
        if row[0] in ("a", " A", "É")
    )
    assert (
        marts_pdf.jumlah_indikator.sum()
        == marts_pdf.total_indikator.sum()
        == label_counts.total()
    )
    assert (
        marts_pdf.jumlah_isu_kritis.sum()
        == marts_pdf.indikator_buruk.sum()
        == label_counts["kurang"] + label_counts["rendah"]
    )
    assert marts_pdf.indikator_baik.sum() == label_counts["baik"]
