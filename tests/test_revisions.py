"""Tests for merging revisions into Silver, updating the mart incrementally and building label history."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from chalklake.errors import ChalklakeError
from chalklake.layers import incremental
from chalklake.layers import revisions as merging
from chalklake.layers.gold import REGION_PERFORMANCE
from chalklake.layers.incremental import PerformanceLedger
from chalklake.layers.revisions import label_history, merge_revisions
from chalklake.layers.silver import build_silver, clean_rows, read_silver, store_silver
from chalklake.plans import inputs
from chalklake.plans.statements import load_statement
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.plans import list_data_files, get_physical_plan, settings
from tests.support.tables import make_facts, timestamp_at_hour, revisions, write_tables

RELEASE = make_facts(
    {},
    {"catatan": "again"},
    {"kode_sekolah": None},
    {"kode_sekolah": "003", "provinsi": "Timur"},
)


@pytest.fixture
def stored(spark, lake):
    store_silver(build_silver(spark.createDataFrame(RELEASE)), lake)
    return lake


def merge_and_read_labels(spark, lake, *changes):
    merge_revisions(spark.createDataFrame(revisions(*changes)), lake)
    return collect_sorted_rows(
        read_silver(spark, lake).select("provinsi", "kode_sekolah", "label_capaian")
    )


def test_latest_revision_replaces_matching_rows_without_rewriting_other_partitions(
    spark, stored
):
    changes = [
        {
            "revision_id": 1,
            "revised_at": timestamp_at_hour(5),
            "label_capaian": "Sedang",
        },
        {
            "revision_id": 2,
            "revised_at": timestamp_at_hour(5),
            "label_capaian": "Kurang",
            "provinsi": "Barat",
        },
        {"revision_id": 3, "revised_at": None, "withdrawn": True},
        {"revision_id": 4, "revised_at": timestamp_at_hour(9), "provinsi": " "},
        {"revision_id": 5, "kode_sekolah": None, "withdrawn": True},
    ]
    unaffected_files = {
        path for path in list_data_files(stored.silver) if "timur" in path
    }
    expected = [
        ("barat", "002", "kurang"),
        ("timur", "003", "baik"),
        ("utara", None, "baik"),
    ]
    assert merge_and_read_labels(spark, stored, *changes) == expected
    assert merge_and_read_labels(spark, stored, *changes) == expected
    assert unaffected_files < list_data_files(stored.silver)


def test_emptying_province_does_not_rewrite_other_partitions(spark, stored):
    unaffected_files = {
        path for path in list_data_files(stored.silver) if "utara" in path
    }
    remaining_rows = merge_and_read_labels(
        spark, stored, {"revision_id": 1, "kode_sekolah": "003", "withdrawn": True}
    )
    assert [province for province, *_ in remaining_rows] == ["utara"] * 3
    assert unaffected_files < list_data_files(stored.silver)


def test_late_arriving_stale_revision_is_ignored_until_new_release(spark, stored):
    newer = [{"label_capaian": "Sedang"}, {"kode_sekolah": "003", "withdrawn": True}]
    older = [
        {"revision_id": 8},
        {"revision_id": 9, "kode_sekolah": "003", "revised_at": None},
    ]
    merged_rows = merge_and_read_labels(
        spark,
        stored,
        *(
            {"revision_id": i, "revised_at": timestamp_at_hour(5), **row}
            for i, row in enumerate(newer)
        )
    )
    files_before = list_data_files(stored.silver)
    assert merge_and_read_labels(spark, stored, *older) == merged_rows
    assert list_data_files(stored.silver) == files_before

    store_silver(build_silver(spark.createDataFrame(RELEASE)), stored)
    assert merge_and_read_labels(spark, stored, *older) == [
        ("utara", "002", "baik"),
        ("utara", "003", "baik"),
        ("utara", None, "baik"),
    ]


def test_merge_distributes_skewed_key_across_partitions(spark, lake, monkeypatch):
    def capture_partition_sizes(df, *_):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        )

    partition_sizes = []
    codes = ["hot"] * 2000 + [None] * 2000 + [str(code) for code in range(2000)]
    store_silver(
        clean_rows(
            spark.createDataFrame(
                make_facts(*({"kode_sekolah": code} for code in codes))
            )
        ),
        lake,
    )
    monkeypatch.setattr(merging, "ROWS_PER_BLOCK", 50)
    monkeypatch.setattr(merging, "replace_provinces", capture_partition_sizes)
    unoptimized_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, {**unoptimized_conf, "spark.sql.shuffle.partitions": "16"}):
        merge_and_read_labels(spark, lake, {"revision_id": 1, "kode_sekolah": "7"})
    assert sum(partition_sizes) == len(codes) and max(partition_sizes) < 1000


def read_region_performance(spark, lake):
    return spark.read.parquet(lake.gold(REGION_PERFORMANCE.folder))


def test_mart_is_updated_after_each_edge_case_batch_in_backlog(
    spark, lake, monkeypatch
):
    def publish_spy(ledger):
        original_publish(ledger)
        snapshots.append(
            [
                row[:5]
                for row in collect_sorted_rows(read_region_performance(spark, lake))
            ]
        )

    red_label = {
        "revision_id": 2,
        "revised_at": timestamp_at_hour(5),
        "label_capaian": "Kurang",
    }
    region_change = {
        "revision_id": 3,
        "revised_at": None,
        "kode_sekolah": "003",
        "kabupaten_kota": None,
        "label_capaian": None,
    }
    stale = {"revision_id": 9, "revised_at": None, "withdrawn": True}
    null_key = {"revision_id": 4, "kode_sekolah": None, "withdrawn": True}
    withdrawal = {"revision_id": 5, "kode_sekolah": "003", "withdrawn": True}
    backlog = [
        [red_label, red_label, region_change],
        [],
        [stale, null_key, withdrawal],
        [red_label, region_change],
    ]
    ledger = PerformanceLedger(spark, lake, "2025")
    snapshots = []
    original_publish = PerformanceLedger._publish
    ledger.open(build_silver(spark.createDataFrame(RELEASE)))
    monkeypatch.setattr(PerformanceLedger, "_publish", publish_spy)
    ledger.apply(*(spark.createDataFrame(revisions(*batch)) for batch in backlog))
    city_row = ("utara", "kota a", 2, 1, 1)
    unknown_row = ("utara", "tidak diketahui", 1, 0, 0)
    assert snapshots == [
        [city_row, unknown_row],
        [city_row, unknown_row],
        [city_row],
        [city_row],
    ]


def test_uncommitted_batch_is_reapplied(spark, lake):
    ledger = PerformanceLedger(spark, lake, "2025")
    silver_df = build_silver(spark.createDataFrame(RELEASE))
    batch_df = spark.createDataFrame(
        revisions({"revision_id": 1, "kode_sekolah": "003", "label_capaian": "Kurang"})
    )
    ledger.open(silver_df)
    markers_before = set(Path(lake.root).rglob("_SUCCESS"))
    ledger.apply(batch_df)
    (commit_marker,) = set(Path(lake.root).rglob("_SUCCESS")) - markers_before
    commit_marker.unlink()
    ledger.apply(batch_df)
    assert collect_sorted_rows(read_region_performance(spark, lake)) == [
        ("utara", "kota a", 4, 3, 1, 75.0)
    ]
    with pytest.raises(ChalklakeError, match="already"):
        ledger.open(silver_df)


def test_batch_scans_only_clusters_of_affected_schools(spark, lake, monkeypatch):
    def materialize_spy(df):
        plans.append(get_physical_plan(df, "formatted"))
        return original_materialize(df)

    ledger = PerformanceLedger(spark, lake, "2025")
    plans = []
    original_materialize = incremental.materialize
    ledger.open(build_silver(spark.createDataFrame(RELEASE)))
    monkeypatch.setattr(incremental, "materialize", materialize_spy)
    ledger.apply(spark.createDataFrame(revisions({"revision_id": 1})))
    (scan_plan,) = (plan for plan in plans if "performance_ledger" in plan)
    assert "EqualTo(cluster," in scan_plan


def test_history_merges_consecutive_equal_labels_and_closes_intervals_on_withdrawal(
    spark, tmp_path
):
    labels_by_hour = {
        0: "Baik",
        0.5: " BAIK",
        30: "Baik",
        30.2: "Kurang",
        30.4: "Baik",
        30.6: None,
        31: "Baik",
        99: "Baik",
    }
    changes = [
        {
            "revision_id": i,
            "revised_at": timestamp_at_hour(hour),
            "label_capaian": label,
            "withdrawn": label is None,
        }
        for i, (hour, label) in enumerate(labels_by_hour.items(), 1)
    ]
    superseded = {
        "revision_id": 0,
        "revised_at": timestamp_at_hour(30),
        "label_capaian": "Rendah",
    }
    data_dir = write_tables(
        tmp_path,
        capaian_revisions=revisions(*reversed(changes), changes[0], superseded),
    )
    history_df = label_history(inputs.revisions(spark, data_dir))
    expected = [
        (timestamp_at_hour(0), timestamp_at_hour(30.2), "baik", 3),
        (timestamp_at_hour(30.2), timestamp_at_hour(30.4), "kurang", 1),
        (timestamp_at_hour(30.4), timestamp_at_hour(30.6), "baik", 1),
        (timestamp_at_hour(31), None, "baik", 2),
    ]
    assert_same_rows(history_df.drop("kode_sekolah", "kode_indikator"), expected)


def test_history_of_skewed_key_is_independent_of_partition_boundaries(spark, tmp_path):
    labels = (
        Random(0).choices(["Baik", "Kurang", None], [8, 1, 1], k=300) + ["Baik"] * 100
    )
    changes = [
        {
            "revision_id": i,
            "revised_at": timestamp_at_hour(i / 1000),
            "label_capaian": label,
            "withdrawn": label is None,
        }
        for i, label in enumerate(labels)
    ]
    data_dir = write_tables(tmp_path, capaian_revisions=revisions(*changes))
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "30", "spark.sql.adaptive.enabled": "false"},
    ):
        history = label_history(inputs.revisions(spark, data_dir)).toArrow()
    assert_same_rows(history, run_sql(load_statement("label_history"), data_dir))
