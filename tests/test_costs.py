"""Tests that jobs writing Silver shuffle its rows at most once, with task size independent of release size.

Jobs that publish Silver or merge revisions into it must avoid redundant scans.
"""

from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from chalklake.layers.bronze import read_bronze, store_bronze
from chalklake.layers.gold import publish_gold
from chalklake.layers.revisions import merge_revisions
from chalklake.layers.silver import (
    build_silver,
    clean_rows,
    read_silver,
    rebuild_silver,
    store_silver,
)
from chalklake.operators import cleaning
from chalklake.plans import quality, regions, streams
from tests.support.compare import collect_sorted_rows
from tests.support.costs import measured
from tests.support.plans import settings
from tests.support.tables import (
    LABEL_HEADING,
    make_facts,
    revisions,
    sheet,
    workbooks,
    write_tables,
)
from tests.support.xlsx import make_workbook

SCHOOLS, NOTE_BYTES = 2000, 1000


def make_release_with_large_notes():
    """Build rows whose size is dominated by a synthetic, incompressible note."""
    notes = (Random(seed).randbytes(NOTE_BYTES // 2).hex() for seed in range(SCHOOLS))
    return make_facts(
        *({"kode_sekolah": str(idx), "catatan": note} for idx, note in enumerate(notes))
    )


def measure_task_memory_growth(spark, tmp_path, monkeypatch, job):
    """Return the factor by which the job's peak task memory grows when the input has eight times the rows."""
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 10_000, raising=False)
    peaks = []
    for row_count in (40_000, 320_000):
        release = make_facts(*({"kode_sekolah": str(idx)} for idx in range(row_count)))
        input_dir = write_tables(
            tmp_path / str(row_count),
            bronze_capaian=release,
            silver_prior=make_facts({}),
        )
        with measured(spark) as metrics:
            job(spark, input_dir).collect()
        peaks.append(metrics.task_memory)
    return peaks[1] / peaks[0]


def test_duplicate_rows_and_large_school_do_not_skew_partitions(spark):
    bronze_df = spark.createDataFrame(
        make_facts(*[{}] * 30_000, *({"catatan": str(idx)} for idx in range(4000)))
    )
    with measured(spark) as metrics:
        partition_sizes = [
            size
            for _, size in build_silver(bronze_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 4001 and max(partition_sizes) < 2000
    assert metrics.shuffled_rows < 5000


def test_drilldown_task_memory_does_not_grow_with_release_size(
    spark, tmp_path, monkeypatch
):
    assert (
        measure_task_memory_growth(
            spark, tmp_path, monkeypatch, regions.province_drilldown
        )
        < 1.5
    )


def test_quarantine_task_memory_does_not_grow_with_release_size(
    spark, tmp_path, monkeypatch
):
    assert (
        measure_task_memory_growth(
            spark, tmp_path, monkeypatch, quality.bronze_quarantine
        )
        < 1.5
    )


def test_quarantine_counts_large_and_small_duplicate_groups_exactly(spark, tmp_path):
    release = make_facts(*[{"provinsi": None}] * 20_000, *[{}] * 3, {"catatan": "once"})
    quarantine_df = quality.bronze_quarantine(
        spark, write_tables(tmp_path, bronze_capaian=release)
    )
    counts = sorted(collect_sorted_rows(quarantine_df.select("reason", "dropped_rows")))
    assert counts == [("no_province", 1), ("repeat", 2), ("repeat", 19_999)]


def test_silver_rebuild_reads_one_full_bronze_file_per_task(spark, lake):
    store_bronze(
        spark.createDataFrame(make_release_with_large_notes()).repartition(6), lake
    )
    # Make each small file cost as much as a full-size one, and stop Spark shrinking splits to fill idle cores.
    with settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "16m",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        assert (
            rebuild_silver(
                read_bronze(spark, lake).withColumn("task", spark_partition_id()), lake
            )
            == SCHOOLS
        )
    assert read_silver(spark, lake).select("task").distinct().count() == 6


def test_merge_shuffles_only_keys_of_existing_rows(spark, lake):
    store_silver(
        clean_rows(spark.createDataFrame(make_release_with_large_notes())), lake
    )
    withdrawal_df = spark.createDataFrame(
        revisions({"revision_id": 1, "kode_sekolah": "7", "withdrawn": True})
    )
    with measured(spark) as metrics, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}
    ):
        merge_revisions(withdrawal_df, lake)
    assert read_silver(spark, lake).count() == SCHOOLS - 1
    assert metrics.shuffled_bytes < 0.2 * SCHOOLS * NOTE_BYTES


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_merge_deletes_only_withdrawn_rows_at_any_file_position(
    spark, lake, broadcast_limit
):
    existing_keys = [
        (province, f"{province}{idx}") for province in "ab" for idx in range(9000)
    ]
    withdrawn_codes = {f"a{idx}" for idx in (0, 31, 32, 63, 64, 4095, 4096, 8999)} | {
        "b1"
    }
    rows = make_facts(
        *(
            {"provinsi": province, "kode_sekolah": code}
            for province, code in existing_keys
        )
    )
    changes = [
        {"revision_id": idx, "kode_sekolah": code, "withdrawn": True}
        for idx, code in enumerate(withdrawn_codes)
    ]
    store_silver(clean_rows(spark.createDataFrame(rows)).coalesce(1), lake)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        merge_revisions(spark.createDataFrame(revisions(*changes)), lake)
    remaining_keys = collect_sorted_rows(
        read_silver(spark, lake).select("provinsi", "kode_sekolah")
    )
    assert sorted(remaining_keys) == sorted(
        key for key in existing_keys if key[1] not in withdrawn_codes
    )


def test_live_lake_refresh_shuffles_loaded_rows_only_once(spark, tmp_path, lake):
    report_sheet = sheet(
        [None, "A.1 x"], ["Kode Sekolah", LABEL_HEADING], ["new", "Baik"]
    )
    input_dir = write_tables(
        tmp_path / "inbox",
        bronze_capaian=make_release_with_large_notes(),
        capaian_revisions=revisions({"revision_id": 1, "kode_sekolah": "7"}),
        workbooks=workbooks(make_workbook({"Timur": report_sheet})),
    )
    with measured(spark) as metrics:
        streams.live_lake_refresh(spark, input_dir, lake.root)
    assert read_silver(spark, lake).count() == SCHOOLS + 1
    assert metrics.shuffled_bytes < 1.5 * SCHOOLS * NOTE_BYTES


def test_publishing_reads_silver_once_for_all_marts(spark, lake):
    store_silver(
        clean_rows(spark.createDataFrame(make_release_with_large_notes())), lake
    )
    with measured(spark) as metrics:
        publish_gold(read_silver(spark, lake), lake)
    assert SCHOOLS <= metrics.read_rows < 1.1 * SCHOOLS


def test_merge_does_not_rescan_for_row_counts(spark, lake):
    store_silver(
        clean_rows(spark.createDataFrame(make_facts({}, {"kode_sekolah": "003"}))), lake
    )
    with measured(spark) as metrics:
        merge_revisions(spark.createDataFrame(revisions({"revision_id": 1})), lake)
    assert metrics.scans <= 13
