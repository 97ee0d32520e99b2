"""Tests for Silver appends, merges, reloads and compaction, including interleaved writes and failure recovery."""

import math
from collections import Counter

import pytest

from chalklake.layers import updates
from chalklake.layers.bronze import read_bronze, store_bronze
from chalklake.layers.reload import reload_sheet
from chalklake.layers.revisions import merge_revisions
from chalklake.layers.silver import (
    build_silver,
    clean_rows,
    read_silver,
    rebuild_silver,
    store_silver,
)
from chalklake.layers.updates import (
    DATA_FILE,
    append_silver,
    compact_silver,
    read_silver_with_row_positions,
)
from chalklake.plans import streams
from chalklake.sources import storage
from chalklake.streaming import live
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import list_data_files
from tests.support.tables import (
    LABEL_HEADING,
    make_facts,
    revisions,
    sheet,
    workbooks,
    write_tables,
)
from tests.support.xlsx import make_workbook


def read_silver_labels(spark, lake):
    return collect_sorted_rows(
        read_silver(spark, lake).select("provinsi", "kode_sekolah", "label_capaian")
    )


def make_report_card_sheet(*rows, further=()):
    return sheet([None, "A.1 x"], ["Kode Sekolah", LABEL_HEADING, *further], *rows)


def test_batch_stream_and_merge_write_to_same_silver_table(spark, tmp_path, lake):
    def stream_to_silver(*rows):
        streams.stream_bronze_to_silver(
            spark,
            write_tables(tmp_path / "inbox", bronze_capaian=make_facts(*rows)),
            lake.root,
        )

    store_silver(
        build_silver(spark.createDataFrame(make_facts({"kode_sekolah": "001"}))), lake
    )
    stream_to_silver({}, {"kode_sekolah": "003"})
    merge_revisions(
        spark.createDataFrame(revisions({"revision_id": 1, "label_capaian": "Kurang"})),
        lake,
    )
    stream_to_silver(
        {"label_capaian": "Late"}, {"kode_sekolah": "004", "provinsi": "Timur"}
    )
    expected_utara_rows = [
        ("utara", "001", "baik"),
        ("utara", "002", "kurang"),
        ("utara", "003", "baik"),
    ]
    assert read_silver_labels(spark, lake) == [
        ("timur", "004", "baik"),
        *expected_utara_rows,
    ]


def test_silver_rebuild_includes_streamed_bronze_until_batch_load_overwrites_it(
    spark, tmp_path, lake
):
    def ingest_and_rebuild_silver(school_code):
        workbook_table = workbooks(
            make_workbook({"Timur": make_report_card_sheet([school_code, "Baik"])}),
            first_id=int(school_code),
        )
        streams.stream_workbooks_to_bronze(
            spark, write_tables(tmp_path / "inbox", workbooks=workbook_table), lake.root
        )
        rebuild_silver(read_bronze(spark, lake), lake)
        return read_silver_labels(spark, lake)

    assert ingest_and_rebuild_silver("007") == [("timur", "007", "baik")]
    store_bronze(spark.createDataFrame(make_facts({})), lake)
    assert ingest_and_rebuild_silver("008") == [
        ("timur", "008", "baik"),
        ("utara", "002", "baik"),
    ]


def test_append_is_idempotent_across_failures_and_retries(spark, lake, monkeypatch):
    df = clean_rows(spark.createDataFrame(make_facts({}, {"provinsi": "a/b 50%"})))
    store_silver(df.limit(0), lake)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "publish_files", lambda *args: 1 / 0)
        append_silver(df, lake, "first")
    for _ in range(2):
        append_silver(df, lake, "first")
    assert_same_rows(read_silver(spark, lake, df.schema), df)


def test_compaction_recovers_from_failed_partition_swap_without_further_rewrites(
    spark, lake, monkeypatch
):
    def truncate_partition_and_fail(df, path, **options):
        df.limit(0).drop("provinsi").write.parquet(f"{path}/provinsi=01", "overwrite")
        raise OSError("lost in the middle of the swap")

    def make_batch(**row_counts):
        records = [
            {"provinsi": province.replace("_", "0")}
            for province, row_count in row_counts.items()
            for _ in range(row_count)
        ]
        return clean_rows(spark.createDataFrame(make_facts(*records))).coalesce(1)

    for batch_id in range(4):
        append_silver(make_batch(_1=6, few=1), lake, str(batch_id))
    append_silver(make_batch(tidy=15, huge=45), lake, "last")
    labels_before = read_silver_labels(spark, lake)
    already_compact_files = {
        path for path in list_data_files(lake.silver) if "tidy" in path
    }
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(updates, "replace_partitions", truncate_partition_and_fail)
        compact_silver(spark, lake, 10)

    assert compact_silver(spark, lake, 10) == []
    assert read_silver_labels(
        spark, lake
    ) == labels_before and already_compact_files < list_data_files(lake.silver)
    rows_per_file = Counter(
        collect_sorted_rows(
            read_silver_with_row_positions(spark, lake).select("provinsi", DATA_FILE)
        )
    )
    max_files_by_province = {
        province: math.ceil(row_count / 10)
        for province, row_count in Counter(row[0] for row in labels_before).items()
    }
    assert max(rows_per_file.values()) <= 20 and Counter(
        province for province, _ in rows_per_file
    ) <= Counter(max_files_by_province)


def test_sheet_reload_overwrites_only_its_province_partitions(spark, lake):
    store_silver(
        build_silver(spark.createDataFrame(make_facts({}, {"provinsi": "Timur"}))), lake
    )
    unaffected_files = {
        path for path in list_data_files(lake.silver) if "timur" in path
    }
    # Two of these sheets are intentionally corrupt.
    contents = make_workbook(
        {"Utara": make_report_card_sheet(["005", "Sedang"]), "Timur": "<row"}
    ), make_workbook({"Utara": "<row"})
    for sheet_name in ("utara", "Utara", "Utara"):
        reload_sheet(spark.createDataFrame(workbooks(*contents)), sheet_name, lake)
    assert read_silver_labels(spark, lake) == [
        ("timur", "002", "baik"),
        ("utara", "005", "sedang"),
    ]
    assert unaffected_files < list_data_files(lake.silver)
    assert spark.read.parquet(lake.report("sheet_preview")).count() == 1
    quarantined_df = spark.read.parquet(lake.quarantine("reloaded_sheets"))
    assert collect_sorted_rows(quarantined_df.select("workbook_id", "sheet")) == [
        (2, "Utara")
    ]


def test_live_refresh_resumes_and_deduplicates_across_schema_changes(
    spark, tmp_path, lake, monkeypatch
):
    def append_and_fail(*args):
        append_silver(*args)
        raise OSError("stopped before the batch was committed")

    revision_table = revisions(
        {"revision_id": 1, "kode_sekolah": "004", "withdrawn": True}
    )
    initial_workbooks = workbooks(
        make_workbook({"Timur": make_report_card_sheet(["003", "Baik"])})
    )
    input_dir = write_tables(
        tmp_path / "inbox",
        bronze_capaian=make_facts({}),
        capaian_revisions=revision_table,
        workbooks=initial_workbooks,
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(live, "append_silver", append_and_fail)
        streams.live_lake_refresh(spark, input_dir, lake.root)
    streams.live_lake_refresh(spark, input_dir, lake.root)

    sheet_with_extra_column = make_report_card_sheet(
        ["003", "Baik"], ["004", "Baik"], ["005", "Baik", "1"], further=["Peringkat"]
    )
    write_tables(
        tmp_path / "inbox",
        workbooks=workbooks(
            make_workbook({"Timur": sheet_with_extra_column}), first_id=2
        ),
    )
    streams.live_lake_refresh(spark, input_dir, lake.root)
    silver_df = read_silver(spark, lake).select("kode_sekolah", "peringkat")
    assert collect_sorted_rows(silver_df) == [
        ("002", None),
        ("003", None),
        ("005", "1"),
    ]
