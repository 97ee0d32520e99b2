"""Test that streaming results match batch results regardless of input batching, ordering, redelivery or replay."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from chalklake.errors import SchemaError
from chalklake.layers.bronze import read_streamed_bronze
from chalklake.layers.silver import read_silver
from chalklake.plans import streams
from chalklake.plans.statements import load_statement
from chalklake.sources.tables import stream_table
from chalklake.streaming import revisions
from chalklake.streaming.layers import silver_writer
from chalklake.streaming.runner import run_available_now, start
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.plans import list_data_files
from tests.support.tables import (
    LABEL_HEADING,
    make_facts,
    sheet,
    workbooks,
    write_tables,
)
from tests.support.xlsx import make_workbook

STREAM_SOURCE_TABLES = {
    streams.stream_bronze_to_silver: "bronze_capaian",
    streams.stream_region_performance: "silver_prior",
    streams.stream_current_labels: "capaian_revisions",
    streams.stream_daily_revisions: "capaian_revisions",
    streams.stream_downgrade_alerts: "capaian_revisions",
}


def delete_last_commit(lake):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    (commits_dir,) = Path(lake.root).glob("state/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / file_name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES)
def test_stream_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, lake, monkeypatch, job
):
    monkeypatch.setattr(revisions, "BATCHES_PER_COMPACTION", 2)
    source_name = STREAM_SOURCE_TABLES[job]
    input_dir = tmp_path / "inbox"
    if source_name != "bronze_capaian":
        write_tables(
            input_dir,
            bronze_capaian=pq.read_table(f"{awkward_dir}/bronze_capaian.parquet"),
        )
    source_table = pq.read_table(f"{awkward_dir}/{source_name}.parquet")
    shuffled_indices = Random(0).sample(range(len(source_table)), len(source_table))

    for batch_idx in range(3):
        if batch_idx == 2:
            delete_last_commit(lake)
        result_df = job(
            spark,
            write_tables(
                input_dir,
                **{source_name: source_table.take(shuffled_indices[batch_idx::3])},
            ),
            lake.root,
        )
    assert_same_rows(result_df, run_sql(load_statement(job.__name__), awkward_dir))


def test_workbooks_are_ingested_exactly_once_with_schema_evolution(
    spark, tmp_path, lake
):
    first_workbook, second_workbook = (
        make_workbook({"Utara": sheet(["A.1 x"], [metric], ["v"])})
        for metric in (LABEL_HEADING, "Peringkat")
    )
    for workbook_id, content in enumerate([None, first_workbook, second_workbook], 1):
        if content == second_workbook:
            delete_last_commit(lake)
        input_dir = write_tables(
            tmp_path / "inbox", workbooks=workbooks(content, first_id=workbook_id)
        )
        assert (
            streams.stream_workbooks_to_bronze(spark, input_dir, lake.root).count()
            == workbook_id - 1
        )

    bronze_df = read_streamed_bronze(spark, lake).select(
        "workbook_id", "label_capaian", "peringkat"
    )
    assert collect_sorted_rows(bronze_df) == [(2, "v", None), (3, None, "v")]
    quarantined_df = spark.read.parquet(lake.quarantine("streamed_sheets"))
    assert collect_sorted_rows(quarantined_df.select("workbook_id", "reason")) == [
        (1, "read_error")
    ]


def test_bulk_duplicates_are_dropped_before_stateful_deduplication(
    spark, tmp_path, lake
):
    input_dir = write_tables(
        tmp_path, bronze_capaian=make_facts(*[{}] * 30_000, {"catatan": "other"})
    )
    query = start(
        spark,
        silver_writer(stream_table(spark, input_dir, "bronze_capaian"), lake).trigger(
            availableNow=True
        ),
    )
    query.awaitTermination()
    assert read_silver(spark, lake).count() == 2
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_files_per_province_limits_output_files_per_batch(spark, tmp_path, lake):
    input_dir = write_tables(
        tmp_path, bronze_capaian=make_facts(*({"catatan": str(i)} for i in range(100)))
    )
    run_available_now(
        spark,
        silver_writer(
            stream_table(spark, input_dir, "bronze_capaian"), lake, files_per_province=1
        ),
    )
    assert (read_silver(spark, lake).count(), len(list_data_files(lake.silver))) == (
        100,
        1,
    )


def test_missing_province_column_raises_before_stream_starts(spark, small_dir, lake):
    with pytest.raises(SchemaError):
        silver_writer(
            stream_table(spark, small_dir, "bronze_capaian").drop("provinsi"), lake
        )
