"""Tests for the physical plan properties that the main jobs need in order to scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from chalklake.analysis.regions import reddest_province_breakdown
from chalklake.layers import gold
from chalklake.layers.bronze import build_bronze
from chalklake.layers.lake import Lake
from chalklake.layers.silver import read_silver, store_silver
from chalklake.plans import deliveries, inputs, regions, releases
from chalklake.sheets.reshape import ROWS_PER_BLOCK
from chalklake.sources.tables import read_table
from tests.support.plans import get_physical_plan, settings
from tests.support.tables import LABEL_HEADING, sheet, sheet_rows


@pytest.fixture(scope="module")
def stored_silver(spark, small_dir):
    lake = Lake.at(spark, None)
    store_silver(inputs.prior_silver(spark, small_dir), lake)
    return read_silver(spark, lake)


def get_plan_details(df, field):
    """Return the value of ``field`` for each node in the formatted plan that has it."""
    return re.findall(
        rf"^{field}: (.*)$", get_physical_plan(df, "formatted"), re.MULTILINE
    )


def get_shuffled_columns(df):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df, "formatted")
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_marts_use_column_pruning_and_predicate_pushdown(stored_silver):
    assert get_plan_details(gold.region_performance(stored_silver), "ReadSchema") == [
        "struct<kabupaten_kota:string,label_capaian:string>"
    ]
    assert get_plan_details(gold.critical_issues(stored_silver), "PushedFilters") == [
        "[In(label_capaian, [kurang,rendah])]"
    ]


def test_drilldown_prunes_to_one_partition(stored_silver):
    breakdown_df = reddest_province_breakdown(stored_silver)
    (partition_filters,) = get_plan_details(breakdown_df, "PartitionFilters")
    assert re.search(
        rf"provinsi#.* = {re.escape(breakdown_df.first().provinsi)}\)",
        partition_filters,
    )


def test_report_shuffles_fingerprint_instead_of_unused_columns(spark, small_dir):
    dedupe_columns, _ = get_shuffled_columns(
        regions.region_performance(spark, small_dir)
    )
    assert dedupe_columns == {
        "provinsi",
        "kabupaten_kota",
        "label_capaian",
        "fingerprint_1",
        "fingerprint_2",
    }


def test_duplicate_insensitive_job_prunes_unused_columns(spark, small_dir):
    schemas = get_plan_details(
        releases.label_transitions(spark, small_dir), "ReadSchema"
    )
    assert sorted(schema.count(":") for schema in schemas) == [3, 4]


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_physical_plan(regions.top_bottom_regions(spark, small_dir)),
    )


def test_filter_does_not_reparse_csv_records(spark, small_dir):
    csv_df = deliveries.csv_union_by_name(spark, small_dir)
    baseline_count, filtered_count = (
        get_physical_plan(df).count("regexp_extract")
        for df in (csv_df, csv_df.where("provinsi > 'a'"))
    )
    assert filtered_count == baseline_count


def test_short_sheets_shuffle_once_without_broadcasts_or_python_udfs(spark, small_dir):
    bronze_df, _ = build_bronze(read_table(spark, small_dir, "sheet_rows"))
    assert (
        sum(
            "row_idx" in columns or "ids" in columns
            for columns in get_shuffled_columns(bronze_df)
        )
        == 1
    )
    assert not re.search("Broadcast|Python|Arrow|Pandas", get_physical_plan(bronze_df))


def test_long_sheet_is_distributed_across_partitions(spark):
    data = ([str(i), "Baik"] for i in range(8 * ROWS_PER_BLOCK))
    sheet_rows_df = spark.createDataFrame(
        sheet_rows({"Utara": sheet([None, "A.1"], ["No", LABEL_HEADING], *data)})
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.enabled": "false"},
    ):
        partition_sizes = (
            build_bronze(sheet_rows_df)[0]
            .groupBy(spark_partition_id())
            .count()
            .toPandas()["count"]
        )
    assert partition_sizes.sum() == 8 * ROWS_PER_BLOCK
    assert partition_sizes.max() <= 2 * ROWS_PER_BLOCK
