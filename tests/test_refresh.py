"""Tests for the daily refresh pipeline and its failure recovery."""

from dataclasses import replace
from pathlib import Path

import pytest

from chalklake.errors import NothingToLoadError, StepFailedError
from chalklake.layers import gold
from chalklake.layers.lake import Lake
from chalklake.layers.refresh import Refresh, run_pipeline
from chalklake.layers.silver import build_silver
from chalklake.plans.statements import load_statement
from chalklake.sources.database import Database
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import list_data_files
from tests.support.tables import LABEL_HEADING, make_facts, sheet, workbooks
from tests.support.xlsx import make_workbook

STEPS = ["bronze", "silver", *(mart.table for mart in gold.MARTS)]
OLD_RELEASE = make_facts({"provinsi": "Lama", "label_capaian": "Kurang"})
NEW_RELEASE = make_facts({}, {}, {"label_capaian": "Rendah"})


def read_stored_marts(spark, lake):
    return gold.union_marts(gold.read_gold(spark, lake))


def test_pipeline_builds_marts_and_deduplicates_repeated_workbooks(
    spark, tmp_path, lake
):
    data = [
        ["1", "Kota A", "Baik"],
        ["2", "Kota A", "Baik"],
        ["3", "Kota A", "Kurang"],
        ["4", "Kota A", "Sedang"],
    ]
    content = make_workbook(
        {
            "Utara": sheet(
                [None, None, "A.1 x"], ["No", "Kabupaten/Kota", LABEL_HEADING], *data
            )
        }
    )
    (tmp_path / "inbox").mkdir()
    database = Database.embedded(spark)
    for num_copies in (1, 2):
        (tmp_path / "inbox" / f"{num_copies}.xlsx").write_bytes(content)
        report_df = run_pipeline(spark, str(tmp_path / "inbox"), lake.root, database)
        row_counts = (
            report_df.orderBy("ended_at").select("layer", "row_count").collect()
        )
        assert row_counts[:2] + sorted(row_counts[2:]) == list(
            zip(STEPS, [4 * num_copies, 4, 3, 1, 1], strict=True)
        )
        assert report_df.filter(
            "status = 'done' AND seconds > 0 AND rows_per_second > 0"
        ).count() == len(STEPS)
        assert collect_sorted_rows(
            gold.read_gold(spark, lake)["gold_performa_wilayah"]
        ) == [("utara", "kota a", 4, 2, 1, 50.0)]
        assert_same_rows(
            gold.union_marts(gold.read_gold_tables(spark, database)),
            read_stored_marts(spark, lake),
        )


@pytest.mark.parametrize("failing", STEPS)
def test_restart_resumes_from_failed_step(spark, lake, failing):
    def inject_failure(step):
        if step == failing:
            raise OSError("disk full")

    Refresh(spark, lake).from_long_table(spark.createDataFrame(OLD_RELEASE))
    release_df = spark.createDataFrame(NEW_RELEASE)
    failing_refresh = Refresh(spark, lake, before_step=inject_failure)
    resumed_steps = []
    with pytest.raises(StepFailedError) as exc_info:
        failing_refresh.from_long_table(release_df)
    completed_steps = STEPS[: STEPS.index(failing)]
    assert exc_info.value.step == failing
    expected = [(step, "done", None) for step in completed_steps] + [
        (failing, "failed", "disk full")
    ]
    assert_same_rows(
        failing_refresh.report().select("layer", "status", "error"), expected
    )

    replace(failing_refresh, before_step=resumed_steps.append).from_long_table(
        release_df
    )
    assert completed_steps + resumed_steps == STEPS
    assert_same_rows(
        read_stored_marts(spark, lake),
        gold.union_marts(gold.build_gold(build_silver(release_df))),
    )


def test_delivery_without_usable_sheets_leaves_lake_unchanged(spark, lake):
    Refresh(spark, lake).from_long_table(spark.createDataFrame(OLD_RELEASE))
    files_before = list_data_files(lake.root)
    with pytest.raises(StepFailedError) as exc_info:
        Refresh(spark, lake).from_workbooks(
            spark.createDataFrame(workbooks(None, make_workbook({"Utara": None})))
        )
    assert isinstance(exc_info.value.__cause__, NothingToLoadError)
    assert list_data_files(lake.root) == files_before


@pytest.mark.parametrize(
    "start", [Refresh.from_stored_bronze, Refresh.from_stored_silver]
)
def test_refresh_fails_when_source_layer_is_missing(spark, lake, start):
    with pytest.raises(StepFailedError):
        start(Refresh(spark, lake))
    assert list_data_files(lake.root) == set()


def test_temporary_lakes_get_unique_roots_under_checkpoint_dir(spark):
    roots = {Path(Lake.at(spark, None).root) for _ in range(2)}
    assert len(roots) == 2
    assert {root.parent for root in roots} == {
        Path(spark.conf.get("spark.checkpoint.dir"))
    }
