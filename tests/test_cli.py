"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from chalklake import cli
from chalklake.layers import gold
from chalklake.layers.silver import read_silver
from chalklake.plans.catalog import JOBS
from chalklake.plans.statements import load_statement
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.tables import LABEL_HEADING, revisions, sheet, write_tables
from tests.support.xlsx import make_workbook


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda cores, settings: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def inbox(tmp_path):
    header = [None, None, "A.1 Literasi"], [
        "Kabupaten/Kota",
        "Kode Sekolah",
        LABEL_HEADING,
    ]
    sheets = {
        "Utara": sheet(*header, ["Kota A", "002", "Baik"]),
        "Timur": sheet(*header, ["Kota B", "003", "Kurang"]),
    }
    (tmp_path / "report.xlsx").write_bytes(make_workbook(sheets))
    return tmp_path / "report.xlsx"


def read_good_percentages(spark, lake):
    return dict(
        collect_sorted_rows(
            gold.read_mart(spark, gold.REGION_PERFORMANCE, lake).select(
                "provinsi", "persentase_baik"
            )
        )
    )


def test_merge_leaves_marts_stale_until_gold_is_rebuilt(
    spark, run, inbox, lake, tmp_path
):
    assert run("refresh", inbox, lake.root) == run("check", lake.root) == 0
    assert read_good_percentages(spark, lake) == {"utara": 100.0, "timur": 0.0}

    write_tables(
        tmp_path, corrections=revisions({"revision_id": 1, "label_capaian": "Rendah"})
    )
    assert run("merge", tmp_path / "corrections.parquet", lake.root) == 0
    assert run("check", lake.root, "--output", tmp_path / "stale") == 1
    expected = [
        (mart.table, "utara", outdated, 1)
        for mart, outdated in zip(gold.MARTS, [1, 0, 1], strict=True)
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "stale")), expected)

    assert run("gold", lake.root) == run("check", lake.root) == 0
    assert read_good_percentages(spark, lake) == {"utara": 0.0, "timur": 0.0}


def test_layers_can_be_built_individually(spark, run, inbox, lake, tmp_path):
    assert run("bronze", inbox, lake.root) == run("silver", lake.root) == 0
    assert collect_sorted_rows(read_silver(spark, lake).select("kode_sekolah")) == [
        ("002",),
        ("003",),
    ]

    (tmp_path / "long.csv").write_text("provinsi,kode_sekolah\n01,007\n")
    assert (
        run("land", tmp_path / "long.csv", lake.root)
        == run("silver", lake.root, "--infer-types")
        == 0
    )
    assert collect_sorted_rows(read_silver(spark, lake)) == [(7, "1")]


def test_workbooks_can_be_inspected_and_previewed(run, inbox, capsys):
    assert run("inspect", inbox, "--row", 8) == 0
    assert capsys.readouterr().out.count(LABEL_HEADING) == 2
    assert run("preview", inbox, "--sheet", "Timur") == 0
    stdout = capsys.readouterr().out
    assert "Kota B" in stdout
    assert "Kota A" not in stdout


def test_jobs_are_listed_and_run_by_name(spark, run, small_dir, tmp_path, capsys):
    assert run("jobs") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    assert run("job", "validity_rate", small_dir, "--output", tmp_path / "rate") == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rate")),
        run_sql(load_statement("validity_rate"), small_dir),
    )
    assert run("job", "validity_rate", small_dir, "--lake", tmp_path) == 1


@pytest.mark.parametrize("command", ["silver", "gold", "check"])
def test_command_fails_when_input_layer_is_missing(run, lake, command, caplog):
    assert run(command, lake.root) == 1
    assert lake.root in caplog.text
