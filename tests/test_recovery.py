"""Recovering a sheet with a deliberately damaged header must yield the same Bronze rows as the intact sheet."""

import pytest
from pyspark.sql.functions import col

from chalklake.layers.bronze import build_bronze
from chalklake.schema import BRONZE_COLUMNS
from chalklake.sheets.recovery import recover_sheets
from chalklake.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import LABEL_HEADING, SCORE_HEADING, sheet, sheet_rows

TOP_HEADERS = [None, None, "A.1 Literasi", None, "A.2 Numerasi"]
LOWER_HEADERS = [
    "Provinsi",
    "Kabupaten/Kota",
    LABEL_HEADING,
    SCORE_HEADING,
    LABEL_HEADING,
]
DATA_ROWS = [
    ["Utara", "Kota A", "Baik", None, "Kurang"],
    ["Utara", "Kota A", "Sedang", "70"],
    ["Utara", None, "Baik"],
]
INTACT_SHEET = sheet(TOP_HEADERS, LOWER_HEADERS, *DATA_ROWS)

DAMAGED_SHEET_CASES = {
    "lower": (
        sheet(TOP_HEADERS, LOWER_HEADERS, *DATA_ROWS, header_at=40),
        "shifted_header",
    ),
    "higher": (
        sheet(TOP_HEADERS, LOWER_HEADERS, *DATA_ROWS, header_at=2),
        "shifted_header",
    ),
    "merged": (
        sheet(
            [*LOWER_HEADERS[:2], *TOP_HEADERS[2:]],
            [None, None, *LOWER_HEADERS[2:]],
            *DATA_ROWS
        ),
        "merged_identifier",
    ),
    "reworded": (
        sheet(
            TOP_HEADERS,
            ["Propinsi", "Kab./Kota", "Predikat", "Skor", "Predikat"],
            *DATA_ROWS
        ),
        "reworded_column",
    ),
    "clashing": (
        sheet(TOP_HEADERS, [*LOWER_HEADERS[:4], "Label Capaian"], *DATA_ROWS),
        "clashing_spellings",
    ),
    "uncoded": (
        sheet(
            [None, None, "LITERASI", None, "a.2\nBerhitung"], LOWER_HEADERS, *DATA_ROWS
        ),
        "reworded_indicator",
    ),
}
UNCHANGED_SHEETS = {
    "intact": INTACT_SHEET,
    "Cover": DAMAGED_SHEET_CASES["lower"][0],
    "cut off": DAMAGED_SHEET_CASES["lower"][0] | {60: ValueError("cut off")},
    "scratch": {3: ["a", "b"], 9: ["c"]},
}


@pytest.fixture(scope="module")
def recovered(spark):
    sheets = {
        name: content for name, (content, _) in DAMAGED_SHEET_CASES.items()
    } | UNCHANGED_SHEETS
    catalog_df = spark.createDataFrame(
        [("A.1", "A.1 Literasi"), ("A.2", "A.2 Numerasi")],
        ["kode_indikator", "indikator"],
    )
    recovered_df = recover_sheets(spark.createDataFrame(sheet_rows(sheets)), catalog_df)
    return collect_sorted_rows(recovered_df.select("sheet", "repairs", *BRONZE_COLUMNS))


@pytest.fixture(scope="module")
def intact_rows(spark):
    return collect_sorted_rows(
        build_bronze(spark.createDataFrame(sheet_rows({"intact": INTACT_SHEET})))[0]
    )


@pytest.mark.parametrize("name", DAMAGED_SHEET_CASES)
def test_repairs_damaged_header(recovered, intact_rows, name):
    assert len(intact_rows) == 2
    assert [row[1:] for row in recovered if row[0] == name] == [
        (DAMAGED_SHEET_CASES[name][1], *row) for row in intact_rows
    ]


def test_skips_intact_excluded_and_unrecoverable_sheets(recovered):
    assert {row[0] for row in recovered} == set(DAMAGED_SHEET_CASES)


def test_preserves_values_when_all_sheets_are_shifted(spark, small_dir):
    sheet_rows_df, catalog_df = (
        read_table(spark, small_dir, name)
        for name in ("sheet_rows", "indicator_catalog")
    )
    join_keys = ["file_name", "sheet"]
    repaired_df = spark.createDataFrame(
        recover_sheets(sheet_rows_df, catalog_df)
        .select(*join_keys, *BRONZE_COLUMNS)
        .toArrow()
    )
    intact_df = (
        build_bronze(sheet_rows_df, keep=tuple(join_keys))[0]
        .join(repaired_df, join_keys, "left_anti")
        .select(*repaired_df.columns)
    )
    shifted_df = recover_sheets(
        sheet_rows_df.withColumn("row_idx", col("row_idx") + 3), catalog_df
    )
    assert_same_rows(
        shifted_df.select(*repaired_df.columns), intact_df.union(repaired_df)
    )
