"""Tests for header parsing, sheet triage and reshaping wide sheets into Bronze."""

from pathlib import Path

import pytest

from chalklake.errors import NothingToLoadError
from chalklake.layers.bronze import (
    bronze_from_wide_tables,
    build_bronze,
    load_bronze,
    read_bronze,
)
from chalklake.layers.silver import read_silver, rebuild_silver
from chalklake.schema import BRONZE_COLUMNS, REGION_KEY
from chalklake.sheets.headers import header_columns
from chalklake.sheets.reshape import ROWS_PER_BLOCK
from chalklake.sheets.triage import select_sheets, sheet_layouts
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import (
    CHANGE_HEADING,
    LABEL_HEADING,
    SCORE_HEADING,
    sheet,
    sheet_rows,
)

COMPARED_COLUMNS = [
    *REGION_KEY,
    "jenis_satuan_pendidikan",
    "indikator",
    "kode_indikator",
    "label_capaian",
    "perubahan_capaian",
]
WEST_DATA = [
    ["Kota A", "SD", None, "Naik", "Kurang", "Turun"],
    ["Kota A", "SD", "Baik", "Turun", "Rendah", "Naik"],
    ["Kota B", "SMP", None, "Naik", None, None],
    ["Kota C", None, "Baik", "Naik", "Baik", "Naik"],
    ["Kota D", "SD", None, None, "Sedang", None],
]
WEST_SHEET = sheet(
    [None, None, "A.1 Literasi", None, "A.2 Numerasi"],
    ["Kabupaten/Kota", "Jenis Satuan Pendidikan", *[LABEL_HEADING, CHANGE_HEADING] * 2],
    *WEST_DATA,
)
EAST_SHEET = sheet(
    [None, None, "A.1 Literasi"],
    ["Provinsi", "Kabupaten/Kota", LABEL_HEADING],
    ["Prov. T", "Kota E", "Rendah"],
)
# The first row merges two source rows. Kota C is dropped for its null school type; Kota E's sheet has no such column.
EXPECTED_BRONZE = [
    ("Barat", "Kota A", "SD", "A.1 Literasi", "A.1", "Baik", "Naik"),
    ("Barat", "Kota A", "SD", "A.2 Numerasi", "A.2", "Kurang", "Turun"),
    ("Barat", "Kota B", "SMP", "A.1 Literasi", "A.1", None, "Naik"),
    ("Barat", "Kota D", "SD", "A.2 Numerasi", "A.2", "Sedang", None),
    ("Prov. T", "Kota E", None, "A.1 Literasi", "A.1", "Rendah", None),
]


def make_sheet_rows_df(spark, **sheets):
    return spark.createDataFrame(sheet_rows(sheets))


def test_headers_are_forward_filled_trimmed_disambiguated_and_normalized(spark):
    cases = [
        (None, " Kabupaten/\nKota\xa0", "Kabupaten/Kota", "kabupaten_kota"),
        ("", None, "Kabupaten/Kota.1", "kabupaten_kota.1"),
        (" A.1\nX ", LABEL_HEADING, f"A.1\nX|{LABEL_HEADING}", "label_capaian"),
        (None, CHANGE_HEADING, f"A.1\nX|{CHANGE_HEADING}", "perubahan_capaian"),
        (
            None,
            "Nilai 2025 Rata-rata",
            "A.1\nX|Nilai 2025 Rata-rata",
            "nilai__rata_rata",
        ),
        ("B|2", None, "B|2|Unnamed", "2|unnamed"),
        (None, None, "B|2|Unnamed.1", "2|unnamed.1"),
    ]
    top_headers, lower_headers, *_ = zip(*cases[:-1])
    columns_df = header_columns(
        make_sheet_rows_df(
            spark, Barat=sheet(top_headers, lower_headers, ["value"] * len(cases))
        )
    )
    expected = [
        (col_idx, flat_name, col_idx > 1, name)
        for col_idx, (_, _, flat_name, name) in enumerate(cases)
    ]
    assert_same_rows(
        columns_df.select("col_idx", "flat_name", "is_measure", "column_name"), expected
    )


def test_triage_assigns_first_matching_outcome(spark):
    cases = {
        "NASIONAL": ({0: ValueError("cut off")}, "skipped"),
        "Nasional ": (EAST_SHEET, "loaded"),
        "cut off": (WEST_SHEET | {20: ValueError("cut off")}, "read_error"),
        "header only": (sheet([None], ["No"]), "no_data"),
        "flat": (sheet([], ["No", "no"], ["1", "1"]), "no_measures"),
        "two spellings": (
            sheet(["A.1", "A.2"], [LABEL_HEADING, "Label Capaian"], ["Baik"]),
            "name_clash",
        ),
        "both kinds": (sheet([None, "A.1"], ["No", "No"], ["1", "2"]), "name_clash"),
    }
    layouts_df = sheet_layouts(
        make_sheet_rows_df(
            spark, **{name: content for name, (content, _) in cases.items()}
        )
    )
    assert dict(collect_sorted_rows(layouts_df.select("sheet", "outcome"))) == {
        name: outcome for name, (_, outcome) in cases.items()
    }


def test_sheet_selection_and_header_position_are_configurable(spark):
    sheet_rows_df = make_sheet_rows_df(
        spark,
        Barat=WEST_SHEET,
        Cover=sheet(["A.1"], [LABEL_HEADING], ["Baik"], header_at=1),
    )
    assert collect_sorted_rows(
        select_sheets(sheet_rows_df).select("sheet").distinct()
    ) == [("Barat",)]
    layouts_df = sheet_layouts(
        select_sheets(sheet_rows_df, include=["Cover"]), header=(1, 2), skip=()
    )
    assert collect_sorted_rows(layouts_df.select("sheet", "outcome", "data_rows")) == [
        ("Cover", "loaded", 1)
    ]


def test_load_writes_bronze_and_quarantines_rejected_sheets(spark, lake):
    sheet_rows_df = make_sheet_rows_df(
        spark,
        Cover=WEST_SHEET,
        Barat=WEST_SHEET,
        Rusak={0: ["a"], 2: ["b"]},
        Timur=EAST_SHEET,
    )
    assert load_bronze(sheet_rows_df.repartition(5), lake) == len(EXPECTED_BRONZE)
    bronze_df = read_bronze(spark, lake)
    assert bronze_df.columns == list(BRONZE_COLUMNS)
    assert_same_rows(bronze_df.select(*COMPARED_COLUMNS), EXPECTED_BRONZE)
    assert collect_sorted_rows(spark.read.parquet(lake.quarantine("sheets"))) == [
        ("a.xlsx", "Rusak", "no_data", None)
    ]


def test_nothing_is_written_if_no_sheet_loads(spark, lake):
    with pytest.raises(NothingToLoadError, match="no_data"):
        load_bronze(make_sheet_rows_df(spark, Cover=WEST_SHEET, Rusak={0: ["a"]}), lake)
    assert not Path(lake.root).exists()


def test_duplicate_identifiers_merge_across_row_blocks(spark):
    header = sheet([None, "A.1"], ["Kabupaten/Kota", LABEL_HEADING, SCORE_HEADING])
    first_label_idx = ROWS_PER_BLOCK + 100
    row_count = 3 * ROWS_PER_BLOCK
    data = {
        i: [f"Kota {i % 2}", f"L{i}" if i >= first_label_idx else "", str(i)]
        for i in range(8, row_count)
    }
    bronze_df, _ = build_bronze(
        make_sheet_rows_df(spark, Barat=header | data).repartition(7)
    )
    expected = [
        ("Kota 0", f"L{first_label_idx}", "8"),
        ("Kota 1", f"L{first_label_idx + 1}", "9"),
    ]
    assert_same_rows(
        bronze_df.select("kabupaten_kota", "label_capaian", "nilai_capaian"), expected
    )


def test_extra_identifier_and_metric_columns_are_stored(spark, lake):
    extra_sheet = sheet(
        [None, "A.1"], ["No. Urut", "Peringkat"], ["1", "9"], ["2", "9"]
    )
    load_bronze(make_sheet_rows_df(spark, Barat=extra_sheet, Timur=EAST_SHEET), lake)
    expected = [("Barat", "1", "9"), ("Barat", "2", "9"), ("Prov. T", None, None)]
    assert_same_rows(
        read_bronze(spark, lake).select("provinsi", "`no._urut`", "peringkat"), expected
    )


def test_many_unknown_headings_all_become_bronze_and_silver_columns(spark, lake):
    names = [f"m{i:03d}" for i in range(250)]
    load_bronze(make_sheet_rows_df(spark, Barat=sheet(["A.1"], names, names)), lake)
    rebuild_silver(read_bronze(spark, lake), lake)
    for layer_df in (read_bronze(spark, lake), read_silver(spark, lake)):
        assert len(layer_df.columns) == len(BRONZE_COLUMNS) + len(names)
        assert collect_sorted_rows(layer_df.select(names)) == [tuple(names)]


def test_wide_tables_produce_same_bronze_rows_as_sheets(spark):
    measures = [
        f"{top}|{lower}"
        for top in ("A.1 Literasi", "A.2 Numerasi")
        for lower in (LABEL_HEADING, CHANGE_HEADING)
    ]
    west_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(WEST_DATA)],
        ["at", *WEST_SHEET[7][:2], *measures],
    )
    east_df = spark.createDataFrame(
        [(0, *EAST_SHEET[8])], ["at", *EAST_SHEET[7][:2], measures[0]]
    )
    bronze_df = bronze_from_wide_tables(
        {"Barat": west_df.repartition(3), "Timur": east_df}, order_by="at"
    )
    assert_same_rows(bronze_df.select(*COMPARED_COLUMNS), EXPECTED_BRONZE)
