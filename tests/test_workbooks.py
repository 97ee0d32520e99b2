"""Tests for reading XLSX files. The corrupt files are synthetic test data."""

import pyarrow.parquet as pq
import pytest

from chalklake.plans import sheets, streams
from chalklake.plans.statements import load_statement
from chalklake.sources.workbooks import read_workbook_files, scan_workbooks
from tests.support import tables
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.plans import get_physical_plan
from tests.support.xlsx import read_reference_sheet_rows, rows_xml, make_workbook


def scan_workbook_bytes(spark, *contents, **options):
    return scan_workbooks(spark.createDataFrame(tables.workbooks(*contents)), **options)


def run_sql_on_reference_sheets(sql, data_dir):
    """Run SQL against a `sheet_rows` table built from the workbooks in `data_dir`, using workbook IDs as file names."""
    sheet_rows_sql = """
        SELECT CAST(workbook_id AS TEXT) AS file_name, sheet, sheet_idx, coalesce(row_idx, 0) AS row_idx, cells,
            CASE WHEN failed THEN 'failed' END AS read_error
        FROM scanned WHERE sheet IS NOT NULL"""
    sheet_rows = run_sql(
        sheet_rows_sql,
        data_dir,
        scanned=read_reference_sheet_rows(data_dir, mark_empty=True),
    )
    return run_sql(sql, data_dir, sheet_rows=sheet_rows)


def test_cell_types_are_converted_to_strings(spark):
    expected_by_cell_xml = {
        '<c t="s"><v>0</v></c>': " shared ",
        '<c t="s"><v>1</v></c>': "rich text",
        '<c t="inlineStr"><is><r><t>a</t></r><r><t>&amp;b</t></r></is></c>': "a&b",
        '<c t="str"><f>A1</f><v>cached</v></c>': "cached",
        "<c><f>1+1</f></c>": None,
        '<c t="e"><v>#DIV/0!</v></c>': None,
        '<c t="b"><v>1</v></c>': "True",
        '<c t="b"><v>0</v></c>': "False",
        '<c t="str"><v>N/A</v></c>': None,
        '<c t="str"><v> N/A</v></c>': " N/A",
        '<c t="str"><v>007</v></c>': "007",
        "<c><v>5.0</v></c>": "5",
        "<c><v>1.2E3</v></c>": "1200",
        '<c t="n"><v>61.229999999999997</v></c>': "61.23",
    }
    shared_strings_xml = "<si><t> shared </t></si><si><r><t>rich </t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si>"
    content = make_workbook(
        {"Utara": f"<row>{''.join(expected_by_cell_xml)}</row>"}, shared_strings_xml
    )
    assert scan_workbook_bytes(spark, content).first().cells == list(
        expected_by_cell_xml.values()
    )


def test_sparse_sheet_preserves_row_and_column_positions(spark):
    content = make_workbook(
        {"Utara": {2: [None, "b", "", "NA"], 3: ["null"], 9: [None] * 27 + ["ab"]}}
    )
    assert_same_rows(
        scan_workbook_bytes(spark, content).select("row_idx", "cells"),
        [(2, [None, "b"]), (9, [None] * 27 + ["ab"])],
    )


def test_read_errors_are_isolated_per_sheet_or_file(spark):
    long_sheet_xml = rows_xml({row_idx: ["value"] for row_idx in range(5000)})
    content = make_workbook(
        {"cut": long_sheet_xml + "<row", "lost": None, "whole": long_sheet_xml}
    )
    df = scan_workbook_bytes(spark, content, None, b"", content[:200])
    counts_df = df.groupBy(
        "workbook_id", "sheet_idx", "sheet", df["read_error"].isNotNull()
    ).count()
    expected_file_errors = [
        (workbook_id, None, None, True, 1) for workbook_id in (2, 3, 4)
    ]
    expected_sheet_counts = [
        (1, 0, "cut", True, 1),
        (1, 1, "lost", True, 1),
        (1, 2, "whole", False, 5000),
    ]
    assert_same_rows(counts_df, expected_sheet_counts + expected_file_errors)


def test_skipped_sheets_are_not_decoded(spark):
    df = scan_workbook_bytes(
        spark,
        make_workbook({"COVER": "<row", "Utara": {0: ["a"], 1: ["b"]}}),
        skip=["cover"],
        last_row=0,
    )
    assert collect_sorted_rows(df.select("sheet_idx", "cells")) == [(1, ["a"])]


def test_large_workbook_sheets_are_distributed_across_tasks(spark):
    content = make_workbook(
        {
            f"S{sheet_idx}": {row_idx: ["x" * 100] for row_idx in range(1000)}
            for sheet_idx in range(8)
        }
    )
    df = scan_workbook_bytes(spark, content).selectExpr(
        "sheet", "spark_partition_id() AS task"
    )
    assert_same_rows(
        df.groupBy("sheet").count(), [(f"S{sheet_idx}", 1000) for sheet_idx in range(8)]
    )
    assert df.select("task").distinct().count() > 1


def test_only_oversized_workbooks_are_split_across_tasks(spark):
    small_workbook, oversized_workbook = (
        make_workbook({f"S{sheet_idx}": {0: ["x" * size]} for sheet_idx in range(8)})
        for size in (1, 40_000)
    )
    pdf = (
        scan_workbook_bytes(spark, small_workbook, oversized_workbook, None)
        .selectExpr("workbook_id", "spark_partition_id() AS task")
        .toPandas()
    )
    assert pdf.groupby("workbook_id").size().tolist() == [8, 8, 1]
    assert (pdf.groupby("workbook_id").task.nunique() > 1).tolist() == [
        False,
        True,
        False,
    ]


def test_workbook_scan_plan_has_single_file_scan(spark, small_dir):
    assert (
        get_physical_plan(sheets.workbook_scan(spark, small_dir)).count("FileScan") == 1
    )


def test_only_included_sheets_are_decoded_and_empty_sheets_can_be_marked(spark):
    content = make_workbook(
        {"utara": "<row", "Utara": {0: ["a"]}, "Kosong": {3: ["NA"]}}
    )
    df = scan_workbook_bytes(
        spark, content, include=["Utara", "Kosong"], mark_empty=True
    ).select("sheet", "cells", "read_error")
    assert collect_sorted_rows(df) == [("Kosong", None, None), ("Utara", ["a"], None)]


def test_workbook_files_are_discovered_recursively(spark, tmp_path):
    (tmp_path / "inner").mkdir()
    for file_name in ("a.xlsx", "inner/a.XLSX", "notes.txt"):
        (tmp_path / file_name).write_bytes(make_workbook({"Utara": {0: [file_name]}}))
    df = scan_workbooks(read_workbook_files(spark, str(tmp_path)))
    assert_same_rows(df.select("cells"), [(["a.xlsx"],), (["inner/a.XLSX"],)])


def test_scan_matches_reference_reader(spark, data_dir):
    assert_same_rows(
        sheets.workbook_scan(spark, data_dir).drop("read_error"),
        read_reference_sheet_rows(data_dir),
    )


def test_header_catalog_lists_first_row_headings(spark, data_dir):
    file_names_by_id = dict(
        collect_sorted_rows(
            pq.read_table(
                f"{data_dir}/workbooks.parquet", columns=["workbook_id", "file_name"]
            )
        )
    )
    expected = [
        (workbook_id, sheet, col_idx, file_names_by_id[workbook_id], heading)
        for workbook_id, _, row_idx, sheet, cells, _ in collect_sorted_rows(
            read_reference_sheet_rows(data_dir)
        )
        if row_idx == 0
        for col_idx, heading in enumerate(cells)
        if heading is not None
    ]
    assert_same_rows(sheets.workbook_header_catalog(spark, data_dir), expected)


def test_workbook_triage_matches_sheet_triage_and_lists_unreadable_files(
    spark, data_dir
):
    sheet_triage_sql = f"SELECT * REPLACE (CAST(file_name AS BIGINT) AS file_name) FROM ({load_statement('sheet_triage')})"
    unreadable_ids = [
        row[0]
        for row in collect_sorted_rows(read_reference_sheet_rows(data_dir))
        if row[1] is None
    ]
    expected = collect_sorted_rows(
        run_sql_on_reference_sheets(sheet_triage_sql, data_dir)
    )
    expected += [(workbook_id, None, "read_error", 0) for workbook_id in unreadable_ids]
    assert_same_rows(
        sheets.workbook_triage(spark, data_dir).drop("file_name"), expected
    )


def test_streamed_bronze_rows_include_source_workbook_and_sheet(spark, data_dir):
    sql = f"""
        SELECT CAST(file_name AS BIGINT) AS workbook_id, * EXCLUDE (file_name, ids, all_values)
        FROM ({load_statement("reshaped_sheets")})"""
    assert_same_rows(
        streams.stream_workbooks_to_bronze(spark, data_dir),
        run_sql_on_reference_sheets(sql, data_dir),
    )


STORED_BRONZE_SQL = f"""
    SELECT * EXCLUDE (ids) REPLACE (nullif(indikator, '') AS indikator, nullif(kode_indikator, '') AS kode_indikator)
    FROM ({load_statement("reshaped_sheets")})"""


def build_silver_from_sheets_sql(condition="true"):
    bronze_sql = f"SELECT * EXCLUDE (file_name, sheet) FROM ({STORED_BRONZE_SQL}) WHERE {condition}"
    return f"WITH bronze_capaian AS ({bronze_sql}) SELECT * EXCLUDE (all_values) FROM ({load_statement('silver')})"
