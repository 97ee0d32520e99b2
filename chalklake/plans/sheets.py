"""Jobs that inspect workbooks and sheets."""

from pyspark.sql import DataFrame, SparkSession

from chalklake.execution import materialize
from chalklake.layers.bronze import quarantine
from chalklake.layers.lake import Lake
from chalklake.plans import inputs
from chalklake.sheets import audit
from chalklake.sheets.headers import header_columns
from chalklake.sheets.recovery import recover_sheets
from chalklake.sheets.reshape import melt_sheets, preview_sheets
from chalklake.sheets.triage import isolate_bad_sheets, rejected_sheets, sheet_layouts
from chalklake.sources.tables import read_table
from chalklake.sources.workbooks import header_catalog, scan_workbooks


def _load_rows_and_layouts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    rows_df = read_table(spark, data_dir, "sheet_rows")
    layouts_df, _ = isolate_bad_sheets(rows_df)
    return rows_df, layouts_df


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all workbook sheets into rows of cell strings, with one `failed` row per unreadable sheet or file."""
    rows_df = scan_workbooks(read_table(spark, data_dir, "workbooks"))
    failed = rows_df["read_error"].isNotNull().alias("failed")
    return rows_df.select(
        "workbook_id", "sheet_idx", "row_idx", "sheet", "cells", failed, "read_error"
    )


def workbook_header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the headings in the first row of every readable sheet."""
    return header_catalog(
        scan_workbooks(read_table(spark, data_dir, "workbooks"), last_row=0)
    )


def workbook_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the daily load and report the outcome for every sheet (including empty ones) and unreadable file."""
    layouts_df = sheet_layouts(
        scan_workbooks(read_table(spark, data_dir, "workbooks"), mark_empty=True)
    )
    return layouts_df.select(
        "workbook_id", "file_name", "sheet", "outcome", "data_rows"
    )


def sheet_header_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sheet's two-row header into identifier and measure columns with their Bronze names."""
    return header_columns(read_table(spark, data_dir, "sheet_rows"))


def sheet_triage(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Classify each sheet as skipped, rejected or loaded, and quarantine the rejected sheets."""
    layouts_df = materialize(
        sheet_layouts(read_table(spark, data_dir, "sheet_rows")).drop("columns")
    )
    quarantine(
        rejected_sheets(layouts_df), Lake.at(spark, root).quarantine("sheets"), "sheets"
    )
    return layouts_df.select("file_name", "sheet", "outcome", "data_rows")


def sheet_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot loaded sheets to one row per measure cell, retaining its source position for lineage."""
    return melt_sheets(*_load_rows_and_layouts(spark, data_dir))


def sheet_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each loaded sheet's first five data rows and return its first five output rows."""
    return preview_sheets(*_load_rows_and_layouts(spark, data_dir))


def isolated_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rejection rate of selected sheets, per file and overall."""
    layouts_df = sheet_layouts(read_table(spark, data_dir, "sheet_rows"))
    return audit.isolated_error_rate(
        materialize(layouts_df.select("file_name", "outcome"))
    )


def reshape_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values lost to blank or duplicate identifiers when reshaping each loaded sheet."""
    return audit.audit_reshape_losses(*_load_rows_and_layouts(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's frequency and number of distinct spellings across loaded sheets."""
    _, layouts_df = _load_rows_and_layouts(spark, data_dir)
    return audit.header_drift(layouts_df)


def sheet_layout_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover Bronze rows from sheets with shifted, merged or reworded headings."""
    return recover_sheets(
        read_table(spark, data_dir, "sheet_rows"),
        inputs.indicator_catalog(spark, data_dir),
    )
