"""Reload individual province partitions from a named sheet."""

from pyspark.sql import DataFrame

from chalklake.execution import materialize, scratch_scope
from chalklake.layers.bronze import Delivery, normalize_empty_strings, decode_workbooks
from chalklake.layers.lake import Lake
from chalklake.layers.silver import build_silver
from chalklake.layers.updates import replace_provinces
from chalklake.sheets.reshape import preview_sheets
from chalklake.sheets.triage import loaded_sheets
from chalklake.sources.storage import write_parquet


def reload_sheet(workbooks: DataFrame, sheet_name: str, lake: Lake) -> None:
    """Overwrite the Silver partitions of all provinces found in sheets named exactly `sheet_name`.

    Other sheets are not decoded and other partitions are not rewritten. Before the overwrite, a preview
    is written to the `sheet_preview` report, and invalid sheets and files are quarantined.
    Revisions merged into these provinces are overwritten too, so merge them again afterwards.
    """
    with scratch_scope(workbooks.sparkSession):
        delivery = Delivery.triage(decode_workbooks(workbooks, include=[sheet_name]))
        write_parquet(
            preview_sheets(delivery.rows, loaded_sheets(delivery.layouts)),
            lake.report("sheet_preview"),
        )
        delivery.report_rejects(lake.quarantine("reloaded_sheets"))
        replace_provinces(
            build_silver(materialize(normalize_empty_strings(delivery.bronze()))), lake
        )
