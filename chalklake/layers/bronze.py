"""Bronze layer: a long-format table of raw strings, with one row per school and indicator."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when

from chalklake.errors import NothingToLoadError
from chalklake.execution import materialize, run_concurrently
from chalklake.functions.text import empty_to_null, named
from chalklake.layers.lake import Lake
from chalklake.operators.alignment import ColumnSet
from chalklake.operators.columns import (
    ensure_column,
    extract_code,
    normalize_names,
    rename_columns,
    union_sheets,
)
from chalklake.operators.reshape import (
    METRIC,
    SEPARATOR,
    VALUE,
    pivot_first,
    split_key,
    unpivot_measures,
)
from chalklake.schema import INDICATOR, PROVINCE
from chalklake.sheets.reshape import STANDARD_COLUMNS, extra_columns, reshape_sheets
from chalklake.sheets.triage import (
    LOADED,
    SKIPPED_SHEETS,
    loaded_sheets,
    rejected_sheets,
    select_sheets,
    sheet_layouts,
)
from chalklake.sources import files
from chalklake.sources.storage import LINE_END, read_csv, write_csv, write_parquet
from chalklake.sources.workbooks import scan_workbooks

logger = logging.getLogger(__name__)

# Lineage columns that identify the source of a streamed row.
ORIGIN = ("workbook_id", "sheet")


def decode_workbooks(
    workbooks_df: DataFrame, include: Collection[str] | None = None
) -> DataFrame:
    """Decode the data sheets, or those in `include`, and materialize their rows for reuse by both reshape passes."""
    return materialize(
        scan_workbooks(
            workbooks_df, skip=SKIPPED_SHEETS, include=include, mark_empty=True
        )
    )


@dataclass(frozen=True)
class Delivery:
    """Sheet rows, their materialized layouts, and the metadata needed to reshape the valid sheets."""

    rows: DataFrame
    layouts: DataFrame
    columns: ColumnSet
    # Maximum row index across valid sheets, or None if there are no valid sheets.
    last_row: int | None

    @classmethod
    def triage(cls, rows_df: DataFrame) -> "Delivery":
        """Validate every sheet, collecting the columns and the maximum row index in the same pass."""
        is_valid = col("outcome") == LOADED
        observation = Observation()
        metrics = collect_set(when(is_valid, extra_columns())), F.max(
            when(is_valid, col("last_row"))
        )
        layouts_df = materialize(
            sheet_layouts(select_sheets(rows_df)).observe(observation, *metrics)
        )
        extra_cols, last_row = observation.get.values()
        return cls(
            rows_df,
            layouts_df,
            ColumnSet.of(STANDARD_COLUMNS.headings, set().union(*extra_cols)),
            last_row,
        )

    def bronze(self, keep: Sequence[str] = ()) -> DataFrame:
        """Reshape the valid sheets to long format, including all their identifier and metric columns."""
        return reshape_sheets(
            self.rows, loaded_sheets(self.layouts), self.columns, keep, self.last_row
        )

    def report_rejects(self, path: str) -> int:
        return quarantine(rejected_sheets(self.layouts), path, "sheets or workbooks")

    def require_a_sheet(self) -> None:
        if self.last_row is None:
            reason_counts = dict(
                rejected_sheets(self.layouts).groupBy("reason").count().collect()
            )
            raise NothingToLoadError(
                f"no sheet could be loaded; rejected sheets by reason: {reason_counts}"
            )


def build_bronze(
    rows_df: DataFrame, keep: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the Bronze rows, with all discovered identifier and metric columns, and the rejected sheets."""
    delivery = Delivery.triage(rows_df)
    return delivery.bronze(keep), rejected_sheets(delivery.layouts)


def quarantine(rejected_df: DataFrame, path: str, description: str) -> int:
    """Overwrite `path` with the rejected records, log a warning if there are any, and return their count."""
    count = write_parquet(rejected_df.hint("rebalance"), path)
    if count:
        logger.warning(
            "Rejected %d %s; the reasons are in %s", count, description, path
        )
    return count


def load_bronze(rows_df: DataFrame, lake: Lake) -> int:
    """Reshape sheet rows, overwrite the Bronze table, and return its row count.

    Invalid sheets are quarantined and the rest are loaded. If no sheet is valid, raises without writing anything.
    """
    delivery = Delivery.triage(rows_df)
    delivery.require_a_sheet()
    row_count, _ = run_concurrently(
        rows_df.sparkSession,
        lambda: store_bronze(delivery.bronze(), lake),
        lambda: delivery.report_rejects(lake.quarantine("sheets")),
    )
    return row_count


def store_bronze(bronze_df: DataFrame, lake: Lake) -> int:
    """Overwrite Bronze with a long-format DataFrame and return its row count. Also deletes any streamed batches."""
    row_count = write_csv(bronze_df, lake.bronze, compressed=True)
    logger.info("Bronze holds %d rows", row_count)
    return row_count


def read_bronze(
    spark: SparkSession, lake: Lake, keep_empty: bool = False, infer_types: bool = False
) -> DataFrame:
    """Read the last full load and any batches streamed since. Raises if neither exists. See `read_csv` for the options."""
    has_batches = files.exists(spark, lake.bronze_batches)
    dfs = []
    if not has_batches or files.is_committed(spark, lake.bronze):
        dfs.append(
            read_csv(
                spark,
                lake.bronze,
                infer_types=infer_types,
                line_end=LINE_END,
                keep_empty=keep_empty,
            )
        )
    if has_batches:
        streamed_df = read_streamed_bronze(spark, lake).drop(*ORIGIN)
        dfs.append(streamed_df if keep_empty else normalize_empty_strings(streamed_df))
    return union_sheets(dfs) if has_batches else dfs[0]


def read_streamed_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read all streamed Bronze batches with schema merging, including the `ORIGIN` columns."""
    return spark.read.parquet(
        lake.bronze_batches, mergeSchema=True, recursiveFileLookup=True
    )


def normalize_empty_strings(df: DataFrame) -> DataFrame:
    """Convert empty strings to null, matching how Silver reads them from the Bronze CSV."""
    return df.withColumns(
        {
            name: empty_to_null(named(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def bronze_from_wide_tables(
    tables: Mapping[str, DataFrame], order_by: str
) -> DataFrame:
    """Build Bronze from a small set of named wide DataFrames with 'indicator|metric' measure columns.

    Use this for sheets that arrive as tables, e.g. from a database. The `order_by` column breaks
    ties between rows with the same identifiers. If a table has no province column, its name is used
    as the province.
    """

    def to_long(table_name: str, wide_df: DataFrame) -> DataFrame:
        measure_cols = [column for column in wide_df.columns if SEPARATOR in column]
        id_cols = [
            column
            for column in wide_df.columns
            if SEPARATOR not in column and column != order_by
        ]
        metrics = sorted({measure.split(SEPARATOR, 1)[1] for measure in measure_cols})
        return (
            unpivot_measures(wide_df, [*id_cols, order_by], measure_cols)
            .transform(split_key)
            .transform(
                pivot_first, [*id_cols, INDICATOR], METRIC, VALUE, order_by, metrics
            )
            .transform(normalize_names)
            .transform(rename_columns)
            .transform(ensure_column, PROVINCE, lit(table_name))
            .transform(extract_code)
        )

    return union_sheets(
        [to_long(table_name, wide_df) for table_name, wide_df in tables.items()]
    )
