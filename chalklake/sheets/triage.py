"""Build a one-row layout for each sheet and classify the sheet as loaded, skipped or rejected."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lower,
    size,
    sort_array,
    struct,
    when,
)

from chalklake.execution import materialize
from chalklake.operators.reshape import METRIC
from chalklake.schema import INDICATOR
from chalklake.sheets.headers import (
    HEADER_ROWS,
    classify_columns,
    flatten_headers,
    sheet_key,
    summarize_sheets,
)

# Lowercase names of the sheets that contain no province data.
SKIPPED_SHEETS = ("metadata", "referensi", "cover", "nasional")

SKIPPED = "skipped"
LOADED = "loaded"


def is_rejected() -> Column:
    return ~col("outcome").isin(SKIPPED, LOADED)


def _is_skipped(names: Collection[str]) -> Column:
    return col("sheet").isNotNull() & lower("sheet").isin(*names)


def select_sheets(
    rows: DataFrame,
    include: Collection[str] | None = None,
    exclude: Collection[str] = SKIPPED_SHEETS,
) -> DataFrame:
    """Keep sheets whose exact name is in `include` or, if it is None, whose lowercase name is not in `exclude`."""
    return rows.filter(
        ~_is_skipped(exclude) if include is None else col("sheet").isin(*include)
    )


def sheet_layouts(
    rows: DataFrame,
    header: tuple[int, int] = HEADER_ROWS,
    skip: Collection[str] = SKIPPED_SHEETS,
) -> DataFrame:
    """Return one row per sheet with its `identifiers`, `measures`, data row range and `outcome`.

    Both arrays are in column order. Each element holds a column's `col_idx`, indicator, Bronze
    `column_name`, and the `spelling` that name was derived from. The outcome is the first match of:

    - skipped: the sheet name is in `skip`;
    - read_error: part of the sheet could not be decoded;
    - no_data: there are no rows after the header;
    - no_measures: no column belongs to an indicator;
    - name_clash: different headers map to the same Bronze column;
    - loaded.
    """
    columns = classify_columns(flatten_headers(summarize_sheets(rows, header)))
    return aggregate_layouts(
        columns.withColumn("spelling", coalesce(METRIC, "flat_name")), skip
    )


def aggregate_layouts(
    columns: DataFrame, skip: Collection[str] = SKIPPED_SHEETS, *extra_aggs: Column
) -> DataFrame:
    """Aggregate one row per sheet column into one layout per sheet, including any `extra_aggs`."""
    column_info = struct("col_idx", INDICATOR, "column_name", "spelling")
    is_measure = col("is_measure")
    layouts = columns.groupBy(
        *sheet_key(columns), "first_row", "last_row", "data_rows", "read_error"
    ).agg(
        sort_array(collect_list(when(~is_measure, column_info))).alias("identifiers"),
        sort_array(collect_list(when(is_measure, column_info))).alias("measures"),
        *extra_aggs,
    )
    source_column_count = size("identifiers") + size(
        array_distinct("measures.spelling")
    )
    target_column_count = size(
        array_union("identifiers.column_name", "measures.column_name")
    )
    outcome = (
        when(_is_skipped(skip), SKIPPED)
        .when(isnotnull("read_error"), "read_error")
        .when(col("data_rows") == 0, "no_data")
        .when(size("measures") == 0, "no_measures")
        .when(target_column_count < source_column_count, "name_clash")
        .otherwise(LOADED)
    )
    return layouts.withColumn("outcome", outcome)


def loaded_sheets(layouts: DataFrame) -> DataFrame:
    return layouts.filter(col("outcome") == LOADED)


def rejected_sheets(layouts: DataFrame) -> DataFrame:
    """Return the invalid sheets and unreadable files, with a `reason` and any error message as `detail`."""
    return layouts.filter(is_rejected()).select(
        *sheet_key(layouts),
        col("outcome").alias("reason"),
        col("read_error").alias("detail"),
    )


def isolate_bad_sheets(
    rows: DataFrame, header: tuple[int, int] = HEADER_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Return the layouts of valid sheets and the list of rejected sheets, in a single pass over the rows.

    An error rejects the entire sheet, including the rows before it, and does not affect other sheets.
    """
    layouts = materialize(sheet_layouts(select_sheets(rows), header))
    return loaded_sheets(layouts), rejected_sheets(layouts)
