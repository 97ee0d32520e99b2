"""Parse two-row sheet headers, with indicator headings above identifier and metric names.

The input is a DataFrame of sheet rows with the sheet key columns, a zero-based
`row_idx`, `cells` and `read_error`. A cell is blank if it is null, empty or missing.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode_outer,
    get,
    last,
    lit,
    nullifzero,
    replace,
    row_number,
    sequence,
    when,
)

from chalklake.functions.text import empty_to_null, heading_to_column_name, strip
from chalklake.operators.columns import STANDARD_NAMES
from chalklake.operators.reshape import MEASURE_NAME, METRIC, SEPARATOR, split_key
from chalklake.schema import INDICATOR

# Six banner rows come first; data starts right after the second header row.
HEADER_ROWS = (6, 7)
UNNAMED = "Unnamed"


def sheet_key(df: DataFrame) -> list[str]:
    """Return the key columns that identify a sheet. `workbook_id` distinguishes files with the same name."""
    return [
        col_name
        for col_name in ("workbook_id", "file_name", "sheet")
        if col_name in df.columns
    ]


def summarize_sheets(
    rows_df: DataFrame, header_rows: tuple[int, int] = HEADER_ROWS
) -> DataFrame:
    """Return one row per sheet with its header rows, dimensions and any read error.

    Partial aggregation yields one row per sheet in each task, so a large sheet is never collected in one place.
    """
    key_cols = sheet_key(rows_df)
    row_idx = col("row_idx")
    first_data_row = header_rows[1] + 1
    projected_df = rows_df.select(
        *key_cols,
        "row_idx",
        "read_error",
        array_size("cells").alias("width"),
        when(row_idx == header_rows[0], col("cells")).alias("tops"),
        when(row_idx == header_rows[1], col("cells")).alias("lowers"),
    )
    return projected_df.groupBy(*key_cols).agg(
        F.max("tops").alias("tops"),
        F.max("lowers").alias("lowers"),
        when(bool_or(row_idx.isin(*header_rows)), F.max("width")).alias("width"),
        lit(first_data_row).alias("first_row"),
        F.max("row_idx").alias("last_row"),
        count_if((row_idx >= first_data_row) & col("read_error").isNull()).alias(
            "data_rows"
        ),
        F.min("read_error").alias("read_error"),
    )


def explode_header_cells(sheets_df: DataFrame) -> DataFrame:
    """Explode sheet summaries into one row per column, with its `top` and `lower` cells (null if blank).

    A sheet without a header produces one row with a null `col_idx`.
    """
    col_indices = when(col("width") > 0, sequence(lit(0), col("width") - 1))
    return (
        sheets_df.withColumn("col_idx", explode_outer(col_indices))
        .withColumn("top", empty_to_null(get("tops", "col_idx")))
        .withColumn("lower", empty_to_null(get("lowers", "col_idx")))
        .drop("tops", "lowers", "width")
    )


def running_column_window(df: DataFrame, *partition_cols: str) -> WindowSpec:
    """Return a cumulative window ordered by `col_idx`, partitioned by sheet and any `partition_cols`."""
    window = Window.partitionBy(*sheet_key(df), *partition_cols).orderBy("col_idx")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def add_duplicate_suffix(col_name: str, window: WindowSpec) -> Column:
    """Append '.1', '.2' and so on to duplicate names, leaving the first occurrence unchanged."""
    return concat_ws(".", col_name, nullifzero(row_number().over(window) - 1))


def flatten_headers(sheets_df: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Return one row per column of each summarised sheet, combining its two header cells into `flat_name`.

    A merged heading is stored only in its first column, so blank top cells are forward-filled from
    the left, as are blank lower cells under the same top heading. Columns before the first top
    heading use only their lower cell as the name; the rest use 'top|lower'.
    """
    running_window = running_column_window(sheets_df)
    lower_heading = coalesce("lower", when(col("top").isNotNull(), UNNAMED))
    filled_df = explode_header_cells(sheets_df).withColumns(
        {
            "top": strip(last("top", ignorenulls=True).over(running_window)),
            "lower": strip(
                coalesce(
                    last(lower_heading, ignorenulls=True).over(running_window),
                    lit(UNNAMED),
                )
            ),
        }
    )
    return (
        filled_df.withColumn(
            "lower",
            add_duplicate_suffix(
                "lower", running_column_window(sheets_df, "top", "lower")
            ),
        )
        .withColumn(
            "flat_name",
            coalesce(concat("top", lit(sep), "lower"), replace("lower", lit("\n"))),
        )
        .drop("top", "lower")
    )


def classify_columns(headers_df: DataFrame, sep: str = SEPARATOR) -> DataFrame:
    """Classify columns as measures (`flat_name` contains `sep`) or identifiers, and add `column_name`."""
    return (
        headers_df.withColumn("is_measure", col("flat_name").contains(sep))
        .withColumn(MEASURE_NAME, when(col("is_measure"), col("flat_name")))
        .transform(split_key, sep=sep)
        .withColumn(
            "column_name", heading_to_column_name(coalesce(METRIC, "flat_name"))
        )
        .replace(STANDARD_NAMES, subset=["column_name"])
    )


def header_columns(
    rows_df: DataFrame, header_rows: tuple[int, int] = HEADER_ROWS
) -> DataFrame:
    """Return one row per column of each sheet with a header row, up to the width of the sheet's longest row."""
    columns_df = classify_columns(
        flatten_headers(summarize_sheets(rows_df, header_rows))
    )
    metadata_cols = (
        "col_idx",
        "flat_name",
        "is_measure",
        INDICATOR,
        METRIC,
        "column_name",
    )
    return columns_df.filter(col("col_idx").isNotNull()).select(
        *sheet_key(rows_df), *metadata_cols
    )
