"""Audit reports on data lost or changed while ingesting sheets into Bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from chalklake.functions.numbers import percentage
from chalklake.operators.columns import add_percentage
from chalklake.schema import INDICATOR
from chalklake.sheets.headers import sheet_key
from chalklake.sheets.reshape import (
    data_rows_with_ids,
    merge_duplicate_rows,
    with_layout,
)
from chalklake.sheets.triage import SKIPPED, is_rejected


def isolated_error_rate(layouts_df: DataFrame) -> DataFrame:
    """Compute the rejection rate of selected sheets per file, plus a total row with a null `file_name`."""
    count_exprs = [
        count_if(col("outcome") != SKIPPED).alias("selected_sheets"),
        count_if(is_rejected()).alias("rejected_sheets"),
    ]
    # Unlike a rollup, a separate global aggregate returns a total row even for empty input.
    counts_df = (
        layouts_df.groupBy("file_name")
        .agg(*count_exprs)
        .unionByName(layouts_df.agg(*count_exprs), allowMissingColumns=True)
    )
    return add_percentage(counts_df, "rejected_sheets", "selected_sheets", "error_pct")


def audit_reshape_losses(rows_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Reconcile each sheet's non-blank measure cell counts before and after reshaping.

    A cell is dropped if its row has a blank identifier, shadowed if an earlier row with the same
    identifiers has a value, and kept otherwise. Kept cells are counted from the actual reshape output.
    """
    key_cols = sheet_key(rows_df)
    positions_expr = "measures.col_idx AS positions"
    non_blank_count = size(
        F.filter("positions", lambda col_idx: get("cells", col_idx) != "")
    )
    before_df = data_rows_with_ids(rows_df, layouts_df, positions_expr).select(
        *key_cols, "filled", non_blank_count.alias("given")
    )
    after_df = with_layout(
        merge_duplicate_rows(rows_df, layouts_df), layouts_df, positions_expr
    ).select(*key_cols, non_blank_count.alias("kept"))

    is_dropped = ~col("filled")
    totals_df = (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            count("filled").alias("data_rows"),
            count_if(is_dropped).alias("dropped_rows"),
            F.sum("given").alias("filled_cells"),
            zeroifnull(F.sum(when(is_dropped, col("given")))).alias("dropped_cells"),
            zeroifnull(F.sum("kept")).alias("kept_cells"),
        )
    )
    shadowed_count = col("filled_cells") - col("dropped_cells") - col("kept_cells")
    return totals_df.select(
        *totals_df.columns[:-1], shadowed_count.alias("shadowed_cells"), "kept_cells"
    )


def header_drift(layouts_df: DataFrame) -> DataFrame:
    """Count the sheets, files and distinct spellings for each column name."""
    column_structs = transform(
        concat("identifiers", "measures"),
        lambda column: struct(
            column["column_name"], column[INDICATOR].isNotNull(), column["spelling"]
        ),
    )
    # A loaded sheet has only one spelling per column name, so each group's row count is its sheet count.
    return (
        layouts_df.select(
            "file_name",
            inline(array_distinct(column_structs)).alias(
                "column_name", "is_measure", "spelling"
            ),
        )
        .groupBy("column_name", "is_measure")
        .agg(
            count("*").alias("sheet_count"),
            count_distinct("file_name").alias("file_count"),
            count_distinct("spelling").alias("spelling_count"),
            percentage(count("*"), layouts_df.agg(count("*")).scalar()).alias(
                "sheet_pct"
            ),
            F.min("file_name").alias("first_file"),
        )
    )
