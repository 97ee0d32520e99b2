"""Reshape wide sheet rows into long-format Bronze rows.

Rows are shuffled in their compact wide format and unpivoted last. Every join and aggregation is
keyed by row block rather than by sheet alone, so a sheet of any length is distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    inline_outer,
    lit,
    sort_array,
    struct,
)

from chalklake.functions.text import empty_to_null, quoted
from chalklake.operators.alignment import ColumnSet
from chalklake.operators.columns import extract_code
from chalklake.operators.ranking import top_k_per_group
from chalklake.operators.reshape import METRIC, VALUE
from chalklake.schema import (
    BRONZE_COLUMNS,
    DISTRICT,
    IDENTIFIER_COLUMNS,
    INDICATOR,
    INDICATOR_CODE,
    METRIC_COLUMNS,
    PROVINCE,
    SCHOOL_NAME,
    SCHOOL_TYPE,
)
from chalklake.sheets.headers import HEADER_ROWS, sheet_key

ROWS_PER_BLOCK = 4096
STANDARD_COLUMNS = ColumnSet((*IDENTIFIER_COLUMNS, *METRIC_COLUMNS))
_DISPLAY_IDENTIFIERS = (DISTRICT, SCHOOL_NAME, SCHOOL_TYPE)

# Merge the duplicate rows in `repeats`, taking the first non-blank cell at each position in row order.
_COALESCE_CELLS_SQL = """
    CASE WHEN size(repeats) = 1 THEN repeats[0].cells
    ELSE aggregate(
        sort_array(repeats).cells,
        CAST(array() AS array<string>),
        (above, below) -> zip_with(above, coalesce(below, array()), (kept, later) -> if(kept != '', kept, later))
    ) END"""


def _block_key(df: DataFrame) -> list[str]:
    return [*sheet_key(df), "block"]


def _replicate_per_block(layouts: DataFrame, *layout_exprs: str) -> DataFrame:
    """Evaluate SQL expressions on each layout and replicate the result for every block of its sheet."""
    block_expr = f"explode(sequence(0, last_row DIV {ROWS_PER_BLOCK})) AS block"
    return layouts.selectExpr(
        *sheet_key(layouts), block_expr, *layout_exprs
    ).repartition(*_block_key(layouts))


def _join_blocks(rows: DataFrame, block_layouts: DataFrame) -> DataFrame:
    # Force a sort-merge join: layouts grow with the input, but compress so well that Spark would broadcast them.
    return rows.join(block_layouts.hint("merge"), _block_key(rows))


def with_layout(rows: DataFrame, layouts: DataFrame, *layout_exprs: str) -> DataFrame:
    """Add SQL expressions evaluated on each row's sheet layout. `rows` must have a `block` column."""
    return _join_blocks(rows, _replicate_per_block(layouts, *layout_exprs))


def data_rows(rows: DataFrame, layouts: DataFrame, *layout_exprs: str) -> DataFrame:
    """Return the rows below the header of each sheet in `layouts`, with `layout_exprs` added as columns."""
    block_rows = rows.selectExpr(
        *sheet_key(rows), f"row_idx DIV {ROWS_PER_BLOCK} AS block", "row_idx", "cells"
    )
    return with_layout(block_rows, layouts, "first_row", *layout_exprs).filter(
        "row_idx >= first_row"
    )


def data_rows_with_ids(
    rows: DataFrame, layouts: DataFrame, *layout_exprs: str
) -> DataFrame:
    """Return data rows with `ids` (identifier values in column order) and `filled` (true if none is blank)."""
    return (
        data_rows(rows, layouts, "identifiers.col_idx AS id_positions", *layout_exprs)
        .withColumn(
            "ids", expr("transform(id_positions, at -> coalesce(get(cells, at), ''))")
        )
        .withColumn("filled", ~array_contains("ids", ""))
    )


def _merge_within_blocks(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*_block_key(rows), "last_row", "ids")
        .agg(
            F.min("row_idx").alias("row_idx"),
            collect_list(struct("row_idx", "cells")).alias("repeats"),
        )
        .withColumn("cells", expr(_COALESCE_CELLS_SQL))
    )


def merge_duplicate_rows(
    rows: DataFrame, layouts: DataFrame, last_row: int | None = None
) -> DataFrame:
    """Deduplicate to one row of `cells` per sheet and identifier values, assigned to one of the sheet's blocks.

    Rows with a blank identifier are dropped. Duplicates are merged cell by cell, keeping the first
    non-blank value in row order. To limit skew, they are merged within each block and then across
    blocks, so a group holds at most one block's rows, or one row per block. The second pass needs
    a shuffle, and is skipped if `last_row` shows that every sheet fits in its first block.
    """
    merged = _merge_within_blocks(
        data_rows_with_ids(rows, layouts, "last_row").filter("filled")
    )
    if last_row is None or last_row >= ROWS_PER_BLOCK:
        # Hash the identifiers into the sheet's blocks, so this merge and the next join share one shuffle.
        rehashed = merged.withColumn(
            "block", expr(f"pmod(xxhash64(ids), last_row DIV {ROWS_PER_BLOCK} + 1)")
        )
        merged = _merge_within_blocks(rehashed.repartition(*_block_key(rows)))
    return merged.select(*_block_key(rows), "ids", "cells")


def extra_columns() -> Column:
    """Return a sorted array of a layout's non-standard identifier and metric column names."""
    names = array_union("identifiers.column_name", "measures.column_name")
    return sort_array(array_except(names, lit(list(STANDARD_COLUMNS.headings))))


def bronze_columns(layouts: DataFrame) -> ColumnSet:
    """Return the standard columns plus any extra identifier and metric columns found in `layouts`."""
    return ColumnSet.discover(
        layouts.select(explode(extra_columns())), STANDARD_COLUMNS.headings
    )


def _map_indicator_cells(
    layouts: DataFrame, columns: ColumnSet, passthrough: Sequence[str]
) -> DataFrame:
    """Return one row per sheet, block and indicator, mapping its Bronze columns to cell positions."""
    return (
        _replicate_per_block(layouts, "identifiers", "measures", *passthrough)
        .withColumn(INDICATOR, explode(array_distinct(f"measures.{INDICATOR}")))
        .withColumn(
            "metrics",
            expr(f"filter(measures, measure -> measure.{INDICATOR} = {INDICATOR})"),
        )
        .withColumn("used", concat("identifiers", "metrics"))
        .transform(columns.locate, col("used.column_name"), col("used.col_idx"))
        .transform(extract_code)
        .selectExpr(
            *_block_key(layouts),
            *passthrough,
            INDICATOR,
            INDICATOR_CODE,
            "located",
            "metrics.col_idx AS metric_positions",
            f"if(array_contains(used.column_name, '{PROVINCE}'), NULL, sheet) AS default_province",
        )
    )


def reshape_sheets(
    rows: DataFrame,
    layouts: DataFrame,
    columns: ColumnSet = STANDARD_COLUMNS,
    keep: Sequence[str] = (),
    last_row: int | None = None,
) -> DataFrame:
    """Unpivot to one Bronze row per sheet in `layouts`, identifier values, and non-empty indicator.

    Columns missing from a sheet are null, except the province, which defaults to the sheet name.
    `keep` lists columns to pass through: any column of `layouts`, or `ids` for the identifier values.
    """
    passthrough = [
        name for name in keep if name in layouts.columns and name not in sheet_key(rows)
    ]
    df = _join_blocks(
        merge_duplicate_rows(rows, layouts, last_row),
        _map_indicator_cells(layouts, columns, passthrough),
    )
    non_empty = df.filter("exists(metric_positions, at -> get(cells, at) != '')")
    bronze = (
        columns.read(
            non_empty,
            "cells",
            keep=[*keep, INDICATOR, INDICATOR_CODE, "default_province"],
        )
        .withColumn(PROVINCE, coalesce(PROVINCE, "default_province"))
        .drop("default_province")
    )
    return bronze.select(
        *map(quoted, dict.fromkeys([*keep, *BRONZE_COLUMNS, *bronze.columns]))
    )


def melt_sheets(
    rows: DataFrame,
    layouts: DataFrame,
    id_columns: Sequence[str] = _DISPLAY_IDENTIFIERS,
) -> DataFrame:
    """Unpivot to one row per measure cell, including blank cells, with its position and `id_columns`."""
    columns = ColumnSet(tuple(id_columns))
    located = columns.locate(
        layouts, col("identifiers.column_name"), col("identifiers.col_idx")
    )
    wide_rows = data_rows(rows, located, "located", "measures")
    return (
        columns.read(
            wide_rows, "cells", keep=[*sheet_key(rows), "row_idx", "cells", "measures"]
        )
        .select("*", inline_outer("measures"))
        .withColumns(
            {METRIC: col("spelling"), VALUE: empty_to_null(get("cells", "col_idx"))}
        )
        .select(
            *sheet_key(rows),
            "row_idx",
            "col_idx",
            *id_columns,
            INDICATOR,
            METRIC,
            VALUE,
        )
    )


def preview_sheets(
    rows: DataFrame,
    layouts: DataFrame,
    n_input: int = 5,
    n_output: int = 5,
    header: tuple[int, int] = HEADER_ROWS,
) -> DataFrame:
    """Reshape each sheet's first `n_input` data rows and keep its first `n_output` by identifiers and indicator."""
    key = sheet_key(rows)
    last_row = header[1] + n_input
    bronze = reshape_sheets(
        rows.filter(col("row_idx") <= last_row),
        layouts,
        keep=[*key, "ids"],
        last_row=last_row,
    )
    preview = top_k_per_group(bronze, key, ["ids", INDICATOR], n_output, "preview_no")
    return preview.select(
        *key,
        "preview_no",
        *_DISPLAY_IDENTIFIERS,
        INDICATOR,
        INDICATOR_CODE,
        *METRIC_COLUMNS,
    )
