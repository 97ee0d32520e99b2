"""Recover Bronze rows from sheets with shifted, vertically merged or reworded headers.

The regular load assumes a fixed header position and spelling. Recovery detects the header by
content instead, repairs the layout, and applies the same reshape.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    first,
    flatten,
    greatest,
    last,
    lit,
    lower,
    regexp_replace,
    replace,
    struct,
    upper,
    when,
)

from chalklake.execution import materialize
from chalklake.functions.text import (
    LEADING_CODE,
    empty_to_null,
    heading_to_column_name,
    leading_code,
    join_sorted,
    strip,
)
from chalklake.operators.columns import STANDARD_NAMES
from chalklake.schema import (
    CHANGE,
    DISTRICT,
    INDICATOR,
    INDICATOR_CODE,
    LABEL,
    PROVINCE,
    SCHOOL_CODE,
    SCHOOL_NAME,
    SCHOOL_STATUS,
    SCHOOL_TYPE,
    SCORE,
)
from chalklake.sheets.headers import (
    HEADER_ROWS,
    UNNAMED,
    explode_header_cells,
    running_column_window,
    add_duplicate_suffix,
    sheet_key,
)
from chalklake.sheets.reshape import bronze_columns, reshape_sheets
from chalklake.sheets.triage import (
    SKIPPED_SHEETS,
    aggregate_layouts,
    loaded_sheets,
    select_sheets,
)

# Regex patterns for each standard column's aliases, matched against normalised headings.
_SCHOOL = "(?:sekolah|satuanpendidikan|satdik)"
IDENTIFIER_PATTERNS = {
    PROVINCE: "(?:nama)?(?:provinsi|propinsi|prov)",
    DISTRICT: "(?:nama)?(?:kab(?:upaten)?(?:atau)?(?:kota)?|kota(?:kab(?:upaten)?)?)",
    SCHOOL_CODE: f"(?:kode|id|nomorpokok){_SCHOOL}|npsn",
    SCHOOL_NAME: f"(?:nama)?{_SCHOOL}",
    SCHOOL_TYPE: f"(?:jenis|jenjang|bentuk)(?:{_SCHOOL}|pendidikan)?",
    SCHOOL_STATUS: f"status{_SCHOOL}?",
}
METRIC_PATTERNS = {
    LABEL: "(?:label|kategori|predikat)(?:capaian)?",
    SCORE: "(?:nilai|skor)(?:capaian)?",
    CHANGE: "(?:perubahan|selisih)(?:nilai|skor)?(?:capaian)?(?:(?:dari)?tahunlalu)?",
}


def _normalize_heading(heading: Column | str) -> Column:
    """Lowercase a heading and remove whitespace, punctuation and the release year. Other years stay distinct."""
    return regexp_replace(heading_to_column_name(heading), r"[^\p{L}\p{N}]+", "")


def _match_standard_name(heading_col: str, patterns: Mapping[str, str]) -> Column:
    normalized = _normalize_heading(heading_col)
    return coalesce(
        *(
            when(normalized.rlike(rf"\A(?:{pattern})\z"), name)
            for name, pattern in patterns.items()
        )
    )


def _find_headers(rows_df: DataFrame) -> DataFrame:
    """Summarise each sheet using its detected header: the first row with a metric name and the row above it."""
    key_cols = sheet_key(rows_df)
    metric_pattern = "|".join(METRIC_PATTERNS.values())
    # Prefilter with one regex search per row so that nearly all data rows skip the per-cell check.
    has_metric_heading = lower(array_join("cells", " ")).rlike(metric_pattern) & exists(
        "cells",
        lambda cell: _normalize_heading(cell).rlike(rf"\A(?:{metric_pattern})\z"),
    )
    sheets_df = materialize(
        rows_df.select(
            *key_cols,
            "row_idx",
            "read_error",
            when(has_metric_heading, struct("row_idx", "cells")).alias("header"),
        )
        .groupBy(*key_cols)
        .agg(
            F.min("header").alias("header"),
            F.max("row_idx").alias("last_row"),
            F.min("read_error").alias("read_error"),
        )
        .withColumn("row_idx", col("header.row_idx") - 1)
    )
    # Join only the few rows up to the maximum top header index to avoid shuffling the rest.
    candidate_rows_df = rows_df.filter(
        col("row_idx") <= sheets_df.agg(F.max("row_idx")).scalar()
    )
    return sheets_df.join(
        candidate_rows_df.select(*key_cols, "row_idx", col("cells").alias("tops")),
        [*key_cols, "row_idx"],
    ).select(
        *key_cols,
        "tops",
        col("header.cells").alias("lowers"),
        greatest(array_size("tops"), array_size("header.cells")).alias("width"),
        (col("header.row_idx") + 1).alias("first_row"),
        "last_row",
        (col("last_row") - col("header.row_idx")).alias("data_rows"),
        "read_error",
    )


def _with_official_heading(columns_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Add the catalog heading as `official`, matching each `heading` by code, or by name if it has no code."""

    def normalize_indicator_name(heading_col: str) -> Column:
        return _normalize_heading(regexp_replace(upper(heading_col), LEADING_CODE, ""))

    lookup_df = (
        catalog_df.select(
            INDICATOR,
            explode(array(INDICATOR_CODE, normalize_indicator_name(INDICATOR))).alias(
                "known_as"
            ),
        )
        .groupBy("known_as")
        .agg(
            when(F.min(INDICATOR) == F.max(INDICATOR), F.min(INDICATOR)).alias(
                "official"
            )
        )
    )
    join_key = coalesce(leading_code("heading"), normalize_indicator_name("heading"))
    return columns_df.withColumn("known_as", join_key).join(
        lookup_df, "known_as", "left"
    )


def _repair_columns(sheets_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return one row per usable sheet column, with its standard name and the `repairs` applied."""
    # An identifier merged across both header rows stores its text in the top row.
    is_merged = (
        col("lower").isNull()
        & last("metric_name", True).over(running_column_window(sheets_df)).isNull()
    )
    cells_df = (
        explode_header_cells(sheets_df)
        .withColumns(
            {"top": empty_to_null(strip("top")), "lower": empty_to_null(strip("lower"))}
        )
        .filter(coalesce("top", "lower").isNotNull())
        .withColumn("metric_name", _match_standard_name("lower", METRIC_PATTERNS))
        .withColumn("merged", is_merged)
        .withColumn(
            "text", coalesce("lower", when(col("merged"), col("top")), lit(UNNAMED))
        )
        .withColumn(
            "heading",
            last(when(~col("merged"), col("top")), True).over(
                running_column_window(sheets_df)
            ),
        )
        .withColumn("is_measure", col("heading").isNotNull())
    )

    is_measure = col("is_measure")
    regular_name = heading_to_column_name(
        when(is_measure, col("text")).otherwise(replace("text", lit("\n")))
    )
    standard_name = when(is_measure, col("metric_name")).otherwise(
        _match_standard_name("text", IDENTIFIER_PATTERNS)
    )
    standardized_df = (
        _with_official_heading(cells_df, catalog_df)
        .withColumn(
            INDICATOR, coalesce("official", regexp_replace("heading", r"(?U)\s+", " "))
        )
        .withColumn("regular_name", regular_name)
        .replace(STANDARD_NAMES, subset=["regular_name"])
        .withColumn("name", coalesce(standard_name, "regular_name"))
        .withColumn(
            "column_name",
            add_duplicate_suffix(
                "name", running_column_window(sheets_df, INDICATOR, "name")
            ),
        )
        .withColumn(
            "first_text",
            first("text").over(running_column_window(sheets_df, "regular_name")),
        )
    )
    repairs = array(
        when(col("first_row") != HEADER_ROWS[1] + 1, "shifted_header"),
        when(col("merged"), "merged_identifier"),
        when(col("name") != col("regular_name"), "reworded_column"),
        when(col("text") != col("first_text"), "clashing_spellings"),
        when(col(INDICATOR) != col("heading"), "reworded_indicator"),
    )
    return standardized_df.withColumns(
        {"spelling": col("column_name"), "repairs": array_compact(repairs)}
    )


def repair_layouts(rows_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the layout and applied `repairs` for every sheet with a detectable header."""
    columns_df = _repair_columns(_find_headers(select_sheets(rows_df)), catalog_df)
    repairs = join_sorted(array_distinct(flatten(collect_list("repairs")))).alias(
        "repairs"
    )
    return aggregate_layouts(columns_df, SKIPPED_SHEETS, repairs)


def recover_sheets(rows_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the Bronze rows of every repaired sheet, with its sheet key and `repairs`.

    These rows replace the regular load's output for those sheets. Sheets that failed to decode
    are excluded, because the amount of missing data is unknown.
    """
    layouts_df = loaded_sheets(materialize(repair_layouts(rows_df, catalog_df))).filter(
        col("repairs") != ""
    )
    return reshape_sheets(
        rows_df,
        layouts_df,
        bronze_columns(layouts_df),
        keep=[*sheet_key(rows_df), "repairs"],
    )
