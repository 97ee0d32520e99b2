"""Pivot and unpivot operations for tables with a known schema."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, split, struct

from chalklake.functions.text import named
from chalklake.schema import INDICATOR

# A measure column is named '<indicator>|<metric>'.
SEPARATOR = "|"
MEASURE_NAME = "indikator_metrik"
METRIC = "metrik"
VALUE = "nilai"


def unpivot_measures(
    df: DataFrame, ids: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot the measure columns into rows of column name and string value, keeping nulls."""
    string_measures = [named(name).cast("string").alias(name) for name in measures]
    return df.unpivot(
        [named(name) for name in ids], string_measures, MEASURE_NAME, VALUE
    )


def split_key(
    df: DataFrame,
    column: str = MEASURE_NAME,
    into: tuple[str, str] = (INDICATOR, METRIC),
    sep: str = SEPARATOR,
) -> DataFrame:
    """Split a composite key into two columns at the first separator, and drop the original column."""
    parts = split(named(column), re.escape(sep), 2)
    return df.withColumns(
        {name: get(parts, position) for position, name in enumerate(into)}
    ).drop(column)


def pivot_first(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    value: str,
    order_by: str,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot to one row per `index` and one column per value of `column`, taking the first non-null `value`.

    "First" is defined by `order_by`, so the result does not depend on partitioning. Rows with a null in
    `index` are dropped, as are groups with no non-null value. Pass the expected `values` of
    `column` to avoid the extra Spark job that computes them.
    """
    filtered = df
    for name in (*index, column, value):
        filtered = filtered.filter(named(name).isNotNull())
    if values is not None:
        filtered = filtered.filter(named(column).isin(*values))

    # Pivot does not support column names with dots, so use positional aliases.
    keys = [f"key_{position}" for position in range(len(index))]
    long_df = filtered.select(*map(named, (*index, column, order_by, value))).toDF(
        *keys, "name", "order", "value"
    )
    first_value = F.min(struct("order", "value"))["value"]
    wide_df = (
        long_df.groupBy(*keys)
        .pivot("name", None if values is None else list(values))
        .agg(first_value)
    )
    return wide_df.toDF(*index, *wide_df.columns[len(index) :])
