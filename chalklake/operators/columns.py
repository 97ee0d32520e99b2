"""Renaming, adding and aligning columns."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame

from chalklake.errors import SchemaError
from chalklake.functions.numbers import percentage
from chalklake.functions.text import RELEASE_TOKENS, WORD_SEPARATORS, first_word, named
from chalklake.operators.cleaning import cast_columns
from chalklake.schema import CHANGE, INDICATOR, INDICATOR_CODE

# Normalised headings that Bronze stores under a shorter name.
STANDARD_NAMES = {"perubahan_nilai_capaian_dari_tahun_lalu": CHANGE}


def normalize_names(
    df: DataFrame, drop_tokens: Sequence[str] = RELEASE_TOKENS
) -> DataFrame:
    """Normalise all column names using the rules of `heading_to_column_name`. Raises `SchemaError` on a collision."""
    separator_map = str.maketrans(dict.fromkeys(WORD_SEPARATORS, "_"))
    names = [name.lower().translate(separator_map) for name in df.columns]
    for token in drop_tokens:
        names = [name.replace(token, "") for name in names]
    names = [name.strip("_") for name in names]

    duplicate_names = [name for name, count in Counter(names).items() if count > 1]
    if duplicate_names:
        raise SchemaError(f"several columns would be named {duplicate_names}")
    return df.toDF(*names)


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str] = STANDARD_NAMES
) -> DataFrame:
    """Rename columns, ignoring names that are not in `df`."""
    return df.withColumnsRenamed(dict(mapping))


def ensure_column(df: DataFrame, name: str, default: Column) -> DataFrame:
    """Add a column with a default value if it is missing. Nulls in an existing column are not filled."""
    return df if name in df.columns else df.withColumn(name, default)


def extract_code(
    df: DataFrame, column: str = INDICATOR, into: str = INDICATOR_CODE
) -> DataFrame:
    """Extract the leading code from an indicator heading, e.g. 'A.1' from 'A.1 Literasi'."""
    return df.withColumn(into, first_word(named(column)))


def add_percentage(
    df: DataFrame, numerator: str, denominator: str, into: str
) -> DataFrame:
    """Add a column with `numerator` as a percentage of `denominator`."""
    return df.withColumn(into, percentage(numerator, denominator))


def union_sheets(dataframes: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates.

    Missing columns are filled with nulls, and columns whose types conflict across the inputs
    are cast to string.
    """
    types = defaultdict(set)
    for df in dataframes:
        for name, data_type in df.dtypes:
            types[name].add(data_type)
    aligned = [
        cast_columns(
            df, {name: "string" for name in df.columns if len(types[name]) > 1}
        )
        for df in dataframes
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), aligned
    )
