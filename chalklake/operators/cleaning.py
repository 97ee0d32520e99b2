"""Row cleaning, deduplication and validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, rand, when

from chalklake.errors import SchemaError
from chalklake.functions.hashing import fingerprint
from chalklake.functions.text import fold, named, or_unknown, quoted
from chalklake.schema import CLEANED_COLUMNS, LABEL, PROVINCE, RED_LABELS, UNKNOWN

COPY_COUNT = "_copies"

# Target rows per task for full-row deduplication. Size on disk is a poor predictor of memory usage.
ROWS_PER_TASK = 250_000
# Skew detection: sample fraction, minimum sampled occurrences for a row to count as hot, and maximum hot rows tracked.
_DRAWN_SHARE = 0.01
_MIN_DRAWS = 10
_MAX_LISTED = 1000


def require_columns(df: DataFrame, names: Sequence[str] = (PROVINCE,)) -> DataFrame:
    """Return `df`, or raise `SchemaError` if a required column is missing. Matches names exactly and reads no data."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(f"required columns {missing} are missing from {df.columns}")
    return df


def fingerprint_other_columns(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Replace all columns except `keep` with a 16-byte fingerprint, so distinct rows stay distinct."""
    hash_columns = fingerprint([name for name in df.columns if name not in keep])
    return df.withColumns(hash_columns).select(*hash_columns, *map(quoted, keep))


def _estimate_size_and_skew(df: DataFrame, row_hash: Column) -> tuple[int, list[int]]:
    """Return the approximate row count and the hashes of heavily duplicated rows."""
    sample_counts = (
        df.select(when(rand(0) < _DRAWN_SHARE, row_hash).alias("drawn"))
        .groupBy("drawn")
        .count()
    )
    top_counts = dict(
        sample_counts.filter(col("count") >= _MIN_DRAWS)
        .orderBy(desc("count"))
        .take(_MAX_LISTED + 1)
    )
    return round(top_counts.pop(None, 0) / (1 - _DRAWN_SHARE)), list(top_counts)


def dedupe_with_counts(df: DataFrame, order: Sequence[Column] = ()) -> DataFrame:
    """Deduplicate on all columns (null-safe) and add each row's exact number of occurrences as `COPY_COUNT`.

    Rows are shuffled once, into range partitions of about `ROWS_PER_TASK` rows, and sorted by `order`. An order
    that clusters similar rows makes the shuffle, and any files written from it, several times smaller.
    Heavily duplicated rows are pre-aggregated before the shuffle to avoid skew.

    Estimating the partition count and sampling the range boundaries take two extra scans of `df`, one during
    this call, so `materialize` an expensive input first.
    """
    columns = [named(name) for name in df.columns]
    row_hash, _ = fingerprint(df.columns).values()
    row_count, hot_hashes = _estimate_size_and_skew(df, row_hash)
    counted = df.withColumn(COPY_COUNT, lit(1))
    if hot_hashes:
        preaggregated = (
            df.filter(row_hash.isin(hot_hashes))
            .groupBy(*columns)
            .agg(count("*").alias(COPY_COUNT))
        )
        counted = counted.filter(~row_hash.isin(hot_hashes)).union(preaggregated)

    # The hash lets rows that tie on `order` span partitions. Grouping by the range keys too avoids a second shuffle.
    keys = {f"_key_{index}": key for index, key in enumerate([*order, row_hash])}
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, row_count // ROWS_PER_TASK + 1
    )
    partitioned = counted.repartitionByRange(
        num_partitions, *keys.values()
    ).withColumns(keys)
    return (
        partitioned.groupBy(*keys, *columns)
        .agg(F.sum(COPY_COUNT).alias(COPY_COUNT))
        .sortWithinPartitions(*keys)
        .drop(*keys)
    )


def dedupe_rows(
    df: DataFrame, keep: Sequence[str] | None = None, order: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate on all columns, treating nulls as equal.

    Batch input is compared on full rows and sorted by `order`, as in `dedupe_with_counts`. If `keep` is given,
    only those columns are returned: the others are shuffled as a fingerprint, and each task drops its local
    duplicates before the shuffle.
    """
    if keep is not None:
        return fingerprint_other_columns(df, keep).distinct().select(*map(quoted, keep))
    return (
        df.distinct()
        if df.isStreaming
        else dedupe_with_counts(df, order).drop(COPY_COUNT)
    )


def standardize_text(
    df: DataFrame, columns: Sequence[str] = CLEANED_COLUMNS
) -> DataFrame:
    """Trim spaces and lowercase the values in `columns`, skipping columns that `df` lacks."""
    return df.withColumns(
        {name: fold(named(name)) for name in columns if name in df.columns}
    )


def fill_missing(
    df: DataFrame, columns: Sequence[str] = CLEANED_COLUMNS, sentinel: str = UNKNOWN
) -> DataFrame:
    """Replace null and empty values in `columns` with the sentinel, skipping columns that `df` lacks."""
    return df.withColumns(
        {
            name: or_unknown(named(name), sentinel)
            for name in columns
            if name in df.columns
        }
    )


def drop_unknown_keys(
    df: DataFrame, key: str = PROVINCE, sentinel: str = UNKNOWN
) -> DataFrame:
    """Drop rows whose key is null, empty or the sentinel."""
    return df.filter(~named(key).isin("", sentinel))


def filter_labels(df: DataFrame, labels: Sequence[str] = RED_LABELS) -> DataFrame:
    """Keep the rows whose label is exactly one of `labels`."""
    return df.filter(named(LABEL).isin(*labels))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given Spark types. Values that cannot be cast become null."""
    return df.withColumns(
        {name: named(name).try_cast(data_type) for name, data_type in types.items()}
    )
