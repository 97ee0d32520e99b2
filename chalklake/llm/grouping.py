"""Skew-resistant joins, aggregations and row numbering."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from chalklake.execution import materialize, task_count
from chalklake.operators.joins import join_null_safe

# With a few numeric columns, this many rows produce a hash table of roughly 100 MB.
BROADCAST_ROWS = 1_000_000

# One salt for each bit of a long.
_NUM_SALTS = 64

# A key is hot if its row count exceeds total rows / (_SHARES_PER_TASK * task count), rounded up.
_SHARES_PER_TASK = 4


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row count allows. Otherwise joins shuffle it."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )


def hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the skewed keys and the number of `salts` needed to bring each within the skew threshold.

    The number of hot keys is bounded by a multiple of the task count, not by the input size,
    so the result is safe to broadcast.
    """
    rows_per_salt = max(
        math.ceil(rows.count() / (_SHARES_PER_TASK * task_count(rows.sparkSession))), 1
    )
    salt_counts_df = rows.groupBy(*on).agg(
        ceil(count("*") / rows_per_salt).alias("salts")
    )
    return materialize(salt_counts_df.filter(col("salts") > 1))


def join_salted(
    rows: DataFrame,
    values: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left or semi join, salting the hot keys of `rows` to avoid skew.

    Rows with a hot key are salted by a hash of `salt_cols`, and the matching `values` are replicated for each
    salt. Detecting hot keys rescans `rows`, so materialize it first or pass precomputed `hot` keys.
    """
    hot = broadcast(hot_keys(rows, on) if hot is None else hot)
    num_salts = coalesce("salts", lit(1))
    salted_df = join_null_safe(rows, hot, on, "left").withColumn(
        "salt", pmod(xxhash64(*salt_cols), num_salts)
    )
    replicated_df = join_null_safe(values, hot, on, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df.drop("salts"), [*on, "salt"], how)
        .drop("salt")
    )


def broadcast_or_salted_join(
    rows: DataFrame,
    materialized_df: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a narrow, materialized DataFrame, using a broadcast join if it is small and `join_salted` otherwise."""
    if materialized_df.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(materialized_df), list(on), how)
    return join_salted(rows, materialized_df, on, salt_cols, how)


def with_unique_ids(rows: DataFrame) -> DataFrame:
    """Add a unique `serial` id to each row and materialize the result, so ids stay stable across task retries."""
    return materialize(rows.withColumn("serial", monotonically_increasing_id()))


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_col: str,
    *aggregates: Column,
    having: Column | None = None,
    join_hint: str | None = None,
) -> DataFrame:
    """Add per-`key` aggregates to each row, keeping only the groups that satisfy `having`.

    Unlike a window function, this does not shuffle a whole group into one partition. Rows are salted by
    `salt_col`, and a group's aggregates are replicated only for the salts it uses, so the replicas never
    outnumber the input rows.
    """
    salted_df = rows.withColumn(
        "salt", pmod(xxhash64(salt_col), lit(_NUM_SALTS)).cast("int")
    )
    salt_bit = call_function("shiftleft", lit(1).cast("long"), col("salt"))
    aggregated_df = salted_df.groupBy(key).agg(
        *aggregates, bit_or(salt_bit).alias("salts")
    )
    if having is not None:
        aggregated_df = aggregated_df.filter(having)
    used_salts = F.filter(
        sequence(lit(0), lit(_NUM_SALTS - 1)), lambda salt: bit_get("salts", salt) == 1
    )
    replicated_df = aggregated_df.withColumn("salt", explode(used_salts)).drop("salts")
    return salted_df.join(
        replicated_df.hint(join_hint) if join_hint else replicated_df, [key, "salt"]
    ).drop("salt")


def bucket_offsets(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the row count (`rows`), start offset (`before`) and group size (`total`) per group and ordered `bucket`."""
    by_group = Window.partitionBy(*group_cols)
    preceding_buckets = by_group.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts_df = rows.groupBy(*group_cols, "bucket").agg(count("*").alias("rows"))
    return counts_df.withColumns(
        {
            "before": zeroifnull(F.sum("rows").over(preceding_buckets)),
            "total": F.sum("rows").over(by_group),
        }
    )


def number_rows(
    rows: DataFrame, offsets: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based `rank` in its group and the group's `total`. Sorts per bucket, not per group."""
    bucket_cols = [*group_cols, "bucket"]
    rank_in_bucket = (
        row_number().over(Window.partitionBy(*bucket_cols).orderBy(*order)) - 1
    )
    ranked_df = join_null_safe(rows, offsets, bucket_cols).withColumn(
        "rank", col("before") + rank_in_bucket
    )
    return ranked_df.drop("bucket", "rows", "before")
