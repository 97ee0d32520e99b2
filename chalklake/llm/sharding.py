"""Sharding by proportional stratified interleaving, so every shard matches the corpus's source distribution.

The rows of each source are ordered by a seeded hash and spaced evenly over the interval [0, 1).
Sorting all rows by that fractional rank interleaves the sources proportionally, so any contiguous range
has the overall source distribution. Shards are contiguous ranges of equal size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from chalklake.execution import materialize, task_count
from chalklake.functions.text import named
from chalklake.llm.grouping import broadcast_if_small, bucket_offsets, number_rows

_BUCKETS_PER_TASK = 8


def assign_shards(
    df: DataFrame,
    num_shards: int,
    stratum_col: str = "source",
    key_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous `slot` index within it. Shard sizes differ by at most one row.

    The result depends only on the rows and the seed, not on partitioning. Null strata and keys are treated
    as regular values. Rows that share a key, including exact duplicates, each get their own slot, ordered by
    a content hash. Other columns pass through; existing `shard` or `slot` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    num_buckets = _BUCKETS_PER_TASK * task_count(df.sparkSession)

    def add_bucket(input_df: DataFrame, fraction_col: str) -> DataFrame:
        return input_df.withColumn("bucket", floor(col(fraction_col) * num_buckets))

    hashed_df = df.select(
        struct("*").alias("row"),
        xxhash64(named(stratum_col)).alias("stratum"),
        _uniform_hash(seed, named(key_col)).alias("lot"),
        xxhash64(struct("*").cast("string")).alias("contents"),
    ).transform(add_bucket, "lot")
    stratum_offsets_df = materialize(bucket_offsets(hashed_df, ["stratum"]))

    # Add per-stratum jitter, otherwise all small strata would end up in the middle shard.
    fraction = (
        (col("rank") + _uniform_hash(seed, col("stratum"))) / col("total")
    ).alias("fraction")
    ranked_df = number_rows(
        hashed_df,
        broadcast_if_small(stratum_offsets_df),
        ["stratum"],
        ["lot", "contents"],
    )
    positioned_df = add_bucket(ranked_df.select("row", "stratum", fraction), "fraction")

    # Fractional ranks depend only on the counts, so the global offsets need no second scan of the input.
    exploded_rank = explode(sequence("before", col("before") + col("rows") - 1)).alias(
        "rank"
    )
    buckets_df = stratum_offsets_df.repartition(task_count(df.sparkSession))
    fractions_df = add_bucket(
        buckets_df.select("stratum", "total", exploded_rank).select(fraction),
        "fraction",
    )
    global_offsets_df = broadcast_if_small(
        materialize(bucket_offsets(fractions_df, []))
    )

    interleaved_df = number_rows(
        positioned_df, global_offsets_df, [], ["fraction", "stratum"]
    )
    return interleaved_df.withColumn(
        "shard", expr(f"rank * {num_shards} div total")
    ).select(
        *(
            col("row")[name].alias(name)
            for name in df.columns
            if name.lower() not in ("shard", "slot")
        ),
        col("shard").cast("int"),
        expr(f"rank - (shard * total + {num_shards - 1}) div {num_shards}").alias(
            "slot"
        ),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `assign_shards` output as Parquet partitioned by shard, with file name order matching slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _uniform_hash(seed: int, value: Column) -> Column:
    """Return a seeded hash of the value, scaled to [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), value), 11) / float(1 << 53)
