"""Column expression helpers shared by several operators. All use only built-in Spark functions."""

import json
import string
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    from_json,
    greatest,
    inline,
    lit,
    sequence,
    size,
    transform,
    translate,
    try_element_at,
    xxhash64,
    zeroifnull,
)

_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once regardless of how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def array_sum(numbers: Column, data_type: str = "long") -> Column:
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)


def cumulative_sum(numbers: Column) -> Column:
    """Return the cumulative sum of an array, computed in blocks to reduce the cost on long arrays."""

    def prefix_sums(values: Column) -> Column:
        return transform(
            values, lambda _, index: array_sum(F.slice(values, 1, index + 1))
        )

    def append_block(acc: Column, block: Column) -> Column:
        return concat(
            acc,
            transform(
                prefix_sums(block),
                lambda n: n + zeroifnull(try_element_at(acc, lit(-1))),
            ),
        )

    def accumulate_blocks(values: Column) -> Column:
        starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_BLOCK))
        blocks = transform(starts, lambda start: F.slice(values, start, _BLOCK))
        return aggregate(blocks, array().cast("array<long>"), append_block)

    return let(numbers, accumulate_blocks)


def constant_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan, so reading it does not start a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>"))
    )


def training_sample(labelled_df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to `max_rows` rows in seeded hash order, so model fitting is independent of partitioning."""
    return labelled_df.orderBy(xxhash64(lit(seed), *labelled_df.columns)).limit(
        max_rows
    )
