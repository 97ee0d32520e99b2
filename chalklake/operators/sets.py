"""Distinct values per group, optimised for high-cardinality keys and low-cardinality values."""

import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    coalesce,
    collect_set,
    concat,
    from_json,
    get,
    lit,
    size,
    sort_array,
    when,
)


def collect_distinct_strings(
    df: DataFrame, keys: Sequence[str], vocabulary: Collection[str], **columns: Column
) -> DataFrame:
    """Collect each keyword column's distinct non-null values per group into a sorted, pipe-delimited string.

    `keys` must be non-null. The string is null if there are no values, and `<keyword>_count` holds their
    count. The result matches `collect_set`, but that builds an object per group and so makes Spark sort
    its entire input. Here the few common values in `vocabulary` are encoded as a bitmask in a plain hash
    aggregate, and only rows with other values go through `collect_set`. `df` is scanned twice.
    """
    vocabulary = sorted(vocabulary)

    def to_bit(col: Column) -> Column:
        return coalesce(
            *(when(col == text, 1 << i) for i, text in enumerate(vocabulary)), lit(0)
        )

    masks = df.groupBy(*keys).agg(
        *(bit_or(to_bit(col)).alias(f"{name}_bits") for name, col in columns.items())
    )
    rare_values = {
        name: when(~col.isin(vocabulary), col) for name, col in columns.items()
    }
    rare_sets = (
        df.filter(coalesce(*rare_values.values()).isNotNull())
        .groupBy(*keys)
        .agg(
            *(
                collect_set(col).alias(f"{name}_others")
                for name, col in rare_values.items()
            )
        )
    )

    # Decoding bitmasks with a lookup table keeps the generated code small enough for the JVM to compile.
    subsets = [
        [text for i, text in enumerate(vocabulary) if bits >> i & 1]
        for bits in range(1 << len(vocabulary))
    ]
    subset_lookup = from_json(lit(json.dumps(subsets)), "array<array<string>>")
    results = []
    for name in columns:
        common = get(subset_lookup, f"{name}_bits")
        rare = F.col(f"{name}_others")
        distinct_values = when(rare.isNull(), common).otherwise(
            sort_array(concat(common, rare))
        )
        count = size(distinct_values).cast("bigint")
        results += [
            when(count > 0, array_join(distinct_values, "|")).alias(name),
            count.alias(f"{name}_count"),
        ]
    return masks.join(rare_sets, list(keys), "left").select(*keys, *results)
