"""Streaming deduplication."""

from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct


def drop_repeats(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on `keys`, regardless of how far apart the duplicates arrive.

    Unlike its batch counterpart, Spark's streaming deduplication shuffles every row with the same
    key to one task. To limit skew, rows are first deduplicated map-side within each Arrow batch of
    several thousand rows. Only the key columns are sent from the JVM to Python.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            ~pa.Table.from_struct_array(values)
            .to_pandas(types_mapper=pd.ArrowDtype)
            .duplicated()
        )

    return stream.where(
        is_first_in_batch.asNondeterministic()(struct(*keys))
    ).dropDuplicates(list(keys))
