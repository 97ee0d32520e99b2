"""Compact row hashes for comparing wide rows for equality."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, xxhash64

from chalklake.functions.text import named


def fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Return a 128-bit fingerprint of the given columns as two named 64-bit hashes.

    The probability of any accidental collision among a trillion distinct rows is about 1e-15.
    """
    values = [named(name) for name in columns]
    # Spark's hash functions skip nulls, so (null, 'a') and ('a', null) would collide without these flags.
    null_flags = [isnull(value) for value in values]
    return {
        f"fingerprint_{salt}": xxhash64(lit(salt), *null_flags, *values)
        for salt in (1, 2)
    }
