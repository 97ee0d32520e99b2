"""Deterministic holdout splits: rows that are reserved for evaluation and must be excluded from training."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, sha2, substring

from chalklake.schema import FACT_KEY, SCHOOL_CODE


def is_held_out_school() -> Column:
    """Flag all rows of schools whose code ends in 0 or 1, about 20% of schools."""
    return substring(SCHOOL_CODE, -1, 1).isin("0", "1")


def is_held_out_fact() -> Column:
    """Flag facts whose key's SHA-256 hex digest starts with 0, about 1 in 16 regardless of school."""
    return sha2(concat_ws("|", *FACT_KEY), 256).startswith("0")
