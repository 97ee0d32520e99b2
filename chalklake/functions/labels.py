"""Predicates and counts over cleaned achievement labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from chalklake.schema import GOOD_LABELS, LABEL, RED_LABELS

# Mart column names for the total, good and red row counts, and the percentage of good rows.
TOTAL = "total_indikator"
GOOD = "indikator_baik"
RED = "indikator_buruk"
GOOD_PCT = "persentase_baik"


def is_good() -> Column:
    return col(LABEL).isin(*GOOD_LABELS)


def is_red() -> Column:
    return col(LABEL).isin(*RED_LABELS)


def count_rows(weight_col: str | None = None) -> Column:
    """Return a row count aggregate, weighted by `weight_col` if given."""
    return count("*") if weight_col is None else F.sum(weight_col)


def label_counts(
    good_labels: Sequence[str] = GOOD_LABELS,
    red_labels: Sequence[str] = RED_LABELS,
    weight_col: str | None = None,
) -> list[Column]:
    """Return total, good and red count aggregates, weighted as in `count_rows`. Other labels count only in the total."""

    def count_matching(labels: Sequence[str]) -> Column:
        matches = col(LABEL).isin(*labels)
        return (
            count_if(matches)
            if weight_col is None
            else F.sum(when(matches, col(weight_col)).otherwise(0))
        )

    return [
        count_rows(weight_col).alias(TOTAL),
        count_matching(good_labels).alias(GOOD),
        count_matching(red_labels).alias(RED),
    ]


def summed_label_counts() -> list[Column]:
    """Return aggregates that roll up `label_counts` to a coarser grain."""
    return [F.sum(name).alias(name) for name in (TOTAL, GOOD, RED)]
