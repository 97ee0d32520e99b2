"""Reconcile each stored layer against its upstream layer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    zeroifnull,
)

from chalklake.errors import ChalklakeError
from chalklake.execution import materialize
from chalklake.functions.text import named
from chalklake.layers.bronze import (
    ORIGIN,
    Delivery,
    normalize_empty_strings,
    decode_workbooks,
    read_bronze,
    store_bronze,
)
from chalklake.layers.gold import build_gold, union_marts
from chalklake.layers.lake import Lake
from chalklake.layers.silver import clean_rows, has_province, read_silver, store_silver
from chalklake.operators.joins import join_null_safe
from chalklake.schema import PROVINCE
from chalklake.sheets.triage import SKIPPED

# Lineage column identifying a raw row's source. Its name cannot collide with a normalised header.
SOURCE = "_source"


def store_silver_with_lineage(bronze: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild and overwrite Silver from raw rows, and return row counts per `SOURCE`.

    Duplicates are attributed to the lowest source. `kept_rows` is each source's row count after
    deduplication, and `silver_rows` is the number of those rows that have a province.
    """
    data_cols = [named(name) for name in bronze.columns if name != SOURCE]
    deduped = materialize(bronze.groupBy(*data_cols).agg(F.min(SOURCE).alias(SOURCE)))
    store_silver(clean_rows(deduped.drop(SOURCE)), lake)
    return deduped.groupBy(SOURCE).agg(
        count("*").alias("kept_rows"), count_if(has_province()).alias("silver_rows")
    )


def load_and_reconcile(workbooks: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite Bronze and Silver from workbooks, and report row counts for every sheet and unreadable file.

    A sheet's `bronze_rows` is the sum of `repeat_rows` (duplicates within it or of an earlier sheet),
    `no_province_rows` and `silver_rows`. Raises if the totals don't match the stored layers' row counts.
    """
    delivery = Delivery.triage(decode_workbooks(workbooks))
    delivery.require_a_sheet()
    delivery.report_rejects(lake.quarantine("sheets"))
    sheets = materialize(
        delivery.rows.select(
            *ORIGIN, struct("workbook_id", "sheet_idx").alias(SOURCE)
        ).distinct()
    )

    # Sheets with the same name in a workbook are reshaped as one, and their rows are attributed to the first.
    first_sheets = materialize(sheets.groupBy(*ORIGIN).agg(F.min(SOURCE).alias(SOURCE)))
    bronze = materialize(
        delivery.bronze(keep=ORIGIN).join(first_sheets, list(ORIGIN)).drop(*ORIGIN)
    )
    store_bronze(bronze.drop(SOURCE), lake)
    lineage_counts = store_silver_with_lineage(normalize_empty_strings(bronze), lake)

    bronze_count, deduped_count, silver_count = (
        zeroifnull(name) for name in ("count", "kept_rows", "silver_rows")
    )
    report = materialize(
        join_null_safe(
            sheets, delivery.layouts.select(*ORIGIN, "outcome"), ORIGIN, "left"
        )
        .join(bronze.groupBy(SOURCE).count(), SOURCE, "left")
        .join(lineage_counts, SOURCE, "left")
        .select(
            f"{SOURCE}.*",
            "sheet",
            coalesce("outcome", lit(SKIPPED)).alias("outcome"),
            bronze_count.alias("bronze_rows"),
            (bronze_count - deduped_count).alias("repeat_rows"),
            (deduped_count - silver_count).alias("no_province_rows"),
            silver_count.alias("silver_rows"),
        )
    )
    spark = workbooks.sparkSession
    _validate_totals(
        report,
        bronze_rows=read_bronze(spark, lake),
        silver_rows=read_silver(spark, lake),
    )
    return report


def _validate_totals(report: DataFrame, **layers: DataFrame) -> None:
    for (column, layer), total in zip(
        layers.items(), report.agg(*map(F.sum, layers)).first(), strict=True
    ):
        if total != (stored_count := layer.count()):
            raise ChalklakeError(
                f"the tabs account for {total} {column}, but {stored_count} are stored"
            )


def stale_marts(silver: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per mart and province where `marts` differ from a fresh build from `silver`.

    `outdated_rows` counts the mart rows to delete, and `missing_rows` those to insert.
    The marts are not overwritten atomically as a set, and revisions update only Silver, so a failed
    run or a merge causes differences until Gold is republished.
    """
    actual = union_marts(marts)
    expected = union_marts(build_gold(silver))
    count_diff = col("surplus")
    return (
        actual.withColumn("surplus", lit(1))
        .unionByName(expected.withColumn("surplus", lit(-1)))
        .groupBy(*actual.columns)
        .agg(F.sum(count_diff).alias("surplus"))
        .filter(count_diff != 0)
        .groupBy("mart", PROVINCE)
        .agg(
            F.sum(greatest(count_diff, lit(0))).alias("outdated_rows"),
            F.sum(greatest(-count_diff, lit(0))).alias("missing_rows"),
        )
    )
