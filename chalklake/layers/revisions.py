"""Merge late-arriving revisions to a release into Silver, and derive label history from them.

A revision has `revision_id`, `revised_at`, `received_at` and `withdrawn`, plus the new values of one
fact in the Bronze schema. Revisions may arrive late, out of order and more than once.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lag,
    lead,
    lit,
    spark_partition_id,
    when,
)

from chalklake.execution import materialize, scratch_scope
from chalklake.functions.text import clean, named
from chalklake.layers.lake import Lake
from chalklake.layers.silver import clean_rows, coded_rows
from chalklake.layers.updates import read_silver_with_row_positions, replace_provinces
from chalklake.operators.masks import DATA_FILE, MARKED, ROWS_PER_BLOCK, RowMask
from chalklake.operators.ranking import get_latest_rows
from chalklake.schema import FACT_KEY, LABEL, PROVINCE
from chalklake.sources.keyed_table import KeyedTable

# Columns that order a fact's revisions. The highest version takes precedence.
VERSION = ("revised_at", "revision_id")


def is_withdrawn() -> Column:
    """Return whether a revision retracts its fact, treating null as false."""
    return col("withdrawn").eqNullSafe(True)


def clean_revisions(revisions: DataFrame) -> DataFrame:
    """Apply the Silver cleaning rules, keeping only revisions that have a fact key and a province."""
    return coded_rows(clean_rows(revisions))


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision of each fact."""
    return get_latest_rows(clean_revisions(revisions), FACT_KEY, VERSION)


def applied_revisions(spark: SparkSession, lake: Lake) -> KeyedTable:
    """Return the state table that tracks which version of each fact has been merged into Silver."""
    schema = f"{FACT_KEY[0]} string, {FACT_KEY[1]} string, revised_at timestamp_ntz, revision_id bigint"
    return KeyedTable(
        spark, lake.silver_state("applied_revisions"), schema, FACT_KEY, VERSION
    )


def exclude_revised_facts(rows: DataFrame, lake: Lake) -> DataFrame:
    """Drop rows whose fact already has a merged revision. Revisions also override rows that arrive later."""
    revised = (
        applied_revisions(rows.sparkSession, lake).versions_of(rows).select(*FACT_KEY)
    )
    return rows.join(
        materialize(revised.distinct()), list(FACT_KEY), "left_anti"
    ).select(*map(named, rows.columns))


def merge_revisions(revisions: DataFrame, lake: Lake) -> None:
    """Merge each fact's latest revision into Silver, unless a newer one has already been applied.

    A withdrawal deletes the fact's rows. Any other revision is upserted as a single row, possibly
    in a different province. Only the affected province partitions are rewritten, and only the keys
    of their rows are shuffled. The merge is idempotent.
    """
    applied = applied_revisions(revisions.sparkSession, lake)
    observation = Observation()
    metrics = count("*").alias("winners"), collect_set(
        when(~is_withdrawn(), col(PROVINCE))
    ).alias("gaining")
    with scratch_scope(revisions.sparkSession):
        silver = read_silver_with_row_positions(revisions.sparkSession, lake)
        changes = applied.winners(
            materialize(latest_revisions(revisions)), on_ties=True
        )
        changes = materialize(changes.observe(observation, *metrics))
        if change_count := observation.get["winners"]:
            _replace_facts(
                silver, changes, change_count, set(observation.get["gaining"]), lake
            )
            applied.upsert(changes)


def _replace_facts(
    silver: DataFrame,
    changes: DataFrame,
    change_count: int,
    upsert_provinces: set[str],
    lake: Lake,
) -> None:
    new_rows = changes.filter(~is_withdrawn()).drop(
        *VERSION, "received_at", "withdrawn"
    )
    delete_mask = RowMask.of_matches(
        coded_rows(silver), changes, FACT_KEY, [PROVINCE], ROWS_PER_BLOCK, change_count
    )

    # Safe to collect: each result has at most one entry per Silver partition.
    delete_counts = dict(delete_mask.blocks.groupBy(PROVINCE).sum(MARKED).collect())
    delete_only_partitions = silver.filter(
        col(PROVINCE).isin(delete_counts.keys() - upsert_provinces)
    )
    sizes = (
        delete_only_partitions.groupBy(PROVINCE)
        .agg(count("*"), F.min(DATA_FILE))
        .collect()
    )
    emptied_partition_files = [
        data_file
        for province, size, data_file in sizes
        if size == delete_counts[province]
    ]

    retained = delete_mask.drop_from(
        silver.filter(col(PROVINCE).isin(delete_counts.keys() | upsert_provinces))
    )
    upserts = new_rows.hint("rebalance", PROVINCE).sortWithinPartitions(
        PROVINCE, *FACT_KEY
    )
    replace_provinces(
        retained.unionByName(upserts, allowMissingColumns=True),
        lake,
        emptied_partition_files,
    )


def _merge_adjacent_periods(periods: DataFrame, partition_id: Column) -> DataFrame:
    """Merge each open period with the next if their states match, within each fact and `partition_id`.

    Any period still open afterwards is closed at the start of the next one in its partition.
    """
    group_cols = [*FACT_KEY, "stretch"]
    window = Window.partitionBy(*group_cols).orderBy("valid_from")
    is_continuation = lag("valid_to").over(window).isNull() & lag("state").over(
        window
    ).eqNullSafe(col("state"))
    return (
        periods.withColumn("stretch", partition_id)
        .withColumn("starts", ~is_continuation)
        .withColumn(
            "run",
            count_if("starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*group_cols, "run", "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.sum("revision_count").alias("revision_count"),
        )
        .withColumn("valid_to", coalesce("valid_to", lead("valid_from").over(window)))
    )


def label_history(revisions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 label history of each revised fact, regardless of revision arrival order.

    Consecutive revisions with the same label form a period, which ends at the next label change or
    withdrawal. Revisions are range-partitioned evenly and periods are computed per partition. Only
    a partition's first and last periods are merged across boundaries, so a heavily revised fact
    (a hot key) is never sorted in a single task.
    """
    tombstone = ""
    dated_revisions = coded_rows(revisions).filter(col("revised_at").isNotNull())
    states = dated_revisions.select(
        *FACT_KEY,
        "revision_id",
        col("revised_at").alias("valid_from"),
        when(is_withdrawn(), tombstone).otherwise(clean(LABEL)).alias("state"),
    )
    events = get_latest_rows(
        states, [*FACT_KEY, "valid_from"], ["revision_id"]
    ).withColumns(
        {
            "valid_to": lit(None).cast(dated_revisions.schema["revised_at"].dataType),
            "revision_count": lit(1),
        }
    )
    periods = _merge_adjacent_periods(
        events.repartitionByRange(*FACT_KEY, "valid_from"), spark_partition_id()
    )
    is_interior = (col("run") > 1) & col("valid_to").isNotNull()
    merged_periods = _merge_adjacent_periods(periods, when(is_interior, col("stretch")))
    return merged_periods.filter(col("state") != tombstone).select(
        *FACT_KEY, "valid_from", "valid_to", col("state").alias(LABEL), "revision_count"
    )
