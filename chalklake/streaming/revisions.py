"""Tables built from the revision stream. No watermarks are used, as late revisions must never be dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.streaming import DataStreamWriter

from chalklake.execution import materialize, scratch_scope
from chalklake.functions.labels import is_good, is_red
from chalklake.layers.lake import Lake
from chalklake.layers.revisions import VERSION, clean_revisions, is_withdrawn
from chalklake.layers.silver import clean_rows, coded_rows
from chalklake.schema import FACT_KEY, LABEL, PROVINCE, REGION_KEY, SCORE
from chalklake.sources.keyed_table import KeyedTable
from chalklake.sources.storage import write_parquet
from chalklake.streaming.repeats import drop_repeats

LATE_AFTER = "INTERVAL 24 HOURS"
BATCHES_PER_COMPACTION = 200


def _text_columns(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


_VERSION_COLUMNS = "revision_id bigint, revised_at timestamp_ntz"


def _upsert_batch(table: KeyedTable, batch_df: DataFrame, batch_id: int) -> None:
    table.upsert(batch_df)
    if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
        table.compact()


def _latest_revisions_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    schema = f"{_text_columns(*FACT_KEY)}, {_VERSION_COLUMNS}, {_text_columns(PROVINCE, LABEL, SCORE)}, withdrawn boolean"
    return KeyedTable(
        spark, lake.gold("current_labels"), schema, keys=FACT_KEY, version=VERSION
    )


def current_labels_writer(revisions: DataFrame, lake: Lake) -> DataStreamWriter:
    """Return a writer that upserts the latest revision of each fact.

    The target table is the only state. Withdrawals are kept as tombstones, so an older revision
    that arrives out of order cannot overwrite or restore a fact.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _upsert_batch(
            _latest_revisions_table(batch_df.sparkSession, lake), batch_df, batch_id
        )

    writer = clean_revisions(revisions).writeStream.foreachBatch(write_batch)
    return writer.option("checkpointLocation", lake.state("current_labels_stream"))


def read_current_labels(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the latest revision of each revised fact, excluding withdrawn facts."""
    return (
        _latest_revisions_table(spark, lake)
        .read()
        .filter(~is_withdrawn())
        .drop("withdrawn")
    )


def _daily_counts_table(spark: SparkSession, lake: Lake) -> KeyedTable:
    schema = (
        f"{PROVINCE} string, revised_on date, "
        "revision_count bigint, withdrawn_count bigint, red_count bigint, late_count bigint"
    )
    # The daily count increases monotonically, so it also serves as the version column.
    keys = (PROVINCE, "revised_on")
    return KeyedTable(
        spark, lake.gold("daily_revisions"), schema, keys, version=["revision_count"]
    )


def daily_revisions_writer(revisions: DataFrame, lake: Lake) -> DataStreamWriter:
    """Return a writer that counts revisions by province and revision date, updating counts as late data arrives."""
    counts = (
        clean_rows(revisions)
        .filter(col("revised_at").isNotNull())
        .select(
            "revision_id",
            PROVINCE,
            col("revised_at").cast("date").alias("revised_on"),
            is_withdrawn().alias("withdrawn"),
            (is_red() & ~is_withdrawn()).alias("red"),
            (col("received_at") > col("revised_at") + expr(LATE_AFTER)).alias("late"),
        )
        .transform(drop_repeats, ["revision_id"])
        .groupBy(PROVINCE, "revised_on")
        .agg(
            count("*").alias("revision_count"),
            *(
                count_if(flag).alias(f"{flag}_count")
                for flag in ("withdrawn", "red", "late")
            ),
        )
    )

    def write_batch(updated_counts: DataFrame, batch_id: int) -> None:
        _upsert_batch(
            _daily_counts_table(updated_counts.sparkSession, lake),
            updated_counts,
            batch_id,
        )

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch)
    return writer.option("checkpointLocation", lake.state("daily_revisions_stream"))


def read_daily_revisions(spark: SparkSession, lake: Lake) -> DataFrame:
    return _daily_counts_table(spark, lake).read()


def downgrade_alerts_writer(
    revisions: DataFrame, silver: DataFrame, lake: Lake
) -> DataStreamWriter:
    """Return a writer that appends an alert for each revision that downgrades a good fact in Silver to red.

    A plain stream-static join would shuffle all good facts for every batch. Each batch is instead
    materialized first so its size is known: small batches are broadcast, and large ones have their
    skewed keys split. Each batch is written to its own directory, which is overwritten on replay.
    """
    good_facts = materialize(
        coded_rows(silver).filter(is_good()).select(*FACT_KEY).distinct()
    )
    red_revisions = (
        clean_revisions(revisions)
        .filter(is_red() & ~is_withdrawn())
        .select("revision_id", "revised_at", *REGION_KEY, *FACT_KEY, LABEL)
        .transform(drop_repeats, ["revision_id"])
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            alerts = good_facts.join(materialize(batch_df), list(FACT_KEY)).select(
                *batch_df.columns
            )
            write_parquet(
                alerts.hint("rebalance"), f"{lake.gold('downgrade_alerts')}/{batch_id}"
            )

    writer = red_revisions.writeStream.foreachBatch(write_batch)
    return writer.option("checkpointLocation", lake.state("downgrade_alerts_stream"))


def read_downgrade_alerts(spark: SparkSession, lake: Lake) -> DataFrame:
    schema = f"{_VERSION_COLUMNS}, {_text_columns(*REGION_KEY, *FACT_KEY, LABEL)}"
    return spark.read.schema(schema).parquet(
        lake.gold("downgrade_alerts"), recursiveFileLookup=True
    )
