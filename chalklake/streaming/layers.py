"""Streaming writers for Bronze, Silver and Gold. Streams restart without losing or duplicating rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod
from pyspark.sql.streaming import DataStreamWriter

from chalklake.execution import materialize, scratch_scope
from chalklake.functions.hashing import fingerprint
from chalklake.layers.bronze import ORIGIN, Delivery, decode_workbooks
from chalklake.layers.gold import Mart
from chalklake.layers.lake import Lake
from chalklake.layers.revisions import exclude_revised_facts
from chalklake.layers.silver import clean_rows
from chalklake.layers.updates import append_silver
from chalklake.schema import PROVINCE
from chalklake.sources.files import require_unicode_names
from chalklake.sources.storage import write_parquet
from chalklake.streaming.repeats import drop_repeats


def batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch name that is stable across replays and unique across streams and checkpoints."""
    return f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def append_bronze(workbooks: DataFrame, lake: Lake, batch_key: str) -> DataFrame:
    """Append the workbook rows to Bronze, including their `ORIGIN` columns, and return the stored rows.

    Each batch is written to its own directory, which is overwritten on replay. Batches are stored
    as Parquet because a later batch may add columns that an earlier CSV header would lack.
    """
    batch_dir = f"{lake.bronze_batches}/{batch_key}"
    with scratch_scope(workbooks.sparkSession):
        delivery = Delivery.triage(decode_workbooks(workbooks))
        delivery.report_rejects(
            f"{lake.quarantine('streamed_sheets')}/batch={batch_key}"
        )
        write_parquet(bronze := delivery.bronze(keep=ORIGIN), batch_dir)
    return workbooks.sparkSession.read.schema(bronze.schema).parquet(batch_dir)


def bronze_writer(workbooks: DataFrame, lake: Lake) -> DataStreamWriter:
    """Return a writer that appends workbook rows to Bronze, so Silver can be rebuilt as after any other load."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_bronze(batch_df, lake, batch_name(batch_df, batch_id))

    return workbooks.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", lake.state("bronze_stream")
    )


def silver_writer(
    bronze: DataFrame, lake: Lake, files_per_province: int | None = None
) -> DataStreamWriter:
    """Return a writer that appends cleaned rows to Silver, dropping exact duplicates across all batches.

    Existing rows are preserved, and incoming rows for facts with a merged revision are excluded.
    Deduplication state can never expire, so it holds only a 16-byte fingerprint of each raw row.
    Each task writes one file per province per batch, which is too many with thousands of tasks.
    Set `files_per_province` to cap the file count at the cost of a second shuffle.
    """
    require_unicode_names(bronze.sparkSession, lake.silver)
    hash_columns = fingerprint(bronze.columns)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            silver = exclude_revised_facts(materialize(batch_df), lake)
            if files_per_province is not None:
                silver = silver.repartition(
                    PROVINCE, pmod(F.hash(*hash_columns, PROVINCE), files_per_province)
                )
            append_silver(
                silver.drop(*hash_columns), lake, batch_name(batch_df, batch_id)
            )

    new_rows = drop_repeats(
        clean_rows(bronze.withColumns(hash_columns)), list(hash_columns)
    )
    return new_rows.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", lake.state("silver_stream")
    )


def mart_writer(silver: DataFrame, mart: Mart, lake: Lake) -> DataStreamWriter:
    """Return a writer that refreshes a mart as Silver rows arrive. The state holds the mart's running counts."""

    def write_batch(counts: DataFrame, _batch_id: int) -> None:
        write_parquet(counts, lake.gold(mart.folder))

    writer = (
        mart.build(silver).writeStream.outputMode("complete").foreachBatch(write_batch)
    )
    return writer.option("checkpointLocation", lake.state(f"{mart.folder}_stream"))
