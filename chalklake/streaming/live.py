"""Combine a batch load, streamed workbooks and late-arriving revisions in a single lake."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json
from pyspark.sql.streaming import DataStreamWriter

from chalklake.execution import materialize, scratch_scope
from chalklake.functions.hashing import fingerprint
from chalklake.functions.text import named
from chalklake.layers.bronze import ORIGIN, normalize_empty_strings
from chalklake.layers.gold import publish_gold
from chalklake.layers.lake import Lake
from chalklake.layers.revisions import merge_revisions, exclude_revised_facts
from chalklake.layers.silver import clean_rows, read_silver, silver_order, store_silver
from chalklake.layers.updates import append_silver
from chalklake.operators.cleaning import dedupe_rows
from chalklake.operators.masks import RowMask, with_row_location
from chalklake.sources import files
from chalklake.sources.database import Database
from chalklake.sources.storage import write_parquet
from chalklake.streaming.layers import append_bronze, batch_name
from chalklake.streaming.runner import run_available_now


@dataclass(frozen=True)
class LiveLake:
    """An incrementally updated lake, equivalent to a full load followed by one merge. Every step is idempotent."""

    spark: SparkSession
    lake: Lake
    database: Database | None = None

    def open(self, silver: DataFrame, clustered: bool = False) -> None:
        """Initialize Silver with `store_silver` and publish its marts, unless the lake is already initialized."""
        marker_path = self.lake.silver_state("opened")
        if not files.exists(self.spark, marker_path):
            store_silver(silver, self.lake, clustered)
            self._publish()
            files.write_text(self.spark, marker_path, "")

    def advance(
        self, workbooks: DataFrame, revisions: DataFrame, feed: str = "workbooks"
    ) -> None:
        """Ingest available workbooks, merge revisions and publish Gold. `feed` names the stream's checkpoint."""
        run_available_now(self.spark, self.workbook_writer(workbooks, feed))
        merge_revisions(revisions, self.lake)
        self._publish()

    def workbook_writer(self, workbooks: DataFrame, feed: str) -> DataStreamWriter:
        """Return a writer that appends incoming workbooks to Bronze, then appends their new rows to Silver."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_key = batch_name(batch_df, batch_id)
            with scratch_scope(batch_df.sparkSession):
                self._extend_silver(
                    append_bronze(batch_df, self.lake, batch_key).drop(*ORIGIN),
                    batch_key,
                )

        return workbooks.writeStream.foreachBatch(write_batch).option(
            "checkpointLocation", self.lake.state(f"live/{feed}")
        )

    def _publish(self) -> None:
        publish_gold(read_silver(self.spark, self.lake), self.lake, self.database)

    def _extend_silver(self, bronze: DataFrame, batch_key: str) -> None:
        """Record this batch's fingerprints and append the rows not seen in any other batch to Silver."""
        # The JSON omits nulls, so a row's fingerprint does not depend on which other columns its batch has.
        row_json = to_json(
            struct(*map(named, sorted(bronze.columns))), {"ignoreNullFields": "true"}
        )
        hash_columns = fingerprint(["_filled"])
        hashes_dir = self.lake.silver_state("streamed_rows")
        rows = dedupe_rows(normalize_empty_strings(bronze), order=silver_order(bronze))
        rows = with_row_location(
            materialize(
                rows.withColumn("_filled", row_json)
                .withColumns(hash_columns)
                .drop("_filled")
            )
        )

        write_parquet(rows.select(*hash_columns), f"{hashes_dir}/batch={batch_key}")
        seen_hashes = bronze.sparkSession.read.parquet(hashes_dir).filter(
            col("batch") != batch_key
        )
        duplicate_mask = RowMask.of_matches(rows, seen_hashes, list(hash_columns))
        new_rows = clean_rows(duplicate_mask.drop_from(rows).drop(*hash_columns))
        append_silver(exclude_revised_facts(new_rows, self.lake), self.lake, batch_key)
