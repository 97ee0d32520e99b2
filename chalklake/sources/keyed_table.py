"""Upserts into a Parquet table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from chalklake.execution import materialize
from chalklake.operators.joins import join_null_safe
from chalklake.operators.ranking import get_latest_rows
from chalklake.sources import files


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that returns the row with the highest `version` for each key.

    Upserts are append-only, so their cost depends only on the batch size; reads deduplicate to the
    latest row per key. Duplicate or out-of-order writes therefore do not change the result.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    version: Sequence[str]

    def upsert(self, changes: DataFrame) -> None:
        rows = changes.select(*StructType.fromDDL(self.schema).names)
        self._latest(rows).write.parquet(self._folder(self._generation()), "append")

    def versions_of(self, rows: DataFrame) -> DataFrame:
        """Return the stored keys and versions for the keys present in `rows`."""
        return self._rows_among(rows).select(*self.keys, *self.version)

    def winners(self, changes: DataFrame, on_ties: bool = False) -> DataFrame:
        """Return the latest changes per key whose version is newer than the stored one, or equal to it if `on_ties`."""
        join_keys = [*self.keys, *self.version]
        incoming = materialize(self._latest(changes.select(*join_keys)))
        stored = self.versions_of(incoming).withColumn("is_stored", lit(True))
        combined = stored.union(incoming.withColumn("is_stored", lit(False)))
        combined = combined.withColumn("wins_ties", col("is_stored") != on_ties)
        accepted = get_latest_rows(
            combined, self.keys, [*self.version, "wins_ties"]
        ).filter(~col("is_stored"))
        return join_null_safe(
            changes, materialize(accepted.select(*join_keys)), join_keys, "semi"
        )

    def read(self, *value_columns: Column, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys present in `among`.

        If given, `value_columns` replace the non-key, non-version columns before the deduplication shuffle.
        """
        rows = self._rows() if among is None else self._rows_among(among)
        return self._latest(
            rows.select(*self.keys, *self.version, *value_columns)
            if value_columns
            else rows
        )

    def lookup(self, *key_values: str) -> DataFrame:
        """Return the latest row for the given key. Files are sorted by key, so the scan skips most pages."""
        rows = self._rows()
        for name, value in zip(self.keys, key_values, strict=True):
            rows = rows.filter(col(name) == value)
        return self._latest(rows)

    def compact(self) -> None:
        """Rewrite the latest rows to the inactive one of two directories, and activate it once the write completes."""
        generation = self._generation() + 1
        self.read().write.parquet(self._folder(generation), "overwrite")
        files.write_text(
            self.spark, f"{self._folder(generation)}/_generation", str(generation)
        )

    def _generation(self) -> int:
        marker_paths = [f"{self._folder(index)}/_generation" for index in range(2)]
        contents = [
            files.read_text(self.spark, path)
            for path in marker_paths
            if files.exists(self.spark, path)
        ]
        return max(map(int, filter(None, contents)), default=0)

    def _folder(self, generation: int) -> str:
        return f"{self.path}/{generation % 2}"

    def _latest(self, rows: DataFrame) -> DataFrame:
        return get_latest_rows(rows, self.keys, self.version)

    def _rows_among(self, rows: DataFrame) -> DataFrame:
        return join_null_safe(
            self._rows(), rows.select(*self.keys).distinct(), self.keys, "semi"
        )

    def _rows(self) -> DataFrame:
        active_dir = self._folder(self._generation())
        if not files.exists(self.spark, active_dir):
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(active_dir)
