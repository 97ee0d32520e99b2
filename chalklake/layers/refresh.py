"""Daily full refresh: rebuild each layer from its stored upstream layer. Failed runs can be resumed."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from chalklake.errors import StepFailedError
from chalklake.execution import scratch_scope, run_concurrently
from chalklake.layers.bronze import (
    decode_workbooks,
    load_bronze,
    read_bronze,
    store_bronze,
)
from chalklake.layers.gold import MARTS, Mart, publish_mart
from chalklake.layers.lake import Lake
from chalklake.layers.silver import read_silver, rebuild_silver
from chalklake.sources import files
from chalklake.sources.database import Database
from chalklake.sources.workbooks import read_workbook_files

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "layer string, ended_at timestamp, status string, "
    "row_count bigint, seconds double, rows_per_second double, error string"
)


def new_run_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Refresh:
    """A pipeline run with five steps: Bronze, Silver and each of the three marts.

    Each step fully overwrites its output and then records its status in the run report. The run stops
    at the first layer that fails; the marts are built concurrently. Rerunning with the same `run_id`
    skips completed steps and produces the same rows as an uninterrupted run.

    The `before_step` hook is called with each step's name before it runs, and may raise to abort the run.
    """

    spark: SparkSession
    lake: Lake
    database: Database | None = None
    run_id: str = field(default_factory=new_run_id)
    before_step: Callable[[str], None] | None = None

    def from_workbooks(self, workbooks: DataFrame) -> None:
        """Run the pipeline from a DataFrame of XLSX files."""
        self._run(lambda: load_bronze(decode_workbooks(workbooks), self.lake))

    def from_sheet_rows(self, sheet_rows: DataFrame) -> None:
        """Run the pipeline from decoded sheet rows."""
        self._run(lambda: load_bronze(sheet_rows, self.lake))

    def from_long_table(self, bronze: DataFrame) -> None:
        """Run the pipeline from rows in the Bronze schema, keeping empty strings distinct from nulls."""
        self._step("bronze", lambda: store_bronze(bronze, self.lake))
        self.from_stored_bronze(keep_empty=True)

    def from_stored_bronze(self, keep_empty: bool = False) -> None:
        """Rebuild Silver and Gold."""
        self._step(
            "silver",
            lambda: rebuild_silver(
                read_bronze(self.spark, self.lake, keep_empty), self.lake
            ),
        )
        self.from_stored_silver()

    def from_stored_silver(self) -> None:
        """Rebuild Gold."""
        get_silver = cache(partial(read_silver, self.spark, self.lake))

        def publish(mart: Mart) -> int:
            return publish_mart(mart, get_silver(), self.lake, self.database)

        self._steps({mart.table: partial(publish, mart) for mart in MARTS})

    def report(self) -> DataFrame:
        """Return one row per attempted step: end time, status, row count, duration, throughput and any error."""
        return self.spark.read.schema(_REPORT_SCHEMA).json(self.lake.run(self.run_id))

    def _run(self, bronze_action: Callable[[], int]) -> None:
        with scratch_scope(self.spark):
            self._step("bronze", bronze_action)
        self.from_stored_bronze()

    def _step(self, layer: str, action: Callable[[], int]) -> None:
        self._steps({layer: action})

    def _steps(self, actions: Mapping[str, Callable[[], int]]) -> None:
        """Run independent steps concurrently. If `before_step` raises, the steps already queued still run."""
        pending_steps = []
        try:
            for layer, action in actions.items():
                if self._is_done(layer):
                    logger.info("Run %s: %s is already done", self.run_id, layer)
                    continue
                if self.before_step is not None:
                    self._attempt(layer, partial(self.before_step, layer))
                pending_steps.append(partial(self._perform, layer, action))
        finally:
            if pending_steps:
                run_concurrently(self.spark, *pending_steps)

    def _perform(self, layer: str, action: Callable[[], int]) -> None:
        row_count, seconds = self._attempt(layer, action)
        self._record(
            layer,
            status="done",
            row_count=row_count,
            seconds=seconds,
            rows_per_second=row_count / seconds,
        )

    def _attempt(
        self, layer: str, action: Callable[[], int | None]
    ) -> tuple[int | None, float]:
        start_time = time.perf_counter()
        try:
            return action(), time.perf_counter() - start_time
        except Exception as error:
            self._record(
                layer,
                status="failed",
                seconds=time.perf_counter() - start_time,
                error=str(error),
            )
            raise StepFailedError(self.run_id, layer) from error

    def _record_path(self, layer: str) -> str:
        return f"{self.lake.run(self.run_id)}/{layer}.json"

    def _record(self, layer: str, **outcome: object) -> None:
        record = json.dumps(
            {"layer": layer, "ended_at": datetime.now(UTC).isoformat(), **outcome}
        )
        files.write_text(self.spark, self._record_path(layer), record)
        logger.info("Run %s: %s", self.run_id, record)

    def _is_done(self, layer: str) -> bool:
        return (files.read_json(self.spark, self._record_path(layer)) or {}).get(
            "status"
        ) == "done"


def run_pipeline(
    spark: SparkSession,
    source: str,
    root: str,
    database: Database | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Refresh the lake at `root` from the XLSX files at `source`, and return the run report."""
    refresh = Refresh(spark, Lake(root), database, run_id or new_run_id())
    refresh.from_workbooks(read_workbook_files(spark, source))
    return refresh.report()
