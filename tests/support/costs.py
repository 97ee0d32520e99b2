"""Measure Spark I/O, shuffle and memory usage for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ResourceMetrics:
    read_rows: int = 0
    # Number of stages that read at least one input record.
    scans: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_bytes: int = 0
    # Maximum across stages of the mean peak execution memory per task (sorts and hash tables), in bytes.
    task_memory: float = 0


def _iter_stages_after(spark: SparkSession, stage_id: int) -> Iterator:
    """Yield stages with an ID greater than `stage_id`, newest first."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        jvm_context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .iterator()
    )
    while stages.hasNext() and (stage := stages.next()).stageId() > stage_id:
        yield stage


@contextmanager
def measured(spark: SparkSession) -> Iterator[ResourceMetrics]:
    """Yield resource metrics that are populated when the block exits."""
    metrics = ResourceMetrics()
    latest_stage = next(_iter_stages_after(spark, -1), None)
    yield metrics
    for stage in _iter_stages_after(
        spark, -1 if latest_stage is None else latest_stage.stageId()
    ):
        metrics.read_rows += stage.inputRecords()
        metrics.scans += stage.inputRecords() > 0
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.written_bytes += stage.outputBytes()
        metrics.task_memory = max(
            metrics.task_memory, stage.peakExecutionMemory() / max(1, stage.numTasks())
        )
