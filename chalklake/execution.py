"""Spark execution utilities: shared scratch storage, materialization and parallelism."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode_outer

from chalklake.errors import ChalklakeError
from chalklake.session import is_local
from chalklake.sources import files

Result = TypeVar("Result")

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ChalklakeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chalklake-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a new path under the checkpoint directory, deleted when its `scratch_scope` (if any) or the application exits."""
    scope_dir = _scope_folder.get()
    return (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if scope_dir
        else files.make_temporary_folder(spark, shared_folder(spark))
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so streaming jobs do not fill the checkpoint directory."""
    with files.temporary_folder(spark, shared_folder(spark)) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the checkpoint directory and read it back, so it is computed only once.

    This truncates the lineage, and the result survives executor loss. Spark also sees the actual
    size instead of an estimate, so it only broadcasts the table when it is small. Otherwise both
    sides of a join are plain shuffles, which lets Spark split skewed partitions.
    """
    path = f"{scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression in a generator, which Spark does not inline.

    The optimizer otherwise copies the expression into every filter and lambda that references it,
    re-evaluating it per copy and per element. Use at most once per `select` or `withColumn`.
    """
    return explode_outer(array(value))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently, so stages with low parallelism do not leave the cluster idle.

    Waits for all actions to finish, then raises the first exception, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def is_small_scan(df: DataFrame) -> bool:
    """Return whether a scan has at most two partitions per core, too few to balance expensive per-row work."""
    return (
        df.rdd.getNumPartitions() <= 2 * df.sparkSession.sparkContext.defaultParallelism
    )


def task_count(spark: SparkSession) -> int:
    """Return a partition count for work whose cost Spark cannot estimate from its size in bytes."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so the module need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
