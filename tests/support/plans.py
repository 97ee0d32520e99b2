"""Helpers for inspecting Spark query plans and output files."""

import io
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def list_data_files(directory: str) -> set[str]:
    """Return the relative paths of data files under a directory. Spark generates new file names on each write."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("part-*")
    }


def list_province_partitions(directory: str) -> set[str]:
    return {
        path.name.removeprefix("provinsi=")
        for path in Path(directory).glob("provinsi=*")
    }
