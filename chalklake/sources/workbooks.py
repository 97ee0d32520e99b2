"""Scan XLSX workbooks into a single DataFrame of sheet rows."""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    length,
    posexplode,
    sqrt,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from chalklake.execution import register_pickle_by_value
from chalklake.sources.xlsx import Workbook

register_pickle_by_value(__name__)

_SHEET_ROW_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "file_name": pa.string(),
        "sheet_idx": pa.int32(),
        "sheet": pa.string(),
        "row_idx": pa.int32(),
        "cells": pa.list_(pa.string()),
        "read_error": pa.string(),
    }
)
_ROWS_PER_BATCH = 2_000

# A workbook's sheets are split across parallel readers. Each needs a copy of the file, so the reader count
# grows only with the square root of the file size: two at this threshold, three at four times this size.
PARALLEL_READ_MIN_BYTES = 256 * 1024


@dataclass(frozen=True)
class _ScanOptions:
    """Options that control which sheets and rows a scan returns."""

    include: Collection[str] | None
    skip: Collection[str]
    last_row: int | None
    mark_empty: bool


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the XLSX files at or under `path` as `workbook_id`, `file_name` and `xlsx_bytes`."""
    files = spark.read.load(
        path,
        "binaryFile",
        pathGlobFilter="*.[xX][lL][sS][xX]",
        recursiveFileLookup=True,
    )
    return files.select(
        xxhash64("path").alias("workbook_id"),
        col("path").alias("file_name"),
        col("content").alias("xlsx_bytes"),
    )


def scan_workbooks(
    workbooks: DataFrame,
    skip: Collection[str] = (),
    last_row: int | None = None,
    include: Collection[str] | None = None,
    mark_empty: bool = False,
) -> DataFrame:
    """Return one row per non-empty sheet row, with `cells` holding its string values starting at column A.

    Errors are returned as rows: a missing or malformed sheet produces a single row with `read_error`
    set, as does an unreadable file, with a null `sheet`. Sheets whose lowercase name is in `skip` are
    never decoded. If `include` is set, only sheets with those exact names are scanned.
    Rows after `last_row` are checked for errors but not returned. With `mark_empty`, an empty or
    skipped sheet produces one placeholder row that only identifies it.
    """
    options = _ScanOptions(include, skip, last_row, mark_empty)

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        )
        return _coalesce_batches(
            decoded for split in splits for decoded in _decode_split(split, options)
        )

    files = workbooks.select(
        col("workbook_id").cast("bigint"), "file_name", "xlsx_bytes"
    )
    return _distribute_workbooks(files).mapInArrow(
        decode_partition, from_arrow_schema(_SHEET_ROW_SCHEMA)
    )


def header_catalog(rows: DataFrame, header_row: int = 0) -> DataFrame:
    """Return the non-null headers in `header_row` of each scanned sheet, with their zero-based `col_idx`."""
    return (
        rows.where(col("row_idx") == header_row)
        .select(
            "workbook_id",
            "file_name",
            "sheet",
            posexplode("cells").alias("col_idx", "heading"),
        )
        .where(col("heading").isNotNull())
        .select("workbook_id", "sheet", "col_idx", "file_name", "heading")
    )


def _distribute_workbooks(files: DataFrame) -> DataFrame:
    """Repartition evenly with one row per workbook and reader. Shuffling zipped bytes is cheap relative to decoding."""
    num_readers = (
        floor(sqrt(zeroifnull(length("xlsx_bytes")) / PARALLEL_READ_MIN_BYTES)) + 1
    )
    splits = files.withColumn("readers", num_readers).selectExpr(
        "*", "explode(sequence(0, readers - 1)) AS reader"
    )
    return splits.repartition(
        max(
            files.sparkSession.sparkContext.defaultParallelism,
            files.rdd.getNumPartitions(),
        )
    )


def _decode_split(split: dict, options: _ScanOptions) -> Iterator[pa.RecordBatch]:
    """Decode the sheets of a workbook that are assigned to one reader.

    A corrupt archive can raise almost any exception, so all are reported as read errors, except
    `MemoryError`, which is re-raised because a retry on another executor may succeed.
    """
    file_info = (split["workbook_id"], split["file_name"])
    try:
        workbook = Workbook(split["xlsx_bytes"] or b"")
    except MemoryError:
        raise
    except Exception as error:
        if split["reader"] == 0:
            yield from _error_row((*file_info, None, None), error)
        return

    for sheet_idx, name in islice(
        enumerate(workbook.sheet_names), split["reader"], None, split["readers"]
    ):
        if options.include is None or name in options.include:
            sheet_info = (*file_info, sheet_idx, name)
            batches = (
                []
                if name.lower() in options.skip
                else _decode_sheet(workbook, sheet_info, options.last_row)
            )
            yield from batches or _to_batches(
                [(*sheet_info, None, None, None)] if options.mark_empty else []
            )


def _decode_sheet(
    workbook: Workbook, sheet_info: tuple, last_row: int | None
) -> list[pa.RecordBatch]:
    """Return a sheet's rows, buffered as compact Arrow batches until it is fully parsed, or an error row on failure."""
    *_, sheet_idx, _ = sheet_info
    try:
        rows = (
            row
            for row in workbook.rows(sheet_idx)
            if last_row is None or row[0] <= last_row
        )
        return list(
            _to_batches((*sheet_info, row_idx, cells, None) for row_idx, cells in rows)
        )
    except MemoryError:
        raise
    except Exception as error:
        return list(_error_row(sheet_info, error))


def _error_row(sheet_info: tuple, error: Exception) -> Iterator[pa.RecordBatch]:
    return _to_batches([(*sheet_info, None, None, f"{type(error).__name__}: {error}")])


def _to_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=_SHEET_ROW_SCHEMA)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches from short sheets to reduce Spark's fixed per-batch overhead."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= _ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
