"""Builders for small input tables. All places, schools and values in the tests are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chalklake.schema import FACT_COLUMNS

Cells = Sequence[str | None]

_TEXT, _TIME = pa.string(), pa.timestamp("us")
_FACT_FIELDS = dict.fromkeys(FACT_COLUMNS, _TEXT)
_DEFAULT_FACT = {
    "provinsi": "Utara",
    "kabupaten_kota": "Kota A",
    "kode_sekolah": "002",
    "nama_satuan_pendidikan": "SD Satu",
    "jenis_satuan_pendidikan": "SD",
    "indikator": "A.1 Literasi",
    "kode_indikator": "A.1",
    "label_capaian": "Baik",
}

LABEL_HEADING = "Label Capaian 2025"
SCORE_HEADING = "Nilai Capaian 2025"
CHANGE_HEADING = "Perubahan Nilai Capaian dari Tahun Lalu"


def timestamp_at_hour(hours: float) -> datetime:
    """Return the timestamp the given number of hours after 2025-03-01 00:00."""
    return datetime(2025, 3, 1) + timedelta(hours=hours)


def make_facts(*overrides: Mapping) -> pa.Table:
    """Build a bronze table with one row per mapping, each overriding the default fact values."""
    return pa.Table.from_pylist(
        [{**_DEFAULT_FACT, **override} for override in overrides],
        pa.schema(_FACT_FIELDS),
    )


def revisions(*overrides: Mapping) -> pa.Table:
    """Build a revisions table with one row per mapping, each overriding the default revision and fact values."""
    fields = {
        "revision_id": pa.int64(),
        "revised_at": _TIME,
        "received_at": _TIME,
        "withdrawn": pa.bool_(),
    }
    defaults = {
        "revised_at": timestamp_at_hour(0),
        "received_at": timestamp_at_hour(1),
        "withdrawn": False,
        **_DEFAULT_FACT,
    }
    return pa.Table.from_pylist(
        [{**defaults, **override} for override in overrides],
        pa.schema(fields | _FACT_FIELDS),
    )


def table(rows: Iterable[Sequence], **fields: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], pa.schema(fields)
    )


def csv_drops(*texts: str | None) -> pa.Table:
    rows = [
        (drop_id, f"{drop_id}.csv", timestamp_at_hour(drop_id), text)
        for drop_id, text in enumerate(texts, 1)
    ]
    return table(
        rows, drop_id=pa.int64(), file_name=_TEXT, received_at=_TIME, csv_text=_TEXT
    )


def workbooks(*contents: bytes | None, first_id: int = 1) -> pa.Table:
    rows = [
        (workbook_id, "report.xlsx", timestamp_at_hour(workbook_id), content)
        for workbook_id, content in enumerate(contents, first_id)
    ]
    return table(
        rows,
        workbook_id=pa.int64(),
        file_name=_TEXT,
        received_at=_TIME,
        xlsx_bytes=pa.binary(),
    )


def sheet(
    top_header: Cells, lower_header: Cells, *data_rows: Cells, header_at: int = 6
) -> dict[int, Cells]:
    """Build a sheet with a banner, two header rows and the data rows, keyed by row index."""
    return {
        0: ["Banner"],
        **dict(enumerate([top_header, lower_header, *data_rows], header_at)),
    }


def sheet_rows(
    sheets: Mapping[str, Mapping[int, Cells | Exception | None]],
    file_name: str = "a.xlsx",
) -> pa.Table:
    """Build a table of decoded sheet rows for one file. An exception represents a row that failed to decode."""
    rows = [
        (
            file_name,
            name,
            sheet_idx,
            row_idx,
            *((None, str(cells)) if isinstance(cells, Exception) else (cells, None)),
        )
        for sheet_idx, (name, content) in enumerate(sheets.items())
        for row_idx, cells in content.items()
    ]
    index_type = pa.int32()
    return table(
        rows,
        file_name=_TEXT,
        sheet=_TEXT,
        sheet_idx=index_type,
        row_idx=index_type,
        cells=pa.list_(_TEXT),
        read_error=_TEXT,
    )


def write_tables(folder: Path, **tables: pa.Table) -> str:
    """Append a Parquet file to each named input table under `folder` and return the folder path."""
    for name, arrow_table in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(folder)
