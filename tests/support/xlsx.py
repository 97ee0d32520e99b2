"""XLSX builders for tests, and a slow, simple reference reader used to validate the library's streaming reader."""

import io
import re
import zipfile
from collections.abc import Iterator, Mapping
from pathlib import Path
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pandas._libs.parsers import STR_NA_VALUES

from tests.support.tables import Cells, table

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _column_letters(col_idx: int) -> str:
    return (_column_letters(col_idx // 26 - 1) if col_idx >= 26 else "") + chr(
        ord("A") + col_idx % 26
    )


def rows_xml(rows: Mapping[int, Cells]) -> str:
    def cells_xml(row_idx: int) -> str:
        return "".join(
            f'<c r="{_column_letters(col_idx)}{row_idx + 1}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for col_idx, text in enumerate(rows[row_idx])
            if text is not None
        )

    return "".join(
        f'<row r="{row_idx + 1}">{cells_xml(row_idx)}</row>' for row_idx in sorted(rows)
    )


def make_workbook(
    sheets: Mapping[str, Mapping[int, Cells] | str | None], shared_strings: str = ""
) -> bytes:
    """Build an XLSX file. Each sheet is given as rows of strings, raw row XML, or None to omit its worksheet part."""
    sheet_elements = []
    relationships = []
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for index, (name, rows) in enumerate(sheets.items()):
            # Number the parts in reverse sheet order, and alternate between relative and absolute targets.
            part = f"worksheets/sheet{len(sheets) - index}.xml"
            target = f"/xl/{part}" if index % 2 else part
            sheet_elements.append(
                f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="link{index}"/>'
            )
            relationships.append(
                f'<Relationship Id="link{index}" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="{target}"/>'
            )
            if rows is not None:
                body = rows if isinstance(rows, str) else rows_xml(rows)
                archive.writestr(
                    f"xl/{part}",
                    f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{body}</sheetData></worksheet>",
                )
        parts = {
            "workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{"".join(sheet_elements)}</sheets></workbook>',
            "_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>',
            "sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>",
        }
        for part, text in parts.items():
            archive.writestr(f"xl/{part}", text)
    return buffer.getvalue()


def _extract_text(element: minidom.Element, tag: str) -> str:
    nodes = [
        node
        for node in element.getElementsByTagName(tag)
        if node.parentNode.tagName != "rPh"
    ]
    return "".join(child.data for node in nodes for child in node.childNodes)


def _parse_cell_value(cell: minidom.Element, shared_strings: list[str]) -> str:
    cell_type = cell.getAttribute("t") or "n"
    value = _extract_text(cell, "v")
    if cell_type == "inlineStr":
        return _extract_text(cell, "t")
    if cell_type == "e" or not value:
        return ""
    if cell_type == "n":
        return str(int(float(value)) if float(value) % 1 == 0 else float(value))
    return {
        "s": lambda: shared_strings[int(value)],
        "b": lambda: str(value == "1"),
        "str": lambda: value,
    }[cell_type]()


def _parse_sheet_rows(
    xml: bytes, shared_strings: list[str]
) -> Iterator[tuple[int, list]]:
    for row in minidom.parseString(xml).getElementsByTagName("row"):
        cells = []
        for cell in row.getElementsByTagName("c"):
            while (
                _column_letters(len(cells))
                != re.match("[A-Z]+", cell.getAttribute("r"))[0]
            ):
                cells.append(None)
            value = _parse_cell_value(cell, shared_strings)
            cells.append(None if value in STR_NA_VALUES else value)
        while cells and cells[-1] is None:
            cells.pop()
        if cells:
            yield int(row.getAttribute("r")) - 1, cells


def _parse_workbook_rows(content: bytes | None, mark_empty: bool) -> Iterator[tuple]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        parts = {name: archive.read(name) for name in archive.namelist()}
        sheets = minidom.parseString(parts["xl/workbook.xml"]).getElementsByTagName(
            "sheet"
        )
    except (zipfile.BadZipFile, KeyError):
        yield None, None, None, None, True
        return
    relationships = minidom.parseString(
        parts["xl/_rels/workbook.xml.rels"]
    ).getElementsByTagName("Relationship")
    targets = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in relationships
    }
    string_items = minidom.parseString(
        parts.get("xl/sharedStrings.xml", "<sst/>")
    ).getElementsByTagName("si")
    shared_strings = [_extract_text(item, "t") for item in string_items]
    for sheet_idx, sheet in enumerate(sheets):
        try:
            rows = list(
                _parse_sheet_rows(
                    parts[targets[sheet.getAttribute("r:id")]], shared_strings
                )
            )
        except (KeyError, ExpatError):
            rows = [(None, None)]
        if mark_empty and not rows:
            yield sheet_idx, None, sheet.getAttribute("name"), None, False
        for row_idx, cells in rows:
            yield sheet_idx, row_idx, sheet.getAttribute("name"), cells, cells is None


def read_reference_sheet_rows(data_dir: str, mark_empty: bool = False) -> pa.Table:
    """Read sheet rows from the `workbooks` table in `data_dir`. If `mark_empty`, add a row for each empty sheet."""
    files = pq.read_table(Path(data_dir) / "workbooks.parquet").to_pylist()
    return table(
        (
            (file["workbook_id"], *row)
            for file in files
            for row in _parse_workbook_rows(file["xlsx_bytes"], mark_empty)
        ),
        workbook_id=pa.int64(),
        sheet_idx=pa.int32(),
        row_idx=pa.int32(),
        sheet=pa.string(),
        cells=pa.list_(pa.string()),
        failed=pa.bool_(),
    )
