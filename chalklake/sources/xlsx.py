"""Parse cell text from an XLSX archive (ECMA-376). This is the part of the workbook scan that runs in Python."""

import io
import posixpath
import zipfile
from collections.abc import Iterator
from functools import cache
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring

from chalklake.execution import register_pickle_by_value

register_pickle_by_value(__name__)

# Cell values treated as missing: the common spreadsheet and DataFrame NA markers.
NA_VALUES = frozenset(
    [
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
    ]
    + ["<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
)

# The XLSX format's column limit per sheet.
MAX_COLUMNS = 16_384
_CHUNK_BYTES = 16_384


class Workbook:
    """An open XLSX file. Opening it or reading a sheet raises if the corresponding part is corrupt."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        relationships = fromstring(self._archive.read("xl/_rels/workbook.xml.rels"))
        parts_by_id = {
            rel.get("Id"): _part_name(rel.get("Target", "")) for rel in relationships
        }
        sheets = fromstring(self._archive.read("xl/workbook.xml")).findall(
            "{*}sheets/{*}sheet"
        )

        self.sheet_names = [sheet.attrib["name"] for sheet in sheets]
        self._sheet_parts = [
            parts_by_id.get(_relationship_id(sheet)) for sheet in sheets
        ]
        self._strings = []
        if "xl/sharedStrings.xml" in self._archive.namelist():
            self._strings = [
                _parse_string(item, _namespace(item))
                for item in self._children("xl/sharedStrings.xml", "*")
            ]

    def rows(self, sheet_idx: int) -> Iterator[tuple[int, list[str | None]]]:
        """Yield the zero-based index and cell values of each non-empty row, omitting trailing empty cells."""
        column_index = cache(_column_index)
        row_idx = -1
        for row in self._children(self._sheet_parts[sheet_idx], "*/{*}sheetData"):
            ns = _namespace(row)
            # A row or cell without an explicit reference follows the previous one.
            row_idx = int(row.get("r", row_idx + 2)) - 1
            cell_values, col_idx = {}, -1
            for cell in row.iter(ns + "c"):
                cell_ref = cell.get("r")
                col_idx = (
                    column_index(cell_ref.rstrip("0123456789"))
                    if cell_ref
                    else col_idx + 1
                )
                text = self._cell_text(cell, ns)
                if text not in NA_VALUES:
                    cell_values[col_idx] = text
            if cell_values:
                yield row_idx, list(map(cell_values.get, range(max(cell_values) + 1)))

    def _cell_text(self, cell: Element, ns: str) -> str:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            inline = cell.find(ns + "is")
            return "" if inline is None else _parse_string(inline, ns)
        value = cell.findtext(ns + "v")
        if not value or cell_type == "e":
            return ""
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "n":
            return _format_number(value)
        return str(value not in ("0", "false")) if cell_type == "b" else value

    def _children(self, part: str, parent_path: str) -> Iterator[Element]:
        """Stream the children of `parent_path` in an XML part, freeing them after they are yielded."""
        builder = TreeBuilder()
        # Wrap the document in a synthetic root element to access the tree while it is still being parsed.
        document = builder.start("document", {})
        parser = XMLParser(target=builder)
        with self._archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.findall(parent_path):
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.findall(f"{parent_path}/*")


def _namespace(element: Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _part_name(target: str) -> str:
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _relationship_id(sheet: Element) -> str | None:
    return next(
        (value for name, value in sheet.attrib.items() if name.endswith("}id")), None
    )


def _parse_string(item: Element, ns: str) -> str:
    """Return the plain text or the concatenated rich text runs, excluding phonetic hints."""
    return item.findtext(ns + "t", "") + "".join(
        [run.findtext(ns + "t", "") for run in item.findall(ns + "r")]
    )


def _format_number(value: str) -> str:
    if value.lstrip("-").isdecimal():
        return str(int(value))
    number = float(value)
    return str(int(number)) if number.is_integer() else repr(number)


def _column_index(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + "ABCDEFGHIJKLMNOPQRSTUVWXYZ".index(letter) + 1
    if number > MAX_COLUMNS:
        raise ValueError(f"column {letters} lies outside the sheet")
    return number - 1
