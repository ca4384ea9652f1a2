"""Parse the first sheet of an XLSX workbook into cells. Spark has no built-in reader for this format."""

import io
import math
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import reduce
from typing import BinaryIO
from xml.etree import ElementTree
from zipfile import ZipFile

Cell = tuple[str, str]
SheetRow = tuple[int, list[Cell | None]]

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
_DATE_TOKEN = re.compile("[dmyhs]", re.IGNORECASE)
_EPOCH_1900 = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)
_MAX_COLUMNS = 16_384
_MAX_ROWS = 2**31 - 1
_CHUNK_BYTES = 1 << 18


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and relationship type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indices of the cell styles that use a date or time number format."""
    is_date = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date[custom_format.get("numFmtId")] = bool(
            _DATE_TOKEN.search(format_code.split(";")[0])
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index) for index, style in cell_styles if is_date.get(style.get("numFmtId"))
    }


class _ColumnNumberCache(dict):
    """Lazily computed mapping from column letters to 1-based column numbers."""

    def __missing__(self, letters: str) -> int:
        self[letters] = reduce(
            lambda acc, letter: acc * 26 + ord(letter) - 64, letters, 0
        )
        if not 0 < self[letters] <= _MAX_COLUMNS:
            raise ValueError(f"no such column: {letters}")
        return self[letters]


def _iter_row_elements(sheet: BinaryIO) -> Iterator[ElementTree.Element]:
    """Yield a sheet's row elements, parsing in chunks to avoid loading the whole XML into memory."""
    builder = ElementTree.TreeBuilder()
    root = builder.start("holder", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := sheet.read(_CHUNK_BYTES):
        parser.feed(chunk)
        for rows in root.iterfind("*/{*}sheetData"):
            yield from rows[:-1]
            del rows[:-1]
    parser.close()
    yield from root.iterfind("*/{*}sheetData/*")


def _format_number(number: float) -> str:
    text = repr(number + 0.0)
    return format(Decimal(text), "f") if "e" in text else text.removesuffix(".0")


class _Workbook:
    def __init__(self, archive: ZipFile):
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        rels = _read_relationships(archive, workbook_part)
        sheet = workbook.find("{*}sheets/{*}sheet")
        self.sheet_part = next(
            rels[rel_id] for key, rel_id in sheet.items() if key.endswith("}id")
        )
        tags = (
            workbook.tag.removesuffix("workbook") + name
            for name in ("c", "v", "is", "r", "t")
        )
        self.cell_tag, self.value_tag, self.inline_tag, self.run_tag, self.text_tag = (
            tags
        )
        uses_1904_epoch = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.iterfind("{*}workbookPr")
        )
        self.epoch = _EPOCH_1904 if uses_1904_epoch else _EPOCH_1900

        def read_optional_part(rel_type: str) -> ElementTree.Element:
            exists = rels.get(rel_type) in archive.namelist()
            return ElementTree.fromstring(
                archive.read(rels[rel_type]) if exists else "<none/>"
            )

        self.date_styles = _find_date_styles(read_optional_part("styles"))
        self.strings = [
            self._joined_runs(item) for item in read_optional_part("sharedStrings")
        ]

    def _joined_runs(self, item: ElementTree.Element) -> Cell:
        text = item.findtext(self.text_tag, "")
        for run in item.findall(self.run_tag):
            text += run.findtext(self.text_tag, "")
        return "text", text

    def _date(self, serial: float) -> Cell:
        # Excel's 1900 date system incorrectly treats 1900 as a leap year.
        days = serial + (self.epoch is _EPOCH_1900 and 1 <= serial < 60)
        try:
            timestamp = self.epoch + timedelta(seconds=math.floor(days * 86_400 + 0.5))
        except OverflowError:
            return "number", _format_number(serial)
        return "date", (
            timestamp.time().isoformat()
            if 0 <= serial < 1
            else timestamp.isoformat(" ")
        )

    def cell(self, element: ElementTree.Element) -> Cell | None:
        cell_type = element.get("t", "n")
        if cell_type == "inlineStr":
            item = element.find(self.inline_tag)
            return None if item is None else self._joined_runs(item)
        value = element.findtext(self.value_tag)
        if cell_type in ("str", "e") and value is not None:
            return "text", value
        if not value:
            return None
        if cell_type == "s":
            return self.strings[int(value)]
        if cell_type == "b":
            return "boolean", str(value in ("1", "true"))
        if cell_type == "d":
            timestamp = datetime.fromisoformat(value).replace(tzinfo=None) + timedelta(
                seconds=0.5
            )
            return "date", timestamp.isoformat(" ", "seconds")
        if element.get("s", "0") in self.date_styles:
            return self._date(float(value))
        return "number", _format_number(float(value))


def first_sheet(content: bytes) -> list[SheetRow]:
    """Return ``(row number, cells by position)`` for each non-empty row. Each cell is ``(kind, text)``."""
    rows: dict[int, dict[int, Cell]] = {}
    with ZipFile(io.BytesIO(content)) as archive:
        workbook = _Workbook(archive)
        column_numbers, row_no = _ColumnNumberCache(), 0
        for row in _iter_row_elements(archive.open(workbook.sheet_part)):
            row_no, col_no = int(row.get("r", row_no + 1)), 0
            if not 0 < row_no <= _MAX_ROWS:
                raise ValueError(f"no such row: {row_no}")
            cells = rows.setdefault(row_no, {})
            for element in row.findall(workbook.cell_tag):
                address = element.get("r")
                col_no = (
                    column_numbers[address.rstrip("0123456789")]
                    if address
                    else col_no + 1
                )
                if cell := workbook.cell(element):
                    cells[col_no] = cell
    non_empty_rows = sorted((row_no, cells) for row_no, cells in rows.items() if cells)
    return [
        (row_no, list(map(cells.get, range(1, max(cells) + 1))))
        for row_no, cells in non_empty_rows
    ]
