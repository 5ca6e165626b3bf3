"""Executor-side workbook parser that reads the cell values of an ``.xlsx`` file's first sheet.

Spark has no Excel data source. This module is pickled by value and sent to the executors, so it
must not import the rest of the package.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import lru_cache
from xml.etree import ElementTree

# Exceptions raised by a corrupt archive, malformed XML or an invalid cell.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

ERROR_CELL = "#N/A"
_CHUNK_BYTES = 2**15
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def iter_first_sheet_rows(
    content: bytes, time_column: int
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each row's number and its non-empty cells as text, keyed by zero-based column index.

    Numbers are formatted as plain decimals, except in ``time_column``, where they are parsed as
    Excel date serials.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_path))
        parts = _read_relationships(archive, workbook_path)
        namespace = workbook.tag.removesuffix("workbook")
        date1904 = any(
            properties.get("date1904") in ("1", "true")
            for properties in workbook.iter(f"{namespace}workbookPr")
        )
        first_sheet = workbook.findall(f"{namespace}sheets/{namespace}sheet")[0]
        rel_id = {
            name.rpartition("}")[2]: value for name, value in first_sheet.items()
        }["id"]
        shared_strings = []
        if "sharedStrings" in parts:
            items = _iter_children(archive, parts["sharedStrings"], f"{namespace}sst")
            shared_strings = [_parse_rich_text(item, namespace) for item in items]

        # Cache the conversions, since column letters and prices repeat across rows.
        column_index = lru_cache(_column_index)
        format_number = lru_cache(2**14)(_format_number)
        cell_tag, value_tag, row_no = f"{namespace}c", f"{namespace}v", 0
        for row in _iter_children(archive, parts[rel_id], f"*/{namespace}sheetData"):
            row_no, column, cells = int(row.get("r", row_no + 1)), -1, {}
            if not 0 < row_no < 2**32:
                raise ValueError(f"no row can have the number {row_no}")
            for cell in row.findall(cell_tag):
                address, cell_type, value = (
                    cell.get("r"),
                    cell.get("t", "n"),
                    cell.findtext(value_tag),
                )
                column = (
                    column_index(address.rstrip("0123456789"))
                    if address
                    else column + 1
                )
                if value and cell_type == "s":
                    value = shared_strings[int(value)]
                elif value and cell_type == "n":
                    value = (
                        _format_date_serial(value, date1904)
                        if column == time_column
                        else format_number(value)
                    )
                elif cell_type == "inlineStr":
                    value = "".join(
                        [_parse_rich_text(item, namespace) for item in cell]
                    )
                elif cell_type == "e":
                    value = ERROR_CELL
                if value:
                    cells[column] = value
            yield row_no, cells


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of the relationships of ``part``, keyed by both id and type."""
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    paths = {}
    for rel in rels:
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = path
    return paths


def _iter_children(
    archive: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[ElementTree.Element]:
    """Yield the children of the element at ``parent_path``, parsing in chunks to limit memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as xml:
        while chunk := xml.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for element in document.findall(parent_path):
                # The last child may not be fully parsed yet.
                yield from element[:-1]
                del element[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/*")


def _parse_rich_text(item: ElementTree.Element, namespace: str) -> str:
    """Concatenate and unescape a string item's text and rich text runs, ignoring phonetic hints."""
    text = item.findtext(f"{namespace}t", "")
    for run in item.findall(f"{namespace}r"):
        text += run.findtext(f"{namespace}t", "")
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(letters: str) -> int:
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"no column can have the name {letters!r}")
    index = 0
    for letter in letters:
        index = 26 * index + ord(letter) - ord("A") + 1
    return index - 1


def _format_number(number: str) -> str:
    if number.isdigit():
        return number.lstrip("0") or "0"
    return format(Decimal(repr(float(number) + 0.0)).normalize(), "f")


def _format_date_serial(serial: str, date1904: bool) -> str:
    """Format an Excel date serial as a timestamp, rounded to the nearest second.

    The 1900 date system includes the nonexistent 29 February 1900 (serial 60).
    """
    days = Decimal(serial)
    if date1904 and days >= 0:
        epoch = datetime(1904, 1, 1)
    elif 1 <= days < 60:
        epoch = datetime(1899, 12, 31)
    elif days >= 61:
        epoch = datetime(1899, 12, 30)
    else:
        return ERROR_CELL
    try:
        seconds = int((days * 86400).to_integral_value(ROUND_HALF_UP))
        return (epoch + timedelta(seconds=seconds)).isoformat(" ")
    except OverflowError:
        return ERROR_CELL
