"""Builders for small test inputs and expected tables."""

import csv
import io
import zipfile
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.schema import LINE_COLUMNS, STAGING_SCHEMA

HEADER = list(LINE_COLUMNS)
DEFAULT_SALE = [
    "A1",
    "2024-05-01 12:00:00",
    "1.0",
    "Centro",
    "SP",
    "K1",
    "Bolsas",
    50,
    50,
    20,
    1,
    0,
]

_SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIP_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def line(**overrides) -> dict:
    """Build a default sales line item with the given column overrides."""
    return dict(zip(LINE_COLUMNS, DEFAULT_SALE)) | overrides


def cells(**overrides) -> list:
    """Return the values of ``line`` as a spreadsheet row."""
    return list(line(**overrides).values())


def staging_rows(lines: Iterable[dict]) -> list[dict]:
    """Convert prices to ``Decimal`` and assign a sequential ``id_item`` where it is missing."""
    return [
        {"id_item": item_id}
        | row
        | {
            k: Decimal(str(v))
            for k, v in row.items()
            if k.startswith("vl_") and v is not None
        }
        for item_id, row in enumerate(lines, 1)
    ]


def staging(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    """Create a staging DataFrame from line items."""
    table = pa.Table.from_pylist(staging_rows(lines), to_arrow_schema(STAGING_SCHEMA))
    return spark.createDataFrame(table)


def parse_table(schema: StructType, text: str) -> pa.Table:
    """Parse pipe-delimited text into an Arrow table, treating blank cells as null."""
    parsed = [
        [cell.strip() or None for cell in row.split("|")]
        for row in text.strip().split("\n")
    ]
    columns = [pa.array(column, pa.string()) for column in zip(*parsed, strict=True)]
    return pa.table(columns, schema.names).cast(to_arrow_schema(schema.toNullable()))


def csv_text(*rows: list, line_end: str = "\n") -> str:
    """Serialize rows as CSV, quoting only where needed."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    return buffer.getvalue()


def parquet_bytes(*lines: dict) -> bytes:
    """Serialize line items as Parquet with an inferred schema."""
    buffer = io.BytesIO()
    pq.write_table(pa.Table.from_pylist(lines), buffer)
    return buffer.getvalue()


def write_files(directory: Path, files: dict[str, str | bytes]) -> str:
    """Write the files to the directory, creating it if needed, and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def workbook(
    rows: Iterable[list],
    shared: Iterable[str] = (),
    from_1904: bool = False,
    first_row: int = 1,
) -> bytes:
    """Build an ``.xlsx`` file with the rows in its first sheet, which is not ``sheet1.xml``.

    Strings are stored inline and ``None`` cells are omitted. A tuple specifies a cell's type and
    raw value. ``shared`` holds the XML of the shared strings.
    """
    body = "".join(
        f'<row r="{row_number}">'
        + "".join(
            _cell_xml(f"{chr(65 + i)}{row_number}", value)
            for i, value in enumerate(row)
        )
        + "</row>"
        for row_number, row in enumerate(rows, first_row)
    )
    sheet_template = (
        f'<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>%s</sheetData></worksheet>'
    )
    strings = "".join(f"<si>{item}</si>" for item in shared)
    parts = {
        "_rels/.rels": _relationships_xml(book=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIP_NAMESPACE}">'
            f'<workbookPr date1904="{int(from_1904)}"/>'
            '<sheets><sheet r:id="sales"/><sheet r:id="notes"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            notes=("worksheet", "worksheets/sheet1.xml"),
            sales=("worksheet", "/xl/worksheets/sheet2.xml"),
            strings=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": sheet_template
        % f"<row>{_cell_xml('A1', 'notes')}</row>",
        "xl/worksheets/sheet2.xml": sheet_template % body,
        "xl/sharedStrings.xml": f'<sst xmlns="{_SHEET_NAMESPACE}">{strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _cell_xml(address: str, value: object) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    cell_type, raw_value = value if isinstance(value, tuple) else ("n", value)
    return f'<c r="{address}" t="{cell_type}"><v>{raw_value}</v></c>'


def _relationships_xml(**relationships: tuple[str, str]) -> str:
    elements = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIP_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return f"<Relationships>{elements}</Relationships>"
