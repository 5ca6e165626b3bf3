"""Pure-Python reference implementation of the loaders' parsing and validation rules."""

import csv
import io
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

NULL_VALUES = {None, "", "NA", "N/A", "#N/A", "NULL", "NaN", "nan"}


def parse_csv(content: str) -> list[list[str]] | None:
    """Parse CSV content into records, or return ``None`` if malformed (e.g. an unclosed quote)."""
    reader = csv.reader(
        io.StringIO(content.removeprefix("\ufeff"), newline=""), strict=True
    )
    try:
        return [record for record in reader if record]
    except csv.Error:
        return None


def parse_sheet_lines(sheet: list[list] | None) -> list[tuple] | None:
    """Parse the rows after the header, or return ``None`` if the sheet must be rejected."""
    if sheet is None or any(len(row) != 12 for row in sheet):
        return None
    parsers = [
        _parse_text,
        _parse_timestamp,
        *[_parse_text] * 5,
        *[_parse_price] * 3,
        _parse_quantity,
        _parse_quantity,
    ]
    try:
        return [
            tuple(
                None if cell in NULL_VALUES else parse(cell)
                for parse, cell in zip(parsers, row)
            )
            for row in sheet[1:]
        ]
    except (ValueError, ArithmeticError):
        return None


def expected_staging_rows(sheets: dict[str, list[list] | None]) -> list[tuple]:
    """Return the rows of all valid sheets, with sequential IDs assigned in file name order."""
    lines = [
        line
        for name in sorted(sheets)
        for line in parse_sheet_lines(sheets[name]) or []
    ]
    return [(item_id, *line) for item_id, line in enumerate(lines, 1)]


def load_log(sheets: dict[str, list[list] | None]) -> list[tuple]:
    """Return the expected load log: each file's name, success flag, row count and price total."""
    lines_by_file = {name: parse_sheet_lines(sheet) for name, sheet in sheets.items()}
    return [
        (
            name,
            lines is not None,
            len(lines or []),
            sum(line[8] or 0 for line in lines or []),
        )
        for name, lines in lines_by_file.items()
    ]


def _parse_text(cell: str) -> str:
    if len(cell) > 200:
        raise ValueError(cell)
    return cell


def _parse_timestamp(cell: str) -> str | None:
    if not re.fullmatch(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?", cell[:19]):
        return None
    try:
        return str(datetime(*map(int, re.findall(r"\d+", cell[:19]))))
    except ValueError:
        return None


def _parse_decimal(
    cell: str, step: str, lower_bound: Decimal | int, upper_bound: int
) -> Decimal:
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell, re.ASCII):
        raise ValueError(cell)
    rounded = Decimal(cell).quantize(Decimal(step), ROUND_HALF_UP)
    if not lower_bound <= rounded < upper_bound:
        raise OverflowError(cell)
    return rounded


def _parse_price(cell: str) -> Decimal:
    return _parse_decimal(cell, "0.0001", Decimal("0.0001") - 10**14, 10**14)


def _parse_quantity(cell: str) -> int:
    return int(_parse_decimal(cell, "1", -(2**31), 2**31))
