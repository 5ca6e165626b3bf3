"""Helpers for comparing results as multisets of rows and running the reference SQL."""

import math
from collections.abc import Iterable
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else str(path)
            conn.read_parquet(files).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, in no particular order."""
    return _to_arrow(result).to_pylist()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return in_order(tuple(record.values()) for record in records(result))


def in_order(tuples: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, using floats only as tiebreakers because of rounding error."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (cell is not None, 0 if isinstance(cell, float) else cell) for cell in row
        ]
        return exact_key, [cell for cell in row if isinstance(cell, float)]

    return sorted(tuples, key=sort_key)


def assert_same(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order.

    If ``expected`` has a schema, column names and type families must also match. Integer width
    and decimal precision may differ because SQL widens numeric types implicitly.
    """
    actual = _to_arrow(actual)
    if isinstance(expected, (DataFrame, pa.Table)):
        expected = _to_arrow(expected)
        assert actual.column_names == expected.column_names
        assert list(map(_type_family, actual.schema.types)) == list(
            map(_type_family, expected.schema.types)
        )
        actual, expected = _unmatched_rows(actual, expected), rows(
            _unmatched_rows(expected, actual)
        )
    actual_rows = rows(actual)
    expected_rows = in_order(expected)
    for left, right in zip_longest(actual_rows, expected_rows, fillvalue=()):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _type_family(data_type: pa.DataType) -> str:
    if pa.types.is_integer(data_type) or pa.types.is_decimal(data_type):
        return f"exact to {getattr(data_type, 'scale', 0)} places"
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _unmatched_rows(one: pa.Table, other: pa.Table) -> pa.Table:
    """Return rows of ``one`` with no exact match in ``other``, for approximate comparison."""
    with duckdb.connect() as conn:
        conn.register("one", one).register("other", other)
        return conn.sql("FROM one EXCEPT ALL FROM other").to_arrow_table()


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
