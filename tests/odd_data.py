"""Generate a small, fully synthetic dataset of edge cases for the tests.

Low-cardinality keys make ties, shared codes and product exchanges common. The keys are also
skewed: one customer, one order code and one product each account for about a third of the lines.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.schema import (
    CHANGE_SCHEMA,
    FEED_SCHEMA,
    LINE_COLUMNS,
    LINE_SCHEMA,
    SHEET_ROW_SCHEMA,
    STAGING_SCHEMA,
)

FRAME_SCHEMA = pa.schema(
    [("row_id", pa.int64()), ("order_code", pa.string()), ("order_time", pa.string())]
    + [("customer_no", pa.float64())]
    + [(name, pa.string()) for name in ("store", "province", "product", "category")]
    + [(name, pa.float64()) for name in ("list_price", "price", "unit_cost")]
    + [(name, pa.float64()) for name in ("units_ordered", "units_returned")]
)
SCHEMAS = {
    "sales_raw": to_arrow_schema(STAGING_SCHEMA),
    "sales_restated": to_arrow_schema(LINE_SCHEMA),
    "sales_changes": to_arrow_schema(CHANGE_SCHEMA),
    "sales_feed": to_arrow_schema(FEED_SCHEMA),
    "extract_rows": to_arrow_schema(SHEET_ROW_SCHEMA),
    "extract_frames": FRAME_SCHEMA,
}

EDGE_CASE_TIMES = [
    None,
    "",
    "2024",
    "2024-1-5",
    "2024-02-30 10:00:00",
    "2024-02-29",
    "2024-03-01 25:61:00",
    "2024-03-01 10:00",
    "2024-03-01T10:00:00",
    "2024-03-01 10:00:00.750000",
    " 2024-03-01 10:00:00",
    "2018-11-04 00:30:00",
    "0000-00-00 00:00:00",
    "17/03/2023 14:20",
]
EDGE_CASE_CUSTOMERS = [
    None,
    "",
    ".0",
    "Não Informado",
    "Não Informado.0",
    "não informado",
    "7.1.2",
    "7 ",
]
EDGE_CASE_PRICES = [
    None,
    "0",
    "-10",
    "0.0001",
    "0.0003",
    "99999999999999.9999",
    "-99999999999999.9999",
]
EDGE_CASE_QUANTITIES = [
    (None, 0),
    (1, None),
    (0, 0),
    (0, 1),
    (-1, 0),
    (1, -1),
    (2**31 - 1, 0),
    (0, -(2**31)),
]
STORES = [
    "Centro",
    "CENTRO",
    "Centro ",
    "Pátio",
    "Pátio",
    "patio",
    'Sul, "A"',
    "",
    None,
]
CATEGORIES = ["Bolsas", "BOLSAS", "Óculos", "oculos", "meias", "Sapatos", "Cintos"]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    ids = rng.sample(range(-50, 10**6), 1500)
    raw = [{"id_item": id_item, **_random_line(rng)} for id_item in ids]
    raw += [
        {**row, "id_item": 2 * 10**6 + i}
        for i, row in enumerate(rng.choices(raw[:20], k=40))
    ]
    recent = [row for row in raw if (row["ts_order"] or "").startswith("2024-0")]
    restated = rng.choices(recent, k=len(recent)) + [
        _random_line(rng, [2025]) for _ in range(30)
    ]
    return {
        "sales_raw": raw,
        "sales_restated": restated,
        "sales_changes": _random_changes(rng, raw),
        "sales_feed": _feed(rng, ids),
        "extract_rows": _random_sheet_rows(rng),
        "extract_frames": _random_frame_rows(rng),
    }


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.08
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _skewed_key(rng: random.Random, num_keys: int) -> int:
    return 0 if rng.random() < 1 / 3 else int(num_keys * rng.random() ** 2)


def _random_line(rng: random.Random, years=range(2021, 2026)) -> dict:
    day = datetime(
        rng.choice(years), rng.choice([1, 2, 3, 12]), rng.choice([1, 2, 28]), 10
    )
    order_time = day + timedelta(
        minutes=rng.choice([0, 30, 60, 95]), seconds=rng.choice([0, 0, 1])
    )
    product = _skewed_key(rng, 40)
    list_price = 50 + 10 * product + rng.choice([0, 0, 0, 5])
    prices = [
        list_price,
        list_price * rng.choice([10, 10, 10, 9, 7, 5, 2, 11, 50]) / 10,
        list_price / 2,
    ]
    amounts = [_maybe_edge_case(rng, str(price), EDGE_CASE_PRICES) for price in prices]
    values = [
        _maybe_edge_case(
            rng, f"P{_skewed_key(rng, 500)}", [None, "", "p1", "Ｐ1", "😀"]
        ),
        _maybe_edge_case(rng, str(order_time), EDGE_CASE_TIMES, 0.04),
        _maybe_edge_case(
            rng,
            f"{_skewed_key(rng, 300)}{rng.choice(['', '.0', '.00'])}",
            EDGE_CASE_CUSTOMERS,
        ),
        _maybe_edge_case(rng, rng.choice(["Centro", "Praia"]), STORES, 0.3),
        _maybe_edge_case(rng, "SP", ["sp", "RJ", None]),
        _maybe_edge_case(rng, f"K{product}", [None, "", "k1", "K1 "]),
        (
            None
            if product % 9 == 8
            else _maybe_edge_case(rng, CATEGORIES[product % 7], [None, "Acessórios"])
        ),
        *(amount and Decimal(amount) for amount in amounts),
        *_maybe_edge_case(
            rng, rng.choice([(1, 0), (1, 0), (2, 0), (0, -1)]), EDGE_CASE_QUANTITIES
        ),
    ]
    return dict(zip(LINE_COLUMNS, values))


def _random_changes(rng: random.Random, raw: list[dict]) -> list[dict]:
    target_ids = [row["id_item"] for row in raw[:150]] + list(
        range(3 * 10**6, 3 * 10**6 + 30)
    )
    changes = []
    for change_id in range(400):
        change_type = rng.choice("IUUDDX")
        change = {
            "change_id": change_id,
            "change_type": change_type,
            "id_item": rng.choice(target_ids),
        }
        changes.append(change if change_type == "D" else change | _random_line(rng))
    changes += rng.choices(changes, k=30)
    rng.shuffle(changes)
    return changes


def _feed(rng: random.Random, loaded_ids: list[int]) -> list[dict]:
    feed = []
    for id_item in [*loaded_ids[:25], *range(4 * 10**6, 4 * 10**6 + 500)]:
        line = _random_line(rng, [2025] * 9 + [2023])
        line["cd_sku"] = _maybe_edge_case(rng, line["cd_sku"], ["N1", "N2"], 0.02)
        line["ds_category"] = _maybe_edge_case(rng, line["ds_category"], CATEGORIES)
        well_formed = (
            len(line["ts_order"] or "") == 19
            and line["ts_order"] not in EDGE_CASE_TIMES
        )
        event_time = (
            datetime.fromisoformat(line["ts_order"])
            if well_formed
            else datetime(2025, 4, 1)
        )
        delay = timedelta(
            seconds=rng.choice([-60, 5, 5, 5, 72 * 3600, 72 * 3600 + 1, 10**7])
        )
        feed.append({"id_item": id_item, "ts_received": event_time + delay, **line})
    feed += rng.choices(feed, k=60)
    rng.shuffle(feed)
    return feed


def _random_sheet_rows(rng: random.Random) -> list[dict]:
    accepted = {
        1: EDGE_CASE_TIMES,
        3: ["NA", " NA", "é" * 200],
        8: [" 1.5e2 ", "-1.23455", ".5", "nan"],
    }
    accepted[10] = ["2.0", "2.5", "-0.5", "+7", ""]
    rejected = {
        6: ["x" * 201],
        7: ["abc", "129,90", "1e14", "12\n"],
        11: ["2147483647.5", " "],
    }
    rows = []
    for file_index in range(30):
        file_name = rng.choice(["a", "B", "é"]) + f" {file_index}"
        sheet = [list(LINE_COLUMNS)]
        for _ in range(300 if file_index == 1 else rng.choice([0, 1, 8])):
            cells = [
                None if value is None else str(value)
                for value in _random_line(rng).values()
            ]
            for index, choices in (
                accepted | (rejected if file_index % 4 == 0 else {})
            ).items():
                cells[index] = _maybe_edge_case(rng, cells[index], choices, 0.3)
            sheet.append(cells)
        if file_index % 7 == 0:
            sheet[-1] = rng.choice([[], sheet[-1][:11], [*sheet[-1], "extra"]])
        row_numbers = sorted(rng.sample(range(-5, 1000), len(sheet)))
        rows += [
            {"file_name": file_name, "row_no": row_no, "cells": cells}
            for row_no, cells in zip(row_numbers, sheet)
        ]
    rng.shuffle(rows)
    return rows


def _random_frame_rows(rng: random.Random) -> list[dict]:
    edge_cases = [
        None,
        float("nan"),
        float("inf"),
        1.23455,
        0.5,
        -2.5,
        1e-7,
        7e12,
        1e15,
    ]
    rows = []
    for row_id in rng.sample(range(-10, 10**5), 300):
        values = list(_random_line(rng).values())
        values[2] = _maybe_edge_case(
            rng, float(rng.randrange(10**10)), [*edge_cases, 40517263.5], 0.2
        )
        values[3] = _maybe_edge_case(rng, values[3], ["N/A", "x" * 201], 0.04)
        values[7:] = [
            _maybe_edge_case(rng, float(value or 0), edge_cases, 0.05)
            for value in values[7:]
        ]
        rows.append(dict(zip(FRAME_SCHEMA.names, [row_id, *values])))
    return rows
