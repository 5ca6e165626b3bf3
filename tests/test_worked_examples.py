"""Test queries on small synthetic inputs against hand-computed rows and column types.

By default, a line is customer 1's order A1 at Centro - SP on 1 May 2024: one unit of SKU K1 in
the category Bolsas, sold at its list price of 50 with a cost of 20.
"""

from datetime import date, datetime

import pytest

from tests.builders import line, staging_rows
from tests.compare import assert_same
from tests.odd_data import write_tables
from tillstar.registry import get_all_queries

pytestmark = pytest.mark.usefixtures("side_by_side")

RETURNED = {"qt_ordered_units": 0, "qt_returned_units": -1}
ZERO_UNITS = {"qt_ordered_units": 0}
CENTRO, PRAIA = "Centro - SP", "Praia - SP"
TYPE_NAMES = {"decimal(38,4)": "money", "decimal(18,4)": "price", "bigint": "long"}

day = date.fromisoformat


def line_at(
    ts: str | None, customer: str | None = "1", order: str | None = "A1", **overrides
) -> dict:
    return line(ts_order=ts, cd_customer=customer, cd_order=order, **overrides)


def result(spark, data_dir, query_name: str, expected_types: str, lines=(), **tables):
    """Run a query on staging lines and extra tables, assert its column types and return the result."""
    tables = {
        name: staging_rows(rows) for name, rows in dict(tables, sales_raw=lines).items()
    }
    result_df = get_all_queries()[query_name](spark, write_tables(data_dir, **tables))
    assert [
        TYPE_NAMES.get(dtype, dtype) for _, dtype in result_df.dtypes
    ] == expected_types.split()
    return result_df


def test_extract_column_profile(spark, tmp_path):
    cells = [
        "header",
        "-7",
        "-7",
        "7.",
        "0.5",
        "2024-02-29x",
        "2023-02-29",
        " NA",
        "NA",
        None,
    ]
    sheet = [
        {"file_name": "a", "row_no": i - 3, "cells": [cell]}
        for i, cell in enumerate(cells)
    ]
    sheet[-1]["cells"].append("")
    types = "int long long long long long long long int"
    assert_same(
        result(spark, tmp_path, "extract_column_profile", types, extract_rows=sheet),
        [(1, 9, 2, 2, 1, 1, 3, 6, 11), (2, 1, 1, 0, 0, 0, 0, 0, None)],
    )


def test_dim_store_folded(spark, tmp_path):
    stores = [
        ("Pátio", "SP"),
        ("PATIO", "sp"),
        ("PATIO", "sp"),
        ("Pátio ", "SP"),
        ("Pátio", None),
    ]
    lines = [line(ds_store=store, ds_province=province) for store, province in stores]
    assert_same(
        result(
            spark,
            tmp_path,
            "dim_store_folded",
            "long string string string long long",
            lines,
        ),
        [
            (1, "Pátio", "SP", "Pátio - SP", 3, 2),
            (4, "Pátio ", "SP", "Pátio  - SP", 1, 1),
            (5, "Pátio", None, None, 1, 1),
        ],
    )


def test_dim_product_folded(spark, tmp_path):
    lines = [
        line(cd_sku="k1"),
        line(ds_category="Cintos"),
        line(cd_sku="K1 ", ds_category=None),
    ]
    assert_same(
        result(spark, tmp_path, "dim_product_folded", "string string int", lines),
        [("k1", "Cintos", 1), ("K1 ", "Não Informada", 1)],
    )


def test_order_summary(spark, tmp_path):
    lines = [
        line_at("2024-05-01", qt_ordered_units=3, vl_cost=None),
        line_at("2024-05-09", cd_sku=None, **RETURNED),
        line_at(None, order="B", **ZERO_UNITS),
        line_at(None, order="C", vl_price=None, **RETURNED),
        line_at(None, order=None),
    ]
    types = "string date date long long long money money string"
    assert_same(
        result(spark, tmp_path, "order_summary", types, lines),
        [
            ("A1", day("2024-05-01"), day("2024-05-09"), 2, 1, 2, 100, 120, "mixed"),
            ("B", None, None, 1, 1, 0, 0, 0, "review"),
            ("C", None, None, 1, 1, -1, 0, 0, "return"),
        ],
    )


def test_restatement_diff(spark, tmp_path):
    unchanged = line_at("2024-05-01", None)
    duplicate = line_at("2024-05-02")
    lines = [
        unchanged,
        duplicate,
        line_at("2024-05-31"),
        line_at("2024-06-01"),
        line_at("2024-05-32"),
    ]
    restated = [
        unchanged,
        duplicate,
        duplicate,
        line_at("2024-05-31", "1.0"),
        line_at("2024-06-31"),
    ]
    types = "string " * 7 + "price price price int int long long"
    result_df = result(
        spark, tmp_path, "restatement_diff", types, lines, sales_restated=restated
    )
    assert_same(
        result_df.select("ts_order", "cd_customer", "old_copies", "new_copies"),
        [
            ("2024-05-02", "1", 1, 2),
            ("2024-05-31", "1", 1, 0),
            ("2024-05-31", "1.0", 0, 1),
        ],
    )


def test_lifecycle_transitions(spark, tmp_path):
    lines = [
        line_at("2022-12-31"),
        line_at("2024-01-01"),
        line_at(None, "2"),
        line_at("2023-01-01", None),
    ]
    lines += [line_at("2025-01-01", "3"), line_at("2025-01-02", "3", **RETURNED)]
    assert_same(
        result(
            spark, tmp_path, "lifecycle_transitions", "int string string long", lines
        ),
        [
            (2023, "Novo", "Perdido", 1),
            (2024, "Perdido", "Reativado", 1),
            (2025, "Reativado", "Perdido", 1),
            (2025, None, "Devolução", 1),
        ],
    )


def test_discount_customer_comparison(spark, tmp_path):
    lines = [
        line(),
        line(cd_customer="2", vl_price=40),
        line(cd_customer=None, cd_order="C"),
    ]
    lines += [line_at("2024-06-01", "3", "B", vl_price=10, qt_ordered_units=3)]
    lines += [line_at("2024-06-02", "3", "B", vl_price=10, **RETURNED)]
    types = "string string long long money money money double"
    assert_same(
        result(spark, tmp_path, "discount_customer_comparison", types, lines),
        [("Novo", None, 1, 1, 50, 50, 0, 50.0), ("Novo", "S", 2, 2, 60, 150, 10, 30.0)],
    )


def test_segment_category_mix(spark, tmp_path):
    lines = [line_at("2023-01-01", ds_category="Cintos"), line(), line(**ZERO_UNITS)]
    lines += [
        line(cd_customer="Não Informado", cd_sku=None, ds_store=None, vl_price=None)
    ]
    assert_same(
        result(
            spark,
            tmp_path,
            "segment_category_mix",
            "string string string long money",
            lines,
        ),
        [
            ("Recorrente", "Cintos", "Centro", 1, 50),
            (None, "Não Informada", None, 1, 0),
        ],
    )


def test_store_migration(spark, tmp_path):
    lines = [
        line_at("2024-05-01", ds_store="Praia"),
        line_at(None, **ZERO_UNITS),
        line_at(None, None),
    ]
    lines += [
        line_at("2024-05-01", "2"),
        line_at("2024-05-01 00:00:00", "2", ds_province=None),
    ]
    assert_same(
        result(spark, tmp_path, "store_migration", "string string long double", lines),
        [(CENTRO, PRAIA, 1, 0.5), (CENTRO, None, 1, 0.5)],
    )


def test_cohort_retention(spark, tmp_path):
    lines = [
        line_at("2024-01-01", **RETURNED),
        line_at("2024-01-31"),
        line_at(None, "3"),
        line_at("2024-01-05", "3"),
    ]
    lines += [
        line_at("2024-01-31", "2"),
        line_at("2024-01-31 23:00:00", "2", "B"),
        line_at("2024-03-02", "2"),
    ]
    result_df = result(
        spark, tmp_path, "cohort_retention", "date int long long double", lines
    )
    january = day("2024-01-01")
    assert result_df.count() == 14
    assert_same(
        result_df.filter("horizon_days <= 60"),
        [(january, 30, 2, 1, 0.5), (january, 60, 2, 2, 1.0)]
        + [(None, days, 1, 0, 0.0) for days in (30, 60)],
    )


def test_cohort_activity_matrix(spark, tmp_path):
    lines = [
        line_at("2023-11-05", **RETURNED),
        line_at("2023-12-31"),
        line_at("2024-02-01"),
        line_at("2024-02-02"),
    ]
    lines += [line_at("2023-12-01", "2", vl_price=None), line_at(None, "2")]
    december = day("2023-12-01")
    assert_same(
        result(
            spark,
            tmp_path,
            "cohort_activity_matrix",
            "date int long long money double",
            lines,
        ),
        [(december, 0, 2, 2, 50, 25.0), (december, 2, 2, 1, 100, 75.0)],
    )


def test_retention_by_first_store(spark, tmp_path):
    lines = [line_at("2024-01-01"), line_at("2024-03-31", ds_store="Praia")]
    lines += [line_at("2024-01-01", "2", **RETURNED), line_at("2024-04-01", "2")]
    lines += [
        line_at(None, "3", ds_store=None),
        line_at("2024-01-01", "3"),
        line_at("2024-01-02", "3"),
    ]
    assert_same(
        result(
            spark,
            tmp_path,
            "retention_by_first_store",
            "string long long long money",
            lines,
        ),
        [(CENTRO, 2, 1, 2, 100), (None, 1, 0, 0, 150)],
    )


def test_purchase_gap_percentiles(spark, tmp_path):
    order_dates = {
        "A": ["2023-12-30"],
        "B": ["2024-01-02"],
        "C": ["2024-01-02", "2024-01-10"],
    }
    order_dates |= {
        "D": ["2024-01-11"],
        "E": ["2024-01-31"],
        None: ["2024-02-01"],
        "F": ["2024-03-01"],
    }
    lines = [
        line_at(ts, order=order) for order, dates in order_dates.items() for ts in dates
    ]
    types = "int long double int int int int"
    result_df = result(spark, tmp_path, "purchase_gap_percentiles", types, lines)
    assert_same(result_df, [(2024, 4, 6.0, 0, 1, 3, 20)])


def test_repurchase_survival(spark, tmp_path):
    purchase_days = {
        "a": [10, 10, 12, 30],
        "b": [10, 15],
        "c": [28],
        "d": [29],
        "e": [11],
    }
    lines = [
        line_at(f"2024-01-{d}", customer)
        for customer, days in purchase_days.items()
        for d in days
    ]
    assert_same(
        result(
            spark, tmp_path, "repurchase_survival", "int int long long double", lines
        ),
        [(2024, 2, 4, 1, 0.75), (2024, 5, 2, 1, 0.375)],
    )


def test_monthly_sales_kpis(spark, tmp_path):
    lines = [
        line_at("2023-01-31", **RETURNED),
        line_at("2023-02-01"),
        line_at("2024-01-01", None, None),
    ]
    lines += [
        line_at("2024-02-29", qt_ordered_units=3),
        line_at("2024-03-01", **ZERO_UNITS),
        line_at(None),
    ]
    types = "date long long long money money money money money double"
    assert_same(
        result(spark, tmp_path, "monthly_sales_kpis", types, lines),
        [
            (day("2023-01-01"), 0, 0, -1, -50, 50, -30, -50, None, None),
            (day("2023-02-01"), 1, 1, 1, 50, 0, 30, 0, None, None),
            (day("2024-01-01"), 0, 0, 1, 50, 0, 30, 50, -50, None),
            (day("2024-02-01"), 1, 1, 3, 150, 0, 90, 200, 50, 2.0),
        ],
    )


def test_store_scorecard(spark, tmp_path):
    lines = [
        line(qt_ordered_units=2),
        line(**RETURNED),
        line(ds_store="Praia", cd_order=None),
    ]
    lines += [line(ds_store="Sul", vl_price=0, **RETURNED), line(ds_province=None)]
    types = "int string long money money double double double long"
    assert_same(
        result(spark, tmp_path, "store_scorecard", types, lines),
        [
            (2024, CENTRO, 1, 50, 30, 60.0, 100.0, 0.5, 1),
            (2024, PRAIA, 0, 50, 30, 60.0, None, 0.0, 1),
            (2024, "Sul - SP", 0, 0, 20, None, None, None, 3),
        ],
    )


def test_same_store_growth(spark, tmp_path):
    lines = [
        line_at("2023-05-31"),
        line(qt_ordered_units=3),
        line(**RETURNED),
        line_at("2024-06-01"),
    ]
    lines += [
        line_at("2023-05-01", ds_store="Praia", **RETURNED),
        line(ds_store="Praia"),
    ]
    assert_same(
        result(
            spark, tmp_path, "same_store_growth", "date long money money double", lines
        ),
        [(day("2024-05-01"), 1, 100, 50, 1.0)],
    )


def test_store_daily_trend(spark, tmp_path):
    prices = {
        "2023-05-03": 1,
        "2024-04-03": 2,
        "2024-04-24": 4,
        "2024-04-30": 8,
        "2024-05-01": 16,
    }
    lines = [line_at(ts, vl_price=price) for ts, price in prices.items()]
    types = "string date money money money money money"
    assert_same(
        result(spark, tmp_path, "store_daily_trend", types, lines).filter(
            "revenue >= 8"
        ),
        [
            (CENTRO, day("2024-04-30"), 8, 12, 14, 14, None),
            (CENTRO, day("2024-05-01"), 16, 24, 28, 16, 1),
        ],
    )


def test_top_products_per_store(spark, tmp_path):
    lines = [line(cd_sku=sku) for sku in [*"abcdefghiZ", "z", "z", None, None, None]]
    lines += [line_at("2023-01-01", **RETURNED)]
    tied_rows = [
        (2024, CENTRO, rank, sku, 1, 50)
        for rank, sku in enumerate("Zabcdefgh", start=2)
    ]
    types = "int string int string long money"
    assert_same(
        result(spark, tmp_path, "top_products_per_store", types, lines),
        [(2024, CENTRO, 1, "z", 2, 100), *tied_rows, (2023, CENTRO, 1, "K1", -1, -50)],
    )


def test_discount_depth_bands(spark, tmp_path):
    lines = [line(vl_price=price) for price in (51, 45, 44, 35, 25, 24, None)]
    lines += [
        line(vl_full_price=0, vl_price=9, vl_cost=None, qt_ordered_units=2),
        line(**RETURNED),
    ]
    types = "string string long long money money money"
    assert_same(
        result(spark, tmp_path, "discount_depth_bands", types, lines).drop("categoria"),
        [
            ("surcharge", 1, 1, 51, 50, 31),
            ("full", 1, 2, 18, 18, 18),
            ("to_10", 1, 1, 45, 50, 25),
            ("to_30", 2, 2, 79, 100, 39),
            ("to_50", 1, 1, 25, 50, 5),
            ("over_50", 1, 1, 24, 50, 4),
        ],
    )


def test_list_price_history(spark, tmp_path):
    daily_prices = {1: [50, 50, 60], 3: [50], 4: [50, 60], 5: [0, None], 9: [50]}
    lines = [
        line_at(f"2024-05-0{d}", vl_full_price=price)
        for d, prices in daily_prices.items()
        for price in prices
    ]
    assert_same(
        result(
            spark, tmp_path, "list_price_history", "string date date price long", lines
        ),
        [
            ("K1", day("2024-05-01"), day("2024-05-04"), 50, 2),
            ("K1", day("2024-05-04"), day("2024-05-09"), 60, 1),
            ("K1", day("2024-05-09"), None, 50, 1),
        ],
    )


def test_product_return_rates(spark, tmp_path):
    lines = [
        line_at(None, qt_ordered_units=4),
        line(**RETURNED),
        line(cd_sku="K2", **RETURNED),
    ]
    lines += [line(cd_sku="K3", **ZERO_UNITS), line(cd_sku=None)]
    types = "string string long long double double"
    assert_same(
        result(spark, tmp_path, "product_return_rates", types, lines),
        [("K1", "Bolsas", 4, 1, 0.25, 0.5), ("K2", "Bolsas", 0, 1, None, 0.5)],
    )


def test_exchange_orders(spark, tmp_path):
    lines = [
        line(),
        line(cd_sku="K2", **RETURNED),
        line_at(None, **RETURNED),
        line_at("2024-05-02", "2"),
    ]
    lines += [
        line_at("2024-05-03", cd_sku="K2", vl_price=70),
        line_at("2024-05-09", vl_price=5, **RETURNED),
    ]
    lines += [
        line(cd_order="B"),
        line_at("2024-05-02", order="B", **RETURNED),
        line_at(None, order="B"),
    ]
    types = "string date date money money money long"
    assert_same(
        result(spark, tmp_path, "exchange_orders", types, lines),
        [("A1", day("2024-05-01"), day("2024-05-03"), 50, 120, 55, 1)],
    )


def test_completeness_report(spark, tmp_path):
    blank_line = line(
        cd_customer="", cd_sku="", vl_price=0, vl_full_price=0, vl_cost=0, **RETURNED
    )
    lines = [line(), blank_line, dict.fromkeys(line())]
    assert_same(
        result(
            spark, tmp_path, "completeness_report", "date string" + " long" * 8, lines
        ),
        [(day("2024-05-01"), "Centro", 2, 0, 0, 0, 0, 1, 1, 0), (None, None, *[1] * 8)],
    )


def test_duplicate_lines(spark, tmp_path):
    return_line = line(**RETURNED)
    null_line = dict.fromkeys(line())
    lines = [
        return_line,
        null_line,
        return_line,
        line(),
        line(cd_customer="1"),
        return_line,
        null_line,
    ]
    assert_same(
        result(
            spark, tmp_path, "duplicate_lines", "long long long string money", lines
        ),
        [(1, 6, 3, "A1", -100), (2, 7, 2, None, None)],
    )


def test_key_conflicts(spark, tmp_path):
    lines = [
        line(ds_category="bolsas"),
        line(cd_customer="1", ds_province="RJ", **ZERO_UNITS),
    ]
    lines += [line(cd_customer=None, ds_category=None)]
    assert_same(
        result(
            spark,
            tmp_path,
            "key_conflicts",
            "string string long long string long",
            lines,
        ),
        [
            ("sku_category", "K1", 2, 2, "Bolsas", 1),
            ("store_province", "Centro", 2, 3, "SP", 2),
        ],
    )


def test_price_elasticity(spark, tmp_path):
    lines = [
        line(),
        line_at("2024-06-01", vl_price=25, qt_ordered_units=4),
        line(vl_price=0),
    ]
    lines += [
        line(cd_sku="K2", qt_ordered_units=99),
        line(cd_sku="K3", ds_category=None),
    ]
    assert_same(
        result(spark, tmp_path, "price_elasticity", "string long long double", lines),
        [("Bolsas", 2, 3, -2.0), ("Não Informada", 1, 1, None)],
    )


def test_stream_fact_append(spark, tmp_path):
    return_line = line_at("2001-02-03", None, id_item=2, vl_cost=None, **RETURNED)
    feed = [
        line(id_item=1),
        return_line,
        return_line,
        line_at("soon", id_item=3, ds_province=None, **ZERO_UNITS),
    ]
    return_ts = datetime(2001, 2, 3)
    types = "long string string timestamp_ntz string string string long money money"
    assert_same(
        result(spark, tmp_path, "stream_fact_append", types, [line()], sales_feed=feed),
        [
            (
                2,
                "A1",
                "Devolução",
                return_ts,
                "Não Informado",
                CENTRO,
                "K1",
                -1,
                -50,
                -50,
            ),
            (3, "A1", "Avaliar", None, "1", None, "K1", None, None, None),
        ],
    )


def test_stream_segment_sales(spark, tmp_path):
    history = [line_at("2023-01-01"), line_at("2024-01-01", "Não Informado")]
    feed = [
        line_at("2025-04-01", customer)
        for customer in ("1.0", "1", "2", "Não Informado")
    ]
    feed += [
        feed[0] | {"id_item": 1},
        line_at(None),
        line_at("2025-04-01", "2", vl_price=7, **RETURNED),
    ]
    types = "date string long money"
    assert_same(
        result(
            spark, tmp_path, "stream_segment_sales", types, history, sales_feed=feed
        ),
        [(day("2025-04-01"), "Perdido", 2, 100), (day("2025-04-01"), None, 3, 93)],
    )


def test_stream_customer_lifecycle(spark, tmp_path):
    history = [line_at("2023-01-01"), line_at("2025-01-01", "2")]
    feed = [
        line_at("2024-01-01", id_item=1),
        line_at("2025-04-01", id_item=7),
        line_at(None, id_item=8),
    ]
    feed += [
        line_at("2025-04-01", "2", id_item=9, **RETURNED),
        line_at("2025-04-01", None, id_item=10),
    ]
    types = "string string money money"
    assert_same(
        result(
            spark,
            tmp_path,
            "stream_customer_lifecycle",
            types,
            history,
            sales_feed=feed,
        ),
        [("1", "Reativado", 50, 150), ("2", "Devolução", 0, 0)],
    )


def test_stream_return_matching(spark, tmp_path):
    feed = [line_at("2024-05-31 12:00:00", ds_store="Praia", **RETURNED), line()]
    feed += [line(ds_store=None, **RETURNED), line(cd_sku="K2", **RETURNED)]
    feed += [
        line_at(ts, **RETURNED)
        for ts in ("2024-05-31 12:00:01", "2024-05-01 11:59:59", None)
    ]
    types = "long long string string long boolean"
    assert_same(
        result(spark, tmp_path, "stream_return_matching", types, sales_feed=feed),
        [(1, 2, "A1", "K1", 720 * 3600, True), (3, 2, "A1", "K1", 0, None)],
    )
