"""Test edge cases of reports and data quality checks on small synthetic datasets."""

from datetime import date
from itertools import combinations
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.builders import line, staging
from tests.compare import assert_same
from tillstar import dim_product, fact_sales
from tillstar.affinity.baskets import frequent_baskets
from tillstar.affinity.customers import category_purchase_paths
from tillstar.quality.prices import backfill_costs, find_price_outliers
from tillstar.quality.queries import review_lines
from tillstar.reports import cohorts, products, queries, returns, sales, segments
from tillstar.sources.datasets import read_staging
from tillstar.sources.tables import StoredTable

pytestmark = pytest.mark.usefixtures("side_by_side")

RETURNED = {"qt_ordered_units": 0, "qt_returned_units": -1}


def make_fact(spark, *lines: dict):
    return fact_sales(staging(spark, lines))


def test_journal_files_sorted_by_name_preserve_row_order(spark, data_dirs, tmp_path):
    journal = queries.sales_journal_export(spark, data_dirs["odd"], tmp_path)
    tables = [pq.read_table(urlparse(uri).path) for uri in sorted(journal.inputFiles())]
    journal_numbers = [
        number for table in tables for number in table["journal_no"].to_pylist()
    ]
    assert len(tables) > 1
    assert journal_numbers == list(
        range(1, read_staging(spark, data_dirs["odd"]).count() + 1)
    )


def test_review_lines_are_written_to_table(spark, data_dirs, tmp_path):
    flagged_lines = review_lines(spark, data_dirs["odd"], tmp_path)
    assert_same(StoredTable(spark, tmp_path / "review_lines").read(), flagged_lines)
    assert flagged_lines.select("reason").distinct().count() == 4


def test_waterfall_and_bridge_reconcile_exactly(spark, data_dirs):
    invariants = {
        queries.revenue_waterfall: "list_value - discounts + surcharges - returned_value = revenue",
        queries.price_volume_bridge: (
            "revenue_2023 + volume_effect + price_effect + new_effect + dropped_effect"
            " = revenue_2024"
        ),
    }
    for report, expr in invariants.items():
        assert (
            report(spark, data_dirs["odd"])
            .selectExpr(f"bool_and(({expr}) IS TRUE)")
            .first()[0]
        )


def test_order_spanning_two_cube_cells_counts_once_in_subtotal(spark):
    lines = staging(
        spark, [line(), line(cd_sku="K2", ds_category="Cintos", ds_province=None)]
    )
    cube = sales.sales_cube(lines, dim_product(lines)).filter("rolled_up >= 5")
    assert_same(
        cube.select("rolled_up", "provincia", "categoria", "lines", "orders"),
        [
            (5, "SP", None, 1, 1),
            (5, None, None, 1, 1),
            (6, None, "Bolsas", 1, 1),
            (6, None, "Cintos", 1, 1),
            (7, None, None, 2, 1),
        ],
    )


def test_customer_is_active_for_exact_rolling_window_length(spark):
    days = {"1": "2024-01-01", "2": "2024-01-30", "3": "2024-01-31"}
    lines = make_fact(
        spark, *(line(cd_customer=code, ts_order=day) for code, day in days.items())
    )
    assert_same(
        cohorts.rolling_active_customers(lines).select(
            "sales_day", "active_30", "active_90"
        ),
        [
            (date(2024, 1, 1), 1, 1),
            (date(2024, 1, 30), 2, 2),
            (date(2024, 1, 31), 2, 3),
        ],
    )


def test_tied_customers_get_equal_rfm_scores(spark):
    amounts = [10, 10, 10, 20, 30]
    lines = make_fact(
        spark, *(line(cd_customer=str(n), vl_price=v) for n, v in enumerate(amounts))
    )
    scores = segments.customer_rfm(lines).select("monetary", "m_score", "r_score")
    assert_same(scores, zip(amounts, [1, 1, 1, 4, 5], [1] * 5))


def test_abc_class_ends_exactly_at_revenue_share_threshold(spark):
    revenues = {"K1": 80, "K2": 15, "K3": 5, "K4": 0}
    lines = make_fact(
        spark, *(line(cd_sku=sku, vl_price=value) for sku, value in revenues.items())
    )
    classes = products.product_abc_classes(lines).select("sku", "abc_class")
    assert_same(classes, [("K1", "A"), ("K2", "B"), ("K3", "C")])


def test_return_matches_latest_sale_as_of_return_time(spark):
    lines = make_fact(
        spark,
        line(ts_order="2024-05-01 11:00:00", **RETURNED),
        line(ts_order="2024-05-01 12:00:00", vl_price=45, **RETURNED),
        line(ts_order="2024-05-01 12:00:00"),
        line(ts_order="2024-05-01 12:00:00", vl_price=40),
        line(ts_order="2024-05-01 12:00:01"),
    )
    assert_same(
        returns.match_returns_to_sales(lines), [(1, None, None, None), (2, 4, 0, 5)]
    )


def test_cost_imputation_prefers_forward_fill_over_backward_fill(spark):
    costs = [(10, None), (12, 21), (12, 22), (12, 0), (19, None), (20, 23)]
    lines = make_fact(
        spark, *(line(ts_order=f"2024-05-{day}", vl_cost=cost) for day, cost in costs)
    )
    assert_same(backfill_costs(lines), [(1, 2, 21, 29), (4, 3, 22, 28), (5, 3, 22, 28)])


def test_price_outliers_are_strictly_beyond_factor_of_lower_median(spark):
    lines = make_fact(
        spark, *(line(vl_price=price) for price in (9.9999, 10, 40, 50, 160, 161))
    )
    outliers = find_price_outliers(lines).select("id_item", "median_price", "direction")
    assert_same(outliers, [(1, 40, "low"), (6, 40, "high")])


def test_frequent_itemset_is_returned_with_all_multi_item_subsets(spark):
    lines = make_fact(
        spark,
        *(line(cd_order=order, cd_sku=sku) for order in "12345" for sku in "abcde"),
    )
    subsets = [
        list(skus) for size in range(2, 6) for skus in combinations("abcde", size)
    ]
    assert_same(
        frequent_baskets(lines), [(skus, len(skus), 5, 1.0) for skus in subsets]
    )


def test_purchase_path_requires_strictly_increasing_dates(spark):
    purchases = [("A", 10), ("B", 10), ("B", 11), ("A", 12)]
    lines = staging(
        spark,
        [
            line(cd_sku=c, ds_category=c, ts_order=f"2024-05-{day}")
            for c, day in purchases
        ],
    )
    paths = category_purchase_paths(
        fact_sales(lines), dim_product(lines), min_customers=1
    )
    path_strings = paths.selectExpr(
        "concat_ws('', first_category, second_category, third_category)"
    )
    assert_same(
        path_strings, [(path,) for path in ("AA", "AB", "BA", "BB", "ABA", "BBA")]
    )
