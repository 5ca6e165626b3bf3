"""Tests that the sales cube bounds the orders per task and does not duplicate order rows."""

import re

from tests.compare import assert_same
from tests.volumes import generate_lines
from tillstar.model.dimensions import dim_product
from tillstar.reports.sales import sales_cube


def test_partitions_scale_with_input_and_orders_are_not_exploded(spark, capsys):
    lines = generate_lines(spark, 200_000_000, cd_order="id")
    sales_cube(lines, dim_product(lines)).explain()
    plan = capsys.readouterr().out
    assert re.findall(r"hashpartitioning\(pedido.*, (\d+)\)", plan) == ["500", "500"]
    assert not re.search("Generate.*pedido", plan)


def test_order_spanning_partitions_and_cells_counts_once_per_rollup(spark):
    lines = generate_lines(
        spark,
        2100,
        cd_order="nullif(id % 3, 0)",
        ds_province="nullif(id % 2, 0)",
        ts_order="if(id % 5 = 0, NULL, ts_order)",
        cd_sku="id % 7",
        ds_category="id % 7",
    )
    cube = sales_cube(lines, dim_product(lines))
    assert_same(cube.groupBy("orders").count(), [(2, 3 * 3 * 8)])
    assert_same(
        cube.groupBy("rolled_up").sum("lines"),
        [(grouping_id, 2100) for grouping_id in range(8)],
    )
