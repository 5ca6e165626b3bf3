"""Test how many times a load and its views scan the sales lines."""

import pytest

from tests.builders import staging
from tests.compare import rows
from tests.volumes import generate_lines, measure_rows_read
from tillstar.functions.sql import apply_sql
from tillstar.model.fact import fact_sales
from tillstar.model.orders import order_sequence_sql
from tillstar.operators.lineage import materialize

NUM_LINES = 2000


def test_order_sequence_view_scans_lines_once(spark):
    lines = materialize(
        generate_lines(spark, NUM_LINES, cd_order="id", cd_customer="id % 50")
    )
    gaps = apply_sql(fact_sales(lines), order_sequence_sql).selectExpr(
        "sum(dias_entre_compras)"
    )
    assert measure_rows_read(spark, gaps.collect) == NUM_LINES
