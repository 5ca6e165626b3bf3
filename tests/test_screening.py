"""Test that shuffle-avoiding optimizations return the same rows as the unoptimized code paths."""

import pytest

from tests.compare import assert_same
from tillstar.model import queries as model
from tillstar.model.customers import customer_profile
from tillstar.model.orders import order_sequence
from tillstar.sources.tables import BulkTable, by_range


@pytest.mark.parametrize("max_upserts", [1, 24])
def test_table_diff_is_correct_with_and_without_compaction(
    spark, tmp_path, max_upserts
):
    table = BulkTable(spark, tmp_path, ["id"], by_range("id", 10), max_upserts)
    table.replace(spark.range(30).selectExpr("id", "0 AS value"))
    table.upsert(
        spark.sql("VALUES (1L, 1), (2L, 1), (11L, 1) AS t(id, value)"),
        spark.range(3, 4),
    )
    table.upsert(
        spark.sql("VALUES (2L, 0), (40L, 1) AS t(id, value)"), spark.range(50, 51)
    )
    assert_same(
        table.differences(1).selectExpr(
            "nvl(old.id, new.id)", "old.value AS was", "new.value"
        ),
        [(1, 0, 1), (3, 0, None), (11, 0, 1), (40, None, 1)],
    )


@pytest.mark.parametrize("build", [customer_profile, order_sequence])
def test_skewed_customer_hint_does_not_change_results(spark, data_dirs, build):
    fact = model.fact_sales(spark, data_dirs["odd"])
    codes = sorted(
        code for (code,) in fact.select("codigo_cliente").distinct().collect()
    )
    assert_same(build(fact, busy=codes[::2]), build(fact))
