"""Test the query plan properties required to run at scale."""

import math
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import rows
from tillstar.affinity.customers import (
    _extend_to_third_category,
    category_purchase_paths,
)
from tillstar.model import queries as model
from tillstar.model.orders import build_purchase_sequence
from tillstar.operators.graph import co_membership_pagerank
from tillstar.operators.joins import lookup_join
from tillstar.operators.pairs import JaccardSimilarityJoin
from tillstar.operators.running import with_running_columns
from tillstar.plans.queries import restatement_diff
from tillstar.reports import queries as reports
from tillstar.schema import RETURN, SALE
from tillstar.streaming.returns import pair_returns

pytestmark = pytest.mark.usefixtures("side_by_side")

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_LIMIT = 8000


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), mode)


def max_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in rows(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.fixture
def crowded(spark):
    """Return a session configured to simulate terabyte-scale planning on a few megabytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    return session


@pytest.fixture
def hot_purchases(crowded):
    """Return one day of skewed purchases, a third of which belong to a single customer."""
    return crowded.range(0, 120_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, '999', string(id % 5000)) AS codigo_cliente",
        "md5(string(id)) AS pedido",
        "DATE '2024-11-29' AS data_emissao",
    )


def test_purchase_sequence_spreads_skewed_customer_across_partitions(hot_purchases):
    assert max_partition_share(build_purchase_sequence(hot_purchases)) < 0.1


def test_skewed_key_is_split_when_joined_with_own_aggregate(hot_purchases):
    counts = hot_purchases.groupBy("codigo_cliente").count()
    joined = lookup_join(hot_purchases, counts, "codigo_cliente").filter(
        "length(pedido) + count > 0"
    )
    assert max_partition_share(joined) < 0.1


def test_running_columns_avoid_join_for_small_groups(crowded):
    lines = crowded.range(100_000).selectExpr("id % 5000 AS key", "id")
    assert "Join" not in explain_plan(
        with_running_columns(lines, ["id"], partition_by=["key"], sums={"n": "1"})
    )


def test_oversized_basket_is_not_expanded_into_pairs(spark):
    oversized = spark.range(200_000).selectExpr("'giant' AS grp", "string(id) AS item")
    small = spark.createDataFrame(
        [(grp, item) for grp in "ab" for item in "12"], oversized.schema
    )
    assert rows(
        JaccardSimilarityJoin(oversized.union(small), min_shared=3).pairs()
    ) == [("1", "2", 3, 3, 3)]
    ranked = co_membership_pagerank(oversized.union(small), iterations=1, damping=0.85)
    assert rows(ranked.groupBy("neighbours").count()) == [(199_999, 200_000)]


def test_many_large_groups_generate_no_candidate_pairs(spark):
    large_groups = spark.range(300 * 1000).selectExpr(
        "id div 1000 AS grp", "id AS item"
    )
    singletons = large_groups.selectExpr(
        "explode(array(-2 * item - 1, -2 * item - 2))", "item"
    )
    pair_groups = spark.createDataFrame(
        [(grp, item) for grp in (900, 901) for item in (1, 2)]
    )
    similarity_join = JaccardSimilarityJoin(
        large_groups.union(singletons).union(pair_groups), min_shared=3
    )
    assert similarity_join.meetings().count() == 2
    assert rows(similarity_join.pairs()) == [(1, 2, 5, 5, 3)]


def test_pair_returns_spreads_skewed_join_key_across_partitions(spark):
    lines = spark.range(3000, numPartitions=1).selectExpr(
        "id AS id_item",
        f"if(id < 1500, '{SALE}', '{RETURN}') AS tipo_movimento",
        *(f"string(id div 9999) AS {name}" for name in ("pedido", "sku", "loja")),
        "id AS second",
    )
    pairs = pair_returns(lines, lines, window_seconds=3000)
    assert pairs.count() == 1500**2 and max_partition_share(pairs) < 0.3


def test_purchase_paths_spread_customer_with_many_categories_across_partitions(spark):
    def build_paths(num_categories: int, second_customer_day_offset: str) -> DataFrame:
        fact = spark.range(2 * num_categories).selectExpr(
            f"'{SALE}' AS tipo_movimento",
            "string(id % 2) AS codigo_cliente",
            "int(id div 2) AS sku",
            f"DATE '2024-01-01' + if(id % 2 = 0, sku, {second_customer_day_offset}) AS data_emissao",
        )
        return category_purchase_paths(
            fact, fact.selectExpr("sku", "sku AS categoria").distinct()
        )

    assert build_paths(240, "-sku").isEmpty()
    assert build_paths(60, "sku").count() == math.comb(60, 2) + math.comb(60, 3)
    transitions = spark.range(60 * 60, numPartitions=1).selectExpr(
        "string(id div 9999) AS codigo_cliente",
        "id div 60 AS first_category",
        *(f"id % 60 AS {name}" for name in ("second_category", "next_day", "last_day")),
    )
    assert max_partition_share(_extend_to_third_category(transitions)) < 0.3


@pytest.mark.parametrize("query", [model.customer_profile, reports.sales_cube])
def test_staging_table_is_scanned_at_most_twice(spark, data_dirs, query):
    plan = explain_plan(query(spark, data_dirs["odd"]), "simple")
    assert plan.count("FileScan") <= 2 and "ObjectHashAggregate" not in plan


def test_fact_plan_has_no_shuffle_or_python_udfs(spark, data_dirs):
    plan = explain_plan(model.fact_sales(spark, data_dirs["odd"]))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_lines_are_hash_aggregated_before_category_collation(spark, data_dirs):
    plan = explain_plan(model.dim_product(spark, data_dirs["odd"]), "simple")
    assert re.findall(r"\w+Aggregate", plan)[-1] == "HashAggregate"


def test_report_scan_prunes_unused_columns(spark, data_dirs):
    plan = explain_plan(reports.lifecycle_segment_summary(spark, data_dirs["odd"]))
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    expected = [
        "ts_order",
        "cd_customer",
        "vl_price",
        "qt_ordered_units",
        "qt_returned_units",
    ]
    assert re.findall(r"(\w+):", read_schema) == expected


def test_restatement_pushes_down_date_filter(spark, data_dirs):
    plan = explain_plan(restatement_diff(spark, data_dirs["sf0.001"]))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts_order,2024-12\)", plan)


def test_top_products_applies_window_group_limit_before_final_shuffle(spark, data_dirs):
    plan = explain_plan(
        reports.top_products_per_store(spark, data_dirs["odd"]), "simple"
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)
