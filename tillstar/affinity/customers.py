"""Sequential pattern mining over purchased categories, and customer record linkage."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.model.dimensions import with_category
from tillstar.model.fact import (
    HAS_CUSTOMER,
    HAS_ORDER,
    HAS_PRODUCT,
    IS_DATED,
    IS_SALE,
    only,
)
from tillstar.operators.graph import find_connected_components
from tillstar.operators.joins import lookup_join, repartition_for_fanout, tiled_join
from tillstar.operators.lineage import materialize


def category_purchase_paths(
    fact_df: DataFrame,
    products_df: DataFrame,
    min_customers: int = 2,
    min_support: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Return frequent sequences of two or three categories bought on strictly increasing dates.

    A customer matches A, B, C if the first B after their first A precedes their last C, which
    avoids a self-join of individual purchases. Length-2 sequences are counted first. A length-3
    sequence requires both A, B and A, C to be frequent, and candidate generation is partitioned
    by customer and first category.
    """
    sales_df = only(fact_df, IS_SALE, HAS_CUSTOMER, HAS_PRODUCT, IS_DATED)
    purchases_df = materialize(
        with_category(sales_df, products_df)
        .groupBy("codigo_cliente", "categoria")
        .agg(F.sort_array(F.collect_set("data_emissao")).alias("days"))
    )
    customer_count = purchases_df.select("codigo_cliente").distinct().count()
    is_frequent = (
        f"count >= {max(min_customers, math.ceil(customer_count * min_support))}"
    )
    frequent_df = lookup_join(
        purchases_df,
        purchases_df.groupBy("categoria").count().filter(is_frequent),
        "categoria",
        "semi",
    )

    first_purchases_df = frequent_df.selectExpr(
        "codigo_cliente", "categoria AS first_category", "days[0] AS since"
    )
    transitions_df = materialize(
        tiled_join(first_purchases_df, frequent_df, ["codigo_cliente"])
        .filter("since < element_at(days, -1)")
        .selectExpr(
            "codigo_cliente",
            "first_category",
            "categoria AS second_category",
            "filter(days, day -> day > since)[0] AS next_day",
            "element_at(days, -1) AS last_day",
        )
    )
    pair_keys = ["first_category", "second_category"]
    pairs_df = materialize(
        transitions_df.groupBy(*pair_keys).count().filter(is_frequent)
    )
    candidates_df = _extend_to_third_category(
        lookup_join(transitions_df, pairs_df, pair_keys, "semi")
    )
    triples_df = (
        candidates_df.groupBy(*pair_keys, "third_category").count().filter(is_frequent)
    )
    paths_df = triples_df.unionByName(pairs_df, allowMissingColumns=True)
    return paths_df.withColumnRenamed("count", "customers")


def _extend_to_third_category(transitions_df: DataFrame) -> DataFrame:
    group_keys = ["codigo_cliente", "first_category"]
    later_categories = "filter(steps, step -> step.last_day > next_day).second_category"
    return (
        repartition_for_fanout(transitions_df, *group_keys)
        .groupBy(*group_keys)
        .agg(
            F.expr("collect_list(struct(second_category, next_day, last_day)) AS steps")
        )
        .selectExpr("first_category", "steps", "inline(steps)")
        .selectExpr(
            "first_category",
            "second_category",
            f"explode({later_categories}) AS third_category",
        )
    )


def linked_customer_groups(fact_df: DataFrame) -> DataFrame:
    """Assign each known customer to a connected component based on shared order codes.

    Each customer on an order is linked to that order's minimum customer code, which connects them
    without generating all pairs. The group ID is the minimum customer code in the component.
    """
    known_df = only(fact_df, HAS_CUSTOMER)
    shared_orders_df = (
        only(known_df, HAS_ORDER)
        .groupBy("pedido")
        .agg(
            F.min("codigo_cliente").alias("smallest"),
            F.max("codigo_cliente").alias("largest"),
        )
        .filter("smallest < largest")
    )
    edges_df = lookup_join(known_df, shared_orders_df, "pedido", "inner").select(
        "codigo_cliente", "smallest"
    )
    components_df = find_connected_components(edges_df).toDF(
        "codigo_cliente", "group_id"
    )
    sizes_df = components_df.groupBy("group_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    linked_df = lookup_join(components_df, sizes_df, "group_id").union(
        sizes_df.select("group_id", "*")
    )
    return (
        known_df.select("codigo_cliente")
        .distinct()
        .join(linked_df, "codigo_cliente", "left")
        .selectExpr(
            "codigo_cliente",
            "coalesce(group_id, codigo_cliente) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
