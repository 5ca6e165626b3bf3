"""Market basket analysis. A basket is the set of products sold under one order code."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.numeric import ratio
from tillstar.model.fact import HAS_CUSTOMER, HAS_ORDER, HAS_PRODUCT, IS_SALE, only
from tillstar.operators.graph import co_membership_pagerank
from tillstar.operators.lineage import IterationMaterializer, materialize_with_metrics
from tillstar.operators.pairs import JaccardSimilarityJoin


def basket_pairs(fact_df: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with confidence and lift."""
    items_df = _basket_items(fact_df)
    return (
        JaccardSimilarityJoin(items_df, min_baskets)
        .pairs()
        .select("item_a", "item_b", "shared", "groups_a", "groups_b")
        .toDF("sku_a", "sku_b", "baskets", "baskets_a", "baskets_b")
        .withColumn("confidence_a_to_b", ratio("baskets", "baskets_a"))
        .withColumn("confidence_b_to_a", ratio("baskets", "baskets_b"))
        .withColumn(
            "lift",
            ratio(f"{_count_baskets(items_df)} * confidence_a_to_b", "baskets_b"),
        )
    )


def similar_products(
    fact_df: DataFrame, min_buyers: int = 3, min_similarity: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Return product pairs whose known buyers meet the overlap count and Jaccard thresholds."""
    sales_df = only(fact_df, IS_SALE, HAS_CUSTOMER, HAS_PRODUCT)
    purchases_df = sales_df.selectExpr(
        "codigo_cliente AS grp", "sku AS item"
    ).distinct()
    pairs_df = JaccardSimilarityJoin(purchases_df, min_buyers, min_similarity).pairs()
    return pairs_df.selectExpr(
        "item_a AS sku_a",
        "item_b AS sku_b",
        "shared AS shared_buyers",
        "shared / (groups_a + groups_b - shared) AS similarity",
    )


def product_centrality(
    fact_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the product co-purchase graph, weighted by shared basket count."""
    ranks_df = co_membership_pagerank(_basket_items(fact_df), iterations, damping)
    return ranks_df.withColumnRenamed("item", "sku")


def frequent_baskets(
    fact_df: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(2, 10_000),
) -> DataFrame:
    """Return all frequent itemsets of two or more products, with no limit on itemset size.

    Itemsets grow by one product per iteration: the union of two frequent itemsets that differ only
    in their last product is frequent if it meets the support threshold. Each iteration is therefore
    a frequent-pair search. Unlike FP-growth, this avoids a tree as deep as the largest basket.
    """
    items_df = _basket_items(fact_df)
    basket_count = _count_baskets(items_df)
    min_count = max(min_baskets, math.ceil(basket_count * min_support))
    memberships_df = items_df.selectExpr(
        "struct(grp AS basket) AS grp", "array(item) AS item"
    )
    level_dfs = []
    materializer = IterationMaterializer()
    while True:
        similarity_join = JaccardSimilarityJoin(
            memberships_df, min_count, store=materializer.store
        )
        frequent_df, metrics = materialize_with_metrics(
            similarity_join.pairs(), sets="count(*)"
        )
        level_dfs.append(frequent_df)
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if metrics["sets"] <= len(level_dfs) + 1:
            break
        memberships_df = similarity_join.groups_of(frequent_df).selectExpr(
            "struct(grp.basket, item_a AS stem) AS grp",
            "array_union(item_a, item_b) AS item",
        )
    return reduce(DataFrame.union, level_dfs).select(
        F.expr("array_union(item_a, item_b) AS skus"),
        F.expr("size(item_a) + 1 AS set_size"),
        F.expr("shared AS baskets"),
        ratio("shared", str(basket_count)).alias("support"),
    )


def _basket_items(fact_df: DataFrame) -> DataFrame:
    sales_df = only(fact_df, IS_SALE, HAS_ORDER, HAS_PRODUCT)
    return sales_df.selectExpr("pedido AS grp", "sku AS item").distinct()


def _count_baskets(items_df: DataFrame) -> int:
    return items_df.select("grp").distinct().count()
