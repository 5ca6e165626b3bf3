"""Approximate distinct customer counts. Codes are hashed because sketches ignore empty strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.model.dimensions import with_category
from tillstar.model.fact import (
    HAS_CUSTOMER,
    HAS_PRODUCT,
    HAS_STORE,
    IS_DATED,
    IS_SALE,
    only,
)
from tillstar.operators.lineage import materialize_with_metrics
from tillstar.operators.pairs import tiled_pairs

# 2**14 registers (HLL) or entries (theta) give a standard error of about 0.8%.
SKETCH_SIZE_LOG2 = 14
# Theta sketches can reach 128 KB, so keep the tiles small when generating pairs.
SKETCHES_PER_TILE = 32


def buyer_sketches(fact: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` (at most 16 KB) of known buyers per store and year."""
    return (
        only(fact, IS_SALE, HAS_CUSTOMER, HAS_STORE, IS_DATED)
        .groupBy("ident_loja", F.year("data_emissao").alias("sales_year"))
        .agg(
            F.hll_sketch_agg(F.xxhash64("codigo_cliente"), SKETCH_SIZE_LOG2).alias(
                "sketch"
            )
        )
    )


def distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by store and year from ``buyer_sketches``; null marks a rollup."""
    return sketches.cube("ident_loja", "sales_year").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers")
    )


def category_overlap(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate, for each category pair, how many known customers bought both and either.

    Each category is aggregated to a single theta sketch before pairs are generated.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("codigo_cliente"), SKETCH_SIZE_LOG2)
    sales = with_category(only(fact, IS_SALE, HAS_CUSTOMER, HAS_PRODUCT), products)
    sketches, metrics = materialize_with_metrics(
        sales.groupBy(F.expr("categoria AS item")).agg(sketch.alias("buyers")),
        count="count(*)",
    )
    num_tiles = metrics["count"] // SKETCHES_PER_TILE + 1
    intersection_sql = "theta_sketch_estimate(theta_intersection(a.buyers, b.buyers))"
    union_sql = (
        f"theta_sketch_estimate(theta_union(a.buyers, b.buyers, {SKETCH_SIZE_LOG2}))"
    )
    categories = sketches.selectExpr("*", "0 AS grp", f"{num_tiles} AS tiles")
    return tiled_pairs(categories, "buyers").selectExpr(
        "a.item AS category_a",
        "b.item AS category_b",
        f"least({intersection_sql}, {union_sql}) AS shared_buyers",
        f"{union_sql} AS either_buyers",
    )
