"""Entry points for running affinity queries on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.affinity import baskets, customers
from tillstar.model import queries as model
from tillstar.model.inputs import load_fact_and_products


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought together, with confidence and lift, for cross-selling."""
    return baskets.basket_pairs(model.fact_sales(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar products by the Jaccard similarity of their buyers."""
    return baskets.similar_products(model.fact_sales(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify anchor products using PageRank on the co-purchase graph."""
    return baskets.product_centrality(model.fact_sales(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets as candidates for product bundles."""
    return baskets.frequent_baskets(model.fact_sales(spark, data_dir))


def category_purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent category sequences in customer purchase histories."""
    return customers.category_purchase_paths(*load_fact_and_products(spark, data_dir))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify households and duplicate accounts by linking customers that share order codes."""
    return customers.linked_customer_groups(model.fact_sales(spark, data_dir))
