"""Query entry points that build the model tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.model import customers, dimensions, fact, lifecycle, orders, spellings
from tillstar.sources.datasets import read_staging


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line as sale, return or review, and compute its signed amounts and margin."""
    return fact.fact_sales(read_staging(spark, data_dir))


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension from distinct store and province pairs."""
    return dimensions.dim_store(read_staging(spark, data_dir))


def dim_store_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension, merging names that differ only in case or accents."""
    return spellings.dim_store_folded(read_staging(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with one category per product."""
    return dimensions.dim_product(read_staging(spark, data_dir))


def dim_product_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, merging SKUs that differ only in case or accents."""
    return dimensions.dim_product(
        spellings.fold_keys(read_staging(spark, data_dir), ["cd_sku"])
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: each identified customer with their lifecycle label."""
    return dimensions.dim_customer(fact_sales(spark, data_dir))


def order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's purchases, adding the previous order and the days since it."""
    return orders.order_sequence(fact_sales(spark, data_dir))


def order_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag discounted orders and attribute each order to a customer."""
    return orders.order_discount(fact_sales(spark, data_dir))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's date range, basket size, revenue, profit and status."""
    return orders.order_summary(fact_sales(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full customer profile, with one row per customer."""
    return customers.customer_profile(fact_sales(spark, data_dir))


def customer_profile_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer profiles from manually entered lines, ignoring case and accents in keys."""
    return spellings.customer_profile_folded(
        read_staging(spark, data_dir, "sales_handkeyed")
    )


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lifetime and yearly revenue, returns and order count."""
    return customers.customer_totals(fact_sales(spark, data_dir))


def customer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each customer is active, new, recurring, reactivated, lost or refunded."""
    return lifecycle.customer_lifecycle(fact_sales(spark, data_dir))


def customer_purchase_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean days between each customer's purchases."""
    return customers.customer_purchase_gap(fact_sales(spark, data_dir))


def customer_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store and date of each customer's first and last activity."""
    return customers.customer_first_last(fact_sales(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each customer bought again within 30 to 365 days of their first activity."""
    return customers.customer_retention(fact_sales(spark, data_dir))


def customer_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's share of discounted orders and flag discount-driven customers."""
    return customers.customer_discount(fact_sales(spark, data_dir))
