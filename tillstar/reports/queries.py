"""Query entry points for running reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.model import queries as model
from tillstar.model.dimensions import dim_customer, dim_product
from tillstar.model.inputs import load_fact_and_products
from tillstar.reports import cohorts, products, returns, sales, segments, stores
from tillstar.sources.datasets import read_staging
from tillstar.sources.folders import resolve_output_folder
from tillstar.sources.tables import StoredTable


def lifecycle_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and revenue for new, recurring, reactivated and lost customers."""
    return segments.lifecycle_segment_summary(model.fact_sales(spark, data_dir))


def lifecycle_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year customer transitions between lifecycle segments."""
    return segments.lifecycle_transitions(model.fact_sales(spark, data_dir))


def discount_customer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare discount-driven customers with other customers in each lifecycle segment."""
    return segments.discount_customer_comparison(
        model.customer_profile(spark, data_dir)
    )


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate anchor-year sales by lifecycle segment, category and store."""
    fact, categories = load_fact_and_products(spark, data_dir)
    return segments.segment_category_mix(fact, dim_customer(fact), categories)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5."""
    return segments.customer_rfm(model.fact_sales(spark, data_dir))


def store_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by their first and last store."""
    return segments.store_migration(model.customer_first_last(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention at each horizon by the month customers were first seen."""
    return cohorts.cohort_retention(model.fact_sales(spark, data_dir))


def cohort_activity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort matrix of active customers and cumulative revenue per customer."""
    return cohorts.cohort_activity_matrix(model.fact_sales(spark, data_dir))


def retention_by_first_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and lifetime revenue by the customer's first store."""
    return cohorts.retention_by_first_store(model.fact_sales(spark, data_dir))


def purchase_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the days between purchases for each year."""
    return cohorts.purchase_gap_percentiles(model.fact_sales(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily counts of customers active in the last 30, 90 and 365 days."""
    return cohorts.rolling_active_customers(model.fact_sales(spark, data_dir))


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to second purchase, accounting for right-censored customers."""
    return cohorts.repurchase_survival(model.fact_sales(spark, data_dir))


def monthly_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales KPIs for management reporting."""
    return sales.monthly_sales_kpis(model.fact_sales(spark, data_dir))


def revenue_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly list value to profit through discounts, surcharges, returns and cost."""
    return sales.revenue_waterfall(model.fact_sales(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, profit and orders by year, province and category, with all subtotals."""
    staging = read_staging(spark, data_dir)
    return sales.sales_cube(staging, dim_product(staging))


def sales_journal_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every line in time order with a journal number and a running balance."""
    journal = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/sales_journal"
    )
    sales.export_journal(read_staging(spark, data_dir), journal)
    return journal.read()


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by annual net revenue, with margin, average ticket and return rate."""
    return stores.store_scorecard(model.fact_sales(spark, data_dir))


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year same-store sales growth for each month."""
    return stores.same_store_growth(model.fact_sales(spark, data_dir))


def store_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per store with rolling totals."""
    return stores.store_daily_trend(model.fact_sales(spark, data_dir))


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net revenue for each store and year."""
    return stores.top_products_per_store(model.fact_sales(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of net revenue."""
    return products.product_abc_classes(model.fact_sales(spark, data_dir))


def discount_depth_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and profit by category and discount band."""
    return products.discount_depth_bands(*load_fact_and_products(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's sales change by volume, price, new and dropped products."""
    return products.price_volume_bridge(*load_fact_and_products(spark, data_dir))


def list_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's list price history as validity intervals."""
    return products.list_price_history(model.fact_sales(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate for each product and its category."""
    return returns.product_return_rates(*load_fact_and_products(spark, data_dir))


def return_to_sale_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its most likely original sale."""
    return returns.match_returns_to_sales(model.fact_sales(spark, data_dir))


def exchange_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with sales on multiple days and report their original and later revenue."""
    return returns.exchange_orders(model.fact_sales(spark, data_dir))
