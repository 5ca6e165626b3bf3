"""Approximate queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.model import queries as model
from tillstar.model.inputs import load_fact_and_products
from tillstar.sketches import buyers, sales
from tillstar.sources.folders import resolve_output_folder
from tillstar.sources.tables import StoredTable


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist buyer sketches per store and year, then compute all rollups from them."""
    sketch_table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/buyer_sketches"
    )
    sketch_table.replace(buyers.buyer_sketches(model.fact_sales(spark, data_dir)))
    return buyers.distinct_buyers(sketch_table.read())


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of categories."""
    return buyers.category_overlap(*load_fact_and_products(spark, data_dir))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value, per store and chain-wide."""
    return sales.ticket_quantiles(model.fact_sales(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently sold products per year."""
    return sales.best_sellers(model.fact_sales(spark, data_dir))
