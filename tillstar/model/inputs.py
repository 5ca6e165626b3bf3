"""Load model tables that queries often use together, from a shared staging DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.model.dimensions import dim_product
from tillstar.model.fact import fact_sales
from tillstar.sources.datasets import read_staging


def load_fact_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the sales fact table and the product dimension for ``data_dir``."""
    staging = read_staging(spark, data_dir)
    return fact_sales(staging), dim_product(staging)
