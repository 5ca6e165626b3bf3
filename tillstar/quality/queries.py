"""Query entry points for running data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.model import queries as model
from tillstar.quality import lines, prices
from tillstar.sources.datasets import read_staging
from tillstar.sources.folders import resolve_output_folder
from tillstar.sources.tables import StoredTable


def completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line completeness by store and month."""
    return lines.completeness_report(read_staging(spark, data_dir))


def review_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write lines that are neither sales nor returns to the review table and return it."""
    review_table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/review_lines"
    )
    review_table.replace(lines.review_lines(read_staging(spark, data_dir)))
    return review_table.read()


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate lines and the excess revenue they add."""
    return lines.duplicate_lines(read_staging(spark, data_dir))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products, stores and orders with conflicting values across lines."""
    return lines.key_conflicts(read_staging(spark, data_dir))


def cost_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing costs from each product's cost history and recompute gross profit."""
    return prices.backfill_costs(model.fact_sales(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced far above or below the product's median price."""
    return prices.find_price_outliers(model.fact_sales(spark, data_dir))
