"""Build and maintenance jobs for a data folder.

Each job stores its tables in ``output_dir`` and resumes from there when rerun. If ``output_dir`` is
omitted, the job starts from scratch under the cluster's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession
from tillstar.model import queries as model
from tillstar.operators.lineage import materialize
from tillstar.plans import restatement
from tillstar.plans.label_history import LabelHistory
from tillstar.plans.views import describe_views, publish_data_folder
from tillstar.sources.datasets import read_changes, read_restated, read_staging
from tillstar.sources.folders import resolve_output_folder

HISTORY_YEARS = range(2022, 2026)


def publish_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model views over the staging table and return their row and column counts.

    No data is copied. The views reflect later staging loads without being republished.
    """
    publish_data_folder(spark, data_dir)
    return describe_views(spark)


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines the restated extract would add to or remove from the months it covers."""
    return restatement.restatement_diff(
        read_staging(spark, data_dir), read_restated(spark, data_dir)
    )


def restated_months_overwrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the lines partitioned by month, overwrite restated months, and summarize each month."""
    sales = restatement.MonthlySales(spark, resolve_output_folder(spark, output_dir))
    if not sales.lines.exists():
        sales.load(read_staging(spark, data_dir))
    sales.restate(read_restated(spark, data_dir))
    return sales.summary()


def dim_customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each year's lifecycle labels into an SCD type 2 customer dimension."""
    history = LabelHistory(
        spark, f"{resolve_output_folder(spark, output_dir)}/dim_customer_history"
    )
    history.catch_up(model.fact_sales(spark, data_dir), HISTORY_YEARS)
    return history.read()
