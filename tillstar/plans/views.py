"""Publish the model as SQL views for analysts and reporting tools."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillstar.model.tables import MODEL_TABLES, ModelRules
from tillstar.schema import STAGING_SCHEMA, conform_to_schema
from tillstar.sources.catalog import parquet_table_ref
from tillstar.sources.datasets import table_path
from tillstar.sources.folders import qualify_path
from tillstar.sources.tables import StoredTable


def publish_views(
    spark: SparkSession,
    staging_table: str,
    rules: ModelRules = ModelRules(),
    schema: str | None = None,
) -> None:
    """Create or replace the six model views over ``staging_table``, a SQL table identifier.

    The views are persistent if a catalog ``schema`` is given, and temporary otherwise. Each view
    stores only its query, which does not depend on the current contents of the staging table.
    """
    conform_to_schema(spark.table(staging_table), STAGING_SCHEMA)
    view_type, prefix = ("VIEW", f"{schema}.") if schema else ("TEMPORARY VIEW", "")
    if schema:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for table in MODEL_TABLES:
        query = table.query(
            prefix + table.source if table.source else staging_table, rules
        )
        spark.sql(f"CREATE OR REPLACE {view_type} {prefix}{table.name} AS {query}")


def publish_data_folder(
    spark: SparkSession,
    data_dir: str,
    rules: ModelRules = ModelRules(),
    schema: str | None = None,
) -> None:
    """Run ``publish_views`` on a data folder's ``sales_raw`` table.

    Later loads become visible through the views in every session as soon as they complete.
    """
    stored_table = StoredTable(spark, f"{data_dir}/sales_raw")
    table_name = parquet_table_ref(spark, table_path(data_dir, "sales_raw"))
    if stored_table.exists():
        # The suffix avoids name collisions between staging tables from different data folders.
        folder_id = uuid.uuid5(
            uuid.NAMESPACE_URL, qualify_path(spark, stored_table.path)
        ).hex[:12]
        target_schema = schema or spark.catalog.currentDatabase()
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {target_schema}")
        table_name = f"{target_schema}.sales_raw_{folder_id}"
        stored_table.expose(table_name)
    publish_views(spark, table_name, rules, schema)


def describe_views(spark: SparkSession) -> DataFrame:
    """Query the row and column counts of each model view."""
    count_queries = [
        f"SELECT '{table.name}' AS view_name, count(*) AS row_count,"
        f" {len(spark.table(table.name).columns)} AS column_count FROM {table.name}"
        for table in MODEL_TABLES
    ]
    return spark.sql(" UNION ALL ".join(count_queries))
