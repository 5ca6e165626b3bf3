"""Readers for the input tables in a data folder.

Each table is either a Parquet file or folder named ``<table>.parquet``, or a ``StoredTable``
named ``<table>``. The loaders write the latter.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.schema import (
    CHANGE_SCHEMA,
    LINE_SCHEMA,
    SHEET_ROW_SCHEMA,
    STAGING_SCHEMA,
    conform_to_schema,
)
from tillstar.sources.tables import StoredTable


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a plain Parquet table in a data folder."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its stored schema."""
    stored_table = StoredTable(spark, f"{data_dir}/{table}")
    return (
        stored_table.read()
        if stored_table.exists()
        else spark.read.parquet(table_path(data_dir, table))
    )


def read_staging(
    spark: SparkSession, data_dir: str, table: str = "sales_raw"
) -> DataFrame:
    """Read the staged order lines, each with a unique ``id_item``."""
    return conform_to_schema(read_table(spark, data_dir, table), STAGING_SCHEMA)


def read_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``sales_restated``, a re-extract of recent months without line IDs."""
    return conform_to_schema(read_table(spark, data_dir, "sales_restated"), LINE_SCHEMA)


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``sales_changes``, the change log of inserts, updates and deletes to staging lines."""
    return conform_to_schema(
        read_table(spark, data_dir, "sales_changes"), CHANGE_SCHEMA
    )


def read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``extract_rows``, a delivery whose sheets are already decoded into string cells."""
    return conform_to_schema(
        read_table(spark, data_dir, "extract_rows"), SHEET_ROW_SCHEMA
    )
