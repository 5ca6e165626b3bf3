"""Entry points for loading and validating the extract tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from tillstar.ingest.frames import load_frame, load_parquet_files
from tillstar.ingest.inspection import profile_columns, validate_sheets
from tillstar.sources.datasets import read_sheet_rows, read_table, table_path
from tillstar.sources.folders import resolve_output_folder
from tillstar.sources.tables import StoredTable


def frame_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the columnar extract ``extract_frames`` and return the staging table."""
    output_path = resolve_output_folder(spark, output_dir)
    staging = StoredTable(spark, f"{output_path}/sales_raw")
    quarantine = StoredTable(spark, f"{output_path}/rejected_rows")
    load_frame(read_table(spark, data_dir, "extract_frames"), staging, quarantine)
    return staging.read()


def parquet_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the Parquet files of ``sales_restated``, which has no ids, in file and row order."""
    output_path = resolve_output_folder(spark, output_dir)
    staging = StoredTable(spark, f"{output_path}/sales_raw")
    quarantine = StoredTable(spark, f"{output_path}/rejected_rows")
    load_parquet_files(table_path(data_dir, "sales_restated"), staging, quarantine)
    return staging.read()


def extract_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the validation errors for each file in ``extract_rows`` and whether it would load."""
    quarantine = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/faulty_rows"
    )
    return validate_sheets(read_sheet_rows(spark, data_dir), quarantine)


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the inferred cell types at each column position of ``extract_rows``."""
    return profile_columns(read_sheet_rows(spark, data_dir))
