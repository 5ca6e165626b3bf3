"""Load columnar extracts whose schema was inferred by the exporting tool."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from tillstar.functions.cells import plain_digits
from tillstar.ingest.cleaning import TEXT_COLUMNS, clean_lines, reasons
from tillstar.ingest.staging import (
    LoadReport,
    Target,
    bind_by_position,
    replace_staging,
    set_aside,
)
from tillstar.operators.lineage import materialized
from tillstar.operators.running import with_running_columns
from tillstar.schema import LINE_COLUMNS, LINE_SCHEMA, STAGING_SCHEMA
from tillstar.settings import FILE_SCAN_CONF, preferring
from tillstar.sources.deliveries import ExtractFolder
from tillstar.sources.folders import escape_glob
from tillstar.sources.parquet_files import read_parquet_extracts
from tillstar.sources.tables import StoredTable

_POSITION_COLUMNS = ("file_name", "row_no")


def load_frame(
    extract: DataFrame,
    staging: Target,
    quarantine: StoredTable,
    *,
    order_by: str = "row_id",
    strict: bool = False,
    time_formats: Sequence[str] = (),
) -> LoadReport:
    """Overwrite the staging table with an extract's valid rows, numbered in ``order_by`` order.

    ``order_by`` must be unique, and the other columns must be the 12 line columns. Each row is
    validated independently; rejected rows are quarantined with their values as strings.
    """
    rows = bind_by_position(extract, order_by).selectExpr("*", "string(NULL) AS fault")
    return _load_rows(rows, [order_by], staging, quarantine, strict, time_formats)


def load_parquet_files(
    folder: str | ExtractFolder, staging: Target, quarantine: StoredTable, **options
) -> LoadReport:
    """Load Parquet files of any size that share one schema.

    Works like ``load_frame``, with rows numbered in file and row order.
    """
    spark = staging.spark
    folder = ExtractFolder.of(folder)
    files = folder.scan(spark, spark.read.format("binaryFile"), "path")
    first_path = files.agg(F.min("path")).first()[0]
    schema = (
        spark.read.parquet(escape_glob(first_path)).schema
        if first_path
        else LINE_SCHEMA
    )
    reader = spark.read.format("parquet").schema(schema)
    raw_rows = folder.scan(spark, reader, "_metadata.row_index + 1 AS row_no", "*")
    unread_files = folder.unread_files(files, if_empty="unreadable: the file is empty")
    rows = bind_by_position(raw_rows, *_POSITION_COLUMNS).unionByName(
        unread_files, allowMissingColumns=True
    )
    return _load_rows(rows, _POSITION_COLUMNS, staging, quarantine, **options)


def load_mixed_parquet_files(
    folder: str | ExtractFolder, staging: Target, quarantine: StoredTable, **options
) -> LoadReport:
    """Load Parquet files with differing schemas.

    Works like ``load_parquet_files``. A corrupt or malformed file is quarantined in full.
    """
    with preferring(staging.spark, FILE_SCAN_CONF):
        rows = read_parquet_extracts(staging.spark, ExtractFolder.of(folder))
        return _load_rows(rows, _POSITION_COLUMNS, staging, quarantine, **options)


def _load_rows(
    extract: DataFrame,
    place: Sequence[str],
    staging: Target,
    quarantine: StoredTable,
    strict: bool = False,
    time_formats: Sequence[str] = (),
) -> LoadReport:
    """Load the line columns, ordered by ``place``. ``fault`` holds any upstream error for a row."""
    cleaned = _clean_frame(extract, time_formats)
    with materialized(cleaned.select(*place, "reason", "cells", *LINE_COLUMNS)) as rows:
        invalid_rows = rows.filter("reason IS NOT NULL").select(
            *place, "reason", "cells"
        )
        rejected = set_aside(invalid_rows, quarantine, strict)
        valid_rows = rows.filter("reason IS NULL").select(*place, *LINE_COLUMNS)
        lines = with_running_columns(valid_rows, place, sums={"id_item": "1"})
        return replace_staging(lines.select(*STAGING_SCHEMA.names), staging, rejected)


def _clean_frame(extract: DataFrame, time_formats: Sequence[str]) -> DataFrame:
    """Cast the line columns to strings and apply the cell cleaning rules.

    Floats are formatted in their shortest decimal form, so 1.23455 rounds up as expected.
    NaN is treated as a missing value and infinity as an invalid number.
    """
    numeric_code_columns = [
        name
        for name in TEXT_COLUMNS
        if isinstance(extract.schema[name].dataType, FractionalType)
    ]
    string_casts = {name: F.expr(f"string({name})") for name in LINE_COLUMNS}
    string_casts |= {name: plain_digits(name) for name in numeric_code_columns}
    infinity_checks = {
        f"{name} is infinite": f"abs({name}) = double('inf')"
        for name in numeric_code_columns
    }
    string_rows = extract.withColumns(
        string_casts | {"_infinite": reasons(infinity_checks)}
    )
    return (
        clean_lines(
            string_rows.withColumn("cells", F.array(*LINE_COLUMNS)), time_formats
        )
        .withColumn("reason", F.coalesce("fault", "reason", "_infinite"))
        .withColumn("cells", F.expr("if(reason IS NULL, NULL, cells)"))
    )
