"""Validate and profile a delivery of decoded sheet rows before loading it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.cells import present
from tillstar.functions.dates import parse_date
from tillstar.ingest.cleaning import clean_delivery
from tillstar.operators.joins import lookup_join
from tillstar.operators.lineage import materialize
from tillstar.sources.tables import StoredTable

CELL_CLASSES = ("missing", "whole", "decimal", "date", "text")


def validate_sheets(sheet_rows: DataFrame, quarantine: StoredTable) -> DataFrame:
    """Return each file's error counts by type and whether it would load.

    Invalid rows are written to ``quarantine``. Every row is first validated as data, so only the
    few flagged rows need a join to identify and exempt headers.
    """
    delivery = sheet_rows.selectExpr("*", "1 AS position", "string(NULL) AS file_fault")
    validation_columns = [
        "wrong_width",
        "number_faults",
        "length_faults",
        "bad_time",
        "reason",
    ]
    rows = materialize(
        clean_delivery(delivery).select("file_name", "row_no", *validation_columns)
    )
    file_stats = rows.groupBy("file_name").agg(
        F.min("row_no").alias("header_no"), F.expr("count(*) - 1 AS data_rows")
    )
    flagged_rows = lookup_join(
        rows.filter("reason IS NOT NULL OR bad_time"), file_stats, "file_name"
    )
    error_rows = flagged_rows.filter("wrong_width OR row_no > header_no")
    quarantine.replace(
        error_rows.filter("reason IS NOT NULL").select("file_name", "row_no", "reason")
    )
    error_counts = error_rows.groupBy("file_name").agg(
        F.count_if("wrong_width").alias("width_faults"),
        F.sum("number_faults").alias("number_faults"),
        F.sum("length_faults").alias("length_faults"),
        F.count_if("bad_time").alias("bad_times"),
    )
    return (
        file_stats.drop("header_no")
        .join(error_counts, "file_name", "left")
        .fillna(0)
        .withColumn(
            "accepted", F.expr("width_faults + number_faults + length_faults = 0")
        )
    )


def profile_columns(sheet_rows: DataFrame) -> DataFrame:
    """Return inferred type counts, distinct count and maximum length for each column position.

    Cells are grouped by value first, so each distinct value is classified once. Headers are
    excluded by subtracting them from the counts, which avoids joining every row to its file.
    """
    inferred_type = (
        F.when(F.isnull("value"), "missing")
        .when(F.expr(r"value RLIKE r'^-?\d+\z'"), "whole")
        .when(F.expr(r"value RLIKE r'^-?\d++\.\d+\z'"), "decimal")
        .when(parse_date("value").isNotNull(), "date")
        .otherwise("text")
    )
    headers = sheet_rows.groupBy("file_name").agg(
        F.min_by("cells", "row_no").alias("cells")
    )
    return (
        sheet_rows.selectExpr("cells", "1 AS sign")
        .union(headers.selectExpr("cells", "-1"))
        .select(F.posexplode("cells").alias("index", "cell"), "sign")
        .groupBy(F.expr("index + 1 AS column_no"), present("cell").alias("value"))
        .agg(F.sum("sign").alias("count"))
        .filter("count > 0")
        .withColumn("cell_class", inferred_type)
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("cells"),
            *(
                F.expr(f"sum(if(cell_class = '{name}', count, 0)) AS {name}_cells")
                for name in CELL_CLASSES
            ),
            F.count("value").alias("distinct_values"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
