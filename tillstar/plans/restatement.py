"""Apply an extract that restates whole months. It covers each month in which it has a dated row."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import parse_date
from tillstar.functions.numeric import total
from tillstar.model.fact import with_fact_columns
from tillstar.schema import LINE_COLUMNS, LINE_SCHEMA, conform_to_schema
from tillstar.sources.tables import PartitionedTable, StoredTable

logger = logging.getLogger(__name__)


def restatement_diff(current: DataFrame, restated: DataFrame) -> DataFrame:
    """Return the lines whose occurrence count the extract would change, with old and new counts."""
    new = _with_month(restated).filter("sales_month IS NOT NULL")
    # Safe to collect: at most one value per calendar month.
    months = new.select(F.substring("ts_order", 1, 7)).distinct().collect()
    covered_months = sorted(month for (month,) in months)
    # A range filter on the raw string is pushed down to the scan, which can then skip older data.
    range_filter = (
        f"ts_order BETWEEN '{covered_months[0]}' AND '{covered_months[-1]}-99'"
        if covered_months
        else "false"
    )
    old = _with_month(
        current.filter(range_filter).filter(
            F.substring("ts_order", 1, 7).isin(covered_months)
        )
    )
    combined = old.withColumn("is_new", F.lit(False)).union(
        new.withColumn("is_new", F.lit(True))
    )
    return (
        combined.filter("sales_month IS NOT NULL")
        .groupBy(*LINE_COLUMNS)
        .agg(
            F.expr("count_if(NOT is_new) AS old_copies"),
            F.expr("count_if(is_new) AS new_copies"),
        )
        .filter("old_copies <> new_copies")
    )


class MonthlySales:
    """Order lines partitioned by month, so a restatement overwrites only the months it covers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.lines = PartitionedTable(spark, f"{folder}/sales_by_month", "sales_month")
        self.quarantine = StoredTable(spark, f"{folder}/undated_restated_lines")

    def load(self, lines: DataFrame) -> int:
        """Overwrite the table with ``lines``. Undated lines go to the null month partition."""
        return self.lines.replace(
            _with_month(lines).withColumn("restated", F.lit(False))
        )

    def restate(self, restated: DataFrame) -> int:
        """Atomically overwrite the covered months. Undated rows have no month and are quarantined."""
        rows = _with_month(restated)
        undated = rows.filter("sales_month IS NULL").drop("sales_month")
        num_quarantined = self.quarantine.replace(
            undated.withColumn("reason", F.lit("no valid order day"))
        )
        dated = rows.filter("sales_month IS NOT NULL").withColumn(
            "restated", F.lit(True)
        )
        num_written = self.lines.replace_partitions(dated)
        logger.info(
            "months restated: %d rows written, %d set aside",
            num_written,
            num_quarantined,
        )
        return num_written

    def summary(self) -> DataFrame:
        """Return each stored month's line count, order count, net revenue and restated flag."""
        return (
            with_fact_columns(self.lines.read())
            .groupBy("sales_month", "restated")
            .agg(
                F.count("*").alias("lines"),
                F.count_distinct("pedido").alias("orders"),
                total("vlr_venda").alias("revenue"),
            )
        )


def _with_month(lines: DataFrame) -> DataFrame:
    month = F.trunc(parse_date("ts_order"), "month")
    return conform_to_schema(lines, LINE_SCHEMA).withColumn("sales_month", month)
