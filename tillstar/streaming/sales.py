"""The sales fact table and live revenue aggregates, updated from the POS feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.numeric import total
from tillstar.model.dimensions import dim_customer
from tillstar.model.fact import (
    HAS_CUSTOMER,
    IS_COUNTED,
    IS_DATED,
    IS_TIMED,
    fact_sales,
    only,
    with_fact_columns,
)
from tillstar.model.lifecycle import ANCHOR_YEAR
from tillstar.operators.joins import lookup_join
from tillstar.schema import FEED_SCHEMA, MONEY
from tillstar.sources.tables import KeyedTable, StoredTable, by_hash, by_month
from tillstar.streaming.job import StreamingJob, append_once, exclude_loaded_lines


class FactAppend(StreamingJob):
    """Appends a fact row for each POS line that is not already in the staging table ``history``."""

    NAME = "fact_append"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        history: DataFrame,
        **options,
    ):
        super().__init__(spark, source, folder, **options)
        self.history = history
        self.table = StoredTable(spark, f"{folder}/fact_sales_live")

    def read(self) -> DataFrame:
        """Return the appended rows with the full sales fact schema."""
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        self.table.create_if_absent(fact_sales(self.history).schema)
        return self._each_line_once(self._feed(), self.table, self._append)

    def _append(self, lines: DataFrame, batch_id: int) -> None:
        self.table.append(
            fact_sales(exclude_loaded_lines(lines, self.history)), batch=batch_id
        )


class HourlyStoreSales(StreamingJob):
    """Maintains line counts, units and revenue per store and order hour.

    Sales and returns that have no order time, or are received over ``max_delay_hours`` after it,
    are quarantined in ``set_aside``. Lateness is computed from each line's own timestamps rather
    than a watermark, so the result does not depend on arrival order.
    """

    NAME = "hourly_sales"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        max_delay_hours: int = 72,
        **options,
    ):
        super().__init__(spark, source, folder, **options)
        self.max_delay_hours = max_delay_hours
        key = "ident_loja", "hour_start"
        self.table = KeyedTable(
            spark, f"{folder}/store_hourly_sales", key, by_month("hour_start")
        )
        self.set_aside = StoredTable(spark, f"{folder}/late_lines")

    def read(self) -> DataFrame:
        """Return the metrics for every hour so far, including hours that are still open."""
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        deadline = f"data_hora_emissao + INTERVAL {self.max_delay_hours} HOURS"
        reason = f"if({IS_TIMED}, if(ts_received > {deadline}, 'late', NULL), 'untimed') AS reason"
        sales_and_returns = only(with_fact_columns(self._feed()), IS_COUNTED)
        lines = sales_and_returns.selectExpr(*FEED_SCHEMA.names, reason)
        self.set_aside.create_if_absent(lines.schema)
        self.table.create_if_absent(self._figures(lines).schema)
        return self._each_line_once(lines, self.table, self._add)

    def _add(self, lines: DataFrame, batch_id: int) -> None:
        append_once(self.set_aside, lines.filter("reason IS NOT NULL"), batch_id)
        metrics = self._figures(lines.filter("reason IS NULL"))
        existing = self.table.read_matching(metrics.select(*self.table.key).distinct())
        sums = (total(name).alias(name) for name in ("lines", "units", "revenue"))
        self.table.upsert(
            existing.union(metrics).groupBy(*self.table.key).agg(*sums), batch=batch_id
        )

    @staticmethod
    def _figures(lines: DataFrame) -> DataFrame:
        hour = "to_timestamp_ntz(data_emissao) + make_dt_interval(0, hour(data_hora_emissao))"
        metric_exprs = "1L AS lines", "qtd_venda AS units", "vlr_venda AS revenue"
        return fact_sales(lines).selectExpr(
            "ident_loja", f"{hour} AS hour_start", *metric_exprs
        )


class SegmentSales(StreamingJob):
    """Maintains daily line counts and revenue by the customer's lifecycle label in ``history``."""

    NAME = "segment_sales"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        history: DataFrame,
        anchor_year: int = ANCHOR_YEAR,
        **options,
    ):
        super().__init__(spark, source, folder, **options)
        self.history = history
        self.anchor_year = anchor_year
        self.labels = KeyedTable(
            spark,
            f"{folder}/segment_labels",
            ["codigo_cliente"],
            by_hash("codigo_cliente"),
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/segment_sales",
            ["sales_day", "qualificacao"],
            by_month("sales_day"),
        )

    def read(self) -> DataFrame:
        """Return the daily metrics. Anonymous and new customers have a null label."""
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        if not self.labels.exists():
            customer_lines = only(fact_sales(self.history), HAS_CUSTOMER)
            self.labels.replace(dim_customer(customer_lines, self.anchor_year))
        self.table.create_if_absent(
            f"sales_day date, qualificacao string, lines bigint, revenue {MONEY}"
        )
        sales_and_returns = only(fact_sales(self._feed()), IS_COUNTED, IS_DATED)
        metric_exprs = (
            "data_emissao AS sales_day",
            "1L AS lines",
            "vlr_venda AS revenue",
        )
        lines = sales_and_returns.selectExpr("id_item", "codigo_cliente", *metric_exprs)
        return self._each_line_once(lines, self.table, self._add)

    def _add(self, lines: DataFrame, batch_id: int) -> None:
        labels = self.labels.read_matching(lines.select("codigo_cliente").distinct())
        existing = self.table.read_matching(lines.select("sales_day").distinct())
        totals = (
            existing.union(
                lookup_join(lines, labels, "codigo_cliente").select(*existing.columns)
            )
            .groupBy(*self.table.key)
            .agg(total("lines").alias("lines"), total("revenue").alias("revenue"))
        )
        self.table.upsert(totals, batch=batch_id)
