"""Sessionization of each customer's lines at a store into visits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.dates import wall_clock_seconds
from tillstar.functions.numeric import total
from tillstar.model.fact import HAS_CUSTOMER, IS_TIMED, fact_sales, only
from tillstar.operators.joins import lookup_join
from tillstar.operators.lineage import materialized
from tillstar.sources.tables import KeyedTable, by_month
from tillstar.streaming.job import StreamingJob, append_once

VISIT_GAP_MINUTES = 30
_VISIT_KEYS = ["codigo_cliente", "loja"]


def visit_lines(fact: DataFrame) -> DataFrame:
    """Select lines of any transaction type that have a customer, a timestamp and a store."""
    return only(fact, HAS_CUSTOMER, IS_TIMED, "loja IS NOT NULL").selectExpr(
        "id_item",
        *_VISIT_KEYS,
        "data_emissao",
        "data_hora_emissao AS moment",
        "pedido",
        "vlr_venda",
    )


def sessionize_visits(
    lines: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES
) -> DataFrame:
    """Group ``visit_lines`` output into visits, splitting on gaps longer than ``gap_minutes``.

    Lines in the same gap-sized time bucket always belong to the same visit, so gaps are checked
    only between buckets. Even a hot key, such as a walk-in customer code at the web store, has
    only a few dozen buckets per day.
    """
    gap_seconds = 60 * gap_minutes
    bucketed = lines.withColumn("second", wall_clock_seconds("moment"))
    bucketed = bucketed.withColumn(
        "slot", F.expr(f"second - pmod(second, {gap_seconds})")
    )
    window = Window.partitionBy(*_VISIT_KEYS).orderBy("slot")
    buckets = (
        bucketed.groupBy(*_VISIT_KEYS, "slot")
        .agg(F.min("second").alias("first"), F.max("second").alias("last"))
        .withColumn("before", F.lag("last").over(window))
        .withColumn(
            "visit", F.count_if(F.expr(f"first - before > {gap_seconds}")).over(window)
        )
    )
    return (
        lookup_join(bucketed, buckets, [*_VISIT_KEYS, "slot"], "inner")
        .groupBy(*_VISIT_KEYS, "visit")
        .agg(
            F.min("moment").alias("visit_start"),
            F.max("moment").alias("visit_end"),
            F.count("*").alias("lines"),
            F.count_distinct("pedido").alias("orders"),
            total("vlr_venda").alias("revenue"),
        )
        .drop("visit")
    )


class StreamingVisits(StreamingJob):
    """Maintains a table of visits. A late line may extend an existing visit or merge two visits.

    A streaming session window would have to drop such lines and would delay the latest visits.
    Instead, each batch re-sessionizes the affected time range for each customer and store. Lines
    and visits are stored with a date column so that scans can skip data before those ranges.
    """

    NAME = "visits"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        gap_minutes: int = VISIT_GAP_MINUTES,
        **options,
    ):
        super().__init__(spark, source, folder, **options)
        self.gap_minutes = gap_minutes
        self.lines = KeyedTable(
            spark, f"{folder}/visit_lines", ["id_item", "moment"], by_month("moment")
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/customer_visits",
            [*_VISIT_KEYS, "visit_start"],
            by_month("visit_start"),
        )

    def read(self) -> DataFrame:
        """Return all visits so far, including those that are still open."""
        return self.table.read().drop("last_day")

    def _writer(self) -> DataStreamWriter:
        lines = visit_lines(fact_sales(self._feed()))
        self.lines.create_if_absent(lines.schema)
        self.table.create_if_absent(self._visits(self.lines.read()).schema)
        return self._each_line_once(lines, self.table, self._regroup)

    def _regroup(self, new_lines: DataFrame, batch_id: int) -> None:
        append_once(self.lines, new_lines, batch_id)
        gap = f"INTERVAL {self.gap_minutes} MINUTES"
        min_affected_date = _min_date(new_lines, f"moment - {gap}")
        recent_visits = self.table.read().filter(F.col("last_day") >= min_affected_date)
        ranges = new_lines.selectExpr(
            *_VISIT_KEYS, "moment AS visit_start", "moment AS visit_end"
        )
        stale_visits = (
            lookup_join(recent_visits, _visit_time_bounds(ranges), _VISIT_KEYS, "inner")
            .filter(f"visit_end >= since - {gap} AND visit_start <= until + {gap}")
            .select(*ranges.columns)
        )
        ranges = ranges.union(stale_visits)
        start_date = _min_date(ranges, "visit_start")
        candidates = self.lines.read_partitions(
            start_date.year * 100 + start_date.month
        )
        lines = candidates.filter(F.col("data_emissao") >= start_date)
        lines = lookup_join(lines, _visit_time_bounds(ranges), _VISIT_KEYS, "inner")
        with materialized(
            self._visits(lines.filter("moment BETWEEN since AND until"))
        ) as visits:
            superseded_visits = stale_visits.join(visits, self.table.key, "left_anti")
            self.table.upsert(visits, delete=superseded_visits, batch=batch_id)

    def _visits(self, lines: DataFrame) -> DataFrame:
        return sessionize_visits(lines, self.gap_minutes).withColumn(
            "last_day", F.to_date("visit_end")
        )


def _visit_time_bounds(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy(*_VISIT_KEYS).agg(
        F.min("visit_start").alias("since"), F.max("visit_end").alias("until")
    )


def _min_date(df: DataFrame, timestamp_expr: str) -> date:
    return df.selectExpr(f"date(min({timestamp_expr}))").first()[0] or date.max
