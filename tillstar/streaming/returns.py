"""Matching of returns to recent sales of the same order and product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.dates import wall_clock_seconds
from tillstar.model.fact import (
    HAS_ORDER,
    HAS_PRODUCT,
    IS_COUNTED,
    IS_RETURN,
    IS_SALE,
    IS_TIMED,
    fact_sales,
    only,
)
from tillstar.operators.joins import tiled_join
from tillstar.sources.tables import KeyedTable, StoredTable, by_range
from tillstar.streaming.job import StreamingJob, append_once

RETURN_WINDOW_DAYS = 30


def pairable_lines(fact: DataFrame) -> DataFrame:
    """Select the sales and returns that have an order, a product and a timestamp."""
    event_seconds = wall_clock_seconds("data_hora_emissao").alias("second")
    lines = only(fact, IS_COUNTED, HAS_ORDER, HAS_PRODUCT, IS_TIMED)
    return lines.select(
        "id_item", "tipo_movimento", "pedido", "sku", "loja", event_seconds
    )


def pair_returns(
    returns: DataFrame, sales: DataFrame, window_seconds: int
) -> DataFrame:
    """Join each return to all sales of the same order and product within the preceding window.

    Time is split into window-sized buckets, which are part of the join key. A return is compared
    only with sales in its own bucket and the previous one, however long an order code is reused.
    Skewed keys are spread across multiple tasks.
    """
    time_bucket = f"second - pmod(second, {window_seconds})"
    return_lines = only(returns, IS_RETURN).selectExpr(
        "pedido",
        "sku",
        f"explode(array({time_bucket}, {time_bucket} - {window_seconds})) AS period",
        "struct(id_item, loja, second) AS back",
    )
    sale_lines = only(sales, IS_SALE).selectExpr(
        "pedido",
        "sku",
        f"{time_bucket} AS period",
        "struct(id_item, loja, second) AS sale",
    )
    return (
        tiled_join(return_lines, sale_lines, ["pedido", "sku", "period"])
        .selectExpr(
            "back.id_item AS return_id_item",
            "sale.id_item AS sale_id_item",
            "pedido",
            "sku",
            "back.second - sale.second AS seconds_between",
            "back.loja <> sale.loja AS other_store",
        )
        .filter(f"seconds_between BETWEEN 0 AND {window_seconds}")
    )


class StreamingReturnPairs(StreamingJob):
    """Appends each return-sale pair exactly once, as soon as both lines have arrived.

    A stream-stream join would evict a line once the watermark passes it, and miss the pair if the
    matching line arrives late. Lines are stored in a table instead, and each batch reads only the
    time range that can contain matches.
    """

    NAME = "return_pairs"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        window_days: int = RETURN_WINDOW_DAYS,
        **options,
    ):
        super().__init__(spark, source, folder, **options)
        self.window_seconds = window_days * 86400
        partitioning = by_range("second", self.window_seconds)
        self.lines = KeyedTable(
            spark, f"{folder}/pairable_lines", ["id_item", "second"], partitioning
        )
        self.table = StoredTable(spark, f"{folder}/return_pairs")

    def read(self) -> DataFrame:
        """Return all pairs matched so far, with the elapsed time and whether the stores differ."""
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        lines = pairable_lines(fact_sales(self._feed()))
        self.lines.create_if_absent(lines.schema)
        existing = self.lines.read()
        self.table.create_if_absent(
            pair_returns(existing, existing, self.window_seconds).schema
        )
        return self._each_line_once(lines, self.lines, self._pair)

    def _pair(self, new_lines: DataFrame, batch_id: int) -> None:
        min_ts, max_ts = (
            new_lines.agg(F.min("second"), F.max("second")).fillna(0).first()
        )
        window = self.window_seconds
        candidates = self.lines.read_partitions(
            min_ts // window - 1, max_ts // window + 1
        )
        existing = candidates.filter(
            f"second BETWEEN {min_ts - window} AND {max_ts + window}"
        )
        new_return_pairs = pair_returns(new_lines, existing.union(new_lines), window)
        append_once(
            self.table,
            new_return_pairs.union(pair_returns(existing, new_lines, window)),
            batch_id,
        )
        self.lines.append(new_lines, batch=batch_id)
