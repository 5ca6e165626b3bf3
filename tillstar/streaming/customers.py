"""Lifecycle labels and purchase sequences, seeded from history and updated from the POS feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstar.model.fact import HAS_CUSTOMER, IS_SALE, fact_sales, only
from tillstar.model.lifecycle import ANCHOR_YEAR, lifecycle_label, revenue_totals
from tillstar.model.orders import (
    PURCHASE_COLUMNS,
    build_purchase_sequence,
    order_sequence,
)
from tillstar.operators.joins import lookup_join
from tillstar.operators.lineage import materialized
from tillstar.sources.tables import KeyedTable, by_hash
from tillstar.streaming.job import StreamingJob, exclude_loaded_lines

_BY_CUSTOMER = by_hash("codigo_cliente")


class StreamingLifecycle(StreamingJob):
    """Maintains each known customer's revenue and lifecycle label for ``anchor_year``.

    The label depends only on revenue totals, so each batch is added to its customers' stored
    totals.
    """

    NAME = "lifecycle"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        history: DataFrame,
        anchor_year: int = ANCHOR_YEAR + 1,
        **options,
    ):
        super().__init__(spark, source, folder, **options)
        self.history = history
        self.anchor_year = anchor_year
        self.table = KeyedTable(
            spark, f"{folder}/customer_lifecycle_live", ["codigo_cliente"], _BY_CUSTOMER
        )

    def read(self) -> DataFrame:
        """Return each customer's lifecycle label, anchor-year revenue and lifetime revenue."""
        return self.table.read().selectExpr(
            "codigo_cliente",
            "qualificacao",
            f"coalesce(vlr_venda_{self.anchor_year}, 0) AS revenue_{self.anchor_year}",
            "coalesce(vlr_venda_total, 0) AS revenue_total",
        )

    def _writer(self) -> DataStreamWriter:
        if not self.table.exists():
            self.table.replace(self._labelled(self._sums(self.history)))
        return self._each_line_once(self._feed(), self.table, self._add)

    def _add(self, lines: DataFrame, batch_id: int) -> None:
        batch_totals = self._sums(exclude_loaded_lines(lines, self.history))
        existing = self.table.read_matching(
            fact_sales(lines).select("codigo_cliente").distinct()
        )
        totals = (
            batch_totals.union(existing.select(*batch_totals.columns))
            .groupBy("codigo_cliente")
            .agg(*(F.sum(name).alias(name) for name in batch_totals.columns[1:]))
        )
        self.table.upsert(self._labelled(totals), batch=batch_id)

    def _sums(self, lines: DataFrame) -> DataFrame:
        customer_lines = only(fact_sales(lines), HAS_CUSTOMER)
        return customer_lines.groupBy("codigo_cliente").agg(
            *revenue_totals(self.anchor_year)
        )

    def _labelled(self, totals: DataFrame) -> DataFrame:
        return totals.withColumn("qualificacao", lifecycle_label(self.anchor_year))


class StreamingOrderSequence(StreamingJob):
    """Maintains the order sequence, renumbering purchases when lines arrive out of order.

    A customer's purchases are rewritten only from their earliest date in the batch, so the cost
    depends on the affected days rather than on the size of the customer's history.
    """

    NAME = "order_sequence"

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
        self.table = KeyedTable(
            spark,
            f"{folder}/order_sequence_live",
            ["codigo_cliente", "pos_pedido"],
            _BY_CUSTOMER,
        )

    def read(self) -> DataFrame:
        """Return the order sequence across both the history and the feed."""
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        if not self.table.exists():
            self.table.replace(order_sequence(fact_sales(self.history)))
        # Purchases are deduplicated, so duplicate lines are harmless and ids need no tracking.
        sales = only(fact_sales(self._feed()), IS_SALE, HAS_CUSTOMER)
        sales = sales.select("id_item", *PURCHASE_COLUMNS)
        return self._each_batch(sales, self.table, self._insert)

    def _insert(self, sales: DataFrame, batch_id: int) -> None:
        with materialized(self._to_renumber(sales)) as purchases:
            anchors = purchases.filter("anchor_at IS NOT NULL").select(
                "codigo_cliente", "anchor_at"
            )
            offset_positions = {
                name: F.expr(f"{name} + coalesce(anchor_at - 1, 0)")
                for name in ("pos_pedido", "pos_pedido_anterior")
            }
            renumbered = (
                lookup_join(
                    build_purchase_sequence(purchases), anchors, "codigo_cliente"
                )
                .filter("anchor_at IS NULL OR pos_pedido > 1")
                .withColumns(offset_positions)
            )
            # Purchases are never deleted, so the upsert overwrites every stale position.
            self.table.upsert(renumbered.drop("anchor_at"), batch=batch_id)

    def _to_renumber(self, sales: DataFrame) -> DataFrame:
        """Return existing and new purchases on or after each customer's earliest date in the batch.

        The last unaffected purchase is included as an anchor, with its position in ``anchor_at``.
        """
        # Wrapping the date in a struct makes null compare lowest, matching the sort order.
        start_dates = sales.groupBy("codigo_cliente").agg(
            F.expr("min(struct(data_emissao)) AS since")
        )
        existing = self.table.read_matching(start_dates.select("codigo_cliente"))
        new_purchases = exclude_loaded_lines(sales, self.history).select(
            *PURCHASE_COLUMNS
        )
        combined = existing.select(*PURCHASE_COLUMNS, "pos_pedido").unionByName(
            new_purchases, True
        )
        # Unaffected purchases collapse into one group; every other purchase gets its own.
        group_key = "if(struct(data_emissao) < since, NULL, struct(pedido, data_emissao)) AS moving"
        anchor_at = "if(struct(data_emissao) < since, pos_pedido, NULL) AS anchor_at"
        return (
            lookup_join(combined, start_dates, "codigo_cliente", "inner")
            .groupBy("codigo_cliente", F.expr(group_key))
            .agg(F.expr(f"max(struct({anchor_at}, pedido, data_emissao)) AS last"))
            .select("codigo_cliente", "last.*")
        )
